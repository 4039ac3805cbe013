"""Partial profiles: what a group of rows adds to any larger group.

A partial holds counts, mean, summed squared deviations, extremes and a sketch
of the distinct values of one column; for text, the highest peculiarity stands
for the values.  Partials merge into the profile of all
their rows together, so days roll up to months, and new rows join stored
history, without a second look at earlier rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.functions.peculiarity import peculiarity_score
from batchwatch.operators.profile import ProfileSpec, distinct_sketch, join_on_keys

STATISTICS = {
    "completeness": "completeness", "approx_distinct_count": "distinct_ratio", "max": "max", "mean": "mean", "min": "min",
    "stddev": "stddev", "pcidx": "max",
}
"""The statistic of a finished partial that each metric of a profile is read from."""


def partial_profiles(rows: DataFrame, columns: Sequence[str], keys: Sequence[str], text: Sequence[str] = ()) -> DataFrame:
    """One partial per group of ``keys`` and column, numeric ``columns`` first, then ``text``."""
    stats, sketches = [F.count("*").alias("n_rows")], []
    for i, c in enumerate(columns):
        value = F.col(f"`{c}`").cast("double")
        stats += [
            F.count(value).alias(f"present_{i}"), F.avg(value).alias(f"mean_{i}"), F.var_pop(value).alias(f"spread_{i}"),
            F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}"),
        ]
        sketches.append(distinct_sketch(F.col(f"`{c}`"), "numeric").alias(f"sketch_{i}"))
    unknown = F.lit(None).cast("double")
    for i, c in enumerate(text, len(columns)):
        value = F.col(f"`{c}`")
        stats += [F.count(value).alias(f"present_{i}"), F.max(peculiarity_score(value)).alias(f"max_{i}")]
        stats += [F.first(unknown).alias(f"{name}_{i}") for name in ("mean", "spread", "min")]
        sketches.append(distinct_sketch(value, "text").alias(f"sketch_{i}"))
    # Sketches run on their own so that the other aggregates keep their generated code.
    wide = join_on_keys(rows.groupBy(*keys).agg(*stats), rows.groupBy(*keys).agg(*sketches), keys)
    each = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"present_{i}").alias("present"), F.col(f"mean_{i}").alias("mean"),
            (F.col(f"spread_{i}") * F.col(f"present_{i}")).alias("squares"), F.col(f"min_{i}").alias("min"), F.col(f"max_{i}").alias("max"),
            F.col(f"sketch_{i}").alias("sketch"),
        )
        for i, c in enumerate([*columns, *text])
    ]
    return wide.select(*keys, "n_rows", F.inline(F.array(*each)))


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One partial per group of ``keys`` and column, as if taken from all rows at once.

    Squared deviations are moved to the mean of the larger group before they
    are added, which keeps them exact for values that hardly vary.
    """
    keys = [*keys, "column"]
    whole = partials.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("present").alias("present"), (F.sum(F.col("mean") * F.col("present")) / F.sum("present")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.hll_union_agg("sketch").alias("sketch"),
    )
    parts = partials.select(*keys, F.col("mean").alias("own"), F.col("present").alias("n"), "squares")
    moved = join_on_keys(parts, whole.select(*keys, "mean"), keys)
    squares = moved.groupBy(*keys).agg(F.sum(F.col("squares") + F.col("n") * F.pow(F.col("own") - F.col("mean"), 2)).alias("squares"))
    return join_on_keys(whole, squares, keys)


def finished(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The statistics that merged partials stand for, as in ``column_stats``."""
    n = F.col("n_rows")
    return partials.select(
        *keys, "column", "n_rows", (F.col("present") / n).alias("completeness"), (F.hll_sketch_estimate("sketch") / n).alias("distinct_ratio"),
        "min", "max", "mean", F.when(F.col("present") > 1, F.sqrt(F.col("squares") / (F.col("present") - 1))).alias("stddev"),
    )


def merged_vectors(partials: DataFrame, spec: ProfileSpec, keys: Sequence[str]) -> DataFrame:
    """``n_rows`` and the feature vector of every group of ``keys``, in the order of ``spec``."""
    stats = finished(merge_partials(partials, keys), keys)
    names = sorted(set(STATISTICS.values()))
    by_column = F.map_from_entries(F.collect_list(F.struct("column", F.struct(*names))))
    features = [F.col("found")[c][STATISTICS[metric]] for c, metric in spec.features()]
    found = stats.groupBy(*keys).agg(F.max("n_rows").alias("n_rows"), by_column.alias("found"))
    return found.select(*keys, "n_rows", F.array(*features).alias("features"))
