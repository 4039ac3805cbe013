"""Batch profiles: one vector of per-column statistics per batch.

Numeric columns get six metrics: completeness, approx_distinct_count, max,
mean, min and stddev.  Text columns get three: completeness,
approx_distinct_count and pcidx (highest trigram peculiarity).  Ratios use
the batch's full row count, NULL rows included.  Values are always bound by
name, never by position.

Every batch of every series is profiled by one ``groupBy`` whose aggregates
are all partial-then-final, so a hot batch costs no more than a cold one.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.functions.peculiarity import peculiarity_score

NUMERIC_METRICS = ("completeness", "approx_distinct_count", "max", "mean", "min", "stddev")
TEXT_METRICS = ("completeness", "approx_distinct_count", "pcidx")
# Size of the distinct-count sketch (2^12 slots).  The sketch keeps exact
# hash lists while a group is small and a standard error near 1.6% beyond.
SKETCH_LG_K = 12


@dataclass(frozen=True)
class ProfileSpec:
    """Profiled columns with their kind ('numeric' or 'text'), in table order."""

    columns: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, numeric: Sequence[str] = (), text: Sequence[str] = (), order: Sequence[str] | None = None):
        kinds = {c: "numeric" for c in numeric}
        kinds.update({c: "text" for c in text})
        names = list(order) if order is not None else list(numeric) + list(text)
        return cls(tuple((c, kinds[c]) for c in names if c in kinds))

    @classmethod
    def from_schema(cls, schema: T.StructType, exclude: Sequence[str] = ()):
        """Profile every column of ``schema`` except ``exclude`` and time columns."""
        cols = []
        for field in schema.fields:
            if field.name in exclude or isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
                continue
            if isinstance(field.dataType, T.NumericType):
                cols.append((field.name, "numeric"))
            elif isinstance(field.dataType, T.StringType):
                cols.append((field.name, "text"))
        return cls(tuple(cols))

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c, k in self.columns if k == "numeric")

    @property
    def text(self) -> tuple[str, ...]:
        return tuple(c for c, k in self.columns if k == "text")

    def features(self) -> list[tuple[str, str]]:
        """(column, metric) pairs in feature order."""
        out = []
        for name, kind in self.columns:
            metrics = NUMERIC_METRICS if kind == "numeric" else TEXT_METRICS
            out += [(name, m) for m in metrics]
        return out

    def feature_names(self) -> list[str]:
        return [f"{c}_{m}" for c, m in self.features()]


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def distinct_sketch(col: Column, kind: str) -> Column:
    """Mergeable HLL sketch of a column's distinct non-NULL values.

    Numbers are compared by value: they are hashed as doubles after adding
    0.0, which folds -0.0 into 0.0; every NaN hashes alike.
    """
    if kind == "numeric":
        value = col.cast("double") + F.lit(0.0)
        col = F.when(value.isNotNull(), F.xxhash64(value))
    return F.hll_sketch_agg(col, SKETCH_LG_K)


def approx_distinct(col: Column, kind: str) -> Column:
    """Estimated number of distinct non-NULL values (see :func:`distinct_sketch`)."""
    return F.hll_sketch_estimate(distinct_sketch(col, kind)).cast("double")


def profile_wide(
    df: DataFrame,
    spec: ProfileSpec,
    group_cols: Sequence[str] = ("batch_id",),
    exact_distinct: bool = False,
    extra_aggs: Sequence[tuple[str, Column]] = (),
    gathered: bool = False,
) -> DataFrame:
    """One row per group: ``n_rows`` and a ``<column>_<metric>`` column per feature.

    ``exact_distinct`` counts distinct values exactly instead of with a sketch.
    ``extra_aggs`` are (name, aggregate) pairs evaluated in the same pass,
    for example the first and last event time of each batch.  ``gathered`` says
    that each group is short and whole in one task: exact distinct values are
    then counted in a list per group, without a second aggregate.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_n")]
    distinct_aggs: list[Column] = []
    types = {f.name: f.dataType for f in df.schema.fields}
    counted_together = [name for name, _ in spec.columns if exact_distinct and not gathered and types[name] == T.DoubleType()]
    for name, kind in spec.columns:
        col = _c(name)
        aggs.append(F.count(col).alias(f"_{name}__present"))
        if exact_distinct and gathered:
            aggs.append(distinct_listed(col, kind).alias(f"_{name}__distinct"))
        elif name not in counted_together:
            distinct = F.count_distinct(col) if exact_distinct else approx_distinct(col, kind)
            distinct_aggs.append(distinct.alias(f"_{name}__distinct"))
        if kind == "numeric":
            value = col.cast("double")
            aggs += [
                F.max(value).alias(f"{name}_max"),
                F.avg(value).alias(f"{name}_mean"),
                F.min(value).alias(f"{name}_min"),
                F.stddev_samp(value).alias(f"{name}_stddev"),
            ]
        else:
            aggs.append(F.max(peculiarity_score(col)).alias(f"{name}_pcidx"))
    agg = df.groupBy(*group_cols).agg(*aggs, *[a.alias(n) for n, a in extra_aggs])
    if distinct_aggs:
        # Distinct counts run as their own aggregate.  Mixed with the others,
        # sketch buffers would move every aggregate off the generated-code
        # hash path, and exact counts would drag every input through the
        # distinct rewrite's expansion.
        distinct = df.groupBy(*group_cols).agg(*distinct_aggs)
        agg = join_on_keys(agg, distinct, group_cols)
    if counted_together:
        agg = join_on_keys(agg, distinct_values(df, counted_together, group_cols), group_cols)
    n = F.col("_n").cast("double")
    feature_cols = []
    for name, metric in spec.features():
        if metric == "completeness":
            expr = F.col(f"`_{name}__present`") / n
        elif metric == "approx_distinct_count":
            expr = F.col(f"`_{name}__distinct`") / n
        else:
            expr = F.col(f"`{name}_{metric}`")
        feature_cols.append(expr.cast("double").alias(f"{name}_{metric}"))
    return agg.select(
        *group_cols,
        F.col("_n").alias("n_rows"),
        *feature_cols,
        *[F.col(f"`{n}`") for n, _ in extra_aggs],
    )


def distinct_listed(col: Column, kind: str) -> Column:
    """Exact number of distinct non-NULL values of a short group."""
    # Adding 0.0 folds -0.0 into 0.0; every NaN is one value.
    return F.size(F.array_distinct(F.collect_list(col + F.lit(0.0) if kind == "numeric" else col)))


def distinct_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """Exact number of distinct non-NULL values of columns of type double, as ``_<column>__distinct``.

    The columns are stacked, so a task holds one value per entry; counting them
    side by side would hold a whole row for each value of each column.
    """
    keys = [_c(k) for k in group_cols]
    stacked = df.select(*keys, F.posexplode(F.array(*[_c(c) for c in columns])).alias("_column", "_value"))
    counts = stacked.groupBy(*keys, "_column").agg(F.count_distinct("_value").alias("_distinct"))
    return counts.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_column") == i, F.col("_distinct"))).alias(f"_{c}__distinct") for i, c in enumerate(columns)]
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL keys match each other."""
    r = right.select(*[F.col(f"`{k}`").alias(f"_r_{i}") for i, k in enumerate(keys)],
                     *[F.col(f"`{c}`") for c in right.columns if c not in set(keys)])
    cond = None
    for i, k in enumerate(keys):
        term = F.col(f"`{k}`").eqNullSafe(F.col(f"_r_{i}"))
        cond = term if cond is None else cond & term
    if cond is None:
        raise ValueError("a key is needed to join profiles")
    joined = left.join(r, cond)
    return joined.drop(*[f"_r_{i}" for i in range(len(keys))])


def wide_to_long(wide: DataFrame, spec: ProfileSpec, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot a wide profile to (ids..., column, metric, value), NULLs kept."""
    entries = [
        F.struct(F.lit(c).alias("column"), F.lit(m).alias("metric"), F.col(f"`{c}_{m}`").alias("value"))
        for c, m in spec.features()
    ]
    return wide.select(*id_cols, F.inline(F.array(*entries)))


def feature_vector(spec: ProfileSpec) -> Column:
    """The wide profile's features as one ``array<double>`` in feature order."""
    return F.array(*[F.col(f"`{n}`") for n in spec.feature_names()])


def profile_long(
    df: DataFrame,
    spec: ProfileSpec,
    group_cols: Sequence[str] = ("batch_id",),
    exact_distinct: bool = False,
) -> DataFrame:
    """Profile as (groups..., column, metric, value): one row per feature."""
    wide = profile_wide(df, spec, group_cols, exact_distinct)
    return wide_to_long(wide, spec, group_cols)


def column_stats(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    exact_distinct: bool = True,
) -> DataFrame:
    """Exact per-group statistics of numeric columns, one row per group and column.

    Columns: groups..., column, n_rows, completeness, distinct_ratio, min,
    max, mean, stddev.  NaN counts as present and as one distinct value; it
    sorts above every number, so max is NaN if any value is, min only if all
    are, and any NaN makes mean and stddev NaN.
    """
    spec = ProfileSpec.of(numeric=columns)
    wide = profile_wide(df, spec, group_cols, exact_distinct=exact_distinct)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"`{c}_completeness`").alias("completeness"),
            F.col(f"`{c}_approx_distinct_count`").alias("distinct_ratio"),
            F.col(f"`{c}_min`").alias("min"),
            F.col(f"`{c}_max`").alias("max"),
            F.col(f"`{c}_mean`").alias("mean"),
            F.col(f"`{c}_stddev`").alias("stddev"),
        )
        for c in columns
    ]
    return wide.select(*group_cols, "n_rows", F.inline(F.array(*entries))).select(
        *group_cols, "column", "n_rows", "completeness", "distinct_ratio", "min", "max", "mean", "stddev"
    )
