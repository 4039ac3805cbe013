"""History bounds and min-max scaling of feature vectors, without look-ahead.

For model ``t`` (the judge of batch ``t``) the bounds of feature ``f`` are the
minimum and maximum over batches ``t-W .. t-1`` (all earlier batches when
``W`` is None), ignoring NULL and NaN.  Batch ids of a series must be dense:
0, 1, 2, ...

Windows run per series and feature over blocks of ``BLOCK`` batches, so no
window partition holds a whole long series: a sliding window copies the last
``W`` rows of a block into the next one; an expanding window combines the
running extreme inside a block with the prefix extreme of earlier blocks.
Blocks are dealt to as many tasks as the vectors come in, so that a longer
series gets more tasks, not larger ones.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def _long_features(vectors: DataFrame, series_cols: Sequence[str]) -> DataFrame:
    exploded = vectors.select(*series_cols, "batch_id", F.posexplode("features").alias("feature_idx", "x"))
    return exploded.withColumn("x", F.when(~F.isnan("x"), F.col("x")))


def tasks_for(vectors: DataFrame) -> int:
    """Tasks for steps on single features: those of ``vectors``, but at least the usual number."""
    return max(vectors.rdd.getNumPartitions(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def history_bounds(
    vectors: DataFrame,
    series_cols: Sequence[str] = (),
    warmup: int = 11,
    max_history: int | None = None,
) -> DataFrame:
    """(series..., model_id, feature_idx, x, lo, hi) for every batch from ``warmup`` on.

    ``x`` is the batch's own value, NULL where it is NaN.
    """
    tasks = tasks_for(vectors)
    long = _long_features(vectors, series_cols)
    part = [*series_cols, "feature_idx"]
    if max_history is not None:
        block = max(BLOCK, max_history)
        home = (F.col("batch_id") / F.lit(block)).cast("long")
        reaches_next = F.col("batch_id") + F.lit(max_history) >= (home + 1) * F.lit(block)
        blocks = F.when(reaches_next, F.array(home, home + 1)).otherwise(F.array(home))
        spread = long.withColumn("_blk", F.explode(blocks)).repartition(tasks, *part, "_blk")
        w = Window.partitionBy(*part, "_blk").orderBy("batch_id").rowsBetween(-max_history, -1)
        out = spread.select(
            *part, "batch_id", "_blk", "x",
            F.min("x").over(w).alias("lo"), F.max("x").over(w).alias("hi"),
        ).where(F.col("_blk") == (F.col("batch_id") / F.lit(block)).cast("long"))
    else:
        blk = (F.col("batch_id") / F.lit(BLOCK)).cast("long")
        keyed = long.withColumn("_blk", blk).repartition(tasks, *part, "_blk")
        per_block = keyed.groupBy(*part, "_blk").agg(F.min("x").alias("_bmin"), F.max("x").alias("_bmax"))
        prior = Window.partitionBy(*part).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        prefix = per_block.select(
            *part, "_blk", F.min("_bmin").over(prior).alias("_pmin"), F.max("_bmax").over(prior).alias("_pmax")
        )
        inside = Window.partitionBy(*part, "_blk").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        running = keyed.select(
            *part, "batch_id", "_blk", "x", F.min("x").over(inside).alias("_rmin"), F.max("x").over(inside).alias("_rmax")
        )
        joined = running.join(prefix, [*part, "_blk"])
        out = joined.select(
            *part, "batch_id", "x",
            F.least("_rmin", "_pmin").alias("lo"), F.greatest("_rmax", "_pmax").alias("hi"),
        )
    return out.where(F.col("batch_id") >= F.lit(warmup)).select(
        *series_cols, F.col("batch_id").alias("model_id"), "feature_idx", "x", "lo", "hi"
    )


def bounds_arrays(bounds: DataFrame, series_cols: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Collect long bounds into ``lo`` and ``hi`` arrays per model, in feature order.

    ``tasks`` spreads the models over that many tasks (see :func:`tasks_for`).
    """
    if tasks is not None:
        bounds = bounds.repartition(tasks, *series_cols, "model_id")
    nested = bounds.groupBy(*series_cols, "model_id").agg(
        F.sort_array(F.collect_list(F.struct("feature_idx", "lo", "hi"))).alias("_b")
    )
    return nested.select(*series_cols, "model_id", F.col("_b.lo").alias("lo"), F.col("_b.hi").alias("hi"))


def scaled_value(x: Column, lo: Column, hi: Column) -> Column:
    """(x - lo) / (hi - lo), unclipped; 0.5 for a constant, missing or unknown value."""
    unknown = x.isNull() | F.isnan(x) | lo.isNull() | hi.isNull() | (hi == lo)
    return F.when(unknown, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def scale_array(features: Column, lo: Column, hi: Column) -> Column:
    """Element-wise :func:`scaled_value` over feature, lo and hi arrays."""
    return F.transform(features, lambda x, i: scaled_value(x, F.get(lo, i), F.get(hi, i)))


def constant_violations(features: Column, lo: Column, hi: Column, names: Sequence[str]) -> tuple[Column, Column]:
    """Features constant in history that differ (or go missing) in the batch.

    Returns (count, names in feature order).
    """
    idx = F.sequence(F.lit(0), F.size(features) - 1)

    def violated(i):
        x, l, h = F.get(features, i), F.get(lo, i), F.get(hi, i)
        constant = l.isNotNull() & (l == h)
        differs = x.isNull() | F.isnan(x) | (x != l)
        return F.coalesce(constant & differs, F.lit(False))

    hits = F.filter(idx, violated)
    name_arr = F.array(*[F.lit(n) for n in names])
    return F.size(hits).cast("int"), F.transform(hits, lambda i: F.get(name_arr, i))


def missing_features(features: Column, names: Sequence[str]) -> tuple[Column, Column]:
    """NULL or NaN features of a vector: (count, names in feature order)."""
    idx = F.sequence(F.lit(0), F.size(features) - 1)
    hits = F.filter(idx, lambda i: F.get(features, i).isNull() | F.isnan(F.get(features, i)))
    name_arr = F.array(*[F.lit(n) for n in names])
    return F.size(hits).cast("int"), F.transform(hits, lambda i: F.get(name_arr, i))
