"""How large an error must be before the detector notices it.

Every tested day gets the same errors at growing shares of its lines: lines are
ranked by one draw, and a share takes the first of them.  Each line is damaged
once per error type.  The profile of a day at some share is then merged from
partial profiles of damaged lines within the share and of clean lines beyond
it, so raw rows are not read again for every share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.functions.keyed_random import keyed_uniform
from batchwatch.operators import corrupt
from batchwatch.operators.partials import merged_vectors, partial_profiles
from batchwatch.operators.profile import ProfileSpec
from batchwatch.plans.daily import number_days
from batchwatch.plans.walk_forward import Detector, judge
from batchwatch.session import materialize, scratch_dir


def lines_in_share(n_rows, percent):
    """How many of ``n_rows`` lines ``percent`` stands for, rounded up."""
    return F.ceil(n_rows * percent / 100).cast("long")


def ranked_lines(rows: DataFrame, day_col: str, row_keys: Sequence[str], percents: Sequence[int], seed: int) -> DataFrame:
    """Dated rows with ``batch_id`` (the day's number), ``n_rows`` and ``share``.

    ``share`` is the smallest of ``percents`` that takes the row, NULL if none does.
    """
    dated = rows.where(F.col(day_col).isNotNull())
    days = number_days(dated.groupBy(day_col).agg(F.count("*").alias("n_rows")), day_col).withColumnRenamed("day_index", "batch_id")
    draw = keyed_uniform(seed, "share", F.col("batch_id"), *[F.col(c) for c in row_keys])
    drawn = dated.join(days, day_col).withColumn("_u", draw)
    ranked = corrupt.rank_draws(drawn, ["batch_id"], "_u", row_keys, "n_rows", "_rank")
    share = F.coalesce(*[F.when(F.col("_rank") <= lines_in_share(F.col("n_rows"), p), F.lit(p)) for p in sorted(percents)])
    return ranked.withColumn("share", share.cast("int")).drop("_u", "_rank")


def flagged_by_share(
    rows: DataFrame, spec: ProfileSpec, day_col: str, row_keys: Sequence[str], error_types: Sequence[int],
    percents: Sequence[int], detector: Detector, seed: int = 1,
) -> DataFrame:
    """Days tested, lines damaged and days flagged per error type and percent of damaged lines.

    Every day from the detector's warm-up on is judged against the clean
    profiles of all earlier days; all tests of a day share one forest.
    """
    corrupt.check_error_types(error_types, spec.numeric, spec.text)
    spark = rows.sparkSession
    path = scratch_dir(spark, "ranked-lines")
    ranked_lines(rows, day_col, row_keys, percents, seed).write.parquet(path)
    ranked = spark.read.parquet(path)

    clean = materialize(partial_profiles(ranked, spec.numeric, ["batch_id", "share"], spec.text))
    history = materialize(merged_vectors(clean.drop("share"), spec, ["batch_id"]))

    # Redrawn numbers follow the whole day, so that type also gets the lines it leaves alone.
    whole_day = F.array(*[F.lit(t) for t in error_types if t == 2]).cast("array<int>")
    types = F.when(F.col("share").isNotNull(), F.array(*map(F.lit, error_types))).otherwise(whole_day)
    damaged = ranked.where(F.col("batch_id") >= detector.warmup).withColumn("error_type", F.explode(types))
    damaged = damaged.withColumn("chosen", F.col("share").isNotNull())
    cfg = corrupt.Corruption(error_types=tuple(error_types), seed=seed)
    damaged = corrupt.inject(damaged, spec.numeric, spec.text, cfg, row_keys=row_keys).where("chosen")
    # A profile reads its rows twice; damaging them costs more than keeping them.
    keys = ["batch_id", "error_type", "share"]
    path = scratch_dir(spark, "damaged-lines")
    damaged.select(*keys, *spec.numeric, *spec.text).write.parquet(path)
    damaged = partial_profiles(spark.read.parquet(path), spec.numeric, keys, spec.text)

    shares = F.array(*[F.lit(p) for p in percents if p > 0]).cast("array<int>")
    within = F.explode(F.filter(shares, lambda p: p >= F.col("share"))).alias("error_percent")
    beyond = F.explode(F.filter(shares, lambda p: F.col("share").isNull() | (p < F.col("share")))).alias("error_percent")
    every_type = F.explode(F.array(*map(F.lit, error_types))).alias("error_type")
    untouched = clean.where(F.col("batch_id") >= detector.warmup).select("*", every_type).select("*", beyond)
    keys = ["batch_id", "error_type", "error_percent"]
    tests = merged_vectors(damaged.select("*", within).unionByName(untouched).drop("share"), spec, keys)
    if 0 in percents:
        tests = tests.unionByName(history.select("batch_id", every_type, F.lit(0).alias("error_percent"), "n_rows", "features"))
    tests = materialize(tests.where(F.col("batch_id") >= detector.warmup))

    verdicts = judge(history, tests, spec.feature_names(), detector, probe_cols=keys[1:])
    return verdicts.join(tests.select(*keys, "n_rows"), keys).groupBy(*keys[1:]).agg(
        F.count("*").alias("n_days"), F.sum(lines_in_share(F.col("n_rows"), F.col("error_percent"))).alias("n_lines"),
        F.count_if(F.col("prediction") == 1).alias("n_flagged"),
    )
