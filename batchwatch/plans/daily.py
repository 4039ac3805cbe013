"""Production monitoring of a feed by delivery day.

A delivery is one UTC day of arrival time; late readings belong to the day
they arrived.  Day profiles are kept in a stored table partitioned by day,
so a new day is judged against stored history instead of re-reading every
earlier delivery, and a rerun of a day replaces that day's partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day
from batchwatch.operators.profile import ProfileSpec, column_stats, feature_vector, profile_wide
from batchwatch.plans.walk_forward import Detector, judge


def number_days(days: DataFrame, day_col: str = "ingest_day", series_cols: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based index of each day in date order (per series)."""
    # One row per day (per series): the window holds a calendar, not the data.
    w = Window.partitionBy(*series_cols).orderBy(day_col)
    return days.withColumn("day_index", (F.row_number().over(w) - 1).cast("long"))


def day_profiles(rows: DataFrame, spec: ProfileSpec, day_col: str = "ingest_day") -> DataFrame:
    """Profile of every day: day, n_rows and the feature vector."""
    wide = profile_wide(rows, spec, [day_col])
    return wide.select(day_col, "n_rows", feature_vector(spec).alias("features"))


def write_day_profiles(profiles: DataFrame, folder: str, day_col: str = "ingest_day") -> None:
    """Upsert day profiles: each day present replaces that day's stored partition."""
    (
        profiles.repartition(day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(folder)
    )


def read_day_profiles(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored day profiles, or None if nothing is stored yet."""
    try:
        return spark.read.parquet(folder)
    except Exception as err:  # a missing store reads as empty history
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def judge_days(
    profiles: DataFrame,
    feature_names: Sequence[str],
    detector: Detector,
    judged_from: int | None = None,
    day_col: str = "ingest_day",
) -> DataFrame:
    """Judge every day (from ``judged_from`` on) against all earlier days."""
    numbered = number_days(profiles.select(day_col, "n_rows", "features"), day_col)
    vectors = numbered.select(F.col("day_index").alias("batch_id"), "features")
    tests = vectors.where(F.col("batch_id") >= max(detector.warmup, judged_from or 0))
    verdicts = judge(vectors, tests, feature_names, detector)
    return verdicts.join(numbered.select(day_col, F.col("day_index").alias("batch_id"), "n_rows"), "batch_id").select(
        day_col, F.col("batch_id").cast("int").alias("day_index"), "n_rows", "score", "threshold", "prediction",
        "n_constant_violations", "n_missing_features",
    )


def reading_day_profiles(rows: DataFrame, columns: Sequence[str], ts_col: str = "reading_ts") -> DataFrame:
    """Exact per-day statistics of ``columns`` by UTC date of ``ts_col``."""
    keyed = rows.withColumn("reading_day", utc_day(ts_col))
    return column_stats(keyed, columns, ["reading_day"])


def upsert_ingest_days(
    spark: SparkSession,
    rows: DataFrame,
    ingest_days: Sequence | None,
    columns: Sequence[str],
    folder: str,
) -> None:
    """Merge ingest days into the per-reading-day profile store.

    The reading days that received rows on those ingest days are recomputed
    from every row ingested up to the last of them, then replace their
    stored partitions; other reading days are untouched.  Rerunning an
    ingest day recomputes the same values, leaving the store unchanged.
    """
    keyed = rows.withColumn("_ingest_day", utc_day("ingest_ts")).withColumn("reading_day", utc_day("reading_ts"))
    if ingest_days is not None:
        last = max(ingest_days)
        arrived = keyed.where(F.col("_ingest_day").isin(list(ingest_days)))
        keyed = keyed.where(F.col("_ingest_day") <= F.lit(last))
    else:
        arrived = keyed
    touched = arrived.select("reading_day").distinct()
    # Reading days are a calendar; NULL reading times form their own day.
    scope = keyed.join(touched, keyed.reading_day.eqNullSafe(touched.reading_day), "left_semi")
    stats = column_stats(scope, columns, ["reading_day"])
    nulls = stats.where(F.col("reading_day").isNull())
    dated = stats.where(F.col("reading_day").isNotNull())
    write_day_profiles(dated, f"{folder}/dated", "reading_day")
    if ingest_days is None or nulls.limit(1).count() > 0:
        nulls.drop("reading_day").write.mode("overwrite").parquet(f"{folder}/undated")


def read_reading_day_store(spark: SparkSession, folder: str) -> DataFrame:
    dated = spark.read.parquet(f"{folder}/dated")
    cols = ["reading_day", "column", "n_rows", "completeness", "distinct_ratio", "min", "max", "mean", "stddev"]
    try:
        undated = spark.read.parquet(f"{folder}/undated").withColumn("reading_day", F.lit(None).cast("date"))
        return dated.select(*cols).unionByName(undated.select(*cols))
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return dated.select(*cols)
        raise
