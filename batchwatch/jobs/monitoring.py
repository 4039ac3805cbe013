"""Jobs that monitor deliveries of the feeds as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day
from batchwatch.jobs.common import batched_feed, profile_spec
from batchwatch.operators.profile import ProfileSpec
from batchwatch.plans import daily
from batchwatch.plans.gate import gate_days
from batchwatch.plans.trace import values_outside_history
from batchwatch.plans.walk_forward import Detector, Experiment, backtest, judge, profile_batches
from batchwatch.session import materialize, scratch_dir
from batchwatch.sources.feeds import SENSOR_MEASURES, load_feed, load_retail, read_table


VERDICT_FIELDS = "n_rows bigint, score double, threshold double, prediction int, n_constant_violations int, n_missing_features int"


def gate_daily_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish each day of shop lines, or quarantine it if it looks unlike the days published before."""
    folder = store or scratch_dir(spark, "gate-onlineretail")
    lines = read_table(spark, data_dir, "retail_lines")
    return gate_days(lines, "invoice_ts", load_retail, profile_spec("onlineretail"), folder)


def trace_unusual_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of each day's shop lines that lie outside all that earlier days held."""
    lines = read_table(spark, data_dir, "retail_lines").withColumn("delivery_day", utc_day("invoice_ts"))
    return values_outside_history(
        lines.where("delivery_day IS NOT NULL"), "delivery_day", ["line_no"], ["quantity", "unit_price"], ["stock_code", "description", "country"]
    )


PERIODS = {"orders": ("o_orderdate", "month"), "lineitem": ("l_shipdate", "month"), "events": ("ts", "day")}
"""Warehouse tables with the time that places their rows, and the period judged."""


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every month of orders and order lines and every day of events against its past.

    These tables have no loader: all their columns but the first, an id, and
    the time are profiled by their type.
    """
    verdicts = []
    for table, (time, period) in PERIODS.items():
        rows = read_table(spark, data_dir, table)
        spec = ProfileSpec.from_schema(rows.schema, exclude=[rows.columns[0], time])
        day = utc_day(time) if dict(rows.dtypes)[time] == "timestamp" else F.col(time).cast("date")
        dated = rows.withColumn("period_start", F.trunc(day, "month") if period == "month" else day).where("period_start IS NOT NULL")
        profiles = materialize(daily.day_profiles(dated, spec, "period_start"))
        judged = daily.judge_days(profiles, spec.feature_names(), Detector(), day_col="period_start")
        verdicts.append(judged.select(F.lit(table).alias("table_name"), "period_start", "n_rows", "n_missing_features", "score", "threshold", "prediction"))
    return reduce(DataFrame.unionByName, verdicts)


def replay_daily_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every ingest day of the sensor feed against all earlier days."""
    loaded = load_feed(spark, data_dir, "metropt3").withColumn("ingest_day", utc_day("ingest_ts"))
    numbered = daily.number_days(loaded.select("ingest_day").distinct())
    batched = loaded.join(numbered.withColumnRenamed("day_index", "batch_id"), "ingest_day")
    res = backtest(batched, profile_spec("metropt3"), Experiment(inject=False), max_group_rows=None)
    return res.join(numbered.withColumnRenamed("day_index", "batch_id"), "batch_id").select(
        "ingest_day", F.col("batch_id").cast("int").alias("day_index"), "n_rows", "score", "threshold",
        "prediction", "n_constant_violations", "n_missing_features",
    )


def validate_latest_delivery(spark: SparkSession, data_dir: str, store: str | None = None, warmup: int = 11) -> DataFrame:
    """Judge the newest ingest day against the stored profiles of earlier days.

    Days missing from the store are profiled first; the newest day's profile
    replaces any stored profile of that day, and its verdict is stored too.
    With fewer than ``warmup`` earlier days there is no verdict yet.
    """
    schema = f"ingest_day date, {VERDICT_FIELDS}"
    spec = profile_spec("metropt3")
    folder = store or scratch_dir(spark, "daily-metropt3")
    loaded = load_feed(spark, data_dir, "metropt3").withColumn("ingest_day", utc_day("ingest_ts"))
    newest = loaded.agg(F.max("ingest_day")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    stored = daily.read_day_profiles(spark, f"{folder}/profiles")
    todo = loaded
    if stored is not None:
        known = stored.where(F.col("ingest_day") < F.lit(newest)).select("ingest_day")
        todo = loaded.join(known, "ingest_day", "left_anti")
    daily.write_day_profiles(daily.day_profiles(todo, spec), f"{folder}/profiles")
    history = spark.read.parquet(f"{folder}/profiles").where(F.col("ingest_day") <= F.lit(newest))
    earlier = history.count() - 1
    if earlier < warmup:
        return spark.createDataFrame([], schema)
    verdicts = daily.judge_days(history, spec.feature_names(), Detector(warmup=warmup), judged_from=earlier)
    latest = verdicts.where(F.col("ingest_day") == F.lit(newest))
    daily.write_day_profiles(latest, f"{folder}/verdicts")
    out = spark.read.parquet(f"{folder}/verdicts").where(F.col("ingest_day") == F.lit(newest))
    return out.select("ingest_day", "n_rows", "score", "threshold", "prediction", "n_constant_violations", "n_missing_features")


def upsert_daily_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keep the per-reading-day sensor profile store current; return the store."""
    folder = store or scratch_dir(spark, "reading-days-metropt3")
    raw = read_table(spark, data_dir, "sensor_readings")
    daily.upsert_ingest_days(spark, raw, None, SENSOR_MEASURES, folder)
    return daily.read_reading_day_store(spark, folder)


def validate_batch(spark: SparkSession, data_dir: str, size: int = 100, store: str | None = None, warmup: int = 11) -> DataFrame:
    """Judge the newest shop-feed batch against the stored profiles of all earlier batches.

    Only batches that the store does not hold in full are profiled; their
    profiles are appended to it in a partition of their own.
    """
    spec = profile_spec("onlineretail")
    folder = store or scratch_dir(spark, "batch-profiles-onlineretail")
    schema = f"batch_id bigint, {VERDICT_FIELDS}"
    stored = daily.read_day_profiles(spark, folder)
    full = None if stored is None else stored.where(F.col("n_rows") == size).agg(F.max("batch_id")).first()[0]
    start = 0 if full is None else full + 1
    batched = batched_feed(spark, data_dir, "onlineretail", size, None).where(F.col("batch_id") >= start)
    profile_batches(batched, spec).select("batch_id", "n_rows", "features").write.mode("overwrite").parquet(f"{folder}/since={start}")
    profiles = spark.read.schema("batch_id bigint, n_rows bigint, features array<double>").parquet(folder)
    # A batch that was short when it was first stored is stored again once it has grown.
    profiles = profiles.groupBy("batch_id").agg(F.max("n_rows").alias("n_rows"), F.max_by("features", "n_rows").alias("features"))
    newest = profiles.agg(F.max("batch_id")).first()[0]
    if newest is None or newest < warmup:
        return spark.createDataFrame([], schema)
    vectors, latest = profiles.select("batch_id", "features"), profiles.where(F.col("batch_id") == newest)
    verdict = judge(vectors, latest.select("batch_id", "features"), spec.feature_names(), Detector(warmup=warmup))
    return verdict.join(latest.select("batch_id", "n_rows"), "batch_id").select(
        "batch_id", "n_rows", "score", "threshold", "prediction", "n_constant_violations", "n_missing_features"
    )


# Reference SQL (DuckDB): the final reading-day profile store.
SENSOR_READING_DAY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST(timezone('UTC', reading_ts) AS DATE) AS reading_day, '{m}' AS \"column\", "
    f"CAST(count(*) AS BIGINT) AS n_rows, count({m})::DOUBLE / count(*) AS completeness, "
    f"count(DISTINCT {m})::DOUBLE / count(*) AS distinct_ratio, min({m}) AS min, max({m}) AS max, "
    f"avg({m}) AS mean, stddev_samp({m}) AS stddev FROM sensor_readings GROUP BY ALL"
    for m in SENSOR_MEASURES
)
