"""Jobs that batch the feeds and profile every batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.functions.peculiarity import peculiarity_score
from batchwatch.functions.timekeys import utc_day
from batchwatch.jobs.common import batched_feed, profile_spec, ranked_feed
from batchwatch.operators import batching
from batchwatch.operators.partials import finished, merge_partials, partial_profiles
from batchwatch.operators.profile import (
    NUMERIC_METRICS,
    TEXT_METRICS,
    ProfileSpec,
    approx_distinct,
    column_stats,
    profile_long as _profile_long,
    profile_wide as _profile_wide,
    wide_to_long,
)
from batchwatch.session import materialize, scratch_dir
from batchwatch.sources import feeds
from batchwatch.sources.feeds import FEEDS, SENSOR_MEASURES, read_table
from batchwatch.streaming.landing import exists

GRID_SIZES = (100, 1000, 10000)


def _sensor_batches(spark, data_dir, size=100, max_batches=None, columns=None) -> DataFrame:
    """Sensor rows with batch and position; ``columns`` limits what is carried.

    Numbering checkpoints its input, which column pruning cannot cross, so
    jobs name the columns they need up front.
    """
    raw = read_table(spark, data_dir, "sensor_readings")
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["ingest_ts", "reading_id", *columns]))
    batched = batching.assign_batches(raw, ("ingest_ts", "reading_id"), size, tie_break=True)
    return batching.first_batches(batched, max_batches)


def assign_batches(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Every sensor reading with its batch and position, in arrival order."""
    return _sensor_batches(spark, data_dir, size)


def first_batches(spark: SparkSession, data_dir: str, size: int = 100, max_batches: int = 200) -> DataFrame:
    """The readings of the first ``max_batches`` sensor batches."""
    return _sensor_batches(spark, data_dir, size, max_batches, ["reading_id"]).select("batch_id", "row_idx", "reading_id")


def batch_span(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Time covered by each sensor batch, first to last row by position."""
    return batching.batch_span(_sensor_batches(spark, data_dir, size, columns=["reading_ts"]), "reading_ts")


def batch_counts(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Rows per shop-feed batch, the denominator of every profile ratio."""
    raw = read_table(spark, data_dir, "retail_lines").select("line_no")
    batched = batching.assign_batches(raw, ("line_no",), size, tie_break=False)
    return batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))


def completeness(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Non-NULL share of each sensor measurement in each batch."""
    batched = _sensor_batches(spark, data_dir, size, columns=SENSOR_MEASURES)
    n = F.count(F.lit(1)).cast("double")
    agg = batched.groupBy("batch_id").agg(*[(F.count(m) / n).alias(m) for m in SENSOR_MEASURES])
    entries = [F.struct(F.lit(m).alias("column"), F.col(m).alias("completeness")) for m in SENSOR_MEASURES]
    return agg.select("batch_id", F.inline(F.array(*entries)))


def numeric_profile(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Max, mean, min and sample stddev of each sensor measurement per batch."""
    batched = _sensor_batches(spark, data_dir, size, columns=SENSOR_MEASURES)
    aggs = []
    for m in SENSOR_MEASURES:
        aggs += [F.max(m).alias(f"{m}__max"), F.avg(m).alias(f"{m}__mean"),
                 F.min(m).alias(f"{m}__min"), F.stddev_samp(m).alias(f"{m}__stddev")]
    agg = batched.groupBy("batch_id").agg(*aggs)
    entries = [
        F.struct(F.lit(m).alias("column"), *[F.col(f"{m}__{s}").alias(s) for s in ("max", "mean", "min", "stddev")])
        for m in SENSOR_MEASURES
    ]
    return agg.select("batch_id", F.inline(F.array(*entries)))


def _retail_batches(spark, data_dir, size=100, max_batches=None) -> DataFrame:
    return batched_feed(spark, data_dir, "onlineretail", size, max_batches)


def _distinct_ratios(spark, data_dir, size, exact: bool) -> DataFrame:
    spec = profile_spec("onlineretail")
    wide = _profile_wide(
        _retail_batches(spark, data_dir, size),
        ProfileSpec(spec.columns),
        exact_distinct=exact,
    )
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"{c}_approx_distinct_count").alias("ratio"))
        for c, _ in spec.columns
    ]
    return wide.select("batch_id", F.inline(F.array(*entries)))


def distinct_ratio(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Exact distinct non-NULL values over batch rows, per shop-feed column."""
    return _distinct_ratios(spark, data_dir, size, exact=True).withColumnRenamed("ratio", "distinct_ratio")


def distinct_ratio_approx(spark: SparkSession, data_dir: str, size: int = 100, tolerance: float = 0.1) -> DataFrame:
    """Sketched distinct ratio beside the exact one, and whether they agree."""
    # Sketches and exact counts are taken apart: together, every value would drag a sketch of each column along.
    approx = _distinct_ratios(spark, data_dir, size, exact=False).withColumnRenamed("ratio", "approx_ratio")
    out = approx.join(distinct_ratio(spark, data_dir, size).withColumnRenamed("distinct_ratio", "exact_ratio"), ["batch_id", "column"])
    return out.withColumn(
        "within_tolerance",
        F.abs(F.col("approx_ratio") - F.col("exact_ratio")) <= F.lit(tolerance) * F.col("exact_ratio"),
    )


def value_peculiarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peculiarity score of every distinct product description."""
    values = read_table(spark, data_dir, "retail_lines").select("description").where(F.col("description").isNotNull())
    return values.distinct().select("description", peculiarity_score(F.col("description")).alias("peculiarity"))


def column_peculiarity(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Highest peculiarity among each shop-feed text column's values, per batch."""
    batched = _retail_batches(spark, data_dir, size)
    text_cols = feeds.RETAIL_TEXT
    agg = batched.groupBy("batch_id").agg(*[F.max(peculiarity_score(F.col(c))).alias(c) for c in text_cols])
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).alias("pcidx")) for c in text_cols]
    return agg.select("batch_id", F.inline(F.array(*entries)))


def profile_long(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Whole profile of every shop-feed batch as (batch, column, metric, value)."""
    return _profile_long(_retail_batches(spark, data_dir, size), profile_spec("onlineretail"))


def profile_wide(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """One 42-feature row per meter-feed batch, columns in feature order."""
    spec = profile_spec("household")
    wide = _profile_wide(batched_feed(spark, data_dir, "household", size, None), spec)
    return wide.select("batch_id", *spec.feature_names())


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiled columns and metrics of each feed, numbered in feature order."""
    not_profiled = {"reading_id", "unit_id", "ingest_ts", "line_no", "meter_id", "event_ts"}
    rows = []
    for dataset, spec in FEEDS.items():
        # The files' own schemas, not the declared ones: a missing column is noticed here.
        loaded = spec.loader(spark.read.parquet(f"{data_dir}/{spec.table}.parquet"))
        profiled = ProfileSpec.from_schema(loaded.schema, exclude=sorted(not_profiled))
        idx = 0
        for column, kind in profiled.columns:
            for metric in NUMERIC_METRICS if kind == "numeric" else TEXT_METRICS:
                rows.append((dataset, column, kind, metric, idx, f"{column}_{metric}"))
                idx += 1
    schema = T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("feature", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def roll_up_profiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sensor profile per day, month and overall, for each unit and the whole fleet.

    The store keeps a partial profile per unit and ingest day.  Only days it
    lacks are read; every level is answered from the store alone.
    """
    folder = store or scratch_dir(spark, "unit-day-partials")
    rows = read_table(spark, data_dir, "sensor_readings").withColumn("ingest_day", utc_day("ingest_ts"))
    if exists(spark, folder):
        rows = rows.join(spark.read.parquet(folder).select("ingest_day").distinct(), "ingest_day", "left_anti")
    partial_profiles(rows, SENSOR_MEASURES, ["ingest_day", "unit_id"]).write.mode("append").parquet(folder)

    return rolled_up(spark.read.parquet(folder).withColumnRenamed("ingest_day", "period_start"))


def rolled_up(days: DataFrame) -> DataFrame:
    """Profiles per day, month and overall, for each unit and the whole fleet.

    ``days`` holds one partial per day (``period_start``), unit and column.  Each
    level is merged from the one below it, so that the many sketches of days are
    not copied for every level.
    """
    keys = ["period_start", "unit_id"]
    levels = []
    for daily in (days, materialize(merge_partials(days.withColumn("unit_id", F.lit(None).cast("long")), keys))):
        monthly = materialize(merge_partials(daily.withColumn("period_start", F.trunc("period_start", "month")), keys))
        overall = merge_partials(monthly.withColumn("period_start", F.lit(None).cast("date")), keys)
        levels += [part.withColumn("level", F.lit(level)) for level, part in (("day", daily), ("month", monthly), ("all", overall))]
    return finished(reduce(DataFrame.unionByName, levels), ["level", *keys])


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every sensor measurement per UTC day of reading time."""
    raw = read_table(spark, data_dir, "sensor_readings")
    keyed = raw.withColumn("day", utc_day("reading_ts"))
    return column_stats(keyed, SENSOR_MEASURES, ["day"])


def unit_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily profile of every compressor unit."""
    raw = read_table(spark, data_dir, "sensor_readings")
    keyed = raw.withColumn("day", utc_day("reading_ts"))
    return column_stats(keyed, SENSOR_MEASURES, ["unit_id", "day"])


def profile_grid(spark: SparkSession, data_dir: str, sizes=GRID_SIZES) -> DataFrame:
    """Profiles of all three feeds at several batch sizes, in one job."""
    parts = []
    size_array = F.array(*[F.lit(s) for s in sizes])
    for dataset in FEEDS:
        spec = profile_spec(dataset)
        ranked = ranked_feed(spark, data_dir, dataset)
        multi = ranked.withColumn("batch_size", F.explode(size_array)).withColumn(
            "batch_id", (F.col("_rank0") / F.col("batch_size")).cast("long")
        )
        wide = _profile_wide(multi, spec, ["batch_size", "batch_id"])
        long = wide_to_long(wide, spec, ["batch_size", "batch_id"])
        parts.append(long.select(F.lit(dataset).alias("dataset"), F.col("batch_size").cast("int"), "batch_id", "column", "metric", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views by name) for the profiling queries.
_SENSOR_BATCHES_SQL = (
    "SELECT *, (row_number() OVER (ORDER BY ingest_ts, reading_id) - 1) // 100 AS batch_id, "
    "(row_number() OVER (ORDER BY ingest_ts, reading_id) - 1) % 100 AS row_idx FROM sensor_readings"
)

SENSOR_COMPLETENESS_SQL = f"WITH b AS ({_SENSOR_BATCHES_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST(batch_id AS BIGINT) AS batch_id, '{m}' AS \"column\", "
    f"count({m})::DOUBLE / count(*) AS completeness FROM b GROUP BY batch_id"
    for m in SENSOR_MEASURES
)

SENSOR_NUMERIC_PROFILE_SQL = f"WITH b AS ({_SENSOR_BATCHES_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST(batch_id AS BIGINT) AS batch_id, '{m}' AS \"column\", max({m}) AS max, avg({m}) AS mean, "
    f"min({m}) AS min, stddev_samp({m}) AS stddev FROM b GROUP BY batch_id"
    for m in SENSOR_MEASURES
)

SENSOR_FIRST_BATCHES_SQL = (
    f"SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(row_idx AS BIGINT) AS row_idx, reading_id "
    f"FROM ({_SENSOR_BATCHES_SQL}) WHERE batch_id < 200"
)

SENSOR_BATCH_SPAN_SQL = f"""
WITH k AS ({_SENSOR_BATCHES_SQL}),
g AS (SELECT batch_id, count(*) AS n_rows, max(row_idx) AS last_idx FROM k GROUP BY batch_id),
s AS (
  SELECT g.batch_id, g.n_rows, f.reading_ts AS first_ts, l.reading_ts AS last_ts
  FROM g JOIN k f ON f.batch_id = g.batch_id AND f.row_idx = 0
         JOIN k l ON l.batch_id = g.batch_id AND l.row_idx = g.last_idx
)
SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(n_rows AS BIGINT) AS n_rows, first_ts, last_ts,
  CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0) AS BIGINT) AS span_seconds,
  CAST(((floor((epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0) % 86400) + 86400) % 86400 AS BIGINT) AS batch_time
FROM s
"""

_RETAIL_LOADED_SQL = (
    "SELECT line_no, TRY_CAST(invoice_no AS DOUBLE) AS invoice_no, stock_code, description, quantity, "
    "unit_price, country, (row_number() OVER (ORDER BY line_no) - 1) // 100 AS batch_id FROM retail_lines"
)

RETAIL_DISTINCT_RATIO_SQL = f"WITH b AS ({_RETAIL_LOADED_SQL}) " + " UNION ALL ".join(
    f"SELECT CAST(batch_id AS BIGINT) AS batch_id, '{c}' AS \"column\", "
    f"count(DISTINCT {c})::DOUBLE / count(*) AS distinct_ratio FROM b GROUP BY batch_id"
    for c in ("invoice_no", "stock_code", "description", "quantity", "unit_price", "country")
)


def _day_profile_sql(keys: str, day_expr: str, day_name: str) -> str:
    return " UNION ALL ".join(
        f"SELECT {keys}{day_expr} AS {day_name}, '{m}' AS \"column\", CAST(count(*) AS BIGINT) AS n_rows, "
        f"count({m})::DOUBLE / count(*) AS completeness, count(DISTINCT {m})::DOUBLE / count(*) AS distinct_ratio, "
        f"min({m}) AS min, max({m}) AS max, avg({m}) AS mean, stddev_samp({m}) AS stddev "
        f"FROM sensor_readings GROUP BY ALL"
        for m in SENSOR_MEASURES
    )


SENSOR_DAILY_PROFILE_SQL = _day_profile_sql("", "CAST(timezone('UTC', reading_ts) AS DATE)", "day")
SENSOR_UNIT_DAY_PROFILE_SQL = _day_profile_sql("unit_id, ", "CAST(timezone('UTC', reading_ts) AS DATE)", "day")

RETAIL_BATCH_COUNTS_SQL = """
SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT (row_number() OVER (ORDER BY line_no) - 1) // 100 AS batch_id FROM retail_lines)
GROUP BY batch_id
"""
