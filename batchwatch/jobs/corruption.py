"""Jobs that plan and inject errors into the shop feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwatch.jobs.common import batched_feed, profile_spec
from batchwatch.operators import corrupt
from batchwatch.operators.corrupt import Corruption
from batchwatch.operators.profile import profile_long as _profile_long
from batchwatch.sources.feeds import RETAIL_NUMERIC, RETAIL_TEXT, feed_spec

_VALUES = ("invoice_no", "stock_code", "description", "quantity", "unit_price", "country")


def _batches(spark, data_dir, size):
    return batched_feed(spark, data_dir, "onlineretail", size, None)


def planned_rows(
    batched: DataFrame,
    cfg: Corruption,
    size: int,
    everything: bool = False,
    series_cols=(),
) -> tuple[DataFrame, DataFrame]:
    """The plan of a batched feed and its rows with the plan and ``chosen`` flag."""
    counts = batched.groupBy(*series_cols, "batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    plan = corrupt.corruption_plan(counts, cfg, series_cols, everything=everything)
    rows = batched.join(plan.drop("n_rows"), [*series_cols, "batch_id"], "left").join(
        counts, [*series_cols, "batch_id"]
    )
    rows = rows.withColumn("n_corrupt", F.coalesce("n_corrupt", F.lit(0)))
    return plan, corrupt.choose_rows(rows, cfg, series_cols, max_group_rows=size)


def corruption_plan(spark: SparkSession, data_dir: str, size: int = 100, error_types=(0, 1, 2, 3, 4, 5), seed: int = 1) -> DataFrame:
    """Per test batch of the shop feed: corrupted or not, with which type, in how many rows."""
    spec = feed_spec("onlineretail")
    corrupt.check_error_types(error_types, spec.numeric_cols, spec.text_cols)
    cfg = Corruption(error_types=tuple(error_types), seed=seed)
    counts = _batches(spark, data_dir, size).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return corrupt.corruption_plan(counts, cfg)


def corruption_rows(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """The rows that receive the error in every corrupted batch of the plan."""
    cfg = Corruption(seed=seed)
    _, rows = planned_rows(_batches(spark, data_dir, size), cfg, size)
    return rows.where("chosen").select("batch_id", "row_idx", "line_no")


def _inject_one(spark, data_dir, error_type: int, size: int, seed: int) -> DataFrame:
    corrupt.check_error_types([error_type], RETAIL_NUMERIC, RETAIL_TEXT)
    cfg = Corruption(error_types=(error_type,), seed=seed)
    _, rows = planned_rows(_batches(spark, data_dir, size), cfg, size, everything=True)
    return corrupt.inject(rows, RETAIL_NUMERIC, RETAIL_TEXT, cfg)


def _select(df: DataFrame, *diagnostics: str) -> DataFrame:
    return df.select("batch_id", "row_idx", "line_no", F.col("chosen").alias("corrupted"), *diagnostics, *_VALUES)


def inject_nulls(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 0 in every batch: random fields of chosen rows become NULL."""
    return _select(_inject_one(spark, data_dir, 0, size, seed), "n_changed")


def inject_sentinels(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 1 in every batch: random fields of chosen rows get placeholders."""
    return _select(_inject_one(spark, data_dir, 1, size, seed), "n_changed")


def inject_gaussian(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 2 in every batch: numeric fields redrawn far out in the batch's distribution."""
    return _select(_inject_one(spark, data_dir, 2, size, seed), "n_changed")


def swap_numeric(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 3 in every batch: two numeric fields of chosen rows exchanged."""
    return _select(_inject_one(spark, data_dir, 3, size, seed), "swapped")


def swap_text(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 4 in every batch: two text fields of chosen rows exchanged."""
    return _select(_inject_one(spark, data_dir, 4, size, seed), "swapped")


def inject_typos(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Error type 5 in every batch: one keyboard-neighbour typo per chosen row."""
    return _select(_inject_one(spark, data_dir, 5, size, seed), "typo_column", "changed")


def typo_change_count(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Per batch: rows chosen for a typo and how many values it really changed."""
    typos = inject_typos(spark, data_dir, size, seed)
    changed = F.col("changed")
    return typos.groupBy("batch_id").agg(
        F.count_if("corrupted").cast("int").alias("n_chosen"),
        F.count_if(changed).cast("int").alias("n_changed"),
        *[F.count_if(changed & (F.col("typo_column") == c)).cast("int").alias(f"n_by_column_{c}") for c in RETAIL_TEXT],
    )


def corrupted_rows(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The plan and the shop feed with planned errors applied."""
    cfg = Corruption(seed=seed)
    plan, rows = planned_rows(_batches(spark, data_dir, size), cfg, size)
    return plan, corrupt.inject(rows, RETAIL_NUMERIC, RETAIL_TEXT, cfg)


def corrupt_batches(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """The shop feed with the plan applied: chosen rows of planned batches corrupted."""
    _, rows = corrupted_rows(spark, data_dir, size, seed)
    return rows.select("batch_id", "row_idx", "line_no", "error_type", F.col("chosen").alias("corrupted"), *_VALUES)


def corrupted_profiles(spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1) -> DataFrame:
    """Profiles of every test batch after corruption, with the plan's labels."""
    plan, rows = corrupted_rows(spark, data_dir, size, seed)
    tested = rows.where(F.col("batch_id") >= 11)
    long = _profile_long(tested, profile_spec("onlineretail"))
    labels = plan.select("batch_id", "ground_truth", "error_type")
    return long.join(labels, "batch_id").select("batch_id", "ground_truth", "error_type", "column", "metric", "value")


def _u_sql(purpose: str) -> str:
    from batchwatch.functions.keyed_random import keyed_uniform_sql

    return keyed_uniform_sql(1, purpose, "batch_id")


# Reference SQL (DuckDB) of the default shop-feed corruption plan (seed 1).
RETAIL_CORRUPTION_PLAN_SQL = f"""
WITH b AS (
  SELECT (row_number() OVER (ORDER BY line_no) - 1) // 100 AS batch_id FROM retail_lines
), c AS (
  SELECT CAST(batch_id AS BIGINT) AS batch_id, CAST(count(*) AS BIGINT) AS n_rows FROM b GROUP BY batch_id
), d AS (
  SELECT batch_id, n_rows, {_u_sql('batch')} < 0.4 AS hit, {_u_sql('type')} AS u_type, {_u_sql('rows')} AS u_rows
  FROM c WHERE batch_id >= 11
)
SELECT batch_id, n_rows,
  CAST(CASE WHEN hit THEN 1 ELSE 0 END AS INTEGER) AS ground_truth,
  CAST(CASE WHEN hit THEN [0, 1, 2, 3, 4, 5][CAST(floor(u_type * 6) AS BIGINT) + 1] END AS INTEGER) AS error_type,
  CAST(CASE WHEN hit THEN 1 + floor(u_rows * ((n_rows + 9) // 10)) ELSE 0 END AS INTEGER) AS n_corrupt
FROM d
"""
