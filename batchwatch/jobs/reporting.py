"""Jobs that summarise logged verdicts of validation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwatch.operators import evaluate as ev
from batchwatch.sources.feeds import read_table
from batchwatch.sources import stores
from batchwatch.session import store_dir

LATENCY_SIZES = (100, 1000, 10000)


def _log(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "verdict_log")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp and counted steps of every logged run."""
    out = ev.confusion_counts(_log(spark, data_dir))
    return out.select("run_id", "dataset", "batch_size", "tn", "fp", "fn", "tp", "n_steps")


def confusion_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each confusion cell of a run over all its counted steps."""
    counts = ev.confusion_counts(_log(spark, data_dir))
    return counts.select("run_id", *ev.shares(counts))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each run's 0/1 verdicts."""
    c = ev.confusion_counts(_log(spark, data_dir))
    return c.select("run_id", ev.auc_of(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")).alias("auc"))


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test seconds per step of every run: mean, sd, min, max."""
    t = ev.timing_summary(_log(spark, data_dir))
    cols = [f"{s}_{c}" for c in ("train_time", "test_time") for s in ("avg", "std", "min", "max")]
    return t.select("run_id", *cols)


def dataset_quality_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled detection quality per dataset and batch size, as published."""
    steps = ev.distinct_steps(_log(spark, data_dir))
    pooled = steps.groupBy("dataset", "batch_size").agg(
        F.count_distinct("run_id").alias("n_runs"), *ev.confusion_aggregates()
    )
    return pooled.select("dataset", "batch_size", "n_runs", *ev.rounded_report(pooled))


def latency_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per step: processing seconds beside the batch's time span."""
    return ev.latency_series(_log(spark, data_dir))


def latency_by_batch_size(spark: SparkSession, data_dir: str, sizes=LATENCY_SIZES) -> DataFrame:
    """Mean processing seconds per dataset and step, one column per batch size."""
    steps = ev.distinct_steps(_log(spark, data_dir))
    wide = steps.groupBy("dataset", "step").pivot("batch_size", list(sizes)).agg(F.avg("total_time"))
    return wide.select("dataset", "step", *[F.col(str(s)).alias(f"total_time_{s}") for s in sizes])


def keep_up_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each run's steps that kept up with the data."""
    series = ev.latency_series(_log(spark, data_dir))
    agg = series.groupBy("run_id").agg(
        F.count("keeps_up").alias("n_timed"), F.count_if(F.col("keeps_up")).cast("long").alias("n_keeps_up")
    )
    return agg.withColumn("share", F.when(F.col("n_timed") > 0, F.col("n_keeps_up") / F.col("n_timed")))


def auc_by_error_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection quality of each injected error type per dataset and batch size."""
    return ev.auc_by_error_type(_log(spark, data_dir))


def summarize(verdicts: DataFrame) -> DataFrame:
    """Accuracy (2 decimals) and timing summary of every run."""
    steps = ev.distinct_steps(verdicts)
    agg = steps.groupBy("run_id").agg(
        F.first("dataset").alias("dataset"), F.first("batch_size").alias("batch_size"),
        *ev.confusion_aggregates(), *ev.timing_aggregates(),
    )
    timing = [f"{s}_{c}" for s in ("avg", "std", "min", "max") for c in ("train_time", "test_time")]
    return agg.select("run_id", "dataset", "batch_size", *ev.rounded_report(agg), *timing)


def summarize_results(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Summarise every logged run; write per-run and per-dataset summaries."""
    log = _log(spark, data_dir)
    summary = summarize(log)
    folder = out_dir or store_dir(spark, "summaries")
    stores.write_summaries(summary, folder)
    stores.write_quality_view(dataset_quality_table(spark, data_dir), folder)
    return stores.read_dataset_summaries(spark, folder)


def summary_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write run summaries per run and per dataset, then read the latter back."""
    summary = summarize(_log(spark, data_dir))
    folder = out_dir or store_dir(spark, "summaries-roundtrip")
    stores.write_summaries(summary, folder)
    return stores.read_dataset_summaries(spark, folder)


def results_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store logged results partitioned by dataset and batch size; read them back."""
    log = _log(spark, data_dir)
    folder = out_dir or store_dir(spark, "results-roundtrip")
    return stores.read_run(spark, folder, stores.write_run(log, folder), log.schema)


# Reference SQL (DuckDB) of the verdict-log reports.  Logged repeats are exact
# copies, so DISTINCT rows are the steps.
_STEPS_SQL = "(SELECT DISTINCT * FROM verdict_log)"
_COUNTS_SQL = f"""
SELECT run_id, any_value(dataset) AS dataset, any_value(batch_size) AS batch_size,
  CAST(count(*) FILTER (WHERE ground_truth = 0 AND predictions = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE ground_truth = 0 AND predictions = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE ground_truth = 1 AND predictions = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE ground_truth = 1 AND predictions = 1) AS BIGINT) AS tp,
  CAST(count(*) FILTER (WHERE predictions IS NOT NULL AND ground_truth IN (0, 1)) AS BIGINT) AS n_steps
FROM {_STEPS_SQL} GROUP BY run_id
"""
CONFUSION_COUNTS_SQL = _COUNTS_SQL
CONFUSION_SHARES_SQL = f"""
SELECT run_id,
  CASE WHEN n_steps > 0 THEN tn::DOUBLE / n_steps END AS tn_share,
  CASE WHEN n_steps > 0 THEN fp::DOUBLE / n_steps END AS fp_share,
  CASE WHEN n_steps > 0 THEN fn::DOUBLE / n_steps END AS fn_share,
  CASE WHEN n_steps > 0 THEN tp::DOUBLE / n_steps END AS tp_share
FROM ({_COUNTS_SQL})
"""
ROC_AUC_SQL = f"""
SELECT run_id, CASE WHEN tp + fn > 0 AND tn + fp > 0
  THEN (tp::DOUBLE / (tp + fn) + tn::DOUBLE / (tn + fp)) / 2 END AS auc
FROM ({_COUNTS_SQL})
"""
TIMING_SUMMARY_SQL = f"""
SELECT run_id, avg(train_time) AS avg_train_time, stddev_samp(train_time) AS std_train_time,
  min(train_time) AS min_train_time, max(train_time) AS max_train_time,
  avg(test_time) AS avg_test_time, stddev_samp(test_time) AS std_test_time,
  min(test_time) AS min_test_time, max(test_time) AS max_test_time
FROM {_STEPS_SQL} GROUP BY run_id
"""
LATENCY_SERIES_SQL = f"""
SELECT run_id, step, dataset, batch_size, total_time, batch_time, total_time <= batch_time AS keeps_up
FROM {_STEPS_SQL}
"""
KEEP_UP_SHARE_SQL = f"""
SELECT run_id, CAST(count(keeps_up) AS BIGINT) AS n_timed,
  CAST(count(*) FILTER (WHERE keeps_up) AS BIGINT) AS n_keeps_up,
  CASE WHEN count(keeps_up) > 0 THEN (count(*) FILTER (WHERE keeps_up))::DOUBLE / count(keeps_up) END AS share
FROM ({LATENCY_SERIES_SQL}) GROUP BY run_id
"""
LATENCY_BY_BATCH_SIZE_SQL = f"""
SELECT dataset, step,
  avg(total_time) FILTER (WHERE batch_size = 100) AS total_time_100,
  avg(total_time) FILTER (WHERE batch_size = 1000) AS total_time_1000,
  avg(total_time) FILTER (WHERE batch_size = 10000) AS total_time_10000
FROM {_STEPS_SQL} GROUP BY dataset, step
"""
AUC_BY_ERROR_TYPE_SQL = f"""
WITH s AS (SELECT * FROM {_STEPS_SQL} WHERE predictions IS NOT NULL),
pos AS (
  SELECT dataset, batch_size, error_type, CAST(count(*) AS BIGINT) AS n_pos,
    count(*) FILTER (WHERE predictions = 1) AS flagged
  FROM s WHERE error_type IS NOT NULL GROUP BY ALL
), neg AS (
  SELECT dataset, batch_size, CAST(count(*) FILTER (WHERE ground_truth = 0) AS BIGINT) AS n_neg,
    count(*) FILTER (WHERE ground_truth = 0 AND predictions = 0) AS clear
  FROM s GROUP BY ALL
)
SELECT pos.dataset, pos.batch_size, pos.error_type, n_pos, coalesce(n_neg, 0) AS n_neg,
  flagged::DOUBLE / n_pos AS tpr,
  CASE WHEN n_neg > 0 THEN clear::DOUBLE / n_neg END AS tnr,
  (flagged::DOUBLE / n_pos + CASE WHEN n_neg > 0 THEN clear::DOUBLE / n_neg END) / 2 AS auc
FROM pos LEFT JOIN neg USING (dataset, batch_size)
"""
# k / n rounded half away from zero to 2 decimals, in integer arithmetic.
_R2 = "CASE WHEN {n} > 0 THEN ((200 * {k} + {n}) // (2 * {n}))::DOUBLE / 100 END"
DATASET_QUALITY_SQL = f"""
WITH c AS (
  SELECT dataset, batch_size, CAST(count(DISTINCT run_id) AS BIGINT) AS n_runs,
    count(*) FILTER (WHERE ground_truth = 0 AND predictions = 0) AS tn,
    count(*) FILTER (WHERE ground_truth = 0 AND predictions = 1) AS fp,
    count(*) FILTER (WHERE ground_truth = 1 AND predictions = 0) AS fn,
    count(*) FILTER (WHERE ground_truth = 1 AND predictions = 1) AS tp
  FROM {_STEPS_SQL} GROUP BY ALL
)
SELECT dataset, batch_size, n_runs,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
    ((200 * (tp * (tn + fp) + tn * (tp + fn)) + 2 * (tp + fn) * (tn + fp)) // (4 * (tp + fn) * (tn + fp)))::DOUBLE / 100
  END AS roc,
  {_R2.format(k='tn', n='(tn + fp + fn + tp)')} AS tn,
  {_R2.format(k='fp', n='(tn + fp + fn + tp)')} AS fp,
  {_R2.format(k='fn', n='(tn + fp + fn + tp)')} AS fn,
  {_R2.format(k='tp', n='(tn + fp + fn + tp)')} AS tp
FROM c
"""
