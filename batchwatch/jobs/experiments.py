"""End-to-end validation experiments: batch, profile, corrupt, judge, write.

A run takes a feed by name, a batch size and the error types to inject.
Unknown feeds and error types a feed cannot take are refused before any
work.  Results are written to a store partitioned by dataset and batch size;
a run returns its own rows only, and a rerun replaces only what it computed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day, utc_hour
from batchwatch.jobs.common import batched_feed, profile_spec
from batchwatch.operators import batching, corrupt
from batchwatch.operators import evaluate as ev
from batchwatch.operators.corrupt import Corruption
from batchwatch.operators.forest import flag
from batchwatch.plans.daily import number_days
from batchwatch.plans.sensitivity import flagged_by_share
from batchwatch.plans.walk_forward import Detector, Experiment, backtest as _backtest, backtest_accepted, backtest_inputs, judge
from batchwatch.session import scratch_dir, store_dir
from batchwatch.sources import stores
from batchwatch.sources.feeds import FEEDS, feed_spec, load_feed, read_table
from batchwatch.sources.feeds import load_meter as _load_meter

GRID_SIZES = (100, 1000, 10000)
RESULT_COLUMNS = [
    "step", "batch_id", "error_type", "ground_truth", "score", "threshold", "prediction",
    "span_seconds", "batch_time", "train_time", "test_time", "total_time",
]


def _experiment(error_types, seed, max_history=None, levels=()) -> Experiment:
    return Experiment(
        detector=Detector(max_history=max_history, levels=levels),
        corruption=Corruption(error_types=tuple(error_types), seed=seed),
    )


def _check(dataset: str, error_types) -> None:
    spec = feed_spec(dataset)
    corrupt.check_error_types(error_types, spec.numeric_cols, spec.text_cols)


def run_backtest(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    size: int = 100,
    error_types=None,
    seed: int = 1,
    max_batches: int | None = 200,
    max_history: int | None = None,
    levels: tuple[float, ...] = (),
    kind: str = "parquet",
) -> DataFrame:
    """Results of one walk-forward run (not yet written)."""
    spec = feed_spec(dataset)
    types = tuple(error_types) if error_types is not None else spec.error_types
    _check(dataset, types)
    return _backtest(
        batched_feed(spark, data_dir, dataset, size, max_batches, kind), profile_spec(dataset),
        _experiment(types, seed, max_history, levels), time_col=spec.time_col, max_group_rows=size,
    )


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    size: int = 100,
    error_types=None,
    seed: int = 1,
    out_dir: str | None = None,
    max_batches: int | None = 200,
) -> DataFrame:
    """Run one configuration, write its results, and return them.

    The first ``max_batches`` batches are used, or all if it is None.
    """
    results = run_backtest(spark, data_dir, dataset, size, error_types, seed, max_batches=max_batches)
    results = results.select(F.lit(dataset).alias("dataset"), F.lit(size).alias("batch_size"), *RESULT_COLUMNS)
    return _written(spark, results, out_dir, [(dataset, size)]).select(*RESULT_COLUMNS)


def _written(spark: SparkSession, results: DataFrame, out_dir: str | None, covers: list[tuple[str, int]]) -> DataFrame:
    """Add a run to the results store and continue from its stored rows."""
    folder = out_dir or store_dir(spark, "results")
    return stores.read_run(spark, folder, stores.write_run(results, folder, covers), results.schema)


def run_experiment_sensor(spark: SparkSession, data_dir: str, size: int = 100, error_types=(0, 1, 2, 3), seed: int = 1) -> DataFrame:
    """End-to-end run on the compressor sensor feed (error types 0-3)."""
    return run_experiment(spark, data_dir, "metropt3", size, error_types, seed)


def run_experiment_meter(spark: SparkSession, data_dir: str, size: int = 100, error_types=(0, 1, 2, 3), seed: int = 1) -> DataFrame:
    """End-to-end run on the household meter feed (error types 0-3)."""
    return run_experiment(spark, data_dir, "household", size, error_types, seed)


def run_experiment_retail(spark: SparkSession, data_dir: str, size: int = 100, error_types=(0, 1, 2, 3, 4, 5), seed: int = 1) -> DataFrame:
    """End-to-end run on the shop invoice feed (error types 0-5)."""
    return run_experiment(spark, data_dir, "onlineretail", size, error_types, seed)


def grid_results(
    spark: SparkSession, data_dir: str, sizes=GRID_SIZES, seed: int = 1, max_batches: int | None = 200
) -> DataFrame:
    """All feeds at all batch sizes; each feed is numbered once for its sizes.

    Every combination equals the single run of that feed and size.
    """
    parts = []
    for dataset, spec in FEEDS.items():
        loaded = load_feed(spark, data_dir, dataset)
        if max_batches is not None:
            loaded = batching.leading_rows(loaded, spec.order_cols, max(sizes) * max_batches)
        ranked = batching.number_rows(loaded, spec.order_cols, "_rank0", spec.copies_possible)
        for size in sizes:
            kept = ranked if max_batches is None else ranked.where(F.col("_rank0") < size * max_batches)
            batched = (
                kept.withColumn("batch_id", (F.col("_rank0") / F.lit(size)).cast("long"))
                .withColumn("row_idx", F.pmod(F.col("_rank0"), F.lit(size)).cast("long"))
                .drop("_rank0")
            )
            res = _backtest(
                batched, profile_spec(dataset), _experiment(spec.error_types, seed),
                time_col=spec.time_col, max_group_rows=size,
            )
            parts.append(res.select(F.lit(dataset).alias("dataset"), F.lit(size).alias("batch_size"), *RESULT_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def run_experiment_grid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 1, max_batches: int | None = 200
) -> DataFrame:
    """Run the nine configurations in one job, write them partitioned and return them."""
    covers = [(dataset, size) for dataset in FEEDS for size in GRID_SIZES]
    return _written(spark, grid_results(spark, data_dir, seed=seed, max_batches=max_batches), out_dir, covers)


def experiment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 1) -> DataFrame:
    """Run the grid and summarise accuracy per dataset and batch size."""
    folder = out_dir or scratch_dir(spark, "grid-report")
    grid = run_experiment_grid(spark, data_dir, f"{folder}/results", seed)
    counts = grid.groupBy("dataset", "batch_size").agg(
        *ev.confusion_aggregates("ground_truth", "prediction"), F.avg("total_time").alias("avg_total_time")
    )
    report = counts.where(F.col("n_steps") > 0).select(
        "dataset", "batch_size", "n_steps", *ev.rounded_report(counts), "avg_total_time"
    )
    (report.repartition("dataset").write.mode("overwrite").partitionBy("dataset")
        .option("header", True).csv(f"{folder}/summary_by_dataset"))
    return spark.read.schema(report.schema).option("header", True).csv(f"{folder}/summary_by_dataset").select(*report.columns)


def run_experiment_csv(
    spark: SparkSession, csv_dir: str, size: int = 100, seed: int = 1, out_dir: str | None = None, datasets: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Run the feeds over every batch straight from the CSV files in ``csv_dir``.

    Verdicts equal those of the same run on Parquet tables.  Two columns
    describe each tested batch before injection: ``completeness``, the share of
    its profiled cells that are not NULL, and ``peculiarity``, the highest of
    its text values (NULL for feeds without text).
    """
    parts = []
    for dataset in datasets:
        metrics = [metric for _, metric in profile_spec(dataset).features()]
        found = lambda name: F.array(*[F.get("features", i) for i, metric in enumerate(metrics) if metric == name])
        complete = F.aggregate(found("completeness"), F.lit(0.0), lambda a, x: a + x) / metrics.count("completeness")
        peculiar = F.array_max(found("pcidx")) if "pcidx" in metrics else F.lit(None)
        results = run_backtest(spark, csv_dir, dataset, size, seed=seed, max_batches=None, kind="csv")
        parts.append(results.select(
            F.lit(dataset).alias("dataset"), F.lit(size).alias("batch_size"), "step", "batch_id", complete.alias("completeness"),
            peculiar.cast("double").alias("peculiarity"), *[c for c in RESULT_COLUMNS[2:] if not c.endswith("_time") or c == "batch_time"],
        ))
    results = reduce(DataFrame.unionByName, parts)
    return _written(spark, results, out_dir or store_dir(spark, "csv-results"), [(dataset, size) for dataset in datasets]).drop("batch_size")


def choose_contamination(
    spark: SparkSession, data_dir: str, size: int = 100, levels: tuple[float, ...] = (0.01, 0.05, 0.1, 0.2), seed: int = 1,
    datasets: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """How many corrupted and clean batches of each feed are flagged at several contaminations.

    Each model is fitted once; every level's cut-off is read off its training
    scores.  All batches are used.
    """
    parts = []
    for dataset in datasets:
        steps = run_backtest(spark, data_dir, dataset, size, seed=seed, max_batches=None, levels=tuple(levels))
        each = F.explode(F.arrays_zip(F.array(*map(F.lit, map(float, levels))).alias("level"), F.col("level_thresholds").alias("cut")))
        judged = steps.select(F.lit(dataset).alias("dataset"), "ground_truth", "score", each.alias("at"))
        parts.append(judged.select("dataset", "ground_truth", "score", F.col("at.level").alias("contamination"), F.col("at.cut").alias("cut")))
    flagged = reduce(DataFrame.unionByName, parts).withColumn("prediction", flag("score", "cut"))
    counts = flagged.groupBy("dataset", "contamination").agg(*ev.confusion_aggregates("ground_truth", "prediction"))
    cells = ["tn", "fp", "fn", "tp"]
    return counts.select("dataset", "contamination", "n_steps", *cells, ev.auc_of(*map(F.col, ("tp", "fp", "fn", "tn"))).alias("roc"))


def detection_limit(
    spark: SparkSession, data_dir: str, error_types: Sequence[int] = (0, 1, 2, 3, 4, 5), percents: Sequence[int] = (0, 1, 5, 10, 20, 50), seed: int = 1
) -> DataFrame:
    """How many days of shop lines are flagged per kind of error and share of damaged lines."""
    lines = load_feed(spark, data_dir, "onlineretail").withColumn("day", utc_day("event_ts"))
    return flagged_by_share(lines, profile_spec("onlineretail"), "day", ["line_no"], error_types, percents, Detector(), seed)


DELIVERIES = {
    "metropt3": ("ingest_ts", ("reading_id", "ingest_ts")), "household": ("event_ts", ("line_no",)), "onlineretail": ("event_ts", ("line_no",)),
}
"""The time that places a feed's rows in a day, and the columns that tell its rows apart."""


def compare_detectors(
    spark: SparkSession, data_dir: str, neighbours: int = 5, seed: int = 1, out_dir: str | None = None, datasets: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Judge the same daily batches by isolation forest and by distance to their nearest neighbours.

    Some days are damaged first, as in the other experiments.  The verdicts are
    stored in ``out_dir``, and beside them in ``summary`` each detector's
    confusion counts and ROC AUC per feed.
    """
    folder = out_dir or scratch_dir(spark, "detectors")
    parts = []
    for dataset in datasets:
        time, row_keys = DELIVERIES[dataset]
        spec = profile_spec(dataset)
        rows = load_feed(spark, data_dir, dataset).withColumn("day", utc_day(time)).where("day IS NOT NULL")
        days = number_days(rows.select("day").distinct(), "day").withColumnRenamed("day_index", "batch_id")
        exp = Experiment(corruption=Corruption(error_types=feed_spec(dataset).error_types, seed=seed), exact_distinct=True)
        inputs = backtest_inputs(rows.join(days, "day"), spec, exp, row_keys=row_keys)
        verdicts = inputs.tests.join(days, "batch_id").select("batch_id", F.lit(dataset).alias("dataset"), "day", "n_rows", "error_type", "ground_truth")
        for name, detector in (("forest", Detector()), ("neighbour", Detector(neighbours=neighbours))):
            judged = judge(inputs.clean, inputs.tests, spec.feature_names(), detector)
            own = [F.col(c).alias(f"{name}_{c}") for c in ("score", "threshold", "prediction")]
            verdicts = verdicts.join(judged.select("batch_id", *own), "batch_id")
        parts.append(verdicts.drop("batch_id", "forest_score", "forest_threshold"))
    reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{folder}/verdicts")
    verdicts = spark.read.parquet(f"{folder}/verdicts")
    each = F.inline(F.array(*[F.struct(F.lit(n).alias("detector"), F.col(f"{n}_prediction").alias("prediction")) for n in ("forest", "neighbour")]))
    counts = verdicts.select("dataset", "ground_truth", each).groupBy("dataset", "detector").agg(*ev.confusion_aggregates("ground_truth", "prediction"))
    counts = counts.select("dataset", "detector", "tn", "fp", "fn", "tp", ev.auc_of(*map(F.col, ("tp", "fp", "fn", "tn"))).alias("roc"))
    counts.write.mode("overwrite").parquet(f"{folder}/summary")
    return verdicts


def verdict_latency_by_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 1) -> DataFrame:
    """Measured seconds of training and judging against the time span of the batches judged.

    The grid runs over every batch; its times include profiling.
    """
    return mean_latency(run_experiment_grid(spark, data_dir, out_dir or store_dir(spark, "latency-results"), seed, max_batches=None))


def mean_latency(steps: DataFrame) -> DataFrame:
    """Mean times and spans per dataset and batch size, and the steps that kept up with the data.

    A NULL span is left out of the means and never keeps up.
    """
    means = {f"avg_{c}": F.avg(c) for c in ("train_time", "test_time")}
    spans = {f"avg_{c}": F.avg(c) for c in ("span_seconds", "batch_time")}
    found = steps.groupBy("dataset", "batch_size").agg(
        F.count("*").alias("n_steps"), *(v.alias(k) for k, v in (means | spans).items()),
        F.count_if(F.col("total_time") <= F.col("batch_time")).alias("n_keeps_up"),
    )
    total = (F.col("avg_train_time") + F.col("avg_test_time")).alias("avg_total_time")
    return found.select("dataset", "batch_size", "n_steps", *means, total, *spans, "n_keeps_up")


def backtest(spark: SparkSession, data_dir: str, error_types=(0, 1, 2, 3), seed: int = 1) -> DataFrame:
    """Backtest of the meter feed with one batch per UTC hour of event time."""
    spec = feed_spec("household")
    _check("household", error_types)
    loaded = _load_meter(read_table(spark, data_dir, "meter_readings")).where(F.col("event_ts").isNotNull())
    keyed = loaded.withColumn("hour", utc_hour("event_ts"))
    hours = keyed.select("hour").distinct()
    # One row per hour with rows: numbering them needs their order only.
    numbered = hours.withColumn("batch_id", (F.row_number().over(Window.orderBy("hour")) - 1).cast("long"))
    batched = keyed.join(numbered, "hour")
    res = _backtest(
        batched, profile_spec("household"), _experiment(error_types, seed),
        row_keys=("line_no",), max_group_rows=None,
    )
    return res.join(numbered, "batch_id").select(
        "hour", "batch_id", "n_rows", "ground_truth", "error_type", "score", "threshold", "prediction"
    )


def backtest_sliding_history(spark: SparkSession, data_dir: str, size: int = 100, max_history: int = 50, seed: int = 1) -> DataFrame:
    """Sensor backtest judged against only the most recent ``max_history`` batches."""
    res = run_backtest(spark, data_dir, "metropt3", size, (0, 1, 2, 3), seed, max_batches=None, max_history=max_history)
    return res.select("step", "batch_id", "history_size", "error_type", "ground_truth", "score", "threshold", "prediction")


def backtest_accepted_history(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1, max_batches: int | None = 200
) -> DataFrame:
    """Sensor backtest whose history admits only batches the detector accepted."""
    batched = batched_feed(spark, data_dir, "metropt3", size, max_batches)
    exp = _experiment((0, 1, 2, 3), seed)
    inputs = backtest_inputs(batched, profile_spec("metropt3"), exp, max_group_rows=size)
    verdicts = backtest_accepted(inputs.clean, inputs.tests, exp.detector)
    info = inputs.plan.select("batch_id", "ground_truth", "error_type")
    return verdicts.join(info, "batch_id").select(
        (F.col("batch_id") - exp.detector.warmup).cast("int").alias("step"),
        "batch_id", "history_size", "error_type", "ground_truth", "score", "threshold", "prediction",
    )


def guarded_backtest(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1, max_batches: int | None = 200
) -> DataFrame:
    """Sensor backtest that also flags features constant in history that changed."""
    res = run_backtest(spark, data_dir, "metropt3", size, (0, 1, 2, 3), seed, max_batches)
    return res.select(
        "step", "batch_id", "error_type", "ground_truth", "n_constant_violations",
        F.col("prediction").alias("forest_prediction"),
        F.when((F.col("prediction") == 1) | (F.col("n_constant_violations") > 0), 1).otherwise(0).alias("prediction"),
    )


def error_type_sweep(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 1, max_batches: int | None = 200
) -> DataFrame:
    """Shop-feed backtest once per error type, all sharing clean history and forests."""
    spec = feed_spec("onlineretail")
    batched = batched_feed(spark, data_dir, "onlineretail", size, max_batches)
    runs = [({"run_error_type": e}, Corruption(error_types=(e,), seed=seed)) for e in spec.error_types]
    res = _backtest(batched, profile_spec("onlineretail"), Experiment(), max_group_rows=size, runs=runs)
    return res.select(
        F.col("run_error_type").cast("int").alias("error_type"), "step", "batch_id",
        "ground_truth", "score", "threshold", "prediction",
    )


def backtest_by_unit(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Backtest of every compressor unit over its own ingest days, in one job."""
    loaded = load_feed(spark, data_dir, "metropt3").withColumn("ingest_day", utc_day("ingest_ts"))
    days = loaded.groupBy("unit_id", "ingest_day").agg(F.count(F.lit(1)).alias("_n"))
    # One window partition per unit, holding one row per day of that unit.
    numbered = days.withColumn(
        "batch_id", (F.row_number().over(Window.partitionBy("unit_id").orderBy("ingest_day")) - 1).cast("long")
    ).drop("_n")
    batched = loaded.join(numbered, ["unit_id", "ingest_day"])
    res = _backtest(
        batched, profile_spec("metropt3"), _experiment((0, 1, 2, 3), seed),
        series_cols=["unit_id"], time_col="event_ts", position=F.struct("ingest_ts", "reading_id"),
        row_keys=("reading_id", "ingest_ts"), max_group_rows=None,
    )
    return res.join(numbered, ["unit_id", "batch_id"]).select(
        "unit_id", "ingest_day", "batch_id", "n_rows", "error_type", "ground_truth", "score", "threshold",
        "prediction", "span_seconds", "batch_time",
    )
