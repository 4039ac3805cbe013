import pytest
from pyspark.sql import functions as F

from batchwatch.jobs import experiments, monitoring
from batchwatch.jobs.common import batched_feed, profile_spec
from batchwatch.plans.walk_forward import Experiment, backtest
from batchwatch.sources.csv_files import write_csv
from batchwatch.sources.feeds import FEEDS, load_feed, read_table


def test_sensor_run_has_one_row_per_step(spark, tiny_dir, workdir):
    res = experiments.run_experiment(spark, tiny_dir, "metropt3", 100, (0, 1, 2, 3), out_dir=workdir).orderBy("step").collect()
    assert [r["step"] for r in res] == list(range(25 - 11))
    assert all(r["batch_id"] == r["step"] + 11 for r in res)
    assert all(r["prediction"] in (0, 1) and 0 < r["score"] <= 1 for r in res)
    assert all((r["error_type"] is None) == (r["ground_truth"] == 0) for r in res)
    again = experiments.run_experiment(spark, tiny_dir, "metropt3", 100, (0, 1, 2, 3), out_dir=workdir)
    assert again.count() == len(res)
    assert all(r["train_time"] > 0 and r["test_time"] > 0 and r["total_time"] == r["train_time"] + r["test_time"] for r in res)


def test_csv_run_equals_the_run_on_tables(spark, tiny_dir, workdir):
    # Shop lines have text, numbers and times; other feeds only differ in their loaders.
    write_csv(read_table(spark, tiny_dir, "retail_lines"), f"{workdir}/retail_lines.csv")
    found = experiments.run_experiment_csv(spark, workdir, out_dir=f"{workdir}/results", datasets=["onlineretail"]).collect()
    want = {r["batch_id"]: r for r in experiments.run_backtest(spark, tiny_dir, "onlineretail", max_batches=None).collect()}
    own = {r["batch_id"]: r for r in found}
    assert set(own) == set(want) and own
    for b, r in own.items():
        same = ("error_type", "ground_truth", "prediction", "span_seconds", "batch_time")
        assert [r[c] for c in same] == [want[b][c] for c in same]
        assert r["score"] == pytest.approx(want[b]["score"], abs=1e-9) and 0 < r["completeness"] <= 1 and r["peculiarity"] > 0
    for name in ("metropt3", "household"):
        table = FEEDS[name].table
        write_csv(read_table(spark, tiny_dir, table), f"{workdir}/{table}.csv")
        assert sorted(map(repr, load_feed(spark, workdir, name, "csv").collect())) == sorted(map(repr, load_feed(spark, tiny_dir, name).collect()))


def test_flags_never_fall_as_contamination_rises(spark, tiny_dir):
    found = {}
    for r in experiments.choose_contamination(spark, tiny_dir, datasets=["metropt3"]).collect():
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == r["n_steps"]
        found.setdefault(r["dataset"], []).append((r["contamination"], r["fp"], r["tp"], r["tp"] + r["fn"]))
    usual = experiments.run_backtest(spark, tiny_dir, "metropt3", max_batches=None).where("prediction = 1").count()
    for dataset, levels in found.items():
        levels.sort()
        assert [level for level, *_ in levels] == [0.01, 0.05, 0.1, 0.2]
        assert all(a[1] <= b[1] and a[2] <= b[2] and a[3] == b[3] for a, b in zip(levels, levels[1:]))
        assert dataset != "metropt3" or levels[0][1] + levels[0][2] == usual


def test_latency_leaves_out_unknown_spans(spark):
    # Made-up steps: the second has no span, the third is slower than its span.
    steps = [("a", 100, 1.0, 0.5, 1.5, 9, 9), ("a", 100, 2.0, 0.5, 2.5, None, None), ("a", 100, 3.0, 2.0, 5.0, 86403, 3)]
    columns = "dataset string, batch_size int, train_time double, test_time double, total_time double, span_seconds long, batch_time long"
    assert experiments.mean_latency(spark.createDataFrame(steps, columns)).collect() == [("a", 100, 3, 2.0, 1.0, 3.0, 43206.0, 6.0, 1)]


def test_grid_equals_single_runs(spark, tiny_dir):
    key = ["batch_id", "error_type", "ground_truth", "score", "threshold", "prediction", "span_seconds"]
    grid = experiments.run_experiment_grid(spark, tiny_dir).collect()
    single = (experiments.run_experiment_sensor, experiments.run_experiment_meter, experiments.run_experiment_retail)
    for dataset, run in zip(("metropt3", "household", "onlineretail"), single, strict=True):
        want = sorted(tuple(r[k] for k in key) for r in run(spark, tiny_dir).collect())
        got = sorted(tuple(r[k] for k in key) for r in grid if (r["dataset"], r["batch_size"]) == (dataset, 100))
        assert [r[0] for r in got] == [r[0] for r in want] and want
        for g, w in zip(got, want, strict=True):
            assert g[1:3] + g[5:] == w[1:3] + w[5:] and g[3:5] == pytest.approx(w[3:5], abs=1e-9)


def test_validated_batches_are_profiled_once(spark, tiny_dir, workdir):
    first = monitoring.validate_batch(spark, tiny_dir, store=f"{workdir}/profiles").collect()
    stored = spark.read.parquet(f"{workdir}/profiles")
    assert stored.select("batch_id").distinct().count() == first[0]["batch_id"] + 1
    assert monitoring.validate_batch(spark, tiny_dir, store=f"{workdir}/profiles").collect() == first
    later = spark.read.parquet(f"{workdir}/profiles").where("since > 0")
    assert later.where(F.col("batch_id") < first[0]["batch_id"]).count() == 0


def test_unknown_feed_and_bad_types_are_refused(spark, tiny_dir):
    with pytest.raises(ValueError):
        experiments.run_backtest(spark, tiny_dir, "nope")
    with pytest.raises(ValueError):
        experiments.run_backtest(spark, tiny_dir, "metropt3", error_types=(4,))


def test_later_batches_never_change_earlier_verdicts(spark, tiny_dir):
    batched = batched_feed(spark, tiny_dir, "metropt3", 100, None)
    spec = profile_spec("metropt3")
    full = {r["batch_id"]: r for r in backtest(batched, spec, Experiment(), max_group_rows=100).collect()}
    cut = {r["batch_id"]: r for r in backtest(batched.where("batch_id < 18"), spec, Experiment(), max_group_rows=100).collect()}
    assert set(cut) == set(range(11, 18))
    for b, r in cut.items():
        assert (r["score"], r["prediction"], r["ground_truth"]) == (full[b]["score"], full[b]["prediction"], full[b]["ground_truth"])


def test_wide_sliding_window_equals_expanding(spark, tiny_dir):
    batched = batched_feed(spark, tiny_dir, "metropt3", 100, None)
    spec = profile_spec("metropt3")
    from batchwatch.plans.walk_forward import Detector

    a = {r["batch_id"]: r["score"] for r in backtest(batched, spec, Experiment(), max_group_rows=100).collect()}
    b = {r["batch_id"]: r["score"] for r in backtest(batched, spec, Experiment(detector=Detector(max_history=1000)), max_group_rows=100).collect()}
    assert a == b


def test_accepted_history_law(spark, tiny_dir):
    rows = experiments.backtest_accepted_history(spark, tiny_dir).orderBy("step").collect()
    accepted = 0
    for r in rows:
        assert r["history_size"] == 11 + accepted
        accepted += r["prediction"] == 0


def test_guard_never_lowers_a_flag(spark, tiny_dir):
    rows = experiments.guarded_backtest(spark, tiny_dir).collect()
    assert rows and all(r["prediction"] >= r["forest_prediction"] for r in rows)


def test_sweep_runs_share_history(spark, tiny_dir):
    rows = experiments.error_type_sweep(spark, tiny_dir).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r["batch_id"], set()).add(r["threshold"])
        assert r["ground_truth"] == 0 or r["error_type"] in range(6)
    assert all(len(t) == 1 for t in by_batch.values())
    assert {r["error_type"] for r in rows} == set(range(6))


def test_replay_needs_eleven_days_of_history(spark, tiny_dir):
    rows = monitoring.replay_daily_validation(spark, tiny_dir).collect()
    assert rows and min(r["day_index"] for r in rows) == 11
    latest = monitoring.validate_latest_delivery(spark, tiny_dir).collect()
    assert len(latest) == 1 and latest[0]["ingest_day"] == max(r["ingest_day"] for r in rows)


def test_newest_delivery_needs_eleven_earlier_days(spark, tiny_dir, workdir):
    raw = read_table(spark, tiny_dir, "sensor_readings").where("ingest_ts < '2024-03-08'")
    raw.write.parquet(f"{workdir}/sensor_readings.parquet")
    assert monitoring.validate_latest_delivery(spark, workdir, f"{workdir}/store").count() == 0
    assert spark.read.parquet(f"{workdir}/store/profiles").count() > 3


def test_upsert_merges_day_by_day_and_reruns_are_idempotent(spark, tiny_dir, workdir):
    from batchwatch.functions.timekeys import utc_day
    from batchwatch.operators.profile import column_stats
    from batchwatch.plans import daily
    from batchwatch.sources.feeds import SENSOR_MEASURES, read_table

    raw = read_table(spark, tiny_dir, "sensor_readings")
    keyed = raw.withColumn("_d", utc_day("ingest_ts")).withColumn("reading_day", utc_day("reading_ts"))
    days = sorted(r[0] for r in keyed.select("_d").distinct().collect())
    store = f"{workdir}/store"

    def stored():
        df = daily.read_reading_day_store(spark, store)
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    daily.upsert_ingest_days(spark, raw, [days[0]], SENSOR_MEASURES, store)
    daily.upsert_ingest_days(spark, raw, [days[1]], SENSOR_MEASURES, store)
    touched = keyed.where(keyed._d.isin(days[:2])).select("reading_day").distinct()
    scope = keyed.where(keyed._d <= days[1]).join(touched, "reading_day")
    want = column_stats(scope, SENSOR_MEASURES, ["reading_day"]).select(
        "reading_day", "column", "n_rows", "completeness", "distinct_ratio", "min", "max", "mean", "stddev"
    )
    assert stored() == sorted(tuple(str(v) for v in r) for r in want.collect())
    before = stored()
    daily.upsert_ingest_days(spark, raw, [days[1]], SENSOR_MEASURES, store)
    assert stored() == before
