"""Mergeable profiles with text, and how large an error must be to be noticed."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day
from batchwatch.jobs import experiments
from batchwatch.jobs.common import profile_spec
from batchwatch.operators.partials import merged_vectors, partial_profiles
from batchwatch.operators.profile import feature_vector, profile_wide
from batchwatch.plans import sensitivity
from batchwatch.plans.sensitivity import ranked_lines
from batchwatch.sources.feeds import load_feed


def same(a, b):
    if a is None or b is None or math.isnan(a) or math.isnan(b):
        return repr(a) == repr(b)
    return a == pytest.approx(b, rel=1e-8, abs=1e-9)


def test_merged_vectors_equal_profiles_of_all_rows(spark, odd_dir):
    for dataset, time in (("onlineretail", "event_ts"), ("metropt3", "ingest_ts")):
        spec = profile_spec(dataset)
        rows = load_feed(spark, odd_dir, dataset).withColumn("day", utc_day(time)).where("day IS NOT NULL AND day < '2024-04-15'")
        parts = partial_profiles(rows.withColumn("part", F.floor(F.rand(3) * 4)), spec.numeric, ["day", "part"], spec.text)
        found = {r["day"]: r for r in merged_vectors(parts.drop("part"), spec, ["day"]).collect()}
        want = profile_wide(rows, spec, ["day"]).select("day", "n_rows", feature_vector(spec).alias("features")).collect()
        assert len(found) == len(want) > 0
        for r in want:
            own = found[r["day"]]
            assert own["n_rows"] == r["n_rows"]
            assert all(map(same, own["features"], r["features"])), (r["day"], own["features"], r["features"])


def test_larger_shares_take_further_lines(spark, tiny_dir):
    lines = load_feed(spark, tiny_dir, "onlineretail").withColumn("day", utc_day("event_ts"))
    days = defaultdict(list)
    for r in ranked_lines(lines, "day", ["line_no"], [0, 1, 10, 50], seed=1).collect():
        days[r["batch_id"], r["n_rows"]].append(r["share"])
    assert sorted(b for b, _ in days) == list(range(len(days)))
    for (_, n), shares in days.items():
        assert len(shares) == n
        for p in (0, 1, 10, 50):
            assert sum(s is not None and s <= p for s in shares) == -(-n * p // 100)


def test_detection_limit_counts_every_tested_day(spark, tiny_dir):
    lines = load_feed(spark, tiny_dir, "onlineretail").where("event_ts IS NOT NULL")
    sizes = [r["count"] for r in lines.groupBy(utc_day("event_ts").alias("day")).count().orderBy("day").collect()][11:]
    found = experiments.detection_limit(spark, tiny_dir, error_types=(0, 2), percents=(0, 10, 100)).collect()
    assert sorted((r["error_type"], r["error_percent"]) for r in found) == [(t, p) for t in (0, 2) for p in (0, 10, 100)]
    for r in found:
        assert r["n_days"] == len(sizes) and r["n_lines"] == sum(-(-n * r["error_percent"] // 100) for n in sizes)
    flagged = {(r["error_type"], r["error_percent"]): r["n_flagged"] for r in found}
    assert flagged[0, 0] == flagged[2, 0] < flagged[0, 100] <= len(sizes)


def test_too_few_days_have_no_detection_limit(spark, tiny_dir, workdir):
    raw = spark.read.parquet(f"{tiny_dir}/retail_lines.parquet")
    raw.where("invoice_ts < '2024-03-05'").write.parquet(f"{workdir}/retail_lines.parquet")
    assert experiments.detection_limit(spark, workdir, error_types=(0,), percents=(0, 10)).collect() == []


def test_lines_are_damaged_once(spark, tiny_dir, monkeypatch):
    plans = []

    def profiled(rows, *args):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return partial_profiles(rows, *args)

    monkeypatch.setattr(sensitivity, "partial_profiles", profiled)
    assert experiments.detection_limit(spark, tiny_dir, error_types=(0,), percents=(0, 10)).count() == 2
    assert len(plans) == 2 and not any("md5" in plan for plan in plans)  # no draws left to repeat
