import math

import pytest
from pyspark.sql import functions as F

from batchwatch.functions.peculiarity import peculiarity
from batchwatch.operators.profile import ProfileSpec, column_stats, profile_long, profile_wide


def test_numeric_golden_values(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (0, 2.0), (0, None)], "batch_id long, v double")
    row = profile_wide(df, ProfileSpec.of(numeric=["v"])).first()
    assert row["n_rows"] == 4
    assert row["v_completeness"] == 0.75
    assert row["v_approx_distinct_count"] == 0.5
    assert (row["v_max"], row["v_min"]) == (2.0, 1.0)
    assert row["v_mean"] == pytest.approx(1.666667, abs=1e-6)
    assert row["v_stddev"] == pytest.approx(0.577350, abs=1e-6)


def test_nan_rules_and_missing_values(spark):
    nan = float("nan")
    rows = [(0, 1.0), (0, nan), (0, 3.0), (1, nan), (1, nan), (2, None), (3, 5.0), (4, -0.0), (4, 0.0)]
    df = spark.createDataFrame(rows, "batch_id long, v double")
    out = {r["batch_id"]: r for r in column_stats(df, ["v"], ["batch_id"]).collect()}
    assert math.isnan(out[0]["max"]) and out[0]["min"] == 1.0 and math.isnan(out[0]["mean"]) and math.isnan(out[0]["stddev"])
    assert out[0]["completeness"] == 1.0 and out[0]["distinct_ratio"] == 1.0
    assert math.isnan(out[1]["min"]) and out[1]["distinct_ratio"] == 0.5
    assert out[2]["completeness"] == 0.0 and out[2]["max"] is None and out[2]["stddev"] is None
    assert out[3]["stddev"] is None and out[3]["mean"] == 5.0
    assert out[4]["distinct_ratio"] == 0.5


def test_text_profile_and_odd_names(spark):
    rows = [(0, "banana", 1.0), (0, "banana", 2.0), (0, "abcd", None), (0, None, 4.0), (1, None, None)]
    df = spark.createDataFrame(rows, "batch_id long, `odd name` string, `a.b` double")
    spec = ProfileSpec.of(numeric=["a.b"], text=["odd name"], order=["odd name", "a.b"])
    assert spec.feature_names()[:3] == ["odd name_completeness", "odd name_approx_distinct_count", "odd name_pcidx"]
    long = {(r["batch_id"], r["column"], r["metric"]): r["value"] for r in profile_long(df, spec).collect()}
    assert long[(0, "odd name", "pcidx")] == pytest.approx(peculiarity("banana"))
    assert long[(0, "odd name", "approx_distinct_count")] == 0.5
    assert long[(1, "odd name", "pcidx")] is None
    assert long[(1, "a.b", "stddev")] is None
    assert len([k for k in long if k[0] == 1]) == 9


def test_profile_matches_exact_distinct_on_small_batches(spark, small_dir):
    from batchwatch.jobs.profiling import distinct_ratio_approx

    rows = distinct_ratio_approx(spark, small_dir).collect()
    assert rows and all(r["within_tolerance"] for r in rows)


def test_profile_ignores_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") % 20).alias("batch_id"), (F.col("id") * 1.5 % 97).alias("v"))
    spec = ProfileSpec.of(numeric=["v"])
    a = sorted(map(tuple, profile_wide(df.repartition(1), spec).collect()))
    b = sorted(map(tuple, profile_wide(df.repartition(9), spec).collect()))
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and all(math.isclose(p, q, rel_tol=1e-12) for p, q in zip(x[4:], y[4:]))


def test_exact_distinct_counts_of_doubles_are_stacked(spark):
    rows = [(1, 0.0, 1.0), (1, -0.0, None), (1, float("nan"), 2.0), (1, float("nan"), 2.0), (None, None, 3.0)]
    df = spark.createDataFrame(rows, "batch_id long, a double, `b c` double")
    wide = profile_wide(df, ProfileSpec.of(numeric=["a", "b c"]), exact_distinct=True)
    found = {r["batch_id"]: (r["a_approx_distinct_count"], r["b c_approx_distinct_count"]) for r in wide.collect()}
    assert found == {1: (0.5, 0.5), None: (0.0, 1.0)}
    # Counting the columns side by side would expand every row once per column, each copy as wide as the row.
    assert "Expand" not in wide._jdf.queryExecution().executedPlan().toString()
