"""Steps on every batch of a long table must get more tasks as it grows, not larger ones."""

import pytest
from pyspark.sql import functions as F

from batchwatch.jobs import profiling
from batchwatch.operators.batching import number_rows
from batchwatch.operators.profile import ProfileSpec, profile_wide
from batchwatch.plans.walk_forward import profile_batches

RANGES = 9  # more than the session's shuffle partitions


@pytest.fixture(scope="module")
def batched(spark):
    """Nine ranges of 100 rows in batches of 10, with repeated, missing and odd numbers."""
    value = F.when(F.col("id") % 7 == 0, F.lit("NaN")).when(F.col("id") % 7 == 1, F.lit("-0.0")).when(F.col("id") % 7 > 2, (F.col("id") % 3).cast("string"))
    rows = spark.range(100 * RANGES).select("id", value.cast("double").alias("x"), (F.col("id") % 4).cast("double").alias("y"))
    numbered = number_rows(rows, ["id"], "_rank0", rows_per_range=100)
    return numbered.withColumn("batch_id", (F.col("_rank0") / 10).cast("long"))


def test_profiles_of_gathered_batches(batched):
    spec = ProfileSpec.of(numeric=["x", "y"])
    found = profile_batches(batched, spec, exact_distinct=True, fixed_size=True)
    assert found.rdd.getNumPartitions() == RANGES
    names = spec.feature_names()
    expected = {r["batch_id"]: [r[n] for n in names] for r in profile_wide(batched, spec, exact_distinct=True).collect()}
    got = {r["batch_id"]: r["features"] for r in found.collect()}
    assert len(got) == 10 * RANGES and got.keys() == expected.keys()
    for batch, features in got.items():
        assert features == pytest.approx(expected[batch], nan_ok=True)


def test_levels_do_not_copy_the_partials_of_days(spark, tiny_dir):
    found = profiling.roll_up_profiles(spark, tiny_dir)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    counts = {(r["level"], r["fleet"]): r["n"] for r in found.groupBy("level", F.isnull("unit_id").alias("fleet")).agg(F.sum("n_rows").alias("n")).collect()}
    assert len(counts) == 6 and len(set(counts.values())) == 1
