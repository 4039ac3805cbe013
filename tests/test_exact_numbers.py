"""Exact rounding, plain numbers and reruns without steps."""

from pyspark.sql import functions as F

from batchwatch.jobs import experiments
from batchwatch.sources.feeds import plain_number


def test_only_plain_numbers_are_numbers(spark):
    rows = [("536365", 536365.0), ("-1.5", -1.5), (" 2 ", 2.0), ("536365D", None), ("1f", None), ("Infinity", None), ("C536", None), ("?", None), (None, None)]
    df = spark.createDataFrame(rows, "text string, expected double")
    assert [r[0] for r in df.select(plain_number(F.col("text"))).collect()] == [r[1] for r in rows]


def test_rerun_without_steps_replaces_results(spark, tiny_dir, workdir):
    run = lambda limit: experiments.run_experiment(spark, tiny_dir, "metropt3", 100, out_dir=workdir, max_batches=limit).count()
    assert run(14) == 3
    assert run(5) == 0
