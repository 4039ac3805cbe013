import pytest
from batchwatch.jobs.reporting import summarize


def _log(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id long, dataset string, batch_size int, step int, error_type int, ground_truth int, predictions int, "
        "train_time double, test_time double, total_time double, batch_time long",
    )


def test_single_class_run_has_null_auc(spark):
    rows = [(2, "d", 100, i, None, 0, 0, 1.0, 1.0, 2.0, 5) for i in range(4)]
    s = summarize(_log(spark, rows)).first()
    assert s["roc"] is None and s["tn"] == 1.0
