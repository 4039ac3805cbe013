import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from batchwatch.operators import batching


def test_number_rows_matches_sorted_order_with_copies_and_nulls(spark):
    rows = [(i % 7 if i % 11 else None, (i * 37) % 13) for i in range(300)]
    rows += [(3, 5)] * 40  # a hot group of exact copies
    df = spark.createDataFrame(rows, "a long, b long")
    out = batching.number_rows(df, ["a", "b"], "n", rows_per_range=50).toPandas()
    assert sorted(out["n"]) == list(range(len(rows)))
    expected = pd.DataFrame(rows, columns=["a", "b"]).sort_values(["a", "b"], na_position="first").reset_index(drop=True)
    got = out.sort_values("n").reset_index(drop=True)
    assert got[["a", "b"]].fillna(-1).equals(expected.fillna(-1).astype(got[["a", "b"]].dtypes.to_dict()))


def test_numbering_does_not_depend_on_partitioning(spark):
    base = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    one = batching.number_rows(base.repartition(1), ["k"], "n", tie_break=False)
    many = batching.number_rows(base.repartition(13), ["k"], "n", tie_break=False, rows_per_range=90)
    assert sorted(map(tuple, one.toPandas()[["k", "n"]].values)) == sorted(map(tuple, many.toPandas()[["k", "n"]].values))


def test_batches_of_250_rows(spark):
    df = spark.range(0, 250).withColumnRenamed("id", "line_no")
    counts = batching.assign_batches(df, ["line_no"], 100, tie_break=False).groupBy("batch_id").count().orderBy("batch_id")
    assert [r["count"] for r in counts.collect()] == [100, 100, 50]


def test_span_is_last_minus_first_by_position(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(0, 0, t0), (0, 1, t0 + dt.timedelta(hours=30)), (0, 2, t0 + dt.timedelta(hours=25)),
            (1, 0, t0 + dt.timedelta(hours=2)), (1, 1, t0), (2, 0, None), (2, 1, t0)]
    df = spark.createDataFrame(rows, "batch_id long, row_idx long, ts timestamp")
    out = {r["batch_id"]: r for r in batching.batch_span(df, "ts").collect()}
    assert out[0]["span_seconds"] == 90000 and out[0]["batch_time"] == 3600
    assert out[1]["span_seconds"] == -7200 and out[1]["batch_time"] == 86400 - 7200
    assert out[2]["span_seconds"] is None and out[2]["n_rows"] == 2


def test_leading_rows_hold_the_first_ones(spark):
    from batchwatch.operators.batching import assign_batches, leading_rows

    rows = spark.range(20_000).selectExpr(
        "timestamp_micros(CASE WHEN id % 50 = 0 THEN NULL ELSE (id * 7919 % 20011) div 3 END) AS ts", "id % 17 AS k", "id"
    )
    few = leading_rows(rows, ["ts", "k"], 700)
    assert few.count() < 3_000
    cut = assign_batches(rows, ["ts", "k", "id"], 70, max_batches=10).select("batch_id", "row_idx", "id")
    whole = assign_batches(rows, ["ts", "k", "id"], 70).where("batch_id < 10").select("batch_id", "row_idx", "id")
    assert sorted(cut.collect()) == sorted(whole.collect())
    hot = rows.withColumn("ts", F.timestamp_micros(F.lit(5)))  # one value holds every row
    assert leading_rows(hot, ["ts"], 10).count() == 20_000
    assert assign_batches(rows.limit(0), ["ts"], 5, max_batches=3).count() == 0


def test_longer_tables_get_more_ranges_not_longer_ones(spark):
    rows = spark.range(0, 900_000, numPartitions=2)
    sizes = batching.number_rows(rows, ["id"], "n", tie_break=False).groupBy(F.spark_partition_id()).count()
    assert max(r["count"] for r in sizes.collect()) < 1.2 * batching.ROWS_PER_RANGE
