import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from batchwatch.jobs import loading, reporting
from batchwatch.sources import csv_files
from batchwatch.sources.feeds import read_table


def test_csv_reads_back_as_it_was(spark, workdir):
    # Made-up text that is hard to keep in comma-separated files.
    texts = ["a,b", 'q"uo"te', '"', '""', "line\nbreak", "cr\r\nlf", "\r", " out ", "", "\\N", "null", 'end\\"', "\\", "#c", "é中🙂", "NaN", None, "\n", "a\x00b", ","]
    numbers = [float("nan"), None, float("-inf"), -0.0, 1e-300, 0.1, 1e22]
    start = datetime(2024, 3, 31, 1, 59, 59, 1)
    rows = [(i, t, numbers[i % 7], start + timedelta(microseconds=i) if i % 3 else None, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "i long, t string, d double, at timestamp, last string")
    csv_files.write_csv(table.repartition(2), f"{workdir}/t.csv", rows_per_file=4)
    back = csv_files.read_csv(spark, f"{workdir}/t.csv", table.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_csv_numbers_are_strict(spark, workdir):
    # Made-up fields, most of them no decimal numbers.
    fields = ["1.5", " 2 ", "-3e2", "+.5", "1.5d", "2f", "0x1p3", "Infinity", "NaN", "?", "", "1,5", "٣"]
    with open(f"{workdir}/n.csv", "w") as out:
        out.write("n,x\n" + "".join(f'{i},"{f}"\n' for i, f in enumerate(fields)))
    schema = "n long, x double"
    schema = spark.createDataFrame([], schema).schema
    found = {r["n"]: r["x"] for r in csv_files.read_csv(spark, f"{workdir}/n.csv", schema, special=False).collect()}
    assert [found[i] for i in range(len(fields))] == [1.5, 2.0, -300.0, 0.5, *[None] * 9]
    assert csv_files.read_csv(spark, f"{workdir}/n.csv", schema).where("x IS NOT NULL").count() == 6


def test_typed_csv_scan_nulls_bad_fields(spark, workdir):
    path = f"{workdir}/meter.csv"
    # Made-up meter lines for the test, with deliberately unparsable fields.
    with open(path, "w") as fh:
        fh.write("line_no,meter_id,reading_date,reading_time,global_active_power,global_reactive_power,voltage,"
                 "global_intensity,sub_metering_1,sub_metering_2,sub_metering_3\n")
        fh.write("1,7,1/2/2007,00:01:00,1.5,?,240.1,,0.000,1.000,17.0\n")
        fh.write("2,7,31/2/2007,0:02:00,?,?,?,?,?,?,\n")
    rows = {r["line_no"]: r for r in loading.read_meter_csv(spark, path).collect()}
    assert rows[1]["global_active_power"] == 1.5 and rows[1]["global_reactive_power"] is None
    assert rows[1]["global_intensity"] is None and rows[1]["sub_metering_3"] == 17.0
    assert rows[2]["reading_date"] == "31/2/2007" and rows[2]["voltage"] is None and rows[2]["sub_metering_3"] is None


def test_summary_roundtrip(spark, tiny_dir, workdir):
    back = {r["run_id"]: r for r in reporting.summary_roundtrip(spark, tiny_dir, workdir).collect()}
    direct = {r["run_id"]: r for r in reporting.summarize(read_table(spark, tiny_dir, "verdict_log")).collect()}
    assert back.keys() == direct.keys()
    for k, r in direct.items():
        for c, v in r.asDict().items():
            w = back[k][c]
            assert (v is None and w is None) or v == w or abs(v - w) <= 1e-12 * max(1.0, abs(v))
