import math

import pytest
from pyspark.sql import functions as F

from batchwatch.functions.keyboard import KEYBOARD_NEIGHBOURS
from batchwatch.functions.keyed_random import keyed_uniform, keyed_uniform_sql
from batchwatch.functions.peculiarity import peculiarity, peculiarity_score
from batchwatch.functions.timekeys import floor_seconds, utc_day, utc_hour
from batchwatch.sources.feeds import parse_day_first

GOLDEN = {
    "": 0.0,
    "ab": 0.0,
    "abc": 0.0,
    "abcd": 0.346573504,
    "abcde": 0.490128990,
    "aaa": 0.693146834,
    "aaaa": 0.693146834,
    "abab": 0.693147007,
    "banana": 0.880507381,
}


@pytest.mark.parametrize("text,expected", sorted(GOLDEN.items()))
def test_peculiarity_golden(text, expected):
    assert round(peculiarity(text), 9) == pytest.approx(expected, abs=1e-9)


def test_peculiarity_closed_form():
    assert peculiarity("abcd") == pytest.approx((math.log(2) / 2) * math.sqrt(2 / 2.000001), abs=1e-12)


def test_peculiarity_column_keeps_nulls_and_code_points(spark):
    rows = [("banana",), (None,), ("a😀bc",), ("line\nbreak",), ("",)]
    df = spark.createDataFrame(rows, "t string")
    out = {r["t"]: r["p"] for r in df.select("t", peculiarity_score(F.col("t")).alias("p")).collect()}
    assert out[None] is None
    assert out["banana"] == pytest.approx(0.880507381, abs=1e-9)
    assert out["a😀bc"] == pytest.approx(peculiarity("a😀bc"))
    assert out["line\nbreak"] == pytest.approx(peculiarity("line\nbreak"))
    assert out[""] == 0.0


def test_keyed_uniform_is_fixed_by_keys_and_matches_duckdb(spark):
    import duckdb

    df = spark.range(0, 50).repartition(7)
    a = {r["id"]: r["u"] for r in df.select("id", keyed_uniform(1, "x", F.col("id")).alias("u")).collect()}
    b = {r["id"]: r["u"] for r in spark.range(0, 50).select("id", keyed_uniform(1, "x", F.col("id")).alias("u")).collect()}
    assert a == b
    assert all(0 < v < 1 for v in a.values())
    c = {r["id"]: r["u"] for r in spark.range(0, 50).select("id", keyed_uniform(1, "y", F.col("id")).alias("u")).collect()}
    assert a != c
    sql = f"SELECT range AS id, {keyed_uniform_sql(1, 'x', 'range')} AS u FROM range(50)"
    ddb = dict(duckdb.sql(sql).fetchall())
    assert all(a[k] == ddb[k] for k in a)


def test_time_keys_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp'2024-03-01 02:30:00+00:00' AS ts, timestamp'2024-03-02 03:30:00+00:00' AS later").select(
            utc_day("ts").alias("d"), F.date_format(utc_hour("ts"), "yyyy-MM-dd HH:mm").alias("h"),
            floor_seconds("later", "ts").alias("s"), floor_seconds("ts", "later").alias("neg"),
        ).first()
        assert str(row["d"]) == "2024-03-01"
        assert row["s"] == 90000 and row["neg"] == -90000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Etc/UTC")
    h = spark.sql("SELECT timestamp'2024-03-01 02:30:00+00:00' AS ts").select(utc_hour("ts").alias("h")).first()["h"]
    assert (h.hour, h.minute) == (2, 0)


def test_day_first_parsing(spark):
    # Made-up date and time text for the test, impossible dates included.
    rows = [("1/2/2007", "00:01:00"), ("31/2/2007", "00:00:00"), ("10/04/2024", "7:05:09"),
            ("2024-05-03", "10:00:00"), ("0/5/2024", "1:00:00"), (None, "1:00:00"), ("1/2/2007", None)]
    df = spark.createDataFrame(rows, "d string, t string")
    out = [r[0] for r in df.select(F.date_format(parse_day_first(F.col("d"), F.col("t")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert out == ["2007-02-01 00:01:00", None, "2024-04-10 07:05:09", None, None, None, None]


def test_keyboard_table_is_symmetric_enough():
    assert sorted(KEYBOARD_NEIGHBOURS) == sorted("abcdefghijklmnopqrstuvwxyz")
    for letter, near in KEYBOARD_NEIGHBOURS.items():
        assert letter not in near and len(set(near)) == len(near)
        for n in near:
            assert letter in KEYBOARD_NEIGHBOURS[n]
