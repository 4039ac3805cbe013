"""Mergeable profiles, traced lines and tables without a loader, against plain Python."""

import math
from collections import defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from batchwatch.functions.peculiarity import peculiarity
from batchwatch.functions.timekeys import utc_day
from batchwatch.jobs import monitoring, profiling
from batchwatch.operators.profile import ProfileSpec
from batchwatch.sources.feeds import SENSOR_MEASURES, read_table


def test_rolled_up_profiles_describe_their_rows(spark, tiny_dir, workdir):
    raw = read_table(spark, tiny_dir, "sensor_readings").withColumn("day", utc_day("ingest_ts"))
    early = f"{workdir}/early"
    raw.where("day < '2024-05-10'").drop("day").write.parquet(f"{early}/sensor_readings.parquet")
    profiling.roll_up_profiles(spark, early, f"{workdir}/store").count()
    found = profiling.roll_up_profiles(spark, tiny_dir, f"{workdir}/store").collect()  # adds later days only

    groups = defaultdict(list)
    for r in raw.collect():
        for level, start in (("day", r["day"]), ("month", r["day"].replace(day=1)), ("all", None)):
            for unit in (r["unit_id"], None):
                groups[level, start, unit].append(r)
    assert len(found) == len(groups) * len(SENSOR_MEASURES)
    for r in found:
        rows = groups[r["level"], r["period_start"], r["unit_id"]]
        values = [row[r["column"]] for row in rows if row[r["column"]] is not None]
        assert r["n_rows"] == len(rows) and r["completeness"] == pytest.approx(len(values) / len(rows))
        distinct = len({"nan" if math.isnan(v) else v for v in values})
        assert r["distinct_ratio"] == pytest.approx(distinct / len(rows), rel=0.1)
        clean = [v for v in values if not math.isnan(v)]
        if len(clean) < len(values):
            assert math.isnan(r["max"]) and math.isnan(r["mean"]) and (clean == [] or r["min"] == min(clean))
        elif values:
            assert (r["min"], r["max"]) == (min(values), max(values)) and r["mean"] == pytest.approx(fmean(values), rel=1e-9, abs=1e-12)
            assert r["stddev"] == (pytest.approx(stdev(values), rel=1e-8, abs=1e-10) if len(values) > 1 else None)


def test_traced_values_lie_outside_all_earlier_days(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "retail_lines").withColumn("day", utc_day("invoice_ts")).collect()
    days = sorted({r["day"] for r in lines})
    held, expected = defaultdict(list), set()
    for i, day in enumerate(days):
        today = defaultdict(list)
        for r in lines:
            if r["day"] != day:
                continue
            for c in ("quantity", "unit_price"):
                today[c].append((r["line_no"], r[c]))
            for c in ("stock_code", "description", "country"):
                if r[c] is not None:
                    today[c].append((r["line_no"], peculiarity(r[c])))
        for c, values in today.items():
            if i >= 11 and held[c]:
                lo, slack = (min(held[c]), 0) if c in ("quantity", "unit_price") else (-1, 1e-9)
                expected |= {(n, c) for n, v in values if v < lo or v > max(held[c]) + slack}
        for c, values in today.items():
            held[c] += [v for _, v in values if not math.isnan(v)]
    found = monitoring.trace_unusual_lines(spark, tiny_dir).collect()
    assert {(r["line_no"], r["column"]) for r in found} == expected and len(found) == len(expected) > 0
    assert all((r["lo"] is None) == (r["column"] not in ("quantity", "unit_price")) for r in found)


def test_warehouse_tables_are_judged_by_their_own_past(spark, tiny_dir):
    found = defaultdict(dict)
    for r in monitoring.validate_warehouse(spark, tiny_dir).collect():
        found[r["table_name"]][r["period_start"]] = r["n_rows"]
    for table, (time, period) in monitoring.PERIODS.items():
        rows = read_table(spark, tiny_dir, table)
        start = F.trunc(F.col(time).cast("date"), "month") if period == "month" else F.col(time).cast("date")
        sizes = sorted((r[0], r[1]) for r in rows.where(F.col(time).isNotNull()).groupBy(start).count().collect())
        assert found[table] == dict(sizes[11:])
        spec = ProfileSpec.from_schema(rows.schema, exclude=[rows.columns[0], time])
        assert len(spec.feature_names()) == {"orders": 18, "lineitem": 48, "events": 18}[table]
