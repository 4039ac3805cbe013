"""The delivery gate: what it lets through, what it remembers and what a restart does."""

from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day
from batchwatch.jobs.common import profile_spec
from batchwatch.operators.forest import ForestParams
from batchwatch.plans.gate import gate_days
from batchwatch.plans.walk_forward import Detector
from batchwatch.sources.feeds import load_retail, read_table


def gate(lines, folder):
    detector = Detector(forest=ForestParams(contamination=0.2))
    rows = gate_days(lines, "invoice_ts", load_retail, profile_spec("onlineretail"), folder, detector).collect()
    return {r["delivery_day"]: tuple(r) for r in rows}


def kept(spark, folder, name, columns):
    return sorted(map(repr, spark.read.parquet(f"{folder}/{name}").select(*columns).collect()))


def test_gate_routes_every_line_once_and_remembers(spark, tiny_dir, workdir):
    lines = read_table(spark, tiny_dir, "retail_lines")
    days = sorted(r[0] for r in lines.select(utc_day("invoice_ts")).distinct().collect())
    lines = lines.where(utc_day("invoice_ts") <= F.lit(days[45])).cache()
    found = gate(lines, f"{workdir}/once")
    assert sorted(found) == days[:46] and [found[d][1] for d in days[:46]] == list(range(46))
    assert sum(r[2] for r in found.values()) == lines.count()
    published = 0
    for i, day in enumerate(days[:46]):
        _, _, _, history, score, _, prediction, passed = found[day]
        assert history == published and (score is None) == (i < 11) and passed == (prediction != 1)
        published += passed
    assert 11 < published < 46  # some days are held back

    both = [kept(spark, f"{workdir}/once", name, lines.columns) for name in ("published", "quarantine")]
    assert sorted(both[0] + both[1]) == sorted(map(repr, lines.collect()))
    flagged = {d for d, r in found.items() if not r[-1]}
    assert {r[0] for r in spark.read.parquet(f"{workdir}/once/quarantine").select("delivery_day").distinct().collect()} == flagged

    assert gate(lines, f"{workdir}/once") == found  # nothing new to decide
    early = gate(lines.where(utc_day("invoice_ts") <= F.lit(days[25])), f"{workdir}/steps")
    assert early == {d: r for d, r in found.items() if d <= days[25]}
    assert gate(lines, f"{workdir}/steps") == found
    assert [kept(spark, f"{workdir}/steps", name, lines.columns) for name in ("published", "quarantine")] == both
