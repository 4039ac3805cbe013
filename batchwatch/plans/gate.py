"""A gate with memory: judge each day's delivery before it is published.

A day is judged against the profiles of the days published before it, so a bad
day never becomes part of what later days are measured by.  Every decision is
stored with the profile it rests on.  Lines are written before the decision is,
and to partitions of their day, so a run that stops half way is repeated
without loss or double lines, and decided days are never judged again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.functions.timekeys import utc_day
from batchwatch.operators.profile import ProfileSpec
from batchwatch.plans.daily import day_profiles, number_days, write_day_profiles
from batchwatch.plans.walk_forward import Detector, judge_in_order
from batchwatch.session import materialize
from batchwatch.streaming.landing import exists, upsert_partitions

DECISION = (
    "delivery_day date, day_index int, n_rows bigint, history_size int, score double, threshold double, "
    "prediction int, published boolean, features array<double>"
)


def read_decisions(spark, folder: str) -> DataFrame:
    """Every decided day with its profile; empty before the first run."""
    path = f"{folder}/decisions"
    return spark.read.schema(DECISION).parquet(path) if exists(spark, path) else spark.createDataFrame([], DECISION)


def gate_days(
    lines: DataFrame, time_col: str, load: Callable[[DataFrame], DataFrame], spec: ProfileSpec, folder: str, detector: Detector | None = None
) -> DataFrame:
    """Publish or quarantine every day of ``lines`` not decided yet; return all decisions.

    A delivery is one UTC day of ``time_col``.  ``load`` gives the columns that
    ``spec`` profiles, and ``event_ts``.  Lines go unchanged to
    ``<folder>/published`` or ``<folder>/quarantine``, in a partition per
    ``delivery_day``.  The detector's first ``warmup`` days are published
    unjudged.  Days are decided in date order; one that arrives after later
    days is judged when it arrives.  A day must be delivered whole: further
    lines of a decided day are ignored.  Lines without a time are quarantined.
    """
    spark, detector = lines.sparkSession, detector or Detector()
    decided = read_decisions(spark, folder)
    count = decided.count()
    day = utc_day(time_col)
    waiting = lines.join(decided.select("delivery_day"), day == F.col("delivery_day"), "left_anti")

    loaded = load(waiting).withColumn("delivery_day", utc_day("event_ts")).where("delivery_day IS NOT NULL")
    profiles = materialize(number_days(day_profiles(loaded, spec, "delivery_day"), "delivery_day"))
    profiles = profiles.withColumn("batch_id", F.col("day_index") + count).drop("day_index")
    free = profiles.where(F.col("batch_id") < detector.warmup)
    known = decided.where("published").select(F.col("day_index").cast("long").alias("batch_id"), "features")
    verdicts = judge_in_order(known.unionByName(free.select("batch_id", "features")), profiles.where(F.col("batch_id") >= detector.warmup), detector)
    new = profiles.join(verdicts, "batch_id", "left").select(
        "delivery_day", F.col("batch_id").cast("int").alias("day_index"), "n_rows", F.coalesce("history_size", F.col("batch_id").cast("int")).alias("history_size"),
        "score", "threshold", "prediction", (F.coalesce("prediction", F.lit(0)) == 0).alias("published"), "features",
    )
    new = materialize(new)

    passed = new.select(F.col("delivery_day").alias("_day"), "published")
    routed = waiting.withColumn("delivery_day", day).join(passed, F.col("delivery_day") == F.col("_day"), "left").drop("_day")
    routed = routed.withColumn("published", F.coalesce("published", F.lit(False)))
    for name, rows in (("published", routed.where("published")), ("quarantine", routed.where("NOT published"))):
        upsert_partitions(rows.drop("published"), f"{folder}/{name}", ["delivery_day"])
    write_day_profiles(new, f"{folder}/decisions", "delivery_day")
    return read_decisions(spark, folder).select("delivery_day", *[c for c in new.columns if c not in ("delivery_day", "features")])
