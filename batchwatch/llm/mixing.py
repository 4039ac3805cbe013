"""Mix sources to target weights by capped water-filling.

Every source is to get words in proportion to its weight, but none more than
``max_epochs`` times what it has.  The excess of capped sources is shared out
again by weight until every target is feasible: the targets are
``min(cap, level * weight)`` for the one level at which they add up to the
wanted total.  Whole repetitions take all documents of a source; the
fractional one takes documents in the order of a seeded hash up to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters that are not ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_filled(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``weight`` and ``source_size``.

    In the order of cap / weight, capped sources come first.  A source is
    capped if the level that would fill all sources from it on lies at or
    above its own cap; the level of the rest follows from what the capped ones
    leave.  With less capacity than ``total``, every source is at its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy("full_at", "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sources.withColumn("cap", cap)
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("capped", F.col("level") >= F.col("full_at"))
        .withColumn("level", F.min(F.when(~F.col("capped"), F.struct("full_at", "source", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.greatest(F.lit(0.0), F.col("level") * F.col("weight"))))
        .drop("cap", "full_at", "level", "capped")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
) -> DataFrame:
    """Per row of ``docs``: id, source, ``size``, ``source_size``, ``target``, ``repeats``, ``taken``.

    Sources in code point order, null last, take ``weights`` in turn.  The mix
    holds ``share`` times all words; ``repeats`` says how often it takes the
    document and ``taken`` the words that makes.  The choice depends on seed,
    id and text only, so reruns agree.  A null or empty text has size 0 and is
    taken along with its neighbours at no cost.  Null and repeated ids keep
    their rows; equal rows are taken together or not at all in the last slot
    only as far as their order allows.  A source without words has target 0;
    an empty table gives an empty result; other columns are not read.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col))
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("draw")
    ).withColumn("slot", F.pmod(F.col("draw"), F.lit(SLOTS)).cast("int"))

    # Totals of slots are small however many documents a source has, so the
    # running sum that finds where a target is reached never sorts documents.
    slots = sized.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, map(float, weights)))
    sources = sources.withColumn("weight", F.get(turn, ((F.row_number().over(by_name) - 1) % len(weights))))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    sources = water_filled(sources.withColumn("total", total), F.col("total"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = sources.withColumn("whole", F.floor(epochs + F.lit(1e-12)).cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))
    )
    running = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    reach = (
        slots.withColumn("start", F.coalesce(F.sum("slot_size").over(running), F.lit(0)))
        .withColumnRenamed("source", "s").withColumnRenamed("slot", "k")
        .join(sources.withColumnRenamed("source", "source_"), F.col("s").eqNullSafe(F.col("source_")))
        .select("s", "k", "source_size", "target", "whole", (F.col("rest") - F.col("start")).alias("left"), "slot_size")
    )
    joined = sized.join(reach, sized["source"].eqNullSafe(reach["s"]) & (sized["slot"] == reach["k"]))
    # Only documents of the one slot in which a target is reached are ordered.
    partial = (F.col("left") > 0) & (F.col("left") < F.col("slot_size"))
    inside = Window.partitionBy("source", "slot", F.when(partial, F.lit(-1)).otherwise(F.pmod(F.col("draw"), F.lit(1 << 20)))).orderBy("draw", "id", "size")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    more = F.when(partial, upto - F.col("size") / 2 <= F.col("left")).otherwise(F.col("left") >= F.col("slot_size")).cast("int")
    more = F.when((F.col("left") <= 0), F.lit(0)).otherwise(more)
    repeats = F.least(F.col("whole") + more, F.lit(int(max_epochs)))
    return joined.withColumn("repeats", repeats).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "repeats",
        (F.col("repeats") * F.col("size")).alias("taken"),
    )


def repeat_by_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it."""
    whole = docs.select(
        F.struct(F.col(id_col), F.struct(*docs.columns).alias("row")).alias("whole"), F.col(text_col).alias("text"), F.col(source_col).alias("source")
    )
    taken = mix_sources(whole, "whole", "text", "source", **options).where("repeats > 0")
    return taken.select("whole.row", F.explode(F.sequence(F.lit(1), F.col("repeats")))).select("row.*")
