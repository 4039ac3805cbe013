"""Connected components of a graph given by edges, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwatch.session import scratch_dir


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared store and continue from the copy.

    What its plan shuffled is not needed after that, so Spark is told to delete
    those files at once instead of when the session happens to collect garbage.
    """
    spark = table.sparkSession
    path, before = scratch_dir(spark, name), spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        table.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def connect(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns a and b, long).

    Returns ``node`` and ``component`` for every node that is not itself the
    smallest of its component.  Each round links the neighbours of a node to
    its smallest neighbour, first the larger ones and then the others, until
    every component is a star.  Rounds are written to the shared store: that
    cuts the lineage, and lets skewed joins on hubs be split.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links, before = stored(edges.where("a <> b").select(*ordered).distinct(), "links"), None
    while True:
        mark = tuple(links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before or mark[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = mark
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = stored(both.join(least, "a").where("b > a AND b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        across = up.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(across.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")


def tiles(rows: DataFrame, keys: list[str], spread: Column, block: int) -> DataFrame:
    """Copy rows to tiles so that any two rows with equal ``keys`` meet in one.

    A key with up to ``block`` rows is one tile.  More rows are dealt into
    blocks by ``spread``, and each pair of blocks is a tile (``low``, ``high``),
    so a key that holds a third of the table is still shared by many tasks.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > block).select(*keys, F.ceil(F.col("count") / block).cast("long").alias("blocks"))
    placed = rows.join(sizes, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    placed = placed.withColumn("own", F.pmod(spread, F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks")
