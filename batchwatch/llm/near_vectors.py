"""Find near-duplicate embeddings with 8-bit products and exact rechecks.

Vectors with one label meet in tiles.  A tile multiplies vectors rounded to
eight bits; the rounding error of each vector is known, which bounds how far a
product can be off.  Only pairs that may reach the threshold are computed again
in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.llm.components import connect, tiles
from batchwatch.session import scratch_dir

BLOCK = 2_048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit codes of unit vectors, their scales and the norm of what rounding lost."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    lost = np.linalg.norm(unit - codes * scale[:, None], axis=1)
    return codes, scale, lost + 1e-9


def close_pairs(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Pairs of rows, one from ``left`` and one from ``right``, with cosine >= ``least``."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    norm = np.sqrt((vectors * vectors).sum(axis=1))
    codes, scale, lost = quantised(vectors / norm[:, None])
    kind = np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64  # sums stay whole numbers
    found = [np.zeros((0, 2), np.int64)]
    for at in range(0, len(left), 256):
        rows = left[at : at + 256]
        product = (codes[rows].astype(kind) @ codes[right].astype(kind).T) * scale[rows, None] * scale[right]
        slack = lost[rows, None] + (1 + lost[rows, None]) * lost[right] + 1e-5
        a, b = np.nonzero(product + slack >= least)
        a, b = rows[a], right[b]
        for part in range(0, len(a), 1 << 17):
            i, j = a[part : part + (1 << 17)], b[part : part + (1 << 17)]
            cosine = (vectors[i] * vectors[j]).sum(axis=1) / (norm[i] * norm[j])
            found.append(np.stack([i, j], axis=1)[cosine >= least])
    return np.concatenate(found)


def lowest_reachable(n: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest row linked, directly or not, with each of ``n`` rows."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, pairs[:, 0], before[pairs[:, 1]])
        np.minimum.at(low, pairs[:, 1], before[pairs[:, 0]])
        low = low[low]
        if (low == before).all():
            return low


def near_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", block: int = BLOCK
) -> DataFrame:
    """Per row of ``vectors``: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, their
    lengths agree and their cosine is at least ``least``.  A vector that is
    null, empty or zero, has a null or non-finite component or no id, is linked
    with nothing.  ``component_id`` is the smallest id reachable by links; only that
    vector is kept.  Equal vectors are compared once and counted as often as
    they occur.  Ids should be unique: rows that share one get the links of all
    of them.  A row without id is kept.  Within a label every pair of distinct
    vectors is compared, so the work grows with the square of a label's size.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    path = scratch_dir(spark, "vectors")
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("node"))
    distinct.withColumn("width", F.size("vector")).write.parquet(path)
    distinct = spark.read.parquet(path)

    def compare(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        matrix = np.array(table["vector"].combine_chunks().flatten(), dtype=np.float64).reshape(-1, width)
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        pairs = close_pairs(matrix, left, right, least)
        pairs = pairs[pairs[:, 0] < pairs[:, 1]] if low == high else pairs
        links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(node)) + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(node))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "near": node[lowest_reachable(len(node), pairs)][linked]})

    tiled = tiles(distinct, ["label", "width"], F.xxhash64("node", "vector"), block)
    tiled = tiled.select("label", "width", "low", "high", "own", "node", "copies", "vector")
    path = scratch_dir(spark, "vector-links")
    tiled.groupBy("label", "width", "low", "high").applyInArrow(compare, "node long, links long, near long").write.parquet(path)
    found = spark.read.parquet(path)
    roots = connect(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = distinct.join(counted, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    joined = rows.withColumn("usable", usable).join(classes.withColumn("usable", F.lit(True)), ["label", "vector", "usable"], "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
