"""Resample documents so that their words resemble a target collection.

A document is described by hashed counts of its words and word pairs.  Features
that the target has more often than the corpus gain weight, and documents are
drawn without replacement by weight plus keyed Gumbel noise.

Texts are handled as UTF-8 bytes: one table of 256 entries lower-cases A-Z and
blanks separators, splitting gives the words, and the checksum of a longer
n-gram continues that of a shorter one.  Counters add up per task, so only
bucket totals are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.llm.components import stored
from batchwatch.operators.batching import number_rows

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
"""What each byte of a text becomes: a lower-case letter, itself or a space."""


def buckets_of(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words of a text, and the bucket of each of its n-grams up to ``longest`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = [s % buckets for s in sums]
    for n in range(1, longest):
        sums = [crc32(b" " + word, s) for s, word in zip(sums, words[n:], strict=False)]
        found += [s % buckets for s in sums]
    return len(words), found


def count_buckets(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(buckets_of(text.as_py(), longest, buckets)[1])
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.int64())], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]  # one row per bucket, however large the corpus
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target and source frequency per bucket, each smoothed by one."""
    n = float(len(source))
    ratio = (target + 1.0) * (float(source.sum()) + n) / ((source + 1.0) * (float(target.sum()) + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    """Per row of ``docs``: id, ``n_words``, ``n_features`` and ``weight``, the floored mean gain."""
    id_type, table = docs.schema[id_col].dataType.simpleString(), gain.tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, found = buckets_of(text.as_py(), longest, len(table))
                rows.append((words, len(found), sum(map(table.__getitem__, found)) // max(len(found), 1)))
            columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_features", "weight"])

    weighed = docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, n_words long, n_features long, weight long")
    return weighed.withColumnRenamed("id", id_col)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, longest: int = 2, buckets: int = 10_000, least_words: int = 20,
    seed: int = 7, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    Words are runs of ASCII letters, digits and non-ASCII characters; features
    are all runs of up to ``longest`` words.  ``score`` is the weight plus
    noise fixed by ``seed`` and id.  Of the texts with ``least_words`` words or
    more, ``percent`` in a hundred are drawn, highest score first; ``rank``
    counts them from 1 and is null for the others.  Ties go to the smaller id.

    A null text has no words and weight 0.  Null ids share one noise value and
    come before others in ties; repeated ids keep their rows.  An empty target
    favours rare features; an empty table of documents stays empty.  Other
    columns are not read.
    """
    gain = gains(count_buckets(docs, text_col, longest, buckets), count_buckets(target, target_col, longest, buckets))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(key, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    weighed = stored(weigh(docs, gain, id_col, text_col, longest), "weights").withColumn("score", F.col("weight") + noise)

    eligible = weighed.where(F.col("n_words") >= least_words).withColumn("_down", -F.col("score"))
    drawn = eligible.count() * percent // 100
    ranked = number_rows(eligible, ["_down", id_col], "_place").withColumn("rank", F.when(F.col("_place") < drawn, F.col("_place") + 1))
    rest = weighed.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = [id_col, "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(rest.select(*columns))


def drawn_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id :func:`resample` draws; rows that share an id go together."""
    drawn = resample(docs, target, id_col=id_col, **options).where("rank IS NOT NULL").select(F.col(id_col).alias("drawn")).distinct()
    return docs.join(drawn, docs[id_col].eqNullSafe(F.col("drawn")), "left_semi")
