"""Let groups of documents look up facts about their keys in the whole corpus.

Counts of n-grams or positions of passages are far too many for one machine
and for one row each.  So documents are dealt into groups of bounded size; a
group asks each range of keys once, with its distinct keys packed in sorted
order, and the answer holds one number per key in the same order.  Frequent
keys are thus summed up per group before they travel, and no task holds more
than its share of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 12 << 20
"""Text that one task holds at a time; a single longer text makes a larger group."""

REQUEST = "grp long, bucket long, keys binary, vals binary"
REQUEST_ARROW = pa.schema([("grp", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("vals", pa.binary())])
ANSWER = "grp long, bucket long, reply binary"


def deal(docs: DataFrame, id_col: str, text_col: str, group_bytes: int = GROUP_BYTES, **extra: Column) -> tuple[DataFrame, int]:
    """Columns ``id``, ``text`` (null: empty), ``grp`` and ``extra``, and the number of groups."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    groups = int(size // group_bytes) + 1
    spread = F.pmod(F.xxhash64(F.lit(5), F.col(id_col)), F.lit(groups))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), *(c.alias(n) for n, c in extra.items()), spread.alias("grp")), groups


def bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each range of the key space starts in sorted ``keys``."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def requests(group: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per range of keys that occur; ``keys`` are sorted and distinct."""
    at = bounds(keys, buckets)
    for b in np.flatnonzero(np.diff(at)):
        part = slice(at[b], at[b + 1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([group], pa.int64()), pa.array([b], pa.int64()), pa.array([keys[part].tobytes()]), pa.array([values[part].tobytes()])],
            names=["grp", "bucket", "keys", "vals"],
        )


def answer(asked: pa.Table, value_type: str, merge: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Answer all requests for one range of keys.

    ``merge(keys, inverse, values)`` gets the distinct keys, the place of every
    asked key among them and the values sent along, and returns one number per
    distinct key.
    """
    asked_keys = [np.frombuffer(x, np.uint64) for x in asked["keys"].to_pylist()]
    values = np.concatenate([np.frombuffer(x, value_type) for x in asked["vals"].to_pylist()])
    keys, inverse = sorted_unique(np.concatenate(asked_keys))
    reply, at = merge(keys, inverse, values)[inverse], 0
    for group, bucket, own in zip(asked["grp"].to_pylist(), asked["bucket"].to_pylist(), asked_keys, strict=True):
        yield pa.RecordBatch.from_arrays(
            [pa.array([group], pa.int64()), pa.array([bucket], pa.int64()), pa.array([reply[at : at + len(own)].tobytes()])],
            names=["grp", "bucket", "reply"],
        )
        at += len(own)


def replies(answers: pa.Table, value_type: str) -> np.ndarray:
    """The answers to a group's sorted keys, in their order."""
    parts = sorted(zip(answers["bucket"].to_pylist(), answers["reply"].to_pylist(), strict=True))
    return np.concatenate([np.zeros(0, value_type), *(np.frombuffer(reply, value_type) for _, reply in parts)])


def sorted_unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of every value among them."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    inverse = np.empty(len(values), dtype=np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ordered[new], inverse


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that sums and ranges of them behave like random ones."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case (A-Z) words of texts, cut at ASCII white space.

    Returns the hash of each distinct word, the word number of every token and
    where each text's tokens start, with the total at the end.
    """
    import pandas as pd
    import pyarrow.compute as pc

    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string())))
    ends, tokens = lists.offsets.to_numpy().astype(np.int64), lists.values
    first, last = int(ends[0]), int(ends[-1])
    tokens = tokens.slice(first, last - first)
    real = pc.not_equal(tokens, "")
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    coded = tokens.filter(real).dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names.astype(object), categorize=False) if len(names) else np.zeros(0, np.uint64)
    return hashes, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), kept[ends - first]
