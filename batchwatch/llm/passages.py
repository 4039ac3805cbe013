"""Remove passages that occurred before, found with run-length compressed indexes.

A passage is any string of ``length`` bytes.  Equal ones are brought together
by *anchors*: of the short strings inside a passage, the one whose hash is
smallest.  Consecutive passages with one anchor form a segment.  Documents ask
the corpus how often their anchors occur, and only segments whose anchor occurs
again are compared.

Each task indexes its segments: it sorts their suffixes, compresses the
Burrows-Wheeler transform into runs and keeps a sample at the head of each run
(the position, and how far it matches the suffix sorted before it).  Between
samples that match shrinks by one per byte, so streaming over the samples gives
the matching statistics of all positions; matches of ``length`` and more are
passages that occur more than once, and all but the earliest are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.llm import lookups
from batchwatch.session import scratch_dir

ANCHOR = 32
"""Bytes of an anchor."""
CROWDED = 20_000
"""Anchors with more segments than this are split into single passages, which
spread over all tasks by their own hash."""
LAST = np.iinfo(np.int64).max
MARKED = "grp long, bucket long, anchor long, id long, doc long, start long, stop long, recurs boolean, segment binary"
SPAN = "grp long, doc long, start long, stop long"


def anchored(data: np.ndarray, length: int, block: int = 1 << 17) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Block by block: its start, and anchor hash and place of the passage at each byte."""
    size, width = min(ANCHOR, length), length - min(ANCHOR, length) + 1
    low = np.uint64((1 << 20) - 1)
    for at in range(0, len(data) - length + 1, block):
        h = lookups.mix(data[at : at + block + length - 1].astype(np.uint64) + np.uint64(1))
        done = 1
        while done < size:  # the hash of 2n bytes comes from two hashes of n
            step = min(done, size - done)
            h = (h[:-step] * np.uint64(0x9E3779B97F4A7C15)) ^ (h[step:] >> np.uint64(7)) ^ (h[step:] << np.uint64(23))
            done += step
        h = lookups.mix(h)
        least, done = (h & ~low) | np.arange(len(h), dtype=np.uint64), 1
        while done < width:
            step = min(done, width - done)
            least = np.minimum(least[:-step], least[step:])
            done += step
        place = (least & low).astype(np.int64)
        yield at, h[place], place + at


def segments(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first passage, number of passages, anchor and weight of all segments.

    ``starts`` tells where documents begin in ``data``, with the total at the
    end.  A segment with two places of its anchor may repeat itself and weighs 2.
    """
    changes, anchors, moves = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    last_hash, last_place = None, -1
    for at, h, place in anchored(data, length):
        changed, moved = np.append(h[0] != last_hash, h[1:] != h[:-1]), np.append(place[0] != last_place, place[1:] != place[:-1])
        changes.append(np.flatnonzero(changed) + at)
        anchors.append(h[changed])
        moves.append(np.flatnonzero(moved & ~changed) + at)
        last_hash, last_place = h[-1], place[-1]
    change, anchor, move = map(np.concatenate, (changes, anchors, moves))
    first = np.union1d(change, starts[:-1][np.diff(starts) >= length])
    doc = np.searchsorted(starts, first, "right") - 1
    doc = np.minimum(doc, len(starts) - 2)
    stop = np.minimum(np.append(first[1:], len(data)), starts[doc + 1] - length + 1)
    real = stop > first
    doc, first, stop = doc[real], first[real], stop[real]
    # Least hashes are small; mixed again, they fill all ranges of keys.
    own = lookups.mix(anchor[np.searchsorted(change, first, "right") - 1]) if len(first) else anchor[:0]
    recurs = np.searchsorted(move, stop) > np.searchsorted(move, first, "right")
    return doc, first, stop - first, own, 1 + recurs


def sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Suffix array by doubling, which sorts only suffixes that are still tied.

    Every segment ends with a code of its own, so no tie reaches past an end.
    The rank of a suffix is the row where its tied group starts.
    """
    n = len(codes)
    padded, width = np.append(codes, [0, 0]), int(codes.max()).bit_length()
    known = 3 if width <= 21 else 1
    key = codes if known == 1 else (codes << 2 * width) | (padded[1:-1] << width) | padded[2:]
    rows, rank = np.arange(n), np.empty(n, dtype=np.int64)
    order = np.empty(n, dtype=np.int64)
    tied = rows
    while len(rows):
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        order[rows] = tied
        new = np.ones(len(rows), dtype=bool)
        new[1:] = key[1:] != key[:-1]
        rank[tied] = rows[np.flatnonzero(new)[np.cumsum(new) - 1]]
        alone = new & np.append(new[1:], True)
        rows, tied = rows[~alone], tied[~alone]
        key = rank[tied] * n + rank[np.minimum(tied + known, n - 1)]
        known *= 2
    return order


def run_samples(codes: np.ndarray, suffixes: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and match length at the run heads of the Burrows-Wheeler transform.

    Codes below ``ends`` close a segment; they equal nothing, so each makes a
    run of its own.
    """
    before = codes[suffixes - 1]
    head = np.ones(len(codes), dtype=bool)
    head[1:] = (before[1:] != before[:-1]) | (before[1:] < ends)
    rows = np.flatnonzero(head)
    here, other = suffixes[rows], suffixes[np.maximum(rows - 1, 0)]
    match = np.zeros(len(rows), dtype=np.int64)
    active = np.flatnonzero(rows > 0)
    while len(active):
        active = active[codes[here[active] + match[active]] == codes[other[active] + match[active]]]
        match[active] += 1
    order = np.argsort(here)
    return here[order], match[order]


def repeated_passages(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, which of its passages occur earlier, in the same part or another."""
    if not parts:
        return []
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.frombuffer(b"\0".join([*parts, b""]), dtype=np.uint8).astype(np.int64) + len(parts)
    codes[starts + sizes] = np.arange(len(parts))
    suffixes = sort_suffixes(codes)
    sampled, match = run_samples(codes, suffixes, len(parts))
    places = np.arange(len(codes))
    near = np.searchsorted(sampled, places, "right") - 1
    statistics = match[near] - (places - sampled[near])
    new = statistics[suffixes] < length
    new[0] = True
    earliest = np.minimum.reduceat(suffixes, np.flatnonzero(new))
    later = np.empty(len(codes), dtype=bool)
    later[suffixes] = suffixes != earliest[np.cumsum(new) - 1]
    return [later[a : a + max(n - length + 1, 0)] for a, n in zip(starts, sizes, strict=True)]


def runs(marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True)


def _group(table: pa.Table) -> tuple[pa.Table, bytes, np.ndarray]:
    """A group in the order of ids, then texts: its bytes and where documents start."""
    table = table.sort_by([("id", "ascending"), ("text", "ascending")])
    texts = table["text"].combine_chunks().cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = data.to_pybytes()[offsets[0] : offsets[-1]] if data else b""
    return table, data, offsets - offsets[0]


def _ask(buckets: int, length: int, table: pa.Table) -> pa.Table:
    _, data, starts = _group(table)
    _, _, _, anchors, weight = segments(np.frombuffer(data, np.uint8), starts, length)
    keys, inverse = lookups.sorted_unique(anchors)
    counts = np.bincount(inverse, weights=weight, minlength=len(keys)).astype(np.uint32)
    found = lookups.requests(table["grp"][0].as_py(), keys, counts, buckets)
    return pa.Table.from_batches(found, schema=lookups.REQUEST_ARROW)


def _count(asked: pa.Table) -> pa.Table:
    def merge(keys: np.ndarray, inverse: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.minimum(np.bincount(inverse, weights=counts, minlength=len(keys)), CROWDED + 1).astype(np.uint16)

    return pa.Table.from_batches(lookups.answer(asked, "<u4", merge))


def _select(buckets: int, length: int, table: pa.Table, answers: pa.Table) -> pa.Table:
    """Segments whose anchors occur again; those repeated inside the group become spans."""
    columns: dict[str, list] = {name.split()[0]: [] for name in MARKED.split(", ")}
    if len(table):
        table, data, starts = _group(table)
        ids = [LAST if i is None else i for i in table["id"].to_pylist()]
        doc, first, count, anchors, weight = segments(np.frombuffer(data, np.uint8), starts, length)
        keys, inverse = lookups.sorted_unique(anchors)
        often = lookups.replies(answers, "<u2")[inverse] if len(keys) else np.zeros(0)
        wanted = np.flatnonzero(often > 1)
        group, seen = table["grp"][0].as_py(), set()
        fields = zip(doc[wanted].tolist(), first[wanted].tolist(), count[wanted].tolist(), anchors[wanted].tolist(), (often[wanted] > CROWDED).tolist(), (weight[wanted] > 1).tolist(), strict=True)
        for d, at, n, anchor, crowded, recurs in fields:
            for begin, size in ((b, length) for b in range(at, at + n)) if crowded else ((at, n + length - 1),):
                part, start = data[begin : begin + size], begin - int(starts[d])
                again = part in seen
                if crowded and not again:
                    anchor = int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little")
                seen.add(part)
                row = (group, -1 if again else anchor * buckets >> 64, anchor - (1 << 63), ids[d], d, start, start + size, recurs and not crowded, None if again else part)
                for values, value in zip(columns.values(), row, strict=True):
                    values.append(value)
    kinds = {"segment": pa.binary(), "recurs": pa.bool_()}
    return pa.table({name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()})


def _compare(length: int, table: pa.Table) -> pa.Table:
    """Spans of passages that occur earlier in another segment of the same anchors."""
    table = table.sort_by([("id", "ascending"), ("doc", "ascending"), ("start", "ascending")])
    parts, anchors, starts = table["segment"].to_pylist(), table["anchor"].to_pylist(), table["start"].to_pylist()
    spans: list[tuple[int, int, int]] = []
    first: dict[bytes, int] = {}
    for row, part in enumerate(parts):
        if first.setdefault(part, row) != row:  # the whole segment occurred before
            spans.append((row, starts[row], starts[row] + len(part)))
    different: dict[int, int] = {}
    for row in first.values():
        different[anchors[row]] = different.get(anchors[row], 0) + 1
    recurs = table["recurs"].to_pylist()
    rows = [row for row in first.values() if different[anchors[row]] > 1 or recurs[row]]
    for row, marks in zip(rows, repeated_passages([parts[row] for row in rows], length), strict=True):
        spans += [(row, starts[row] + a, starts[row] + b + length) for a, b in runs(marks)]
    at = np.array([s[0] for s in spans], dtype=np.int64)
    return pa.table({
        "grp": table["grp"].take(pa.array(at)), "doc": table["doc"].take(pa.array(at)),
        "start": pa.array([s[1] for s in spans], pa.int64()), "stop": pa.array([s[2] for s in spans], pa.int64()),
    })


def _remove(table: pa.Table, spans: pa.Table) -> pa.Table:
    """Cut the spans out of a group's documents; touching and overlapping ones are one."""
    carried = [name for name in table.column_names if name.startswith("carried_")]
    if not len(table):
        return pa.table({**{n: table[n] for n in carried}, **{n: pa.array([], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")}, "kept": pa.array([], pa.binary())})
    table, data, starts = _group(table)
    removed, pieces, kept = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64), []
    spans = spans.sort_by([("doc", "ascending"), ("start", "ascending")])
    docs, opens, closes = (spans[name].to_numpy() for name in ("doc", "start", "stop"))
    bounds = np.searchsorted(docs, np.arange(len(table) + 1))
    for d, (begin, end) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
        left, at = [], 0
        for start, stop in zip(opens[bounds[d] : bounds[d + 1]].tolist(), closes[bounds[d] : bounds[d + 1]].tolist(), strict=True):
            pieces[d] += start > at or not (left or at)
            if start > at:
                left.append(data[begin + at : begin + start])
            removed[d] += max(0, stop - max(start, at))
            at = max(at, stop)
        kept.append(b"".join([*left, data[begin + at : end]]))
    return pa.table({
        **{n: table[n] for n in carried}, "n_bytes": np.diff(starts), "n_removed": removed, "n_spans": pieces, "kept": pa.array(kept, pa.binary()),
    })


def remove_repeats(
    docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = (),
    group_bytes: int = lookups.GROUP_BYTES,
) -> DataFrame:
    """Per row of ``docs``: id, the columns ``carry``, and what is left of its text.

    ``kept`` (binary) is the UTF-8 text without every byte that belongs to a
    string of ``length`` bytes which also starts earlier: in a smaller id, or
    further up in the same document.  Strings are judged on the input and never
    cross documents.  ``n_bytes``, ``n_removed`` and ``n_spans`` describe the
    cut.  Ids are whole numbers; null comes last, rows that share an id are
    ordered by text.  A null or empty text stays empty, and one shorter than
    ``length`` stays whole.
    """
    spark = docs.sparkSession
    columns = tuple(dict.fromkeys((id_col, *carry)))
    dealt, groups = lookups.deal(docs, id_col, text_col, group_bytes, **{f"carried_{i}": F.col(c) for i, c in enumerate(columns)})
    dealt = dealt.withColumn("id", F.col("id").cast("long"))
    buckets = groups * 2
    answers = dealt.groupBy("grp").applyInArrow(lambda t: _ask(buckets, length, t), lookups.REQUEST).groupBy("bucket").applyInArrow(_count, lookups.ANSWER)
    path = scratch_dir(spark, "segments")
    dealt.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(lambda t, a: _select(buckets, length, t, a), MARKED).write.parquet(path)
    marked = spark.read.parquet(path)
    compared = marked.where("bucket >= 0").groupBy("bucket").applyInArrow(lambda t: _compare(length, t), SPAN)
    spans = marked.where("bucket < 0").select("grp", "doc", "start", "stop").unionByName(compared)
    fields = "".join(f"carried_{i} {docs.schema[c].dataType.simpleString()}, " for i, c in enumerate(columns))
    left = dealt.groupBy("grp").cogroup(spans.groupBy("grp")).applyInArrow(_remove, f"{fields}n_bytes long, n_removed long, n_spans long, kept binary")
    return left.select(*(F.col(f"carried_{i}").alias(c) for i, c in enumerate(columns)), "n_bytes", "n_removed", "n_spans", "kept")


def cut_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with earlier passages cut out of the text; rows with nothing left go.

    Letters that a cut splits are dropped with it.
    """
    others = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c != text_col}
    renamed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(o) for c, o in others.items()))
    left = remove_repeats(renamed, length, "id", "text", tuple(others.values()), **options)
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return left.where("n_removed < n_bytes OR n_bytes = 0").select(*(text.alias(c) if c == text_col else F.col(others[c]).alias(c) for c in docs.columns))
