"""Join texts whose word shingles have a high Jaccard similarity.

Jaccard distance is a metric, which the join uses twice.  Between unrelated
texts it is 1, so pivots chosen at random tell nothing; pivots are found by
content instead.  The shingles of a text are dealt into more slices than two
similar texts can differ in, so such texts agree in a whole slice.  All texts
with an equal slice belong to the region of the one with the least fingerprint,
its pivot; texts between regions are copied to each.

Texts that merely share a passage also agree in some slices.  So regions first
hold parity sketches, a sixtieth of a set or less, which bound the distance of
two texts from below; sets travel only to regions where they may have a partner.

Inside a region, distances to the pivot are measured exactly.  Texts within the
threshold are linked to it.  The others, and those at the boundary that the
triangle inequality allows near them, split into windows of distance that join
among themselves in the same way, until nothing is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwatch.llm import lookups
from batchwatch.llm.components import connect, stored, tiles

REGION = 4_000
"""Texts that one task compares; larger regions are split into pairs of blocks."""
SKETCHES = 20_000
"""Sketches that one group holds on average, of as many regions as that takes."""
FOUND = "row_id long, n_shingles long, fingerprint long, pivot long, grp long, sketch binary"
MEMBER = "pivot long, low long, high long, fingerprint long, grp long, row_id long"
PLACED = "pivot long, low long, high long, fingerprint long, shingles binary"
ODD = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text.

    A text with fewer words has one shingle, the whole sequence; one without
    words has none.
    """
    hashes, tokens, starts = lookups.words_of(texts)
    words = lookups.mix(hashes)[tokens] if len(tokens) else np.zeros(0, np.uint64)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        width = min(size, b - a)
        if not width:
            yield words[:0]
            continue
        h = np.full(b - a - width + 1, width, np.uint64)
        for k in range(width):
            h = lookups.mix(h * ODD[0] + words[a + k : b - width + 1 + k])
        h.sort()
        yield h[np.append(True, h[1:] != h[:-1])]


def bands(n: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """Size bands in which a set of ``n`` can meet a similar one.

    A pair meets in the band of its smaller set.  Yields the band, its number of
    slices and in how many shingles the set can differ from a similar one there:
    a smaller set of s shingles leaves room for s * (100 - percent) / percent.
    There are more slices than that, so similar sets agree in some.
    """
    low, least = 1, -(-percent * n // 100)
    while low <= n:
        high = max(low + 1, low * 3 // 2)
        if high > least:
            most = (high - 1) * (100 - percent) // percent
            yield low, most + most // 8 + 2, min(n, high - 1) * (100 - percent) // percent
        low = high


def slice_keys(h: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of all slices by which a similar set can be found.

    Empty slices agree without meaning and would gather unrelated sets.  If two
    similar sets agreed in empty slices only, every filled one would hold a
    difference; so a set with more filled slices than that needs no empty ones.
    """
    keys, scrambled = [], lookups.mix(h * ODD[1])
    for band, slices, differ in bands(len(h), percent):
        place = (h % np.uint64(slices)).astype(np.int64)
        sums = np.zeros(slices, np.uint64)
        np.add.at(sums, place, scrambled)
        named = lookups.mix(sums ^ lookups.mix((np.uint64(band) << np.uint64(32)) + np.arange(slices, dtype=np.uint64)))
        full = np.bincount(place, minlength=slices) > 0
        keys.append(named[full] if full.sum() > differ else named)
    return np.concatenate(keys) if keys else h[:0]


def fingerprint(h: np.ndarray) -> int:
    """One number above 0 for a whole set."""
    return int(lookups.mix(np.array([lookups.mix(h ^ ODD[1]).sum(dtype=np.uint64) + np.uint64(len(h))], np.uint64))[0] >> np.uint64(1)) | 1


FOUND_ARROW = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}[k]) for n, k in (f.split() for f in FOUND.split(", "))])


def filled(columns: dict[str, list | pa.Array], rows: int) -> pa.Table:
    """A table of the columns of ``FOUND``, null where none is given."""
    return pa.table([pa.array(columns.get(f.name, [None] * rows), f.type) for f in FOUND_ARROW], schema=FOUND_ARROW)


def parities(h: np.ndarray) -> bytes:
    """Bits telling whether an odd number of a set's hashes fall in each cell.

    The number of cells is the power of two from twice the size of the set.
    """
    cells = 1 << max(6, (2 * len(h) - 1).bit_length())
    odd = np.bincount((h & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def with_partner(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """Whether each set may be similar to another one, judged by parity sketches.

    Every hash that only one of two sets holds changes one bit, so sets differ
    in at least as many hashes as their sketches in bits.  Larger sketches are
    folded to the width of smaller ones, which keeps that true.
    """
    found, widths = np.zeros(len(sizes), dtype=bool), np.array([len(s) // 8 for s in sketches], dtype=np.int64)
    for width in np.unique(widths).tolist():
        members = np.flatnonzero((widths >= width) & (widths * percent <= width * 200))
        members = members[np.argsort(widths[members], kind="stable")]
        rows = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width), axis=0) for i in members])
        for i in range(int((widths[members] == width).sum())):
            others = members[i + 1 :]
            differ = np.bitwise_count(rows[i + 1 :] ^ rows[i]).sum(axis=1, dtype=np.int64)
            near = differ * (100 + percent) <= (sizes[members[i]] + sizes[others]) * (100 - percent)
            found[others[near]] = True
            found[members[i]] |= near.any()
    return found


def starts(*columns: np.ndarray) -> np.ndarray:
    """Where rows sorted by ``columns`` begin a new combination of their values."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def join_region(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a region, found from pivot to pivot.

    Each link joins two components, so there are fewer links than sets.  Sets
    that are connected already need no comparison with each other, so the next
    pivot comes from the smallest component of those still waiting.
    """
    reach, waiting = (100 - percent) / 100 + 1e-9, [np.arange(len(sets))]
    sizes, component = np.array([len(s) for s in sets], dtype=np.int64), np.arange(len(sets))
    while waiting:
        members = waiting.pop()
        _, place, count = np.unique(component[members], return_inverse=True, return_counts=True)
        if len(count) < 2:
            continue
        at = int(np.argmin(count[place]))
        pivot, others = int(members[at]), np.delete(members, at)
        everything, own = np.concatenate([sets[i] for i in others]), sets[pivot]
        found = own[np.minimum(np.searchsorted(own, everything), len(own) - 1)] == everything
        shared = np.diff(np.concatenate([[0], np.cumsum(found)])[np.append(0, np.cumsum(sizes[others]))])
        union = sizes[pivot] + sizes[others] - shared
        near, distance = 100 * shared >= percent * union, 1 - shared / union
        merged, first = np.unique(component[others[near]], return_index=True)
        yield from ((pivot, int(i)) for i, c in zip(others[near][first], merged, strict=True) if c != component[pivot])
        component[np.isin(component, merged)] = component[pivot]
        if near.all():
            continue
        keep = ~near | (distance >= distance[~near].min() - reach)
        others, distance = others[keep], distance[keep]
        order = np.argsort(distance, kind="stable")
        waiting += np.split(others[order], np.flatnonzero(np.diff(distance[order]) > reach) + 1)


def similar_texts(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    group_bytes: int = lookups.GROUP_BYTES, region: int = REGION,
) -> DataFrame:
    """Per row of ``docs``: id, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of ``shingle``-word shingles share
    ``percent`` of their union or more; letters A-Z count as lower case.
    ``component_id`` is the smallest id reachable by links, its own for a text
    without words, which is linked with nothing.  Ids are whole numbers; null
    ids are ignored in the smallest, rows that share an id keep their rows.
    Shingles and whole sets are compared by 64-bit hashes.
    """
    dealt, groups = lookups.deal(docs, id_col, text_col, group_bytes)
    dealt = dealt.withColumn("id", F.col("id").cast("long"))
    buckets = groups * 2

    def keyed(table: pa.Table) -> tuple[list, list[int], dict[int, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Sets of a group, and its slice keys in sorted order with their owners."""
        sizes, prints, distinct = [], [], {}
        for h in shingle_sets(table["text"].combine_chunks(), shingle):
            sizes.append(len(h))
            prints.append(fingerprint(h) if len(h) else None)
            if len(h):
                distinct.setdefault(prints[-1], h)
        keys = [slice_keys(distinct[p], percent) for p in sorted(distinct)]
        owners = np.repeat(np.array(sorted(distinct), np.uint64), [len(k) for k in keys])
        keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(keys, kind="stable")
        return sizes, prints, distinct, keys[order], owners[order]

    def ask(table: pa.Table) -> pa.Table:
        *_, keys, owners = keyed(table)
        found = list(lookups.requests(table["grp"][0].as_py(), keys, owners, buckets))
        return pa.Table.from_batches(found, schema=lookups.REQUEST_ARROW)

    def choose(asked: pa.Table) -> pa.Table:
        def merge(keys: np.ndarray, inverse: np.ndarray, owners: np.ndarray) -> np.ndarray:
            order = np.lexsort((owners, inverse))
            first = np.flatnonzero(np.diff(inverse[order], prepend=-1))
            last = np.append(first[1:], len(order)) - 1
            least, most = owners[order[first]], owners[order[last]]
            return np.where(least != most, least, np.uint64(0))  # 0: no other set has this slice

        return pa.Table.from_batches(lookups.answer(asked, "<u8", merge))

    def place(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return pa.Table.from_batches([], schema=FOUND_ARROW)
        sizes, prints, distinct, _, owners = keyed(table)
        pivots = lookups.replies(answers, "<u8")
        pairs = np.unique(np.stack([owners, pivots], axis=1)[pivots > 0], axis=0).tolist()
        own = {"row_id": table["id"].combine_chunks(), "n_shingles": sizes, "fingerprint": prints}
        sketches = {p: parities(distinct[p]) for p in {p for p, _ in pairs}}
        holder = dict(zip(reversed(prints), reversed(table["id"].to_pylist()), strict=True))
        regions = {
            "row_id": [holder[p] for p, _ in pairs],
            "n_shingles": [len(distinct[p]) for p, _ in pairs],
            "fingerprint": [p for p, _ in pairs],
            "pivot": [q for _, q in pairs],
            "grp": [table["grp"][0].as_py()] * len(pairs),
            "sketch": [sketches[p] for p, _ in pairs],
        }
        return pa.concat_tables([filled(own, len(sizes)), filled(regions, len(pairs))])

    def meet(table: pa.Table) -> pa.Table:
        tile = ["pivot", "low", "high"]
        table = table.sort_by([(c, "ascending") for c in [*tile, "fingerprint", "grp"]])
        table = table.take(starts(*(table[c].to_numpy() for c in [*tile, "fingerprint"])))
        sizes, sketches, near = table["n_shingles"].to_numpy(), table["sketch"].to_pylist(), np.zeros(len(table), dtype=bool)
        edges = np.append(starts(*(table[c].to_numpy() for c in tile)), len(table)).tolist()
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            near[a:b] = b - a > 1 and with_partner(sizes[a:b], sketches[a:b], percent)
        return table.filter(pa.array(near)).select([*tile, "fingerprint", "grp", "row_id"])

    def send(table: pa.Table, members: pa.Table) -> pa.Table:
        wanted, sets = set(members["fingerprint"].to_pylist()), {}
        for h in shingle_sets(table["text"].combine_chunks(), shingle) if wanted else ():
            if len(h) and (name := fingerprint(h)) in wanted:
                sets[name] = h.tobytes()
        shingles = pa.array([sets[name] for name in members["fingerprint"].to_pylist()], pa.binary())
        return members.select(["pivot", "low", "high", "fingerprint"]).append_column("shingles", shingles)

    def link(table: pa.Table) -> pa.Table:
        sets = dict(zip(table["fingerprint"].to_pylist(), (np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()), strict=True))
        names = sorted(sets)
        found = list(join_region([sets[n] for n in names], percent))
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.int64()), "b": pa.array([names[j] for _, j in found], pa.int64())})

    answers = dealt.groupBy("grp").applyInArrow(ask, lookups.REQUEST).groupBy("bucket").applyInArrow(choose, lookups.ANSWER)
    found = stored(dealt.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(place, FOUND), "regions")
    regions = found.where("pivot IS NOT NULL").select("pivot", "fingerprint", "n_shingles", "grp", "row_id", "sketch")
    parts = regions.count() // SKETCHES + 1
    tiled = tiles(regions, ["pivot"], F.xxhash64("fingerprint"), region)
    tiled = tiled.select("pivot", "low", "high", "fingerprint", "n_shingles", "grp", "row_id", "sketch")
    part = F.pmod(F.xxhash64("pivot", "low", "high"), F.lit(parts)).alias("part")
    members = stored(tiled.groupBy(part).applyInArrow(meet, MEMBER), "members")
    holders = members.select(F.col("row_id").alias("holder")).distinct()
    needed = dealt.join(holders, F.col("id").eqNullSafe(F.col("holder")), "left_semi")
    sets = needed.groupBy("grp").cogroup(members.groupBy("grp")).applyInArrow(send, PLACED)
    roots = connect(sets.groupBy("pivot", "low", "high").applyInArrow(link, "a long, b long"))
    rows = found.where("pivot IS NULL").join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rows = rows.select("row_id", "n_shingles", F.coalesce("component", "fingerprint").alias("class"))
    smallest = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("row_id").alias("first"))
    return rows.join(smallest, "class", "left").select(
        F.col("row_id").alias(id_col), "n_shingles", F.when(F.col("class").isNull(), F.col("row_id")).otherwise(F.col("first")).alias("component_id")
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` per group of similar texts: the first text of the smallest id.

    Rows without an id are kept.
    """
    groups = similar_texts(docs, id_col=id_col, text_col=text_col, **options).select(F.col(id_col).alias("kept_id"), "component_id")
    firsts = groups.where("kept_id = component_id").select("kept_id").distinct()
    rank = F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col)))
    whole = docs.select(F.col(id_col), F.struct(*docs.columns).alias("row"), F.col(text_col)).where(F.col(id_col).isNotNull())
    kept = whole.join(firsts, whole[id_col] == F.col("kept_id"), "left_semi").withColumn("rank", rank).where("rank = 1").select("row.*")
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
