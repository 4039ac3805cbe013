"""Pack tokenised documents into sequences of fixed length, with certified counts.

Partitions of pieces are packed by best-fit decreasing.  Dual-feasible
functions give each partition a lower bound on its number of sequences; where
the packing has more, the sequences with free room give up their pieces, which
are mixed with those of other such partitions and packed again.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import reduce
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwatch.llm.token_counts import load_tokenizer
from batchwatch.session import scratch_dir

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"
MEMO_ENTRIES = 200_000
"""Words, and parts of words, whose ids one task remembers; it starts afresh beyond them."""
GROUP_PIECES = 200_000
"""Pieces that one task packs at a time."""


BYTE_LETTERS = {b: b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
BYTE_LETTERS |= {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in BYTE_LETTERS)}
"""Code points that byte-level vocabularies write for bytes: printable ones as they are, others from 256 on."""


def word_encoder(tokenizer) -> Callable[[list[str]], list[bytes]]:
    """Return a function giving the ids of words as little-endian unsigned 32-bit numbers.

    Most words are Latin letters with punctuation behind.  The tokenizer folds
    their case and takes letters and punctuation apart, so the letters go to its
    model alone, where many words share them.  A letter whose small form is more
    than letters (a capital I with a dot) would join what follows, so such
    words, like all others, are encoded whole.
    """
    model, stems, tails = tokenizer.model, {}, {"": b""}

    def whole(words: list[str]) -> Iterator[bytes]:
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(encoding.ids, dtype="<u4").tobytes()

    def encode(words: list[str]) -> list[bytes]:
        found, others = [], []
        if len(stems) > MEMO_ENTRIES:
            stems.clear()
        for at, word in enumerate(words):
            letters = word.rstrip(punctuation)
            stem, tail = letters.lower(), word[len(letters) :]
            if not stem.isalpha() or max(stem) >= "\u0250":
                others.append(at)
                found.append(b"")
                continue
            if stem not in stems:
                spelled = stem if stem.isascii() else stem.encode().decode("latin-1").translate(BYTE_LETTERS)
                stems[stem] = array("I", [token.id for token in model.tokenize(spelled)]).tobytes()
            if tail not in tails:
                tails[tail] = next(whole([tail]))
            found.append(stems[stem] + tails[tail])
        for at, ids in zip(others, whole([words[at] for at in others]), strict=True):
            found[at] = ids
        return found

    return encode


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Tokenise every text, end it with ``end_id`` and cut it at ``capacity`` tokens.

    The tokenizer must fold case and drop white space, so that words are encoded
    alike alone and in the text; each distinct one is encoded once.
    A null or empty text is the single token ``end_id``.  ``ids_crc32`` is the
    checksum of a piece's ids as little-endian unsigned 32-bit numbers.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, memo = word_encoder(load_tokenizer(tokenizer_path)), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1_024):
                part = batch.slice(at, 1_024)
                lists = pc.ascii_split_whitespace(pc.fill_null(part.column(1), "").cast(pa.large_string()))
                ends = lists.offsets.to_numpy()
                coded = lists.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
                words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
                if len(memo) > MEMO_ENTRIES:
                    memo.clear()
                new = [word for word in words if word not in memo]
                memo.update(zip(new, encode(new), strict=True))

                ids = np.empty(len(words), dtype=object)
                ids[:] = [memo[word] for word in words]
                tokens = ids[coded.indices.to_numpy(zero_copy_only=False)].tolist()
                edges, end = (ends - ends[0]).tolist(), np.uint32(end_id).tobytes()
                rows, pieces, firsts, lengths, sums = [], [], [], [], []
                for row, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    text = b"".join([*tokens[a:b], end])
                    for piece, start in enumerate(range(0, len(text) // 4, capacity)):
                        cut = text[4 * start : 4 * (start + capacity)]
                        rows.append(row)
                        pieces.append(piece)
                        firsts.append(start)
                        lengths.append(len(cut) // 4)
                        sums.append(crc32(cut))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (firsts, lengths, sums))],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, {PIECE_COLUMNS}").withColumnRenamed("id", id_col)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Least number of sequences that any packing of ``lengths`` needs.

    For each t, the dual-feasible function that rounds lengths over
    capacity - t up to a whole sequence and those under t down to nothing
    bounds the count from below; so do the step functions
    floor((k + 1) x / capacity) / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, weight = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    middle = weight[capacity - t] - np.where(t > 0, weight[np.maximum(t - 1, 0)], 0)
    best = int(np.max(number[-1] - number[capacity - t] + -(-middle // capacity)))
    x = np.arange(capacity + 1)
    for k in range(1, 21):
        steps = np.where((k + 1) * x % capacity == 0, k * x, (k + 1) * x // capacity * capacity)
        best = max(best, -(-int((steps * counts).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of each length, free room of each sequence.

    Bit r of ``rooms`` tells that some sequence has room r left, so the
    tightest one that fits is found by one shift.
    """
    sequence, offset, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = target, capacity - room
        free[target] = left = room - length
        if left:
            by_room[left].append(target)
            rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``gap`` to a table with a column ``length``.

    Lengths lie between 1 and ``capacity``; repeated rows are packed one by
    one and an empty table stays empty.  All other columns pass through.
    ``gap`` says how many sequences more than proven necessary the partition
    of the piece has; 0 certifies the best packing of that partition.

    Partitions with a gap open their sequences that have room and exchange the
    pieces, pass after pass, until that saves no sequence any more.  Each pass
    is written to the shared store, so lost executors cost a pass at most.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "gap")]
    fields = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)

    def packed(number: int):
        def run(table: pa.Table) -> pa.Table:
            lengths = table["length"].to_numpy()
            sequence, offset, free = best_fit(lengths, capacity)
            gap = len(free) - lower_bound(lengths, capacity)
            ids = (np.int64(number) << 48) + (np.int64(table["pack_group"][0].as_py()) << 20) + sequence
            added = {"sequence_id": ids, "offset": offset, "gap": np.full(len(ids), gap), "reopened": (free[sequence] > 0) & (gap > 0)}
            return pa.table({**{c: table[c] for c in columns}, **added})

        return run

    def sequences(table: DataFrame) -> int:
        return table.where("offset = 0").count()

    closed, opened, waiting, number = [], None, pieces.select(columns), 0
    while True:
        groups = max(1, -(-waiting.count() // group_pieces))
        spread = F.pmod(F.xxhash64(F.lit(number), *[F.col(f"`{c}`") for c in columns]), F.lit(groups))
        path = scratch_dir(spark, f"packing-{number}")
        waiting.withColumn("pack_group", spread).groupBy("pack_group").applyInArrow(
            packed(number), f"{fields}, sequence_id long, offset long, gap long, reopened boolean"
        ).write.parquet(path)
        done = spark.read.parquet(path)
        if opened is not None and sequences(done) >= sequences(opened):
            closed.append(opened)  # the exchange saved nothing, so the earlier places stand
            break
        if groups == 1:
            closed.append(done)  # nothing is left to exchange with
            break
        closed.append(done.where("NOT reopened"))
        opened, number = done.where("reopened"), number + 1
        waiting = opened.select(columns)
    return reduce(DataFrame.unionByName, closed).drop("reopened")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> DataFrame:
    """Pieces of all ``docs`` with their place in sequences of ``capacity`` tokens.

    Columns: id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``, ``gap`` (see :func:`pack`).  Only documents
    longer than a sequence are cut.  Null and repeated ids keep their rows; other columns are not read.
    """
    path = scratch_dir(docs.sparkSession, "pieces")
    cut_documents(docs, tokenizer_path, capacity, id_col, text_col, end_id).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)
