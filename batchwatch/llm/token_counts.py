"""Exact token counts of whole texts, huge documents included.

A text is encoded in *stretches*: it may be cut in front of any space that
follows a character which is not white space, because a byte-level split
pattern ends a word there whatever stands around it.  Most stretches are words
that occur again and again, so each distinct one is encoded once per task.

Huge documents are encoded in overlapping chunks with offsets.  Neighbouring
chunks are spliced at a boundary that both encodings have and that such a cut
proves stable; if an overlap holds none, it is widened until one appears.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# What the tokenizers' split patterns take as white space.
WHITE = "\t-\r \x85\xa0  -     　"
DOUBTFUL = re.compile(f"[{WHITE}] ")
CUT = re.compile(f"(?<=[^{WHITE}])(?= )")
STABLE = re.compile(f"[^{WHITE}](?= [^{WHITE}])")

MEMO_ENTRIES = 1_000_000
"""Distinct stretches remembered by one task; the memo starts afresh beyond it."""


def stretches(text: str) -> list[str]:
    """Cut ``text`` into parts that are encoded alike alone and in the text."""
    if DOUBTFUL.search(text):  # a space after white space belongs to what is before it
        return CUT.split(text)
    head, *rest = text.split(" ")
    return [head, *map(" ".__add__, rest)]


def chunked_length(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded in chunks of ``chunk`` characters.

    Consecutive chunks share ``overlap`` characters; an overlap without a
    proven boundary is doubled, and the chunk grows with it, so one unbroken
    run of characters ends up in a single chunk.
    """
    total, start, size = 0, 0, chunk
    encoding = tokenizer.encode(text[:size], add_special_tokens=False)
    while start + size < len(text):
        end, shared, found = start + size, overlap, None
        while found is None:
            begin = max(start, end - shared)
            following = tokenizer.encode(text[begin : begin + max(chunk, 2 * shared)], add_special_tokens=False)
            found = _common_boundary(text, start, encoding, begin, following, end)
            if found is None and begin == start:  # no boundary in the whole chunk: take a longer one
                break
            shared *= 2
        if found is None:
            size *= 2
            encoding = tokenizer.encode(text[start : start + size], add_special_tokens=False)
            continue
        cut, before, _ = found
        total += before
        start, size = cut, chunk
        encoding = tokenizer.encode(text[start : start + size], add_special_tokens=False)
    return total + len(encoding)


def _common_boundary(text, start, left, begin, right, end):
    """First stable cut in text[begin:end] that is a token boundary of both encodings."""
    ends = np.array([e for _, e in left.offsets], dtype=np.int64) + start
    others = np.array([e for _, e in right.offsets], dtype=np.int64) + begin
    for match in STABLE.finditer(text, begin, end):
        cut = match.end()
        if cut <= start or cut >= end - 1:
            continue
        before, after = np.searchsorted(ends, cut, "right"), np.searchsorted(others, cut, "right")
        if before and ends[before - 1] == cut and after and others[after - 1] == cut:
            return cut, int(before), int(after)
    return None


def counter(tokenizer, huge: int, overlap: int) -> Callable[[list[str | None]], list[int]]:
    """Return a function that counts the tokens of a list of texts (None: 0)."""
    memo: dict[str, int] = {}

    def count(texts: list[str | None]) -> list[int]:
        parts = [stretches(text) if text and len(text) <= huge else [] for text in texts]
        if len(memo) > MEMO_ENTRIES:
            memo.clear()
        new = list(set().union(*parts) - memo.keys())
        memo.update(zip(new, map(len, tokenizer.encode_batch(new, add_special_tokens=False)), strict=True))
        return [
            chunked_length(tokenizer, text, huge, overlap) if text and len(text) > huge else sum(map(memo.__getitem__, own))
            for text, own in zip(texts, parts, strict=True)
        ]

    return count


def load_tokenizer(path: str):
    """A tokenizer without truncation or padding that uses the task's own core only."""
    import os

    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    huge: int = 65_536, overlap: int = 1_024,
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``, both long.

    ``tokenizer_path`` names a byte-level tokenizer file that every executor
    can open.  Texts of more than ``huge`` characters are encoded in
    overlapping chunks.  A null or empty text has 0 bytes and 0 tokens; null
    and repeated ids keep their rows; other columns are not read, so their
    names may clash; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(load_tokenizer(tokenizer_path), huge, overlap)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = part.column(1)
                n_bytes = pc.fill_null(pc.cast(pc.binary_length(texts), pa.int64()), 0)
                n_tokens = pa.array(count(texts.to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), n_bytes, n_tokens], names=["id", "n_bytes", "n_tokens"])

    counted = docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
