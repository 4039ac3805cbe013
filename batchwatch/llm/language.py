"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  The
likelihood of a word is the sum over every way to cut it into pieces, found by
a forward pass; a text's is the product over its words.  Expectation
maximisation learns the piece probabilities from labelled texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*")
MARK = "▁"
"""What the vocabulary puts in front of a word."""
STRETCH = 30
"""Longer runs of letters are scored in stretches, which keeps products in range."""
UNKNOWN = 1e-7
"""Probability of a letter that no piece covers, the same in every language."""


@dataclass
class Model:
    """Piece probabilities: one row per piece, one column per language."""

    languages: list[str]
    pieces: dict[str, int]
    probability: np.ndarray
    keys: tuple[np.ndarray, ...] | None = None


def read_pieces(vocabulary_path: str) -> dict[str, int]:
    """Pieces of letters from a sentencepiece vocabulary, numbered from 0."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_path)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return {piece: i for i, piece in enumerate(sorted(p for p in found if WORD.fullmatch(p.removeprefix(MARK)) or p == MARK))}


def count_words(text: str) -> Counter:
    """Lower-case words of a text, marked and cut into stretches."""
    words = Counter(WORD.findall(text.lower()))
    long = [word for word in words if len(word) > STRETCH]
    for word in long:
        n = words.pop(word)
        for at in range(0, len(word), STRETCH):
            words[word[at : at + STRETCH]] += n
    return words


def _hashes(points: np.ndarray, at: np.ndarray, before: np.ndarray | int, k: int) -> np.ndarray:
    """Hash of the ``k`` letters from ``at``, given that of the first ``k - 1``."""
    return (before + points[at + k - 1].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


def piece_keys(pieces: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of all pieces, their numbers, and a table that rules out most others."""
    keys = np.zeros(len(pieces), dtype=np.uint64)
    for i, piece in enumerate(pieces):
        points = np.frombuffer(piece.encode("utf-32-le"), dtype=np.uint32)
        h: np.ndarray | int = np.zeros(1, dtype=np.uint64)
        for k in range(1, len(points) + 1):
            h = _hashes(points, np.zeros(1, dtype=np.int64), h, k)
        keys[i] = h[0]
    order = np.argsort(keys)
    seen = np.zeros(1 << 20, dtype=bool)
    seen[keys >> np.uint64(44)] = True
    return keys[order], np.array(list(pieces.values()), dtype=np.int64)[order], seen


def lattice(words: list[str], pieces: dict[str, int], table: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, ...]:
    """All pieces inside ``words``: word, start, end and piece, sorted by end and word.

    Piece -1 stands for a single letter that the vocabulary lacks.
    """
    keys, numbers, seen = table or piece_keys(pieces)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    points = np.frombuffer("".join(MARK + w for w in words).encode("utf-32-le"), dtype=np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    firsts = np.cumsum(lengths) - lengths
    left = (firsts + lengths)[word] - np.arange(len(points))
    at, h = np.arange(len(points)), np.zeros(len(points), dtype=np.uint64)
    found = []
    for k in range(1, max(map(len, pieces), default=1) + 1):
        enough = left[at] >= k
        at, h = at[enough], h[enough]
        h = _hashes(points, at, h, k)
        maybe = np.arange(len(at)) if k == 1 else np.flatnonzero(seen[h >> np.uint64(44)])
        place = np.minimum(np.searchsorted(keys, h[maybe]), max(len(keys) - 1, 0))
        piece = np.where(keys[place] == h[maybe], numbers[place], -1) if len(keys) else np.full(len(maybe), -1)
        real = np.ones(len(maybe), dtype=bool) if k == 1 else piece >= 0
        found.append((at[maybe][real], np.full(int(real.sum()), k), piece[real]))
    begin, size, piece = (np.concatenate(x) for x in zip(*found, strict=True))
    start = begin - firsts[word[begin]]
    order = np.argsort((start + size) * len(words) + word[begin], kind="stable")
    return word[begin][order], start[order], (start + size)[order], piece[order]


def forward(words: list[str], arcs: tuple[np.ndarray, ...], weight: np.ndarray) -> np.ndarray:
    """Summed probability of all segmentations up to each position of each word.

    ``weight`` has a row per arc and a column per language; the result has the
    axes word, position, language.
    """
    word, start, end, _ = arcs
    alpha = np.zeros((len(words), max(map(len, words), default=0) + 2, weight.shape[1]))
    alpha[:, 0] = 1.0
    cuts = np.searchsorted(end, np.arange(1, alpha.shape[1] + 1))
    for j in range(1, alpha.shape[1]):
        own = slice(cuts[j - 1], cuts[j])
        part = alpha[word[own], start[own]] * weight[own]
        if len(part):
            firsts = np.flatnonzero(np.diff(word[own], prepend=-1))
            alpha[word[own][firsts], j] = np.add.reduceat(part, firsts)
    return alpha


def word_scores(words: list[str], model: Model) -> np.ndarray:
    """Log-likelihood of each word in each language."""
    out = np.zeros((len(words), len(model.languages)))
    table = np.vstack([model.probability, np.full(len(model.languages), UNKNOWN)])
    by_length = np.argsort([len(w) for w in words], kind="stable")  # few positions stay empty
    keys = piece_keys(model.pieces) if model.keys is None else model.keys
    for at in range(0, len(words), 20_000):
        own = by_length[at : at + 20_000]
        some = [words[i] for i in own]
        arcs = lattice(some, model.pieces, keys)
        alpha = forward(some, arcs, table[arcs[3]])
        out[own] = np.log(alpha[np.arange(len(some)), [len(w) + 1 for w in some]])
    return out


def learn_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], rounds: int) -> np.ndarray:
    """Piece probabilities that expectation maximisation finds for counted words."""
    arcs = lattice(words, pieces)
    word, start, end, piece = arcs
    last = np.array([len(w) + 1 for w in words], dtype=np.int64)
    p = np.append(np.full(len(pieces), 1.0 / max(len(pieces), 1)), UNKNOWN)
    for _ in range(rounds):
        weight = p[piece][:, None]
        alpha = forward(words, arcs, weight)[:, :, 0]
        # The backward pass is the forward pass over mirrored positions.
        mirrored = (word, last[word] - end, last[word] - start, piece)
        order = np.lexsort((word, mirrored[2]))
        beta = forward(words, tuple(x[order] for x in mirrored), weight[order])[:, :, 0]
        total = alpha[np.arange(len(words)), last]
        expected = alpha[word, start] * weight[:, 0] * beta[word, last[word] - end] * (counts / total)[word]
        found = np.bincount(piece[piece >= 0], weights=expected[piece >= 0], minlength=len(pieces)) + 0.01
        p = np.append(found / found.sum(), UNKNOWN)
    return p[:-1]


def fit(
    labelled: DataFrame, vocabulary_path: str, text_col: str = "text", lang_col: str = "lang",
    docs_per_language: int = 1_000, rounds: int = 3,
) -> Model:
    """Learn a model from labelled texts; rows without text or label are left out.

    Of languages with more than ``docs_per_language`` texts, a sample of about
    that many is used, chosen by a hash of the text.  Words are counted by all
    tasks, and one task per language learns from its counted words.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = read_pieces(vocabulary_path)
    if not languages:
        return Model([], pieces, np.zeros((len(pieces), 0)))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = rows.where(draw < F.element_at(share, F.col("lang")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words: Counter = Counter()
                for text in texts:
                    words.update(count_words(text))
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    def learn(key: tuple[str], table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("word")
        p = learn_pieces(table["word"].tolist(), table["n"].to_numpy(float), pieces, rounds)
        return pd.DataFrame({"lang": [key[0]], "p": [p.tolist()]})

    words = sample.mapInPandas(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    floor = np.full(len(pieces), 1.0 / max(len(pieces), 1))
    learned = {r["lang"]: np.array(r["p"]) for r in words.groupBy("lang").applyInPandas(learn, "lang string, p array<double>").collect()}
    return Model(languages, pieces, np.stack([learned.get(lang, floor) for lang in languages], axis=1))


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id, ``lang_pred`` and ``score``, its posterior (0 to 1).

    ``id_col`` may name any column, a struct of the whole row included.

    A null text, and one without a letter, is ``und`` with score 0.  Whole
    texts are read; each distinct word of a batch is scored once.  Null and
    repeated ids keep their rows and other columns are not read.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # Vocabulary x languages numbers, sent without the class so that executors need not have this package.
    parts = model.languages, model.pieces, model.probability, piece_keys(model.pieces)
    shared = docs.sparkSession.sparkContext.broadcast(parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        memo: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                counted = [count_words(text or "") for text in part.column(1).to_pylist()]
                if len(memo) > 500_000:
                    memo, scores = {}, scores[:0]
                new = [word for word in dict.fromkeys(w for words in counted for w in words) if word not in memo]
                memo.update(zip(new, range(len(memo), len(memo) + len(new)), strict=True))
                scores = np.concatenate([scores, word_scores(new, model)]) if new else scores
                langs, posts = [], []
                for words in counted:
                    if not words or not model.languages:
                        langs.append("und")
                        posts.append(0.0)
                        continue
                    total = np.array(list(words.values()), dtype=float) @ scores[[memo[w] for w in words]]
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    posts.append(float(1.0 / np.exp(total - total[best]).sum()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(posts, pa.float64())], names=["id", "lang_pred", "score"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)


def keep_known(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is told with a posterior of ``least`` or more."""
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    return identify(whole, model, "row").where((F.col("lang_pred") != "und") & (F.col("score") >= least)).select("row.*")


def default_vocabulary() -> str:
    """The vocabulary file that the environment's tokenizer folder provides."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
