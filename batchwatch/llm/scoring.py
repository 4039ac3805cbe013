"""Score texts with an n-gram model read as a weighted backoff automaton.

The state of the automaton is the last word read.  A state has an arc for every
word that followed it in training; for any other word it takes its failure arc
to the empty state, at a cost, and goes on from there.  One pass over a text
from left to right adds up the log-probabilities.

With c for training counts, N tokens, V distinct ones and prior weight m:

* empty state: p(w) = (c(w) + 1) / (N + V + 1)
* state h: p(w | h) = (c(h w) + m p(w)) / (c(h) + m); for words without an arc
  that is the failure arc's weight m / (c(h) + m) times p(w)

so the probabilities of every state add up to one.  The automaton grows with
the corpus; each group of documents gets only the arcs that its texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwatch.llm import lookups
from batchwatch.session import scratch_dir

END = np.uint64(0x5BD1E9955BD1E996)
START = np.uint64(0x2545F4914F6CDD1D)
PRIOR = 500.0


def read_tokens(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Tokens and transitions of texts, each ending with an end token.

    Returns distinct token keys, the token of each position, distinct arc keys,
    the arc and the state before each position, and where each text starts.
    States are token numbers; the end token's stands for the start of a text.
    """
    hashes, tokens, starts = lookups.words_of(texts)
    n = len(starts) - 1
    end = len(hashes)
    token = np.insert(tokens, starts[1:], end)
    starts = starts + np.arange(n + 1)
    state = np.empty_like(token)
    state[1:] = token[:-1]
    state[starts[:-1]] = end
    words = np.append(hashes, END)
    arcs, arc = lookups.sorted_unique(state * len(words) + token)
    before = np.append(hashes, START)
    odd = np.uint64(1)  # the last bit keeps tokens and arcs apart
    arc_keys = lookups.mix(before[arcs // len(words)] * np.uint64(0x9E3779B97F4A7C15) + words[arcs % len(words)]) | odd
    return lookups.mix(words) & ~odd, token, arc_keys, arc, state, starts


def score_texts(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", prior: float = PRIOR,
    group_bytes: int = lookups.GROUP_BYTES,
) -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``train`` holds.

    Columns: id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (from the empty state only) and
    ``score``.  A null or empty text is its end token alone.  A null ``train``
    is false.  Null and repeated ids keep their rows; other columns are not
    read.  Words are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    dealt, groups = lookups.deal(docs, id_col, text_col, group_bytes, train=F.coalesce(train, F.lit(False)))
    buckets = groups * 2

    def ask(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, token, arcs, arc, _, starts = read_tokens(table["text"].combine_chunks())
        learned = np.repeat(table["train"].to_numpy(), np.diff(starts))
        counts = np.concatenate([np.bincount(token[learned], minlength=len(keys)), np.bincount(arc[learned], minlength=len(arcs))])
        everything = np.concatenate([keys, arcs])
        order = np.argsort(everything)
        return pa.Table.from_batches(lookups.requests(table["grp"][0].as_py(), everything[order], counts[order].astype(np.uint32), buckets))

    def total(asked: pa.Table) -> pa.Table:
        tokens = np.zeros(2, np.uint64)

        def merge(keys: np.ndarray, inverse: np.ndarray, counts: np.ndarray) -> np.ndarray:
            sums = np.bincount(inverse, weights=counts, minlength=len(keys)).astype(np.uint64)
            words = sums[keys & np.uint64(1) == 0]
            tokens[:] = words.sum(), (words > 0).sum()
            return sums

        answers = list(lookups.answer(asked, "<u4", merge))
        summary = pa.RecordBatch.from_pylist([{"grp": -1, "bucket": asked["bucket"][0].as_py(), "reply": tokens.tobytes()}], schema=answers[0].schema)
        return pa.Table.from_batches([*answers, summary])

    path = scratch_dir(spark, "ngram-counts")
    dealt.groupBy("grp").applyInArrow(ask, lookups.REQUEST).groupBy("bucket").applyInArrow(total, lookups.ANSWER).write.parquet(path)
    answers = spark.read.parquet(path)
    summary = [np.frombuffer(r["reply"], np.uint64) for r in answers.where("grp = -1").select("reply").toLocalIterator()]
    n, v = (int(x) for x in np.sum(summary, axis=0)) if summary else (0, 0)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, token, arcs, arc, state, starts = read_tokens(table["text"].combine_chunks())
        everything = np.concatenate([keys, arcs])
        counts = np.empty(len(everything))
        counts[np.argsort(everything)] = lookups.replies(answers, "<u8")
        seen, followed = counts[: len(keys)], counts[len(keys) :]
        empty = (seen + 1) / (n + v + 1)
        from_state = (followed[arc] + prior * empty[token]) / (seen[state] + prior)
        sums = lambda x: np.add.reduceat(x, starts[:-1])
        columns = {
            "id": table["id"], "n_tokens": np.diff(starts), "n_known": sums((seen[token] > 0).astype(np.int64)),
            "train_tokens": np.full(len(table), n), "base_score": sums(np.log10(empty)[token]), "score": sums(np.log10(from_state)),
        }
        return pa.table(columns)

    id_type = dealt.schema["id"].dataType.simpleString()
    fields = f"id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("grp").cogroup(answers.where("grp >= 0").groupBy("grp")).applyInArrow(score, fields).withColumnRenamed("id", id_col)
