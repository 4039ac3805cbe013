"""Decontamination and importance resampling against plain Python; all texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from batchwatch.llm import decontaminate, importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items():
    draw = random.Random(3)
    words = [f"q{i}é" for i in range(40)]
    long = [" ".join(draw.choice(words) for _ in range(n)) for n in (10, 11, 30, 45)]
    return [(1, long[0]), (2, long[1].upper()), (10, long[2]), (9, long[3]), (3, "short   Item, three"), (4, ""), (5, None), (None, long[2]), (6, long[2]), (7, "...")]


@pytest.fixture(scope="module")
def texts(items):
    draw = random.Random(4)
    filler = lambda n: " ".join(f"w{draw.randrange(300)}" for _ in range(n))
    long = [text for _, text in items if text and len(text) > 40]
    found = [None, "", " .. ", "SHORT-item three", "short item", filler(20), filler(400), long[0] * 2, long[2] + "!" + long[2], filler(9) + ". " + long[1].lower().replace(" ", "\n") + "?"]
    for _ in range(20):
        part = draw.choice(long).split()
        at = draw.randrange(max(1, len(part) - 10))
        found.append(f"{filler(draw.randrange(60))}, {' -'.join(part[at : at + draw.randint(8, 20)])}; {filler(30)}.")
    return [*enumerate(found), (None, found[7]), (6, found[7]), (6, found[6]), (6, found[6])]


@pytest.fixture(scope="module")
def tables(spark, texts, items):
    # n_words and items clash with names that the operator adds.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, n_words int, items string")
    return docs.repartition(3), spark.createDataFrame(items, "item_id long, text string")


def hits(text, items, width=10):
    windows = {}
    for item, own in items:
        words = words_of(own)
        n = min(width, len(words))
        for at in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[at : at + n]), set()).add(item)
    words, hit, found = words_of(text), set(), set()
    for n in {len(w) for w in windows}:
        for at in range(len(words) - n + 1):
            if own := windows.get(tuple(words[at : at + n])):
                hit.update(range(at, at + n))
                found |= own
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("broadcast_windows", [1_000, 0])
def test_marks_equal_a_plain_search(tables, texts, items, broadcast_windows):
    rows = decontaminate.mark(*tables, broadcast_windows=broadcast_windows).collect()
    found = [(str(r["doc_id"]), r["text"] or "", r["n_words"], r["n_hit"], r["items"]) for r in rows]
    expected = [(str(i), t or "", *hits(t, items)) for i, t in texts]
    assert sorted(found) == sorted(expected)
    assert sum(r["n_hit"] > 0 for r in rows) > 10
    assert all((r["clean"] is None) == (r["n_hit"] == 0) for r in rows)


def test_removal_leaves_clean_text_alone(tables, texts, items):
    docs, benchmark = tables
    left = decontaminate.remove(docs, benchmark, most_percent=50)
    assert set(left.columns) == {"doc_id", "text"}  # clashing columns go
    kept = Counter((r["doc_id"], r["text"]) for r in left.collect())
    for key, text in texts:
        n_words, n_hit, _ = hits(text, items)
        if n_hit == 0:
            assert kept[key, text] >= 1
    sizes = {i: hits(t, items) for i, t in texts if i is not None and i != 6}
    cut = {i: text for i, text in kept if i in sizes}
    assert set(cut) == {i for i, (n, hit, _) in sizes.items() if hit * 2 <= n}
    assert all(len(words_of(cut[i])) == sizes[i][0] - sizes[i][1] for i in cut)


def test_nothing_to_find_or_search(tables):
    docs, benchmark = tables
    assert all(r["n_hit"] == 0 and r["items"] == [] for r in decontaminate.mark(docs, benchmark.limit(0)).collect())
    assert decontaminate.mark(docs.limit(0), benchmark).count() == 0


def bucket_counts(text):
    words = words_of(text)
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def test_resampling_equals_a_plain_computation(tables, texts, items):
    docs, benchmark = tables
    found = importance.resample(docs, benchmark).collect()
    source, target = Counter(b for _, t in texts for b in bucket_counts(t)), Counter(b for _, t in items for b in bucket_counts(t))
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (target.total() + 10_000))))
    expected = []
    for i, text in texts:
        own = bucket_counts(text)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own)) // len(own) if own else 0
        expected.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words_of(text)) >= 20))
    order = lambda row: (str(row[0]), *row[1:4])
    assert sorted((tuple(r)[:4] for r in found), key=order) == sorted((e[:4] for e in expected), key=order)
    eligible = sorted((-e[3], -1 if e[0] is None else e[0]) for e in expected if e[4])
    drawn = sorted((r["rank"], r["score"], r["doc_id"]) for r in found if r["rank"])
    assert [(-s, -1 if i is None else i) for _, s, i in drawn] == eligible[: len(eligible) * 25 // 100]
    assert [r for r, _, _ in drawn] == list(range(1, len(drawn) + 1))


def test_drawn_documents_keep_their_columns(tables):
    docs, benchmark = tables
    drawn = importance.drawn_documents(docs, benchmark, percent=50)
    assert drawn.columns == docs.columns and drawn.count() > 5
    assert importance.resample(docs.limit(0), benchmark).count() == 0
    assert importance.resample(docs, benchmark.limit(0)).count() == docs.count()
