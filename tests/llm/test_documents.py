"""Operators on texts against plain Python; all texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchwatch.llm import language, lookups, mixing, near_texts, packing, passages, quality, scoring, token_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, lang string, source string, size string, grp int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    draw = random.Random(7)
    words = [f"w{i}" for i in range(200)]
    passage = " ".join(draw.choice(words) for _ in range(60))
    texts = [None, "", " \n ", "one", "Two words", "x" * 3000, "ab" * 400, "line a\nline a\n\nline b\nline a", "$$$ ### &&& <|endoftext|> end", "zwei  Räume  und　 mehr"]
    for _ in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([3, 20, 90, 300]))]
        for _ in range(draw.randint(1, 4)):
            copy = list(base)
            copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else " ".join(copy))
    return [*texts, passage + " tail", "head " + passage, texts[-1], texts[-1]]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names that the operators use themselves.
    rows = [(i, text, ("a", "b", None)[i % 3], ("s1", "s2", None)[i % 3], "clash", 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_tokenizer(docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in texts.items()}
    for huge, overlap in ((65_536, 1_024), (120, 8)):
        rows = token_counts.count_tokens(docs, path, huge=huge, overlap=overlap).collect()
        assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == expected


def test_quality_measures_equal_a_plain_count(docs, texts):
    for r in quality.ledger(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if words_of(line)]
        expected = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert bool(r["failures"] & 1) == (len(words) < 50)


def test_ablation_counts_what_only_one_rule_rejects(spark):
    entries = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,), (4,)], "failures long")
    found = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(entries, quality.BASE).collect()}
    assert found == {"too_few_words": (3, 2), "repeated_windows": (2, 1)}


def test_mix_meets_capped_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    assert rows and sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    sources = defaultdict(list)
    for r in rows:
        assert r["size"] == len(words_of(texts[r["doc_id"]])) and r["taken"] <= 2 * r["size"]
        sources[r["source"]].append(r)
    weights, sizes = {"s1": 3, "s2": 1, None: 2}, {s: sum(r["size"] for r in own) for s, own in sources.items()}
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:  # reshare until no target is above its cap
        free = {s: w for s, w in weights.items() if s not in targets}
        over = [s for s, w in free.items() if left * w / sum(free.values()) > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2 * sizes[s]
        left = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s, own in sources.items():
        assert own[0]["target"] == pytest.approx(targets[s])
        assert abs(sum(r["taken"] for r in own) - targets[s]) <= max(r["size"] for r in own)


def test_packing_places_every_piece(docs, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer, expected = Tokenizer.from_file(path), {}
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        for k in range(0, len(ids), 256):
            expected[i, k // 256] = k, len(ids[k : k + 256]), zlib.crc32(ids[k : k + 256].tobytes())
    rows = packing.pack_documents(docs, path, 256).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    check_places(rows, 256)


def test_words_are_encoded_as_in_their_text():
    tokenizer, draw = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json"), random.Random(8)
    encode = packing.word_encoder(tokenizer)
    parts = ["İ", "I", "ı", "e\u0301", "é", "ΑΣ", "'s", "'", "|", ".", ",", "Elma", "B", "ß", "1", "²", "中", "\u0338", "\u0307", "<|endoftext|>", "Å", "\x85", "ɏ", "ɐ", "-"]
    words = ["İKİ", "elmaİ.", "İ", "İ|", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 8))) for _ in range(3000))]
    together = np.frombuffer(b"".join(encode(words)), "<u4").tolist()
    assert together == tokenizer.encode(" ".join(words), add_special_tokens=False).ids


def check_places(rows, capacity):
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_partitions_exchange_pieces(spark):
    pieces = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(90)) + 1).alias("length"))
    rows = packing.pack(pieces, 100, group_pieces=300).collect()
    used = check_places(rows, 100)
    least = packing.lower_bound(np.array([r["length"] for r in rows]), 100)
    assert len(rows) == 3000 and least <= used <= 1.05 * least
    alone = packing.pack(pieces, 100).collect()
    assert check_places(alone, 100) - alone[0]["gap"] == least
    assert len(alone) == 3000 and len({r["gap"] for r in alone}) == 1


def test_segmentations_are_summed():
    model = language.Model(["a"], {"▁": 0, "a": 1, "b": 2, "ab": 3, "▁a": 4}, np.array([[0.1], [0.2], [0.3], [0.25], [0.15]]))
    known = {piece: model.probability[i, 0] for piece, i in model.pieces.items()}

    def total(word):
        arcs = ((j, known.get(word[:j], language.UNKNOWN if j == 1 else 0)) for j in range(1, len(word) + 1))
        return sum(p * total(word[j:]) for j, p in arcs) if word else 1.0

    words = ["ab", "abab", "x", "bax"]
    assert np.exp(language.word_scores(words, model))[:, 0] == pytest.approx([total("▁" + w) for w in words])


def test_language_of_held_out_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    model = language.fit(docs.where(~held), language.default_vocabulary(), docs_per_language=60, rounds=2)
    found = language.identify(docs.where(held), model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (None, "the and")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, model).collect()} == {1: "und", 2: "und", None: "en"}


def test_scores_equal_a_plain_model(docs, texts):
    rows = scoring.score_texts(docs, F.col("doc_id") % 7 != 2, group_bytes=3000).collect()
    tokens = {i: [*words_of((t or "").translate(LOWER)), None] for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for i, own in tokens.items():
        if i % 7 != 2:
            single.update(own)
            pairs.update(zip([None, *own], own, strict=False))
    n, v, m = sum(single.values()), len(single), scoring.PRIOR
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r["doc_id"]]
        p = [(single[w] + 1) / (n + v + 1) for w in own]
        after = [(pairs[h, w] + m * q) / (single[h] + m) for h, w, q in zip([None, *own], own, p, strict=False)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(single[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(np.log10(p).sum()) and r["score"] == pytest.approx(np.log10(after).sum())


@pytest.mark.parametrize("crowded,group_bytes", [(20_000, 1 << 20), (2, 4_000)])
def test_repeated_passages_equal_a_plain_search(docs, texts, monkeypatch, crowded, group_bytes):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            part = data[k : k + 100]
            if part in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(c for c, g in zip(data, gone, strict=True) if not g)
        expected[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), kept
    rows = passages.remove_repeats(docs, 100, group_bytes=group_bytes).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected


@pytest.mark.parametrize("shingle,percent,region", [(3, 90, 4_000), (5, 80, 2)])
def test_similar_texts_equal_all_comparisons(docs, texts, shingle, percent, region):
    sets = {}
    for i, text in texts.items():
        words = words_of((text or "").translate(LOWER))
        width = min(shingle, len(words))
        sets[i] = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()
    first = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    first[i] = min(first[i], first[j])
    rows = near_texts.similar_texts(docs, shingle, percent, group_bytes=4_000, region=region).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), first[i]) for i, s in sets.items()}


def test_repeated_ids_and_empty_tables(spark, docs):
    rows = [(None, "some words here", None, None, None, 1), (5, "some words here", None, None, None, 1), (5, "some words here", None, None, None, 1)]
    odd, path = spark.createDataFrame(rows, SCHEMA), f"{TOKENIZERS}/word_bpe_49k.json"
    for table, n in ((odd, 3), (docs.limit(0), 0)):
        results = [
            quality.ledger(table), mixing.mix_sources(table), packing.pack_documents(table, path), scoring.score_texts(table, F.lit(True)),
            passages.remove_repeats(table), near_texts.similar_texts(table), token_counts.count_tokens(table, f"{TOKENIZERS}/byte_bpe_50k.json"),
        ]
        assert [r.count() for r in results] == [n] * len(results)
    assert near_texts.keep_one(odd).count() == 2 and passages.cut_repeats(odd).columns == odd.columns
    assert lookups.deal(docs.limit(0), "doc_id", "text")[1] == 1


def test_similar_sets_share_a_slice():
    rng = np.random.default_rng(3)
    for percent in (60, 80, 90):
        for n in [*range(1, 150), 1000, 5000]:
            gone = int(rng.integers(0, n * (100 - percent) // 100 + 1))
            new = 100 * (n - gone) // percent - n  # the most that keeps the sets similar
            drawn = rng.integers(0, 1 << 63, n + new, dtype=np.uint64)
            one, other = np.sort(drawn[:n]), np.sort(drawn[gone:])
            assert len(np.intersect1d(near_texts.slice_keys(one, percent), near_texts.slice_keys(other, percent))), (percent, n, gone)
