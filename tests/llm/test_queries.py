"""What the queries derive from the operators, on small tables of made-up rows."""

import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from batchwatch.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the cat sat on a mat and looked at the old river while rain fell over the quiet town".split()
GERMAN = "der alte Hund schläft unter dem großen Baum und träumt von einer langen Reise durch den Wald".split()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    found = []
    for i in range(60):
        lang, words = draw.choice([("en", ENGLISH), ("de", GERMAN)])
        text = " ".join(f"{draw.choice(words)}{draw.choice(['', '', '.', ','])}" for _ in range(draw.choice([5, 40, 120, 700])))
        found.append((text, lang, draw.choice(["web", "books", None])))
    found += [(None, "en", "web"), ("", None, "web"), (" \n", "de", None), ("́ 12 34", "en", "web"), (found[0][0], "en", "books"), (found[0][0] + " end", "en", "web")]
    return [(i, text, lang, source, len(text or "")) for i, (text, lang, source) in enumerate(found)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, DOCUMENTS).repartition(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, rows[0][1])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a", "<p>x</p>" * 200), (2, "http://b", "<p>x</p>" * 200)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    spark.createDataFrame([(1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1)], "vec_id long, embedding array<double>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def by_id(table, key="doc_id"):
    found = table.collect()
    result = {r[key]: r for r in found}
    assert len(found) == len(result)
    return result


def test_language_ids(spark, folder, rows):
    found = by_id(queries.language_ids(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: fold(i, 5) == 0 for i, *_ in rows}
    for i, text, lang, *_ in rows:
        if not re.search(r"[^\W\d_]", text or ""):
            assert (found[i]["lang_pred"], found[i]["score"]) == ("und", 0.0)
        elif fold(i, 5) == 0:
            assert found[i]["lang_pred"] == lang


def test_quality_verdicts(spark, folder, rows):
    found = by_id(queries.quality_verdicts(spark, folder))
    for i, text, *_ in rows:
        r = found[i]
        assert r["base_failed"] == (len((text or "").split()) < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_document_tokens(spark, folder, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = by_id(queries.document_tokens(spark, folder))
    sizes = {i: len(tokenizer.encode(text or "", add_special_tokens=False)) for i, text, *_ in rows}
    assert {i: (r["n_tokens"], r["over_limit"]) for i, r in found.items()} == {i: (n, n > 512) for i, n in sizes.items()}
    assert any(n > 512 for n in sizes.values())


def test_passages_removed(spark, folder, rows):
    found, texts = by_id(queries.passages_removed(spark, folder)), {i: (text or "").encode() for i, text, *_ in rows}
    first = texts[0]
    assert found[0]["n_removed"] == 0 and found[0]["kept_sha256"] == hashlib.sha256(first).hexdigest()
    copy = next(i for i, text in texts.items() if i and text == first)
    gone = len(first) if len(first) >= 100 else 0
    assert (found[copy]["n_bytes"], found[copy]["n_removed"], found[copy]["n_spans"]) == (len(first), gone, int(gone > 0))
    assert found[copy]["kept_sha256"] == hashlib.sha256(first[gone:]).hexdigest()


def test_text_scores(spark, folder, rows):
    found = by_id(queries.text_scores(spark, folder))
    assert {i: r["held_out"] for i, r in found.items()} == {i: fold(i, 7) == 2 for i, *_ in rows}
    total = sum(len((text or "").split()) + 1 for i, text, *_ in rows if fold(i, 7) != 2)
    assert {r["train_tokens"] for r in found.values()} == {total}


def test_remaining_queries_return_every_row(spark, folder, rows):
    ids = {i for i, *_ in rows}
    mixed = by_id(queries.source_mix(spark, folder))
    assert set(mixed) == ids and all(r["taken"] == r["repeats"] * r["size"] for r in mixed.values())
    assert {r["doc_id"] for r in queries.packed_documents(spark, folder).collect()} == ids
    similar = by_id(queries.similar_documents(spark, folder))
    assert set(similar) == ids and similar[64]["component_id"] == 0
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in by_id(queries.similar_vectors(spark, folder), "vec_id").items()} == {1: (1, 1, True), 2: (1, 1, False), 3: (0, 3, True)}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in by_id(queries.archived_pages(spark, folder), "page_id").items()} == {1: ("revisit", 2), 2: ("response", None)}
    assert set(by_id(queries.resampled_documents(spark, folder))) == ids
    hit = {i for i, r in by_id(queries.contaminated_documents(spark, folder)).items() if r["contaminated"]}
    assert hit <= ids and (len(rows[0][1].split()) < 10 or {0, 64} <= hit)


def test_pipeline_keeps_one_of_each_group_and_packs_the_rest(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.unionByName(docs.where("doc_id = 3"))  # one row twice
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).cache()
        kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert kept <= {r["doc_id"] for r in before.select("doc_id").collect()}
        if name != "packing":
            assert docs.columns == before.columns
        if name == "language":
            assert not kept & {i for i, text, *_ in rows if not (text or "").strip(" \ń 1234")}
        if name == "near duplicates":
            assert docs.count() == len(kept) and 64 not in kept and 0 in kept
    assert docs.where("length > 2048").count() == 0 and docs.count() > 0


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
