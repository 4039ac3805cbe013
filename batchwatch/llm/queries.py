"""The operators applied to the tables of a data folder.

Every function takes (spark, data_dir), where data_dir holds one Parquet table
per name, reads the whole table and returns one row per document, page or
vector.  Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwatch.llm import decontaminate, importance, language, mixing, near_texts, near_vectors, packing, passages, quality, scoring, token_counts, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int):
    """Checksum of a document id modulo ``folds``: which held-out part it is in."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def language_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold(5) != 0), language.default_vocabulary())
    found = language.identify(docs, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of every document, the rules it fails and whether it is kept."""
    entries = quality.ledger(_table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"),
        quality.passes(quality.STRICT).alias("kept"),
        "failures", F.lit(quality.STRICT.version).alias("policy"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 1.5 times all words takes each document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), 2048)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index."""
    records = warc.archive_round_trip(_table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    left = passages.remove_repeats(_table(spark, data_dir, "documents"), 100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model that leaves out one part in seven."""
    scored = scoring.score_texts(_table(spark, data_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.98)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_texts.similar_texts(_table(spark, data_dir, "documents"), 3, 90)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark, and the weights of all."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of ten benchmark words, and of which items."""
    marked = decontaminate.mark(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
