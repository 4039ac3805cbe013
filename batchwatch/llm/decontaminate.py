"""Find and remove benchmark passages in training documents.

Windows of consecutive benchmark words form a hash set that is broadcast while
it is small.  Every window of every document is looked up in it; a hit counts
once the window's words have the same digest as the benchmark's.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchwatch.llm.components import stored

CAPITALS, LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BROADCAST_WINDOWS = 2_000_000
"""Most windows that are broadcast (about 100 MB); more are joined by a shuffle."""
ADDED = ("n_words", "n_hit", "clean", "items")


def normal_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case (null: none)."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, LETTERS)
    return F.array_remove(F.split(lower, SEPARATOR + "+"), "")


def window_hashes(words: Column, width: int) -> Column:
    """Hash of each run of ``width`` words, in order."""
    last = F.size(words) - width
    at = F.when(last >= 0, F.sequence(F.lit(1), last + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))


def digest(words: Column) -> Column:
    """Names a window of words; words hold no spaces."""
    return F.md5(F.array_join(words, " ").cast("binary"))


def item_windows(items: DataFrame, width: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items: ``item``, ``width``, ``hash`` and ``gram``, the words' digest.

    An item with fewer than ``width`` words is one window; one without words has none.
    """
    words = items.select(F.col(item_col).cast("string").alias("item"), normal_words(F.col(text_col)).alias("words")).where("size(words) > 0")
    words = words.withColumn("width", F.least(F.size("words"), F.lit(width)))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    each = words.select("item", "width", F.explode(F.transform(starts, lambda i: F.slice("words", i, F.col("width")))).alias("window"))
    return each.select("item", "width", F.xxhash64("window").alias("hash"), digest(F.col("window")).alias("gram")).distinct()


def clean_runs(spans: Column, n_words: Column) -> Column:
    """Runs (start, stop) of words outside all ``spans``, which are (at, width) in order."""
    none = F.array().cast("array<struct<start:int,stop:int>>")
    run = lambda start, stop: F.when(stop > start, F.array(F.struct(start.alias("start"), stop.alias("stop")))).otherwise(none)
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("end"), none.alias("runs")),
        lambda a, s: F.struct(F.greatest(a["end"], s["at"] + s["width"]).alias("end"), F.concat(a["runs"], run(a["end"], s["at"])).alias("runs")),
        lambda a: F.concat(a["runs"], run(a["end"], n_words)),
    )


def mark(
    docs: DataFrame, items: DataFrame, width: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", broadcast_windows: int = BROADCAST_WINDOWS,
) -> DataFrame:
    """``docs`` with what they share with ``items``.

    Adds ``n_words``, ``n_hit`` (words inside an occurrence of a window of
    ``items``), ``clean`` (runs of the other words as start and stop, null
    where nothing is hit) and ``items`` (ids of the items with occurring
    windows, as sorted strings).  Columns of these names are replaced.  Case
    (A-Z) and whatever stands between words make no difference.

    A null or empty text has no words, and a null item id is left out of
    ``items``.  Null and repeated ids keep their rows: rows are told apart by
    id and text, and equal ones get equal results.  No items, no hits.
    """
    found = stored(item_windows(items, width, item_col, item_text_col), "item-windows")
    grams = found.select("width", "hash", "gram").distinct()
    widths = sorted(row["width"] for row in grams.select("width").distinct().collect())  # at most ``width`` numbers
    if grams.count() <= broadcast_windows:
        grams = F.broadcast(grams)
    docs = docs.drop(*ADDED)
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text")).alias("_key")
    text = F.col(text_col)

    worded = docs.select(key, normal_words(text).alias("words"))
    every = [worded.select("_key", F.lit(w).alias("width"), F.posexplode(window_hashes(F.col("words"), w)).alias("at", "hash")) for w in widths or [width]]
    seen = reduce(DataFrame.unionByName, every).join(grams, ["width", "hash"])
    hits = stored(seen.groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("at", "width", "gram"))).alias("hits")), "benchmark-hits")

    # Stored tables have a known size, so Spark broadcasts them only while they are small.
    suspects = docs.select(key, text.alias("text")).join(hits, "_key").select("_key", "hits", normal_words(F.col("text")).alias("words"))
    real = F.filter("hits", lambda h: digest(F.slice("words", h["at"] + 1, h["width"])) == h["gram"])
    suspects = suspects.select("_key", real.alias("hits"), F.size("words").alias("n")).where("size(hits) > 0").dropDuplicates(["_key"])
    suspects = stored(suspects.select("_key", clean_runs(F.col("hits"), F.col("n")).alias("clean"), F.array_distinct(F.col("hits")["gram"]).alias("grams")), "benchmark-spans")
    named = suspects.select("_key", F.explode("grams").alias("gram")).join(found.select("gram", "item").distinct(), "gram")
    named = named.groupBy("_key").agg(F.array_sort(F.collect_set("item")).alias("items"))
    marks = stored(suspects.drop("grams").join(named, "_key"), "benchmark-marks")

    kept = F.aggregate("clean", F.lit(0), lambda n, run: n + run["stop"] - run["start"])
    marked = docs.select("*", key, F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long").alias("n_words")).join(marks, "_key", "left")
    return marked.select(
        *(F.col(c) for c in docs.columns), "n_words", F.when(F.col("clean").isNull(), 0).otherwise(F.col("n_words") - kept).cast("long").alias("n_hit"),
        "clean", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove(docs: DataFrame, items: DataFrame, most_percent: int = 50, text_col: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages.

    A document with more than ``most_percent`` of its words in such passages is
    dropped; others lose these words and what stands in front of them.  Clean
    documents stay as they are.  Rows and columns are treated as in :func:`mark`.
    """
    marked = mark(docs, items, text_col=text_col, **options).where(F.col("n_hit") * 100 <= F.col("n_words") * most_percent)
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"{SEPARATOR}*{WORD}"), F.lit(0))
    marked = marked.withColumn("_pieces", F.when(F.col("n_hit") > 0, pieces))
    kept = F.flatten(F.transform("clean", lambda run: F.slice("_pieces", run["start"] + 1, run["stop"] - run["start"])))
    rest = F.regexp_extract(F.col(text_col), f"{SEPARATOR}*$", 0)
    text = F.when(F.col("n_hit") > 0, F.concat(F.array_join(kept, ""), rest)).otherwise(F.col(text_col))
    return marked.select(*((text if c == text_col else F.col(c)).alias(c) for c in docs.columns if c not in ADDED))
