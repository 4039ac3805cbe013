"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; policies (versioned sets of rules) and ablations
are then bit operations over the ledger and never read a text again.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named condition on the measurements under which a document fails."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of the rules that decide whether a document is kept."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "n_lines >= 4 AND 100 * n_dup_lines > 50 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", "100 * n_capitals > 40 * word_chars"),
)
"""The position of a rule is its bit, so new rules go to the end."""

BASE = Policy("base", ("too_few_words", "repeated_windows"))
STRICT = Policy("strict-1", tuple(rule.name for rule in RULES))


def _repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur more than once in the text.

    ``windows`` holds a struct (hash, position) per window in sorted order, so
    equal windows are neighbours; each covers three words, less where the next
    repeated window overlaps it.
    """
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    repeated = F.filter(windows, lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1)))
    at = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    folded = F.aggregate(
        at,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
    )
    return folded["n"]


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text; a null text counts as an empty one.

    Words are runs of characters other than ASCII white space.  Long columns:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words``.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(BLANKS)) != "")
    trimmed = F.trim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    step = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    step = step.select(
        "id",
        F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        lines.alias("lines"),
        words.alias("words"),
    )
    w = F.col("words")
    hashes = F.transform(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
        lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
    )
    step = step.select(
        "id", "word_chars", "n_symbols", "n_capitals",
        F.size(w).alias("n_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        hashes.alias("hashes"),
    )
    # Most texts repeat no window; only the others are sorted.
    some = F.size(F.array_distinct("hashes")) < F.size("hashes")
    pairs = F.when(some, F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    step = step.withColumn("windows", pairs).drop("hashes")
    repeated = F.when(F.col("windows").isNull(), F.lit(0)).otherwise(_repeated_words(F.col("windows")))
    longs = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines")
    return step.select(F.col("id").alias(id_col), *(F.col(c).cast("long") for c in longs), repeated.cast("long").alias("n_repeat_words"))


def ledger(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements plus ``failures``, a long with bit k set where rule k fails.

    One row per row of ``docs``, null and repeated ids included.  Columns other
    than id and text are not read, so their names may clash.
    """
    bits = [F.when(F.expr(rule.fails), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(rules)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs, id_col, text_col).withColumn("failures", failures)


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    """The bits of a policy's rules."""
    names = [rule.name for rule in rules]
    return sum(1 << names.index(name) for name in policy.rules)


def passes(policy: Policy, rules: Sequence[Rule] = RULES, failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(mask(policy, rules)).cast("long")) == 0


def ablation(entries: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of ``policy``: documents failing it, and those that only it rejects.

    The second number is what leaving the rule out would bring back.  Both come
    from one aggregate over distinct bit patterns.
    """
    patterns = entries.select(F.col("failures").bitwiseAND(F.lit(mask(policy, rules)).cast("long")).alias("f")).groupBy("f").count()
    names = [rule.name for rule in rules]
    each = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(1 << names.index(n)).cast("long").alias("bit")) for n in policy.rules)))
    return (
        patterns.select("f", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("f").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("f") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
