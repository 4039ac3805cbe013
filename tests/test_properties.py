"""Property checks against independent brute-force versions."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchwatch.functions.peculiarity import peculiarity, peculiarity_score

ALPHABET = st.sampled_from(list("abcAB  \n") + ["😀", "é", "ß"])


def brute_force_peculiarity(text: str) -> float:
    """Quadratic recount of the trigram score, position by position."""
    if len(text) < 3:
        return 0.0
    tris = [text[i : i + 3] for i in range(len(text) - 2)]
    total, seen = 0.0, []
    for tri in tris:
        if tri in seen:
            continue
        seen.append(tri)
        n = sum(1 for t in tris if t == tri)
        lead = sum(1 for t in tris if t[:2] == tri[:2]) + sum(1 for t in tris if t[1:] == tri[:2])
        trail = sum(1 for t in tris if t[:2] == tri[1:]) + sum(1 for t in tris if t[1:] == tri[1:])
        info = (math.log(lead) + math.log(trail)) / 2 - math.log(n)
        total += info * info
    return math.sqrt(total / (len(seen) + 1e-6))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=40))
def test_peculiarity_equals_brute_force(text):
    assert peculiarity(text) == pytest.approx(brute_force_peculiarity(text), abs=1e-12)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=ALPHABET, max_size=40))
def test_peculiarity_is_non_negative_and_zero_without_repeats(text):
    score = peculiarity(text)
    assert score >= 0
    tris = [text[i : i + 3] for i in range(len(text) - 2)]
    pairs = [t[:2] for t in tris] + [t[1:] for t in tris]
    if len(set(tris)) == len(tris) and all(pairs.count(p) == 1 for p in pairs):
        assert score == 0.0


def test_spark_column_equals_python_helper(spark):
    texts = ["", "a", "ab", "abab", "😀😀😀😀", "SET OF 6 MUGS", "mug\nmug\nmug", None, "  doubled  spaces "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(3)
    for row in df.select("t", peculiarity_score(F.col("t")).alias("p")).collect():
        if row["t"] is None:
            assert row["p"] is None
        else:
            assert row["p"] == pytest.approx(brute_force_peculiarity(row["t"]), abs=1e-12)
