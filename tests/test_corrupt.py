import math

import pytest
from pyspark.sql import functions as F

from batchwatch.jobs import corruption
from batchwatch.operators import corrupt
from batchwatch.operators.corrupt import Corruption

VALUES = ["invoice_no", "stock_code", "description", "quantity", "unit_price", "country"]
NUMERIC = ["invoice_no", "quantity", "unit_price"]
TEXT = ["stock_code", "description", "country"]


@pytest.fixture(scope="module")
def original(spark, tiny_dir):
    from batchwatch.jobs.common import batched_feed

    df = batched_feed(spark, tiny_dir, "onlineretail", 100, None)
    return {r["line_no"]: r for r in df.collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _check_common(rows, original):
    assert len(rows) == len(original)
    for r in rows:
        o = original[r["line_no"]]
        assert (r["batch_id"], r["row_idx"]) == (o["batch_id"], o["row_idx"])
        if not r["corrupted"]:
            assert all(_same(r[c], o[c]) for c in VALUES)


def test_nulls_only_blank_out(spark, tiny_dir, original):
    rows = corruption.inject_nulls(spark, tiny_dir).collect()
    _check_common(rows, original)
    chosen = [r for r in rows if r["corrupted"]]
    assert chosen
    for r in chosen:
        o = original[r["line_no"]]
        diff = [c for c in VALUES if not _same(r[c], o[c])]
        assert all(r[c] is None for c in diff) and len(diff) <= r["n_changed"]
        assert 1 <= r["n_changed"] <= 6
        assert len(diff) + sum(o[c] is None for c in VALUES) >= r["n_changed"]


def test_rows_per_batch_within_share(spark, tiny_dir, original):
    rows = corruption.inject_sentinels(spark, tiny_dir).collect()
    per_batch = {}
    for r in rows:
        per_batch.setdefault(r["batch_id"], [0, 0])
        per_batch[r["batch_id"]][0] += 1
        per_batch[r["batch_id"]][1] += int(r["corrupted"])
    for n, k in per_batch.values():
        assert 1 <= k <= math.ceil(n / 10)
    for r in rows:
        if r["corrupted"]:
            o = original[r["line_no"]]
            placeholders = [c for c in VALUES if r[c] in ("NONE", 99999.0)]
            assert placeholders and all(_same(r[c], o[c]) or c in placeholders for c in VALUES)


def test_swaps_keep_each_rows_values(spark, tiny_dir, original):
    for fn, cols, other in ((corruption.swap_numeric, NUMERIC, TEXT), (corruption.swap_text, TEXT, NUMERIC)):
        rows = fn(spark, tiny_dir).collect()
        _check_common(rows, original)
        for r in [r for r in rows if r["corrupted"]]:
            o = original[r["line_no"]]
            key = lambda v: (v is None, str(v))
            assert sorted((r[c] for c in cols), key=key) == sorted((o[c] for c in cols), key=key)
            assert all(_same(r[c], o[c]) for c in other)
            a, b = r["swapped"].split("|")
            assert cols.index(a) < cols.index(b)
            assert _same(r[a], o[b]) and _same(r[b], o[a])


def test_typos_change_one_letter(spark, tiny_dir, original):
    from batchwatch.functions.keyboard import KEYBOARD_NEIGHBOURS

    rows = corruption.inject_typos(spark, tiny_dir).collect()
    _check_common(rows, original)
    assert any(r["changed"] for r in rows if r["corrupted"])
    for r in [r for r in rows if r["corrupted"]]:
        o = original[r["line_no"]]
        assert all(_same(r[c], o[c]) for c in NUMERIC)
        for c in TEXT:
            if c != r["typo_column"]:
                assert r[c] == o[c]
        new, old = r[r["typo_column"]], o[r["typo_column"]]
        assert r["changed"] == (new != old)
        if r["changed"]:
            diff = [(x, y) for x, y in zip(old, new) if x != y]
            assert len(new) == len(old) and len(diff) == 1 and diff[0][1] in KEYBOARD_NEIGHBOURS[diff[0][0]]


def test_gaussian_only_touches_numbers(spark, tiny_dir, original):
    rows = corruption.inject_gaussian(spark, tiny_dir).collect()
    _check_common(rows, original)
    assert any(not _same(r[c], original[r["line_no"]][c]) for r in rows if r["corrupted"] for c in NUMERIC)
    for r in [r for r in rows if r["corrupted"]]:
        o = original[r["line_no"]]
        assert all(_same(r[c], o[c]) for c in TEXT)
        assert sum(not _same(r[c], o[c]) for c in NUMERIC) <= r["n_changed"]


def test_plan_rules_and_refusals(spark, tiny_dir):
    plan = corruption.corruption_plan(spark, tiny_dir).collect()
    for p in plan:
        assert p["batch_id"] >= 11
        if p["ground_truth"]:
            assert 1 <= p["n_corrupt"] <= math.ceil(p["n_rows"] / 10) and p["error_type"] in range(6)
        else:
            assert p["n_corrupt"] == 0 and p["error_type"] is None
    with pytest.raises(ValueError):
        corrupt.check_error_types([3], ["only_one"], ["a", "b"])
    with pytest.raises(ValueError):
        corrupt.check_error_types([4], ["a", "b"], ["only_one"])
    with pytest.raises(ValueError):
        corrupt.check_error_types([5], ["a", "b"], [])
    with pytest.raises(ValueError):
        corrupt.check_error_types([7], ["a"], ["b"])


def test_corruption_ignores_partitioning(spark, small_dir):
    a = corruption.corrupt_batches(spark, small_dir).where("corrupted").select("line_no").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        b = corruption.corrupt_batches(spark, small_dir).where("corrupted").select("line_no").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted(a) == sorted(b) and a


def test_large_groups_choose_same_rows_as_small_group_path(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 2).alias("batch_id"), F.col("id").alias("row_idx"),
        F.lit(3000).alias("n_corrupt"), F.lit(10000).alias("n_rows"),
    )
    cfg = Corruption()
    big = corrupt.choose_rows(df, cfg, max_group_rows=None).where("chosen").select("row_idx").collect()
    small = corrupt.choose_rows(df, cfg, max_group_rows=10).where("chosen").select("row_idx").collect()
    assert len(big) == 6000 and sorted(big) == sorted(small)
