"""Reproducible error injection into batches.

Six error types, coded 0-5:

0. explicit missing values: a random subset of the row's columns becomes NULL;
1. implicit missing values: the subset gets placeholders ('NONE', 99999);
2. numeric anomalies: numeric cells of the subset are redrawn from a normal
   distribution f times wider than the batch's own (f in 2..5 per cell);
3. swapped numeric fields: two numeric columns exchange their values;
4. swapped text fields: two text columns exchange their values;
5. typos: one letter of one text value becomes a keyboard neighbour.

A plan decides per batch whether it is corrupted (probability ``p``), with
which type and in how many rows (uniform in 1..ceil(share x rows)); the rows
are then drawn uniformly without replacement.  Every random choice is a
keyed hash of seed, purpose, batch and row (see ``keyed_uniform``), so the
output does not depend on partitioning, retries or execution order.  All
injectors are column expressions evaluated only on chosen rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.functions.keyboard import neighbour_map
from batchwatch.functions.keyed_random import keyed_uniform

ERROR_TYPES = (
    "explicit_missing_values",
    "implicit_missing_values",
    "numeric_anomalies",
    "swapped_numeric_fields",
    "swapped_textual_fields",
    "typos",
)
TEXT_PLACEHOLDER = "NONE"
NUMBER_PLACEHOLDER = 99999
# Groups up to this many rows are ranked in one window partition; larger
# groups are split into sub-ranges of the draw first.
RANK_GROUP_ROWS = 4096


@dataclass(frozen=True)
class Corruption:
    """Parameters of error injection."""

    error_types: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    probability: float = 0.4
    warmup: int = 11
    seed: int = 1
    row_share: float = 0.1


def check_error_types(error_types: Sequence[int], numeric: Sequence[str], text: Sequence[str]) -> None:
    """Refuse error types the columns cannot take, before any work is done."""
    if not error_types:
        raise ValueError("at least one error type is needed")
    for t in error_types:
        if t not in range(len(ERROR_TYPES)):
            raise ValueError(f"unknown error type {t}; types are 0..{len(ERROR_TYPES) - 1}")
    if 3 in error_types and len(numeric) < 2:
        raise ValueError("error type 3 swaps numeric columns and needs at least two")
    if 4 in error_types and len(text) < 2:
        raise ValueError("error type 4 swaps text columns and needs at least two")
    if 5 in error_types and len(text) < 1:
        raise ValueError("error type 5 puts typos into text and needs a text column")


def _keys(series_cols: Sequence[str], *more: str) -> list[Column]:
    return [F.col(c) for c in (*series_cols, *more)]


def max_corrupt_rows(n_rows: Column, share: float) -> Column:
    """ceil(share x n_rows), computed on exact decimals."""
    return F.ceil(n_rows.cast("decimal(20,0)") * F.lit(Decimal(repr(share)))).cast("long")


def corruption_plan(
    batch_counts: DataFrame,
    cfg: Corruption,
    series_cols: Sequence[str] = (),
    everything: bool = False,
) -> DataFrame:
    """Per batch from the warm-up on: ground_truth, error_type and n_corrupt.

    ``batch_counts`` has series columns, ``batch_id`` and ``n_rows``.  With
    ``everything`` every batch (warm-up included) is corrupted.
    """
    keys = _keys(series_cols, "batch_id")
    plan = batch_counts
    if not everything:
        plan = plan.where(F.col("batch_id") >= F.lit(cfg.warmup))
    hit = F.lit(True) if everything else keyed_uniform(cfg.seed, "batch", *keys) < F.lit(cfg.probability)
    types = F.array(*[F.lit(t) for t in cfg.error_types])
    pick = F.floor(keyed_uniform(cfg.seed, "type", *keys) * F.lit(len(cfg.error_types))) + 1
    k = 1 + F.floor(keyed_uniform(cfg.seed, "rows", *keys) * max_corrupt_rows(F.col("n_rows"), cfg.row_share))
    return plan.select(
        *series_cols,
        "batch_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.when(hit, 1).otherwise(0).alias("ground_truth"),
        F.when(hit, F.element_at(types, pick.cast("int"))).cast("int").alias("error_type"),
        F.when(hit, k).otherwise(0).cast("int").alias("n_corrupt"),
    )


def flag_smallest(
    df: DataFrame,
    group_cols: Sequence[str],
    u_col: str,
    tie_cols: Sequence[str],
    k_col: str,
    n_col: str,
    out_col: str = "chosen",
    max_group_rows: int | None = None,
) -> DataFrame:
    """Flag the ``k`` rows with the smallest draw ``u`` in each group.

    Small groups are ranked by a window over the group.  When groups may be
    large, each is first split by the value of ``u`` into sub-ranges of about
    ``RANK_GROUP_ROWS`` rows; sub-range counts locate the k-th draw, and only
    rows inside one sub-range are ranked together.
    """
    if max_group_rows is not None and max_group_rows <= RANK_GROUP_ROWS:
        w = Window.partitionBy(*group_cols).orderBy(u_col, *tie_cols)
        return df.withColumn(out_col, F.row_number().over(w) <= F.col(k_col))
    ranked = rank_draws(df, group_cols, u_col, tie_cols, n_col, "_rank")
    return ranked.withColumn(out_col, F.col("_rank") <= F.col(k_col)).drop("_rank")


def rank_draws(
    df: DataFrame, group_cols: Sequence[str], u_col: str, tie_cols: Sequence[str], n_col: str, out_col: str
) -> DataFrame:
    """Rank rows from 1 by their draw ``u`` in groups of any size, ``n_col`` rows each."""
    parts = F.greatest(F.lit(1), F.ceil(F.col(n_col) / F.lit(RANK_GROUP_ROWS)))
    sub = df.withColumn("_sub", F.least(F.floor(F.col(u_col) * parts), parts - 1).cast("long"))
    counts = sub.groupBy(*group_cols, "_sub").agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.sum("_cnt").over(
        Window.partitionBy(*group_cols).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.select(*group_cols, "_sub", F.coalesce(before, F.lit(0)).alias("_before"))
    joined = sub.join(counts, [*group_cols, "_sub"])
    rank = F.row_number().over(Window.partitionBy(*group_cols, "_sub").orderBy(u_col, *tie_cols))
    return joined.withColumn(out_col, F.col("_before") + rank).drop("_sub", "_before")


def choose_rows(
    rows: DataFrame,
    cfg: Corruption,
    series_cols: Sequence[str] = (),
    row_keys: Sequence[str] = ("row_idx",),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Flag ``chosen`` rows of planned batches (rows carry n_corrupt and n_rows)."""
    u = keyed_uniform(cfg.seed, "row", *_keys(series_cols, "batch_id", *row_keys))
    drawn = rows.withColumn("_u_row", F.when(F.col("n_corrupt") > 0, u))
    flagged = flag_smallest(
        drawn, [*series_cols, "batch_id"], "_u_row", row_keys, "n_corrupt", "n_rows",
        max_group_rows=max_group_rows,
    )
    return flagged.withColumn("chosen", F.coalesce(F.col("chosen") & (F.col("n_corrupt") > 0), F.lit(False))).drop("_u_row")


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit(TEXT_PLACEHOLDER)
    if isinstance(dtype, T.ByteType):
        return F.lit(127).cast(dtype)
    if isinstance(dtype, T.ShortType):
        return F.lit(32767).cast(dtype)
    if isinstance(dtype, T.DecimalType):
        whole = dtype.precision - dtype.scale
        value = NUMBER_PLACEHOLDER if whole >= 5 else Decimal(10**whole) - Decimal(1).scaleb(-dtype.scale)
        return F.lit(value).cast(dtype)
    return F.lit(NUMBER_PLACEHOLDER).cast(dtype)


def inject(
    rows: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    cfg: Corruption,
    series_cols: Sequence[str] = (),
    row_keys: Sequence[str] = ("row_idx",),
) -> DataFrame:
    """Corrupt ``chosen`` rows by their ``error_type``; other rows pass unchanged.

    Adds ``n_changed`` (cells replaced by types 0-2), ``swapped`` (types 3-4),
    ``typo_column`` and ``changed`` (type 5).  Only chosen rows go through
    the injectors; the rest are passed on as they are.
    """
    stats = None
    if 2 in cfg.error_types and numeric:
        cols = [c for c in rows.columns if c in set(numeric)]
        stats = (
            rows.where(F.col("error_type") == 2)
            .groupBy(*series_cols, "batch_id")
            .agg(*[F.avg(f"`{c}`").alias(f"_mean_{i}") for i, c in enumerate(cols)],
                 *[F.stddev_samp(f"`{c}`").alias(f"_sd_{i}") for i, c in enumerate(cols)])
        )
    picked = rows.where(F.col("chosen"))
    if stats is not None:
        picked = picked.join(stats, [*series_cols, "batch_id"], "left")
    changed = _inject_chosen(picked, numeric, text, cfg, series_cols, row_keys, stats is not None)
    rest = rows.where(~F.col("chosen")).select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.lit(0).alias("n_changed"),
        F.lit(None).cast("string").alias("swapped"),
        F.lit(None).cast("string").alias("typo_column"),
        F.lit(False).alias("changed"),
    )
    return changed.unionByName(rest)


def _order(draw_cols: Sequence[str]) -> Column:
    """Column positions (0-based) sorted by their draws, ties by position."""
    pairs = [F.struct(F.col(d).alias("u"), F.lit(i).alias("i")) for i, d in enumerate(draw_cols)]
    return F.array_sort(F.array(*pairs)).getField("i")


def _inject_chosen(
    rows: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str],
    cfg: Corruption,
    series_cols: Sequence[str],
    row_keys: Sequence[str],
    gauss: bool,
) -> DataFrame:
    every = [c for c in rows.columns if c in set(numeric) | set(text)]
    numeric = [c for c in every if c in set(numeric)]
    text = [c for c in every if c in set(text)]
    types = {f.name: f.dataType for f in rows.schema.fields}
    chosen, et = F.col("chosen"), F.col("error_type")
    keys = _keys(series_cols, "batch_id", *row_keys)

    def draw(types_using, purpose, *extra):
        return F.when(et.isin(*types_using), keyed_uniform(cfg.seed, purpose, *keys, *extra))

    def quoted(c):
        return F.col(f"`{c}`")

    # First stage: every draw that the row's error type uses as a column, each hashed once.
    subset = (0, 1, 2)
    draws = {"_u_m": draw(subset, "subset-size")}
    draws.update({f"_u_pick_{i}": draw(subset, "subset", c) for i, c in enumerate(every)})
    draws.update({f"_u_num_{i}": draw((3,), "swap-numeric", c) for i, c in enumerate(numeric)})
    draws.update({f"_u_txt_{i}": draw((4,), "swap-text", c) for i, c in enumerate(text)})
    draws.update({f"_u_tcol_{i}": draw((5,), "typo-column", c) for i, c in enumerate(text)})
    if text:
        draws.update({"_u_tpos": draw((5,), "typo-position"), "_u_tkey": draw((5,), "typo-key")})
    if gauss:
        for i, c in enumerate(numeric):
            draws.update({f"_u_{k}_{i}": draw((2,), purpose, c) for k, purpose in (("g1", "gauss-1"), ("g2", "gauss-2"), ("f", "gauss-width"))})
    staged = rows.select("*", *[v.alias(k) for k, v in draws.items()])

    # Second stage: the order of the columns under each kind of draw.  The
    # subset holds the m columns with the smallest draws; a swap takes the
    # two smallest of its kind; a typo the smallest text column.
    m = 1 + F.floor(F.col("_u_m") * F.lit(len(every))).cast("int")
    derived: dict[str, Column] = {"_m": m, "_subset": F.slice(_order([f"_u_pick_{i}" for i in range(len(every))]), 1, m)}
    if len(numeric) >= 2:
        derived["_num_order"] = _order([f"_u_num_{i}" for i in range(len(numeric))])
    if len(text) >= 2:
        derived["_txt_order"] = _order([f"_u_txt_{i}" for i in range(len(text))])
    if text:
        derived["_tcol"] = F.element_at(_order([f"_u_tcol_{i}" for i in range(len(text))]), 1)
    if gauss:
        for i, c in enumerate(numeric):
            mean, sd = F.col(f"_mean_{i}"), F.col(f"_sd_{i}")
            derived[f"_gok_{i}"] = mean.isNotNull() & sd.isNotNull() & ~F.isnan(mean) & ~F.isnan(sd)
            z = F.sqrt(-2.0 * F.log(F.col(f"_u_g1_{i}"))) * F.cos(2.0 * math.pi * F.col(f"_u_g2_{i}"))
            width = 2 + F.floor(F.col(f"_u_f_{i}") * 4)
            derived[f"_g_{i}"] = (mean + width * sd * z).cast(types[c])
    ranked = staged.select("*", *[v.alias(k) for k, v in derived.items()])

    third: dict[str, Column] = {}
    if len(numeric) >= 2:
        values = F.array(*[quoted(c).cast("double") for c in numeric])
        third["_num_a"] = F.element_at(F.col("_num_order"), 1)
        third["_num_b"] = F.element_at(F.col("_num_order"), 2)
        third["_num_va"] = F.element_at(values, F.element_at(F.col("_num_order"), 1) + 1)
        third["_num_vb"] = F.element_at(values, F.element_at(F.col("_num_order"), 2) + 1)
    if len(text) >= 2:
        values = F.array(*[quoted(c) for c in text])
        third["_txt_a"] = F.element_at(F.col("_txt_order"), 1)
        third["_txt_b"] = F.element_at(F.col("_txt_order"), 2)
        third["_txt_va"] = F.element_at(values, F.element_at(F.col("_txt_order"), 1) + 1)
        third["_txt_vb"] = F.element_at(values, F.element_at(F.col("_txt_order"), 2) + 1)
    if text:
        third["_typo_src"] = F.element_at(F.array(*[quoted(c) for c in text]), F.col("_tcol") + 1)
        third["_typo_col"] = F.element_at(F.array(*[F.lit(c) for c in text]), F.col("_tcol") + 1)
    ranked = ranked.select("*", *[v.alias(k) for k, v in third.items()])

    if text:
        drawn_text = F.col("_typo_src")
        length = F.char_length(drawn_text)
        at = F.floor(F.col("_u_tpos") * length).cast("int")
        letter = F.substring(drawn_text, at + 1, 1)
        near = F.try_element_at(neighbour_map(), letter)
        swap_to = F.element_at(near, (F.floor(F.col("_u_tkey") * F.size(near)) + 1).cast("int"))
        typo_value = F.when(near.isNotNull(), F.overlay(drawn_text, swap_to, at + 1, F.lit(1))).otherwise(drawn_text)
        ranked = ranked.withColumn("_typo_new", typo_value)

    pos = {c: i for i, c in enumerate(every)}
    new_cols = {}
    for c in every:
        value = quoted(c)
        inside = F.array_contains(F.col("_subset"), pos[c])
        expr = F.when(et.isNull(), value)
        expr = expr.when((et == 0) & inside, F.lit(None).cast(types[c]))
        expr = expr.when((et == 1) & inside, _placeholder(types[c]))
        if c in numeric:
            i = numeric.index(c)
            if gauss:
                expr = expr.when((et == 2) & inside & F.col(f"_gok_{i}"), F.col(f"_g_{i}"))
            if len(numeric) >= 2:
                expr = expr.when((et == 3) & (F.col("_num_a") == i), F.col("_num_vb").cast(types[c]))
                expr = expr.when((et == 3) & (F.col("_num_b") == i), F.col("_num_va").cast(types[c]))
        else:
            i = text.index(c)
            if len(text) >= 2:
                expr = expr.when((et == 4) & (F.col("_txt_a") == i), F.col("_txt_vb"))
                expr = expr.when((et == 4) & (F.col("_txt_b") == i), F.col("_txt_va"))
            expr = expr.when((et == 5) & (F.col("_tcol") == i), F.col("_typo_new"))
        new_cols[c] = expr.otherwise(value).alias(c)

    gauss_count = F.lit(0)
    if gauss:
        gauss_count = reduce(add, [(F.array_contains(F.col("_subset"), pos[c]) & F.col(f"_gok_{numeric.index(c)}")).cast("int") for c in numeric])
    n_changed = (
        F.when(et.isNull(), 0)
        .when(et.isin(0, 1), F.col("_m"))
        .when(et == 2, gauss_count)
        .otherwise(0)
        .cast("int")
    )

    def swapped_names(names, a, b):
        arr = F.array(*[F.lit(c) for c in names])
        return F.concat_ws("|", F.element_at(arr, F.least(a, b) + 1), F.element_at(arr, F.greatest(a, b) + 1))

    swapped = F.lit(None).cast("string")
    if len(numeric) >= 2:
        swapped = F.when(et == 3, swapped_names(numeric, F.col("_num_a"), F.col("_num_b")))
    if len(text) >= 2:
        swapped = F.when(et == 4, swapped_names(text, F.col("_txt_a"), F.col("_txt_b"))).otherwise(swapped)
    if text:
        typo_column = F.when(et == 5, F.col("_typo_col"))
        typo_changed = F.when(et == 5, ~F.col("_typo_src").eqNullSafe(F.col("_typo_new"))).otherwise(False)
    else:
        typo_column, typo_changed = F.lit(None).cast("string"), F.lit(False)
    keep = [c for c in rows.columns if not (c.startswith("_mean_") or c.startswith("_sd_"))]
    return ranked.select(
        *[new_cols[c] if c in new_cols else quoted(c) for c in keep],
        n_changed.alias("n_changed"),
        swapped.alias("swapped"),
        typo_column.alias("typo_column"),
        typo_changed.alias("changed"),
    )
