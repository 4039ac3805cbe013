"""Cut a table into consecutive fixed-size batches in a total order.

A global ``row_number()`` window runs in a single task.  Instead rows are
range-partitioned on the order key (Spark samples the bounds), sorted within
each range, and numbered locally with ``monotonically_increasing_id``, whose
high bits are the partition index.  That table is checkpointed once so the
per-partition counts and the local numbers come from the same rows; the
prefix sum of the counts (one row per partition) then turns local numbers
into global ones.  A copy of a row may hold any share of the table: a
position tie-break splits equal keys across ranges.  There are at least as
many ranges as task slots, so later map-side work on the batches runs in
parallel even when the table is small; a longer table gets more ranges, not
longer ones, so no task reads or holds more as it grows.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchwatch.functions.timekeys import floor_seconds
from batchwatch.session import materialize

ROWS_PER_RANGE = 200_000
MAX_RANGES = 100_000
_LOCAL_BITS = 33


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str = "row_number",
    tie_break: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order.

    Rows equal in ``order_cols`` get consecutive numbers in an arbitrary
    order, so those keys should identify a row up to exact copies.
    """
    n = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, min(MAX_RANGES, max(parallelism, math.ceil(n / rows_per_range))))
    keys = [F.col(c).asc_nulls_first() for c in order_cols]
    work = df
    if tie_break:
        work = work.withColumn("_nr_tie", F.monotonically_increasing_id())
        keys.append(F.col("_nr_tie").asc())
    ranged = (
        work.repartitionByRange(ranges, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_nr_pos", F.monotonically_increasing_id())
    )
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_nr_pos"), _LOCAL_BITS)
    # One count per range partition (at most MAX_RANGES of them): computed
    # once, summed into offsets, and broadcast as a small local table.
    counts = sorted(
        (r[0], r[1]) for r in ranged.groupBy(part.alias("_nr_part")).agg(F.count(F.lit(1))).collect()
    )
    offsets, total = [], 0
    for p, c in counts:
        offsets.append((p, total))
        total += c
    offsets_df = df.sparkSession.createDataFrame(offsets, "_nr_part long, _nr_offset long")
    local = F.col("_nr_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = ranged.withColumn("_nr_part", part).join(F.broadcast(offsets_df), "_nr_part")
    out = numbered.withColumn(name, F.col("_nr_offset") + local)
    return out.drop("_nr_part", "_nr_offset", "_nr_pos", "_nr_tie")


def leading_rows(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Few rows that surely hold the first ``n`` in ``order_cols`` order.

    Quantiles of the first order column propose a cut, and a count proves that
    ``n`` rows lie at or below it.  Rows beyond are filtered out by that one
    column, which reaches the scan, instead of being sorted.  Quantiles of a
    very long table are coarse, so the cut is refined on what it leaves.
    """
    timed = isinstance(df.schema[order_cols[0]].dataType, T.TimestampType)
    column = F.col(order_cols[0])
    number = F.unix_micros(column) if timed else column
    literal = (lambda v: F.timestamp_micros(F.lit(v))) if timed else F.lit
    rows, total = df, df.count()
    while total > 4 * n:
        shares = [min(1.0, times * n / total) for times in (1.1, 1.5, 3.0)]
        cuts = rows.agg(F.percentile_approx(number, shares)).first()[0] or []
        counts = rows.agg(F.lit(0), *[F.count_if(column.isNull() | (column <= literal(c))) for c in cuts]).first()[1:]
        enough = [(count, cut) for count, cut in zip(counts, cuts, strict=True) if count >= n]
        if not enough or 2 * min(enough)[0] > total:
            break  # one value of the column holds most of the rows
        total, cut = min(enough)
        rows = rows.where(column.isNull() | (column <= literal(cut)))
    return rows


def assign_batches(
    df: DataFrame,
    order_cols: Sequence[str],
    size: int = 100,
    tie_break: bool = True,
    max_batches: int | None = None,
) -> DataFrame:
    """Add ``batch_id`` (position div ``size``) and ``row_idx`` (position mod ``size``).

    With ``max_batches`` only the first batches are returned, and rows far
    behind them are not sorted.
    """
    if size < 1:
        raise ValueError("batch size must be positive")
    if max_batches is not None:
        first = leading_rows(df, order_cols, size * max_batches)
        return first_batches(assign_batches(first, order_cols, size, tie_break), max_batches)
    numbered = number_rows(df, order_cols, "_rank0", tie_break=tie_break)
    return numbered.select(
        (F.col("_rank0") / F.lit(size)).cast("long").alias("batch_id"),
        F.pmod(F.col("_rank0"), F.lit(size)).cast("long").alias("row_idx"),
        *[F.col(c) for c in df.columns],
    )


def first_batches(batched: DataFrame, max_batches: int | None = 200) -> DataFrame:
    """Keep batches ``0 .. max_batches-1``; ``None`` keeps all."""
    if max_batches is None:
        return batched
    return batched.where(F.col("batch_id") < F.lit(max_batches))


def gather_batches(batched: DataFrame) -> DataFrame:
    """The rows of each batch in one task, with as many tasks as ``batched`` has ranges.

    A longer table so gets more tasks, not larger ones, whatever is computed
    per batch.  Meant for batches of a fixed size: a large group would not be
    split.
    """
    return batched.repartition(batched.rdd.getNumPartitions(), "batch_id")


def span_columns(first_ts: Column, last_ts: Column) -> list[Column]:
    """``span_seconds`` (signed, rounded down) and ``batch_time`` (modulo a day)."""
    span = floor_seconds(last_ts, first_ts)
    return [span.alias("span_seconds"), F.pmod(span, F.lit(86400)).cast("long").alias("batch_time")]


def span_aggregates(time_col: str, position: Column) -> list[Column]:
    """Aggregates giving the time of the first and last row by ``position``."""
    return [
        F.min_by(F.col(time_col), position).alias("first_ts"),
        F.max_by(F.col(time_col), position).alias("last_ts"),
    ]


def batch_span(
    batched: DataFrame,
    time_col: str,
    group_cols: Sequence[str] = ("batch_id",),
    position: Column | None = None,
) -> DataFrame:
    """Per batch: row count and the time between its first and last row by position."""
    pos = position if position is not None else F.col("row_idx")
    spans = batched.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), *span_aggregates(time_col, pos)
    )
    return spans.select(
        *group_cols, "n_rows", "first_ts", "last_ts", *span_columns(F.col("first_ts"), F.col("last_ts"))
    )
