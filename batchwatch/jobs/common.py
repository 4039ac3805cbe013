"""Shared steps of the jobs: loading a feed and cutting it into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwatch.operators import batching
from batchwatch.operators.profile import ProfileSpec
from batchwatch.sources.feeds import feed_spec, load_feed


def profile_spec(dataset: str) -> ProfileSpec:
    spec = feed_spec(dataset)
    return ProfileSpec(spec.profiled)


def batched_feed(
    spark: SparkSession,
    data_dir: str,
    dataset: str,
    size: int = 100,
    max_batches: int | None = 200,
    kind: str = "parquet",
) -> DataFrame:
    """A loaded feed with ``batch_id`` and ``row_idx`` in its arrival order."""
    spec = feed_spec(dataset)
    loaded = load_feed(spark, data_dir, dataset, kind)
    return batching.assign_batches(loaded, spec.order_cols, size, spec.copies_possible, max_batches)


def ranked_feed(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """A loaded feed with its 0-based arrival position ``_rank0``."""
    spec = feed_spec(dataset)
    loaded = load_feed(spark, data_dir, dataset)
    return batching.number_rows(loaded, spec.order_cols, "_rank0", tie_break=spec.copies_possible)
