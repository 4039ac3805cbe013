"""Where jobs keep durable intermediate tables.

Lineage is cut with reliable checkpoints and written tables, both kept under
the shared folder the cluster names in ``spark.checkpoint.dir``.  Only a
local-mode session without that setting gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "batchwatch.store.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is not None:
        return current
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="batchwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    if current is None:
        sc.setCheckpointDir(root)
    return root


def store_dir(spark: SparkSession, name: str) -> str:
    """Folder of a durable store (results, profiles, verdicts) named ``name``.

    ``batchwatch.store.dir`` overrides the default, which lies under the
    shared checkpoint folder.
    """
    base = spark.conf.get(STORE_CONF, None)
    if base is None:
        base = os.path.join(checkpoint_root(spark).rstrip("/"), "batchwatch-store")
    return f"{base.rstrip('/')}/{name}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared store."""
    return store_dir(spark, f"runs/{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a reliable checkpoint and continue from the copy.

    Used for small tables that several branches of a plan read (profiles,
    bounds) and before steps that need a stable row order.
    """
    checkpoint_root(df.sparkSession)
    # Writing a checkpoint runs the plan again after the job that computes it;
    # keeping the rows cached meanwhile makes that second pass a cache read.
    cached = df.persist()
    copy = cached.checkpoint(eager=True)
    cached.unpersist()
    return copy
