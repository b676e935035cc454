"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run's files."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for persistent state")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the copy.

    Used for small derived tables that several branches of a plan read, so they
    are computed once and survive executor loss.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        root = checkpoint_root(df.sparkSession)
        if root is None:
            raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed to cut lineage")
        sc.setCheckpointDir(root)
    return df.checkpoint(eager=True)
