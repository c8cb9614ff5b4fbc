"""Session helpers: the shared folder for checkpoints and streaming state."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured (tests, a laptop) a fresh
    folder is created and registered; on a cluster the setting is required,
    because a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        # ``spark.checkpoint.dir`` cannot be changed on a running session, so
        # the folder is registered with the SparkContext, where it is read back.
        root = tempfile.mkdtemp(prefix="downledger-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
