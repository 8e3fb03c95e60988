"""Session helpers: the shared checkpoint folder, checkpoints and per-run work folders.

Jobs that cut lineage or stage files use the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session, where every task shares the
machine's disk, may do without that setting: it then uses a folder of its own
under the warehouse directory.  On a cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

FALLBACK_NAME = "_gamepulse_checkpoints"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        folder = f"{warehouse}/{FALLBACK_NAME}"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, empty folder for one run, beside the checkpoint data."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/gamepulse-work/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def run_folder(spark: SparkSession, purpose: str):
    """A ``work_dir`` that is deleted when the ``with`` block ends."""
    folder = work_dir(spark, purpose)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
