"""Where jobs keep the tables and staging data they write.

On a cluster this must be shared storage that every executor and the driver
can reach. It is taken from the session: ``sluice.workspace`` if set, else the
checkpoint directory the cluster names in ``spark.checkpoint.dir``. When
neither is set, a job on a cluster fails: a temporary folder there would be a
different one on every machine. Only a local session, which is one machine,
gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "sluice.workspace"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set {CHECKPOINT_CONF} or {WORKSPACE_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="sluice-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        spark.conf.set(WORKSPACE_CONF, root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or clear folders."""
    return f"{workspace_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows starts from the files: a lost executor costs no recomputation
    of ``df``, and several readers do not run it again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_suffix(run_dir: str) -> str:
    """A catalog-safe suffix naming the run that owns ``run_dir``."""
    return run_dir.rsplit("run-", 1)[-1]
