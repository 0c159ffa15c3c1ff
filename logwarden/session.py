"""Where jobs keep checkpoints and written tables.

Jobs that write (sinks, stream checkpoints, lineage cuts) use the shared folder the cluster
names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so two runs never
share state unless a caller passes the same folder on purpose (as a restart does).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A session in local mode without one gets a fresh temporary folder (everything runs on
    this machine, so it is shared by all tasks). On a cluster the folder must be configured:
    a machine-local folder would not be visible to the other executors, so this raises.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs that write need a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logwarden-checkpoints-"))
        root = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder now, with its lineage cut there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/logwarden/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, table: str) -> str:
    """Path of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
