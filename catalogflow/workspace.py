"""Where jobs write their landed and published data.

Jobs that land, publish or checkpoint write under the shared folder the cluster names in
``spark.checkpoint.dir``. The setting is read from the session. Only when it is unset does the library
set one of its own: a temporary folder in a local session, as in tests, and a folder in the warehouse,
which all executors reach, on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        local = sc.master.startswith("local")
        root = tempfile.mkdtemp(prefix="catalogflow-") if local else f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/catalogflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once below the shared checkpoint folder and read back.

    Later steps read the stored rows, so they agree with each other even when an executor is lost
    and its tasks run again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
