"""Where jobs write their tables and checkpoints.

Jobs write results under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each call gets its own sub-folder, so reruns never
overwrite or delete anything another run made.  Only a local session
without the setting gets a fresh local folder; on a cluster the setting is
required, because a machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder on shared storage: jobs write their tables there"
            )
        # Local sessions only: nothing is configured, so take a private folder once.
        path = _LOCAL_FALLBACK.setdefault("dir", tempfile.mkdtemp(prefix="hoopframe-"))
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, for the tables of one job run."""
    return f"{shared_dir(spark)}/hoopframe/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as parquet at ``path`` and return the path.

    Spark's commit protocol makes the write all-or-nothing: a failed job
    leaves no partial table behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, cutting lineage at a durable table."""
    spark = df.sparkSession
    write_table(df, path)
    return spark.read.parquet(path)
