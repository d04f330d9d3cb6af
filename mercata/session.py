"""Session settings the lake relies on, and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Lake times are UTC wall-clock values; day keys and parsing follow the session zone.
LAKE_TIME_ZONE = "UTC"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make timestamp parsing and calendar keys follow UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != LAKE_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", LAKE_TIME_ZONE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that need to materialise intermediate tables (to cut lineage, or to
    hold streaming checkpoints) write below it, so executors on any host can
    read them back. It must be set by whoever runs the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/mercata-{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def ensure_checkpoint_dir(spark: SparkSession, default_path: str) -> str:
    """Use the session's checkpoint folder, setting ``default_path`` only when none is set."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        spark.sparkContext.setCheckpointDir(default_path)
        spark.conf.set("spark.checkpoint.dir", default_path)
        current = default_path
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and return a scan of it.

    This cuts lineage like a reliable checkpoint but computes the plan once
    and stores it column by column, so later scans read only the columns
    they use. The folder is new for every call.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
