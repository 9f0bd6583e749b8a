"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "talentlake", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    `checkpoint_dir` takes the place of a shared work folder, where none is set.
    """
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    if checkpoint_dir and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoint_dir)
    return session


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder, named by spark.checkpoint.dir.

    A session without one is an error: a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared work folder for one run's outputs."""
    root = shared_root(spark)
    return posixpath.join(root, f"{name}-{uuid.uuid4().hex}")


def stored_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows, written once and read from there whenever they are used.

    Parquet takes a fraction of the disk that a checkpoint of the same rows does, and lets
    later steps read single columns.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
