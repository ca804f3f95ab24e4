"""Session construction and the shared folders a job may write to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Folders that ``write_new`` has written in this process.
_written: set[str] = set()

# Settings every job relies on: UTC instants, adaptive execution (runtime
# re-planning, skew-join splitting, partition coalescing) and ANSI casts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tirelake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the engine's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there.  The setting belongs to the
    cluster; a job never invents a machine-local fallback.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, partition_by: Sequence[str] = (), compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the frame only
    once and stores it columnar; a lost executor costs a re-read, not a
    recomputation of everything before it.
    """
    path = scratch_path(df.sparkSession, label)
    write_new(df, path, partition_by, compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new(df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str = "snappy") -> None:
    """Write ``df`` as Parquet to a folder that does not exist yet; ``remove_written`` may delete it."""
    df.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    _written.add(path)


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """A path of Hadoop's and the file system that holds it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def remove_written(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``write_new`` made in this run; others are left alone."""
    if path in _written:
        _written.remove(path)
        folder, files = hadoop_path(spark, path)
        files.delete(folder, True)


def discard(df: DataFrame) -> None:
    """Delete the files behind a frame that ``materialize`` returned in this run.

    Frames that read anything else are left alone.
    """
    files = df.inputFiles()
    path = next((p for p in _written if files and all(f"/{os.path.basename(p)}/" in f for f in files)), None)
    if path:
        remove_written(df.sparkSession, path)
