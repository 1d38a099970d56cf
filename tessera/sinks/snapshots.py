"""Tables kept as numbered snapshots, so a job can rewrite a table it reads from.

Each write adds the folder ``<table>/version=<n+1>``; readers take the highest
complete version, one with the marker that Spark writes when a job has committed. Nothing is
deleted, so a version that was cut off stays unread, and its number is not used again.
Old versions stay available for inspection and can be cleaned up by an operator.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION_DIR = re.compile(r"/version=(\d+)(/|$)")


def _numbered(spark: SparkSession, pattern: str) -> list[int]:
    """Version numbers in the paths that match ``pattern``, ascending."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(path)
    names = [status.getPath().toString() for status in found or []]
    return sorted(int(m.group(1)) for name in names if (m := _VERSION_DIR.search(name)))


def snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    """Complete versions under ``table``, ascending (empty when there is none)."""
    return _numbered(spark, f"{table.rstrip('/')}/version=*/_SUCCESS")


def read_snapshot(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The rows of one version (the latest by default); only that folder is scanned."""
    versions = snapshot_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no snapshot under {table}")
    chosen = versions[-1] if version is None else version
    return spark.read.parquet(f"{table.rstrip('/')}/version={chosen}")


def write_snapshot(df: DataFrame, table: str) -> int:
    """Write ``df`` as the next version of ``table`` and return its number."""
    versions = _numbered(df.sparkSession, f"{table.rstrip('/')}/version=*")
    version = (versions[-1] if versions else 0) + 1
    df.write.mode("error").parquet(f"{table.rstrip('/')}/version={version}")
    return version
