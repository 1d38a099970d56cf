"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tessera.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``. Projections and filters applied later are
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


def register_views(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Name each table as a session view so SQL and ``spark.table`` can find it."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
