"""Tables addressed by name through the session catalog.

The session may use the built-in in-memory catalog or an external Hive metastore
(``SparkSession.builder.enableHiveSupport()``); either way a table is read by its
(optionally database-qualified) name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_catalog_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``name`` from the catalog, optionally keeping only ``columns``."""
    df = spark.table(name)
    return df.select(*columns) if columns else df


def register_path_as_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Make files at ``path`` addressable as ``name`` for the lifetime of the session.

    A session view is used rather than a managed table, so nothing is written to the
    warehouse and no metastore is needed.
    """
    spark.read.format(fmt).load(path).createOrReplaceTempView(name)
