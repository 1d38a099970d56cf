"""Relational tables read over JDBC.

A whole-table read runs as one task; giving a numeric ``partition_column`` with its
bounds splits the scan into ``num_partitions`` range queries that run in parallel.
The caller supplies URL, driver class and credentials; nothing is kept in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, table: str, driver: str | None = None, user: str | None = None,
                 password: str | None = None, fetch_size: int = 10_000,
                 partition_column: str | None = None, lower_bound: int | None = None,
                 upper_bound: int | None = None, num_partitions: int | None = None) -> dict[str, str]:
    """Reader options for ``spark.read.format("jdbc")``."""
    options = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if driver:
        options["driver"] = driver
    if user is not None:
        options["user"] = user
    if password is not None:
        options["password"] = password
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    return options


def read_jdbc(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Read a whole table over JDBC; errors from the database propagate to the caller."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, **kwargs)).load()
