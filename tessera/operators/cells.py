"""Reshaping wide records into key-sorted wide-column cells for bulk loading.

A record becomes one cell per field: ``(row_key, family, qualifier, value)``. Bulk
loaders want files that each hold one contiguous, sorted row-key range, with ranges
that do not overlap. Range partitioning on the row key (bounds come from a sample of
the keys) followed by a sort inside each partition gives exactly that: one task, one
file, one range, and the only shuffle is the one the range partitioning needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cells import utf8

CELL_ORDER = ["row_key", "family", "qualifier"]


def to_cells(df: DataFrame, key: F.Column, fields: Sequence[str], family: str) -> DataFrame:
    """One cell per field of each row: the field name as qualifier and the UTF-8
    bytes of its text as value. Rows sharing a key keep all their cells."""
    pairs = F.array(*[F.struct(F.lit(name).alias("qualifier"), utf8(F.col(name)).alias("value")) for name in fields])
    return df.select(key.alias("row_key"), F.explode(pairs).alias("cell")).select(
        "row_key", F.lit(family).alias("family"), F.col("cell.qualifier").alias("qualifier"), F.col("cell.value").alias("value")
    )


def by_key_range(df: DataFrame, key: str, ranges: int | None) -> DataFrame:
    """Range-partition ``df`` on ``key``: into ``ranges`` partitions when given, else
    into ranges that adaptive execution sizes to its advisory partition size (it only
    merges neighbouring ranges, so they stay contiguous and disjoint)."""
    return df.repartitionByRange(ranges, key) if ranges else df.repartitionByRange(key)


def sort_cells(cells: DataFrame, ranges: int | None = None) -> DataFrame:
    """Cells range-partitioned on the row key and sorted within each range by
    (row key, family, qualifier); binary keys compare as unsigned bytes."""
    return by_key_range(cells, "row_key", ranges).sortWithinPartitions(*CELL_ORDER)


def write_cells(cells: DataFrame, target: str, ranges: int | None = None, mode: str = "overwrite") -> None:
    """Write sorted cells as Parquet files, one contiguous key range per file. The
    default mode replaces the target folder."""
    sort_cells(cells, ranges).write.mode(mode).parquet(target)


def write_records_as_cells(records: DataFrame, key: F.Column, fields: Sequence[str], family: str,
                           target: str, ranges: int | None = None, mode: str = "overwrite") -> None:
    """Write each record's cells as sorted Parquet files with disjoint key ranges.

    Records are range-partitioned on their row key before they are exploded: all
    cells of a record share its key, so every partition still holds one contiguous
    range, while the key sample and the shuffle move one row per record instead of
    one per cell.
    """
    keyed = by_key_range(records.withColumn("__key", key), "__key", ranges)
    cells = to_cells(keyed, F.col("__key"), fields, family)
    cells.sortWithinPartitions(*CELL_ORDER).write.mode(mode).parquet(target)
