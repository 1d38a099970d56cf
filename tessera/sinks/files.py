"""Writers for the file formats the jobs hand to other systems.

``mode`` follows Spark's save modes: ``"error"`` fails when the target exists and
leaves it untouched, ``"append"`` adds files next to the existing ones, and
``"overwrite"`` replaces the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_MODES = {"error", "errorifexists", "append", "overwrite", "ignore"}


def _check_mode(mode: str) -> str:
    if mode not in _MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {sorted(_MODES)}")
    return mode


def write_json(df: DataFrame, path: str, mode: str = "error") -> None:
    """JSON lines; null columns are left out of each object."""
    df.write.mode(_check_mode(mode)).json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False) -> None:
    """CSV; values holding the delimiter are quoted."""
    df.write.mode(_check_mode(mode)).option("header", str(header).lower()).csv(path)


def write_lines(df: DataFrame, column: str, path: str, mode: str = "error") -> None:
    """One text line per row from the string column ``column``."""
    df.select(column).write.mode(_check_mode(mode)).text(path)


def write_table(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """A Parquet table, optionally partitioned into one folder per value."""
    writer = df.write.mode(_check_mode(mode))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
