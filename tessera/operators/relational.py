"""Grouping, join and ranking operators shared by the reports.

The shapes are chosen for large inputs: facts are aggregated to one row per key
before they meet a dimension table, so a join never multiplies fact rows and a hot
key is folded by the map-side partial aggregate before any shuffle; exact distinct
counts are computed in two grouping steps instead of Spark's row-expanding plan for
several distinct aggregates; top-k uses the bounded ``TakeOrderedAndProject`` rather
than a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_totals(df: DataFrame, key: str | Sequence[str], value: str, total: str = "total",
                 count: str = "n") -> DataFrame:
    """Per key: the sum of ``value`` (nulls skipped, null if none) and the row count
    (rows with a null value included)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias(count))


def count_per_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                     count: str = "n") -> DataFrame:
    """Parent rows that have children, with the number of child rows of each.

    Children are counted per key first; only one row per key is shuffled into the
    join, so the join cost follows the number of parents, not of children.
    """
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias(parent_key))
        .agg(F.count(F.lit(1)).alias(count))
    )
    return parent.join(counts, parent_key, "inner")


def totals_per_parent(parent: DataFrame, child: DataFrame, child_key: str, parent_key: str,
                      aggregates: dict[str, Column], zero: dict[str, Column] | None = None) -> DataFrame:
    """Every parent row with per-key aggregates of its children; parents without
    children get the ``zero`` value of each aggregate instead of null."""
    per_key = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(F.col(child_key).alias(parent_key))
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    joined = parent.join(per_key, parent_key, "left")
    zero = zero or {}
    return joined.select(
        *parent.columns,
        *[F.coalesce(F.col(name), zero[name]).alias(name) if name in zero else F.col(name)
          for name in aggregates],
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a bounded per-partition top-k plus a merge of at
    most ``k`` rows per partition; the rank is then numbered over those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def value_counts(df: DataFrame, cols: Sequence[str], count: str = "n") -> DataFrame:
    """Frequency of each distinct combination of ``cols``; null is a value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count))


def distinct_count_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``value`` per key, in two grouping steps
    (first on key and value, then on key) so each step aggregates map-side."""
    return (
        df.where(F.col(value).isNotNull())
        .select(*keys, value).distinct()
        .groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    )


def in_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows with ``lo <= column < hi`` (either bound may be left open). A range on a
    plain column is pushed into the Parquet scan."""
    c = F.col(column)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c < F.lit(hi))
    return df.where(cond)

