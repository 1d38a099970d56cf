"""Approximate profiling aggregates for very large rating tables.

* Distinct counts per key use HyperLogLog++ (``approx_count_distinct``): one small
  fixed-size register set per key is merged map-side, so a hot key never gathers
  its raw values in one task.
* Quantiles use Spark's mergeable Greenwald-Khanna summary (``percentile_approx``);
  the returned values are always actual input values.
* Heavy hitters come from the per-key count with map-side combining: each task
  sends at most one partial count per distinct key, which is the mergeable summary,
  and the answer is exact (so within any stated error).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2^14 registers per key.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summary: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per ``key``: an estimate of the number of distinct ``value``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(name))


def approx_quantiles(values: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability ``q``: ``q`` and ``value``, an input value whose rank is
    within ``1/accuracy`` of ``q`` times the row count."""
    qs = [float(q) for q in probabilities]
    summary = values.agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), accuracy).alias("values")
    )
    return summary.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value")))
    ).select(F.col("col.q").alias("q"), F.col("col.value").alias("value"))


def heavy_hitters(df: DataFrame, key: str, share: float, total_rows: int, name: str = "est_rows") -> DataFrame:
    """Keys holding at least ``share`` of ``total_rows`` rows, with their row counts.

    The threshold is computed in decimal arithmetic and rounded up to a whole count, so
    a key exactly at the share is kept (binary floating point could push it over)."""
    threshold = math.ceil(Decimal(str(share)) * total_rows)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.where(F.col(name) >= F.lit(threshold))
