"""Train/validation/test splits.

Random splits tag rows with a seeded uniform draw. For rows of a Parquet table the draw is a hash
of the seed, the file and the row's place in it, so the same table gives the same parts however
the scan is split. Tag rows straight after the scan, before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform_draw(df: DataFrame, seed: int) -> Column:
    """A uniform number in [0, 1) for each row of ``df``; for rows that do not come from Parquet
    files it depends on how they are partitioned."""
    place = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    try:
        df.select(*place).schema  # fails when the rows have no place in a file
    except AnalysisException:
        return F.rand(seed)
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *place), 11) / F.lit(float(1 << 53))


def random_split_column(draw: Column, weights: Sequence[float], names: Sequence[str]) -> Column:
    """A column naming the part of each row, chosen by ``draw`` with probabilities ``weights``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("give one name per weight")
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and not all zero")
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names[:-1]):
        expr = F.when(draw < bound, F.lit(name)) if expr is None else expr.when(draw < bound, F.lit(name))
    return F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))


def with_random_split(df: DataFrame, weights: Sequence[float], names: Sequence[str] = ("train", "test"),
                      seed: int = DEFAULT_SEED, column: str = "split") -> DataFrame:
    """``df`` with a ``column`` telling which random part each row belongs to."""
    return df.withColumn(column, random_split_column(uniform_draw(df, seed), weights, names))


def random_split(df: DataFrame, weights: Sequence[float], seed: int = DEFAULT_SEED) -> list[DataFrame]:
    """Disjoint parts of ``df`` covering all its rows, sized about as ``weights``."""
    names = [f"part{i}" for i in range(len(weights))]
    tagged = with_random_split(df, weights, names, seed, column="__part")
    return [tagged.where(F.col("__part") == n).drop("__part") for n in names]


def bucket_of(ts: Column | str, buckets: int = 10) -> Column:
    """``ts`` modulo ``buckets``, the remainder taking the sign of ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c % F.lit(buckets)


def bucket_split_column(ts: Column | str = "ts") -> Column:
    """Deterministic 60/20/20 split on the last digit of the timestamp: 0-5 train,
    6-7 validation, 8-9 test; negative remainders go to train. It ignores who rated
    what and is not chronological."""
    b = bucket_of(ts, 10)
    return F.when(b >= 8, F.lit("test")).when(b >= 6, F.lit("validation")).otherwise(F.lit("train"))
