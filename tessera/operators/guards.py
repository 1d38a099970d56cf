"""Guards: failing a job on bad rows, and keeping a parse from being repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_unless(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Keep every row, but fail the job on the first row where ``ok`` is not true.

    The check sits in a filter, so Catalyst cannot prune it even when a later step
    asks only for a count or for unrelated columns. ``message`` is evaluated only
    for the failing row and becomes the error text.
    """
    return df.where(F.assert_true(F.coalesce(ok, F.lit(False)), message).isNull())


def seal(df: DataFrame) -> DataFrame:
    """Fix the computed columns of ``df`` so a later filter reads them as values.

    Catalyst pushes a filter below the projections that compute its inputs by pasting
    their expressions into the condition; for a parse built from regular expressions
    that repeats the work once per reference. Passing each row through a one-element
    generator (``inline``) stops that: filters above it read the generated columns.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
