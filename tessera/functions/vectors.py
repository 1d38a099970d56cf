"""Expressions that turn numbers and feature arrays into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(x: Column | str) -> Column:
    """Shortest text of a DOUBLE that reads back as the same value (``1.0``, ``0.022``)."""
    c = F.col(x) if isinstance(x, str) else x
    return c.cast("double").cast("string")


def bracketed(values: Column) -> Column:
    """An array of doubles as ``[a,b,c]`` with no spaces; the dense form of a vector."""
    return F.concat(F.lit("["), F.array_join(F.transform(values, number_text), ","), F.lit("]"))


def libsvm_line(label: Column | str, features: Column | str) -> Column:
    """A LIBSVM text line: the label, then ``index:value`` for each non-zero feature
    with one-based indices in ascending order."""
    lab = F.col(label) if isinstance(label, str) else label
    feats = F.col(features) if isinstance(features, str) else features
    pairs = F.transform(
        feats,
        lambda v, i: F.when(v != 0.0, F.concat((i + 1).cast("string"), F.lit(":"), number_text(v))),
    )
    present = F.filter(pairs, lambda p: p.isNotNull())
    return F.concat_ws(" ", number_text(lab), F.when(F.size(present) > 0, F.array_join(present, " ")))
