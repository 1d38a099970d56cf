"""Expressions for wide-column cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(*parts: Column | str, sep: str = "") -> Column:
    """UTF-8 bytes of ``parts`` joined by ``sep``.

    With the default empty separator, different parts can give the same key
    (``"a" + "bc"`` and ``"ab" + "c"``); pass a separator that cannot occur in the
    parts to keep keys apart.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat(*cols) if sep == "" else F.concat_ws(sep, *cols)
    return F.encode(text, "UTF-8")


def utf8(text: Column | str) -> Column:
    """UTF-8 bytes of a string column."""
    return F.encode(F.col(text) if isinstance(text, str) else text, "UTF-8")
