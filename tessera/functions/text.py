"""Column expressions for splitting landed text lines and parsing their fields.

All of them are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks that may surround a delimited field: spaces and tabs.
_EDGE_BLANKS = r"^[ \t]+|[ \t]+\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_empty(line: Column | str, sep: str) -> Column:
    """Remove trailing separators, so that splitting drops trailing empty fields
    (``"a::b::"`` splits like ``"a::b"``), as line-oriented loaders traditionally do."""
    return F.regexp_replace(_col(line), f"({re.escape(sep)})+\\z", "")


def split_fields(line: Column | str, sep: str, keep_trailing_empty: bool = False) -> Column:
    """Split ``line`` on the literal ``sep`` into an array of strings.

    Inner empty fields are always kept; trailing empty fields are dropped unless
    ``keep_trailing_empty``. A null line gives a null array.
    """
    source = _col(line) if keep_trailing_empty else drop_trailing_empty(line, sep)
    return F.split(source, re.escape(sep), -1)


def strip_blanks(text: Column | str) -> Column:
    """Trim spaces and tabs at both ends."""
    return F.regexp_replace(_col(text), _EDGE_BLANKS, "")


def parse_integer(text: Column | str) -> Column:
    """The BIGINT value of an optionally signed run of ASCII digits, else null
    (including on overflow)."""
    t = _col(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_decimal(text: Column | str) -> Column:
    """The DOUBLE value of a plain decimal number such as ``4``, ``4.0`` or ``.5``,
    else null. Words such as ``NaN`` or ``four`` are not numbers here."""
    t = _col(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def is_blank_or_empty(text: Column | str) -> Column:
    """True for an empty or all-blank string (null stays null)."""
    return F.length(strip_blanks(text)) == 0
