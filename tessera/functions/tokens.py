"""Tokenising mixed Chinese and Latin text without a word segmenter.

Chinese is written without spaces, so every character of the Han script is its own
token; runs of ASCII letters and digits form one lower-cased token. Everything else
(white space, punctuation, full-width marks, symbols) only separates tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a maximal run of ASCII letters and digits.
TOKEN_PATTERN = r"\p{IsHan}|[A-Za-z0-9]+"


def tokenize(text: Column | str) -> Column:
    """Array of tokens of ``text`` in text order; null for a null text.

    Matching happens before lower-casing, so characters whose lower case form is
    ASCII (such as the Kelvin sign) never turn into Latin tokens.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), 0), lambda token: F.lower(token))
