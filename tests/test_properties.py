"""Brute-force checks: Spark column expressions against plain-Python readings of the
same rules, on many generated strings and on the article bodies."""

from __future__ import annotations

import os
import random
import re

import pyarrow.parquet as pq
import regex

from tessera.functions.ratings import with_parsed_rating
from tessera.functions.text import split_fields
from tessera.functions.tokens import tokenize

INT_RANGE = (-(2**63), 2**63 - 1)


def python_rating(value):
    """The rating layout read literally: split on '::', drop trailing empty fields,
    four fields, blanks trimmed, integer ids and seconds, decimal stars."""
    if value is None or value == "":
        return None
    fields = value.split("::")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) != 4:
        return None
    u, m, s, t = (f.strip(" \t") for f in fields)

    def integer(x):
        if not re.fullmatch(r"[+-]?[0-9]+", x):
            return None
        v = int(x)
        return v if INT_RANGE[0] <= v <= INT_RANGE[1] else None

    stars = float(s) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s) else None
    parsed = (integer(u), integer(m), stars, integer(t))
    return None if any(p is None for p in parsed) else parsed


def generated_values(n, seed=11):
    rng = random.Random(seed)
    pieces = ["1", "23", "007", "::", ":", " ", "\t", ".", "5.", ".5", "-", "+", "x", "", "99999999999999999999"]
    values = [None, "", "::", "1::2::3::4", "1::2::3::4::", "1::2::3::4::::", " 1 ::2::3.5:: 4"]
    for _ in range(n):
        values.append("".join(rng.choice(pieces) for _ in range(rng.randint(1, 14))))
    return values


def test_rating_parse_matches_python_reading(spark):
    values = generated_values(3000)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = with_parsed_rating(df, "v").collect()
    for r in rows:
        want = python_rating(values[r.i])
        got = None if r.reason is not None else (r.user_id, r.movie_id, r.rating, r.ts)
        assert got == want, (values[r.i], got, want)


def test_split_drops_only_trailing_empty_fields(spark):
    values = ["a,b,,", "a,,b", ",a", "a", "", ",,", "a,b, "]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.f for r in df.select(split_fields("v", ",").alias("f")).collect()]
    want = []
    for v in values:
        parts = v.split(",")
        while len(parts) > 1 and parts[-1] == "":
            parts.pop()
        want.append(parts)
    assert got == want


def test_tokenizer_matches_unicode_regex_on_article_bodies(spark, root):
    bodies = [b for b in pq.read_table(os.path.join(root, "articles.parquet"), columns=["body"])["body"].to_pylist()
              if b is not None]
    # Extra strings made up for the test: other scripts, full-width forms, mixed case.
    bodies += ["Ｗｉｆｉ４Ｇ 中文ABC123def", "日本語のテキスト한국어", "Ünïcödé café", "x〇y", ""]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i: r.tokens for r in df.select("i", tokenize("body").alias("tokens")).collect()}
    for i, body in enumerate(bodies):
        want = [t.lower() for t in regex.findall(r"\p{Han}|[A-Za-z0-9]+", body)]
        assert got[i] == want, body[:80]
