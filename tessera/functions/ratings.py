"""Parsing of rating records in the ``user::movie::stars::seconds`` layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import parse_decimal, parse_integer, split_fields, strip_blanks

RATING_SEPARATOR = "::"
RATING_FIELDS = 4
PARSED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "reason"]


def with_parsed_rating(df: DataFrame, value: str) -> DataFrame:
    """``df`` plus ``user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT, reason
    STRING`` parsed from the text column ``value``.

    The text is split on ``::`` after trailing empty fields are dropped; it must give
    exactly four fields, each may be surrounded by blanks, ids and seconds must be
    integers and stars a decimal number. ``reason`` is null for a well-formed text and
    otherwise says what is wrong; the typed fields are then null.

    The parse is staged over successive projections: each intermediate (the field
    array, the trimmed fields, the typed values) is used several times later, so the
    optimizer keeps it as one computed column instead of repeating the regular
    expressions for every use.
    """
    keep = df.columns
    v = F.col(value)
    staged = df.withColumn("__f", split_fields(v, RATING_SEPARATOR))
    staged = staged.select(
        *keep,
        F.size("__f").alias("__n"),
        *[strip_blanks(F.get(F.col("__f"), i)).alias(f"__t{i}") for i in range(RATING_FIELDS)],
    )
    staged = staged.select(
        *keep, "__n",
        parse_integer("__t0").alias("__user"),
        parse_integer("__t1").alias("__movie"),
        parse_decimal("__t2").alias("__stars"),
        parse_integer("__t3").alias("__ts"),
    )
    reason = (
        F.when(v.isNull(), F.lit("null value"))
        .when(v == "", F.lit("empty value"))
        .when(F.col("__n") != RATING_FIELDS, F.format_string("expected 4 fields, found %d", F.col("__n")))
        .when(F.col("__user").isNull(), F.lit("user id is not an integer"))
        .when(F.col("__movie").isNull(), F.lit("movie id is not an integer"))
        .when(F.col("__stars").isNull(), F.lit("stars are not a number"))
        .when(F.col("__ts").isNull(), F.lit("seconds are not an integer"))
    )
    staged = staged.select(*keep, "__user", "__movie", "__stars", "__ts", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return staged.select(
        *keep,
        F.when(ok, F.col("__user")).alias("user_id"),
        F.when(ok, F.col("__movie")).alias("movie_id"),
        F.when(ok, F.col("__stars")).alias("rating"),
        F.when(ok, F.col("__ts")).alias("ts"),
        "reason",
    )
