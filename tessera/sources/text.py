"""Line-oriented text sources: raw lines, strict delimited records, LIBSVM, vectors.

The delimited loader reads lines as text and splits them itself, because Spark's CSV
reader treats multi-character separators, trailing empty fields and field-count
errors differently, and its fail-fast mode can be skipped when a query needs only a
count or a few columns. Here every check sits in a filter, so it always runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructType

from tessera.functions.text import split_fields, strip_blanks
from tessera.operators.features import as_vector
from tessera.operators.guards import fail_unless, seal


# Landed text layouts: separator and typed fields of each record.
RATINGS_LAYOUT = ("::", "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
MOVIES_LAYOUT = ("::", "movie_id BIGINT, title STRING, genres STRING")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files at ``path`` (local, HDFS, object store)."""
    return spark.read.text(path)


def parse_delimited(lines: DataFrame, sep: str, schema: StructType | str, column: str = "value",
                    strict: bool = True) -> DataFrame:
    """Typed rows from delimited text lines.

    Each line is split on the literal ``sep`` after trailing empty fields are dropped
    and must give exactly as many fields as ``schema`` has; numeric fields may be
    surrounded by blanks and must parse; text fields are kept exactly as written. With ``strict`` the first bad line (null,
    empty, wrong field count or unparsable number) fails the job and the error names
    it; otherwise bad lines are dropped.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    width = len(st.fields)
    fields = split_fields(F.col(column), sep)
    staged = seal(lines.select(F.col(column).alias("__line"), fields.alias("__f")))
    typed = []
    for i, field in enumerate(st.fields):
        raw = F.get(F.col("__f"), i)
        value = raw if isinstance(field.dataType, StringType) else strip_blanks(raw).try_cast(field.dataType)
        typed.append(value.alias(field.name))
    parsed = seal(staged.select("__line", F.size("__f").alias("__n"), *typed))
    ok = F.col("__line").isNotNull() & (F.col("__line") != "") & (F.col("__n") == width)
    for field in st.fields:
        if isinstance(field.dataType, NumericType) or not isinstance(field.dataType, StringType):
            ok = ok & F.col(field.name).isNotNull()
    if strict:
        message = F.format_string("malformed line: %s", F.coalesce(F.to_json(F.array("__line")), F.lit("null")))
        checked = fail_unless(parsed, ok, message)
    else:
        checked = parsed.where(ok)
    return checked.select(*[f.name for f in st.fields])


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str, strict: bool = True) -> DataFrame:
    """Delimited text files at ``path`` read as typed rows (see ``parse_delimited``)."""
    return parse_delimited(read_lines(spark, path), sep, schema, strict=strict)


def read_layout(spark: SparkSession, path: str, layout: tuple[str, str], strict: bool = True) -> DataFrame:
    """Text files in one of the landed layouts (``RATINGS_LAYOUT``, ``MOVIES_LAYOUT``) as
    typed rows. Tab-separated article files have their own loader,
    ``plans.articles.load_article_lines``."""
    sep, schema = layout
    return read_delimited(spark, path, sep, schema, strict=strict)


def drop_malformed(lines: DataFrame, sep: str = ",", n: int = 14, column: str = "value") -> DataFrame:
    """Lines that are not null or empty and split into exactly ``n`` fields."""
    f = split_fields(F.col(column), sep)
    return seal(lines.withColumn("__n", F.size(f))).where(
        F.col(column).isNotNull() & (F.col(column) != "") & (F.col("__n") == n)
    ).drop("__n")


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label, features``; indices are one-based in the file and
    zero-based in the vector. Giving ``num_features`` skips the scan that infers it."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def read_vectors(spark: SparkSession, path: str, dim: int = 3, sep: str = ",", strict: bool = True) -> DataFrame:
    """Dense vectors from lines of exactly ``dim`` numbers, as a ``features`` column."""
    schema = ", ".join(f"x{i} DOUBLE" for i in range(dim))
    rows = read_delimited(spark, path, sep, schema, strict=strict)
    return rows.select(as_vector(F.array(*[F.col(f"x{i}") for i in range(dim)])).alias("features"))


def run_sql(spark: SparkSession, sql: str, replace: bool = True, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` over DataFrames named as session views.

    With ``replace`` an existing view of the same name is replaced; otherwise a name
    clash fails.
    """
    for name, df in tables.items():
        if replace:
            df.createOrReplaceTempView(name)
        else:
            df.createTempView(name)
    return spark.sql(sql)
