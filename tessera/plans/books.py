"""Book catalog reports over book records landed as JSON text lines.

``book_rows`` turns the landed lines into typed rows with a declared schema; the
reports group and join those rows with the library table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import count_per_parent, group_totals, totals_per_parent
from tessera.session import fresh_path
from tessera.sinks.files import write_json
from tessera.sources.json_lines import BOOK_SCHEMA, parse_json_lines, read_json
from tessera.sources.tables import read_table

# Schema of the per-category totals, as written and read back.
CLASSIFY_TOTALS_SCHEMA = "classify STRING, total_price DECIMAL(20,0), n_books BIGINT"

# Typed book rows in SQL: the shared first step of the SQL statements below, which
# state the same reports for testing.
BOOK_ROWS_SQL = r"""
WITH src AS (
  SELECT line FROM book_lines
  WHERE line IS NOT NULL AND NOT regexp_full_match(line, '[ \t\r\n]*')
), parsed AS (
  SELECT TRY_CAST(line AS JSON) AS j FROM src
), book_rows AS (
  SELECT
    TRY_CAST(j ->> '$.id' AS BIGINT) AS id,
    j ->> '$.name' AS name,
    j ->> '$.classify' AS classify,
    CAST(TRY_CAST(j ->> '$.price' AS DOUBLE) AS DECIMAL(10,0)) AS price,
    TRY_CAST(j ->> '$.date' AS DATE) AS date,
    TRY_CAST(j ->> '$.lib_id' AS BIGINT) AS lib_id
  FROM (SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM parsed)
)
"""

BOOK_JSON_LOAD_SQL = BOOK_ROWS_SQL + "SELECT id, name, classify, price, date, lib_id FROM book_rows"

BOOKS_BY_CLASSIFY_SQL = BOOK_ROWS_SQL + """
SELECT classify, CAST(SUM(price) AS DECIMAL(20,0)) AS total_price, CAST(COUNT(*) AS BIGINT) AS n_books
FROM book_rows GROUP BY classify
"""

LIBRARY_COLLECTION_GAPS_SQL = BOOK_ROWS_SQL + """
, t AS (SELECT DISTINCT b.lib_id, b.classify, b.id FROM book_rows b JOIN libraries USING (lib_id)
        WHERE b.id IS NOT NULL AND b.classify IS NOT NULL)
, c AS (SELECT classify, COUNT(*) / (SELECT COUNT(*) FROM t) AS overall_share FROM t GROUP BY classify)
SELECT l.lib_id, l.name, c.classify, CAST(COUNT(t.id) AS BIGINT) AS n_titles,
       COUNT(t.id) / NULLIF((SELECT COUNT(*) FROM t AS x WHERE x.lib_id = l.lib_id), 0) AS library_share, c.overall_share
FROM libraries l CROSS JOIN c LEFT JOIN t ON t.lib_id = l.lib_id AND t.classify = c.classify
GROUP BY l.lib_id, l.name, c.classify, c.overall_share
"""

BOOKS_PER_LIBRARY_SQL = BOOK_ROWS_SQL + """
SELECT l.lib_id, l.name, CAST(COUNT(*) AS BIGINT) AS n_books
FROM book_rows b JOIN libraries l ON b.lib_id = l.lib_id
GROUP BY l.lib_id, l.name
"""

LIBRARY_PRICE_TOTALS_SQL = BOOK_ROWS_SQL + """
SELECT l.lib_id, l.name,
       CAST(COUNT(b.lib_id) AS BIGINT) AS n_books,
       CAST(COALESCE(SUM(b.price), 0) AS DECIMAL(20,0)) AS total_price
FROM libraries l LEFT JOIN book_rows b ON b.lib_id = l.lib_id
GROUP BY l.lib_id, l.name
"""


BOOK_PRICE_CHANGES_SQL = BOOK_ROWS_SQL + """
SELECT id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT price) AS BIGINT) AS n_prices,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM book_rows WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(DISTINCT price) >= 2
"""


# Titles count once per library and category; a library has a row for every category.
COLLECTION_GAPS = """
WITH titles AS (
  SELECT lib_id, classify, COUNT(*) AS n_titles
  FROM (SELECT DISTINCT lib_id, classify, id FROM book_v WHERE id IS NOT NULL AND classify IS NOT NULL)
  WHERE lib_id IN (SELECT lib_id FROM library_v)
  GROUP BY lib_id, classify),
overall AS (SELECT classify, SUM(n_titles) / SUM(SUM(n_titles)) OVER () AS overall_share FROM titles GROUP BY classify),
held AS (SELECT lib_id, SUM(n_titles) AS n_held FROM titles GROUP BY lib_id)
SELECT l.lib_id, l.name, o.classify, COALESCE(t.n_titles, 0) AS n_titles,
       COALESCE(t.n_titles, 0) / h.n_held AS library_share, o.overall_share
FROM library_v l CROSS JOIN overall o
LEFT JOIN titles t ON t.lib_id = l.lib_id AND t.classify = o.classify
LEFT JOIN held h ON h.lib_id = l.lib_id
"""


def book_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed book rows (``id, name, classify, price, date, lib_id``) from the landed
    JSON lines; a cut-off line gives an all-null row, a blank line gives none."""
    return parse_json_lines(read_table(spark, root, "book_lines"), BOOK_SCHEMA, column="line")


def classify_totals(books: DataFrame) -> DataFrame:
    """Total price and number of books per category (null is its own category)."""
    totals = group_totals(books, "classify", "price", total="total_price", count="n_books")
    return totals.select("classify", F.col("total_price").cast("decimal(20,0)").alias("total_price"), "n_books")


def library_book_counts(books: DataFrame, libraries: DataFrame) -> DataFrame:
    """Libraries holding at least one book, with their number of book rows."""
    return count_per_parent(books, libraries, "lib_id", "lib_id", count="n_books").select("lib_id", "name", "n_books")


def library_totals(books: DataFrame, libraries: DataFrame) -> DataFrame:
    """Every library with its number of books and total price, zero when it has none."""
    return totals_per_parent(
        libraries.select("lib_id", "name"), books, "lib_id", "lib_id",
        aggregates={"n_books": F.count(F.lit(1)), "total_price": F.sum("price").cast("decimal(20,0)")},
        zero={"n_books": F.lit(0).cast("bigint"), "total_price": F.lit(0).cast("decimal(20,0)")},
    )


def book_json_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed book lines read with the declared book schema."""
    return book_rows(spark, root)


def books_by_classify(spark: SparkSession, root: str) -> DataFrame:
    """Total price and number of books per book category."""
    return classify_totals(book_rows(spark, root))


def books_per_library(spark: SparkSession, root: str) -> DataFrame:
    """Number of books held by each library that holds at least one."""
    return library_book_counts(book_rows(spark, root), read_table(spark, root, "libraries"))


def library_price_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every library with its number of books and total price, zero when it has none."""
    return library_totals(book_rows(spark, root), read_table(spark, root, "libraries"))


def book_row_json(spark: SparkSession, root: str) -> DataFrame:
    """Every book row rendered as one JSON object text (null columns left out)."""
    rows = book_rows(spark, root)
    return rows.select("id", F.to_json(F.struct(*[F.col(c) for c in rows.columns])).alias("json"))


def export_classify_totals(spark: SparkSession, books: DataFrame, target: str, mode: str = "error") -> DataFrame:
    """Write the per-category totals as JSON lines to ``target`` and read the folder back.

    ``mode="error"`` fails on an existing target and leaves it unchanged;
    ``mode="append"`` adds the rows next to those already there.
    """
    write_json(classify_totals(books), target, mode=mode)
    return read_json(spark, target, CLASSIFY_TOTALS_SCHEMA)


def classify_totals_json_export(spark: SparkSession, root: str, target: str | None = None,
                                mode: str = "error") -> DataFrame:
    """Per-category totals exported as JSON lines to ``target`` (a new folder under
    the work folder when not given), read back from the written files."""
    return export_classify_totals(spark, book_rows(spark, root), target or fresh_path(spark, "classify_totals"), mode)


def library_collection_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How each library's mix of categories differs from that of all libraries, in SQL over the
    views ``book_v`` and ``library_v`` (replaced by each run)."""
    book_rows(spark, root).createOrReplaceTempView("book_v")
    read_table(spark, root, "libraries").createOrReplaceTempView("library_v")
    return spark.sql(COLLECTION_GAPS)


def book_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Books listed more than once with different (non-null) prices: rows, distinct
    prices, lowest and highest price per book id. Distinct prices are counted in two
    grouping steps, so no book's rows are gathered in one place."""
    rows = book_rows(spark, root).where(F.col("id").isNotNull())
    per_price = rows.groupBy("id", "price").agg(F.count(F.lit(1)).alias("n"))
    per_book = per_price.groupBy("id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return per_book.where(F.col("n_prices") >= 2)

