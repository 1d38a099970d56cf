"""Stock quote lines landed as comma-separated text: quality, cells export, key
collisions and daily volume.

A line is usable when it is not null or empty and, after trailing empty fields are
dropped, splits on ',' into exactly 14 fields: SC code, SN name, SY exchange, TD date,
MT hour, ST minute, SP open, HP high, LP low, EP last, TQ volume, TM turnover, UX
sequence number and MK market flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cells import row_key
from tessera.functions.text import parse_decimal, parse_integer, split_fields
from tessera.operators.cells import to_cells, write_records_as_cells
from tessera.operators.guards import seal
from tessera.session import fresh_path
from tessera.sinks.files import write_table
from tessera.sources.tables import read_table

# Field names of a quote line, in file order.
TICK_FIELDS = ["SC", "SN", "SY", "TD", "MT", "ST", "SP", "HP", "LP", "EP", "TQ", "TM", "UX", "MK"]
KEY_FIELDS = ["SC", "TD", "MT", "ST"]
FAMILY = "FS"

# Usable lines and their fields in SQL: the shared first step of the SQL statements
# below, which state the same reports for testing.
TICK_FIELDS_SQL = """
WITH split_lines AS (
  SELECT src, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM tick_lines
), used AS (
  SELECT src, line, f FROM split_lines WHERE line IS NOT NULL AND line <> '' AND len(f) = 14
)
"""

TICK_LINE_QUALITY_SQL = """
WITH split_lines AS (
  SELECT src, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM tick_lines
)
SELECT src, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(*) FILTER (WHERE line IS NULL) AS BIGINT) AS n_null,
       CAST(COUNT(*) FILTER (WHERE line = '') AS BIGINT) AS n_empty,
       CAST(COUNT(*) FILTER (WHERE line <> '' AND len(f) = 14) AS BIGINT) AS n_used,
       CAST(COUNT(*) FILTER (WHERE line <> '' AND len(f) <> 14) AS BIGINT) AS n_bad_fields
FROM split_lines GROUP BY src
"""

TICK_CELLS_EXPORT_SQL = TICK_FIELDS_SQL + """
SELECT encode(f[1] || f[4] || f[5] || f[6]) AS row_key, 'FS' AS family,
       unnest(['SC', 'SN', 'SY', 'TD', 'MT', 'ST', 'SP', 'HP', 'LP', 'EP', 'TQ', 'TM', 'UX', 'MK']) AS qualifier,
       encode(unnest(f)) AS value
FROM used
"""

TICK_ROW_KEY_COLLISIONS_SQL = TICK_FIELDS_SQL + """
SELECT f[1] || f[4] || f[5] || f[6] AS row_key, CAST(COUNT(*) AS BIGINT) AS n_lines,
       CAST(COUNT(DISTINCT line) AS BIGINT) AS n_distinct_lines
FROM used GROUP BY 1 HAVING COUNT(DISTINCT line) >= 2
"""

STOCK_DAILY_RETURNS_SQL = TICK_FIELDS_SQL + r"""
, q AS (SELECT f[1] AS sc, f[4] AS td, TRY_CAST(f[5] AS BIGINT) AS mt, TRY_CAST(f[6] AS BIGINT) AS st,
               TRY_CAST(f[13] AS BIGINT) AS ux, TRY_CAST(f[10] AS DOUBLE) AS ep
        FROM used WHERE regexp_full_match(f[4], '[0-9]{8}') AND regexp_full_match(f[5], '[+-]?[0-9]+')
          AND regexp_full_match(f[6], '[+-]?[0-9]+') AND regexp_full_match(f[13], '[+-]?[0-9]+')
          AND regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
, c AS (SELECT sc, td, ep AS close FROM q
        QUALIFY ROW_NUMBER() OVER (PARTITION BY sc, td ORDER BY mt DESC, st DESC, ux DESC, ep DESC) = 1)
, p AS (SELECT *, LAG(close) OVER (PARTITION BY sc ORDER BY td) AS prev_close,
               AVG(close) OVER (PARTITION BY sc ORDER BY td ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg5 FROM c)
SELECT sc, td, close, prev_close, CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close * 100 END AS return_pct, avg5
FROM p
"""

TICK_DAILY_VOLUME_SQL = TICK_FIELDS_SQL + r"""
, lines AS (SELECT DISTINCT line, f FROM used)
, typed AS (
  SELECT f[1] AS sc, f[4] AS td,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS tq,
         CASE WHEN regexp_full_match(f[12], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[12] AS DOUBLE) END AS tm,
         CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[8] AS DOUBLE) END AS hp,
         CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END AS lp
  FROM lines
)
SELECT sc, td, CAST(COUNT(*) AS BIGINT) AS n_quotes, CAST(SUM(tq) AS BIGINT) AS volume, SUM(tm) AS turnover,
       MAX(hp) AS high, MIN(lp) AS low
FROM typed WHERE tq IS NOT NULL AND tm IS NOT NULL AND hp IS NOT NULL AND lp IS NOT NULL
GROUP BY sc, td
"""


TICK_MINUTE_BARS_SQL = TICK_FIELDS_SQL + r"""
, lines AS (SELECT DISTINCT line, f FROM used)
, typed AS (
  SELECT f[1] AS sc, f[4] AS td, f[5] AS mt, f[6] AS st,
         CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS ux,
         CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS sp,
         CASE WHEN regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[8] AS DOUBLE) END AS hp,
         CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[9] AS DOUBLE) END AS lp,
         CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[10] AS DOUBLE) END AS ep,
         CASE WHEN regexp_full_match(f[11], '[+-]?[0-9]+') THEN TRY_CAST(f[11] AS BIGINT) END AS tq
  FROM lines
)
SELECT sc, td, mt, st, CAST(COUNT(*) AS BIGINT) AS n_quotes, arg_min(sp, ux) AS open, MAX(hp) AS high,
       MIN(lp) AS low, arg_max(ep, ux) AS close, CAST(SUM(tq) AS BIGINT) AS volume
FROM typed
WHERE ux IS NOT NULL AND sp IS NOT NULL AND hp IS NOT NULL AND lp IS NOT NULL AND ep IS NOT NULL AND tq IS NOT NULL
GROUP BY sc, td, mt, st
"""


QUOTES_WITH_LEADER_PRICE_SQL = r"""
WITH lines AS (
  SELECT DISTINCT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM tick_lines WHERE line <> ''
), typed AS (
  SELECT f[1] AS sc, f[4] AS td,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS mt,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS st,
         CASE WHEN regexp_full_match(f[13], '[+-]?[0-9]+') THEN TRY_CAST(f[13] AS BIGINT) END AS ux,
         CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f[10] AS DOUBLE) END AS ep
  FROM lines WHERE len(f) = 14 AND regexp_full_match(f[4], '[0-9]{8}')
), quotes AS (SELECT * FROM typed WHERE mt IS NOT NULL AND st IS NOT NULL AND ux IS NOT NULL AND ep IS NOT NULL),
leader AS (
  SELECT td, mt, st, max((ux, ep)) AS last, (td, mt, st) AS minute FROM quotes
  WHERE sc = (SELECT sc FROM quotes GROUP BY sc ORDER BY COUNT(*) DESC, sc LIMIT 1) GROUP BY td, mt, st
)
SELECT q.sc, q.td, CAST(q.mt AS INT) AS mt, CAST(q.st AS INT) AS st, q.ux, q.ep AS price, l.td AS leader_td, l.last[2] AS leader_price
FROM (SELECT *, (td, mt, st) AS minute FROM quotes) q ASOF LEFT JOIN leader l ON q.minute >= l.minute
"""


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines with their split fields ``f`` (trailing empty fields dropped)."""
    return lines.withColumn("f", split_fields(F.col("line"), ","))


def usable(lines: DataFrame) -> DataFrame:
    """Usable lines with one column per field, named as in the file layout."""
    split = seal(with_fields(lines)).where(
        F.col("line").isNotNull() & (F.col("line") != "") & (F.size("f") == len(TICK_FIELDS))
    )
    return split.select("src", "line", *[F.col("f")[i].alias(name) for i, name in enumerate(TICK_FIELDS)])


def tick_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tick_lines")


def quote_cells(quotes: DataFrame, sep: str = "") -> DataFrame:
    """Fourteen cells per usable line in family ``FS``; the row key joins SC, TD, MT
    and ST (with ``sep`` between them, none by default)."""
    return to_cells(quotes, row_key(*KEY_FIELDS, sep=sep), TICK_FIELDS, FAMILY)


def tick_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, null, empty, usable and wrongly split lines."""
    split = with_fields(tick_lines(spark, root))
    line = F.col("line")
    used = line.isNotNull() & (line != "") & (F.size("f") == len(TICK_FIELDS))
    return split.groupBy("src").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(line.isNull(), 1)).alias("n_null"),
        F.count(F.when(line == "", 1)).alias("n_empty"),
        F.count(F.when(used, 1)).alias("n_used"),
        F.count(F.when((line != "") & ~used, 1)).alias("n_bad_fields"),
    )


def export_tick_cells(spark: SparkSession, root: str, target: str, ranges: int | None = None,
                      sep: str = "") -> DataFrame:
    """Write the cells of every usable line to ``target`` (replacing it) as sorted files
    with disjoint key ranges, and read them back. ``ranges`` fixes the number of files
    (by default adaptive execution sizes them); ``sep`` goes between the key parts
    (none by default, as bulk loaders of this feed expect)."""
    quotes = usable(tick_lines(spark, root))
    write_records_as_cells(quotes, row_key(*KEY_FIELDS, sep=sep), TICK_FIELDS, FAMILY, target, ranges)
    return spark.read.parquet(target)


def tick_cells_export(spark: SparkSession, root: str, target: str | None = None, ranges: int | None = None) -> DataFrame:
    """Cells of the usable quote lines, exported for bulk loading (to a new folder
    under the work folder when no target is given)."""
    return export_tick_cells(spark, root, target or fresh_path(spark, "tick_cells"), ranges)


def tick_row_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Row keys produced by at least two different usable lines."""
    quotes = usable(tick_lines(spark, root)).withColumn("row_key", F.concat(*KEY_FIELDS))
    per_line = quotes.groupBy("row_key", "line").agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_line.groupBy("row_key").agg(
        F.sum("copies").cast("bigint").alias("n_lines"), F.count(F.lit(1)).alias("n_distinct_lines")
    )
    return per_key.where(F.col("n_distinct_lines") >= 2)


def tick_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per stock code and trading date: distinct quotes, volume, turnover, high and low."""
    quotes = usable(tick_lines(spark, root)).select("line", "SC", "TD", "HP", "LP", "TQ", "TM").dropDuplicates(["line"])
    typed = quotes.select(
        F.col("SC").alias("sc"), F.col("TD").alias("td"),
        parse_integer("TQ").alias("tq"), parse_decimal("TM").alias("tm"),
        parse_decimal("HP").alias("hp"), parse_decimal("LP").alias("lp"),
    ).dropna(subset=["tq", "tm", "hp", "lp"])
    return typed.groupBy("sc", "td").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.sum("tq").cast("bigint").alias("volume"),
        F.sum("tm").alias("turnover"),
        F.max("hp").alias("high"),
        F.min("lp").alias("low"),
    )


def stock_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Closing price per stock and day, its return since the stock's previous day, and the mean
    close of up to five days. The last quote of a day is the one with the greatest hour, minute
    and sequence number. Quotes are folded to one row per day before days are compared."""
    quotes = usable(tick_lines(spark, root)).where(F.col("TD").rlike(r"^[0-9]{8}\z")).select(
        F.col("SC").alias("sc"), F.col("TD").alias("td"), parse_integer("MT").alias("mt"), parse_integer("ST").alias("st"),
        parse_integer("UX").alias("ux"), parse_decimal("EP").alias("ep")).dropna(subset=["mt", "st", "ux", "ep"])
    closes = quotes.groupBy("sc", "td").agg(F.max(F.struct("mt", "st", "ux", "ep"))["ep"].alias("close"))
    days = Window.partitionBy("sc").orderBy("td")
    priced = closes.withColumn("prev_close", F.lag("close").over(days))
    return priced.select(
        "sc", "td", "close", "prev_close",
        ((F.col("close") - F.col("prev_close")) / F.when(F.col("prev_close") != 0, F.col("prev_close")) * 100).alias("return_pct"),
        F.avg("close").over(days.rowsBetween(-4, 0)).alias("avg5"))


def tick_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Per stock code and minute (SC, TD, MT, ST as text): distinct quotes, open (SP of
    the lowest sequence number UX), high, low, close (EP of the highest UX) and volume.
    Lines whose UX or TQ is not an integer or whose prices are not decimals are skipped.
    ``min_by``/``max_by`` aggregate map-side, so a busy stock needs no sort."""
    quotes = usable(tick_lines(spark, root)).select("line", *TICK_FIELDS).dropDuplicates(["line"])
    typed = quotes.select(
        F.col("SC").alias("sc"), F.col("TD").alias("td"), F.col("MT").alias("mt"), F.col("ST").alias("st"),
        parse_integer("UX").alias("ux"), parse_decimal("SP").alias("sp"), parse_decimal("HP").alias("hp"),
        parse_decimal("LP").alias("lp"), parse_decimal("EP").alias("ep"), parse_integer("TQ").alias("tq"),
    ).dropna(subset=["ux", "sp", "hp", "lp", "ep", "tq"])
    return typed.groupBy("sc", "td", "mt", "st").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.min_by("sp", "ux").alias("open"),
        F.max("hp").alias("high"),
        F.min("lp").alias("low"),
        F.max_by("ep", "ux").alias("close"),
        F.sum("tq").cast("bigint").alias("volume"),
    )



def with_leader_price(quotes: DataFrame) -> DataFrame:
    """``quotes`` (``sc, td, mt, st, ux, ep``, read several times) with the day and price of the latest quote
    of the market leader up to their minute: ``leader_td``, ``leader_price``.

    The leader is the stock with the most quotes. Its price is carried forward over the minutes in which anything
    was quoted, day by day, and from day to day by each day's last price. These minutes are few, however busy the
    market; the quotes themselves are only joined with their minute, and never sorted.
    """
    minute = ["td", "mt", "st"]
    leader = quotes.groupBy("sc").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "sc").first()
    leading = F.max(F.when(F.col("sc") == F.lit(leader and leader.sc), F.struct("ux", "ep")))["ep"]
    minutes = quotes.groupBy(*minute).agg(leading.alias("price"))
    so_far = Window.partitionBy("td").orderBy("mt", "st")
    days = minutes.groupBy("td").agg(F.max_by("price", F.when(F.col("price").isNotNull(), F.struct("mt", "st"))).alias("close"))
    before = Window.orderBy("td").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("close").isNotNull(), F.struct("td", "close"))
    days = days.select(F.col("td").alias("day"), F.last(priced, ignorenulls=True).over(before).alias("earlier"))
    today = F.last("price", ignorenulls=True).over(so_far)
    carried = minutes.withColumn("today", today).join(days, F.col("td") == F.col("day")).select(
        *minute, F.when(F.col("today").isNotNull(), F.col("td")).otherwise(F.col("earlier.td")).alias("leader_td"),
        F.coalesce("today", "earlier.close").alias("leader_price"))
    return quotes.join(carried, minute)


def quotes_with_leader_price(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct quote next to the market leader's latest price, to judge a stock's moves against the market."""
    quotes = usable(tick_lines(spark, root)).where(F.col("TD").rlike(r"^[0-9]{8}\z")).dropDuplicates(["line"]).select(
        F.col("SC").alias("sc"), F.col("TD").alias("td"), parse_integer("MT").alias("mt"), parse_integer("ST").alias("st"),
        parse_integer("UX").alias("ux"), parse_decimal("EP").alias("ep")).dropna(subset=["mt", "st", "ux", "ep"])
    path = fresh_path(spark, "quotes")
    write_table(quotes, path)
    return with_leader_price(spark.read.parquet(path)).select(
        "sc", "td", F.col("mt").cast("int"), F.col("st").cast("int"), "ux", F.col("ep").alias("price"), "leader_td", "leader_price")
