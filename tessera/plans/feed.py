"""Batch jobs over the broker feed: delivery coverage, strict and quarantining rating
loads, replay from offsets, and merging feed ratings into the ratings table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_date_of_timestamp
from tessera.functions.ratings import with_parsed_rating
from tessera.operators.guards import fail_unless, seal
from tessera.session import fresh_path
from tessera.sinks.files import write_table
from tessera.sinks.snapshots import read_snapshot, snapshot_versions, write_snapshot
from tessera.sources.broker import FEED_COLUMNS, subscribed
from tessera.sources.tables import read_table

RATING_TOPICS = ("ratings", "ratings_legacy")
RECORD_KEY = ["topic", "slot", "msg_offset"]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]

FEED_OFFSET_COVERAGE_SQL = """
SELECT topic, slot, CAST(COUNT(*) AS BIGINT) AS n_records, CAST(COUNT(DISTINCT msg_offset) AS BIGINT) AS n_distinct,
       CAST(COUNT(*) - COUNT(DISTINCT msg_offset) AS BIGINT) AS redelivered,
       MIN(msg_offset) AS min_offset, MAX(msg_offset) AS max_offset,
       CAST(MAX(msg_offset) - MIN(msg_offset) + 1 - COUNT(DISTINCT msg_offset) AS BIGINT) AS missing,
       MIN(logged_at) AS first_logged, MAX(logged_at) AS last_logged
FROM feed_records GROUP BY topic, slot
"""

# Rating records parsed in SQL: split on '::' after trailing separators are dropped,
# four fields with blanks trimmed, integer ids and seconds, decimal stars.
PARSED_FEED_SQL = r"""
WITH fields AS (
  SELECT topic, slot, msg_offset, msg_value,
         string_split(regexp_replace(msg_value, '(::)+$', ''), '::') AS f
  FROM feed_records
), typed AS (
  SELECT topic, slot, msg_offset, msg_value, len(f) AS n,
         regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') AS m,
         regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS s,
         regexp_replace(f[4], '^[ \t]+|[ \t]+$', '', 'g') AS t
  FROM fields
), parsed AS (
  SELECT topic, slot, msg_offset, msg_value,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS movie_id,
         CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts,
         n
  FROM typed
), valid AS (
  SELECT * FROM parsed
  WHERE msg_value IS NOT NULL AND msg_value <> '' AND n = 4
    AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
)
"""

RATING_LINES_STRICT_LOAD_SQL = PARSED_FEED_SQL + """
SELECT user_id, movie_id, rating, ts FROM valid WHERE topic = 'ratings'
"""

RATING_FEED_QUARANTINE_SQL = PARSED_FEED_SQL + """
SELECT DISTINCT topic, slot, msg_offset, user_id, movie_id, rating, ts
FROM valid WHERE topic IN ('ratings', 'ratings_legacy')
"""

RATINGS_UNION_FEED_SQL = PARSED_FEED_SQL + """
SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts, 'batch' AS source FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts, 'feed' AS source FROM valid WHERE topic = 'ratings'
"""

RATINGS_LATEST_UPSERT_SQL = PARSED_FEED_SQL + """
, candidates AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts, 'batch' AS source FROM ratings
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 'feed' AS source FROM valid WHERE topic = 'ratings'
)
SELECT user_id, movie_id, rating, ts, source FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY ts DESC, source = 'feed' DESC, rating DESC NULLS LAST) AS rn
  FROM candidates)
WHERE rn = 1
"""

FEED_REPLAY_FROM_OFFSETS_SQL = """
SELECT topic, slot, msg_offset, msg_key, msg_value, logged_at FROM feed_records
WHERE topic IN ('ratings', 'ratings_legacy') AND slot BETWEEN 0 AND 3 AND msg_offset >= 0
"""


def feed_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records").select(*FEED_COLUMNS)


def event_lag_by_day(records: DataFrame, topics=RATING_TOPICS) -> DataFrame:
    """Per topic and UTC day of broker time: distinct well-formed rating records and how
    far their event time lags broker time (median, 99th percentile, maximum, and how
    many lag more than an hour or more than three days). The lag profile is what a
    stream's event-time watermark has to absorb."""
    distinct = subscribed(records, topics).dropDuplicates(RECORD_KEY)
    parsed = seal(with_parsed_rating(distinct.select(*RECORD_KEY, "msg_value", "logged_at"), "msg_value"))
    timed = parsed.where(F.col("reason").isNull()).select(
        "topic",
        utc_date_of_timestamp("logged_at").alias("day"),
        (F.unix_seconds("logged_at") - F.col("ts")).alias("lag"),
    )
    return timed.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.percentile_approx("lag", F.array(F.lit(0.5), F.lit(0.99)), 10_000).alias("q"),
        F.max("lag").alias("max_lag_s"),
        F.count(F.when(F.col("lag") > 3_600, 1)).alias("n_over_1h"),
        F.count(F.when(F.col("lag") > 3 * 86_400, 1)).alias("n_over_3d"),
    ).select(
        "topic", "day", "n_records", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p99_lag_s"),
        "max_lag_s", "n_over_1h", "n_over_3d",
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Feed records with their parsed rating fields and a ``reason`` (null when valid)."""
    return with_parsed_rating(records.select(*RECORD_KEY, "msg_value"), "msg_value")


def strict_ratings(records: DataFrame) -> DataFrame:
    """Typed rating rows, one per record; the job fails on the first malformed value,
    naming it. The check is a filter, so it also runs for counts and narrow selects."""
    parsed = seal(parse_records(records))
    checked = fail_unless(
        parsed,
        F.col("reason").isNull(),
        F.format_string("malformed rating line %s: %s",
                        F.coalesce(F.to_json(F.array("msg_value")), F.lit("null")), F.col("reason")),
    )
    return checked.select(*RATING_COLUMNS)


def classify_records(records: DataFrame) -> DataFrame:
    """Records with an ``outcome`` of 'accepted' or 'quarantined', their parsed fields,
    raw value and reason."""
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    return parse_records(records).withColumn("outcome", outcome)


def triage(records: DataFrame) -> DataFrame:
    """Each distinct record (redeliveries count once), classified as accepted or
    quarantined."""
    return classify_records(records.dropDuplicates(RECORD_KEY))


def write_triaged(triaged: DataFrame, target: str) -> None:
    """Accepted and quarantined records written in one pass, one folder per outcome."""
    write_table(triaged, target, mode="error", partition_by=["outcome"])


def accepted_rows(triaged: DataFrame) -> DataFrame:
    """Typed ratings of the accepted records of a classified feed."""
    return triaged.where(F.col("outcome") == "accepted").select(*RECORD_KEY, *RATING_COLUMNS)


def read_accepted(spark: SparkSession, target: str) -> DataFrame:
    """Typed ratings of a triaged feed: ``topic, slot, msg_offset, user_id, movie_id, rating, ts``."""
    return spark.read.parquet(target).where(F.col("outcome") == "accepted").select(*RECORD_KEY, *RATING_COLUMNS)


def read_quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rejected records of a triaged feed: ``topic, slot, msg_offset, msg_value, reason``."""
    return spark.read.parquet(target).where(F.col("outcome") == "quarantined").select(*RECORD_KEY, "msg_value", "reason")


def offset_coverage(records: DataFrame) -> DataFrame:
    """Per (topic, slot): records, distinct offsets, redeliveries, offset range, gaps
    and logging-time range. Copies are folded per offset first, so the distinct
    count needs no row expansion."""
    per_offset = records.groupBy("topic", "slot", "msg_offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("logged_at").alias("first"), F.max("logged_at").alias("last")
    )
    return per_offset.groupBy("topic", "slot").agg(
        F.sum("copies").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).alias("n_distinct"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        (F.max("msg_offset") - F.min("msg_offset") + 1 - F.count(F.lit(1))).cast("bigint").alias("missing"),
        F.min("first").alias("first_logged"),
        F.max("last").alias("last_logged"),
    )


def replay(records: DataFrame, offsets: Mapping[tuple[str, int], int]) -> DataFrame:
    """Records at or after the starting offset of their (topic, slot); partitions not in
    ``offsets`` deliver nothing. The offset map is as small as the caller's partition
    list, so it is broadcast."""
    spark = records.sparkSession
    starts = spark.createDataFrame(
        [(t, int(s), int(o)) for (t, s), o in offsets.items()], "topic string, slot int, start_offset bigint"
    )
    return (
        records.join(F.broadcast(starts), ["topic", "slot"], "inner")
        .where(F.col("msg_offset") >= F.col("start_offset"))
        .select(*FEED_COLUMNS)
    )


def latest_per_pair(candidates: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the greatest ``ts``; ties go to source 'feed',
    then to the higher rating with null lowest.

    A max over an ordered struct is combined on the map side, so repeated pairs are folded
    before the shuffle.
    """
    rank = F.struct(
        F.col("ts"),
        (F.col("source") == "feed").cast("int").alias("from_feed"),
        F.col("rating").isNotNull().cast("int").alias("has_rating"),
        F.col("rating"),
        F.col("source"),
    )
    best = candidates.groupBy("user_id", "movie_id").agg(F.max(rank).alias("best"))
    return best.select(
        "user_id", "movie_id", F.col("best.rating").alias("rating"), F.col("best.ts").alias("ts"),
        F.col("best.source").alias("source"),
    )


def as_candidates(rows: DataFrame, source: str) -> DataFrame:
    return rows.select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"), "ts", F.lit(source).alias("source")
    )


def upsert_latest_ratings(spark: SparkSession, table: str, updates: DataFrame,
                          initial: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` (rating rows from the feed) into the ratings table at ``table``
    so that each (user, movie) keeps only its latest rating, and return the new table.

    The table is kept as numbered snapshots: the merge reads the current version and
    writes the next one. A table without a snapshot starts from ``initial`` (the
    batch ratings), which is reduced to one row per pair. An existing snapshot already
    holds one row per pair, so only pairs named by the updates can change: the other
    rows are copied without a shuffle (an anti join against the update keys, broadcast
    when that key set is small) and only the touched pairs are merged. Merging the
    same updates again leaves the rows unchanged.
    """
    feed_rows = as_candidates(updates, "feed")
    if snapshot_versions(spark, table):
        current = read_snapshot(spark, table)
        keys = feed_rows.select("user_id", "movie_id").distinct()
        untouched = current.join(keys, ["user_id", "movie_id"], "left_anti")
        touched = current.join(keys, ["user_id", "movie_id"], "left_semi")
        merged = untouched.unionByName(latest_per_pair(touched.unionByName(feed_rows)))
    elif initial is not None:
        merged = latest_per_pair(as_candidates(initial, "batch").unionByName(feed_rows))
    else:
        raise FileNotFoundError(f"no ratings table at {table} and no initial rows given")
    write_snapshot(merged, table)
    return read_snapshot(spark, table)


def feed_offset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Delivery coverage per topic and partition."""
    return offset_coverage(feed_table(spark, root))


def rating_lines_strict_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed ratings from every 'ratings' topic record, written as a table; any
    malformed value fails the whole job."""
    rows = strict_ratings(subscribed(feed_table(spark, root), ["ratings"]))
    target = target or fresh_path(spark, "feed_ratings")
    write_table(rows, target)
    return spark.read.parquet(target)


def rating_feed_quarantine(spark: SparkSession, root: str, target: str | None = None,
                           topics: Iterable[str] = RATING_TOPICS) -> DataFrame:
    """Valid rating records, once each, written as a table; the others are written with
    their raw value and reason to the quarantine folder next to it."""
    target = target or fresh_path(spark, "feed_triage")
    write_triaged(triage(subscribed(feed_table(spark, root), topics)), target)
    return read_accepted(spark, target)


def ratings_union_feed(spark: SparkSession, root: str) -> DataFrame:
    """Batch ratings followed by the strictly parsed feed ratings, every row kept."""
    batch = as_candidates(read_table(spark, root, "ratings"), "batch")
    feed = as_candidates(strict_ratings(subscribed(feed_table(spark, root), ["ratings"])), "feed")
    return batch.unionByName(feed)


def feed_rating_updates(records: DataFrame) -> DataFrame:
    """Rating rows of the 'ratings' topic whose value parses; the others are skipped."""
    parsed = seal(parse_records(subscribed(records, ["ratings"])))
    return parsed.where(F.col("reason").isNull()).select(*RATING_COLUMNS)


def ratings_latest_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the feed's ratings into the ratings table (started from the batch ratings
    when it has no snapshot yet), keeping the latest rating per user and movie."""
    table = table or fresh_path(spark, "ratings_table")
    updates = feed_rating_updates(feed_table(spark, root))
    return upsert_latest_ratings(spark, table, updates, initial=read_table(spark, root, "ratings"))


def feed_replay_from_offsets(spark: SparkSession, root: str,
                             offsets: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Feed records at or after explicit per-partition starting offsets; without ``offsets``,
    every partition of the rating topics from its first record."""
    records = feed_table(spark, root)
    return subscribed(records, RATING_TOPICS).select(*FEED_COLUMNS) if offsets is None else replay(records, offsets)


def feed_event_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Event-time lag of the rating topics per broker day, to size stream watermarks."""
    return event_lag_by_day(feed_table(spark, root))

