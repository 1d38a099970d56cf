"""Streaming jobs that report a rating only once nothing still to come can change what they say.

Both jobs run in two steps, each a stream with a checkpoint of its own. The first works off the feed
in bounded micro-batches and lands the well-formed ratings in a small typed table. The second takes
everything a run has landed as one micro-batch and keeps state. Its watermark therefore moves only
after all broker partitions have been read, so a partition that is read last is not taken for late.
Run the jobs on a schedule with the same folders; every run goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import event_time
from tessera.functions.ratings import with_parsed_rating
from tessera.operators.guards import seal
from tessera.plans.feed import PARSED_FEED_SQL, RATING_COLUMNS, RATING_TOPICS, RECORD_KEY
from tessera.session import fresh_path
from tessera.sources.broker import subscribed
from tessera.streaming.feed import feed_stream
from tessera.streaming.runner import DEFAULT_TRIGGER, read_output, run_until_caught_up, start_append

LANDED_SCHEMA = ("slot int, msg_offset bigint, logged_at timestamp, user_id bigint, movie_id bigint, rating double, "
                 "ts bigint, topic string")
SESSION_SCHEMA = "user_id bigint, started timestamp, ended timestamp, n_ratings bigint, mean_stars double"
OVERLAP_SCHEMA = "slot int, msg_offset bigint, user_id bigint, movie_id bigint, rating double, ts bigint, on_both boolean"

SESSION_GAP = "6 hours"
SESSION_LATENESS = "3 days"
OVERLAP_BOUND = "1 day"
# Watermarks count whole milliseconds and close what lies exactly on them. One millisecond more
# keeps a session or a record open until the newest time is past its end.
TICK = "1 millisecond"

RATING_SESSIONS_SQL = PARSED_FEED_SQL + """
, d AS (SELECT DISTINCT slot, msg_offset, user_id, rating, ts FROM valid WHERE topic = 'ratings'),
gaps AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, slot, msg_offset) <= 6 * 3600 THEN 0 ELSE 1 END AS opens
  FROM d
), numbered AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY ts, slot, msg_offset) AS session FROM gaps)
SELECT user_id, make_timestamp(MIN(ts) * 1000000) AS started, make_timestamp(MAX(ts) * 1000000) AS ended,
       COUNT(*) AS n_ratings, AVG(rating) AS mean_stars
FROM numbered GROUP BY user_id, session
HAVING MAX(ts) + 6 * 3600 + 3 * 86400 < (SELECT MAX(ts) FROM d)
"""

LEGACY_TOPIC_OVERLAP_SQL = PARSED_FEED_SQL + """
, d AS (
  SELECT DISTINCT v.topic, v.slot, v.msg_offset, v.user_id, v.movie_id, v.rating, v.ts, r.logged_at
  FROM valid v JOIN feed_records r ON v.topic = r.topic AND v.slot = r.slot AND v.msg_offset = r.msg_offset
  WHERE v.topic IN ('ratings', 'ratings_legacy')
), ends AS (
  SELECT least(MAX(logged_at) FILTER (WHERE topic = 'ratings'), MAX(logged_at) FILTER (WHERE topic = 'ratings_legacy')) AS reached,
         COUNT(DISTINCT topic) AS topics
  FROM d
), judged AS (
  SELECT l.slot, l.msg_offset, l.user_id, l.movie_id, l.rating, l.ts, l.logged_at, EXISTS (
    SELECT 1 FROM d m WHERE m.topic = 'ratings' AND m.user_id = l.user_id AND m.movie_id = l.movie_id AND m.rating = l.rating
      AND m.ts = l.ts AND m.logged_at BETWEEN l.logged_at - INTERVAL 1 DAY AND l.logged_at + INTERVAL 1 DAY) AS on_both
  FROM d l WHERE l.topic = 'ratings_legacy'
)
SELECT slot, msg_offset, user_id, movie_id, rating, ts, on_both FROM judged, ends
WHERE on_both OR (topics = 2 AND logged_at + INTERVAL 1 DAY < reached)
"""


def well_formed_ratings(records: DataFrame) -> DataFrame:
    """The valid records of both rating topics, typed, with their broker time. Redelivered copies stay."""
    parsed = with_parsed_rating(subscribed(records, RATING_TOPICS).select(*RECORD_KEY, "logged_at", "msg_value"), "msg_value")
    return seal(parsed).where(F.col("reason").isNull()).select("slot", "msg_offset", "logged_at", *RATING_COLUMNS, "topic")


def land_ratings(records: DataFrame, landed: str, checkpoint: str, every: str = DEFAULT_TRIGGER) -> None:
    """Work off the stream ``records`` and append its well-formed ratings to ``landed``, a folder for each topic."""
    run_until_caught_up(start_append(well_formed_ratings(records), landed, checkpoint, every, partition_by=["topic"]))


def landed_stream(spark: SparkSession, landed: str, topic: str) -> DataFrame:
    """Stream of one topic's landed ratings; all that have landed since the last micro-batch form the next one."""
    return spark.readStream.schema(LANDED_SCHEMA).parquet(landed).where(F.col("topic") == topic).drop("topic")


def rating_sessions(ratings: DataFrame, gap: str = SESSION_GAP, lateness: str = SESSION_LATENESS) -> DataFrame:
    """Per user, runs of ratings that follow each other within ``gap`` of event time: ``user_id, started,
    ended, n_ratings, mean_stars``.

    In an append stream a session comes out once the newest event time is more than ``gap`` and ``lateness``
    past its last rating, and is forgotten then. Copies of a record count once.
    """
    timed = ratings.withColumn("event_time", event_time("ts")).withWatermark("event_time", f"{lateness} {TICK}")
    once = timed.dropDuplicatesWithinWatermark(["slot", "msg_offset"])
    sessions = once.groupBy("user_id", F.session_window("event_time", gap).alias("session")).agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"),
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_stars"),
    )
    return sessions.select("user_id", "started", "ended", "n_ratings", "mean_stars")


def topic_overlap(legacy: DataFrame, current: DataFrame, bound: str = OVERLAP_BOUND) -> DataFrame:
    """Each record of ``legacy`` with ``on_both``: whether ``current`` has the same rating, logged at most ``bound`` apart.

    In an append stream a match comes out at once. A record without one comes out when both streams are
    more than ``bound`` past its broker time, and is forgotten then. Copies and several matches give one row.
    """
    old = legacy.withWatermark("logged_at", TICK)
    new = current.select(*[F.col(c).alias(f"new_{c}") for c in ("logged_at", *RATING_COLUMNS)]).withWatermark("new_logged_at", TICK)
    apart = F.expr(f"INTERVAL {bound}")
    same = [F.col(c) == F.col(f"new_{c}") for c in RATING_COLUMNS]
    near = (F.col("new_logged_at") >= F.col("logged_at") - apart) & (F.col("new_logged_at") <= F.col("logged_at") + apart)
    matched = old.join(new, [*same, near], "left_outer")
    judged = matched.select("slot", "msg_offset", "logged_at", *RATING_COLUMNS, F.col("new_user_id").isNotNull().alias("on_both"))
    return judged.dropDuplicatesWithinWatermark(["slot", "msg_offset"]).drop("logged_at")


def rating_sessions_stream(spark: SparkSession, root: str, target: str | None = None, work: str | None = None,
                           every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Append each finished session of the 'ratings' topic once to ``target``; returns the sessions so far.
    ``work`` keeps the landed ratings and both checkpoints between runs."""
    target, work = target or fresh_path(spark, "rating_sessions"), work or fresh_path(spark, "rating_sessions_work")
    land_ratings(feed_stream(spark, root), f"{work}/landed", f"{work}/landing", every)
    sessions = rating_sessions(landed_stream(spark, f"{work}/landed", "ratings"))
    run_until_caught_up(start_append(sessions, target, f"{work}/sessions", every))
    return read_output(spark, target, SESSION_SCHEMA)


def legacy_topic_overlap_stream(spark: SparkSession, root: str, target: str | None = None, work: str | None = None,
                                every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Append each record of the legacy rating topic once to ``target``, with whether the main topic has it too;
    returns the records so far. ``work`` keeps the landed ratings and both checkpoints between runs."""
    target, work = target or fresh_path(spark, "topic_overlap"), work or fresh_path(spark, "topic_overlap_work")
    land_ratings(feed_stream(spark, root), f"{work}/landed", f"{work}/landing", every)
    legacy, current = (landed_stream(spark, f"{work}/landed", topic) for topic in ("ratings_legacy", "ratings"))
    run_until_caught_up(start_append(topic_overlap(legacy, current), target, f"{work}/overlap", every))
    return read_output(spark, target, OVERLAP_SCHEMA)
