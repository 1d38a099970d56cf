"""Streaming jobs over the broker feed.

The feed is consumed with Structured Streaming (Kafka live, or landed Parquet files
replayed as a file stream). Every job keeps a checkpoint, so a stopped job resumes
from where it stopped without losing or repeating output. Redelivered records, exact
copies of an earlier (topic, slot, msg_offset), are dropped by a keyed dedupe; the
per-day aggregates bound their state with an event-time watermark.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import event_time, utc_date_of_timestamp
from tessera.operators.guards import seal
from tessera.operators.recommend import fit_als
from tessera.plans.feed import PARSED_FEED_SQL, RATING_COLUMNS, RATING_TOPICS, RECORD_KEY, classify_records
from tessera.plans.ratings import rated_rows
from tessera.session import fresh_path, table_path
from tessera.sources.broker import FEED_SCHEMA, read_feed_table_stream, subscribed
from tessera.sources.tables import read_table
from tessera.streaming.runner import (
    DEFAULT_TRIGGER,
    read_changelog,
    read_output,
    run_until_caught_up,
    start_append,
    start_changelog,
)

# Event time may lag broker time by up to three days; one more day absorbs
# out-of-order arrival between partitions before a day's counts are final.
EVENT_LATENESS = "4 days"
AUDIT_FORMAT = "======== topic: %s,key:%s,offset:%s,value:%s"
AUDIT_SCHEMA = "topic string, slot int, msg_offset bigint, line string"
TRIAGED_SCHEMA = ("topic string, slot int, msg_offset bigint, msg_value string, user_id bigint, movie_id bigint, "
                  "rating double, ts bigint, reason string, outcome string")

FEED_AUDIT_LINES_SQL = """
SELECT topic, slot, msg_offset,
       '======== topic: ' || topic || ',key:' || COALESCE(msg_key, 'null') || ',offset:' || CAST(msg_offset AS VARCHAR)
       || ',value:' || COALESCE(msg_value, 'null') AS line
FROM feed_records
"""

MOVIE_DAILY_COUNTS_SQL = PARSED_FEED_SQL + """
, d AS (SELECT DISTINCT topic, slot, msg_offset, movie_id, rating, ts FROM valid WHERE topic = 'ratings')
SELECT movie_id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS n_ratings,
       SUM(rating) AS sum_stars, SUM(rating) / COUNT(*) AS mean_stars
FROM d GROUP BY 1, 2
"""


def audit_lines(records: DataFrame, topics: Iterable[str] | None = None) -> DataFrame:
    """One audit line per record of the subscribed topics: topic, key, offset and value,
    with ``null`` written for a missing key or value."""
    line = F.format_string(AUDIT_FORMAT, "topic", "msg_key", F.col("msg_offset").cast("string"), "msg_value")
    return subscribed(records, topics).select("topic", "slot", "msg_offset", line.alias("line"))


def without_redeliveries(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop copies of an already seen (topic, slot, msg_offset).

    Without ``horizon`` every key is remembered, so no record is ever lost, however
    late a partition is replayed; the state grows by one small key per record (use the
    RocksDB state store for large feeds). With ``horizon`` keys are forgotten once the
    broker-time watermark passes them by that much, which bounds the state but drops
    records that arrive later than the horizon behind the newest broker time seen.
    """
    if horizon is None:
        return records.dropDuplicates(RECORD_KEY)
    return records.withWatermark("logged_at", horizon).dropDuplicatesWithinWatermark(RECORD_KEY)


def parsed_feed_ratings(*partitions: DataFrame, lateness: str = EVENT_LATENESS) -> DataFrame:
    """Distinct, well-formed 'ratings' records with their event time and UTC day.

    Each broker partition is a stream with a watermark of its own. The query follows the slowest,
    so records of a partition that lags behind the others are not taken for late. Copies share
    their value and so their event time.
    """
    def timed(records: DataFrame) -> DataFrame:
        parsed = seal(classify_records(subscribed(records, ["ratings"]))).where(F.col("outcome") == "accepted")
        return parsed.withColumn("event_time", event_time("ts")).withWatermark("event_time", lateness)

    return reduce(DataFrame.unionByName, map(timed, partitions)).dropDuplicatesWithinWatermark(RECORD_KEY)


def daily_movie_counts(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC day of event time: ratings, star sum and mean."""
    per_day = ratings.groupBy(F.window("event_time", "1 day").alias("day_window"), "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_stars")
    )
    return per_day.select(
        "movie_id",
        utc_date_of_timestamp(F.col("day_window.start")).alias("day"),
        "n_ratings",
        "sum_stars",
        (F.col("sum_stars") / F.col("n_ratings")).alias("mean_stars"),
    )


def stored_factors(factors: DataFrame, id_name: str, vector_name: str) -> DataFrame:
    """A model's factors as a table of known size, which Spark broadcasts to each micro-batch when it
    is below the session's threshold, instead of shuffling it every time."""
    path = fresh_path(factors.sparkSession, "factors")
    factors.select(F.col("id").cast("bigint").alias(id_name), F.col("features").alias(vector_name)).write.parquet(path)
    return factors.sparkSession.read.parquet(path)


def score_with_model(ratings: DataFrame, model: ALSModel) -> DataFrame:
    """Ratings joined with the model's factors; ``prediction`` is null when the user or
    the movie has no factors (did not occur in the training rows). The factor tables
    are static, so this is a stream-static join that keeps no state."""
    users = stored_factors(model.userFactors, "user_id", "uf")
    items = stored_factors(model.itemFactors, "movie_id", "itf")
    dot = F.aggregate(F.zip_with("uf", "itf", lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    return (
        ratings.join(users, "user_id", "left")
        .join(items, "movie_id", "left")
        .withColumn("prediction", F.when(F.col("uf").isNotNull() & F.col("itf").isNotNull(), dot))
        .drop("uf", "itf")
    )


def daily_error(scored: DataFrame) -> DataFrame:
    """Per UTC day of event time: parsed ratings, scored ratings and squared error sum."""
    per_day = scored.groupBy(F.window("event_time", "1 day").alias("day_window")).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count("prediction").alias("n_scored"),
        F.sum(F.pow(F.col("prediction") - F.col("rating"), 2)).alias("sse"),
    )
    return per_day.select(utc_date_of_timestamp(F.col("day_window.start")).alias("day"), "n_ratings", "n_scored", "sse")


def feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_feed_table_stream(spark, table_path(root, "feed_records"))


def feed_partitions(spark: SparkSession, root: str) -> list[DataFrame]:
    """One stream for each broker partition of the 'ratings' topic found in the feed.

    Every partition is read separately, an idle one holds the aggregates' state back, and a new
    one needs a new checkpoint.
    """
    found = subscribed(read_output(spark, table_path(root, "feed_records"), FEED_SCHEMA), ["ratings"]).select("slot").distinct().collect()
    slots = sorted(row.slot for row in found)
    return [feed_stream(spark, root).where(F.col("slot") == slot) for slot in slots] or [feed_stream(spark, root)]


def feed_audit_lines(spark: SparkSession, root: str, topics: Iterable[str] | None = None,
                     target: str | None = None, checkpoint: str | None = None,
                     every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Consume the feed and write one audit line per delivered record; returns the lines."""
    target = target or fresh_path(spark, "audit_lines")
    checkpoint = checkpoint or fresh_path(spark, "audit_lines_checkpoint")
    query = start_append(audit_lines(feed_stream(spark, root), topics), target, checkpoint, every)
    run_until_caught_up(query)
    return read_output(spark, target, AUDIT_SCHEMA)


def ingest_ratings(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Distinct rating-topic records with an outcome: accepted typed ratings, or
    quarantined raw values with a reason."""
    return classify_records(without_redeliveries(subscribed(records, RATING_TOPICS), horizon))


def feed_rating_stream_ingest(spark: SparkSession, root: str, target: str | None = None,
                              checkpoint: str | None = None, every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Continuously append valid feed ratings once each to a table and quarantine the
    rest next to it (one folder per outcome); returns the accepted ratings."""
    target = target or fresh_path(spark, "stream_ingest")
    checkpoint = checkpoint or fresh_path(spark, "stream_ingest_checkpoint")
    query = start_append(ingest_ratings(feed_stream(spark, root)), target, checkpoint, every, partition_by=["outcome"])
    run_until_caught_up(query)
    triaged = read_output(spark, target, TRIAGED_SCHEMA)
    return triaged.where(F.col("outcome") == "accepted").select(*RECORD_KEY, *RATING_COLUMNS)


def movie_daily_counts_stream(spark: SparkSession, root: str, target: str | None = None,
                              checkpoint: str | None = None, every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Streamed ratings counted and averaged per movie and UTC day of event time."""
    target = target or fresh_path(spark, "movie_daily_counts")
    checkpoint = checkpoint or fresh_path(spark, "movie_daily_counts_checkpoint")
    query = start_changelog(daily_movie_counts(parsed_feed_ratings(*feed_partitions(spark, root))), target, checkpoint, every)
    run_until_caught_up(query)
    return read_changelog(
        spark, target, ["movie_id", "day"], ["n_ratings", "sum_stars", "mean_stars"],
        schema="movie_id bigint, day date, n_ratings bigint, sum_stars double, mean_stars double",
    )


def feed_rating_error_stream(spark: SparkSession, root: str, model: ALSModel | None = None,
                             target: str | None = None, checkpoint: str | None = None,
                             every: str = DEFAULT_TRIGGER) -> DataFrame:
    """Prediction error per UTC day of streamed feed ratings, scored by an ALS model
    fitted once on the batch ratings before the stream starts."""
    if model is None:
        model = fit_als(rated_rows(read_table(spark, root, "ratings")), rank=8, max_iter=5, reg=0.1)
    target = target or fresh_path(spark, "feed_error")
    checkpoint = checkpoint or fresh_path(spark, "feed_error_checkpoint")
    scored = score_with_model(parsed_feed_ratings(*feed_partitions(spark, root)), model)
    query = start_changelog(daily_error(scored), target, checkpoint, every)
    run_until_caught_up(query)
    per_day = read_changelog(
        spark, target, ["day"], ["n_ratings", "n_scored", "sse"],
        schema="day date, n_ratings bigint, n_scored bigint, sse double",
    )
    return per_day.select(
        "day", "n_ratings", "n_scored",
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("sse") / F.col("n_scored"))).alias("rmse"),
    )

