"""Streaming jobs over landed feed files: results after a stop and restart equal the
batch answer, with redeliveries across micro-batches counted once."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_date
from tessera.plans import feed
from tessera.sources.broker import read_feed_stream
from tessera.streaming import feed as streams
from tessera.streaming.runner import read_changelog, run_until_caught_up, start_append, start_changelog
from tests.oracle import spark_rows


def split_feed(root, scratch, by_partition):
    """The feed split into four files, plus a file of redelivered copies. Files follow
    broker time (as a feed lands), or hold one partition each (a replay of one
    partition after another)."""
    table = pq.read_table(os.path.join(root, "feed_records.parquet"))
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    if by_partition:
        parts = [table.filter(pc.equal(table["slot"], slot)) for slot in range(4)]
    else:
        ordered = table.sort_by("logged_at")
        size = -(-ordered.num_rows // 4)
        parts = [ordered.slice(i * size, size) for i in range(4)]
    copies = table.slice(0, 200)
    return folder, parts, copies


@pytest.fixture()
def landing(root, scratch):
    return split_feed(root, scratch, by_partition=False)


@pytest.fixture()
def landing_by_partition(root, scratch):
    return split_feed(root, scratch, by_partition=True)


def land(folder, name, table):
    pq.write_table(table, os.path.join(folder, name))


def run_twice(spark, folder, parts, copies, build, start):
    """Land half the files, run, stop; land the rest and the copies, run again."""
    land(folder, "feed_0.parquet", parts[0])
    land(folder, "feed_1.parquet", parts[1])
    first = start(build(read_feed_stream(spark, folder, max_files_per_trigger=1)))
    run_until_caught_up(first)
    land(folder, "feed_2.parquet", parts[2])
    land(folder, "feed_3.parquet", parts[3])
    land(folder, "feed_4.parquet", copies)
    second = start(build(read_feed_stream(spark, folder, max_files_per_trigger=1)))
    run_until_caught_up(second)


def test_audit_lines_once_each_across_restart(spark, root, scratch, landing):
    folder, parts, copies = landing
    target, ckpt = os.path.join(scratch, "audit"), os.path.join(scratch, "audit_ckpt")
    run_twice(spark, folder, parts, copies, streams.audit_lines,
              lambda s: start_append(s, target, ckpt, every="1 second"))
    got = spark_rows(spark.read.parquet(target))
    batch = spark.read.parquet(os.path.join(folder, "*.parquet"))
    want = spark_rows(streams.audit_lines(batch))
    assert got == want
    assert all(r[3] is not None for r in got)


def test_ingest_drops_redeliveries_across_batches(spark, root, scratch, landing_by_partition):
    folder, parts, copies = landing_by_partition
    target, ckpt = os.path.join(scratch, "ingest"), os.path.join(scratch, "ingest_ckpt")
    run_twice(spark, folder, parts, copies, streams.ingest_ratings,
              lambda s: start_append(s, target, ckpt, every="1 second", partition_by=["outcome"]))
    got = spark_rows(feed.read_accepted(spark, target))
    want = spark_rows(feed.accepted_rows(feed.triage(feed.feed_table(spark, root).where(
        F.col("topic").isin(*feed.RATING_TOPICS)))))
    assert got == want
    keys = [(r[0], r[1], r[2]) for r in got]
    assert len(keys) == len(set(keys))
    rejected = feed.read_quarantined(spark, target)
    assert rejected.count() > 0
    assert rejected.join(feed.read_accepted(spark, target), feed.RECORD_KEY, "inner").count() == 0


def test_daily_counts_match_batch_after_restart(spark, root, scratch, landing):
    folder, parts, copies = landing
    target, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ckpt")
    run_twice(spark, folder, parts, copies, lambda s: streams.daily_movie_counts(streams.parsed_feed_ratings(s)),
              lambda s: start_changelog(s, target, ckpt, every="1 second"))
    got = spark_rows(read_changelog(spark, target, ["movie_id", "day"], ["n_ratings", "sum_stars", "mean_stars"]))
    valid = feed.triage(feed.feed_table(spark, root).where(F.col("topic") == "ratings")).where("outcome = 'accepted'")
    want = spark_rows(
        valid.groupBy("movie_id", utc_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_stars"),
            (F.sum("rating") / F.count(F.lit(1))).alias("mean_stars"),
        )
    )
    assert got == want


def test_registered_stream_jobs_equal_batch(spark, root):
    audit = spark_rows(streams.feed_audit_lines(spark, root))
    assert audit == spark_rows(streams.audit_lines(feed.feed_table(spark, root)))
    ingested = spark_rows(streams.feed_rating_stream_ingest(spark, root))
    assert ingested == spark_rows(feed.rating_feed_quarantine(spark, root))
    subset = spark_rows(streams.feed_audit_lines(spark, root, topics=["audit"]))
    assert subset and all(r[0] == "audit" for r in subset)


def test_daily_counts_job_matches_sql(spark, root):
    from tests.oracle import assert_same

    assert_same(streams.movie_daily_counts_stream(spark, root), root, streams.MOVIE_DAILY_COUNTS_SQL)


def test_error_stream_laws(spark, large_root):
    rows = streams.feed_rating_error_stream(spark, large_root).collect()
    assert rows and all(r.n_scored <= r.n_ratings for r in rows)
    total_scored = sum(r.n_scored for r in rows)
    sse = sum((r.rmse or 0.0) ** 2 * r.n_scored for r in rows)
    model_rmse = (sse / total_scored) ** 0.5
    ratings = spark.read.parquet(os.path.join(large_root, "ratings.parquet")).where("rating IS NOT NULL")
    mean = ratings.agg(F.avg("rating")).first()[0]
    valid = feed.triage(feed.feed_table(spark, large_root).where(F.col("topic") == "ratings")).where("outcome = 'accepted'")
    base = valid.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2)))).first()[0]
    assert model_rmse < base


def test_empty_feed_gives_empty_typed_results(spark, scratch):
    folder = os.path.join(scratch, "empty_feed")
    os.makedirs(folder)
    # An empty landing folder stands for a feed with no records yet.
    audit = streams.feed_audit_lines(spark, folder)
    assert audit.count() == 0 and audit.columns == ["topic", "slot", "msg_offset", "line"]
    ingested = streams.feed_rating_stream_ingest(spark, folder)
    assert ingested.count() == 0 and "rating" in ingested.columns
    counts = streams.movie_daily_counts_stream(spark, folder)
    assert counts.count() == 0 and counts.columns == ["movie_id", "day", "n_ratings", "sum_stars", "mean_stars"]


def test_changelog_readers_ignore_a_replayed_batch(spark, scratch):
    target = os.path.join(scratch, "log")
    # Changelog rows made up for the test: batch 1 is written twice, as after a replay.
    rows = [("a", 1, 10.0, 0), ("b", 1, 1.0, 0), ("a", 2, 12.0, 1), ("a", 2, 12.0, 1), ("b", 3, 4.0, 1)]
    spark.createDataFrame(rows, "k string, n bigint, s double, batch_id bigint").write.parquet(target)
    got = sorted(tuple(r) for r in read_changelog(spark, target, ["k"], ["n", "s"]).collect())
    assert got == [("a", 2, 12.0), ("b", 3, 4.0)]


def test_streams_read_a_feed_in_part_files(spark, small_root, scratch):
    """The feed as a folder of part files, one broker partition after the other, so that each file
    is far behind the one before it."""
    from tessera.streaming import feed as streams
    from tests.oracle import assert_same

    feed = spark.read.parquet(f"{small_root}/feed_records.parquet")
    feed.repartitionByRange(5, "slot").write.parquet(f"{scratch}/feed_records.parquet")
    assert streams.feed_audit_lines(spark, scratch).count() == feed.count()
    assert streams.feed_rating_stream_ingest(spark, scratch).count() > 0
    assert_same(streams.movie_daily_counts_stream(spark, scratch), small_root, streams.MOVIE_DAILY_COUNTS_SQL)
