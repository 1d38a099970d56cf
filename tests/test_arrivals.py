"""Sessions and topic overlap from the feed: equal to SQL over the whole feed, however it is cut and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.streaming import arrivals
from tests.oracle import assert_same, duck_rows, spark_rows

JOBS = [(arrivals.rating_sessions_stream, arrivals.RATING_SESSIONS_SQL),
        (arrivals.legacy_topic_overlap_stream, arrivals.LEGACY_TOPIC_OVERLAP_SQL)]
START = dt.datetime(2003, 3, 1, tzinfo=dt.timezone.utc)


def land(folder, name, table):
    os.makedirs(os.path.join(folder, "feed_records.parquet"), exist_ok=True)
    pq.write_table(table, os.path.join(folder, "feed_records.parquet", f"{name}.parquet"))


def record(topic, offset, hours, user=1, stars="4", movie=7, event_hours=None):
    """A feed record made up for the test; its event time is its broker time unless told otherwise."""
    logged = START + dt.timedelta(hours=hours)
    event = int((START + dt.timedelta(hours=hours if event_hours is None else event_hours)).timestamp())
    return {"topic": topic, "slot": 0, "msg_offset": offset, "msg_key": None, "msg_value": f"{user}::{movie}::{stars}::{event}",
            "logged_at": logged}


def made_up(records, like):
    return pa.Table.from_pylist(records, schema=like)


@pytest.fixture(scope="module")
def feed_table(root):
    return pq.read_table(os.path.join(root, "feed_records.parquet"))


@pytest.mark.parametrize("job, sql", JOBS)
def test_equals_sql(spark, root, job, sql):
    assert len(duck_rows(root, sql)) > 100
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("job, sql", JOBS)
def test_partitions_read_one_after_the_other_and_restarts(spark, root, scratch, feed_table, job, sql, monkeypatch):
    """The first half of the time lands partition by partition, read a file at a time; the rest and some copies
    land after a stop."""
    one_file = arrivals.feed_stream.__globals__["read_feed_table_stream"]
    monkeypatch.setitem(arrivals.feed_stream.__globals__, "read_feed_table_stream", lambda s, table: one_file(s, table, 1))
    target, work = os.path.join(scratch, "out"), os.path.join(scratch, "work")
    by_time = feed_table.sort_by("logged_at")
    half = by_time.num_rows // 2
    for slot in pc.unique(by_time["slot"]).to_pylist():
        land(scratch, f"early-{slot}", by_time.slice(0, half).filter(pc.equal(by_time["slot"].slice(0, half), slot)))
    first = spark_rows(job(spark, scratch, target, work, every="0 seconds"))
    land(scratch, "late", by_time.slice(half))
    land(scratch, "copies", by_time.slice(0, 300))
    rows = spark_rows(job(spark, scratch, target, work, every="0 seconds"))
    assert rows == duck_rows(root, sql)
    assert first and set(first) < set(rows)
    assert spark_rows(job(spark, scratch, target, work, every="0 seconds")) == rows


def test_session_borders(spark, scratch, feed_table):
    """A pause of exactly the gap joins, a second more does not; a session exactly at the limit is still open."""
    second = 1 / 3600
    last = 12 + second
    records = [record("ratings", i, hours) for i, hours in enumerate([0, 6, last])]
    records.append(record("ratings", 3, last + 6 + 72, user=2))
    land(scratch, "a", made_up(records, feed_table.schema))
    rows = arrivals.rating_sessions_stream(spark, scratch).collect()
    assert [(r.user_id, r.n_ratings) for r in rows] == [(1, 2)]
    assert_same(arrivals.rating_sessions_stream(spark, scratch), scratch, arrivals.RATING_SESSIONS_SQL)


def test_overlap_borders(spark, scratch, feed_table):
    """Matches a day apart count in either direction and once; a second more does not."""
    second = 1 / 3600
    records = [record("ratings_legacy", i, 48, movie=i, event_hours=0) for i in range(5)]
    records += [record("ratings_legacy", 5, 72), record("ratings_legacy", 6, 96)]
    for i, hours in enumerate([24, 24 - second, 72, 72 + second]):
        records.append(record("ratings", i, hours, movie=i, event_hours=0, stars="4.0"))
    records += [record("ratings", 4, 50, movie=0, event_hours=0), record("ratings", 5, 96, movie=8)]
    land(scratch, "a", made_up(records + records[:3], feed_table.schema))
    rows = {r.msg_offset: r.on_both for r in arrivals.legacy_topic_overlap_stream(spark, scratch).collect()}
    assert rows == {0: True, 1: False, 2: True, 3: False, 4: False}
    assert_same(arrivals.legacy_topic_overlap_stream(spark, scratch), scratch, arrivals.LEGACY_TOPIC_OVERLAP_SQL)


@pytest.mark.parametrize("job, sql", JOBS)
def test_empty_feed(spark, scratch, job, sql):
    rows = job(spark, scratch)
    assert rows.count() == 0 and "user_id" in rows.columns
