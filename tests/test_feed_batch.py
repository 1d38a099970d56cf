"""Broker feed batch jobs: strict and quarantining loads, coverage, replay and merge."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.plans import feed
from tessera.sinks.snapshots import snapshot_versions
from tests.oracle import assert_same, spark_rows

CASES = [
    (feed.feed_offset_coverage, feed.FEED_OFFSET_COVERAGE_SQL),
    (feed.rating_lines_strict_load, feed.RATING_LINES_STRICT_LOAD_SQL),
    (feed.rating_feed_quarantine, feed.RATING_FEED_QUARANTINE_SQL),
    (feed.ratings_union_feed, feed.RATINGS_UNION_FEED_SQL),
    (feed.ratings_latest_upsert, feed.RATINGS_LATEST_UPSERT_SQL),
    (feed.feed_replay_from_offsets, feed.FEED_REPLAY_FROM_OFFSETS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


def records(spark, values):
    # Feed records made up for the test around the given values.
    ts = dt.datetime(2003, 3, 1)
    rows = [("ratings", 0, i, str(i), v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, feed.FEED_COLUMNS)


def test_strict_load_accepts_trailing_separator_and_blanks(spark):
    got = feed.strict_ratings(records(spark, ["1::2::3::4::", " 5 :: 6 ::4.5:: 7", "8::9::1::10::::"])).collect()
    assert [tuple(r) for r in got] == [(1, 2, 3.0, 4), (5, 6, 4.5, 7), (8, 9, 1.0, 10)]


@pytest.mark.parametrize("bad", ["1::2::3", "1::2::3::4::5", "", None, "1::2::four::4", "7::::3::4", "1:2:3:4"])
def test_strict_load_fails_even_for_a_count(spark, bad):
    df = feed.strict_ratings(records(spark, ["1::2::3::4", bad]))
    with pytest.raises(Exception) as err:
        df.count()
    assert "malformed rating line" in str(err.value)
    with pytest.raises(Exception):
        df.select("user_id").collect()


def test_triage_puts_every_record_in_one_place(spark, scratch):
    values = ["1::2::3::4", "1::2::3::4", "x::2::3::4", None, "5::6::7::8::"]
    recs = records(spark, values)
    recs = recs.unionByName(recs.limit(1))  # a redelivered copy of offset 0
    target = f"{scratch}/triage"
    feed.write_triaged(feed.triage(recs), target)
    accepted = feed.read_accepted(spark, target).collect()
    rejected = feed.read_quarantined(spark, target).collect()
    assert sorted(r.msg_offset for r in accepted) == [0, 1, 4]
    assert sorted(r.msg_offset for r in rejected) == [2, 3]
    assert {r.reason for r in rejected} == {"user id is not an integer", "null value"}


def test_upsert_rerun_leaves_table_unchanged(spark, root, scratch):
    table = f"{scratch}/ratings_table"
    first = spark_rows(feed.ratings_latest_upsert(spark, root, table=table))
    second = spark_rows(feed.ratings_latest_upsert(spark, root, table=table))
    assert first == second
    assert snapshot_versions(spark, table) == [1, 2]
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_replay_laws(spark, root):
    table = feed.feed_table(spark, root)
    all_zero = {(r.topic, r.slot): 0 for r in table.select("topic", "slot").distinct().collect()}
    assert feed.replay(table, all_zero).count() == table.count()
    raised = {k: 5 for k in all_zero}
    assert feed.replay(table, raised).count() < table.count()
    assert feed.replay(table, {}).count() == 0


def test_event_lag_profile(spark, root):
    from tests.oracle import duck_rows

    got = {(r.topic, str(r.day)): r for r in feed.feed_event_lag_daily(spark, root).collect()}
    exact = duck_rows(root, feed.PARSED_FEED_SQL + """
        , d AS (SELECT DISTINCT v.topic, v.slot, v.msg_offset, v.ts, f.logged_at FROM valid v
                JOIN feed_records f USING (topic, slot, msg_offset)
                WHERE v.topic IN ('ratings', 'ratings_legacy'))
        SELECT topic, CAST(CAST(logged_at AS DATE) AS VARCHAR), COUNT(*),
               MAX(CAST(floor(epoch(logged_at)) AS BIGINT) - ts),
               COUNT(*) FILTER (WHERE CAST(floor(epoch(logged_at)) AS BIGINT) - ts > 3600),
               list(CAST(floor(epoch(logged_at)) AS BIGINT) - ts ORDER BY CAST(floor(epoch(logged_at)) AS BIGINT) - ts)
        FROM d GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for topic, day, n, max_lag, over_hour, lags in exact:
        r = got[(topic, day)]
        assert (r.n_records, r.max_lag_s, r.n_over_1h) == (n, max_lag, over_hour)
        assert r.p50_lag_s in lags and r.p99_lag_s in lags and r.p50_lag_s <= r.p99_lag_s


def test_upsert_merges_only_touched_pairs(spark, scratch):
    table = f"{scratch}/small_table"
    # Rating rows made up for the test.
    initial = spark.createDataFrame(
        [(1, 10, 3.0, 100), (1, 10, 4.0, 200), (2, 20, 5.0, 100), (3, 30, None, 50)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    first = feed.upsert_latest_ratings(spark, table, initial.limit(0), initial=initial)
    assert sorted(tuple(r) for r in first.collect()) == [
        (1, 10, 4.0, 200, "batch"), (2, 20, 5.0, 100, "batch"), (3, 30, None, 50, "batch")]
    updates = spark.createDataFrame(
        [(1, 10, 2.0, 200), (2, 20, 1.0, 50), (4, 40, 3.0, 10)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    second = feed.upsert_latest_ratings(spark, table, updates)
    assert sorted(tuple(r) for r in second.collect()) == [
        (1, 10, 2.0, 200, "feed"), (2, 20, 5.0, 100, "batch"), (3, 30, None, 50, "batch"), (4, 40, 3.0, 10, "feed")]
    third = feed.upsert_latest_ratings(spark, table, updates)
    assert sorted(tuple(r) for r in third.collect()) == sorted(tuple(r) for r in second.collect())
