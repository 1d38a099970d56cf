"""Member, rating and movie reports compared with the same questions in DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import members, ratings
from tests.oracle import assert_same, duck_rows


def test_members_of_each_folder_are_counted_in_one_session(spark, scratch):
    for n in (3, 8):
        spark.range(n).write.parquet(f"{scratch}/{n}/members.parquet")
        assert members.member_count(spark, f"{scratch}/{n}").first().n == n
    spark.range(5).createOrReplaceTempView("members")
    try:
        assert [members.member_count(spark, f"{scratch}/3").first().n for _ in range(2)] == [5, 5]
    finally:
        spark.catalog.dropTempView("members")


def test_member_head_returns_distinct_input_rows(spark, root):
    head = members.member_head(spark, root).collect()
    assert len(head) == 10
    ids = [r.user_id for r in head]
    assert len(set(ids)) == 10
    full = {tuple(r) for r in spark.read.parquet(f"{root}/members.parquet").collect()}
    assert all(tuple(r) in full for r in head)


def test_random_split_shares_and_repeatability(spark, root):
    df = ratings.ratings_random_split(spark, root)
    counts = {r.split: r.n for r in df.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    assert n == duck_rows(root, "SELECT COUNT(*) FROM ratings WHERE rating IS NOT NULL")[0][0]
    share = counts["train"] / n
    assert abs(share - 0.8) <= 3 * (0.16 / n) ** 0.5
    again = ratings.ratings_random_split(spark, root)
    assert sorted(map(tuple, df.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_quantiles_are_actual_counts_within_rank_error(spark, root):
    got = {r.q: r.value for r in ratings.user_activity_quantiles_approx(spark, root).collect()}
    counts = sorted(r[0] for r in duck_rows(root, "SELECT COUNT(*) FROM ratings GROUP BY user_id"))
    u = len(counts)
    for q, value in got.items():
        assert value in counts
        ranks = [i for i, c in enumerate(counts, start=1) if c == value]
        assert any(abs(rk - q * u) <= 0.01 * u + 1 for rk in ranks)
    assert got[0.5] <= got[0.9] <= got[0.99]


def test_heavy_hitters_include_hot_movie(spark, root):
    got = {r.movie_id: r.est_rows for r in ratings.heavy_hitter_movies_approx(spark, root).collect()}
    exact = dict(duck_rows(root, "SELECT movie_id, COUNT(*) FROM ratings GROUP BY movie_id"))
    n = sum(exact.values())
    for movie, c in exact.items():
        if c >= 0.01 * n:
            assert movie in got
    for movie, est in got.items():
        assert exact[movie] >= 0.009 * n and abs(est - exact[movie]) <= 0.001 * n
    assert max(exact.values()) > 0.05 * n and max(exact, key=exact.get) in got


def test_distinct_raters_estimate_within_bounds(spark, root):
    got = {r.movie_id: r.approx_users for r in ratings.movie_distinct_raters_approx(spark, root).collect()}
    exact = dict(duck_rows(root, "SELECT movie_id, COUNT(DISTINCT user_id) FROM ratings GROUP BY movie_id"))
    assert set(got) == set(exact)
    errors = [abs(got[m] - c) / c for m, c in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[m] == 1 for m, c in exact.items() if c == 1)


def test_random_split_ignores_how_the_scan_is_cut(spark, root):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    parts = []
    try:
        for size in ("64k", "128m"):
            spark.conf.set(setting, size)
            parts.append(sorted(map(str, ratings.ratings_random_split(spark, root).collect())))
    finally:
        spark.conf.set(setting, before)
    assert parts[0] == parts[1]
