"""Forecast of the users who rate again in the coming month."""

from __future__ import annotations

import bisect
from datetime import date

from pyspark.ml import PipelineModel

from tessera.operators.activity import activity_before, activity_scores, month_number, month_start
from tessera.plans.audiences import member_activity_forecast

SCHEMA = "user_id long, movie_id long, rating float, ts long"


def share_in_order(rows) -> float:
    """Share of pairs of an active and an inactive user in which the active one scores higher; ties count half."""
    idle = sorted(r.score for r in rows if not r.active)
    active = [r.score for r in rows if r.active]
    return sum(bisect.bisect_left(idle, s) + bisect.bisect_right(idle, s) for s in active) / (2 * len(idle) * len(active))


def write(spark, scratch, name, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/{name}/ratings.parquet")
    return f"{scratch}/{name}"


def test_active_users_score_higher(spark, large_root, scratch):
    rows = member_activity_forecast(spark, large_root, f"{scratch}/model").collect()
    assert len(rows) == len({r.user_id for r in rows}) >= 5000
    assert all(0 <= r.score <= 1 for r in rows) and share_in_order(rows) >= 0.65
    ratings = spark.read.parquet(f"{large_root}/ratings.parquet")
    newest = ratings.selectExpr("date_from_unix_date(CAST(floor(max(ts) / 86400) AS int)) AS day").first().day
    later = activity_before(ratings, month_number(newest) + 1)
    assert activity_scores(later, PipelineModel.load(f"{scratch}/model")).where("active").count() == 0


def test_rows_of_the_month_change_no_score(spark, scratch):
    march = month_start(month_number(date(2020, 3, 1)))
    day = 86_400
    past = [(u, m, None, march - 1 - m * 9 * day) for u in range(40) for m in range(u % 7 + 1)] * 2
    month = [(u, 1, 3.0, march + u * day) for u in range(0, 60, 3) if u < 30] + [(99, 1, 2.0, march)]
    whole = {r.user_id: r for r in member_activity_forecast(spark, write(spark, scratch, "whole", past + month)).collect()}
    one = {r.user_id: r for r in member_activity_forecast(spark, write(spark, scratch, "one", month[-1:] + past)).collect()}
    assert {u: r.score for u, r in whole.items()} == {u: r.score for u, r in one.items()} and set(whole) == set(range(40))
    assert {u for u, r in whole.items() if r.active} == set(range(0, 30, 3)) and not any(r.active for r in one.values())


def test_history_counts_months(spark):
    start = month_start(month_number(date(2021, 1, 1)))
    rows = [(1, start - 1), (1, start), (2, start), (3, start - 400 * 86_400), (None, start - 5), (4, None), (5, start + 40 * 86_400)]
    found = {r.user_id: r for r in activity_before(spark.createDataFrame(rows, "user_id long, ts long"), 2021 * 12).collect()}
    assert {u: (r.active, r.months_active) for u, r in found.items()} == {1: (True, 1), 3: (False, 0)}


def test_no_rows_without_an_earlier_month(spark, scratch):
    assert member_activity_forecast(spark, write(spark, scratch, "none", [])).count() == 0
    assert member_activity_forecast(spark, write(spark, scratch, "first", [(1, 1, 1.0, 0), (2, 1, 1.0, 40 * 86_400)])).count() == 0
