"""Similar movies, subtotals, audiences over time, tables by user and quotes next to the leader's price."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from tessera.plans import audiences
from tests.oracle import assert_same, duck_rows, spark_rows


def test_tables_by_user_join_without_moving_rows(spark, small_root):
    joined = audiences.ratings_with_members(spark, small_root, buckets=4)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert spark_rows(audiences.ratings_with_members(spark, small_root, buckets=4)) == spark_rows(joined)


def test_audience_estimates_are_close(spark, root, scratch):
    got = {tuple(r[:2]): r for r in spark_rows(audiences.movie_audience_growth(spark, root, f"{scratch}/audiences"))}
    want = duck_rows(root, audiences.MOVIE_AUDIENCES_SQL)
    assert len(got) == len(want)
    errors = []
    for movie_id, month, raters, to_date in want:
        row = got[movie_id, month]
        errors += [abs(row[2] - raters) / raters, abs(row[3] - to_date) / to_date]
        assert raters != 1 or row[2] == 1
        assert raters != to_date or raters > 1 or row[2] == row[3]
    assert max(errors) <= 0.1 and sorted(errors)[int(0.95 * len(errors))] <= 0.05
    stored = spark.read.parquet(f"{scratch}/audiences")
    spring = {r.movie_id: r.raters for r in audiences.distinct_raters(stored, "2001-03", "2001-05").collect()}
    exact = duck_rows(root, """SELECT movie_id, COUNT(DISTINCT user_id) FROM ratings
        WHERE strftime(make_timestamp(ts * 1000000), '%Y-%m') BETWEEN '2001-03' AND '2001-05' GROUP BY 1""")
    assert spring.keys() == {m for m, _ in exact} and all(abs(spring[m] - n) <= 0.1 * n for m, n in exact)
