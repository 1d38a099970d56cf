"""Guards: checks that survive pruning, and sealing against repeated evaluation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.guards import fail_unless, seal


def test_check_runs_for_counts_and_narrow_selects(spark):
    df = spark.createDataFrame([(1, "a"), (-1, "b")], "x int, y string")
    checked = fail_unless(df, F.col("x") > 0, F.format_string("bad x %d", F.col("x")))
    for action in (checked.count, lambda: checked.select("y").collect()):
        with pytest.raises(Exception) as err:
            action()
        assert "bad x -1" in str(err.value)
    assert fail_unless(df, F.col("x") != 0, F.lit("zero")).count() == 2


def test_null_condition_counts_as_failure(spark):
    df = spark.createDataFrame([(None,)], "x int")
    with pytest.raises(Exception):
        fail_unless(df, F.col("x") > 0, F.lit("null x")).count()


def test_seal_keeps_rows_and_stops_pushdown(spark):
    df = spark.range(10).withColumn("y", F.regexp_replace(F.col("id").cast("string"), "1", "x"))
    sealed = seal(df)
    assert sorted(map(tuple, sealed.collect())) == sorted(map(tuple, df.collect()))
    plan = sealed.where(F.col("y") == "x")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("Generate")
