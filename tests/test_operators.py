"""Small operators: range filter, composite-key alignment and RMSE over all rows,
vector assembly and vector text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tessera.functions.vectors import bracketed
from tessera.operators.features import as_array, assemble, as_vector
from tessera.operators.relational import in_range
from tessera.operators.splits import bucket_split_column, random_split


def test_half_open_ranges(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 5.9, 6.0, 7.5, 8.0, 9.0]], "r double")
    assert [r.r for r in in_range(df, "r", hi=6).collect()] == [1.0, 5.9]
    assert [r.r for r in in_range(df, "r", 6, 8).collect()] == [6.0, 7.5]
    assert [r.r for r in in_range(df, "r", lo=8).collect()] == [8.0, 9.0]


def test_bucket_split_edges(spark):
    df = spark.createDataFrame([(5,), (6,), (7,), (8,), (-19,)], "ts bigint")
    got = [r.s for r in df.select(bucket_split_column("ts").alias("s")).collect()]
    assert got == ["train", "validation", "validation", "test", "train"]


def test_random_split_disjoint_and_complete(spark):
    df = spark.range(1000)
    a, b = random_split(df, [0.7, 0.3], seed=3)
    ids_a = {r.id for r in a.collect()}
    ids_b = {r.id for r in b.collect()}
    assert not ids_a & ids_b and len(ids_a | ids_b) == 1000


def test_assemble_and_vector_text(spark):
    df = spark.createDataFrame([(1.0, [0.0, 2.5])], "label double, f array<double>").select("label", as_vector("f").alias("f"))
    out = assemble(df, ["label", "f"]).select(as_array("assembled").alias("a"))
    row = out.select(bracketed(F.col("a")).alias("t")).first()
    assert row.t == "[1.0,0.0,2.5]"


def test_naive_bayes_reports_original_labels(spark):
    from tessera.operators import classify
    from tessera.operators.features import label_indexer

    df = spark.createDataFrame(
        [(1.0, [3.0, 0.0]), (1.0, [4.0, 1.0]), (2.0, [0.0, 5.0]), (2.0, [1.0, 4.0])], "label double, f array<double>"
    ).select("label", as_vector("f").alias("features"))
    labels = label_indexer("label").fit(df)
    _, scored = classify.fit_and_score(df, df, [], classify.naive_bayes("features"), labels)
    assert {r.predicted_label for r in scored.collect()} == {"1.0", "2.0"}


def test_fifth_value_makes_position_continuous(spark):
    from tessera.operators.features import feature_categories

    four = spark.createDataFrame([([v],) for v in [-1.0, 0.0, 4.0, 5.0]], "features array<double>")
    assert feature_categories(four).count() == 4
    five = spark.createDataFrame([([v],) for v in [-1.0, 0.0, 4.0, 5.0, 6.0]], "features array<double>")
    assert feature_categories(five).count() == 0


def test_audit_line_writes_null_key_and_value(spark):
    import datetime as dt

    from tessera.streaming.feed import audit_lines

    # Feed records made up for the test.
    rows = [("audit", 0, 7, None, None, dt.datetime(2003, 3, 1)), ("t", 1, 8, "k", "", dt.datetime(2003, 3, 1))]
    df = spark.createDataFrame(rows, "topic string, slot int, msg_offset bigint, msg_key string, msg_value string, logged_at timestamp")
    got = sorted(r.line for r in audit_lines(df).collect())
    assert got == ["======== topic: audit,key:null,offset:7,value:null", "======== topic: t,key:k,offset:8,value:"]


def test_half_price_rounds_up(spark):
    from tessera.sources.json_lines import BOOK_SCHEMA, parse_json_lines

    lines = spark.createDataFrame([('{"id": 1, "price": 12.5}',)], "line string")
    assert str(parse_json_lines(lines, BOOK_SCHEMA).first().price) == "13"


def test_distinct_sketch_within_error(spark):
    from tessera.operators.sketches import approx_distinct_per_key

    df = spark.range(200_000).selectExpr("id % 3 AS k", "id AS v")
    got = {r.k: r.n for r in approx_distinct_per_key(df, "k", "v", "n").collect()}
    for k in range(3):
        exact = len(range(k, 200_000, 3))
        assert abs(got[k] - exact) <= 0.03 * exact
