"""Readers: strict delimited text, dropped malformed lines, LIBSVM, vectors, SQL views,
broker options and JDBC options."""

from __future__ import annotations

import json
import os

import pytest

from tessera.sources.broker import decode_kafka_records, kafka_options, starting_offsets_json
from tessera.sources.jdbc import jdbc_options
from tessera.sources.text import (
    drop_malformed,
    parse_delimited,
    read_delimited,
    read_libsvm,
    read_vectors,
    run_sql,
)

RATING_SCHEMA = "user_id INT, movie_id INT, rating FLOAT, ts BIGINT"


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)
    return folder


def test_delimited_accepts_trailing_separator(spark):
    df = parse_delimited(lines(spark, ["1::2::3::4::", "5::6::4::7"]), "::", RATING_SCHEMA)
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2, 3.0, 4), (5, 6, 4.0, 7)]


@pytest.mark.parametrize("bad", ["1::2::3", "1::2::3::4::5", "", "x::2::3::4"])
def test_delimited_fails_on_bad_line_even_for_a_count(spark, bad):
    df = parse_delimited(lines(spark, ["1::2::3::4", bad]), "::", RATING_SCHEMA)
    with pytest.raises(Exception) as err:
        df.count()
    assert "malformed line" in str(err.value)
    with pytest.raises(Exception):
        df.select("user_id").collect()


def test_movie_with_empty_last_field_fails(spark):
    df = parse_delimited(lines(spark, ["7::Title::"]), "::", "id INT, title STRING, genres STRING")
    with pytest.raises(Exception):
        df.collect()


def test_drop_mode_skips_bad_lines(spark):
    df = parse_delimited(lines(spark, ["1::2::3::4", "1::2", None, ""]), "::", RATING_SCHEMA, strict=False)
    assert df.count() == 1
    kept = drop_malformed(lines(spark, ["a,b,c", "a,b", "a,b,c,,", None, ""]), ",", 3)
    assert sorted(r.value for r in kept.collect()) == ["a,b,c", "a,b,c,,"]


def test_files_round_trip(spark, scratch):
    # Rating lines made up for the test.
    folder = write(os.path.join(scratch, "ratings"), "part.dat", "1::10::5::978300760\n2::20::3::978302109\n")
    assert read_delimited(spark, folder, "::", RATING_SCHEMA).count() == 2
    # Points made up for the test.
    pts = write(os.path.join(scratch, "points"), "p.txt", "0.1,0.2,0.3\n0.4,0.5,0.6\n")
    vecs = [list(r.features) for r in read_vectors(spark, pts, dim=3).collect()]
    assert sorted(vecs) == [[0.1, 0.2, 0.3], [0.4, 0.5, 0.6]]
    svm = write(os.path.join(scratch, "svm"), "s.txt", "1.0 1:0.5 3:2.0\n0.0 2:1.0\n")
    rows = sorted((r.label, r.features.toArray().tolist()) for r in read_libsvm(spark, svm, 3).collect())
    assert rows == [(0.0, [0.0, 1.0, 0.0]), (1.0, [0.5, 0.0, 2.0])]


def test_sql_over_named_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    out = run_sql(spark, "SELECT COUNT(*) AS n FROM tbl_a", tbl_a=a).first()
    assert out.n == 2
    with pytest.raises(Exception):
        run_sql(spark, "SELECT 1", replace=False, tbl_a=a)


def test_kafka_options_and_decoding(spark):
    opts = kafka_options("broker:9092", ["ratings", "audit"], {("ratings", 0): 5, ("ratings", 1): 0})
    assert opts["subscribe"] == "ratings,audit"
    assert json.loads(opts["startingOffsets"]) == {"ratings": {"0": 5, "1": 0}}
    assert kafka_options("b:1", ["t"])["startingOffsets"] == "latest"
    assert json.loads(starting_offsets_json({("t", 2): 7})) == {"t": {"2": 7}}
    # A broker record made up for the test.
    raw = spark.createDataFrame(
        [(bytearray(b"k"), bytearray("值".encode()), "t", 0, 3, None)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    row = decode_kafka_records(raw).first()
    assert (row.topic, row.slot, row.msg_offset, row.msg_key, row.msg_value) == ("t", 0, 3, "k", "值")


def test_jdbc_options_split_reads():
    # Connection details and credentials made up for the test.
    opts = jdbc_options("jdbc:x://h/db", "members", driver="D", user="u", password="p",
                        partition_column="user_id", lower_bound=1, upper_bound=1000, num_partitions=4)
    assert opts["partitionColumn"] == "user_id" and opts["numPartitions"] == "4"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x://h/db", "members", partition_column="user_id")

