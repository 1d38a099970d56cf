"""Sinks: numbered table snapshots and the file writers' save modes."""

from __future__ import annotations

import os

import pytest

from tessera.sinks.files import write_json, write_table
from tessera.sinks.snapshots import read_snapshot, snapshot_versions, write_snapshot


def test_snapshots_number_versions_and_read_latest(spark, scratch):
    table = os.path.join(scratch, "table")
    assert snapshot_versions(spark, table) == []
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, table)
    assert write_snapshot(spark.createDataFrame([(1,)], "x int"), table) == 1
    assert write_snapshot(spark.createDataFrame([(2,), (3,)], "x int"), table) == 2
    assert snapshot_versions(spark, table) == [1, 2]
    assert sorted(r.x for r in read_snapshot(spark, table).collect()) == [2, 3]
    assert [r.x for r in read_snapshot(spark, table, version=1).collect()] == [1]


def test_error_mode_refuses_existing_target(spark, scratch):
    target = os.path.join(scratch, "out")
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    write_table(df, target)
    with pytest.raises(Exception):
        write_table(df, target)
    write_table(df, target, mode="append")
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(ValueError):
        write_json(df, os.path.join(scratch, "j"), mode="replace")


def test_cut_off_snapshot_is_not_read(spark, scratch):
    table = f"{scratch}/cut"
    write_snapshot(spark.createDataFrame([(1,)], "x int"), table)
    spark.createDataFrame([(2,)], "x int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version=2")
    assert [r.x for r in read_snapshot(spark, table).collect()] == [1]
    assert write_snapshot(spark.createDataFrame([(3,)], "x int"), table) == 3
