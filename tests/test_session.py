"""Work folder: taken from the session's checkpoint directory; fresh output paths."""

from __future__ import annotations

import os

from tessera.session import fresh_path, table_path, work_dir


def test_work_dir_is_the_checkpoint_dir(spark):
    assert work_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_fresh_paths_are_new_and_distinct(spark):
    a, b = fresh_path(spark, "out"), fresh_path(spark, "out")
    assert a != b
    assert a.startswith(work_dir(spark).rstrip("/"))
    assert not os.path.exists(a.replace("file:", ""))


def test_table_path():
    assert table_path("/data", "ratings") == "/data/ratings.parquet"
    assert table_path("s3a://bucket/x/", "ratings") == "s3a://bucket/x/ratings.parquet"
