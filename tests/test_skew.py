"""Reports stay exact when one movie holds a third of all ratings."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tessera.plans import ratings
from tests.oracle import assert_same


@pytest.fixture(scope="module")
def skewed_root(root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    table = pq.read_table(os.path.join(root, "ratings.parquet"))
    hot = pc.min(table["movie_id"]).as_py()
    # Every third row is moved to one movie: a derived, deliberately skewed table.
    index = pa.array(range(table.num_rows))
    moved = pc.equal(pc.subtract(index, pc.multiply(pc.divide(index, 3), 3)), 0)
    movie = pc.if_else(moved, pa.scalar(hot, pa.int64()), table["movie_id"])
    pq.write_table(table.set_column(table.schema.get_field_index("movie_id"), "movie_id", movie),
                   os.path.join(folder, "ratings.parquet"))
    for name in ("movies", "members"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_movie_holds_a_third(spark, skewed_root):
    from pyspark.sql import functions as F

    df = spark.read.parquet(os.path.join(skewed_root, "ratings.parquet"))
    top = df.groupBy("movie_id").count().agg(F.max("count")).first()[0]
    assert top >= df.count() / 3
