"""Quote-line jobs: quality counts, cell export, key collisions and daily volume."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.cells import row_key
from tessera.plans import ticks
from tests.oracle import assert_same

CASES = [
    (ticks.tick_line_quality, ticks.TICK_LINE_QUALITY_SQL),
    (ticks.tick_cells_export, ticks.TICK_CELLS_EXPORT_SQL),
    (ticks.tick_row_key_collisions, ticks.TICK_ROW_KEY_COLLISIONS_SQL),
    (ticks.tick_daily_volume, ticks.TICK_DAILY_VOLUME_SQL),
    (ticks.tick_minute_bars, ticks.TICK_MINUTE_BARS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tick_job_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


@pytest.mark.parametrize("ranges", [6, None])
def test_cell_files_hold_sorted_disjoint_ranges(spark, root, scratch, ranges):
    target = os.path.join(scratch, f"cells_{ranges}")
    out = ticks.tick_cells_export(spark, root, target=target, ranges=ranges)
    files = sorted(glob.glob(os.path.join(target, "*.parquet")))
    assert len(files) >= 1
    key_ranges = []
    for path in files:
        table = pq.read_table(path).to_pylist()
        keys = [(bytes(r["row_key"]), r["family"], r["qualifier"]) for r in table]
        assert keys == sorted(keys)
        key_ranges.append((keys[0][0], keys[-1][0]))
    key_ranges.sort()
    for (_, hi), (lo, _) in zip(key_ranges, key_ranges[1:]):
        assert hi < lo
    used = ticks.usable(ticks.tick_lines(spark, root)).count()
    assert out.count() == 14 * used
    # A second export replaces the folder's content.
    again = ticks.tick_cells_export(spark, root, target=target, ranges=3)
    assert again.count() == 14 * used


def test_line_edge_cases(spark):
    # Quote lines made up for the test.
    good = "600000,Name,SH,20190102,9,31,1.0,2.0,0.5,1.5,100,150.0,1,0"
    rows = [("a.csv", good), ("a.csv", good + ",,"), ("a.csv", good + ",X"), ("a.csv", ""), ("a.csv", None),
            ("a.csv", good.replace("Name", "Na,me"))]
    lines = spark.createDataFrame(rows, "src string, line string")
    assert ticks.usable(lines).count() == 2


def test_cells_with_key_separator(spark):
    # A quote line made up for the test.
    good = "600000,Name,SH,20190102,9,31,1.0,2.0,0.5,1.5,100,150.0,1,0"
    lines = spark.createDataFrame([("a.csv", good)], "src string, line string")
    cells = ticks.quote_cells(ticks.usable(lines), sep="|").collect()
    assert len(cells) == 14
    assert {bytes(c.row_key) for c in cells} == {b"600000|20190102|9|31"}
    assert sorted(c.qualifier for c in cells) == sorted(ticks.TICK_FIELDS)


def test_separator_free_keys_collide(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c")], "x string, y string")
    keys = {bytes(r.k) for r in df.select(row_key("x", "y").alias("k")).collect()}
    assert keys == {b"abc"}
    apart = {bytes(r.k) for r in df.select(row_key("x", "y", sep="\x00").alias("k")).collect()}
    assert len(apart) == 2


def test_quality_counts_add_up(spark, root):
    for r in ticks.tick_line_quality(spark, root).collect():
        assert r.n_null + r.n_empty + r.n_used + r.n_bad_fields == r.n_lines
    assert ticks.tick_line_quality(spark, root).agg(F.sum("n_used")).first()[0] > 0
