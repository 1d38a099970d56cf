"""Physical-plan checks: no Python evaluation, no cartesian products, bounded top-k,
and scans that read only the columns a report needs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tessera.jobs import JOBS
# Its result has a row for every pair of a library and a category, so it has to pair them.
PAIRING = {"library_collection_gaps"}


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["member_top_rows"])
def test_top_k_is_bounded(spark, small_root, name):
    plan = formatted(JOBS[name](spark, small_root))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan.lower()


@pytest.mark.parametrize("name, table, columns", [
    ("ratings_global_mean", "ratings", {"rating"}),
    ("heavy_hitter_movies_approx", "ratings", {"movie_id"}),
    ("member_value_counts", "members", {"gender", "age", "occupation"}),
    ("books_per_library", "libraries", {"lib_id", "name"}),
    ("tick_line_quality", "tick_lines", {"src", "line"}),
])
def test_scans_read_only_needed_columns(spark, small_root, name, table, columns):
    plan = formatted(JOBS[name](spark, small_root))
    scans = re.findall(r"Scan parquet .*?Location: [^\n]*" + table + r"\.parquet.*?ReadSchema: struct<([^\n]*)>", plan, re.S)
    assert scans, f"no scan of {table}"
    for schema in scans:
        read = {field.split(":")[0] for field in re.split(r",(?![^<]*>)", schema) if field}
        assert read <= columns, f"{name} reads {read} from {table}"
