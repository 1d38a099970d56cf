"""Book catalog jobs: JSON-lines loading, grouping, joins and the JSON export."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from tessera.plans import books
from tessera.sources.json_lines import BOOK_SCHEMA, parse_json_lines
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query, sql",
    [
        (books.book_json_load, books.BOOK_JSON_LOAD_SQL),
        (books.books_by_classify, books.BOOKS_BY_CLASSIFY_SQL),
        (books.books_per_library, books.BOOKS_PER_LIBRARY_SQL),
        (books.library_price_totals, books.LIBRARY_PRICE_TOTALS_SQL),
        (books.book_price_changes, books.BOOK_PRICE_CHANGES_SQL),
    ],
)
def test_book_reports_match_sql(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


def test_json_line_edge_cases(spark):
    # Book lines made up for the test, including a cut-off one.
    lines = spark.createDataFrame(
        [
            ('{"id": 1, "name": "\\u6c34", "price": 26.5, "date": "2001-02-03", "lib_id": 2}',),
            ('{"id": 2, "price": 12.4, "extra": true}',),
            ('{"id": 3, "name": "cut',),
            ("",),
            ("   ",),
            ('{"id": 4, "price": null, "lib_id": 9}',),
            ('{"id": 4, "price": null, "lib_id": 9}',),
        ],
        "line string",
    )
    rows = parse_json_lines(lines, BOOK_SCHEMA).orderBy("id").collect()
    assert len(rows) == 5
    cut = [r for r in rows if r.id is None]
    assert len(cut) == 1 and all(v is None for v in cut[0])
    by_id = {r.id: r for r in rows if r.id is not None}
    assert by_id[1].name == "水" and by_id[1].price == Decimal(27)
    assert str(by_id[1].date) == "2001-02-03"
    assert by_id[2].price == Decimal(12) and by_id[2].name is None
    assert sum(1 for r in rows if r.id == 4) == 2


def test_row_json_round_trips(spark, root):
    df = books.book_row_json(spark, root)
    loaded = {r.id: r for r in books.book_rows(spark, root).where("id IS NOT NULL").collect()}
    seen = 0
    for row in df.where("id IS NOT NULL").limit(300).collect():
        obj = json.loads(row.json)
        source = loaded[row.id]
        assert set(obj) <= {"id", "name", "classify", "price", "date", "lib_id"}
        for key in ("name", "classify", "lib_id"):
            assert obj.get(key) == getattr(source, key)
        seen += 1
    assert seen > 0
    assert df.count() == books.book_rows(spark, root).count()


def test_json_export_error_and_append(spark, root, scratch):
    target = os.path.join(scratch, "totals")
    first = books.classify_totals_json_export(spark, root, target=target)
    expected = books.books_by_classify(spark, root)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    before = sorted(os.listdir(target))
    with pytest.raises(Exception):
        books.classify_totals_json_export(spark, root, target=target)
    assert sorted(os.listdir(target)) == before
    twice = books.classify_totals_json_export(spark, root, target=target, mode="append")
    assert twice.count() == 2 * expected.count()
