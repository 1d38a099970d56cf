"""Documents made up for the tests, with nulls, repeats, ties and a column whose name clashes with
those that the operators add."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

# Workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

PROSE = "The river runs past the old mill and the wheel turns slowly in the green water all day long."
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, `copies` int"
TEXTS = [
    None, "", " \n\t ", "one", PROSE, PROSE, PROSE + " Again.", PROSE.upper(), "a b " * 40, "word " * 3000 + "end",
    "Zoë's café: naïve ΟΔΟΣ İ 漢字 don't stop <|endoftext|>x 1234!!", "x" * 5000, "́ combining", "tab\tand\rreturn",
]


@pytest.fixture(scope="session")
def rows():
    return [(i, text, None if i % 5 == 0 else "en", [None, "b", "a", "é"][i % 4], None, i, i) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")
