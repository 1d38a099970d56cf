"""Words of texts as UTF-8 bytes, and the Arrow plumbing that the per-document steps share.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return). ``bytes.split`` and ``bytes.lower`` follow exactly these ASCII
rules, so no regular expression is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLANK = re.compile(rb"[\x20\x09-\x0D]")
SLICE_BYTES = 4 << 20
RUN_BYTES = 1 << 20
CACHED_WORDS = 400_000


def n_words(text: str | Column) -> Column:
    """Number of words of a text column; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def text_slices(texts: Iterable[bytes | None], max_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``max_bytes``; a longer text stands alone."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        if held and size + len(text or b"") > max_bytes:
            yield held
            held, size = [], 0
        held.append(text or b"")
        size += len(text or b"")
    if held:
        yield held


def text_runs(text: bytes, max_bytes: int = RUN_BYTES) -> Iterator[bytes]:
    """A text in pieces of about ``max_bytes``, cut at white space, so that a very long text is never held as
    words in whole."""
    at = 0
    while at < len(text):
        blank = BLANK.search(text, at + max_bytes) if len(text) - at > max_bytes else None
        end = blank.start() if blank else len(text)
        yield text[at:end]
        at = end


def map_texts(docs: DataFrame, text_col: str, keep: list[str], schema: T.StructType,
              step: Callable[[list[bytes]], dict[str, list | pa.Array]]) -> DataFrame:
    """Add columns computed from whole texts.

    ``step`` gets the texts of a slice of rows (null as an empty text) and returns one list or Arrow
    array per field of ``schema``. The result has the columns ``keep`` followed by these fields.
    Only ``keep`` and the text travel to Python, and the text only once.
    """
    kept_text = text_col in keep and docs.select(F.col(f"`{text_col}`")).schema[0].dataType == T.StringType()
    text_at = keep.index(text_col) if kept_text else len(keep)
    text = [] if kept_text else [F.col(f"`{text_col}`").cast("string").cast("binary").alias("text")]
    source = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)], *text)
    fields = [T.StructField(f"k{i}", source.schema[i].dataType) for i in range(len(keep))]
    out_schema = T.StructType(fields + list(schema.fields))
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            texts = batch.column(text_at)
            for held in text_slices(None if value.as_buffer() is None else value.as_buffer().to_pybytes() for value in texts):
                made = step(held)
                kept = [batch.column(i).slice(at, len(held)).cast(arrow.field(i).type) for i in range(len(keep))]
                new = [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], type=arrow.field(f.name).type)
                       for f in schema.fields]
                yield pa.RecordBatch.from_arrays(kept + new, schema=arrow)
                at += len(held)

    mapped = source.mapInArrow(run, out_schema)
    return mapped.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *[f.name for f in schema.fields])
