"""Runs of words that repeat themselves periodically, such as looping output or pasted lists.

A run of period q is a stretch in which words q places apart are equal, with q as small as
possible, at least four periods long and not extensible. Periods are searched by octaves, from a
power of two P up to 2P - 1. For each octave a text is cut into overlapping tiles around borders
3P words apart, so every run of such a period has a border inside. Each tile is solved on its own:
Z-functions to the right and to the left of its border tell for all periods at once how far the
repetition reaches. What tiles find of one run overlaps, and is put together by document and period.

Most text does not repeat itself. Only stretches in which all short word sequences have been seen
less than 2P words before are cut into tiles, so little leaves the first pass over the texts. A very
long text is solved by as many tasks as its tiles fill.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessera.llm.storage import stored
from tessera.llm.words import SLICE_BYTES, text_runs, text_slices

MIN_EXPONENT = 4
MIN_WORDS = 6
LONGEST_SEQUENCE = 8  # words that are looked up together
TILES_BYTES = 1 << 18  # of word numbers sent together; a single tile may be larger
FAR = np.iinfo(np.int64).max
TILES = T.StructType([
    T.StructField("octave", T.LongType()), T.StructField("at", T.LongType()), T.StructField("border", T.LongType()),
    T.StructField("n_borders", T.LongType()), T.StructField("words", T.BinaryType()),
])
RUN = "struct<start: long, length: long, period: long>"


def needed(period: int) -> int:
    """Number of places i in a run of this period for which word i equals word i + period."""
    return max(MIN_WORDS, MIN_EXPONENT * period) - period


def seen_before(number: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each place, how many words ago the same ``size`` words (from there on) began in the same text."""
    inside = np.flatnonzero(text[: len(number)] == text[size - 1:])
    ago = np.full(len(text), FAR)
    key = number[inside] * (int(text[-1]) + 1) + text[inside] if len(inside) else inside
    order = np.argsort(key, kind="stable")
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    ago[inside[order[again + 1]]] = inside[order[again + 1]] - inside[order[again]]
    return ago


def repeating_stretches(number: np.ndarray, text: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """``(octave, from, to)``: places that may lie in a run whose period is in the octave.

    ``number`` has a number for each word, ``text`` the number of its text, ascending. In a run of
    period q, all word sequences that begin after the first q words began q words before too.
    """
    octave, size, ago = 1, 0, None
    while MIN_EXPONENT * octave <= longest:
        if size < min(octave, LONGEST_SEQUENCE):
            if size:
                number = pd.factorize(number[:-size] * len(text) + number[size:])[0]
            size = octave
            ago = seen_before(number, text, size)
        breaks = np.r_[-1, np.flatnonzero(ago >= 2 * octave), len(ago)]
        for gap in np.flatnonzero(np.diff(breaks) - 1 >= needed(octave) - size + 1):
            yield octave, max(0, int(breaks[gap]) + 2 - 2 * octave), int(breaks[gap + 1]) + size - 1
        octave *= 2


def tiles_of(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int, bytes]]:
    """Tiles of the stretches that may repeat: number of the text, octave, place of the first word,
    place of the first border, number of borders, and word numbers as 32-bit integers.

    Tiles next to each other are sent as one row, up to ``TILES_BYTES``.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    runs = [[np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in map(bytes.split, text_runs(text))] for text in texts]
    lengths = np.array([sum(map(len, parts)) for parts in runs])
    if not lengths.any():
        return
    number = np.concatenate([part for parts in runs for part in parts])
    text = np.repeat(np.arange(len(lengths)), lengths)
    ends = np.cumsum(lengths)
    small = number.astype("<i4")
    for octave, start, end in repeating_stretches(number, text, int(lengths.max())):
        row = int(text[end - 1])
        first, last = int(ends[row] - lengths[row]), int(ends[row])
        step = 3 * octave
        borders = range(-(-max(0, start - first) // step) * step, end - first, step)
        together = max(1, TILES_BYTES // (4 * step))
        for i in range(0, len(borders), together):
            group = borders[i:i + together]
            low = max(0, group[0] - step)
            yield row, octave, low, group[0], len(group), small[first + low:min(last, first + group[-1] + step + 2 * octave)].tobytes()


def z_function(items: list[int]) -> list[int]:
    """For each place, the length of the longest common prefix of ``items`` and its rest from there."""
    n = len(items)
    z = [n] + [0] * (n - 1) if n else []
    left = right = 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        if i + k >= right:
            while i + k < n and items[k] == items[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


@cache
def prime_factors(n: int) -> tuple[int, ...]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return tuple(found + [n] * (n > 1))


def around_border(left: list[int], right: list[int], octave: int) -> Iterator[tuple[int, int, int]]:
    """``(period, before, after)`` for each period of the octave with which the words repeat across
    the border: how many places before and from the border on equal the one a period later.

    Repetitions that reach the edge of the tile are returned whatever their length. Multiples of a
    smaller period are left out.
    """
    reach = 3 * octave
    forward = z_function(right)
    top = min(2 * octave, len(right))
    if octave >= top or not any(forward[octave:top]):
        return
    backward = z_function(left[::-1] + [-1] + right[:top][::-1] + left[::-1])

    def before(period: int) -> int:
        return backward[len(left) + 1 + top - period] if left else 0

    for period in range(octave, top):
        after = forward[period]
        if not after:
            continue
        back = before(period)
        if after < reach and back < reach and after + back < needed(period):
            continue
        if any(forward[period // p] >= after + period - period // p and before(period // p) >= back for p in prime_factors(period)):
            continue
        yield period, back, after


def solve_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments of repetitions: document row, period, first place that equals the one a period
    later, and the place after the last such. Fragments that meet in one row of tiles are joined."""
    for batch in batches:
        found = []
        for row, octave, at, border, n_borders, words in zip(*(batch.column(i) for i in range(6))):
            row, octave, at, border = row.as_py(), octave.as_py(), at.as_py(), border.as_py()
            numbers = np.frombuffer(words.as_buffer(), "<i4")
            open_: dict[int, list[int]] = {}
            for b in range(border - at, border - at + 3 * octave * n_borders.as_py(), 3 * octave):
                left = numbers[max(0, b - 3 * octave):b].tolist()
                right = numbers[b:b + 5 * octave].tolist()
                for period, back, after in around_border(left, right, octave):
                    start, end = at + b - back, at + b + after
                    if period in open_ and start <= open_[period][1]:
                        open_[period][0] = min(start, open_[period][0])
                        open_[period][1] = max(end, open_[period][1])
                    else:
                        if period in open_:
                            found.append((row, period, *open_[period]))
                        open_[period] = [start, end]
            found += [(row, period, *span) for period, span in open_.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 4)], ["row", "period", "start", "end"])


def joined_runs(fragments: DataFrame) -> DataFrame:
    """Runs of each document row from overlapping fragments: ``row``, ``runs`` (in order of start and period)."""
    in_order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (fragments.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
             .withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    runs = spans.select("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")
    return (runs.where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_EXPONENT * F.col("period")))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs")))


def without_repeats(text: bytes, runs: list[dict]) -> bytes:
    """The words of ``text``, joined by blanks, less those that lie in a run after its first period."""
    words = text.split()
    edge = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edge[run["start"] + run["period"]] += 1
        edge[run["start"] + run["length"]] -= 1
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0)
    return b" ".join(map(words.__getitem__, kept.tolist()))


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row`` and ``collapsed`` for rows of ``row``, ``text`` and ``runs``."""
    for batch in batches:
        at = 0
        for texts in text_slices(text.as_py() for text in batch.column(1)):
            runs = batch.column(2).slice(at, len(texts)).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(
                map(without_repeats, texts, runs), pa.binary())], ["row", "collapsed"])
            at += len(texts)


def periodic_runs(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Runs of every text, and the text without their repeats.

    Returns the columns ``keep`` of every row of ``docs``, with ``runs`` (an array of ``start``,
    ``length``, ``period`` in words, by start, then period; empty if there are none) and
    ``collapsed``: the words joined by blanks, without those that lie in a run after its first
    period; null if the text has no run and so nothing to drop. Null and empty texts have no runs.
    Repeated rows each keep theirs; ``keep`` may hold any names.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)],
                         F.col(f"`{text_col}`").cast("string").cast("binary").alias("text"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in source.schema] + [T.StructField("has_tiles", T.BooleanType())] + list(TILES))
    arrow = to_arrow_schema(schema)
    n_kept = len(source.columns) - 1

    def tile_rows(tiles: list[tuple], rows: pa.RecordBatch) -> pa.RecordBatch:
        row = rows.column(0).take(pa.array([tile[0] for tile in tiles]))
        columns = [pa.array(column, field.type) for column, field in zip(list(zip(*tiles))[1:], list(arrow)[n_kept + 2:])]
        return pa.RecordBatch.from_arrays([row, *[pa.nulls(len(tiles), f.type) for f in list(arrow)[1:n_kept + 2]], *columns], schema=arrow)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with tiles, and the rows of the batch; these have their text only if it has tiles."""
        for batch in batches:
            at = 0
            texts = batch.column(n_kept)
            for held in text_slices(texts[i].as_py() for i in range(len(texts))):
                rows = batch.slice(at, len(held))
                at += len(held)
                tiled, tiles, size = np.zeros(len(held), bool), [], 0
                for tile in tiles_of(held):
                    tiled[tile[0]] = True
                    tiles.append(tile)
                    size += len(tile[-1])
                    if size > SLICE_BYTES:
                        yield tile_rows(tiles, rows)
                        tiles, size = [], 0
                if tiles:
                    yield tile_rows(tiles, rows)
                kept = [rows.column(i).cast(arrow.field(i).type) for i in range(n_kept)]
                text = pa.array([t if has else None for t, has in zip(held, tiled.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*kept, text, pa.array(tiled), *[pa.nulls(len(held), f.type) for f in list(arrow)[n_kept + 2:]]], schema=arrow)

    searched = stored(source.mapInArrow(search, schema), "searched-texts")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = searched.where("octave is not null").select("row", *[f.name for f in TILES]).repartition(parts, "row", "octave", "at")
    runs = stored(joined_runs(tiles.mapInArrow(solve_tiles, "row long, period long, start long, end long")), "runs")
    rows = searched.where("octave is null").drop(*[f.name for f in TILES])
    repeating = rows.where("has_tiles").join(runs, "row")
    collapsed = repeating.select("row", "text", "runs").mapInArrow(collapse, "row long, collapsed binary")
    texts = stored(collapsed.select("row", F.col("collapsed").cast("string")), "collapsed-texts")
    found = rows.drop("text").join(runs.join(texts, "row"), "row", "left")
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)],
                        F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"), "collapsed")


def longest_run(runs: str) -> Column:
    """The run with the greatest length; of several, the one that starts first, then the one with the smaller period."""
    worst_first = F.array_sort(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    best = F.try_element_at(worst_first, F.lit(-1))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))
