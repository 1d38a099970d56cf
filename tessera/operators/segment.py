"""Finding the words of texts written without spaces, and cutting the texts into them.

A string of characters counts as a word if the characters keep company more than chance has it (their mutual
information pays for listing the string) and if what stands beside it varies. Texts are then cut along the
cheapest path, where a word costs the bits that its frequency gives it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A run of Han characters side by side, or a run of ASCII letters and digits, which is a word as it is.
RUN_PATTERN = r"\p{IsHan}+|[A-Za-z0-9]+"
LONGEST = 4
# Bits that listing a word takes for each of its characters, and the least bits of variety on either side of it.
LISTING = 16
VARIETY = 1.0
REFINEMENTS = 2
# The word list goes to every task, so only this many words are kept, those that save the most.
MAX_WORDS = 1 << 20
# Bits of a character's code, and how many such codes a 64-bit number holds.
CODE_BITS, IN_NUMBER = 21, 3


def string_starts(runs: DataFrame, width: int) -> DataFrame:
    """For each character of ``runs`` (``run, n``), the ``width`` characters from there on, zero past the end of the run:
    ``codes``, three characters in each number, ``n``, and ``n_first``, which is ``n`` at the start of a run and else zero."""
    numbers = -(-width // IN_NUMBER)
    fields = [f"c{i}" for i in range(numbers)]

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gap = batch.column(0).to_pylist(), "\0" * numbers * IN_NUMBER
            codes = np.frombuffer((gap + gap.join(texts) + gap).encode("utf-32-le"), "<u4").astype(np.int64)
            at = np.flatnonzero(codes)
            n = np.repeat(batch.column(1).to_numpy(), list(map(len, texts)))
            # Characters past the width are cut off, so that equal strings have equal numbers.
            chars = [codes[at + i] if i < width else np.zeros_like(at) for i in range(numbers * IN_NUMBER)]
            packed = [sum(chars[i + j] << CODE_BITS * (IN_NUMBER - 1 - j) for j in range(IN_NUMBER)) for i in range(0, len(chars), IN_NUMBER)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, [*packed, n, n * (codes[at - 1] == 0)])), [*fields, "n", "n_first"])

    found = runs.select("run", F.col("n").cast("long")).mapInArrow(start, ", ".join(f"{c} long" for c in [*fields, "n", "n_first"]))
    # Strings with the same first two characters meet in one task, in order.
    return found.repartition(F.shiftright("c0", CODE_BITS)).sortWithinPartitions(*fields)


def count_strings(runs: DataFrame, longest: int, least: int = 1) -> DataFrame:
    """How often each string of up to ``longest`` characters stands in ``runs`` (``run, n``), and how often at the start
    and at the end of a run: ``word, n, n_first, n_last``. Strings of several characters are left out if they stand less
    than ``least`` times. The places where strings start are sorted, so that equal strings come to lie together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *packed, n, n_first = [column.to_numpy() for column in batch.columns]
            if not len(n):
                continue
            chars = [column >> CODE_BITS * (IN_NUMBER - 1 - j) & (1 << CODE_BITS) - 1 for column in packed for j in range(IN_NUMBER)]
            new = np.zeros(len(n), bool)
            new[0] = True
            for size in range(1, longest + 1):
                new[1:] |= chars[size - 1][1:] != chars[size - 1][:-1]
                at = np.flatnonzero(new)
                sums = [np.add.reduceat(c, at) for c in (n, n_first, n * (chars[size] == 0))]
                kept = sums[0] >= (least if size > 1 else 1)
                kept[[0, -1]] = True  # these may go on in the batches beside this one
                kept &= chars[size - 1][at] > 0
                text = np.stack([c[at[kept]] for c in chars[:size]], axis=1).astype("<u4").tobytes().decode("utf-32-le")
                words = pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string())
                yield pa.RecordBatch.from_arrays([words, *[pa.array(c[kept]) for c in sums]], ["word", "n", "n_first", "n_last"])

    counts = string_starts(runs, longest + 1).mapInArrow(count, "word string, n long, n_first long, n_last long")
    summed = counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "n_first", "n_last")])
    return summed.where((F.col("n") >= least) | (F.length("word") == 1))


def paying_words(counts: DataFrame, total: int) -> DataFrame:
    """Single characters, and the longer words of ``counts`` that save more bits than their listing takes, compared with
    writing their characters one by one: the columns of ``counts`` and ``saved``. ``total`` is what shares are taken of."""
    singles = counts.where(F.length("word") == 1)
    alone = singles.select(F.col("word").alias("symbol"), F.col("n").alias("n_alone"))
    longer = counts.where((F.length("word") > 1) & (F.col("n") > 1)).withColumn("symbol", F.explode(F.split("word", "")))
    # One row for each character of the script, so this side is small whatever the texts.
    apart = longer.join(F.broadcast(alone), "symbol", "left").groupBy(*counts.columns).agg(
        F.sum(F.log2(F.lit(total) / F.coalesce("n_alone", F.lit(1)))).alias("bits"))
    saved = F.col("n") * (F.col("bits") - F.log2(F.lit(total) / F.col("n"))) - LISTING * F.length("word")
    return apart.select(*counts.columns, saved.alias("saved")).where("saved > 0").unionByName(singles.withColumn("saved", F.lit(math.inf)))


def varied_words(words: DataFrame, counts: DataFrame, variety: float) -> DataFrame:
    """``words`` without those whose neighbours on one side vary by less than ``variety`` bits, such as pieces of a longer
    word. The strings one character longer in ``counts`` tell the neighbours; those that stand once add nothing to the
    sums and may be missing. An end of a run is a neighbour too."""
    size, part = F.length("word"), F.col("n") * F.log2("n")
    sides = {"left": F.col("word").substr(F.lit(2), size), "right": F.col("word").substr(F.lit(1), size - 1)}
    beside = counts.where((size > 2) & (F.col("n") > 1)).select(part.alias("part"), F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), inner.alias("word")) for side, inner in sides.items()])).alias("of"))
    sums = [F.sum(F.when(F.col("of.side") == side, F.col("part"))).alias(side) for side in sides]
    joined = words.join(beside.groupBy("of.word").agg(*sums), "word", "left")

    def bits(side: str, ends: Column) -> Column:
        return F.log2("n") - (F.coalesce(side, F.lit(0.0)) + F.when(ends > 0, ends * F.log2(ends)).otherwise(0.0)) / F.col("n")

    varied = (bits("left", F.col("n_first")) >= variety) & (bits("right", F.col("n_last")) >= variety)
    return joined.where((size == 1) | varied).select(*words.columns)


def text_runs(text: str) -> Column:
    """Array of the runs of ``text`` in text order."""
    return F.regexp_extract_all(text, F.lit(RUN_PATTERN), F.lit(0))


def shared_words(spark: SparkSession, counts: dict[str, int]) -> Broadcast:
    """What ``cheapest_cut`` needs of a word list, for all tasks."""
    bits, unlisted = word_bits(counts, sum(counts.values()) or 1)
    return spark.sparkContext.broadcast((bits, max(map(len, bits), default=1), unlisted))


def cut_rows(rows: DataFrame, column: str, counts: dict[str, int]) -> DataFrame:
    """``rows`` with the runs in the array ``column`` cut into words, by a word list with
    the ``counts`` of its words."""
    shared, at = shared_words(rows.sparkSession, counts), rows.columns.index(column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared.value
        for batch in batches:
            texts = [runs and [word for run in runs for word in cheapest_cut(run, *words)] for runs in batch.column(at).to_pylist()]
            yield batch.set_column(at, column, pa.array(texts, batch.schema.field(at).type))

    return rows.mapInArrow(cut, rows.schema)


def count_words(runs: DataFrame, counts: dict[str, int]) -> dict[str, int]:
    """How often each word stands in ``runs`` (``run, n``) when they are cut by a word list with the ``counts`` of its words."""
    shared = shared_words(runs.sparkSession, counts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, found = shared.value, Counter()
        for batch in batches:
            for run, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word in cheapest_cut(run, *words):
                    found[word] += n
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return collected(runs.select("run", "n").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def cheapest_cut(run: str, bits: dict[str, float], longest: int, unlisted: float) -> list[str]:
    """``run`` as the words of the lowest total ``bits``; a single character that is not listed costs ``unlisted``.
    Letters and digits stay together, in lower case."""
    if run.isascii():
        return [run.lower()]
    costs, sizes = [0.0], [0]
    for end in range(1, len(run) + 1):
        best, chosen = costs[end - 1] + bits.get(run[end - 1], unlisted), 1
        for size in range(2, min(longest, end) + 1):
            price = bits.get(run[end - size:end])
            if price is not None and costs[end - size] + price < best:
                best, chosen = costs[end - size] + price, size
        costs.append(best)
        sizes.append(chosen)
    words, end = [], len(run)
    while end:
        words.append(run[end - sizes[end]:end])
        end -= sizes[end]
    return words[::-1]


def collected(words: DataFrame) -> dict[str, int]:
    rows = words.select("word", "n").toArrow()
    return dict(zip(rows.column("word").to_pylist(), rows.column("n").to_pylist()))


def word_bits(counts: dict[str, int], total: int) -> tuple[dict[str, float], float]:
    """Bits of each word and of a character that is not listed."""
    return {word: math.log2(total / n) for word, n in counts.items()}, math.log2(total) + LISTING


def own_words(counts: dict[str, int], total: int) -> dict[str, int]:
    """``counts`` without words that no longer pay for their listing when they are written as other listed words,
    such as two words that only happen to meet often."""
    bits, unlisted = word_bits(counts, total)

    def saved(word: str) -> float:
        parts = cheapest_cut(word, bits, len(word) - 1, unlisted)
        return counts[word] * (sum(bits.get(part, unlisted) for part in parts) - bits[word]) - LISTING * len(word)

    return {word: n for word, n in counts.items() if len(word) == 1 or saved(word) > 0}


def learn_words(texts: DataFrame, text: str, refinements: int = REFINEMENTS, max_words: int = MAX_WORDS) -> dict[str, int]:
    """The words of Han characters in the column ``text``, with their counts.

    The first list comes from counts of all short strings. Each refinement cuts the texts by the list, counts again and
    leaves out words that no longer pay. Equal runs are cut once.
    """
    found = texts.select(F.explode(text_runs(text)).alias("run")).where(~F.col("run").rlike("^[A-Za-z0-9]"))
    runs = found.groupBy("run").agg(F.count(F.lit(1)).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    # Read for the words, for their characters and for their neighbours. Most strings stand once, and say nothing.
    strings = count_strings(runs, LONGEST + 1, least=2).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = runs.agg(F.sum(F.col("n") * F.length("run"))).first()[0] or 1
        candidates = varied_words(paying_words(strings.where(F.length("word") <= LONGEST), total), strings, VARIETY)
        words = own_words(collected(candidates.orderBy(F.col("saved").desc(), "word").limit(max_words)), total)
        for _ in range(refinements):
            counts = count_words(runs, words)
            words = own_words(counts, sum(counts.values()) or 1)
        return words
    finally:
        strings.unpersist()
        runs.unpersist()
