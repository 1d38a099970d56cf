"""Places of the elements of a linked list that is spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

LAST_LINKS = 1 << 15  # a list of so many links is walked by one task


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place of every element of a short list, from all its links."""
    after: dict[int, tuple[int, int]] = {}
    for batch in batches:
        after.update(zip(batch.column(0).to_pylist(), zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())))
    elements, places = [], []
    at, place = next(iter(after.keys() - {to for to, _ in after.values()}), None), 0
    while at is not None:
        elements.append(at)
        places.append(place)
        at, gap = after.get(at, (None, 0))
        place += gap
    yield pa.RecordBatch.from_arrays([pa.array(elements, pa.int64()), pa.array(places, pa.int64())], ["element", "place"])


def list_places(links: DataFrame, last_links: int = LAST_LINKS) -> DataFrame:
    """``element`` and ``place`` (from 0) in the list given by ``links``: ``a`` stands right before ``b``.

    Every element but the first and the last must be in two links. Without links there are no elements.

    In each round every element draws a coin, and those with heads after one with tails leave the list:
    about a quarter, never two neighbours. The elements around them are linked, with the distance between
    them. When few links are left, one task numbers them. Then the rounds are undone: who left stands at a
    known distance after an element that stayed. The rounds together move about eight times the list.
    """
    links = stored(links.select("a", "b", F.lit(1).cast("long").alias("gap")), "links")
    left: list[DataFrame] = []
    while links.count() > last_links:
        turn = len(left)

        def leaves(element: str, before: str) -> Column:
            heads = [F.xxhash64(element, F.lit(turn)) % 2 == 0, F.xxhash64(before, F.lit(turn)) % 2 == 0]
            return F.coalesce(heads[0] & ~heads[1], F.lit(False))

        none = F.lit(None).cast("long")
        both = F.array(F.struct(F.col("a").alias("element"), none.alias("before"), none.alias("behind"), F.col("b").alias("after"), F.col("gap").alias("ahead")),
                       F.struct(F.col("b").alias("element"), F.col("a").alias("before"), F.col("gap").alias("behind"), none.alias("after"), none.alias("ahead")))
        elements = stored(links.select(F.inline(both)).groupBy("element").agg(
            *[F.max(c).alias(c) for c in ("before", "behind", "after", "ahead")]).withColumn(
            "leaves", F.col("before").isNotNull() & leaves("element", "before")), "elements")
        left.append(elements.where("leaves").select("element", "before", "behind"))
        bridged = elements.where("leaves").select(F.col("before").alias("a"), F.col("after").alias("b"), (F.col("behind") + F.col("ahead")).alias("gap"))
        kept = elements.where(~F.col("leaves") & ~leaves("after", "element")).select(F.col("element").alias("a"), F.col("after").alias("b"), F.col("ahead").alias("gap"))
        links = stored(bridged.unionAll(kept).where("b is not null"), "links")
    places = stored(links.repartition(1).mapInArrow(walk, "element long, place long"), "places")
    for gone in reversed(left):
        known = places.select(F.col("element").alias("before"), "place")
        back = gone.join(known, "before").select("element", (F.col("place") + F.col("behind")).alias("place"))
        places = stored(places.unionAll(back), "places")
    return places
