"""Near-duplicate documents by SimHash.

A fingerprint has one bit for each bit of the hashes of the text's word shingles: whether more
than half of them have it set. Similar texts get fingerprints that differ in few bits.

To find fingerprints within a radius of r bits, the 64 bits are cut into r + 2 blocks. Two such
fingerprints agree in two blocks at least, so they meet in the bucket of these two. A bucket with
very many fingerprints is cut in the same way by the bits that its fingerprints do not share yet, so
that its rows are copied a fixed number of times, however many there are. Within a
bucket they are compared bit-sliced: one machine word holds the same bit of 64 fingerprints, and
counters built from such words count the differing bits of 64 pairs at once. Words in which all
pairs are beyond the radius are given up early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import component_roots
from tessera.llm.storage import stored
from tessera.llm.words import map_texts
from tessera.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
LARGE_BUCKET = 16_384  # fingerprints; larger buckets are cut into smaller ones
COMPARED_AT_ONCE = 1 << 18
ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
FINGERPRINT = T.StructType([T.StructField("fingerprint", T.LongType())])


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of texts; A to Z are lower-cased, and a text without words gets 0."""
    hashes: list[int] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        words = text.lower().split()
        shingles = (map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words
                    else [b" ".join(words)] if words else [])
        before = len(hashes)
        hashes += [xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles]
        counts[i] = len(hashes) - before
    found = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        values = np.array(hashes, np.uint64)
        starts = (np.cumsum(counts) - counts)[some]
        for bit in range(BITS):
            ones = np.add.reduceat(values >> np.uint64(bit) & np.uint64(1), starts)
            found[some] |= (2 * ones.astype(np.int64) > counts[some]).astype(np.uint64) << np.uint64(bit)
    return found


def with_fingerprints(docs: DataFrame, keep: list[str], text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every row and its ``fingerprint`` as a signed 64-bit integer."""
    def step(texts: list[bytes]) -> dict[str, list]:
        return {"fingerprint": fingerprints(texts, shingle_words).view(np.int64)}

    return map_texts(docs, text_col, keep, FINGERPRINT, step)


def beyond(counters: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose count is above ``radius``; ``counters`` hold its binary digits, lowest first."""
    above, equal = over.copy(), ~over
    for digit in reversed(range(len(counters))):
        if radius >> digit & 1:
            equal &= counters[digit]
        else:
            above |= equal & counters[digit]
            equal &= ~counters[digit]
    return above


def close_pairs(group: np.ndarray, value: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group whose values differ in ``radius`` bits or fewer.

    Rows are sorted by ``group``. Each row is compared with the rows before it in its group; row
    numbers of the pairs are returned block by block.
    """
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[first, len(group)])
    words = -(-sizes // BITS)
    word_start = np.cumsum(words) - words
    of_group = np.repeat(np.arange(len(first)), sizes)
    place = np.arange(len(group)) - first[of_group]
    lane = word_start[of_group] * BITS + place
    row_at = np.zeros(int(words.sum()) * BITS, np.int64)
    row_at[lane] = np.arange(len(group))
    planes = []
    for bit in range(BITS):
        ones = np.zeros(len(row_at), np.uint8)
        ones[lane] = value >> np.uint64(bit) & np.uint64(1)
        planes.append(np.packbits(ones, bitorder="little").view(np.uint64))
    asking = np.flatnonzero(place > 0)
    n_words = place[asking] // BITS + 1
    ends = np.cumsum(n_words)
    for start in range(0, int(ends[-1]) if len(ends) else 0, COMPARED_AT_ONCE):
        job = np.arange(start, min(start + COMPARED_AT_ONCE, int(ends[-1])))
        at = np.searchsorted(ends, job, side="right")
        row, nth = asking[at], job - (ends[at] - n_words[at])
        word = word_start[of_group[row]] + nth
        earlier = (np.uint64(1) << (place[row] % BITS).astype(np.uint64)) - np.uint64(1)
        open_ = np.where(nth == n_words[at] - 1, earlier, ALL)
        counters = [np.zeros(len(job), np.uint64) for _ in range(radius.bit_length())]
        over = np.zeros(len(job), np.uint64)
        for bit in range(BITS):
            carry = planes[bit][word] ^ np.where(value[row] >> np.uint64(bit) & np.uint64(1), ALL, np.uint64(0))
            for counter in counters:
                carried = counter & carry
                counter ^= carry
                carry = carried
            over |= carry
            if bit % 8 == 7:
                close = open_ & ~beyond(counters, over, radius)
                alive = close != 0
                if not alive.all():
                    row, word, open_, over, close = (x[alive] for x in (row, word, open_, over, close))
                    counters = [c[alive] for c in counters]
        if len(row):
            which, bit = np.nonzero(np.unpackbits(close.view(np.uint8), bitorder="little").reshape(-1, BITS))
            yield row[which], row_at[word[which] * BITS + bit]


def compare_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Close pairs of each bucket. Rows come sorted by bucket; a bucket that goes on in the next
    batch waits for it."""
    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        bucket, value = (rows.column(c).to_numpy() for c in ("bucket", "fingerprint"))
        if len(value):
            for a, b in close_pairs(bucket, value.view(np.uint64), radius):
                yield pa.RecordBatch.from_arrays([pa.array(value[a]), pa.array(value[b])], ["a", "b"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1]))
        if cut or waiting and waiting[-1].column("bucket")[-1].as_py() != bucket[-1]:
            yield from pairs(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from pairs(pa.Table.from_batches(waiting))


def finer_masks(mask: int, radius: int) -> list[int]:
    """``mask`` with two of ``radius`` + 2 blocks of the bits that it lacks, in every way to choose them."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    edges = [len(free) * i // (radius + 2) for i in range(radius + 3)]
    blocks = [sum(1 << bit for bit in free[start:end]) for start, end in zip(edges, edges[1:])]
    return [mask | a | b for a, b in combinations(blocks, 2)]


def in_buckets(rows: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """``fingerprint``, ``mask`` and ``bucket`` of every row, once for each finer mask of its ``mask``.

    Fingerprints of a bucket agree in all bits of its mask. ``masks`` are those that occur in ``rows``.
    """
    def long(mask: int) -> Column:
        return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long")

    finer = F.create_map(*[part for m in masks for part in (
        F.lit(m).cast("long"), F.array(*map(long, finer_masks(m % (1 << BITS), radius))))])
    return rows.select("fingerprint", F.explode(F.element_at(finer, F.col("mask"))).alias("mask")).withColumn(
        "bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in ``radius`` bits or fewer.

    ``distinct`` has the column ``fingerprint`` without repeats. A pair may appear more than
    once. Buckets of more than ``LARGE_BUCKET`` fingerprints are cut again until none is left; with
    every cut fewer bits can differ, which bounds how many distinct fingerprints a bucket can have.
    """
    keyed = in_buckets(distinct.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], radius)
    ready = []
    while True:
        shared = stored(keyed.groupBy("bucket", "mask").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
        large = (F.col("n") > LARGE_BUCKET) & (F.bit_count("mask") <= BITS - radius - 2)
        ready.append(keyed.join(shared.where(~large).select("bucket"), "bucket").select("bucket", "fingerprint"))
        masks = [r.mask for r in shared.where(large).select("mask").distinct().collect()]
        if not masks:
            break
        crowded = keyed.join(shared.where(large).select("bucket"), "bucket").select("fingerprint", "mask")
        # Two masks can have a finer one in common.
        keyed = stored(in_buckets(crowded, masks, radius).distinct(), "large-buckets")
    sorted_rows = reduce(DataFrame.unionByName, ready).repartition("bucket").sortWithinPartitions("bucket")
    return sorted_rows.mapInArrow(lambda batches: compare_buckets(batches, radius), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The group of every document: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that chains of close fingerprints lead to.

    Null and empty texts have fingerprint 0 and are linked like any other. Rows with the same id
    each give a row. Exact copies share a fingerprint and are compared once.
    """
    rows = stored(with_fingerprints(docs, [id_col], text_col, shingle_words).withColumnRenamed(id_col, "id"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    rooted = stored(rooted, "rooted")
    firsts = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    members = stored(rooted.join(firsts, "root").select("fingerprint", "component_id"), "members")
    return rows.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that share an id are one document and stay or go together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
    copies = stored(groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy_id")).distinct(), "copies")
    return docs.join(copies, docs[id_col] == copies["copy_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
