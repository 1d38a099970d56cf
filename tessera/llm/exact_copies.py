"""Exact copies of documents by composable fingerprints.

A text is hashed in chunks. The hash of a chunk is a polynomial in its bytes, so the hashes of
two neighbours combine into that of both: the left one is shifted by the length of the right one
(multiplied by the base to that power) and added. The order in which chunks are hashed does not
matter, and the chunks of a very long text are dealt out to several tasks.

Equal fingerprints only propose copies. The texts are then compared chunk by chunk with the one
that is to stay, and a text that differs somewhere is grouped by its SHA-256 digest instead.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.words import map_texts
from tessera.sources.tables import read_table

CHUNK_BYTES = 1 << 16
LONG_BYTES = 16 << 20  # the chunks of longer texts are hashed as rows of their own
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_245, 1_566_083_941)
KEYS = ["n_bytes", "hash_a", "hash_b"]
HASHED = T.StructType([*(T.StructField(k, T.LongType()) for k in KEYS), T.StructField("text_sha256", T.StringType())])
CHUNK_HASHED = T.StructType([T.StructField(k, T.LongType()) for k in ("n_bytes", "hash_a", "hash_b", "shift_a", "shift_b")])


def powers(base: int, prime: int, size: int) -> np.ndarray:
    """``base`` to the powers ``size`` - 1 down to 0, modulo ``prime``."""
    found = np.ones(1, np.int64)
    while len(found) < size:
        found = np.concatenate([found * pow(base, len(found), prime) % prime, found])
    return found[len(found) - size:]


POWERS = [powers(base, prime, CHUNK_BYTES) for base, prime in zip(BASES, PRIMES)]


def chunk_hash(chunk: bytes, which: int) -> int:
    """Polynomial hash of one chunk of at most ``CHUNK_BYTES`` bytes. Bytes count from 1, so that
    leading zeros matter."""
    values = np.frombuffer(chunk, np.uint8).astype(np.int64) + 1
    return int(np.dot(values, POWERS[which][CHUNK_BYTES - len(values):]) % PRIMES[which])


def combine(left: int, right: int, right_bytes: int, which: int) -> int:
    """Hash of two neighbouring pieces of text from their own hashes."""
    return (left * pow(BASES[which], right_bytes, PRIMES[which]) + right) % PRIMES[which]


def fingerprint(text: bytes, which: int) -> int:
    total = 0
    for start in range(0, len(text), CHUNK_BYTES):
        chunk = text[start:start + CHUNK_BYTES]
        total = combine(total, chunk_hash(chunk, which), len(chunk), which)
    return total


def hashed(texts: list[bytes]) -> dict[str, list]:
    return {
        "n_bytes": list(map(len, texts)),
        "hash_a": [fingerprint(t, 0) for t in texts],
        "hash_b": [fingerprint(t, 1) for t in texts],
        "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts],
    }


def hashed_chunks(chunks: list[bytes]) -> dict[str, list]:
    """Hashes of chunks, and the factors that shift what stands before them."""
    return {
        "n_bytes": list(map(len, chunks)),
        "hash_a": [chunk_hash(c, 0) for c in chunks],
        "hash_b": [chunk_hash(c, 1) for c in chunks],
        "shift_a": [pow(BASES[0], len(c), PRIMES[0]) for c in chunks],
        "shift_b": [pow(BASES[1], len(c), PRIMES[1]) for c in chunks],
    }


def chunks_of(text: str) -> Column:
    """Chunks of a binary column, in order; the last one can be empty."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / CHUNK_BYTES).cast("int")),
                       lambda i: F.substring(F.col(text), i * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))


def long_text_hashes(docs: DataFrame) -> DataFrame:
    """``id`` and the fields of ``HASHED`` for every row of ``docs`` (``id`` and ``text``), with the
    chunks of each text hashed by different tasks and combined in their order."""
    # The digest is taken before the text is cut, once for all its chunks.
    whole = docs.select("id", F.col("text").cast("binary").alias("bytes")).withColumn("text_sha256", F.sha2("bytes", 256))
    cut = whole.select("id", "text_sha256", F.posexplode(chunks_of("bytes")).alias("place", "chunk")).repartition("id", "text_sha256", "place")
    chunks = map_texts(cut, "chunk", ["id", "text_sha256", "place"], CHUNK_HASHED, hashed_chunks)
    # Rows that repeat an id and its text have equal chunks, which count once.
    texts = chunks.groupBy("id", "text_sha256").agg(
        F.sort_array(F.collect_set(F.struct("place", *CHUNK_HASHED.names))).alias("chunks"), F.count_if(F.col("place") == 0).alias("rows"))

    def total(which: int, name: str) -> Column:
        return F.aggregate("chunks", F.lit(0).cast("long"),
                           lambda left, chunk: (left * chunk[f"shift_{name}"] + chunk[f"hash_{name}"]) % PRIMES[which])

    n_bytes = F.aggregate("chunks", F.lit(0).cast("long"), lambda left, chunk: left + chunk["n_bytes"])
    return (texts.select("id", n_bytes.alias("n_bytes"), total(0, "a").alias("hash_a"), total(1, "b").alias("hash_b"), "text_sha256",
                         F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col"))


def differing_texts(docs: DataFrame, proposed: DataFrame) -> DataFrame:
    """Rows of ``proposed`` whose text is not that of the row that is to stay.

    ``docs`` has ``id`` and ``text``; ``proposed`` has ``id``, ``text_sha256`` and ``stays``. Texts
    are cut into chunks, and chunks at the same place are compared; equal lengths are given.
    """
    cut = (docs.select("id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes")).join(proposed, "id")
           .select("id", "text_sha256", "stays", F.posexplode(chunks_of("bytes")).alias("place", "chunk")))
    cut = stored(cut, "chunks")
    standing = cut.where("id = stays").select("stays", "place", F.col("chunk").alias("standing"))
    return cut.join(standing, ["stays", "place"]).where("chunk != standing").select("id", "text_sha256").distinct()


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row with the group of equal texts that it belongs to.

    Columns: ``id_col``, ``keep_id`` (the largest id of the group, whose row stays),
    ``group_size`` (rows), ``kept`` and ``text_sha256``. Null counts as an empty text; nothing else
    is changed before comparing. Ids are expected to be unique: rows that repeat an id and its text
    are counted and kept alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.octet_length("text"), F.lit(0)) > LONG_BYTES
    rows = stored(map_texts(texts.where(~is_long), "text", ["id"], HASHED, hashed).unionByName(long_text_hashes(texts.where(is_long))), "text-hashes")
    groups = stored(rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("stays")).where("n > 1"), "proposed-groups")
    proposed = stored(rows.join(groups, KEYS).select("id", "text_sha256", "stays"), "proposed-copies")
    other = stored(differing_texts(texts, proposed), "differing-texts").withColumn("apart", F.col("text_sha256"))
    settled = stored(rows.join(other, ["id", "text_sha256"], "left").withColumn("apart", F.coalesce("apart", F.lit(""))), "settled")
    sizes = stored(settled.groupBy(*KEYS, "apart").agg(F.count(F.lit(1)).alias("group_size"), F.max("id").alias("keep_id")), "copy-groups")
    return settled.join(sizes, [*KEYS, "apart"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group of exact copies of every document, and whether it stays."""
    return copy_groups(read_table(spark, root, "documents"))
