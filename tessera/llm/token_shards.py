"""Token ids of a corpus in compressed, searchable shard files.

A shard holds the ids of consecutive documents as a wavelet matrix. Its first bit plane has the
highest bit of every id in text order. Each further plane has the next bit, after the ids whose bit
was 0 in the plane before have moved to the front, in unchanged order. By counting the ones before a
place in each plane (rank), one can read any id or count an id up to any place; by looking up the
n-th one or zero (select), one can list where an id stands. All of that works on the planes, without
unpacking the ids. Equal ids come to lie next to each other in the lower planes, so these compress well.

File format, numbers as little-endian 64-bit integers: the eight bytes of ``MAGIC``; the shard's part and place
in the part; number of ids; number of planes; size of the document table, packed and plain; for each
plane its number of zeros and its packed size. Then follow the document table (an Arrow stream with
the columns ``id`` and ``n_tokens``) and the planes (64 places a word, lowest bit first), each packed
with zstd, and a line feed.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.word_bpe import SHORT_WAY, byte_letters, latin_pieces
from tessera.llm.words import SLICE_BYTES, map_texts, text_runs
from tessera.session import fresh_path
from tessera.sources.tables import read_table

MAGIC = b"TOKWAVE1"
SHARD_TOKENS = 1 << 22
END_ID = 2
PIECES_AT_ONCE = 2000
CACHED_PIECES = 1_000_000
# Ids that are moved together between planes; their places fit a processor's cache.
NEAR = 1 << 16
ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])


class Plane:
    """One bit for each place, with rank and select."""

    def __init__(self, words: np.ndarray, size: int, zeros: int):
        self.words, self.size, self.zeros = words, size, zeros
        self.ones_before = np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)]

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(-(-len(bits) // 64) + 1, "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        return cls(words, len(bits), len(bits) - int(np.count_nonzero(bits)))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def bit(self, places: np.ndarray) -> np.ndarray:
        return (self.words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, places: np.ndarray) -> np.ndarray:
        """Number of ones before each place."""
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.ones_before[places >> 6] + np.bitwise_count(self.words[places >> 6] & below)

    def select(self, nth: np.ndarray, bit: int) -> np.ndarray:
        """Place of the nth one or zero, counted from 0."""
        before = self.ones_before if bit else np.arange(len(self.ones_before)) * 64 - self.ones_before
        word = np.searchsorted(before, nth, side="right") - 1
        found = np.unpackbits(self.words[word].view(np.uint8), bitorder="little").reshape(-1, 64) == bit
        return word * 64 + np.argmax(np.cumsum(found, axis=1) == (nth - before[word] + 1)[:, None], axis=1)


class WaveletMatrix:
    """A sequence of ids as bit planes, highest bit first."""

    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, size = [], len(ids)
        for shift in reversed(range(int(ids.max()).bit_length() if size else 0)):
            bits = (ids & ids.dtype.type(1 << shift)).astype(bool)
            planes.append(Plane.of(bits))
            ids = np.concatenate([ids[i:i + NEAR].take(np.flatnonzero(side[i:i + NEAR]))
                                  for side in (~bits, bits) for i in range(0, size, NEAR)])
        return cls(size, planes)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            bits, moved = plane.bits(), ids
            ids, at = np.empty_like(moved), 0
            for side, high in ((~bits, 0), (bits, 1 << shift)):
                for i in range(0, self.size, NEAR):
                    places = np.flatnonzero(side[i:i + NEAR])
                    ids[i:i + NEAR][places] = moved[at:at + len(places)] | ids.dtype.type(high)
                    at += len(places)
        return ids.astype("<u4")

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at some places."""
        ids = np.zeros(len(places), np.int64)
        for plane in self.planes:
            bit, ones = plane.bit(places), plane.rank(places)
            ids = ids << 1 | bit
            places = np.where(bit, plane.zeros + ones, places - ones)
        return ids

    def span(self, token: int, before: int) -> tuple[int, int]:
        """Where the occurrences of an id before a place stand after the last plane: first, and one after the last."""
        if token >> len(self.planes):
            return 0, 0
        ends = np.array([0, before])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(ends)
            ends = plane.zeros + ones if token >> shift & 1 else ends - ones
        return int(ends[0]), int(ends[1])

    def count(self, token: int, before: int | None = None) -> int:
        """How often an id occurs, in all or before a place."""
        first, end = self.span(token, self.size if before is None else before)
        return end - first

    def find(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        places = np.arange(*self.span(token, self.size))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            places = plane.select(places - plane.zeros * bit, bit)
        return places


def pack_shard(part: int, nth: int, docs: pa.RecordBatch, ids: np.ndarray) -> bytes:
    """One shard file, without the line feed at its end."""
    matrix = WaveletMatrix.of(ids)
    table = pa.BufferOutputStream()
    with pa.ipc.new_stream(table, docs.schema) as stream:
        stream.write_batch(docs)
    plain = table.getvalue()
    packed = [pa.compress(part, "zstd", asbytes=True) for part in (plain, *(plane.words.tobytes() for plane in matrix.planes))]
    sizes = [n for plane, part in zip(matrix.planes, packed[1:]) for n in (plane.zeros, len(part))]
    head = np.array([part, nth, len(ids), len(matrix.planes), len(packed[0]), plain.size, *sizes], "<i8")
    return b"".join([MAGIC, head.tobytes(), *packed])


class Shard:
    """A shard file read back. ``part`` and ``nth`` give its place among the others."""

    def __init__(self, content: pa.Buffer):
        if content[:8].to_pybytes() != MAGIC:
            raise ValueError("not a token shard")
        self.part, self.nth, size, n_planes, docs, plain = np.frombuffer(content[8:56], "<i8").tolist()
        sizes = np.frombuffer(content[56:56 + 16 * n_planes], "<i8").reshape(-1, 2).tolist()
        at = 56 + 16 * n_planes
        self.docs = pa.ipc.open_stream(pa.decompress(content[at:at + docs], plain, "zstd")).read_next_batch()
        at += docs
        planes = []
        for zeros, packed in sizes:
            words = pa.decompress(content[at:at + packed], 8 * (-(-size // 64) + 1), "zstd")
            planes.append(Plane(np.frombuffer(words, "<u8"), size, zeros))
            at += packed
        self.matrix = WaveletMatrix(size, planes)
        self.ends = np.cumsum(self.docs.column("n_tokens").to_numpy())


class WordIds:
    """Token ids by a tokenizer file (its JSON text) that splits at white space.

    Texts are cut into the pieces that the file splits them into first; those of other than Latin script, into
    words. The tokenizers library encodes many new pieces at once, with a special token between them.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.library = None

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def build(self) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(self.definition)
        self.library = Tokenizer.from_str(self.definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.short_way = all(rules[name] == value for name, value in SHORT_WAY.items())
        self.marks = {t["content"]: t["id"] for t in rules["added_tokens"]}
        # For pieces of the short way: they are normalised and split already, and come in byte letters.
        self.merger = Tokenizer.from_str(json.dumps(rules | {name: None for name in ("normalizer", "pre_tokenizer", "truncation", "padding")}))
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.width = "<u2" if self.library.get_vocab_size() < 1 << 16 else "<u4"
        self.clear()

    def ids(self, text: str, ready: bool = False) -> np.ndarray:
        """Ids of a text, or of ``ready`` pieces of the short way with special tokens between them."""
        library, text = (self.merger, text.encode().decode("latin-1").translate(self.letters)) if ready else (self.library, text)
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.width)

    def split(self, text: bytes) -> tuple[list[str], bool]:
        """Pieces of a text, and whether they come by the short way."""
        words = text.decode()
        marked = any(mark in words for mark in self.marks)
        if self.short_way and not marked and (pieces := latin_pieces(words)) is not None:
            return pieces, True
        return [word.decode() for word in text.split()], False

    def clear(self) -> None:
        """Forget all pieces. Each has a number, in the order in which they are met; ``starts`` and ``sizes`` tell where the
        ids of a number stand in ``known``."""
        self.numbers: defaultdict[str, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.known = np.zeros(0, self.width)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def learn(self, new: list[str], ready: bool) -> None:
        """Encode the pieces with the next numbers; ``ready`` if all are pieces of the short way."""
        together = " ".join(new)
        alone = np.full(len(new), not self.marks)
        if any(mark in together for mark in self.marks):
            alone = np.array([any(mark in piece for mark in self.marks) for piece in new])
        sizes, parts = np.zeros(len(new), np.int64), []
        for i in np.flatnonzero(alone):
            parts.append(self.ids(new[i]))
            sizes[i] = len(parts[-1])
        others = np.flatnonzero(~alone)
        for i in range(0, len(others), PIECES_AT_ONCE):
            mark, mark_id = next(iter(self.marks.items()))
            some = others[i:i + PIECES_AT_ONCE]
            ids = self.ids(mark.join([new[j] for j in some]), ready)
            ends = np.r_[-1, np.flatnonzero(ids == mark_id), len(ids)]
            if len(ends) != len(some) + 1:
                raise ValueError("the tokenizer does not keep its special tokens apart")
            parts.append(ids[ids != mark_id])
            sizes[some] = np.diff(ends) - 1
        order = np.r_[np.flatnonzero(alone), others]
        starts = np.zeros(len(new), np.int64)
        starts[order] = len(self.known) + np.cumsum(sizes[order]) - sizes[order]
        self.known = np.concatenate([self.known, *parts])
        self.starts, self.sizes = np.r_[self.starts, starts], np.r_[self.sizes, sizes]

    def joined(self, texts: Iterable[bytes]) -> list[bytes]:
        split = list(map(self.split, texts))
        if len(self.numbers) > CACHED_PIECES:
            self.clear()
        numbers = [np.zeros(0, np.int64)] * len(split)
        for ready in (True, False):
            met = len(self.numbers)
            for i, (pieces, short) in enumerate(split):
                if short is ready:
                    numbers[i] = np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces))
            if len(self.numbers) > met:
                self.learn(list(islice(self.numbers, met, None)), ready)
        pieces = np.concatenate([np.zeros(0, np.int64), *numbers])
        sizes = self.sizes[pieces]
        ends = np.r_[0, np.cumsum(sizes)]
        content = self.known[np.repeat(self.starts[pieces] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        borders = (ends[np.cumsum([0, *map(len, numbers)])] * self.known.itemsize).tolist()
        return [content[start:end] for start, end in pairwise(borders)]

    def encode(self, texts: list[bytes], end_id: int) -> dict[str, list]:
        """Number of ids and ids (16 bits each if they fit, else 32) of whole texts, each followed by
        ``end_id``. A single text is encoded in runs, as it may be very long."""
        if self.library is None:
            self.build()
        if len(texts) == 1:
            ids = [b"".join(self.joined([run])[0] for run in text_runs(texts[0]))]
        else:
            ids = self.joined(texts)
        end = np.array([end_id], self.width).tobytes()
        return {"n_tokens": [len(i) // len(end) + 1 for i in ids], "token_ids": [i + end for i in ids]}


def load_word_ids(path: str | None = None) -> WordIds:
    """The encoder of a tokenizer file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return WordIds(file.read())


def write_token_shards(docs: DataFrame, target: str, encoder: WordIds, end_id: int = END_ID, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of all texts, each followed by ``end_id``, to shards in the new folder ``target``.

    Documents are in ascending order of their id, null first; rows with equal ids follow each other in
    any order. A null or empty text has the end id only. A shard is closed when it has
    ``shard_tokens`` ids; a document is never divided.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    # Stored, as the texts would be encoded twice otherwise: to find the ranges, and to fill them.
    encoded = stored(map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", ["id"], ENCODED,
                              lambda texts: shared.value.encode(texts, end_id)), "encoded")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, held, size = TaskContext.get().partitionId(), 0, [], 0

        def shard() -> pa.RecordBatch:
            packed = b"".join(value.as_buffer() for rows in held for value in rows.column("token_ids"))
            ids = np.frombuffer(packed, f"<u{len(packed) // size}")
            table = pa.Table.from_batches(held).select(["id", "n_tokens"]).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([pa.array([pack_shard(part, nth, table, ids)], pa.binary())], ["shard"])

        for batch in batches:
            start = 0
            for i, n_tokens in enumerate(batch.column("n_tokens").to_pylist()):
                size += n_tokens
                if size >= shard_tokens:
                    held.append(batch.slice(start, i + 1 - start))
                    yield shard()
                    nth, held, size, start = nth + 1, [], 0, i + 1
            if start < batch.num_rows:
                held.append(batch.slice(start))
        if held:
            yield shard()

    shards = encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(build, "shard binary")
    shards.select(F.col("shard").cast("string")).write.option("maxRecordsPerFile", 1).text(target)


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """Content of the shards in ``folder``, one row each."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder).where("length > 0").select("content")


def read_token_shards(spark: SparkSession, folder: str, id_type: str = "long") -> DataFrame:
    """All documents of the shards in ``folder``: ``part`` and ``nth`` (the shard), ``id``, ``first`` (number of
    ids before it in the shard), ``n_tokens`` and ``token_ids`` (little-endian 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_buffer())
                ids = shard.matrix.ids().tobytes()
                firsts = np.r_[0, shard.ends]
                start = 0
                while start < len(shard.ends):
                    end = max(start + 1, int(np.searchsorted(firsts, firsts[start] + SLICE_BYTES // 4, side="right")) - 1)
                    docs = shard.docs.slice(start, end - start)
                    values = [ids[4 * a:4 * b] for a, b in zip(firsts[start:end].tolist(), firsts[start + 1:end + 1].tolist())]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(values), shard.part)), pa.array(np.full(len(values), shard.nth)), docs.column("id"),
                        pa.array(firsts[start:end]), docs.column("n_tokens"), pa.array(values, pa.binary())],
                        ["part", "nth", "id", "first", "n_tokens", "token_ids"])
                    start = end

    return shard_files(spark, folder).mapInArrow(read, f"part long, nth long, id {id_type}, first long, n_tokens long, token_ids binary")


def find_token(spark: SparkSession, folder: str, token: int, id_type: str = "long") -> DataFrame:
    """Every occurrence of a token id in the shards of ``folder``: ``id`` of the document and ``place`` in it."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                shard = Shard(content.as_buffer())
                places = shard.matrix.find(token)
                doc = np.searchsorted(shard.ends, places, side="right")
                yield pa.RecordBatch.from_arrays(
                    [shard.docs.column("id").take(pa.array(doc)), pa.array(places - np.r_[0, shard.ends][doc])], ["id", "place"])

    return shard_files(spark, folder).mapInArrow(find, f"id {id_type}, place long")


def count_tokens(spark: SparkSession, folder: str, tokens: list[int]) -> DataFrame:
    """How often each of some token ids occurs in the shards of ``folder``: ``token``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                matrix = Shard(content.as_buffer()).matrix
                yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(map(matrix.count, tokens), pa.int64())], ["token", "n"])

    return shard_files(spark, folder).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def document_token_shards(spark: SparkSession, root: str, target: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ``target`` (default: a new folder in the work folder), and
    list each document as read back: where its ids start in the corpus, their number and checksum."""
    target = target or fresh_path(spark, "token-shards")
    write_token_shards(read_table(spark, root, "documents"), target, load_word_ids(tokenizer))
    docs = stored(read_token_shards(spark, target).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"), "read-shards")
    shards = docs.groupBy("part", "nth").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1))
    shards = stored(shards.select("part", "nth", F.coalesce(before, F.lit(0)).alias("before")), "shard-starts")
    return docs.join(shards, ["part", "nth"]).select(
        F.col("id").alias("doc_id"), (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
