"""Dropping lines that recur across documents, such as banners, licences and footers.

Recurring lines often differ in a field: a date, a number, a name. As in log parsing, lines are
sorted into the leaves of a tree of fixed depth, by their number of tokens and their leading
tokens. Within a leaf, the tokens of a line are ranked by how many texts have them at the same
place: the fixed tokens of its template come first, the values of variable fields last. Where
the one ends and the other begins differs from template to template, so every drop in the ranking
gives a possible template. One that is found in enough texts is dropped from all but the first.
Lines that are equal word for word recur whatever they consist of.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.words import map_texts
from tessera.sources.tables import read_table

LEADING_TOKENS = 3
MIN_TEXTS = 5
MIN_TOKENS = 3
SHORT_LINE_TEXTS = 50  # lines below MIN_TOKENS recur by chance, so more texts must have them
LONG_LINE_TOKENS = 50
LONG_LINE_TEXTS = 2  # longer lines hardly recur by chance
MIN_FIXED = 0.8
FIELD = b"<*>"
DIGITS = b"0123456789"
# Looks at each token once, from its start, so that long tokens take linear time.
TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
FEWEST_BITS, MOST_BITS = 1 << 16, 1 << 28  # of the filter for leaves; at most 32 MB
LEAVES = T.StructType([
    T.StructField("text_hash", T.LongType()), T.StructField("n_tokens", T.ArrayType(T.IntegerType())),
    T.StructField("leaf", T.ArrayType(T.LongType())),
])
LINES = T.StructType([
    T.StructField("text_key", T.BinaryType()), T.StructField("place", T.ArrayType(T.IntegerType())),
    T.StructField("n_tokens", T.ArrayType(T.IntegerType())), T.StructField("leaf", T.ArrayType(T.LongType())),
    T.StructField("line", T.ArrayType(T.BinaryType())),
])


def text_key(text: str) -> Column:
    return F.unhex(F.md5(text))


def texts_needed(n_tokens: str, min_texts: int) -> Column:
    """Number of different texts in which a line of this size must be found to recur."""
    return (F.when(F.col(n_tokens) < MIN_TOKENS, max(min_texts, SHORT_LINE_TEXTS))
            .when(F.col(n_tokens) > LONG_LINE_TOKENS, min(min_texts, LONG_LINE_TEXTS)).otherwise(min_texts))


def leaf_of(tokens: list[bytes]) -> int:
    """Leaf of a line, from its size and leading tokens; those with a digit are variable fields."""
    leading = [t if len(t.translate(None, DIGITS)) == len(t) else FIELD for t in tokens[:LEADING_TOKENS]]
    return int.from_bytes(xxhash.xxh64_digest(b"%d %s" % (len(tokens), b" ".join(leading))), "big", signed=True)


def line_leaves(texts: list[bytes]) -> dict[str, list]:
    """Hash of each text, and size and leaf of its lines that are not blank."""
    found = [[(len(tokens), leaf_of(tokens)) for tokens in map(bytes.split, text.split(b"\n")) if tokens] for text in texts]
    return {"text_hash": [xxhash.xxh64_intdigest(text) - (1 << 63) for text in texts],
            "n_tokens": [[n for n, _ in lines] for lines in found], "leaf": [[leaf for _, leaf in lines] for lines in found]}


def crowded_leaves(docs: DataFrame, text_col: str, min_texts: int) -> DataFrame:
    """Leaves with enough lines, from at least two texts, for one of them to recur. Most lines share their leaf
    with too few others."""
    lines = map_texts(docs, text_col, [], LEAVES, line_leaves).select("text_hash", F.inline(F.arrays_zip("n_tokens", "leaf")))
    return (lines.groupBy("leaf", "n_tokens").agg(F.count(F.lit(1)).alias("n"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
            .where((F.col("n") >= texts_needed("n_tokens", min_texts)) & (F.col("low") != F.col("high"))).select("leaf"))


def leaf_filter(leaves: DataFrame) -> np.ndarray:
    """One bit for each slot that a leaf falls into, as bytes. It lets all lines of these leaves pass, and few others
    as long as there are many more bits than leaves. Its size is limited, so that every task can hold it."""
    n_bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (16 * leaves.count()).bit_length()))
    slot = F.pmod("leaf", F.lit(n_bits)) + 1
    filled = leaves.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros(n_bits // 8, np.uint8)
    for row in filled.toLocalIterator():
        start = (row.bucket - 1) * len(row.bits)
        found[start:start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def split_lines(texts: list[bytes], bits: bytes) -> dict[str, list]:
    """Key of each text, and the place, size, leaf and tokens of its lines that pass the filter."""
    n_bits = 8 * len(bits)

    def passing(text: bytes) -> Iterator[tuple]:
        for place, tokens in enumerate(map(bytes.split, text.split(b"\n"))):
            if tokens:
                leaf = leaf_of(tokens)
                slot = leaf % n_bits
                if bits[slot >> 3] >> (slot & 7) & 1:
                    yield place, len(tokens), leaf, b" ".join(tokens)

    found = [list(passing(text)) for text in texts]
    return {"text_key": [hashlib.md5(text).digest() for text in texts],
            **{name: [[line[i] for line in lines] for lines in found] for i, name in enumerate(("place", "n_tokens", "leaf", "line"))}}


def parsed_lines(docs: DataFrame, id_col: str, text_col: str, leaves: DataFrame) -> DataFrame:
    """One row per line of the given leaves: ``id``, ``text_key``, ``place``, ``n_tokens``, ``leaf`` and ``line`` (its tokens, space-joined)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(leaf_filter(leaves).tobytes())
    lines = map_texts(texts, "text", ["id"], LINES, lambda held: split_lines(held, shared.value)).select(
        "id", "text_key", F.inline(F.arrays_zip("place", "n_tokens", "leaf", "line")))
    return lines.join(leaves, "leaf", "left_semi").withColumn("line", F.col("line").cast("string"))


def possible_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Templates of each line: its most common tokens up to every place where their count drops, as
    long as these are ``MIN_FIXED`` of its tokens without a digit. The template of all tokens is
    left out, as only equal lines share it."""
    for batch in batches:
        rows, templates = [], []
        for row in range(batch.num_rows):
            ranked, n_tokens, n_words = (batch.column(c)[row].as_py() for c in ("ranked", "n_tokens", "n_words"))
            digest = hashlib.md5(b"%d" % batch.column("leaf")[row].as_py())
            for size, token in enumerate(ranked, 1):
                digest.update(f" {token['at']} {token['token']}".encode())
                if MIN_FIXED * n_words <= size < n_tokens and (size == len(ranked) or ranked[size]["rank"] != token["rank"]):
                    rows.append(row)
                    templates.append(digest.digest())
        found = batch.select(["line_key", "n_tokens", "texts"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*found.columns, pa.array(templates, pa.binary())], ["line_key", "n_tokens", "texts", "template"])


def line_templates(lines: DataFrame, min_texts: int) -> DataFrame:
    """``line_key`` and ``template`` of the distinct lines with at least ``MIN_TOKENS`` tokens without
    a digit; a line can have several templates."""
    known = stored(lines.select("leaf", "n_tokens", "line_key", "line", "text_key").distinct()
                   .groupBy("leaf", "n_tokens", "line_key", "line").agg(F.count(F.lit(1)).alias("texts")), "distinct-lines")
    tokens = F.split("line", " ")
    n_words = F.size(F.filter(tokens, lambda token: token != FIELD.decode()))
    # A leaf with a single line and no fields has no template besides the line itself.
    known = known.withColumn("n_words", n_words).where(F.col("n_words") >= MIN_TOKENS)
    varied = stored(known.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.min(F.col("n_words") - F.col("n_tokens")).alias("fields"))
                    .where("n > 1 or fields < 0").select("leaf"), "varied-leaves")
    placed = (known.join(varied, "leaf", "left_semi")
              .select("leaf", "line_key", "texts", "n_tokens", "n_words", F.posexplode(tokens).alias("at", "token"))
              .where(F.col("token") != FIELD.decode()))
    common = stored(placed.groupBy("leaf", "n_tokens", "at", "token").agg(F.sum("texts").alias("n"))
                    .where(F.col("n") >= texts_needed("n_tokens", min_texts)).drop("n_tokens"),
                    "common-tokens")
    ranked = (placed.join(common, ["leaf", "at", "token"]).groupBy("leaf", "line_key", "texts", "n_tokens", "n_words")
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "at", "token"))).alias("ranked")))
    possible = stored(ranked.where(F.size("ranked") >= MIN_FIXED * F.col("n_words"))
                      .mapInArrow(possible_templates, "line_key binary, n_tokens int, texts long, template binary"), "possible-templates")
    enough = (possible.groupBy("template", "n_tokens").agg(F.sum("texts").alias("n"))
              .where(F.col("n") >= texts_needed("n_tokens", min_texts)).select("template"))
    return possible.join(enough, "template", "left_semi").select("line_key", "template")


def recurring_lines(lines: DataFrame, min_texts: int) -> DataFrame:
    """Lines to drop: ``text_key`` and ``place`` of those that are found in enough different texts,
    word for word or by a template, save in the text with the smallest id among these.

    Equal texts count once, so that copies of a document do not turn its lines into templates.
    """
    lines = (lines.withColumn("verbatim", F.unhex(F.md5("line")))
             .withColumn("line", F.regexp_replace("line", TOKEN_WITH_DIGIT, FIELD.decode())))
    lines = stored(lines.withColumn("line_key", F.unhex(F.md5("line"))), "crowded-lines")
    templates = stored(line_templates(lines, min_texts), "templates")
    repeated = stored(lines.groupBy("verbatim", "n_tokens").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= texts_needed("n_tokens", min_texts)).select("verbatim"), "repeated-lines")
    places = ["id", "text_key", "place", "n_tokens"]
    templated = stored(lines.join(templates, "line_key").select(*places, "template").unionAll(
        lines.join(repeated, "verbatim", "left_semi").select(*places, "verbatim")), "templated-lines")
    recurring = stored(templated.groupBy("template", "n_tokens", "text_key").agg(F.min("id").alias("id"))
                       .groupBy("template", "n_tokens").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "text_key")).alias("first"))
                       .where(F.col("n") >= texts_needed("n_tokens", min_texts)).select("template", F.col("first.text_key").alias("keeper")), "recurring")
    return (templated.join(recurring, "template").where(F.col("text_key") != F.col("keeper")).select("text_key", "place"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with recurring lines taken out of the texts; columns and rows stay.

    A line must be found in ``min_texts`` different texts, word for word or by a template. Tokens
    with a digit may differ in a template; of the others, at least three, four in five must be
    fixed. Lines of more than 50 tokens recur from two texts on, and lines of one or two tokens from
    50 on. The text with the smallest id
    keeps its line, and so do its exact copies. A text that loses all its lines becomes empty;
    null stays null.
    """
    leaves = stored(crowded_leaves(docs, text_col, min_texts).distinct(), "crowded-leaves")
    lines = parsed_lines(docs, id_col, text_col, leaves)
    dropped = (recurring_lines(lines, min_texts).groupBy(F.col("text_key").alias("dropped_from"))
               .agg(F.collect_set("place").alias("dropped_places")))
    dropped = stored(dropped, "dropped-lines")
    names = [f"column{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index(text_col)]
    joined = docs.toDF(*names).join(dropped, text_key(text) == F.col("dropped_from"), "left")
    kept = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("dropped_places", place))
    cleaned = F.when(F.col("dropped_places").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumn(text, cleaned).select(*names).toDF(*docs.columns)


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return drop_recurring_lines(read_table(spark, root, "documents"))
