"""Finding secrets in documents, with a learned filter for false positives.

Anything that looks like a credential is a candidate: a value that is assigned to a name such as
``password`` or ``token``, and any long word with a digit. Most of these are harmless numbers,
hashes and placeholders. A random forest trained on labelled findings tells them apart by the
candidate's length and characters, how much of it is made of dictionary words, and what stands
around it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.words import map_texts

MIN_LENGTH = 8
NEIGHBOUR_SLOTS = 24
MAX_FINDINGS = 20_000
# Names may have a prefix, as in DB_PASSWORD or clientSecret.
ASSIGNED = re.compile(rb"(?i)(?:password|passwd|pwd|secret|token|api_?key)\b[\"']?\s*[=:]\s*[\"']?([^\s\"']+)")
DIGITS = re.compile(rb"[0-9]+")
LETTERS = re.compile(rb"[a-z]+")
WORD_END = re.compile(rb"\s|\Z")
WHITE = (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")
QUOTES = b"\"'`,;.()[]{}<>"
FINDING = T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("candidate", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])
FOUND = T.StructType([T.StructField("findings", T.ArrayType(FINDING))])


def candidates(text: bytes) -> Iterator[tuple[int, int]]:
    """Byte ranges of the candidates of a text, in order and without overlap."""
    spans = {m.start(1): m.end(1) for m in ASSIGNED.finditer(text)}
    edge = 0
    for digit in DIGITS.finditer(text):
        if digit.start() < edge:
            continue
        # Never looks back beyond the word before, so that long texts take linear time.
        start = max(edge, *(text.rfind(white, edge, digit.start()) + 1 for white in WHITE))
        edge = WORD_END.search(text, digit.end()).start()
        start = max(start, text.rfind(b"=", start, digit.start()) + 1)
        word = text[start:edge]
        start += len(word) - len(word.lstrip(QUOTES))
        end = start + len(word.strip(QUOTES))
        if end - start >= MIN_LENGTH:
            spans.setdefault(start, end)
    edge = 0
    for start, end in sorted(spans.items()):
        if start >= edge and end > start:
            yield start, end
            edge = end


def character_kind(byte: int) -> int:
    return 0 if 48 <= byte < 58 else 1 if 97 <= byte < 123 else 2 if 65 <= byte < 91 else 3


def covered(candidate: bytes, dictionary: frozenset[bytes]) -> float:
    """Share of the candidate that longest-first dictionary words of four or more letters cover."""
    total = 0
    for run in LETTERS.finditer(candidate.lower()):
        letters, at = run[0], 0
        while at < len(letters):
            size = next((n for n in range(min(16, len(letters) - at), 3, -1) if letters[at:at + n] in dictionary), 0)
            total += size
            at += size or 1
    return total / len(candidate)


def describe(text: bytes, start: int, end: int, dictionary: frozenset[bytes]) -> list[float]:
    """Numbers that describe a candidate: length, shares of character kinds, changes between
    kinds, different characters, dictionary coverage, signs of a path or address, and the words
    before and after it in hashed slots."""
    found = text[start:end]
    kinds = [character_kind(b) for b in found]
    changes = [0] * 16
    for a, b in zip(kinds, kinds[1:]):
        changes[4 * a + b] += 1
    pairs = max(1, len(found) - 1)
    around = [0.0] * NEIGHBOUR_SLOTS
    before = re.split(rb"[^a-z<>#]+", text[max(0, start - 40):start].lower())
    after = re.split(rb"[^a-z<>#]+", text[end:end + 24].lower())
    for place, word in [("b", w) for w in before[-3:] if w] + [("a", w) for w in after[:2] if w]:
        around[crc32(place.encode() + word) % NEIGHBOUR_SLOTS] = 1.0
    return [float(len(found)), *(kinds.count(k) / len(found) for k in range(4)), *(c / pairs for c in changes),
            len(set(found)) / len(found), covered(found, dictionary), float(found.count(b"/")), float(found.count(b".")),
            float(b"@" in found), float(text[max(0, start - 2):start].rstrip(b"\"' ")[-1:] in (b"=", b":")), *around]


def find_candidates(docs: DataFrame, keep: list[str], dictionary: frozenset[bytes], text_col: str = "text") -> DataFrame:
    """One row per candidate: the columns ``keep``, ``start`` (byte offset), ``candidate`` and
    ``features``. Null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionary)

    def step(texts: list[bytes]) -> dict[str, list]:
        return {"findings": [[{"start": a, "candidate": text[a:b].decode("utf-8", "replace"),
                               "features": describe(text, a, b, shared.value)} for a, b in candidates(text)]
                             for text in texts]}

    return map_texts(docs, text_col, keep, FOUND, step).select(*keep, F.inline("findings"))


def fit_filter(findings: DataFrame, label_col: str = "secret", max_findings: int = MAX_FINDINGS,
               seed: int = 11) -> RandomForestClassificationModel | None:
    """Train the forest on labelled findings (``features`` and a 0/1 label; null labels are left
    out), at most ``max_findings`` of them, drawn by a hash of the candidate. Without findings of both
    labels there is no forest."""
    known = findings.where(F.col(label_col).isNotNull()).orderBy(F.xxhash64("candidate", "start")).limit(max_findings)
    # Training reads the rows many times; stored, they are found in the texts only once.
    known = stored(known.select("features", F.col(label_col).cast("double").alias("label")), "labelled-findings")
    if known.select("label").distinct().count() < 2:
        return None
    rows = known.withColumn("features", array_to_vector("features"))
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=seed).fit(rows)


def judge(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """``findings`` with ``probability`` of a secret and ``is_secret`` in place of the features; both are
    null without a forest."""
    if forest is None:
        return findings.drop("features").withColumns({"probability": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")})
    forest.setFeaturesCol("vector").setPredictionCol("predicted").setRawPredictionCol("raw").setProbabilityCol("chances")
    scored = forest.transform(findings.withColumn("vector", array_to_vector("features")))
    return (scored.withColumn("probability", vector_to_array("chances")[1])
            .withColumn("is_secret", F.col("probability") >= 0.5).drop("vector", "predicted", "raw", "chances", "features"))
