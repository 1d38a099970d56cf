"""Toxicity of documents and of their sentences, learned from document labels alone.

A document is toxic when at least one of its sentences is. Every sentence gets a probability from
its words, and the noisy-or of these is the probability of the document: one minus the chance
that no sentence is toxic. Training fits this document probability to the labels, which teaches
the sentence scores without a single labelled sentence; afterwards they point to the sentences
that make a document toxic.

A word counts through itself and its beginnings, so that inflected forms of a known stem are found.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import CACHED_WORDS, map_texts
from tessera.sources.tables import read_table

FEATURES = 1 << 20
BEGINNINGS = (4, 5, 6)
MAX_TOXIC, MAX_CLEAN = 2000, 4000
MIN_DOCUMENTS = 5
SELECTION_PENALTY = 0.03
THRESHOLD = 0.7
EDGES = b".,;:!?\"'()[]{}<>*#$%&|-_"
SENTENCE_ENDS = frozenset(b".!?")
TRAINING = T.StructType([T.StructField("features", T.ArrayType(T.IntegerType())),
                         T.StructField("sentences", T.ArrayType(T.IntegerType()))])
SCORES = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("sentences", T.ArrayType(T.StructType([
        T.StructField("sentence", T.StringType()), T.StructField("score", T.DoubleType())]))),
])


def word_features(word: bytes) -> list[int]:
    """Numbers of the features of a word: always one for the word and one for each beginning."""
    core = word.lower().strip(EDGES)
    return [crc32(core) % FEATURES, *(crc32(b"%d:" % n + core[:n]) % FEATURES for n in BEGINNINGS)]


def renumber(documents: list[np.ndarray], kept: np.ndarray, size: int) -> None:
    """Number the ``kept`` ones of ``size`` features from 0 in every document; all others get the
    number after the last."""
    number = np.full(size, len(kept), np.int32)
    number[kept] = np.arange(len(kept), dtype=np.int32)
    for i, features in enumerate(documents):
        documents[i] = number[features]


def split_sentences(text: bytes) -> tuple[list[bytes], list[int]]:
    """The words of a text and the places at which its sentences end (at a line's end, or after
    a word that ends in a full stop, question or exclamation mark)."""
    words: list[bytes] = []
    ends: list[int] = []
    for line in text.split(b"\n"):
        start = len(words)
        words += line.split()
        ends += [i for i, word in enumerate(words[start:], start + 1) if word[-1] in SENTENCE_ENDS]
        if len(words) > start and (not ends or ends[-1] != len(words)):
            ends.append(len(words))
    return words, ends


class SentenceModel:
    """Weights of the word features and of the constant term."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant
        self.words: dict[bytes, float] = {}

    def __getstate__(self):
        used = np.flatnonzero(self.weights)
        return used.astype(np.int32), self.weights[used], self.constant

    def __setstate__(self, state):
        used, values, constant = state
        weights = np.zeros(FEATURES, np.float32)
        weights[used] = values
        self.__init__(weights, constant)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.words))
        if new:
            features = np.array([word_features(w) for w in new])
            self.words.update(zip(new, self.weights[features].sum(axis=1, dtype=np.float64).tolist()))
        return np.fromiter(map(self.words.__getitem__, words), np.float64, len(words))

    def sentence_odds(self, words: list[bytes], ends: list[int]) -> np.ndarray:
        """Log-odds of each sentence being toxic."""
        sums = np.r_[0.0, np.cumsum(self.word_scores(words))][ends]
        return np.diff(sums, prepend=0.0) + self.constant

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, rounds: int = 10,
            batch: int = 32, rate: float = 0.3, seed: int = 7) -> SentenceModel:
        """Fit to documents given as the features of their words in order (``word_features``) and
        the lengths of their sentences in words, with AdaGrad steps over small batches.

        Features of fewer than ``MIN_DOCUMENTS`` documents are left out. A first pass with an
        absolute-value penalty picks the features that matter; a second fits their weights freely.
        """
        per_word = 1 + len(BEGINNINGS)
        seen = np.zeros(FEATURES, np.int32)
        for features, _ in documents:
            seen[np.unique(features)] += 1
        kept = np.flatnonzero(seen >= MIN_DOCUMENTS)
        weights = np.zeros(len(kept) + 1)  # the last one stands for all features left out
        constant, constant_squares = -5.0, 1.0
        draw = np.random.default_rng(seed)
        numbered = [features for features, _ in documents]
        renumber(numbered, kept, FEATURES)
        usable = np.array([i for i, (_, lengths) in enumerate(documents) if len(lengths)], np.int64)
        for penalty in (SELECTION_PENALTY, 0.0):
            if not penalty:
                matters = np.flatnonzero(weights[:-1])
                renumber(numbered, matters, len(weights))
                kept, weights = kept[matters], np.r_[weights[matters], 0.0]
            squares = np.full(len(weights), 1e-3)
            for _ in range(rounds):
                order = draw.permutation(usable)
                for at in range(0, len(order), batch):
                    chosen = order[at:at + batch]
                    features = np.concatenate([numbered[i] for i in chosen])
                    lengths = np.concatenate([documents[i][1] for i in chosen])
                    doc = np.repeat(np.arange(len(chosen)), [len(documents[i][1]) for i in chosen])
                    odds = np.add.reduceat(weights[features], (np.cumsum(lengths) - lengths) * per_word) + constant
                    none = np.bincount(doc, np.logaddexp(0, odds))  # -log of the chance of no toxic sentence
                    chance = np.exp(-np.logaddexp(0, -odds))
                    pull = np.where(toxic[chosen], 1 / np.expm1(np.clip(none, 1e-6, 50)), -1.0)[doc] * chance
                    used = np.bincount(features, minlength=len(weights)) > 0
                    used[-1] = False
                    step = np.where(used, np.bincount(features, np.repeat(pull, lengths * per_word), len(weights)), 0.0)
                    squares += step ** 2
                    pace = rate / np.sqrt(squares)
                    moved = weights + pace * step
                    weights = np.where(used, np.sign(moved) * np.maximum(0, np.abs(moved) - pace * penalty), weights)
                    constant_squares += pull.sum() ** 2
                    constant += rate * pull.sum() / np.sqrt(constant_squares)
        everything = np.zeros(FEATURES, np.float32)
        everything[kept] = weights[:-1]
        return cls(everything, float(constant))


def training_examples(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                      max_toxic: int, max_clean: int) -> DataFrame:
    """Word features and sentence lengths of a bounded random sample of the labelled documents."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    drawn = [known.where(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(most)
             for value, most in ((1, max_toxic), (0, max_clean))]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most max_toxic + max_clean rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")

    def step(found: list[bytes]) -> dict[str, list]:
        split = [split_sentences(text) for text in found]
        return {"features": [[f for w in words for f in word_features(w)] for words, _ in split],
                "sentences": [np.diff(ends, prepend=0) for _, ends in split]}

    return map_texts(texts, "text", ["id", "toxic"], TRAINING, step)


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_toxic: int = MAX_TOXIC, max_clean: int = MAX_CLEAN) -> SentenceModel:
    """Train on labelled documents: at most ``max_toxic`` toxic and ``max_clean`` other ones, drawn
    at random by their id. Null labels are ignored. Without labels every score stays low."""
    examples = []
    for batch in training_examples(docs, labels, id_col, text_col, label_col, max_toxic, max_clean).toArrow().to_batches():
        features, lengths = batch.column("features"), batch.column("sentences")
        examples += [(row_id, toxic, features[i].values.to_numpy(), lengths[i].values.to_numpy().astype(np.int64))
                     for i, (row_id, toxic) in enumerate(zip(batch.column("id").to_pylist(), batch.column("toxic").to_pylist()))]
    examples.sort(key=lambda example: example[0])
    return SentenceModel.fit([example[2:] for example in examples], np.array([example[1] == 1 for example in examples], bool))


def score_toxicity(docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every document, and the sentences that make it toxic.

    Columns: ``id_col``, ``score`` (0 to 1) and ``sentences``, those more likely toxic than not,
    each with its own score. A null or empty text has no sentences and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def step(texts: list[bytes]) -> dict[str, list]:
        known = shared.value
        if len(known.words) > CACHED_WORDS:
            known.words.clear()
        scores, offending = [], []
        for text in texts:
            words, ends = split_sentences(text)
            odds = known.sentence_odds(words, ends)
            scores.append(float(-np.expm1(-np.logaddexp(0, odds).sum())))
            offending.append([{"sentence": b" ".join(words[ends[i - 1] if i else 0:ends[i]]).decode("utf-8"),
                               "score": float(np.exp(-np.logaddexp(0, -odds[i])))} for i in np.flatnonzero(odds > 0)])
        return {"score": scores, "sentences": offending}

    return map_texts(docs, text_col, [id_col], SCORES, step)


def held_out(row_id: str) -> Column:
    """A third of all ids, kept away from training to measure the model."""
    return F.crc32(F.col(row_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction for every document, with its offending sentences; trained on
    the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out("doc_id")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "sentences")
