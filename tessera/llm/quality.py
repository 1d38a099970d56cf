"""Quality of documents by weak supervision.

Simple rules look at counts of a text and vote good, bad or abstain. No rule is trusted as such:
expectation-maximisation over the votes of all documents estimates how often each rule votes
which way on good and on bad documents, and a document is judged by its probability of being
good given all votes, instead of having to pass every rule.

Only the number of documents for each combination of votes reaches the driver; there are at most
three to the power of the number of rules.
"""

from __future__ import annotations

from itertools import count
from collections import defaultdict
from functools import reduce
from operator import add, eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.storage import stored
from tessera.llm.words import map_texts, n_words
from tessera.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
KEEP_FROM = 0.5
SIGNAL_NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_stutters"]
SIGNALS = T.StructType([T.StructField(name, T.LongType()) for name in SIGNAL_NAMES])
WHITE = b" \t\n\v\f\r"
TRAILERS = bytes(range(0x80, 0xC0))  # bytes that continue a character in UTF-8
CAPITALS = bytes(range(0x41, 0x5B))
MARKS = b"!?"


def ranks(values: np.ndarray) -> np.ndarray:
    return pd.factorize(values)[0]


def repeated_window_words(words: list[list[bytes]], size: int = WINDOW) -> np.ndarray:
    """For each text, the words that lie in a window of ``size`` words found at two or more
    places of the same text. ``size`` is a power of two: equal windows are found by pairing
    the numbers of equal windows of half their size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    total = int(lengths.sum())
    if total < size:
        return np.zeros(len(words), np.int64)
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    number = np.fromiter((numbers[w] for ws in words for w in ws), np.int64, total)
    text = np.repeat(np.arange(len(words)), lengths)
    width = 1
    while width < size:
        number = ranks(number[:-width] * total + number[width:])
        width *= 2
    inside = text[: len(number)] == text[size - 1:]
    starts = np.flatnonzero(inside)
    found = ranks(number[starts] * len(words) + text[starts])
    starts = starts[np.bincount(found)[found] > 1] if len(found) else starts
    edge = np.bincount(starts, minlength=total + 1) - np.bincount(starts + size, minlength=total + 1)[: total + 1]
    covered = np.cumsum(edge)[:total] > 0
    return np.bincount(text[covered], minlength=len(words))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
    return len(lines) - len(set(lines))


def text_signals(texts: list[bytes]) -> dict[str, list]:
    """Counts of each text; see ``with_signals``."""
    words = [text.split() for text in texts]
    joined = [b"".join(ws) for ws in words]

    def counted(kind: bytes) -> list[int]:
        return [len(j) - len(j.translate(None, kind)) for j in joined]

    return {
        "n_words": list(map(len, words)),
        "word_chars": [len(j.translate(None, TRAILERS)) for j in joined],
        "n_symbols": counted(SYMBOLS),
        "n_dup_lines": list(map(repeated_lines, texts)),
        "n_repeat_words": repeated_window_words(words).tolist(),
        "n_capitals": counted(CAPITALS),
        "n_marks": counted(MARKS),
        "n_stutters": [sum(map(eq, ws, ws[1:])) for ws in words],
    }


def with_signals(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with counts of its whole text.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters of
    ``#*$%&|<>``); ``n_dup_lines``; ``n_repeat_words`` (words in 8-word windows found twice or
    more in the text); ``n_capitals`` (A to Z); ``n_marks`` (exclamation and question marks);
    ``n_stutters`` (words equal to the word before).
    Null counts as an empty text, for which all are 0.
    """
    return map_texts(docs, text_col, keep, SIGNALS, text_signals)


def vote(bad: Column, good: Column) -> Column:
    """-1 for bad, 1 for good, 0 to abstain (also when a ratio has no value)."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of ``with_signals``. Each abstains between its bounds."""
    def per(name: str, of: str) -> Column:
        return F.try_divide(F.col(name), F.col(of))

    return {
        "word_length": vote(~per("word_chars", "n_words").between(2.5, 12), F.lit(False)),
        "symbols": vote(per("n_symbols", "n_words") > 0.2, F.lit(False)),
        "repeats": vote(per("n_repeat_words", "n_words") > 0.25, F.lit(False)),
        "lines": vote(per("n_dup_lines", "n_words") > 0.02, F.lit(False)),
        "capitals": vote(per("n_capitals", "word_chars") > 0.3, F.lit(False)),
        "marks": vote(per("n_marks", "n_words") > 0.3, F.lit(False)),
        "stutters": vote(per("n_stutters", "n_words") > 0.2, F.lit(False)),
        "plain_prose": vote(F.lit(False), (per("n_symbols", "n_words") < 0.02) & (per("n_marks", "n_words") < 0.05)
                            & (per("n_stutters", "n_words") < 0.1)
                            & (per("n_capitals", "word_chars") < 0.1)),
    }


def failed_base() -> Column:
    """Too short, or more than 30% of the words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)


class VoteModel:
    """How good and bad documents draw the votes of each rule.

    ``chances[c, r, v]`` is the chance that rule r votes v (bad, abstain, good) on a document
    of class c (0 bad, 1 good); ``good_share`` is the share of good documents.
    """

    def __init__(self, names: list[str], good_share: float, chances: np.ndarray):
        self.names, self.good_share, self.chances = names, good_share, chances

    @classmethod
    def fit(cls, names: list[str], votes: np.ndarray, weights: np.ndarray, rounds: int = 200) -> VoteModel:
        """Expectation-maximisation over distinct rows of ``votes``, each seen ``weights`` times.

        It starts from rules that are right four times out of five, which fixes which class is
        the good one. A hundredth of a document for every vote keeps all chances above zero.
        """
        start = np.array([[0.3, 0.6, 0.1], [0.01, 0.59, 0.4]])
        model = cls(names, 0.8, np.repeat(start[:, None, :], len(names), axis=1))
        hot = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
        for _ in range(rounds if weights.sum() else 0):
            good = model.posterior(votes) * weights
            both = np.stack([weights - good, good])
            counts = np.einsum("cn,nrv->crv", both, hot) + 0.01
            share = float((good.sum() + 0.01) / (weights.sum() + 0.02))
            moved = abs(share - model.good_share)
            model = cls(names, share, counts / counts.sum(axis=2, keepdims=True))
            if moved < 1e-9:
                break
        return model

    def log_odds(self) -> np.ndarray:
        """What each vote of each rule adds to the log-odds of a good document."""
        return np.log(self.chances[1]) - np.log(self.chances[0])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.good_share) - np.log1p(-self.good_share) + np.take_along_axis(
            self.log_odds()[None], votes[:, :, None] + 1, axis=2).sum(axis=(1, 2))
        return 1 / (1 + np.exp(-odds))

    def probability(self) -> Column:
        """Probability of a good document, from the columns of ``with_signals``."""
        rules = rule_votes()
        terms = [F.when(rules[n] < 0, float(o[0])).when(rules[n] > 0, float(o[2])).otherwise(float(o[1]))
                 for n, o in zip(self.names, self.log_odds())]
        prior = float(np.log(self.good_share) - np.log1p(-self.good_share))
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(prior))))


def fit_votes(signals: DataFrame) -> VoteModel:
    """Learn the rules' reliability from the votes on all rows of ``signals``.

    Rows that fail the base checks are left out: they go anyway, and whole families of them
    would pass for a kind of document of its own. An empty table gives the starting values.
    """
    rules = rule_votes()
    seen = (signals.where(~failed_base()).groupBy(*[v.alias(n) for n, v in rules.items()])
            .agg(F.count(F.lit(1)).alias("documents")).toPandas())
    return VoteModel.fit(list(rules), seen[list(rules)].to_numpy(np.int64).reshape(-1, len(rules)),
                         seen["documents"].to_numpy(float))


def judged(signals: DataFrame, model: VoteModel) -> DataFrame:
    """``signals`` with ``base_failed``, ``quality`` (probability of a good document) and ``kept``."""
    return (signals.withColumn("base_failed", failed_base())
            .withColumn("quality", model.probability())
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)))


def keep_good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base checks and are more likely good than bad.

    Columns and texts stay as they are; repeated rows share their fate, and null or empty texts
    go. The texts are read twice, once for the votes and once for the verdicts, so that none is
    shuffled or stored.
    """
    model = fit_votes(with_signals(docs, [], text_col))
    names = [f"column{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*names)
    kept = judged(with_signals(renamed, names, names[docs.columns.index(text_col)]), model).where("kept")
    return kept.select(*names).toDF(*docs.columns)


def long_enough(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has as many words as the base checks ask for; null counts as empty."""
    return docs.where(n_words(text_col) >= MIN_WORDS)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every document: its counts, the base checks, the probability of a good
    document and whether it is kept."""
    signals = stored(with_signals(read_table(spark, root, "documents"), ["doc_id"]), "signals")
    return judged(signals, fit_votes(signals)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
