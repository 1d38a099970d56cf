"""Token counts of documents by greedy longest match, without building the pieces.

A vocabulary is held as a trie. Every node has a failure link (the node to go on from when no
edge fits) and the number of pieces that are complete by then, so one pass over the bytes of a
word gives the number of its pieces in time linear in its length.
"""

from __future__ import annotations

import base64
import os
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.llm.words import CACHED_WORDS, map_texts
from tessera.sources.tables import read_table

COUNTS = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])
ROOT = 0
NOWHERE = -1


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: lines of base64 text, a space and a number."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a word into.

    Pieces that start a word begin with a space in the vocabulary. A byte that no piece
    starts with counts as a piece of its own, wherever it stands.
    """

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.edges: dict[int, int] | None = None
        self.counts = WordCounts(self)

    def __getstate__(self):
        return self.pieces

    def __setstate__(self, pieces):
        self.__init__(pieces)

    def build(self) -> None:
        edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[]]
        whole = {ROOT: False}
        for piece in [*self.pieces, *(bytes([b]) for b in range(256))]:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in edges:
                    edges[key] = len(children)
                    children[node].append((byte, len(children)))
                    children.append([])
                node = edges[key]
            whole[node] = node != ROOT
        fail = [NOWHERE] * len(children)
        popped = [0] * len(children)
        rest = [0] * len(children)  # pieces still to come when the word ends here
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if whole.get(node):
                    fail[node], popped[node] = ROOT, 1
                else:
                    back, done = fail[parent], popped[parent]
                    while back << 8 | byte not in edges:
                        done += popped[back]
                        back = fail[back]
                    fail[node], popped[node] = edges[back << 8 | byte], done
                rest[node] = popped[node] + rest[fail[node]]
        self.fail, self.popped, self.rest, self.edges = fail, popped, rest, edges

    def count(self, word: bytes) -> int:
        if self.edges is None:
            self.build()
        edges, fail, popped = self.edges, self.fail, self.popped
        node, total = ROOT, 0
        for byte in b" " + word:
            while (to := edges.get(node << 8 | byte)) is None:
                total += popped[node]
                node = fail[node]
            node = to
        return total + self.rest[node]


class WordCounts(dict):
    """Counts of the words met so far; emptied between slices when it grows too large."""

    def __init__(self, automaton: LongestMatch):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        self[word] = found = self.automaton.count(word)
        return found


def count_tokens(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and tokens of every document: ``id_col``, ``n_words``, ``n_tokens``.

    Null and empty texts have no words and no tokens. Repeated rows each give a row; other
    columns are not read. The vocabulary is sent to the workers once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LongestMatch(pieces))

    def step(texts: list[bytes]) -> dict[str, list]:
        counts = shared.value.counts
        if len(counts) > CACHED_WORDS:
            counts.clear()
        words = [text.split() for text in texts]
        return {"n_words": [len(w) for w in words], "n_tokens": [sum(map(counts.__getitem__, w)) for w in words]}

    return map_texts(docs, text_col, [id_col], COUNTS, step)


def document_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary of ``vocabulary``
    (default: ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, root, "documents"), read_ranks(path))
