"""Byte-pair encoding and decoding of whole documents with a word-end vocabulary.

Distinct words are encoded together. Read in sorted order they are a depth-first walk over the
trie of their letters: for every prefix the walk keeps the last token of the prefix's encoding,
so a prefix that many words share is encoded once, and the tokens of a word are read off by
stepping back from its end.

The last token of a prefix is the one token ending there that can follow the encoding of what
stands before it. Two tokens can stand side by side when no merge ever joins parts of both.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from array import array
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.words import CACHED_WORDS, RUN_BYTES, map_texts, text_runs
from tessera.sources.tables import read_table

WORD_END = "</w>"
CACHED_BORDERS = 300_000
# How a tokenizer file must normalise and split text for the short way with Latin words.
SHORT_WAY = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
# Letters, numbers and white space among the Latin characters below U+0180, which need no
# Unicode normalisation. The pieces are those that such a file splits lower-case text into.
LATIN = re.compile("[\0-\u012f\u0131-\u017f]*")
NUMBERS, BLANKS = "0-9²³¹¼½¾", "\x09-\x0d\x20\x85\xa0"
LETTERS = "a-zªµºß-öø-\u017f"
LATIN_PIECES = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^{LETTERS}{NUMBERS}{BLANKS}]+")
ENCODED = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids_sha256", T.StringType()),
    T.StructField("decoded_sha256", T.StringType()),
])
TOKEN_IDS = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))])


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def latin_pieces(text: str) -> list[str] | None:
    """Pieces of a text by the rules of ``SHORT_WAY``; None if it has other than Latin characters."""
    return LATIN_PIECES.findall(text.lower()) if LATIN.fullmatch(text) else None


def reach(vocabulary: Iterable[bytes]) -> dict[bytes, int]:
    """Length of the longest token for each ending of three bytes."""
    longest: dict[bytes, int] = {}
    for token in vocabulary:
        if len(token) > 2:
            longest[token[-3:]] = max(len(token), longest.get(token[-3:], 0))
    return longest


class WordBpe:
    """Encoder and decoder for one tokenizer file (its JSON text)."""

    def __init__(self, definition: str):
        self.definition = definition
        self.ready = False

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def build(self) -> None:
        from tokenizers import Tokenizer

        rules = json.loads(self.definition)
        self.library = Tokenizer.from_str(self.definition)
        self.short_way = all(rules[name] == value for name, value in SHORT_WAY.items())
        vocab: dict[str, int] = rules["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.letters = {ord(letter): byte for letter, byte in byte_letters().items()}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        self.merges = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(rules["model"]["merges"])}
        self.made: dict[int, tuple[int, int, int]] = {}
        for (a, b), rank in self.merges.items():
            made = vocab[self.tokens[a].removesuffix(WORD_END) + self.tokens[b]]
            self.made.setdefault(made, (a, b, rank))
        self.borders: dict[int, bool] = {}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.length = [0] * len(self.tokens)
        for token, i in vocab.items():
            if i in self.made and self.first_join(*self.made[i][:2]) != self.made[i][:2]:
                continue  # the letters of this token never merge into it
            ends = token.endswith(WORD_END) and token != WORD_END
            spelled = self.to_bytes(token.removesuffix(WORD_END) if ends else token)
            (self.final if ends else self.inner)[spelled] = i
            self.length[i] = len(spelled)
        self.reach_inner, self.reach_final = reach(self.inner), reach(self.final)
        self.words: dict[bytes, bytes] = {}
        self.ready = True

    def to_bytes(self, piece: str) -> bytes:
        return bytes(map(self.letters.__getitem__, map(ord, piece)))

    def spine(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts of ``token`` at one edge, smallest first, each with the rank of the merge
        that takes it up."""
        parts: list[tuple[int, float]] = [(token, math.inf)]
        while token in self.made:
            rank = self.made[token][2]
            token = self.made[token][side]
            parts.append((token, rank))
        return parts[::-1]

    def first_join(self, a: int, b: int) -> tuple[int, int] | None:
        """The parts of ``a`` and ``b`` that merge first across their border, if any do."""
        left, right = self.spine(a, 1), self.spine(b, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            rank = self.merges.get((x, y), math.inf)
            if rank < x_until and rank <= y_until:
                return x, y
            if x_until == y_until == math.inf:
                return None
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def side_by_side(self, a: int, b: int) -> bool:
        key = a << 32 | b
        if (found := self.borders.get(key)) is None:
            if len(self.borders) > CACHED_BORDERS:
                self.borders.clear()
            self.borders[key] = found = self.first_join(a, b) is None
        return found

    def last_token(self, word: bytes, end: int, before: list[int], vocabulary: dict[bytes, int],
                   longest: dict[bytes, int]) -> int:
        """Last token of the encoding of ``word[:end]``; ``before`` has those of shorter prefixes."""
        for start in range(max(0, end - longest.get(word[end - 3:end], 2)) if end > 2 else 0, end):
            token = vocabulary.get(word[start:end])
            if token is not None and (start == 0 or self.side_by_side(before[start - 1], token)):
                return token
        raise ValueError(f"the vocabulary has no token for byte {word[end - 1]}")

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Token ids of distinct pieces (words as the tokenizer splits them)."""
        found: dict[bytes, list[int]] = {}
        walked, last = b"", []
        for piece in sorted(pieces):
            inner = len(piece) - 1
            shared, most = 0, min(len(last), inner)
            while shared < most and walked[shared] == piece[shared]:
                shared += 1
            del last[shared:]
            for end in range(shared + 1, inner + 1):
                last.append(self.last_token(piece, end, last, self.inner, self.reach_inner))
            token = self.last_token(piece, len(piece), last, self.final, self.reach_final)
            ids, at = [token], len(piece) - self.length[token]
            while at:
                token = last[at - 1]
                ids.append(token)
                at -= self.length[token]
            found[piece] = ids[::-1]
            walked = piece
        return found

    def split(self, word: bytes) -> list[bytes | int]:
        """Pieces of a white-space-free word, normalised; special tokens as their ids."""
        text = word.decode("utf-8")
        if self.short_way and not (self.special_split and self.special_split.search(text)):
            if (pieces := latin_pieces(text)) is not None:
                return [piece.encode() for piece in pieces]
        parts: list[bytes | int] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                parts.append(self.special[part])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                parts += [self.to_bytes(piece) for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return parts

    def learn(self, words: set[bytes]) -> None:
        """Encode the words not met before; their ids are kept as little-endian bytes."""
        if not self.ready:
            self.build()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        split = {word: self.split(word) for word in words.difference(self.words)}
        known = self.encode_pieces({p for parts in split.values() for p in parts if isinstance(p, bytes) and p})
        for word, parts in split.items():
            ids = [i for p in parts for i in ([p] if isinstance(p, int) else known.get(p, ()))]
            self.words[word] = array("I", ids).tobytes()

    def encode(self, texts: list[bytes]) -> list[array]:
        """Token ids of whole texts. A single text is encoded in runs, as it may be very long."""
        if len(texts) == 1 and len(texts[0]) > RUN_BYTES:
            return [array("I", b"".join(self.encode([run])[0].tobytes() for run in text_runs(texts[0], RUN_BYTES // 2)))]
        words = [text.split() for text in texts]
        self.learn({w for ws in words for w in ws})
        return [array("I", b"".join(map(self.words.__getitem__, ws))) for ws in words]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens in order, joined by blanks (the tokenizer file names no decoder)."""
        return " ".join(map(self.tokens.__getitem__, ids))


def load_word_bpe(path: str | None = None) -> WordBpe:
    """The encoder of a tokenizer file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return WordBpe(file.read())


def encode_documents(docs: DataFrame, encoder: WordBpe, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` after its own columns; null and empty texts have no ids.

    Every row keeps all its columns; repeated rows are encoded alike. An existing column
    ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def step(texts: list[bytes]) -> dict[str, list]:
        encoded = shared.value.encode(texts)
        ends = pa.array([0, *accumulate(map(len, encoded))], pa.int32())
        ids = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(encoded))])
        return {"token_ids": pa.ListArray.from_arrays(ends, ids, type=to_arrow_type(TOKEN_IDS[0].dataType))}

    return map_texts(docs, text_col, [c for c in docs.columns if c != "token_ids"], TOKEN_IDS, step)


def encode_and_decode(docs: DataFrame, encoder: WordBpe, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode its ids again and return digests of both.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (decoded text in UTF-8). Null counts as an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def step(texts: list[bytes]) -> dict[str, list]:
        bpe = shared.value
        encoded = bpe.encode(texts)
        return {
            "n_tokens": [len(ids) for ids in encoded],
            "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in encoded],
            "decoded_sha256": [hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in encoded],
        }

    return map_texts(docs, text_col, [id_col], ENCODED, step)


def document_encodings(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    return encode_and_decode(read_table(spark, root, "documents"), load_word_bpe(tokenizer))
