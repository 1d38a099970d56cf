"""Token counts and word BPE against a brute-force cut and the tokenizers library."""

from __future__ import annotations

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from tessera.llm.piece_counts import LongestMatch, count_tokens
from tessera.llm.word_bpe import encode_and_decode, encode_documents, load_word_bpe


def cut(word: bytes, pieces: set[bytes]) -> int:
    word, n = b" " + word, 0
    while word:
        word = word[max([k for k in range(1, len(word) + 1) if word[:k] in pieces] or [1]):]
        n += 1
    return n


def test_counts_match_greedy_cutting(docs, none, rows):
    pieces = [b" a", b" ab", b"abcab", b"bca", b"c", b" one", b"xx", b"xxxxx", b"ord", b" wor", b"d"]
    automaton = LongestMatch(pieces)
    for word in (b"abcabcab", b"abcabd", b"ababab", b"bcabca", b"", "é".encode()):
        assert automaton.count(word) == cut(word, set(pieces))
    want = {(r[0], len((r[1] or "").encode().split()), sum(cut(w, set(pieces)) for w in (r[1] or "").encode().split())) for r in rows if r[0] != 11}
    got = {tuple(r) for r in count_tokens(docs, pieces).collect()}
    assert want <= got and len(got) == len(rows)
    assert count_tokens(none, pieces).count() == 0


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_encoding_equals_the_library(docs, none, rows, library):
    encoder = load_word_bpe()
    got = {r.doc_id: r.token_ids for r in encode_documents(docs, encoder).collect()}
    digests = {r.doc_id: r for r in encode_and_decode(docs, encoder).collect()}
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id] == ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert digests[doc_id].n_tokens == len(ids)
    assert encode_documents(none, encoder).columns == [*docs.columns, "token_ids"]
    assert encode_documents(none, encoder).count() == 0
