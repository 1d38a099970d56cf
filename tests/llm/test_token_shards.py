"""Token shards: rank and select against plain lists, and the round trip through files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import token_shards
from tessera.llm.token_shards import WaveletMatrix, count_tokens, find_token, load_word_ids, read_token_shards, write_token_shards


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 20) | st.integers(0, 60_000), max_size=300))
def test_matrix_answers_like_a_list(ids):
    matrix = WaveletMatrix.of(np.array(ids, np.uint32))
    assert matrix.ids().tolist() == ids
    assert matrix.access(np.arange(len(ids))).tolist() == ids
    for token in {*ids[:5], 3, 99_999}:
        assert matrix.find(token).tolist() == [i for i, x in enumerate(ids) if x == token]
        assert matrix.count(token) == ids.count(token)
        assert matrix.count(token, len(ids) // 2) == ids[: len(ids) // 2].count(token)


@pytest.fixture(scope="module")
def library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("shard_tokens", [1, 50, 1 << 22])
def test_documents_come_back_from_the_files(spark, docs, rows, none, library, scratch, shard_tokens):
    extra = [(None, "no id", None, None, None, None, None), (3, "again <|startoftext|> <|startoftext|>x", None, None, None, None, None)]
    target = f"{scratch}/shards"
    write_token_shards(docs.unionAll(spark.createDataFrame(extra, docs.schema)), target, load_word_ids(), shard_tokens=shard_tokens)
    want = sorted(((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (2,)) for r in rows + extra), key=str)
    read = read_token_shards(spark, target).collect()
    assert sorted(((r.id, tuple(np.frombuffer(r.token_ids, "<u4").tolist())) for r in read), key=str) == want
    in_order = sorted(read, key=lambda r: (r.part, r.nth, r.first))
    ids = [-1 if r.id is None else r.id for r in in_order]
    assert ids == sorted(ids)
    token = want[5][1][0]
    places = sorted((str(r.id), r.place) for r in find_token(spark, target, token).collect())
    assert places == sorted((str(i), k) for i, tokens in want for k, t in enumerate(tokens) if t == token)
    counts = {r.token: r.n for r in count_tokens(spark, target, [2, token]).collect()}
    assert counts[2] == sum(t.count(2) for _, t in want) and counts[token] == len(places)
    write_token_shards(none, f"{scratch}/empty", load_word_ids())
    assert read_token_shards(spark, f"{scratch}/empty").count() == 0


def test_latin_pieces_are_merged_without_normalising_them_again(library):
    # Made-up texts with accents, byte letters of two bytes, contractions and numbers.
    texts = ["L'Été d'ÀÇÉ it's we'll '' 'tis x²5 naïve\u00a0Straße", "ŁÓDŹ ſ µm «quoted» $3.50 I'D", ""]
    encoder = load_word_ids()
    encoder.build()
    encoder.library = object()
    got = [np.frombuffer(ids, encoder.width).tolist() for ids in encoder.encode([t.encode() for t in texts], 2)["token_ids"]]
    assert got == [library.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_ids_are_moved_in_blocks(monkeypatch):
    monkeypatch.setattr(token_shards, "NEAR", 5)
    ids = np.arange(64, dtype=np.uint16) * 37 % 50
    matrix = WaveletMatrix.of(ids)
    assert matrix.ids().tolist() == ids.tolist()
    assert all(matrix.find(i).tolist() == np.flatnonzero(ids == i).tolist() for i in range(50))


def test_pieces_keep_their_ids_when_met_again_or_forgotten(library, monkeypatch):
    # Made-up texts of both kinds, Latin and other.
    texts = ["one two one", "раз two", "", "two, three раз one"]
    want = [library.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    encoder = load_word_ids()
    for cached in (1000, 1000, 0):
        monkeypatch.setattr(token_shards, "CACHED_PIECES", cached)
        got = encoder.encode([t.encode() for t in texts], 2)["token_ids"]
        assert [np.frombuffer(ids, encoder.width).tolist() for ids in got] == want
    assert list(encoder.numbers.values()) == list(range(len(encoder.sizes)))


def test_checksums_of_all_documents(spark, root, library, scratch):
    from tessera.llm.token_shards import document_token_shards
    from tessera.sources.tables import read_table

    texts = {r.doc_id: r.text for r in read_table(spark, root, "documents").select("doc_id", "text").where("n_chars < 2000").collect()}
    start = 0
    for row in sorted(document_token_shards(spark, root, f"{scratch}/all").collect()):
        assert row.start == start
        start += row.n_tokens
        if row.doc_id in texts:
            ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
            assert (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) == (row.n_tokens, row.ids_crc32)
