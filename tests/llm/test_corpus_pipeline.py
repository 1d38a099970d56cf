"""The stages from documents to token ids, one after the other."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import SCHEMA


def test_result_has_whole_documents_only(spark, small_root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = corpus_pipeline.run(spark, small_root).collect()
    assert rows
    for r in rows:
        assert len(r.text.split()) >= 20
        assert r.token_ids == library.encode(r.text, add_special_tokens=False).ids


def test_stages_take_odd_and_no_documents(spark, docs, none):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, none, spark.createDataFrame([(None,) * 7] * 2, SCHEMA)):
            made = stage(spark, table, "")
            made.collect()
            assert made.columns[: len(docs.columns)] == docs.columns, name
