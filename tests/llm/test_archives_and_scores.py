"""WARC archives, toxicity and the secret scan."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

from tessera.llm import warc
from tessera.llm.secret_scan import candidates, find_candidates, fit_filter, judge
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.llm.warc import read_archives, resolve_revisits, write_archives


def test_archives_give_every_page_back(spark, scratch):
    large = "<p>WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n é</p>" * 40
    pages = [(1, "http://a/ b\r\nX: y", large), (2, None, large), (9, "http://c", large), (3, "http://d", "same"), (4, "http://d", "same"),
             (5, "http://e", None), (6, "http://f", ""), (7, "http://g", large + "\r\n\r\n")]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"{scratch}/warc")
    records = read_archives(spark, f"{scratch}/warc")
    payloads = {r.page_id: r.payload for r in records.collect()}
    assert len(payloads) == len(pages)
    for r in resolve_revisits(records).collect():
        body = next(h or "" for i, _, h in pages if i == r.page_id).encode()
        revisit = r.page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert payloads[r.page_id] == (None if revisit else body)
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/empty")
    assert read_archives(spark, f"{scratch}/empty").count() == 0


def test_pages_without_an_id_keep_their_payload(spark, scratch):
    large = "<p>text</p>" * 200
    pages = [(None, "http://a", large), (None, "http://b", large), (4, "http://c", large), (3, None, large), (None, None, None)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/nameless")
    found = resolve_revisits(read_archives(spark, f"{scratch}/nameless")).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 0, "response", None), (0, len(large), "response", None), (0, len(large), "response", None), (3, len(large), "revisit", 4), (4, len(large), "response", None)]


def test_archives_of_large_pages_have_fewer_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 200_000)
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 20)
    sizes = [100] * 50 + [60_000 + i for i in range(12)] + [300_000]
    pages = [(i, "http://a", "x" * size) for i, size in enumerate(sizes)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/sized")
    files = [f.read_bytes() for f in Path(f"{scratch}/sized").glob("*.txt")]
    assert all(len(f) < 220_000 or f.count(b"WARC/1.1\r\n") == 1 for f in files)
    assert {r.page_id: len(r.payload) for r in read_archives(spark, f"{scratch}/sized").collect()} == dict(enumerate(sizes))


def test_toxic_sentences_are_learned_from_document_labels(spark, docs, none):
    """Made-up texts: a document is toxic when one sentence has one of two made-up words."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(60)]
    rows = []
    for i in range(600):
        sentences = [" ".join(draw.choices(words, k=8)) + "." for _ in range(5)]
        if i % 4 == 0:
            sentences[draw.randrange(5)] = " ".join(draw.choices(words, k=5) + [draw.choice(["zugrot", "vexxum"])]) + "!"
        rows.append((i, " ".join(sentences), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = {r.doc_id: r for r in score_toxicity(table, model).where("doc_id >= 400").collect()}
    right = [(scored[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]]
    assert sum(right) >= 0.95 * len(right)
    named = [s.sentence for r in scored.values() for s in r.sentences]
    assert named and sum("zugrot" in s or "vexxum" in s for s in named) >= 0.9 * len(named)
    odd = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == 0.0 and all(0 <= s <= 1 for s in odd.values())
    assert score_toxicity(none, model).count() == 0


def test_names_with_a_prefix_are_assigned_values():
    """All credentials here are made up."""
    text = b"DB_PASSWORD=correcthorse client_secret: 'battery' authToken=staple"
    assert [text[a:b] for a, b in candidates(text)] == [b"correcthorse", b"battery", b"staple"]


def test_secrets_are_told_from_placeholders(spark, docs, none):
    """All credentials here are made up."""
    draw = random.Random(6)
    rows = []
    for i in range(200):
        secret = i % 2 == 0
        value = "".join(draw.choices("0123456789abcdef", k=24)) if secret else f"your-password-{i % 9}00"
        rows.append((i, f"log in with password={value} today", int(secret)))
    table = spark.createDataFrame(rows, "doc_id long, text string, secret int")
    words = frozenset([b"your", b"password"])
    findings = find_candidates(table, ["doc_id", "secret"], words)
    assert findings.count() == 200
    judged = judge(findings.where("doc_id >= 120"), fit_filter(findings.where("doc_id < 120"))).collect()
    assert all(r.is_secret == bool(r.secret) for r in judged)
    assert find_candidates(docs, ["doc_id"], words).where("doc_id < 5").count() == 0
    assert find_candidates(none, ["doc_id"], words).count() == 0
