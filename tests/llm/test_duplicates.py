"""Line templates, exact copies and SimHash groups."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import xxhash

from tessera.llm import exact_copies, simhash
from tessera.llm.components import component_roots
from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups
from tests.llm.conftest import SCHEMA


def test_recurring_lines_go_from_all_but_the_first_text(spark, docs, none):
    banner = "Posted today by {} on 2024-01-{:02d} in the daily news of our little town"
    names = ["ann", "bob", "cem", "dee", "eva", "fay", "gus"]  # a field that varies without digits
    rows = [(i, f"Text number {'abcdefg'[i]} stands alone here\n{banner.format(names[i], i + 1)}\nok", "en", "a", 1, 1, 1) for i in range(7)]
    rows += [(50, rows[0][1], "en", "a", 1, 1, 1), (51, None, None, None, None, None, None)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == found[50] == rows[0][1] and found[51] is None
    assert all("Posted" not in found[i] and "stands alone" in found[i] and found[i].endswith("ok") for i in range(1, 7))
    assert sorted(map(str, drop_recurring_lines(docs).collect())) == sorted(map(str, docs.collect()))
    assert drop_recurring_lines(none).count() == 0


def without_recurring_lines(spark, texts):
    rows = [(i, text, "en", "a", 1, 1, 1) for i, text in enumerate(texts)]
    return [r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()]


def test_fields_of_few_values_stay_variable_in_many_texts(spark):
    line = "This page was written by n{} for all our readers in t{} and the towns around it"
    letters = "abcdefghijklmnopqrst"
    texts = [f"start{a}{b}\n{line.format(a, b)}" for a in letters for b in letters]
    assert without_recurring_lines(spark, texts) == [texts[0], *(t.split("\n")[0] for t in texts[1:])]


def test_lines_with_many_numbers_recur(spark):
    footers = ["Copyright 2024 Example Inc.", "12 34 56 78", "Call 555 0100 or 555 0101"]
    texts = ["\n".join([f"start{a}", *footers, f"Copyright {i} Example Ltd.", f"{i} {i} {i}", f"Row {i} {i}"]) for i, a in enumerate("abcdef")]
    rows_of_numbers = [f"start{a}\n{i} {i} {i}\nRow {i} {i}" for i, a in enumerate("abcdef")]
    assert without_recurring_lines(spark, texts) == [texts[0], *rows_of_numbers[1:]]


def test_short_lines_need_more_texts_and_long_ones_fewer(spark):
    passage = " ".join(f"word{a}{b}" for a in "abcdefgh" for b in "abcdefgh")
    texts = [f"start{a}{b}\nRead more\n\nend" for a in "abcdefgh" for b in "abcdefgh"]
    few = [f"{t}\nonly forty" if i < 40 else t for i, t in enumerate(texts)]
    few[3] += f"\n{passage}"
    few[60] += f"\n{passage}"
    want = [few[0], *(t.replace("\nRead more", "").replace("\nend", "") for t in few[1:])]
    want[60] = want[60].replace(f"\n{passage}", "")
    assert without_recurring_lines(spark, few) == want


def test_a_line_repeated_in_one_text_is_no_template(spark):
    listing = "\n".join(f"the next item is {name}" for name in ["red"] * 4 + ["blue"] * 4)
    rows = [(1, listing, "en", "a", 1, 1, 1), (2, "the next item is red\nbye", "en", "a", 1, 1, 1)]
    assert {r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == {r[1] for r in rows}


def test_chunk_hashes_combine():
    text = random.Random(1).randbytes(200_000)
    for which in (0, 1):
        whole = exact_copies.fingerprint(text, which)
        cut = 70_001
        left, right = (exact_copies.fingerprint(part, which) for part in (text[:cut], text[cut:]))
        assert exact_copies.combine(left, right, len(text) - cut, which) == whole
        value = 0
        for byte in text[:3000]:
            value = (value * exact_copies.BASES[which] + byte + 1) % exact_copies.PRIMES[which]
        assert exact_copies.fingerprint(text[:3000], which) == value


def check_copies(docs, rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for r in exact_copies.copy_groups(docs).collect():
        text = next(t or "" for i, t, *_ in rows if i == r.doc_id)
        assert (r.keep_id, r.group_size, r.kept) == (max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_copies_and_colliding_fingerprints(docs, none, rows, monkeypatch):
    check_copies(docs, rows)
    assert exact_copies.copy_groups(none).count() == 0
    real = exact_copies.hashed
    monkeypatch.setattr(exact_copies, "hashed", lambda texts: real(texts) | dict.fromkeys(exact_copies.KEYS, [1] * len(texts)))
    check_copies(docs.where("length(text) < 200"), [r for r in rows if r[1] is not None and len(r[1]) < 200])


def test_chunks_of_long_texts_are_rows_of_their_own(spark, monkeypatch):
    real = exact_copies.hashed

    def short_only(texts):
        assert all(len(t) <= 100_000 for t in texts)
        return real(texts)

    monkeypatch.setattr(exact_copies, "LONG_BYTES", 100_000)
    monkeypatch.setattr(exact_copies, "hashed", short_only)
    long = "aé漢" * 40_000
    even = "x" * (2 * exact_copies.CHUNK_BYTES)
    rows = [(1, long), (2, long[:-1] + "b"), (3, long), (4, even), (5, even), (5, even), (6, "short"), (7, "short"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check_copies(docs, rows)
    assert exact_copies.copy_groups(docs).count() == len(rows)
    hashes = exact_copies.long_text_hashes(docs.where("doc_id < 6").withColumnRenamed("doc_id", "id")).orderBy("id").collect()
    want = real([text.encode() for _, text in rows[:6]])
    assert all([r[name] for r in hashes] == values for name, values in want.items())


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) > 2 else [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_are_all_found(spark):
    draw = random.Random(5)
    values = set()
    for size in (1, 3, 90, 200):
        centre = draw.getrandbits(64)
        for _ in range(size):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))))
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    got = {tuple(sorted(r)) for r in fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    want = {tuple(sorted((a, b))) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert got == want


def crowded_values(seed: int, changed_bits: int, n: int) -> list[int]:
    """Distinct fingerprints that differ from a common one in up to two of its lowest bits."""
    draw = random.Random(seed)
    centre = draw.getrandbits(62)
    return sorted({centre ^ sum(1 << b for b in draw.sample(range(changed_bits), draw.randint(0, 2))) for _ in range(n)})


def close(values: list[int]) -> set[tuple[int, int]]:
    return {(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2}


def test_large_buckets_miss_no_pair_in_any_row_order(spark, monkeypatch):
    draw, values = random.Random(8), crowded_values(8, 62, 150)
    for cut in (1, 70, 149):
        rows = [{"bucket": 7, "fingerprint": v} for v in draw.sample(values, len(values))]
        rows = [{"bucket": 3, "fingerprint": values[0]}, *rows, {"bucket": 9, "fingerprint": values[0]}]
        batches = [pa.RecordBatch.from_pylist(rows[:cut]), pa.RecordBatch.from_pylist(rows[cut:])]
        assert {tuple(sorted(p.values())) for pairs in simhash.compare_buckets(iter(batches), 2) for p in pairs.to_pylist()} == close(values)
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 16)
    shuffled = spark.createDataFrame([(v,) for v in draw.sample(values, len(values))], "fingerprint long").repartition(5)
    assert {tuple(sorted(r)) for r in fingerprint_links(shuffled).collect()} == close(values)


def test_rows_of_a_large_bucket_are_copied_a_fixed_number_of_times(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGE_BUCKET", 100)
    values = crowded_values(3, 30, 3000)
    assert len(values) > 400  # the upper half of the bits is the same in all of them
    sent = spark.sparkContext.accumulator(0)
    real = simhash.compare_buckets

    def counted(batches, radius):
        def seen():
            for batch in batches:
                sent.add(batch.num_rows)
                yield batch
        return real(seen(), radius)

    monkeypatch.setattr(simhash, "compare_buckets", counted)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(sorted(r)) for r in links.collect()} == close(values)
    assert 0 < sent.value <= 6 ** 3 * len(values)


def test_groups_of_odd_documents(docs, none, rows):
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{slow_fingerprint(t):016x}" for i, t, *_ in rows}
    assert got[0].component_id == got[1].component_id == got[2].component_id == 0 and got[5].component_id == got[7].component_id == 4
    kept = drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in got.values()} and kept.columns == docs.columns
    assert near_duplicate_groups(none).count() == 0


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 203), (203, 201), (201, 200), (300, 300)]
    random.Random(2).shuffle(links)
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 140)}, 201: 200, 203: 200}
