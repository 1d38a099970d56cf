"""Quality votes and the mix of sources."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.mixing import LEAST_WEIGHT, key_bin, mix_documents, sampling_key, source_targets
from tessera.llm.quality import SIGNAL_NAMES, keep_good_documents, text_signals
from tests.llm.conftest import SCHEMA


def counted(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_signals_match_plain_counting(rows):
    texts = [r[1] or "" for r in rows] + ["a b c d e f g h\na b c d e f g h", "#1 <b> |\nx\n\nx\n \n "]
    found = text_signals([t.encode() for t in texts])
    assert list(zip(*(found[name] for name in SIGNAL_NAMES[:5]))) == [counted(t) for t in texts]


def test_junk_goes_and_prose_stays(spark, none):
    clean = [(i, f"Story {i} begins. " + " ".join(f"word{i}x{j} and" for j in range(30)), "en", "a", 1, 1, 1) for i in range(40)]
    junk = [(100 + i, " ".join(f"w{i}x{j}$$$" for j in range(50)), "en", "a", 1, 1, 1) for i in range(8)]
    short = [(200, "Too short.", "en", "a", 1, 1, 1), (201, None, None, None, None, None, None)]
    docs = spark.createDataFrame(clean + junk + short, SCHEMA)
    kept = keep_good_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    assert kept.columns == docs.columns
    assert keep_good_documents(none).count() == 0


def shared_out(sizes: dict, weights=(1, 2, 3)) -> dict:
    """Targets by sharing the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    targets, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in list(open_):
            targets[s] += left * weight[s] / total
        left = sum(max(0.0, targets[s] - 3 * sizes[s]) for s in open_)
        for s in [s for s in open_ if targets[s] >= 3 * sizes[s]]:
            targets[s] = 3.0 * sizes[s]
            open_.remove(s)
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, None: 7}, {"a": 5}, {"a": 0, "b": 0}, {"é": 100, "z": 1, "b": 1, None: 300, "c": 40}])
def test_targets_share_by_weight_under_caps(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    want = shared_out(sizes)
    assert {r.source: pytest.approx(want[r.source]) for r in got} == {r.source: r.target for r in got}


def test_mix_comes_near_its_targets(spark, docs, none):
    rows = [(i, "w " * (5 + i % 7), "en", "big" if i % 3 else f"s{i % 5}", None, None, None) for i in range(2000)]
    table = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_documents(table).groupBy("source", "doc_id").agg(F.count(F.lit(1)).alias("n")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, _, source, *_ in rows:
        sizes[source] += len(text.split())
    for r in mixed:
        assert r.n <= 3
        taken[r.source] += r.n * (5 + r.doc_id % 7)
    assert all(abs(taken[s] - target) <= 11 for s, target in shared_out(dict(sizes)).items())
    assert sorted(map(str, mix_documents(docs).collect())) == sorted(map(str, mix_documents(docs.repartition(7)).collect()))
    assert mix_documents(none).columns == docs.columns and mix_documents(none).count() == 0


def test_good_documents_are_taken_more_often(spark):
    """Half of the texts are made up of words with symbols, which the quality rules hold for bad."""
    prose = " ".join(f"word{j} and" for j in range(20))
    junk = " ".join(f"w{j}$$$" for j in range(40))
    rows = [(i, f"{'Story' if i % 2 else 'a$b'} n{i}x {prose if i % 2 else junk}", "en", "large" if i < 3000 else "small", None, None, None)
            for i in range(3300)]
    taken = Counter(r.doc_id % 2 for r in mix_documents(spark.createDataFrame(rows, SCHEMA)).where("source = 'large'").collect())
    assert taken[1] > 1.3 * taken[0] > 0


def test_no_bin_of_keys_is_crowded(spark):
    for weight in (LEAST_WEIGHT, 0.4, 1.0):
        keys = spark.range(200_000).select(sampling_key(F.col("id"), F.lit(weight)).alias("key"))
        bins = keys.select(F.floor(key_bin("key") / 256).alias("bin"), "key").groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("low"))
        found = bins.orderBy("bin").collect()
        assert max(r.n for r in found) < 200_000 * 6 / 256 and [r.low for r in found] == sorted(r.low for r in found)
