"""Learning words from texts without spaces: the laws of cutting, a slow version, and the bits that the words save."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter

import pytest

from tessera.operators.segment import LISTING, cheapest_cut, count_strings, learn_words
from tessera.plans import articles


def cost(texts):
    """Bits to write the texts word by word and to list each distinct word."""
    counts = Counter(word for words in texts for word in words)
    total = sum(counts.values())
    return sum(n * math.log2(total / n) for n in counts.values()) + LISTING * sum(map(len, counts))


@pytest.fixture(scope="module")
def cut_articles(spark, root):
    return {row.article_id: row.words for row in articles.article_words(spark, root).collect()}


def test_words_join_to_the_tokens(spark, root, cut_articles):
    tokens = {row.article_id: row.tokens for row in articles.article_tokens(spark, root).collect()}
    assert cut_articles.keys() == tokens.keys()
    assert all("".join(cut_articles[i]) == "".join(tokens[i]) for i in tokens)
    bodies = {row.article_id: row.body for row in spark.read.parquet(os.path.join(root, "articles.parquet")).collect()}
    by_body = {}
    for i, words in cut_articles.items():
        assert by_body.setdefault(bodies[i].lower(), words) == words
        # Each word stands in the body without a gap.
        assert all(word in bodies[i].lower() for word in words)


def test_words_save_bits(spark, root, cut_articles):
    tokens = [row.tokens for row in articles.article_tokens(spark, root).collect()]
    assert cost(cut_articles.values()) < 0.8 * cost(tokens)


def test_cheapest_cut_equals_trying_all_cuts():
    bits = {"山": 3.0, "水": 2.5, "山水": 4.0, "水山": 5.0, "山水山": 6.2, "花": 6.0}
    for run in map("".join, itertools.product("山水花𠀀", repeat=5)):
        def price(cut):
            return sum(bits.get(word, 20.0 if len(word) == 1 else math.inf) for word in cut)

        cuts = []
        for ends in itertools.product([False, True], repeat=len(run) - 1):
            borders = [0, *[i + 1 for i, end in enumerate(ends) if end], len(run)]
            cuts.append([run[a:b] for a, b in itertools.pairwise(borders)])
        found = cheapest_cut(run, bits, 3, 20.0)
        assert "".join(found) == run and price(found) == pytest.approx(min(map(price, cuts)))


def test_long_run_without_a_stop():
    run = "山水花" * 100_000
    assert cheapest_cut(run, {"山水": 1.0, "花": 1.0}, 2, 20.0) == ["山水", "花"] * 100_000


def test_string_counts(spark):
    runs = {"山水山水": 2, "花": 3, "𠀀山水": 1}
    want = Counter()
    for run, n in runs.items():
        for start, end in itertools.combinations(range(len(run) + 1), 2):
            if end - start <= 3:
                want[run[start:end]] += n
    got = count_strings(spark.createDataFrame(list(runs.items()), "run string, n bigint"), 3).collect()
    assert {row.word: row.n for row in got} == want


def test_rare_strings_are_left_out_before_the_shuffle(spark):
    """Only recurring strings are kept, with exact counts wherever the batches of a task end."""
    runs = [("山水山水花", 1), ("花山水", 1), ("水", 2), ("𠀀花", 1)]
    counts, first, last = Counter(), Counter(), Counter()
    for run, n in runs:
        for start, end in itertools.combinations(range(len(run) + 1), 2):
            if end - start <= 4:
                counts[run[start:end]] += n
                first[run[start:end]] += n * (start == 0)
                last[run[start:end]] += n * (end == len(run))
    want = {(word, n, first[word], last[word]) for word, n in counts.items() if n > 1 or len(word) == 1}
    rows = spark.createDataFrame(runs, "run string, n bigint")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    try:
        for size in (1, 2, 3, 10_000):
            spark.conf.set(setting, size)
            assert set(map(tuple, count_strings(rows, 4, least=2).collect())) == want
    finally:
        spark.conf.set(setting, before)


def test_finds_planted_words_and_handles_odd_texts(spark, scratch):
    """Texts made up for the test: two fixed words among single characters in random order, and odd bodies."""
    draw = random.Random(5)
    pieces = [chr(0x4E00 + i) for i in range(40)] + ["葡萄", "蝴蝶"] * 10
    bodies = ["葡萄" + "".join(draw.choices(pieces, k=200)) + "蝴蝶" for _ in range(40)]
    odd = [None, "", "。, \n", "Ok OK", "石头" * 500, "龘"]
    rows = list(enumerate(bodies + odd))
    spark.createDataFrame(rows, "article_id bigint, body string").write.parquet(f"{scratch}/articles.parquet")
    got = {row.article_id: row.words for row in articles.article_words(spark, scratch, f"{scratch}/list").collect()}
    assert len(got) == len(rows) - 1
    assert all({"葡萄", "蝴蝶"} <= set(got[i]) for i in range(len(bodies)))
    assert [got[i] for i in (41, 42, 43, 45)] == [[], [], ["ok", "ok"], ["龘"]]
    assert "".join(got[44]) == odd[4]
    assert {"葡萄", "蝴蝶"} <= {row.word for row in spark.read.parquet(f"{scratch}/list").collect()}


def test_no_articles(spark):
    assert learn_words(spark.createDataFrame([], "body string"), "body") == {}
