"""Article jobs: label lookup, landing lines, tokens, term counts and topic classifier."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.tokens import tokenize
from tessera.plans import articles
from tessera.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (articles.article_label_encoding, articles.ARTICLE_LABEL_ENCODING_SQL),
    (articles.article_tsv_lines, articles.ARTICLE_TSV_LINES_SQL),
    (articles.article_tokens, articles.ARTICLE_TOKENS_SQL),
    (articles.article_term_frequencies, articles.ARTICLE_TERM_FREQUENCIES_SQL),
    (articles.topic_article_counts, articles.TOPIC_ARTICLE_COUNTS_SQL),
    (articles.topic_keywords, articles.TOPIC_KEYWORDS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_article_job_matches_sql(spark, root, query, sql):
    assert_same(query(spark, root), root, sql)


def test_tokenizer_examples(spark):
    df = spark.createDataFrame([("Wi-Fi 很好",), ("No.1 ABC１２",), ("",), ("K",)], "t string")
    got = [r.tokens for r in df.select(tokenize("t").alias("tokens")).collect()]
    assert got == [["wi", "fi", "很", "好"], ["no", "1", "abc"], [], []]


def test_unknown_tag_fails_and_is_named(spark):
    # A topic dictionary and tags made up for the test.
    topics = spark.createDataFrame([("体育", 0)], "tag string, label int")
    rows = spark.createDataFrame([(1, "体育"), (2, "体育 ")], "id int, tag string")
    with pytest.raises(Exception) as err:
        articles.with_labels(rows, topics).count()
    assert "unknown topic tag" in str(err.value) and "体育 " in str(err.value)


def test_loader_rejects_wrong_field_count(spark, scratch):
    topics = spark.createDataFrame([("a", 0)], "tag string, label int")
    path = os.path.join(scratch, "lines")
    os.makedirs(path)
    # Article lines made up for the test.
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8") as out:
        out.write("web\ta\tgood text\nweb\ta\textra\tfield\n")
    with pytest.raises(Exception) as err:
        articles.load_article_lines(spark, path, topics).collect()
    assert "malformed article line" in str(err.value)


def test_lines_round_trip_through_loader(spark, root, scratch):
    target = os.path.join(scratch, "landed")
    articles.article_tsv_lines(spark, root, target=target)
    loaded = articles.load_article_lines(spark, target, read_table(spark, root, "topics"))
    assert loaded.count() == read_table(spark, root, "articles").count()


def test_term_counts_sum_to_token_counts(spark, root):
    tf = articles.article_term_frequencies(spark, root).groupBy("article_id").agg(F.sum("tf").alias("s"))
    tokens = articles.article_tokens(spark, root).select("article_id", F.size("tokens").alias("n"))
    joined = tokens.join(tf, "article_id", "left").where(F.coalesce("s", F.lit(0)) != F.col("n"))
    assert joined.count() == 0


def test_topic_classifier_beats_majority(spark, large_root):
    row = articles.text_topic_classifier(spark, large_root).first()
    assert row.n_train > 0 and row.n_test > 0
    assert row.accuracy > row.majority_share + 0.3


def test_keywords_of_a_single_tag_and_exact_ties(spark):
    rows = [("a", "x x y"), ("a", "y z"), ("a", "..."), ("a", None)]
    got = [tuple(r) for r in articles.tag_keywords(spark.createDataFrame(rows, "tag string, body string")).orderBy("rank").collect()]
    assert got == [("a", 1, "y", 2, 1.0), ("a", 2, "x", 1, 0.5), ("a", 3, "z", 1, 0.5)]


def test_latent_topics_capture_the_most(spark, small_root, scratch):
    got = {r.article_id: r.coords for r in articles.article_latent_topics(spark, small_root, 5, f"{scratch}/directions").collect()}
    tokens = {r.article_id: r.tokens for r in articles.article_tokens(spark, small_root).collect() if r.tokens}
    assert got.keys() == tokens.keys()
    terms = sorted({t for ts in tokens.values() for t in ts})
    place = {t: i for i, t in enumerate(terms)}
    table = np.zeros((len(tokens), len(terms)))
    for row, ts in enumerate(tokens.values()):
        for t in ts:
            table[row, place[t]] += 1
    table /= np.linalg.norm(table, axis=1)[:, None]
    best = np.linalg.svd(table, compute_uv=False)[:5] ** 2
    weights = (np.array([got[a] for a in tokens]) ** 2).sum(axis=0)
    assert np.allclose(weights, best, rtol=1e-6)
    new = spark.createDataFrame([(1, ["\u0001 never seen"]), (2, [terms[0], "\u0001 never seen"])], "article_id long, tokens array<string>")
    placed = {r.article_id: r.coords for r in articles.place_articles(new, spark.read.parquet(f"{scratch}/directions")).collect()}
    assert placed[1] == [] and len(placed[2]) == 5
