"""News article jobs: topic labels, tab-separated landing format, tokens, term
frequencies, per-topic counts and a naive Bayes topic classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, HashingTF, Normalizer
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import tokenize
from tessera.operators.guards import fail_unless
from tessera.operators.metrics import holdout_summary
from tessera.operators.segment import cut_rows, learn_words, text_runs
from tessera.operators.splits import DEFAULT_SEED, with_random_split
from tessera.session import fresh_path
from tessera.sinks.files import write_lines, write_table
from tessera.sources.tables import read_table

# Hash buckets of the term-frequency features (Spark's default width).
HASH_BUCKETS = 262_144
# Tables of terms up to this width would be squared on the driver.
WIDE = 16_384
MAX_TERMS = 1 << 20

ARTICLE_LABEL_ENCODING_SQL = """
SELECT a.article_id, a.category, a.tag, t.label FROM articles a JOIN topics t ON a.tag = t.tag
"""

ARTICLE_TSV_LINES_SQL = r"""
SELECT article_id,
       category || chr(9) || tag || chr(9) || regexp_replace(COALESCE(body, ''), '[\t\r\n]', ' ', 'g') AS line
FROM articles
"""

ARTICLE_TOKENS_SQL = r"""
SELECT article_id, list_transform(regexp_extract_all(body, '\p{Han}|[A-Za-z0-9]+'), lambda x: lower(x)) AS tokens
FROM articles WHERE body IS NOT NULL
"""

ARTICLE_TERM_FREQUENCIES_SQL = r"""
SELECT article_id, term, CAST(COUNT(*) AS BIGINT) AS tf FROM (
  SELECT article_id, lower(unnest(regexp_extract_all(body, '\p{Han}|[A-Za-z0-9]+'))) AS term
  FROM articles WHERE body IS NOT NULL)
GROUP BY article_id, term
"""

TOPIC_ARTICLE_COUNTS_SQL = """
SELECT tag, CAST(COUNT(*) AS BIGINT) AS n_articles, CAST(COUNT(DISTINCT body) AS BIGINT) AS n_distinct_bodies,
       CAST(COUNT(*) FILTER (WHERE body IS NULL) AS BIGINT) AS n_null_bodies
FROM articles GROUP BY tag
"""

TOPIC_KEYWORDS_SQL = r"""
WITH terms AS (
  SELECT tag, list_distinct(list_transform(regexp_extract_all(body, '\p{Han}|[A-Za-z0-9]+'), lambda x: lower(x))) AS terms
  FROM articles WHERE body IS NOT NULL
), docs AS (SELECT * FROM terms WHERE len(terms) > 0),
sizes AS (SELECT tag, COUNT(*)::HUGEINT AS n_tag, SUM(COUNT(*)) OVER ()::HUGEINT - COUNT(*) AS n_rest FROM docs GROUP BY tag),
counts AS (SELECT tag, term, COUNT(*) AS n FROM (SELECT tag, unnest(terms) AS term FROM docs) GROUP BY tag, term),
both_sides AS (SELECT *, SUM(n) OVER (PARTITION BY term)::HUGEINT - n AS n_out FROM counts JOIN sizes USING (tag)),
scored AS (SELECT *, n * greatest(n_rest, 1) - n_out * n_tag AS lead FROM both_sides),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY lead DESC, term) AS rank FROM scored WHERE lead > 0)
SELECT tag, CAST(rank AS INT) AS rank, term, n AS n_articles,
       n / n_tag::DOUBLE - CASE WHEN n_rest > 0 THEN n_out / n_rest::DOUBLE ELSE 0 END AS score
FROM ranked WHERE rank <= 10
"""


def with_labels(df: DataFrame, topics: DataFrame, tag: str = "tag") -> DataFrame:
    """``df`` with the ``label`` of its tag from the topic dictionary. The tag must
    match exactly; a null or unknown tag fails the job and the error names it. """
    dictionary = topics.select(F.col("tag").alias(tag), "label")
    joined = df.join(dictionary, tag, "left")
    return fail_unless(
        joined,
        F.col("label").isNotNull() & F.col(tag).isNotNull() & (F.col(tag) != ""),
        F.format_string("unknown topic tag: %s", F.coalesce(F.to_json(F.array(F.col(tag))), F.lit("null"))),
    )


def tsv_line(category: str = "category", tag: str = "tag", body: str = "body") -> F.Column:
    """``category TAB tag TAB text`` where text is the body with every tab, CR and LF
    replaced by a space (a null body gives empty text)."""
    text = F.regexp_replace(F.coalesce(F.col(body), F.lit("")), r"[\t\r\n]", " ")
    return F.concat(F.col(category), F.lit("\t"), F.col(tag), F.lit("\t"), text)


def load_article_lines(spark: SparkSession, path: str, topics: DataFrame) -> DataFrame:
    """Typed articles (``category, label, text``) from tab-separated text files.

    Each line must split on TAB into exactly three fields (empty fields kept); the tag
    must be in the topic dictionary. The first bad line or tag fails the job and the
    error names it.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    fields = lines.withColumn("f", F.split("line", "\t", -1))
    checked = fail_unless(
        fields,
        F.size("f") == 3,
        F.format_string("malformed article line (%d fields): %s", F.size("f"), F.col("line")),
    )
    typed = checked.select(F.col("f")[0].alias("category"), F.col("f")[1].alias("tag"), F.col("f")[2].alias("text"))
    return with_labels(typed, topics).select("category", "label", "text")


def article_label_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Every article with the class number of its topic tag. The distinct tags are looked up first,
    so an unknown tag fails the job before it returns a row."""
    articles = read_table(spark, root, "articles").select("article_id", "category", "tag")
    topics = read_table(spark, root, "topics")
    with_labels(articles.select("tag").distinct(), topics).count()
    return with_labels(articles, topics).select("article_id", "category", "tag", "label")


def article_tsv_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Articles flattened into tab-separated lines, written as text files (one article
    per line); returns the lines with their article ids."""
    lines = read_table(spark, root, "articles").select("article_id", tsv_line().alias("line"))
    write_lines(lines, "line", target or fresh_path(spark, "article_lines"))
    return lines


def article_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token list of every article with a body."""
    articles = read_table(spark, root, "articles").where(F.col("body").isNotNull())
    return articles.select("article_id", tokenize("body").alias("tokens"))


def article_words(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every article with a body as an array of words. Which characters form words is learned from the articles; the
    word list with its counts is stored at ``path`` (default: a new folder), so that new articles can be cut alike."""
    articles = read_table(spark, root, "articles").where(F.col("body").isNotNull())
    words = learn_words(articles, "body")
    listed = pa.table([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])
    write_table(spark.createDataFrame(listed), path or fresh_path(spark, "article_word_list"))
    return cut_rows(articles.select("article_id", text_runs("body").alias("words")), "words", words)


def article_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each term in each article."""
    terms = article_tokens(spark, root).select("article_id", F.explode("tokens").alias("term"))
    return terms.groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def topic_article_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: articles, distinct non-null bodies and null bodies.

    Bodies are compared through their SHA-256 digests, so the shuffle carries 32
    bytes per distinct body instead of texts of up to tens of kilobytes.
    """
    articles = read_table(spark, root, "articles").select("tag", F.sha2("body", 256).alias("digest"))
    per_body = articles.groupBy("tag", "digest").agg(F.count(F.lit(1)).alias("n"))
    return per_body.groupBy("tag").agg(
        F.sum("n").cast("bigint").alias("n_articles"),
        F.count("digest").alias("n_distinct_bodies"),
        F.coalesce(F.sum(F.when(F.col("digest").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null_bodies"),
    )


def tag_keywords(articles: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` terms whose share of the tag's articles exceeds their share of all other
    articles the most: ``tag, rank, term, n_articles, score``. Ties go to the lower term.

    Within a tag both shares have fixed denominators, so terms are ranked by whole numbers and
    equal scores tie exactly. Articles are folded into counts per tag and term before any join.
    """
    tokens = articles.where(F.col("body").isNotNull()).select("tag", F.array_distinct(tokenize("body")).alias("terms"))
    tokens = tokens.where(F.size("terms") > 0)
    sizes = tokens.groupBy("tag").agg(F.count(F.lit(1)).alias("n_tag"))
    sizes = sizes.withColumn("n_rest", sizes.agg(F.sum("n_tag")).scalar() - F.col("n_tag"))
    counts = tokens.select("tag", F.explode("terms").alias("term")).groupBy("tag", "term").agg(F.count(F.lit(1)).alias("n_articles"))
    everywhere = counts.groupBy("term").agg(F.sum("n_articles").alias("n_term"))
    scored = counts.join(everywhere, "term").join(sizes, "tag").withColumn("n_out", F.col("n_term") - F.col("n_articles"))
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("n_articles", "n_out", "n_tag", "n_rest")}
    lead = wide["n_articles"] * F.greatest(wide["n_rest"], F.lit(1).cast("decimal(18,0)")) - wide["n_out"] * wide["n_tag"]
    order = Window.partitionBy("tag").orderBy(F.col("lead").desc(), "term")
    ranked = scored.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    share_out = F.coalesce(F.try_divide("n_out", "n_rest"), F.lit(0.0))
    return ranked.select("tag", "rank", "term", "n_articles", (F.col("n_articles") / F.col("n_tag") - share_out).alias("score"))


def topic_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten terms that best tell each tag's articles from all others, to check tags before a
    classifier is trained on them."""
    return tag_keywords(read_table(spark, root, "articles"))


def topic_features(articles: DataFrame, topics: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Articles with tokens, tagged into a random 70/30 split (tagged straight after the
    scan), with their class label and hashed term counts."""
    tagged = with_random_split(articles, (0.7, 0.3), seed=seed)
    labelled = with_labels(tagged.select("article_id", "tag", "split", "body"), topics)
    rows = labelled.where(F.col("body").isNotNull()).withColumn("tokens", tokenize("body"))
    rows = rows.where(F.size("tokens") > 0).select(
        "article_id", "split", "tokens", F.col("label").cast("double").alias("label")
    )
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=HASH_BUCKETS).transform(rows)


def classify_topics(features: DataFrame, smoothing: float = 1.0) -> tuple[int, DataFrame]:
    """Train multinomial naive Bayes on the 'train' part of ``topic_features`` rows;
    returns the number of training articles and the scored 'test' part
    (``article_id, label, prediction``)."""
    train = features.where(F.col("split") == "train")
    test = features.where(F.col("split") == "test")
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial", labelCol="label").fit(train)
    return train.count(), model.transform(test).select("article_id", "label", "prediction")


def text_topic_classifier(spark: SparkSession, root: str, target: str | None = None,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out accuracy of a naive Bayes topic classifier; the scored test articles are
    kept as a table and the summary is computed from that table."""
    # Tokenising is the expensive step and the fit, the count and the scoring all
    # read the features, so they are computed once.
    features = topic_features(read_table(spark, root, "articles"), read_table(spark, root, "topics"), seed)
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, scored = classify_topics(features)
        target = target or fresh_path(spark, "topic_predictions")
        write_table(scored, target)
    finally:
        features.unpersist()
    return holdout_summary(n_train, spark.read.parquet(target))


def topic_directions(articles: DataFrame, k: int = 35) -> DataFrame:
    """The ``k`` directions in which the term counts of articles (``tokens``) vary most: ``term, weights``.

    Counts are taken at unit length for each article. The directions are the leading right singular vectors
    of the sparse table of counts, found by multiplying it with single vectors; there are fewer if the articles have
    fewer. All terms pass through the driver, which must hold ``k`` numbers for each, so more than ``MAX_TERMS`` are refused.
    """
    terms = sorted(r.term for r in articles.select(F.explode("tokens").alias("term")).distinct().limit(MAX_TERMS + 1).collect())
    if len(terms) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} terms")
    spark = articles.sparkSession
    schema = "term string, weights array<double>"
    if not terms:
        return spark.createDataFrame([], schema)
    # Fillers that are no token keep the table wide, for which Spark does not build the square matrix of all terms.
    fillers = [f" {i}" for i in range(WIDE - len(terms))]
    counter = CountVectorizerModel.from_vocabulary(terms + fillers, inputCol="tokens", outputCol="counts")
    profiles = Normalizer(inputCol="counts", outputCol="profile", p=2.0).transform(counter.transform(articles)).select("profile")
    profiles = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = RowMatrix(MLUtils.convertVectorColumnsFromML(profiles)).computeSVD(min(k, len(terms), profiles.count())).V.toArray()[: len(terms)]
    finally:
        profiles.unpersist()
    return spark.createDataFrame(pa.table([pa.array(terms), pa.array(list(found), pa.list_(pa.float64()))], ["term", "weights"]), schema)


def place_articles(articles: DataFrame, directions: DataFrame) -> DataFrame:
    """``article_id`` and ``coords``, the profile of its terms along each direction; terms without weights, which
    only new articles have, count towards the length of the profile."""
    counts = articles.select("article_id", F.explode("tokens").alias("term")).groupBy("article_id", "term").agg(F.count(F.lit(1)).alias("n"))
    length = F.sqrt(F.sum(F.col("n") * F.col("n")))
    parts = counts.join(directions, "term", "left").groupBy("article_id").agg(
        length.alias("length"), F.sort_array(F.collect_list(F.struct("term", "n", "weights"))).alias("terms"))
    # Added up in the order of the terms, so that equal articles get equal numbers.
    width = F.array_max(F.transform("terms", lambda t: F.size(F.coalesce(t["weights"], F.array()))))
    nothing = F.array_repeat(F.lit(0.0), width)
    total = F.aggregate(F.filter("terms", lambda t: t["weights"].isNotNull()), nothing,
                        lambda sums, t: F.zip_with(sums, t["weights"], lambda a, b: a + b * t["n"]))
    return parts.select("article_id", F.transform(total, lambda x: x / F.col("length")).alias("coords"))


def article_latent_topics(spark: SparkSession, root: str, k: int = 35, path: str | None = None) -> DataFrame:
    """Each article as ``k`` numbers that capture its vocabulary. The directions behind them are stored at ``path``
    (default: a new folder), so that ``place_articles`` can place new articles without a new fit."""
    path = path or fresh_path(spark, "topic_directions")
    tokens = article_tokens(spark, root).where(F.size("tokens") > 0)
    write_table(topic_directions(tokens, k), path)
    return place_articles(tokens, spark.read.parquet(path))
