"""Jobs over the labelled feature rows: indexing reports, classifiers, scaling,
principal components and text exports.

Random 70/30 splits tag rows straight after the scan, so every model sees the same
parts; the prepared rows are persisted once for all fits of a job and released at
the end. Scored test rows are written as a table and the accuracy is read from it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import bracketed, libsvm_line
from tessera.operators import classify
from tessera.operators.features import (
    as_array,
    as_vector,
    feature_categories,
    feature_indexer,
    label_index,
    label_indexer,
    principal_components,
    standardizer,
)
from tessera.operators.metrics import holdout_summary
from tessera.operators.splits import DEFAULT_SEED, with_random_split
from tessera.session import fresh_path
from tessera.sinks.files import write_csv, write_lines, write_table
from tessera.sources.tables import read_table

N_FEATURES = 8

SAMPLE_LABEL_INDEX_SQL = """
SELECT label, label_text, n, CAST(row_number() OVER (ORDER BY n DESC, label_text) - 1 AS INT) AS label_index
FROM (SELECT label, CAST(label AS VARCHAR) AS label_text, CAST(COUNT(*) AS BIGINT) AS n
      FROM samples WHERE label IS NOT NULL GROUP BY label)
"""

SAMPLE_FEATURE_CATEGORIES_SQL = """
WITH cells AS (
  SELECT CAST(p - 1 AS INT) AS position, features[p] AS value
  FROM samples, range(1, 9) AS r(p)
), per_value AS (
  SELECT position, value, CAST(COUNT(*) AS BIGINT) AS n FROM cells GROUP BY position, value
), categorical AS (
  SELECT position FROM per_value GROUP BY position HAVING COUNT(*) <= 4
)
SELECT position, value,
       CAST(row_number() OVER (PARTITION BY position ORDER BY value <> 0.0, value) - 1 AS INT) AS code, n
FROM per_value WHERE position IN (SELECT position FROM categorical)
"""


def samples_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "samples")


def sample_label_index(spark: SparkSession, root: str) -> DataFrame:
    """Class labels indexed by descending frequency, ties by label text."""
    return label_index(samples_table(spark, root), "label")


def sample_feature_categories(spark: SparkSession, root: str, max_categories: int = 4) -> DataFrame:
    """Codes of the feature positions with at most ``max_categories`` distinct values."""
    return feature_categories(samples_table(spark, root), "features", max_categories)


def prepared(samples: DataFrame, label: str, seed: int) -> DataFrame:
    """Rows with a non-null ``label`` as ``label`` (double), its text, a feature
    vector and a random 70/30 ``split`` tag drawn straight after the scan."""
    rows = samples.where(F.col(label).isNotNull())
    tagged = with_random_split(rows, (0.7, 0.3), ("train", "test"), seed)
    return tagged.select(
        "sample_id",
        F.col(label).cast("double").alias("label"),
        F.col(label).cast("double").cast("string").alias("label_text"),
        as_vector("features").alias("features"),
        "split",
    )


def _score_and_keep(spark: SparkSession, scored: DataFrame, name: str) -> DataFrame:
    """Write scored test rows (label, predicted label, features) and read them back."""
    target = fresh_path(spark, name)
    keep = scored.select("sample_id", "label", "label_text", "predicted_label", as_array("features").alias("features"))
    write_table(keep, target)
    return spark.read.parquet(target)


def compare_trees(spark: SparkSession, root: str, models: dict, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit each named tree model on one shared split with one pair of indexers fitted
    on all labelled rows; per model: ``model, n_train, n_test, accuracy``."""
    rows = prepared(samples_table(spark, root), "label", seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = label_indexer("label").fit(rows)
        categories = feature_indexer("features", classify.FEATURES_IN).fit(rows)
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        n_train = train.count()
        results = []
        for name, estimator in models.items():
            _, scored = classify.fit_and_score(train, test, [categories], estimator, labels)
            kept = _score_and_keep(spark, scored, f"{name}_predictions")
            s = holdout_summary(n_train, kept, "label_text", "predicted_label").first()
            results.append((name, s.n_train, s.n_test, s.accuracy))
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "model string, n_train bigint, n_test bigint, accuracy double")


def decision_tree_accuracy(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out accuracy of a depth-5 Gini decision tree on a random 70/30 split."""
    result = compare_trees(spark, root, {"decision_tree": classify.decision_tree(seed=seed)}, seed)
    return result.select("n_train", "n_test", "accuracy")


def random_forest_accuracy(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold-out accuracy of a ten-tree random forest on a random 70/30 split."""
    result = compare_trees(spark, root, {"random_forest": classify.random_forest(seed=seed)}, seed)
    return result.select("n_train", "n_test", "accuracy")


def tree_forest_comparison(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Decision tree and random forest on one shared split and one set of indexers."""
    models = {"decision_tree": classify.decision_tree(seed=seed), "random_forest": classify.random_forest(seed=seed)}
    return compare_trees(spark, root, models, seed).select("model", "n_test", "accuracy")


def _binary_holdout(spark: SparkSession, root: str, stages_for, estimator, name: str, seed: int) -> DataFrame:
    rows = prepared(samples_table(spark, root), "flag", seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = label_indexer("label").fit(rows)
        train = rows.where(F.col("split") == "train")
        test = rows.where(F.col("split") == "test")
        n_train = train.count()
        _, scored = classify.fit_and_score(train, test, stages_for, estimator, labels)
        kept = _score_and_keep(spark, scored, name)
        row = holdout_summary(n_train, kept, "label_text", "predicted_label").first()
    finally:
        rows.unpersist()
    return spark.createDataFrame([tuple(row)], "n_train bigint, n_test bigint, accuracy double, majority_share double")


def svm_pca_accuracy(spark: SparkSession, root: str, scale: bool = True, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Standardise (unless ``scale`` is false), project on ``k`` principal components and
    fit a linear SVM on the binary flag; all three are fitted on the 70% part."""
    stages = []
    source = "features"
    if scale:
        stages.append(standardizer("features", "scaled"))
        source = "scaled"
    stages.append(principal_components(source, "pcs", k))
    return _binary_holdout(spark, root, stages, classify.linear_svm("pcs"), "svm_predictions", seed)


def naive_bayes_accuracy(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) on the binary flag; negative features fail."""
    return _binary_holdout(spark, root, [], classify.naive_bayes("features"), "bayes_predictions", seed)


def samples_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Every feature position scaled to mean 0 and sample standard deviation 1."""
    rows = samples_table(spark, root).select("sample_id", as_vector("features").alias("features"))
    model = standardizer("features", "scaled").fit(rows)
    return model.transform(rows).select("sample_id", as_array("scaled").alias("scaled"))


def samples_pca(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every sample projected onto the top ``k`` principal directions."""
    rows = samples_table(spark, root).select("sample_id", as_vector("features").alias("features"))
    model = principal_components("features", "pcs", k).fit(rows)
    return model.transform(rows).select("sample_id", as_array("pcs").alias("pcs"))


def samples_libsvm_text(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Labelled samples as LIBSVM lines (one-based indices, zeros left out), written as
    text files; returns the lines with their sample ids."""
    rows = samples_table(spark, root).where(F.col("label").isNotNull())
    lines = rows.select("sample_id", libsvm_line("label", "features").alias("line"))
    write_lines(lines, "line", target or fresh_path(spark, "samples_libsvm"))
    return lines


def export_vector_csv(spark: SparkSession, samples: DataFrame, target: str) -> DataFrame:
    """Write ``[label,f0,...,f7]`` per labelled sample as one-column CSV without a header,
    replacing ``target``, and read the text back."""
    rows = samples.where(F.col("label").isNotNull())
    text = rows.select(bracketed(F.concat(F.array(F.col("label").cast("double")), F.col("features"))).alias("assemble"))
    write_csv(text, target, mode="overwrite", header=False)
    return spark.read.schema("assemble string").option("header", "false").csv(target)


def samples_vector_csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Labelled samples exported as bracketed vector text in CSV (to a new folder under
    the work folder when no target is given)."""
    return export_vector_csv(spark, samples_table(spark, root), target or fresh_path(spark, "samples_csv"))


def complete_labels(samples: DataFrame, landed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A predicted class for every sample, from a random forest trained on all ``landed`` rows
    (``label, features`` as read from LIBSVM files).

    Returns ``sample_id, label`` (as stored) and ``predicted_label``, once per sample id. Feature
    values that the training rows lack are scored as a category of their own.
    """
    rows = landed.withColumn("label_text", F.col("label").cast("string")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = label_indexer("label").fit(rows)
        categories = feature_indexer("features", classify.FEATURES_IN).setHandleInvalid("keep").fit(rows)
        forest = classify.random_forest(seed=seed).fit(categories.transform(labels.transform(rows)))
    finally:
        rows.unpersist()
    asked = samples.dropDuplicates(["sample_id"]).select("sample_id", "label", as_vector("features").alias("features"))
    scored = classify.decoder(labels).transform(forest.transform(categories.transform(asked)))
    return scored.select("sample_id", F.col("label").cast("double").alias("label"), F.col("predicted_label").cast("double").alias("predicted_label"))
