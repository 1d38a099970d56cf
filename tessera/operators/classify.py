"""Classifiers and the fit-and-score pipeline around them.

Labels are indexed (most frequent first) before fitting and predictions decoded back
to the original label text afterwards, so every classifier reports labels, not class
positions. Tree models read categorical positions from the feature indexer's metadata.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame

from tessera.operators.splits import DEFAULT_SEED

LABEL_INDEX = "label_index"
FEATURES_IN = "indexed_features"


def decision_tree(features: str = FEATURES_IN, seed: int = DEFAULT_SEED, max_depth: int = 5,
                  max_bins: int = 32) -> DecisionTreeClassifier:
    """Multiclass decision tree with Gini impurity."""
    return DecisionTreeClassifier(labelCol=LABEL_INDEX, featuresCol=features, impurity="gini",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)


def random_forest(features: str = FEATURES_IN, trees: int = 10, seed: int = DEFAULT_SEED,
                  max_depth: int = 5) -> RandomForestClassifier:
    """Random forest of bootstrap-sampled trees with automatic feature subsets."""
    return RandomForestClassifier(labelCol=LABEL_INDEX, featuresCol=features, numTrees=trees,
                                  featureSubsetStrategy="auto", bootstrap=True, impurity="gini",
                                  maxDepth=max_depth, seed=seed)


def linear_svm(features: str, max_iter: int = 10, reg: float = 0.1) -> LinearSVC:
    """Linear support vector machine for two classes."""
    return LinearSVC(labelCol=LABEL_INDEX, featuresCol=features, maxIter=max_iter, regParam=reg)


def naive_bayes(features: str = "features", smoothing: float = 1.0, kind: str = "multinomial") -> NaiveBayes:
    """Naive Bayes with additive smoothing; multinomial rejects negative features."""
    return NaiveBayes(labelCol=LABEL_INDEX, featuresCol=features, smoothing=smoothing, modelType=kind)


def decoder(labels: StringIndexerModel, output: str = "predicted_label") -> IndexToString:
    """Predicted class positions back to the original label text."""
    return IndexToString(inputCol="prediction", outputCol=output, labels=labels.labels)


def fit_and_score(train: DataFrame, test: DataFrame, prepare: list[Transformer], estimator,
                  labels: StringIndexerModel) -> tuple[PipelineModel, DataFrame]:
    """Fit ``prepare`` stages (already fitted indexers, or estimators such as a scaler)
    and ``estimator`` on ``train``; score ``test`` with a decoded ``predicted_label``."""
    pipeline = Pipeline(stages=[labels, *prepare, estimator, decoder(labels)])
    model = pipeline.fit(train)
    return model, model.transform(test)
