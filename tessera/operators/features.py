"""Feature preparation: label and categorical-feature indexing, scaling, projection.

Indexers are ``pyspark.ml`` estimators (they fit with one aggregate pass and carry
their mapping in column metadata); the report tables computed here with DataFrame
operations state the same mappings as rows.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA, StandardScaler, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_vector(values: Column | str) -> Column:
    """A dense ML vector from an array of doubles."""
    c = F.col(values) if isinstance(values, str) else values
    return array_to_vector(c)


def as_array(vector: Column | str) -> Column:
    """An array of doubles from an ML vector (dense or sparse)."""
    c = F.col(vector) if isinstance(vector, str) else vector
    return vector_to_array(c)


def label_index(df: DataFrame, label: str = "label") -> DataFrame:
    """Per distinct non-null label: its text as a double prints (``1.0``), its count,
    and its index: 0 for the most frequent, then by descending count, ties by text.
    Only the distinct labels (a handful of rows) reach the final numbering step."""
    counts = (
        df.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("label_text", F.col(label).cast("string"))
    )
    order = Window.orderBy(F.col("n").desc(), F.col("label_text").asc())
    return counts.withColumn("label_index", (F.row_number().over(order) - 1).cast("int")).select(
        label, "label_text", "n", "label_index"
    )


def feature_categories(df: DataFrame, features: str = "features", max_categories: int = 4) -> DataFrame:
    """Codes of the categorical positions of an array feature column.

    A position with at most ``max_categories`` distinct values is categorical; its
    values get codes 0, 1, ... with 0.0 first when present and the rest ascending. Rows
    ``(position, value, code, n)``; continuous positions give none.

    The fitted indexer holds the exact categories, at most ``max_categories`` per position, and
    leaves continuous positions out, so their values are never shuffled.
    """
    schema = "position int, value double, code int"
    rows = df.where(F.col(features).isNotNull())
    if rows.isEmpty():
        return df.sparkSession.createDataFrame([], f"{schema}, n bigint")
    maps = feature_indexer("vector", "indexed", max_categories).fit(rows.select(as_vector(features).alias("vector"))).categoryMaps
    codes = df.sparkSession.createDataFrame(
        [(int(p), float(v), int(code)) for p, values in maps.items() for v, code in values.items()], schema)
    cells = rows.select(F.posexplode(features).alias("position", "value"))
    counts = cells.join(F.broadcast(codes), ["position", "value"]).groupBy("position", "value", "code")
    return counts.agg(F.count(F.lit(1)).alias("n"))


def label_indexer(label: str = "label", output: str = "label_index") -> StringIndexer:
    """Most frequent label first, ties alphabetical; numeric labels index by their text."""
    return StringIndexer(inputCol=label, outputCol=output, stringOrderType="frequencyDesc")


def feature_indexer(features: str = "features", output: str = "indexed_features",
                    max_categories: int = 4) -> VectorIndexer:
    """Re-code vector positions with at most ``max_categories`` values as categories."""
    return VectorIndexer(inputCol=features, outputCol=output, maxCategories=max_categories)


def standardizer(features: str = "features", output: str = "scaled", with_mean: bool = True,
                 with_std: bool = True) -> StandardScaler:
    """Subtract the mean and divide by the sample standard deviation (0 where it is 0)."""
    return StandardScaler(inputCol=features, outputCol=output, withMean=with_mean, withStd=with_std)


def principal_components(features: str = "features", output: str = "pcs", k: int = 5) -> PCA:
    """Project onto the top ``k`` eigenvectors of the covariance matrix. The transform
    multiplies the raw (uncentred) vector; each direction's sign is arbitrary."""
    return PCA(inputCol=features, outputCol=output, k=k)


def assemble(df: DataFrame, columns: list[str], output: str = "assembled") -> DataFrame:
    """One vector from scalar and vector columns, in the given order."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="error").transform(df)

