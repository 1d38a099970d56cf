"""K-means clustering of numeric points and the reports built on a fitted model.

The fit uses MLlib's k-means (parallel k-means++ start, Lloyd iterations shuffling one
partial sum per centre and task). With tolerance 0 it iterates until the centres stop
moving, so the final centres are the means of their points and every point is nearest
to its own centre. Centres are model-sized (k rows); assignment and cost are column
expressions over the centres as literals, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.features import as_vector
from tessera.operators.splits import DEFAULT_SEED


def points(df: DataFrame, coords: Sequence[str], id_col: str) -> DataFrame:
    """Rows whose coordinates are all non-null, with a ``features`` vector."""
    complete = df.dropna(subset=list(coords))
    return complete.select(id_col, *coords, as_vector(F.array(*[F.col(c).cast("double") for c in coords])).alias("features"))


def fit_kmeans(pts: DataFrame, k: int, max_iter: int = 100, seed: int = DEFAULT_SEED, tol: float = 0.0) -> KMeansModel:
    return KMeans(k=k, maxIter=max_iter, seed=seed, tol=tol, featuresCol="features").fit(pts)


def squared_distances(coords: Sequence[str], centres: Sequence[Sequence[float]]) -> list[Column]:
    """Squared Euclidean distance of each row to each centre."""
    out = []
    for centre in centres:
        terms = [F.pow(F.col(c) - F.lit(float(v)), 2) for c, v in zip(coords, centre)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


def nearest(coords: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Struct ``(d2, cluster)`` of the nearest centre; ties go to the lower number."""
    candidates = [F.struct(d.alias("d2"), F.lit(i).alias("cluster")) for i, d in enumerate(squared_distances(coords, centres))]
    return F.least(*candidates) if len(candidates) > 1 else candidates[0]


def numbered_centres(model: KMeansModel, pts: DataFrame, coords: Sequence[str], id_col: str) -> list[list[float]]:
    """Centres renumbered by the smallest id among their points (empty clusters last)."""
    raw = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = pts.select(id_col, nearest(coords, raw).alias("near")).groupBy(F.col("near.cluster").alias("c")).agg(
        F.min(id_col).alias("first_id")
    )
    order = {r.c: r.first_id for r in assigned.collect()}
    ranked = sorted(range(len(raw)), key=lambda i: (order.get(i) is None, order.get(i, 0), i))
    return [raw[i] for i in ranked]


def centre_table(pts: DataFrame, coords: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Per cluster: centre as the mean of its points and the number of points."""
    assigned = pts.withColumn("cluster", nearest(coords, centres)["cluster"])
    names = ["cx", "cy", "cz"] if len(coords) == 3 else [f"c{i}" for i in range(len(coords))]
    return assigned.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        *[F.avg(c).alias(n) for c, n in zip(coords, names)], F.count(F.lit(1)).alias("n_points")
    )


def assignments(pts: DataFrame, coords: Sequence[str], centres: Sequence[Sequence[float]], id_col: str) -> DataFrame:
    """Every point with its nearest centre's number and the Euclidean distance to it."""
    near = nearest(coords, centres)
    return pts.select(id_col, near.alias("near")).select(
        id_col, F.col("near.cluster").cast("int").alias("cluster"), F.sqrt("near.d2").alias("distance")
    )


def cost(pts: DataFrame, coords: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """One row: number of points and the sum of squared distances to the nearest centre."""
    return pts.agg(F.count(F.lit(1)).alias("n_points"), F.sum(nearest(coords, centres)["d2"]).alias("cost"))

