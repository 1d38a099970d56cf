"""Clustering team season statistics (x, y, z ratios) with k-means."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cluster
from tessera.operators.features import as_vector
from tessera.operators.splits import DEFAULT_SEED
from tessera.sources.tables import read_table
from tessera.sources.text import read_delimited

COORDS = ["x", "y", "z"]
ID = "squad_id"


def squad_points(spark: SparkSession, root: str) -> DataFrame:
    """Complete squad rows (x, y and z non-null), repeats included, as points."""
    return cluster.points(read_table(spark, root, "squads"), COORDS, ID)


def fitted_centres(pts: DataFrame, k: int, max_iter: int, seed: int) -> list[list[float]]:
    model = cluster.fit_kmeans(pts, k, max_iter, seed)
    return cluster.numbered_centres(model, pts, COORDS, ID)


def squad_kmeans_centres(spark: SparkSession, root: str, k: int = 3, max_iter: int = 100,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Three k-means centres of the squad points, numbered by their smallest squad id."""
    pts = squad_points(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = fitted_centres(pts, k, max_iter, seed)
        rows = cluster.centre_table(pts, COORDS, centres).collect()
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "cluster int, cx double, cy double, cz double, n_points bigint")


def squad_kmeans_cost(spark: SparkSession, root: str, k: int = 3, max_iter: int = 100,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Within-cluster sum of squared distances of the squad points to their centres."""
    pts = squad_points(spark, root)
    centres = fitted_centres(pts, k, max_iter, seed)
    return cluster.cost(pts, COORDS, centres)


def squad_cluster_assignment(spark: SparkSession, root: str, k: int = 3, max_iter: int = 100,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Every complete squad row with its nearest centre and the distance to it."""
    pts = squad_points(spark, root)
    centres = fitted_centres(pts, k, max_iter, seed)
    return cluster.assignments(pts, COORDS, centres, ID)


def squad_kmeans_cost_by_k(spark: SparkSession, root: str, ks=range(2, 9), max_iter: int = 100,
                           seed: int = DEFAULT_SEED, parallelism: int = 4) -> DataFrame:
    """k-means cost for each k, to guide the choice of k. Points are persisted once and
    up to ``parallelism`` fits run at once, so their many short iteration jobs overlap."""
    pts = squad_points(spark, root).persist(StorageLevel.MEMORY_AND_DISK)

    def fit_cost(k: int):
        model = cluster.fit_kmeans(pts, k, max_iter, seed)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        c = cluster.cost(pts, COORDS, centres).first()
        return int(k), float(c.cost), int(c.n_points)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(fit_cost, list(ks)))
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, "k int, cost double, n_points bigint")


def line_outliers(spark: SparkSession, path: str, k: int = 3, max_iter: int = 100, limit: float = 2.0,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Points from text lines ``x,y,z`` that fit no group well: those more than ``limit`` times as
    far from their k-means centre as its points are on average.

    Returns the point, its centre (``cx, cy, cz``), ``distance`` and ``ratio``. A line without
    exactly three numbers fails the job and the error names it.
    """
    rows = read_delimited(spark, path, ",", ", ".join(f"{c} DOUBLE" for c in COORDS))
    pts = rows.withColumn("features", as_vector(F.array(*COORDS))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = [list(map(float, c)) for c in cluster.fit_kmeans(pts, k, max_iter, seed).clusterCenters()]
    finally:
        pts.unpersist()
    near = rows.withColumn("near", cluster.nearest(COORDS, centres)).select(
        *COORDS, F.col("near.cluster").alias("cluster"), F.sqrt("near.d2").alias("distance"))
    means = near.groupBy("cluster").agg(F.avg("distance").alias("mean_distance"))
    named = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)], "cluster int, cx double, cy double, cz double")
    # One row per centre.
    scored = near.join(F.broadcast(means.join(named, "cluster")), "cluster").withColumn("ratio", F.try_divide("distance", "mean_distance"))
    return scored.where(F.col("ratio") > limit).select(*COORDS, "cx", "cy", "cz", "distance", "ratio")
