"""Collaborative filtering with alternating least squares.

Ratings use the columns ``user_id``, ``movie_id`` and ``rating``. Ids must fit in 32
bits. Explicit ratings start from the users' first factors of ``pyspark.ml`` ALS and come to the same factors as
there, but no task needs the factors of all who rated one movie (see ``factors``). Implicit feedback is
fitted by ``pyspark.ml`` throughout.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.factors import alternate
from tessera.operators.fold_in import best_unseen
from tessera.operators.metrics import squared_error
from tessera.operators.splits import DEFAULT_SEED
from tessera.session import fresh_path, work_dir
from tessera.sinks.files import write_table

# Number of user and item blocks of a fit; Spark's default is 10, whatever the cluster.
ALS_BLOCKS = "spark.tessera.alsBlocks"
USER, ITEM, RATING = "user_id", "movie_id", "rating"
CHECKPOINT_INTERVAL = 1


@dataclass(frozen=True)
class AlsSetting:
    rank: int
    reg: float
    iterations: int


def als(rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = DEFAULT_SEED, implicit: bool = False,
        alpha: float = 1.0, cold_start: str = "drop", blocks: int | None = None,
        checkpoint_interval: int = CHECKPOINT_INTERVAL) -> ALS:
    """An explicit-feedback ALS estimator over the rating columns (``alpha`` only
    matters for implicit feedback)."""
    estimator = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=implicit, alpha=alpha,
        userCol=USER, itemCol=ITEM, ratingCol=RATING, coldStartStrategy=cold_start,
        checkpointInterval=checkpoint_interval,
    )
    if blocks is None:
        session = SparkSession.getActiveSession()
        blocks = int(session.conf.get(ALS_BLOCKS, "0")) if session else 0
    if blocks:
        estimator = estimator.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    return estimator


@dataclass(frozen=True)
class FactorModel:
    """Factors of users and items (``id, features``), stored as tables in the work folder."""

    rank: int
    userFactors: DataFrame
    itemFactors: DataFrame


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the work folder, and read from there."""
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 5, reg: float = 0.01,
            seed: int = DEFAULT_SEED, **kwargs) -> FactorModel | ALSModel:
    """Fit ALS on rating rows (``user_id, movie_id, rating``)."""
    work_dir(ratings.sparkSession)
    if kwargs.get("implicit") or not max_iter:
        return als(rank=rank, max_iter=max_iter, reg=reg, seed=seed, **kwargs).fit(ratings)
    # The first factors depend on the users only; each gets an item of their own, so that all blocks are small.
    users = ratings.select(USER).distinct().select(USER, F.col(USER).alias(ITEM), F.lit(1.0).alias(RATING))
    first = als(rank=rank, max_iter=0, reg=reg, seed=seed, **kwargs).fit(users).userFactors
    return FactorModel(rank, *alternate(ratings.select(USER, ITEM, RATING), first, rank, reg, max_iter, stored_table))


def predict(model: FactorModel | ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``prediction``, null where the user or movie has no factors. Scores are not clipped to the rating scale."""
    users, items = (factors.select(F.col("id").cast("bigint").alias(name), F.col("features").alias(f"{name}_factors"))
                    for factors, name in ((model.userFactors, USER), (model.itemFactors, ITEM)))
    products = [F.col(f"{USER}_factors")[i] * F.col(f"{ITEM}_factors")[i] for i in range(model.rank)]
    # Movies come first: the rows of one that many have rated are still short then.
    return (pairs.join(items, ITEM, "left").join(users, USER, "left")
            .select(*pairs.columns, reduce(add, products).alias("prediction")))


def score(model: FactorModel | ALSModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with a ``prediction``; pairs whose user or movie has no factors are dropped."""
    return predict(model, pairs).where(F.col("prediction").isNotNull())


def holdout_error(model: FactorModel, test: DataFrame) -> DataFrame:
    """One row: scored test rows and their RMSE."""
    scored = score(model, test)
    return scored.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(squared_error("prediction", RATING))).alias("rmse"))


def grid(ranks: Sequence[int], regs: Sequence[float], iterations: Sequence[int]) -> list[AlsSetting]:
    """Every combination of the settings, in ascending (rank, reg, iterations) order."""
    return [AlsSetting(r, g, i) for r in sorted(ranks) for g in sorted(regs) for i in sorted(iterations)]


def tune_als(train: DataFrame, validation: DataFrame, settings: Sequence[AlsSetting],
             seed: int = DEFAULT_SEED, parallelism: int = 2) -> tuple[DataFrame, FactorModel, AlsSetting]:
    """Fit one model per setting on ``train`` and score ``validation``.

    Returns the trials table (``rank, reg, iterations, n_scored, rmse, chosen``), the
    winning model and its setting; the lowest RMSE wins and ties go to the earlier
    setting. Up to ``parallelism`` fits run at once (their Spark jobs share the
    cluster); only one number pair per setting reaches the driver.
    """
    spark = train.sparkSession

    def trial(setting: AlsSetting):
        model = fit_als(train, rank=setting.rank, max_iter=setting.iterations, reg=setting.reg, seed=seed)
        row = holdout_error(model, validation).first()
        rmse = float("nan") if row.rmse is None else float(row.rmse)
        return model, int(row.n_scored), rmse

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        outcomes = list(pool.map(trial, settings))
    best_index = None
    for index, (_, _, rmse) in enumerate(outcomes):
        if math.isnan(rmse):
            continue
        if best_index is None or rmse < outcomes[best_index][2]:
            best_index = index
    best_index = 0 if best_index is None else best_index
    rows = [
        (s.rank, float(s.reg), s.iterations, n_scored, rmse, i == best_index)
        for i, (s, (_, n_scored, rmse)) in enumerate(zip(settings, outcomes))
    ]
    trials = spark.createDataFrame(
        rows, "rank int, reg double, iterations int, n_scored bigint, rmse double, chosen boolean"
    )
    return trials, outcomes[best_index][0], settings[best_index]


def top_n_unseen(model: FactorModel, seen: DataFrame, catalog: DataFrame, n: int = 10, slack: int = 16,
                 readers: DataFrame | None = None) -> DataFrame:
    """The ``n`` best-scoring catalog movies each user has not seen, with ranks.

    ``seen`` holds the ``(user_id, movie_id)`` pairs users have rated (repeats allowed)
    and ``catalog`` the movie ids that may be recommended. Only users with factors get
    rows, and only those in ``readers`` (``user_id``) if it is given. Ties go to the lower movie id. Seen movies are left out while the movies are ranked, so
    very active users take no longer than others. ``slack`` is accepted from older callers; no spare places are needed.
    """
    users, trained = (factors.select(F.col("id").cast("bigint").alias(name), F.col("features").alias("factors"))
                      for factors, name in ((model.userFactors, USER), (model.itemFactors, ITEM)))
    allowed = trained.join(catalog.select(ITEM), ITEM, "left_semi")
    if readers is not None:
        users, seen = (rows.join(readers.select(USER), USER, "left_semi") for rows in (users, seen))
    return best_unseen(users, allowed, seen.select(USER, ITEM), n, model.rank)
