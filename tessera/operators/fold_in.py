"""Placing new users into a fitted recommender without fitting it again.

The factors of the items stay as they are. A new user's factors solve a small regularised
least-squares problem over the user's own ratings, so users do not depend on each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ITEMS_AT_ONCE = 1 << 21  # items whose factors a task holds at a time
USERS_OF_TASK = 50_000
# Users and items whose scores are computed together; they fit a processor's cache.
USERS_BESIDE, ITEMS_BESIDE = 256, 2048


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def fold_in(ratings: DataFrame, item_factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """Factors of the users of ``ratings`` (``user_id, movie_id, rating``): ``user_id, factors``.

    ``item_factors`` has ``movie_id, factors``. A user's factors minimise the squared error over the user's
    ratings of items with factors, plus ``reg`` times their number times the squared length of the factors. Users
    without such ratings are left out. The sums over a user's ratings are added up before they are shuffled.
    """
    at = [F.col("factors")[i].cast("double") for i in range(rank)]
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    sums = ratings.join(item_factors, "movie_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(at[i] * at[j]).alias(f"p{i}_{j}") for i, j in pairs],
        *[F.sum(at[i] * F.col("rating")).alias(f"r{i}") for i in range(rank)])
    sums = sums.select("user_id", "n", F.array(*[f"p{i}_{j}" for i, j in pairs]).alias("products"), F.array(*[f"r{i}" for i in range(rank)]).alias("targets"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, columns = np.triu_indices(rank)
        for batch in batches:
            left = np.zeros((batch.num_rows, rank, rank))
            left[:, rows, columns] = left[:, columns, rows] = matrix(batch.column(2), len(pairs))
            left += reg * batch.column(1).to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, matrix(batch.column(3), rank)[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64()))], ["user_id", "factors"])

    return sums.mapInArrow(solve, "user_id long, factors array<double>")


def best_of_block(own: np.ndarray, seen: tuple[np.ndarray, np.ndarray], ids: np.ndarray, factors: np.ndarray,
                  lengths: np.ndarray, n: int, precision: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``own``, places of items and scores: each user's ``n`` best unseen items, best first.

    The items come longest first, by the ``lengths`` of their factors. No score exceeds the product of both lengths,
    so a user is done when the next item is too short to beat the user's last place. ``seen`` holds rows and places.
    """
    reach, rough = np.linalg.norm(own, axis=1), own.astype(np.float32)
    by_place = np.argsort(seen[1], kind="stable")
    seen_rows, seen_places = seen[0][by_place], seen[1][by_place]
    slack = reach * (lengths[:1].sum() * own.shape[1] * 1e-6)  # rough scores find the candidates, exact ones rank them
    lowest = np.full(len(own), -np.inf)
    rows, places, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, precision)
    live = np.arange(len(own))
    for start in range(0, len(ids), ITEMS_BESIDE):
        live = live[reach[live] * lengths[start] + slack[live] >= lowest[live]]
        if not len(live):
            break
        found = rough[live] @ factors[start:start + ITEMS_BESIDE].T
        at = np.full(len(own), -1)
        at[live] = np.arange(len(live))
        first, last = np.searchsorted(seen_places, [start, start + ITEMS_BESIDE])
        row, place = at[seen_rows[first:last]], seen_places[first:last] - start
        found[row[row >= 0], place[row >= 0]] = -np.inf
        least = lowest[live]
        if start == 0 and found.shape[1] > n:
            least = np.partition(found, -n, axis=1)[:, -n]
        least = np.maximum(least - slack[live], np.finfo(np.float32).min).astype(np.float32)
        hits = np.flatnonzero(found >= least[:, None])
        if not len(hits):
            continue
        row, place = live[hits // found.shape[1]], hits % found.shape[1] + start
        exact = np.cumsum(own[row].astype(precision) * factors[place], axis=1, dtype=precision)[:, -1]  # added up in order, as Spark does
        rows, places, scores = np.append(rows, row), np.append(places, place), np.append(scores, exact)
        order = np.lexsort((ids[places], -scores, rows))
        rows, places, scores = rows[order], places[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        lowest[rows[rank == n - 1]] = scores[rank == n - 1]
        rows, places, scores = rows[rank < n], places[rank < n], scores[rank < n]
    return rows, places, scores


def best_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame, n: int, rank: int,
                items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``n`` items with the highest score that each user has not seen: ``user_id, rank, movie_id, score``.

    Ties go to the lower id; scores are as precise as the factors of the users. ``seen`` has ``user_id, movie_id``, and
    may repeat them. A task ranks the items for a block of users at a time, and holds the factors of ``items_at_once`` items.
    """
    spark = user_factors.sparkSession
    precision = np.float32 if user_factors.schema["factors"].dataType.elementType.typeName() == "float" else np.float64
    tasks = max(spark.sparkContext.defaultParallelism, -(-user_factors.count() // USERS_OF_TASK))
    lists = seen.repartition(tasks, "user_id").groupBy("user_id").agg(F.collect_set("movie_id").alias("seen"))
    users = user_factors.repartition(tasks, "user_id").join(lists, "user_id", "left").select("user_id", "factors", "seen")
    parts = max(1, -(-item_factors.count() // items_at_once))
    best = None
    for part in range(parts):
        items = item_factors.where(F.pmod(F.xxhash64("movie_id"), F.lit(parts)) == part).select("movie_id", "factors").toArrow()
        if not items.num_rows:
            continue
        ids, factors = items.column("movie_id").to_numpy(), matrix(items.column("factors").combine_chunks(), rank)
        lengths = np.linalg.norm(factors, axis=1)
        order = np.lexsort((ids, -lengths))
        held = spark.sparkContext.broadcast((ids[order], factors[order].astype(np.float32), lengths[order]))

        def score(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            ids, factors, lengths = held.value
            by_id = np.argsort(ids)
            for batch in batches:
                for start in range(0, batch.num_rows, USERS_BESIDE):
                    users, own, seen = batch.slice(start, USERS_BESIDE).columns
                    row = np.repeat(np.arange(len(users)), seen.value_lengths().fill_null(0).to_numpy())
                    movie = seen.flatten().to_numpy()
                    place = by_id[np.minimum(np.searchsorted(ids, movie, sorter=by_id), len(ids) - 1)]
                    known = ids[place] == movie
                    rows, places, scores = best_of_block(
                        matrix(own, rank), (row[known], place[known]), ids, factors, lengths, n, precision)
                    ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
                    yield pa.RecordBatch.from_arrays(
                        [users.take(pa.array(rows)), pa.array(ranks.astype(np.int32)), pa.array(ids[places]), pa.array(scores.astype(np.float64))],
                        ["user_id", "rank", "movie_id", "score"])

        found = users.mapInArrow(score, "user_id long, rank int, movie_id long, score double")
        best = found if best is None else best.unionAll(found)
    if best is None:
        return spark.createDataFrame([], "user_id long, rank int, movie_id long, score double")
    if parts == 1:
        return best
    order = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("score").desc(), "movie_id"))
    return best.withColumn("rank", order).where(F.col("rank") <= n)
