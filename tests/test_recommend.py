"""ALS jobs: evaluation laws, tuning, test report and top-n lists checked by brute force."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tessera.operators.recommend import fit_als, top_n_unseen


def brute_force_top(model, seen, catalog, n):
    users = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    items = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    allowed = [i for i in items if i in catalog]
    out = {}
    for u, uf in users.items():
        cands = [i for i in allowed if (u, i) not in seen]
        scored = sorted(((float(np.float32(uf @ items[i])), i) for i in cands), key=lambda t: (-t[0], t[1]))
        out[u] = [i for _, i in scored[:n]]
    return out


def test_top_n_unseen_equals_brute_force_with_heavy_user(spark):
    rng = np.random.default_rng(7)
    # Ratings made up for the test: user 0 has rated almost every movie.
    rows = [(0, m, float(rng.integers(1, 6))) for m in range(58)]
    for u in range(1, 40):
        for m in rng.choice(60, size=8, replace=False):
            rows.append((u, int(m), float(rng.integers(1, 6))))
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    catalog = spark.createDataFrame([(m,) for m in range(0, 60) if m % 7 != 3], "movie_id bigint")
    model = fit_als(ratings, rank=4, max_iter=5, reg=0.1)
    pairs = ratings.select("user_id", "movie_id")
    seen = pairs.unionByName(pairs)  # repeated pairs, as raw rating rows have them
    got = top_n_unseen(model, seen, catalog, n=10, slack=2)
    lists = {}
    for r in got.orderBy("user_id", "rank").collect():
        lists.setdefault(r.user_id, []).append(r.movie_id)
    want = brute_force_top(model, {(r[0], r[1]) for r in rows}, {r.movie_id for r in catalog.collect()}, 10)
    assert set(lists) <= set(want)
    for u, items in want.items():
        assert lists.get(u, []) == items, u
    assert len(lists.get(0, [])) < 10


def test_top_n_ties_go_to_the_lower_movie(spark):
    """Movies rated alike by the same users have equal factors."""
    rows = [(u, m, 5.0) for u in range(6) for m in range(1000, 1060)] + [(9, 1, 4.0), (9, 1059, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    model = fit_als(ratings, rank=2, max_iter=3, reg=0.1)
    seen = spark.createDataFrame([(0, 1000)], "user_id bigint, movie_id bigint")
    got = top_n_unseen(model, seen, ratings.select("movie_id").distinct(), n=5)
    scores = {(u, m): s for u, m, s in ((r.user_id, r.movie_id, r.score) for r in top_n_unseen(
        model, seen, ratings.select("movie_id").distinct(), n=61).collect())}
    for user in range(6):
        best = sorted((-s, m) for (u, m), s in scores.items() if u == user)[:5]
        assert [r.movie_id for r in sorted(got.collect(), key=lambda r: r["rank"]) if r.user_id == user] == [m for _, m in best]


POPULAR_HITS_SQL = """
WITH r AS (SELECT user_id, movie_id, rating, ts % 10 AS digit FROM ratings WHERE rating IS NOT NULL),
train AS (SELECT * FROM r WHERE digit < 6),
seen AS (SELECT DISTINCT user_id, movie_id FROM train),
liked AS (SELECT DISTINCT user_id, movie_id FROM r WHERE digit >= 8 AND rating >= 4 AND user_id IN (SELECT user_id FROM seen)
          EXCEPT SELECT * FROM seen),
counts AS (SELECT movie_id, COUNT(*) AS n FROM train GROUP BY movie_id),
lists AS (
  SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM liked) CROSS JOIN counts
  WHERE (user_id, movie_id) NOT IN (SELECT (user_id, movie_id) FROM seen)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id) <= 10
), per_user AS (
  SELECT l.user_id, COUNT(*) AS n_liked, COUNT(t.movie_id) AS hits
  FROM liked l LEFT JOIN lists t ON l.user_id = t.user_id AND l.movie_id = t.movie_id GROUP BY l.user_id)
SELECT COUNT(*), SUM(n_liked), SUM(hits), AVG(hits / n_liked) FROM per_user
"""


def test_newcomers_are_placed_by_their_own_ratings(spark):
    from tessera.operators.fold_in import best_unseen, fold_in

    rng = np.random.default_rng(3)
    factors = rng.normal(size=(40, 3))
    items = spark.createDataFrame([(m, f.tolist()) for m, f in enumerate(factors)] + [(40, factors[7].tolist())], "movie_id long, factors array<float>")
    rated = {u: rng.choice(45, u + 1, replace=False).tolist() for u in range(30)}  # 41 to 44 have no factors
    stars = {(u, m): float(rng.integers(1, 6)) for u, ms in rated.items() for m in ms}
    ratings = spark.createDataFrame([(u, m, s) for (u, m), s in stars.items()], "user_id long, movie_id long, rating double")
    users = fold_in(ratings, items, 3, 0.1)
    got = {r.user_id: np.array(r.factors) for r in users.collect()}
    table = np.vstack([factors, factors[7]]).astype(np.float32).astype(float)
    for u, ms in rated.items():
        ms = [m for m in ms if m <= 40]
        assert (u in got) == bool(ms)
        if ms:
            left = table[ms].T @ table[ms] + 0.1 * len(ms) * np.eye(3)
            assert np.allclose(got[u], np.linalg.solve(left, table[ms].T @ [stars[u, m] for m in ms]))
    for at_once in (1000, 9):
        lists = {}
        for r in best_unseen(users, items, ratings.select("user_id", "movie_id"), 5, 3, at_once).orderBy("user_id", "rank").collect():
            lists.setdefault(r.user_id, []).append(r.movie_id)
        for u, own in got.items():
            unseen = [m for m in range(41) if m not in rated[u]]
            assert lists[u] == sorted(unseen, key=lambda m: (-(table[m] @ own), m))[:5]


def test_fit_keeps_no_shuffle_files_of_earlier_iterations(spark):
    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(60) for m in range(u % 7, 40, 3)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").persist()
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files_left(iterations: int) -> int:
        spark._jvm.System.gc()  # files of other tests go first
        time.sleep(2)
        before = disk.getAllFiles().size()
        fit_als(ratings, rank=2, max_iter=iterations, reg=0.1)
        time.sleep(1)  # files are deleted in the background
        return disk.getAllFiles().size() - before

    few, many = files_left(2), files_left(8)
    assert many <= few * 1.5


def test_scoring_stops_before_items_that_are_too_short():
    """Every user's best movies are the longest ones, so that few of the others need a score."""
    from tessera.operators import fold_in

    rng = np.random.default_rng(5)
    factors = rng.uniform(0.5, 1, size=(40_000, 4)).astype(np.float32) * np.linspace(5, 0.1, 40_000, dtype=np.float32)[:, None]
    lengths = np.linalg.norm(factors.astype(float), axis=1)
    order = np.argsort(-lengths)
    factors, lengths, ids = factors[order], lengths[order], rng.permutation(40_000)
    own = rng.uniform(0.5, 1, size=(9, 4))
    seen = np.repeat(np.arange(9), 3000), np.concatenate([rng.choice(6000, 3000, replace=False) for _ in range(9)])
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            reads.append(key.stop if isinstance(key, slice) else 0)
            return np.asarray(self)[key]

    rows, places, scores = fold_in.best_of_block(own, seen, ids, factors.view(Watched), lengths, 10, np.float64)
    want = own @ factors.T.astype(float)
    want[seen] = -np.inf
    for user in range(9):
        assert places[rows == user].tolist() == np.lexsort((ids, -want[user]))[:10].tolist()
    assert max(reads) < 30_000
