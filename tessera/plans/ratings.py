"""Reports over the explicit ratings table: profiles, splits, activity and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_month
from tessera.operators import sketches
from tessera.operators.relational import distinct_count_by
from tessera.operators.splits import DEFAULT_SEED, bucket_split_column, with_random_split
from tessera.sources.tables import read_table

SPLITS = ["validation", "test"]
QUANTILES = (0.5, 0.9, 0.99)

RATING_HISTOGRAM_SQL = "SELECT rating, CAST(COUNT(*) AS BIGINT) AS n FROM ratings GROUP BY rating"

RATINGS_PER_MONTH_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(rating) AS BIGINT) AS n_rated,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_users, AVG(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

RATINGS_GLOBAL_MEAN_SQL = """
SELECT CAST(COUNT(rating) AS BIGINT) AS n, AVG(CAST(rating AS DOUBLE)) AS mean_rating FROM ratings
"""

RATINGS_PROFILE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)) AS n_distinct_rows,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS n_users, CAST(COUNT(DISTINCT movie_id) AS BIGINT) AS n_movies
FROM ratings
"""

# The bucket split in SQL; shared first step of the split-based reference queries.
BUCKET_SPLIT_SQL = """
WITH split_rows AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating, ts,
         CASE WHEN ts % 10 >= 8 THEN 'test' WHEN ts % 10 >= 6 THEN 'validation' ELSE 'train' END AS split
  FROM ratings WHERE rating IS NOT NULL
)
"""

RATINGS_BUCKET_SPLIT_SQL = BUCKET_SPLIT_SQL + "SELECT user_id, movie_id, rating, ts, split FROM split_rows"

USER_ACTIVITY_PROFILE_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(rating) AS BIGINT) AS n_rated,
       MIN(ts) AS first_ts, MAX(ts) AS last_ts, AVG(rating) AS mean_rating
FROM ratings GROUP BY user_id
"""

COLD_START_COVERAGE_SQL = BUCKET_SPLIT_SQL + """
, tu AS (SELECT DISTINCT user_id FROM split_rows WHERE split = 'train'),
  tm AS (SELECT DISTINCT movie_id FROM split_rows WHERE split = 'train')
SELECT s.split, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE tu.user_id IS NOT NULL AND tm.movie_id IS NOT NULL) AS BIGINT) AS n_covered,
       CAST(COUNT(*) FILTER (WHERE tu.user_id IS NULL) AS BIGINT) AS n_cold_user,
       CAST(COUNT(*) FILTER (WHERE tm.movie_id IS NULL) AS BIGINT) AS n_cold_movie
FROM split_rows s LEFT JOIN tu ON s.user_id = tu.user_id LEFT JOIN tm ON s.movie_id = tm.movie_id
WHERE s.split IN ('validation', 'test')
GROUP BY s.split
"""

ITEM_MEAN_BASELINE_RMSE_SQL = BUCKET_SPLIT_SQL + """
, means AS (SELECT movie_id, AVG(rating) AS p FROM split_rows WHERE split = 'train' GROUP BY movie_id),
  scored AS (SELECT t.rating, m.p FROM split_rows t LEFT JOIN means m USING (movie_id) WHERE t.split = 'test')
SELECT CAST(COUNT(*) AS BIGINT) AS n_test, CAST(COUNT(p) AS BIGINT) AS n_scored,
       CASE WHEN COUNT(p) > 0 THEN sqrt(SUM((p - rating) ^ 2) / COUNT(p)) END AS rmse_scored,
       CASE WHEN COUNT(*) > 0 THEN sqrt(COALESCE(SUM((p - rating) ^ 2), 0) / COUNT(*)) END AS rmse_all
FROM scored
"""

HEAVY_HITTER_MOVIES_SQL = """
SELECT movie_id, CAST(COUNT(*) AS BIGINT) AS est_rows FROM ratings GROUP BY movie_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM ratings)
"""

MOVIE_DISTINCT_RATERS_SQL = """
SELECT movie_id, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS approx_users FROM ratings GROUP BY movie_id
"""

RATING_DEMOGRAPHICS_SQL = """
SELECT upper(trim(m.gender)) AS gender, m.age, CAST(COUNT(*) AS BIGINT) AS n_ratings,
       CAST(COUNT(DISTINCT r.user_id) AS BIGINT) AS n_users, AVG(r.rating) AS mean_rating
FROM ratings r JOIN members m ON r.user_id = m.user_id
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
"""


MEMBER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', make_timestamp(ts * 1000000)) AS mon FROM ratings),
c AS (SELECT user_id, MIN(mon) AS cohort FROM m GROUP BY user_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(date_diff('month', cohort, mon) AS INTEGER) AS months_after,
       cohort_size, COUNT(*) AS n_active, COUNT(*) / cohort_size AS share
FROM m JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, mon, cohort_size
"""


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Ratings rows with a non-null rating, repeats kept, rating as DOUBLE."""
    return ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"), "ts"
    )


def bucket_split(ratings: DataFrame) -> DataFrame:
    """Rated rows tagged train / validation / test by the last digit of ``ts``."""
    return rated_rows(ratings).withColumn("split", bucket_split_column("ts"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of ratings rows per star value, null included."""
    ratings = read_table(spark, root, "ratings")
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def ratings_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rated rows, distinct users and mean rating per UTC calendar month of ``ts``."""
    ratings = read_table(spark, root, "ratings").withColumn("month", utc_month("ts"))
    # Distinct users in two grouping steps; the row statistics fold into the first step.
    per_user = ratings.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.sum(F.col("rating").cast("double")).alias("stars"),
    )
    return per_user.groupBy("month").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_rated").cast("bigint").alias("n_rated"),
        F.count(F.lit(1)).alias("n_users"),
        F.try_divide(F.sum("stars"), F.sum("n_rated")).alias("mean_rating"),
    )


def member_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of the users who start rating in a month that still rate in each later month."""
    month = F.date_format(utc_month("ts"), "yyyy-MM")
    per_user = read_table(spark, root, "ratings").groupBy("user_id", month.alias("month")).agg(F.min("ts").alias("first_ts"))
    start = F.min("month").over(Window.partitionBy("user_id"))
    number = lambda m: F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")
    active = per_user.withColumn("cohort", start).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("n_active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", (number(F.col("month")) - number(F.col("cohort"))).alias("months_after"), "cohort_size", "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("share"))


def ratings_global_mean(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-null ratings and their mean (null when there are none)."""
    ratings = read_table(spark, root, "ratings")
    return ratings.agg(F.count("rating").alias("n"), F.avg(F.col("rating").cast("double")).alias("mean_rating"))


def ratings_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct whole rows (null ratings equal), distinct users and movies."""
    ratings = read_table(spark, root, "ratings")
    # Each distinct count groups on its own columns, which spares a copy of every row per count.
    whole = ratings.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count(F.lit(1)).alias("n"))
    totals = whole.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    users, movies = (ratings.select(c).distinct().agg(F.count(c)).scalar() for c in ("user_id", "movie_id"))
    return totals.select("n_rows", "n_distinct_rows", users.alias("n_users"), movies.alias("n_movies"))


def ratings_bucket_split(spark: SparkSession, root: str) -> DataFrame:
    """Every rated row with its 60/20/20 split from the last digit of its timestamp."""
    return bucket_split(read_table(spark, root, "ratings"))


def ratings_random_split(spark: SparkSession, root: str, weights=(0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Every rated row tagged 'train' or 'test' at random with the given weights."""
    ratings = read_table(spark, root, "ratings")
    return with_random_split(rated_rows(ratings), weights, ("train", "test"), seed)


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per user: rows, rated rows, first and last rating time, mean rating."""
    ratings = read_table(spark, root, "ratings")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("rating").alias("n_rated"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
    )


def coverage(split_rows: DataFrame, splits=SPLITS) -> DataFrame:
    """Per evaluation split: rows, rows whose user and movie both occur in train, and
    rows cold on the user or on the movie side."""
    train = split_rows.where(F.col("split") == "train")
    train_users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    train_movies = train.select("movie_id").distinct().withColumn("movie_known", F.lit(True))
    # Rows are folded per movie before they meet the movies, so a hot movie joins as a few rows.
    evaluated = (
        split_rows.where(F.col("split").isin(*splits))
        .join(train_users, "user_id", "left")
        .groupBy("split", "movie_id", "user_known").agg(F.count(F.lit(1)).alias("n"))
        .join(train_movies, "movie_id", "left")
    )
    counts = evaluated.groupBy("split").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("user_known") & F.col("movie_known"), F.col("n"))).alias("n_covered"),
        F.sum(F.when(F.col("user_known").isNull(), F.col("n"))).alias("n_cold_user"),
        F.sum(F.when(F.col("movie_known").isNull(), F.col("n"))).alias("n_cold_movie"),
    )
    names = split_rows.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    zero = F.lit(0).cast("bigint")
    return names.join(counts, "split", "left").select(
        "split", *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_covered", "n_cold_user", "n_cold_movie")]
    )


def cold_start_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many validation and test ratings a model trained on train can score."""
    return coverage(bucket_split(read_table(spark, root, "ratings")))


def item_mean_baseline(split_rows: DataFrame) -> DataFrame:
    """Test rows scored with their movie's mean train rating: ``n_test, n_scored,
    rmse_scored, rmse_all``."""
    # Count, sum and sum of squares of a movie's test ratings give its squared error exactly, so
    # no rating row is joined and a hot movie is folded before the shuffle.
    trained, tested = (F.when(F.col("split") == part, F.col("rating")) for part in ("train", "test"))
    per_movie = split_rows.groupBy("movie_id").agg(
        F.avg(trained).alias("mean"), F.count(tested).alias("n"), F.sum(tested).alias("stars"),
        F.sum(tested * tested).alias("squares"))
    error = F.col("squares") - 2 * F.col("mean") * F.col("stars") + F.col("n") * F.col("mean") * F.col("mean")
    totals = per_movie.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("mean").isNotNull(), F.col("n"))), F.lit(0)).alias("n_scored"),
        F.coalesce(F.sum(F.when(F.col("n") > 0, error)), F.lit(0.0)).alias("sse"))
    return totals.select("n_test", "n_scored", F.sqrt(F.try_divide("sse", F.col("n_scored").cast("double"))).alias("rmse_scored"),
                         F.sqrt(F.try_divide("sse", F.col("n_test").cast("double"))).alias("rmse_all"))


def item_mean_baseline_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of predicting each test rating by its movie's train mean."""
    return item_mean_baseline(bucket_split(read_table(spark, root, "ratings")))


def rating_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, raters and mean rating by normalised gender and age band."""
    per_user = (
        rated_rows(read_table(spark, root, "ratings"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    )
    members = read_table(spark, root, "members").select(
        "user_id", F.upper(F.trim("gender")).alias("gender"), "age"
    )
    return (
        per_user.join(members, "user_id", "inner")
        .groupBy("gender", "age")
        .agg(
            F.sum("n").cast("bigint").alias("n_ratings"),
            F.count(F.lit(1)).alias("n_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )


def user_activity_quantiles_approx(spark: SparkSession, root: str, probabilities=QUANTILES) -> DataFrame:
    """Approximate quantiles of the number of ratings rows per user."""
    per_user = read_table(spark, root, "ratings").groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    return sketches.approx_quantiles(per_user, "c", probabilities)


def heavy_hitter_movies_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings rows, with their row counts."""
    ratings = read_table(spark, root, "ratings")
    total = ratings.count()
    return sketches.heavy_hitters(ratings, "movie_id", share, total)


def movie_distinct_raters_approx(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct raters per movie, for profiling.

    Counted exactly in two grouping steps. Spark's distinct-count sketch keeps a
    dense register set per key and task (about 13 KB at 1% error), which for the long
    tail of rarely rated movies is far more to shuffle than the (movie, user) pairs
    themselves; the pair step spreads the hot movie over its users, and the second
    step folds it map-side. Being exact, it meets any stated error bound.
    """
    ratings = read_table(spark, root, "ratings")
    return distinct_count_by(ratings, ["movie_id"], "user_id", "approx_users")
