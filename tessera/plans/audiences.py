"""Reports that join ratings with the people behind them: subtotals over groups of members, audiences
over time, and tables laid out for joins by user."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import SECONDS_PER_DAY, utc_month
from tessera.operators.activity import activity_before, activity_scores, fit_activity, month_number
from tessera.plans.movies import movie_genres
from tessera.plans.ratings import rated_rows
from tessera.session import fresh_path
from tessera.sinks.files import write_table
from tessera.sources.tables import read_table

SKETCH_BITS = 13  # 8,192 registers: a standard error of about 1.2%; small sets are kept exactly

RATING_REPORT_SUBTOTALS_SQL = """
WITH g AS (
  SELECT DISTINCT movie_id, trim(part) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS part FROM movies WHERE genres IS NOT NULL)
  WHERE trim(part) <> '' AND trim(part) <> '(no genres listed)'
), r AS (
  SELECT upper(trim(gender)) AS gender, age, user_id, movie_id, rating
  FROM ratings JOIN members USING (user_id) WHERE rating IS NOT NULL
)
SELECT gender, age, NULL AS genre, GROUPING(gender) = 1 AS all_genders, GROUPING(age) = 1 AS all_ages, true AS all_genres,
       COUNT(*) AS n_ratings, COUNT(DISTINCT user_id) AS n_users, AVG(rating) AS mean_rating
FROM r GROUP BY CUBE (gender, age)
UNION ALL
SELECT gender, age, genre, GROUPING(gender) = 1, GROUPING(age) = 1, false, COUNT(*), COUNT(DISTINCT user_id), AVG(rating)
FROM r JOIN g USING (movie_id) GROUP BY GROUPING SETS ((genre, gender, age), (genre, gender), (genre, age), (genre))
"""

RATINGS_WITH_MEMBERS_SQL = """
SELECT r.user_id, movie_id, rating, ts, gender, age, occupation, zip FROM ratings r LEFT JOIN members m ON r.user_id = m.user_id
"""

MOVIE_AUDIENCES_SQL = """
WITH r AS (SELECT DISTINCT movie_id, user_id, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month FROM ratings),
first AS (SELECT movie_id, user_id, MIN(month) AS month FROM r GROUP BY ALL),
months AS (SELECT movie_id, month, COUNT(*) AS raters FROM r GROUP BY ALL)
SELECT movie_id, month, raters,
       (SELECT COUNT(*) FROM first f WHERE f.movie_id = m.movie_id AND f.month <= m.month) AS raters_to_date
FROM months m
"""


def with_subtotals(per_user: DataFrame, levels: list[list[str]]) -> DataFrame:
    """One row for each level and combination of its values, from one row per user (and genre)."""
    grouped = per_user.groupingSets([[F.col(c) for c in level] for level in levels], "gender", "age", "genre")
    together = [(F.grouping(c) == 1).alias(f"all_{c}s") for c in ("gender", "age", "genre")]
    return grouped.agg(*together, F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
                       (F.sum("stars") / F.sum("n")).alias("mean_rating"))


def rating_report_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Ratings by gender, age band and genre with every subtotal and the grand total.

    A value taken together is null with its flag set; an unknown gender or age is null without it. Ratings are
    folded to one row per user first, and to one per user and genre, so that users are counted as rows.
    """
    ratings = rated_rows(read_table(spark, root, "ratings"))
    members = read_table(spark, root, "members").select("user_id", F.upper(F.trim("gender")).alias("gender"), "age")
    totals = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")]
    everything = ratings.groupBy("user_id").agg(*totals).join(members, "user_id").withColumn("genre", F.lit(None).cast("string"))
    by_genre = ratings.join(movie_genres(read_table(spark, root, "movies")), "movie_id").groupBy("user_id", "genre").agg(*totals).join(members, "user_id")
    people = [["gender", "age"], ["gender"], ["age"], []]
    report = with_subtotals(everything, people).unionByName(with_subtotals(by_genre, [[*level, "genre"] for level in people]))
    return report.select("gender", "age", "genre", F.col("all_genders"), F.col("all_ages"), F.col("all_genres"), "n_ratings", "n_users", "mean_rating")


def publish_by_user(df: DataFrame, name: str, buckets: int) -> str:
    """Publish ``df`` in the catalog under ``name``, stored in buckets of ``user_id``.

    Rows go to a new table, and the view ``name`` is pointed to it. So readers see the old rows or the new ones,
    and a table that they still read stays; clear out old versions when they are no longer used.
    """
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    # One task for each bucket, so that a bucket is one file.
    (df.repartition(buckets, "user_id").write.bucketBy(buckets, "user_id").sortBy("user_id")
     .option("path", fresh_path(df.sparkSession, table)).saveAsTable(table))
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return name


def ratings_with_members(spark: SparkSession, root: str, buckets: int | None = None,
                         names: tuple[str, str] = ("ratings_by_user", "members_by_user")) -> DataFrame:
    """Publish ratings and members as catalog tables in equal buckets of users, and return each rating with its
    member's details from these tables. The join moves no rows. ``buckets`` defaults to the session's shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ratings, members = (spark.table(publish_by_user(read_table(spark, root, table), name, buckets)) for table, name in zip(("ratings", "members"), names))
    return ratings.join(members.hint("merge"), "user_id", "left").select(
        "user_id", "movie_id", "rating", "ts", "gender", "age", "occupation", "zip")


def write_audiences(ratings: DataFrame, path: str) -> None:
    """Store one mergeable summary of the raters for each movie and month: ``movie_id, month, raters``."""
    write_table(ratings.groupBy("movie_id", utc_month("ts").alias("month")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("raters")), path)


def distinct_raters(audiences: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Estimated distinct raters of each movie in the months ``first`` to ``last``, from the stored summaries alone."""
    span = audiences.where((F.col("month") >= F.lit(first or "")) & (F.col("month") <= F.lit(last or "9999-99")))
    return span.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"))


def movie_audience_growth(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Estimated distinct raters of each movie in each month, and up to its end.

    Both come from summaries stored at ``path`` (default: a new folder), which answer any span of months.
    """
    path = path or fresh_path(spark, "movie_audiences")
    write_audiences(read_table(spark, root, "ratings"), path)
    months = Window.partitionBy("movie_id").orderBy("month")
    to_date = F.hll_sketch_estimate(F.hll_union_agg("raters").over(months.rowsBetween(Window.unboundedPreceding, 0)))
    grown = spark.read.parquet(path).withColumns({"to_date": to_date, "place": F.row_number().over(months)})
    # United summaries are estimated by another formula, so the first month takes the same figure for both.
    own = F.when(F.col("place") == 1, F.col("to_date")).otherwise(F.hll_sketch_estimate("raters"))
    return grown.select("movie_id", "month", own.alias("raters"), F.col("to_date").alias("raters_to_date"))


def member_activity_forecast(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """How likely each user was to rate in the latest month, judged from the months before it, and whether they did.

    The model learns from the month before and is kept at ``path`` (default: a new folder), from where it can score
    later months too. There are no rows if nobody had rated before the month it learns from.
    """
    ratings = read_table(spark, root, "ratings").select("user_id", "ts")
    newest = ratings.agg(F.max("ts")).first()[0]
    latest = month_number(date(1970, 1, 1) + timedelta(days=(newest or 0) // SECONDS_PER_DAY))
    past = activity_before(ratings, latest - 1)
    if newest is None or past.isEmpty():
        return spark.createDataFrame([], "user_id long, score double, active boolean")
    path = path or fresh_path(spark, "activity_model")
    fit_activity(past).save(path)
    return activity_scores(activity_before(ratings, latest), PipelineModel.load(path))
