"""Member catalog reports: counts, frequencies, element-wise maps and ratings per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.guards import fail_unless
from tessera.operators.relational import top_k, value_counts
from tessera.sources.catalog import read_catalog_table, register_path_as_table
from tessera.sources.tables import read_table
from tessera.session import table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# A valid zip: five ASCII digits, optionally followed by a dash and four digits.
ZIP_PATTERN = r"^[0-9]{5}(-[0-9]{4})?$"
MEMBER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip"]

DOUBLED_AGES_SQL = "SELECT user_id, age, age * 2 AS doubled FROM members"

EVEN_AGES_SQL = "SELECT user_id, age FROM members WHERE age IS NOT NULL AND age % 2 = 0"

MEMBER_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS n FROM members"

MEMBER_VALUE_COUNTS_SQL = """
SELECT gender, age, occupation, CAST(COUNT(*) AS BIGINT) AS n FROM members GROUP BY gender, age, occupation
"""

MEMBER_TOP_ROWS_SQL = """
SELECT CAST(rank AS INT) AS rank, user_id, gender, age, occupation, zip FROM (
  SELECT row_number() OVER (ORDER BY user_id DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
                                     occupation DESC NULLS LAST, zip DESC NULLS LAST) AS rank, *
  FROM members) WHERE rank <= 2
"""

MEMBER_RATING_TOTALS_SQL = """
SELECT m.user_id, CAST(COUNT(r.rating) AS BIGINT) AS n_ratings,
       CAST(COALESCE(SUM(r.rating), 0) AS DOUBLE) AS total_stars
FROM members m LEFT JOIN ratings r ON r.user_id = m.user_id
GROUP BY m.user_id
"""

MEMBER_ZIP_REGIONS_SQL = """
WITH m AS (
  SELECT user_id, CASE WHEN regexp_full_match(trim(zip), '[0-9]{5}(-[0-9]{4})?') THEN substr(trim(zip), 1, 1)
                       ELSE 'unknown' END AS region
  FROM members
), r AS (SELECT user_id, COUNT(rating) AS n FROM ratings GROUP BY user_id)
SELECT region, CAST(COUNT(*) AS BIGINT) AS n_members, CAST(COALESCE(SUM(r.n), 0) AS BIGINT) AS n_ratings
FROM m LEFT JOIN r USING (user_id) GROUP BY region
"""


def doubled_ages(spark: SparkSession, root: str) -> DataFrame:
    """Each member's age band code doubled; an overflow fails the job instead of wrapping."""
    members = read_table(spark, root, "members")
    wide = F.col("age").cast("bigint") * 2
    checked = fail_unless(
        members.select("user_id", "age", wide.alias("doubled")),
        F.col("doubled").isNull() | F.col("doubled").between(INT_MIN, INT_MAX),
        F.format_string("integer overflow doubling age %s of user %s", F.col("age"), F.col("user_id")),
    )
    return checked.select("user_id", "age", F.col("doubled").cast("int").alias("doubled"))


def even_ages(spark: SparkSession, root: str) -> DataFrame:
    """Members whose stored age band code is even (negative even codes included)."""
    members = read_table(spark, root, "members")
    return members.where(F.col("age").isNotNull() & (F.col("age") % 2 == 0)).select("user_id", "age")


def member_count(spark: SparkSession, root: str, table: str = "members") -> DataFrame:
    """Row count of the members table, read by name from the session catalog. Only when the
    catalog has no such table are the files in ``root`` given its name, and only until they are
    found by it, so that a later count of another folder does not meet them."""
    missing = not spark.catalog.tableExists(table)
    if missing:
        register_path_as_table(spark, table, table_path(root, "members"))
    try:
        return read_catalog_table(spark, table).agg(F.count(F.lit(1)).alias("n"))
    finally:
        if missing:
            spark.catalog.dropTempView(table)


def member_head(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` member rows; no ordering, so Spark stops reading once it has them."""
    return read_table(spark, root, "members").select(*MEMBER_COLUMNS).limit(n)


def member_top_rows(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The ``n`` largest member rows, comparing column by column, nulls smallest."""
    members = read_table(spark, root, "members")
    order = [F.col(c).desc_nulls_last() for c in MEMBER_COLUMNS]
    return top_k(members, order, n).select(F.col("rank").cast("int"), *MEMBER_COLUMNS)


def member_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each (gender, age, occupation) exactly as stored."""
    return value_counts(read_table(spark, root, "members"), ["gender", "age", "occupation"])


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: number and sum of non-null ratings (one row per user with any)."""
    return (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("double")).alias("total_stars"))
    )


def member_rating_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every member with the number and sum of their ratings, zero when they have none.

    Ratings are folded to one row per user before the join, so a very active user
    costs one joined row.
    """
    members = read_table(spark, root, "members").select("user_id")
    per_user = ratings_per_user(read_table(spark, root, "ratings"))
    return members.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("n_ratings", F.lit(0).cast("bigint")).alias("n_ratings"),
        F.coalesce("total_stars", F.lit(0.0)).alias("total_stars"),
    )


def zip_region(zip_code) -> F.Column:
    """First digit of a valid zip (kept as text), else ``unknown``."""
    z = F.trim(zip_code)
    return F.when(z.rlike(ZIP_PATTERN), F.substring(z, 1, 1)).otherwise(F.lit("unknown"))


def member_zip_regions(spark: SparkSession, root: str) -> DataFrame:
    """Members and their non-null ratings per leading zip digit; bad zips are 'unknown'."""
    members = read_table(spark, root, "members").select("user_id", zip_region(F.col("zip")).alias("region"))
    per_user = ratings_per_user(read_table(spark, root, "ratings")).select("user_id", "n_ratings")
    return (
        members.join(per_user, "user_id", "left")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("n_members"), F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"))
    )
