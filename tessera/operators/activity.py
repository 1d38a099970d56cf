"""Which users are active in a month, foretold from what they did before it.

A user's past is put in words of a few steps each: how long ago they were last active, in how many of the
last months, and how much. Users with the same past are counted together, so the model is fitted on a table
whose size depends on the number of steps, not on the number of users, and the same rows always give
the same model.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.calendar import SECONDS_PER_DAY, utc_date

YEAR = 12
HISTORY = ["months_away", "months_active", "rows_recent", "rows_each_month", "months_known"]


def month_number(day: date) -> int:
    """Months since year 0, so that the month before is one less."""
    return day.year * 12 + day.month - 1


def month_start(month: int) -> int:
    """Epoch seconds at which the month begins in UTC."""
    return (date(month // 12, month % 12 + 1, 1) - date(1970, 1, 1)).days * SECONDS_PER_DAY


def steps(value: Column) -> Column:
    """0, 1, 2, ... for values that grow by half each step; at most a hundred or so for any count."""
    return F.round(F.log(value + 1) / F.log(F.lit(1.5))).cast("int")


def activity_before(events: DataFrame, month: int, user: str = "user_id", seconds: str = "ts") -> DataFrame:
    """Each user with a row before ``month``: the steps ``HISTORY`` of that past, and ``active``, whether they
    also have a row in the month.

    Rows without a user or time are left out. One grouping finds everything; the months in which a user was
    active are the bits of a number.
    """
    day = utc_date(seconds)
    ago = month - (F.year(day) * 12 + F.month(day) - 1)
    rows = events.where(F.col(user).isNotNull() & (F.col(seconds) < month_start(month + 1))).select(user, ago.alias("ago"))
    past, recent = F.col("ago") > 0, F.col("ago").between(1, YEAR)
    users = rows.groupBy(user).agg(
        F.max(F.col("ago") == 0).alias("active"), F.min(F.when(past, F.col("ago"))).alias("last"), F.max("ago").alias("first"),
        F.count_if(past).alias("n"), F.count_if(recent).alias("n_recent"),
        F.bit_count(F.coalesce(F.bit_or(F.when(recent, F.expr("shiftleft(1, ago)"))), F.lit(0))).alias("months_active"),
    ).where("last IS NOT NULL")
    return users.select(
        user, "active", steps(F.col("last")).alias("months_away"), "months_active", steps(F.col("n_recent")).alias("rows_recent"),
        steps(10 * F.col("n") / F.col("first")).alias("rows_each_month"), steps(F.col("first")).alias("months_known"))


def fit_activity(past: DataFrame) -> PipelineModel:
    """Logistic regression of ``active`` on the steps of ``HISTORY``, one weight for each step."""
    alike = (past.groupBy(*HISTORY, F.col("active").cast("double").alias("label")).agg(F.count(F.lit(1)).cast("double").alias("users"))
             .coalesce(1).sortWithinPartitions(*HISTORY, "label"))
    codes = [f"{name}_code" for name in HISTORY]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=HISTORY, outputCols=codes, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=codes, outputCol="features"),
        LogisticRegression(weightCol="users", regParam=1e-4, maxIter=30),
    ]).fit(alike)


def activity_scores(past: DataFrame, model: PipelineModel, user: str = "user_id") -> DataFrame:
    """``user``, ``score`` (estimated probability of being active in the month) and ``active``."""
    return model.transform(past).select(user, vector_to_array("probability")[1].alias("score"), "active")
