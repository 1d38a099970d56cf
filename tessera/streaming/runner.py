"""Starting streaming queries with exactly-once outputs, and reading those outputs.

Two sink shapes are used:

* **Append tables** use Spark's file sink. Its commit log under ``_spark_metadata``
  records each micro-batch once, so a batch replayed after a failure or restart never
  shows twice to readers that read the folder with Spark.
* **Changelog tables** take update-mode aggregates: every micro-batch appends the
  changed groups tagged with its batch id, and readers keep the newest version of
  each group. A replayed batch rewrites the same versions, so the result is the same.

Both shapes only add files; nothing in a target folder is ever removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DEFAULT_TRIGGER = "2 seconds"
BATCH_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_PARTITIONS = "spark.tessera.statePartitions"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A stream fixes its state partition count in its checkpoint when it first starts
    (a query copies the session's settings at start), so the count has to suit the stream's
    later size. Without one the setting ``spark.tessera.statePartitions`` holds, and without that
    the session's shuffle partitions. The session setting is restored once the query has started.
    """
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    if partitions is None:
        partitions = int(spark.conf.get(STATE_PARTITIONS, previous))
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def start_append(stream: DataFrame, target: str, checkpoint: str, every: str = DEFAULT_TRIGGER,
                 partition_by: Sequence[str] | None = None, name: str | None = None,
                 partitions: int | None = None) -> StreamingQuery:
    """Append ``stream`` to the Parquet table at ``target``, one micro-batch per ``every``
    (``partitions``: state partitions, see ``state_partitions``)."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start(target)


def start_changelog(stream: DataFrame, target: str, checkpoint: str, every: str = DEFAULT_TRIGGER,
                    name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write the groups an update-mode aggregate changes in each micro-batch to the
    changelog table at ``target`` (``partitions``: state partitions, see
    ``state_partitions``)."""

    def append_versions(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(target)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(append_versions)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
    )
    if name:
        writer = writer.queryName(name)
    with state_partitions(stream.sparkSession, partitions):
        return writer.start()


def read_output(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows a stream wrote to ``target``; an empty table of ``schema`` when the
    stream has not written anything yet (its sink creates the folder lazily)."""
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_changelog(spark: SparkSession, target: str, keys: Sequence[str], values: Sequence[str],
                   schema: str | None = None) -> DataFrame:
    """The newest version of every group in a changelog table (``schema`` describes
    keys and values, for a changelog that is still empty)."""
    if schema is None:
        log = spark.read.parquet(target)
    else:
        log = read_output(spark, target, f"{schema}, {BATCH_COLUMN} bigint")
    newest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN)).alias("latest")
    )
    return newest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let ``query`` process everything available now, then stop it.

    The checkpoint keeps its position, so starting the same job again later resumes
    where it stopped.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
