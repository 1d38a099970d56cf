"""Records from a message broker, as a batch table or as a stream.

A feed record has the layout ``topic, slot (partition), msg_offset, msg_key,
msg_value, logged_at``. Live topics are read with Spark's Kafka source and decoded
into that layout; landed copies of the feed (Parquet files with the same columns)
can be read as a batch table or replayed as a file stream, which is how the jobs are
exercised without a broker.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "topic STRING, slot INT, msg_offset BIGINT, msg_key STRING, msg_value STRING, logged_at TIMESTAMP"
# Bounds of one micro-batch, so that a stream that starts on a long backlog works it off in steps.
MAX_FILES = 1000
MAX_RECORDS = 50_000_000
FEED_COLUMNS = ["topic", "slot", "msg_offset", "msg_key", "msg_value", "logged_at"]


def starting_offsets_json(offsets: Mapping[tuple[str, int], int]) -> str:
    """Kafka ``startingOffsets`` JSON for explicit per-partition offsets."""
    nested: dict[str, dict[str, int]] = {}
    for (topic, slot), offset in offsets.items():
        nested.setdefault(topic, {})[str(slot)] = int(offset)
    return json.dumps(nested, sort_keys=True)


def kafka_options(brokers: str, topics: Iterable[str], offsets: Mapping[tuple[str, int], int] | None = None,
                  max_records: int = MAX_RECORDS) -> dict[str, str]:
    """Reader options for a Kafka subscription to a list of topics.

    Without ``offsets`` a new query starts at the latest offsets; with them, every
    listed partition starts at its offset. A micro-batch takes at most ``max_records`` records.
    """
    topic_list = [t for t in topics]
    if not topic_list:
        raise ValueError("subscribe to at least one topic")
    options = {"kafka.bootstrap.servers": brokers, "subscribe": ",".join(topic_list),
               "maxOffsetsPerTrigger": str(max_records)}
    options["startingOffsets"] = starting_offsets_json(offsets) if offsets else "latest"
    return options


def decode_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) in the feed layout, with text key and value."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("slot"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("logged_at"),
    )


def read_topics(spark: SparkSession, brokers: str, topics: Iterable[str],
                offsets: Mapping[tuple[str, int], int] | None = None) -> DataFrame:
    """Stream of feed records from live Kafka topics (needs the Kafka connector)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(brokers, topics, offsets)).load()
    return decode_kafka_records(raw)


def read_feed_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                     max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Stream of feed records from Parquet files landing in ``folder``.

    Only files matching ``file_pattern`` are picked up; each file is delivered once,
    tracked by the query's checkpoint.
    """
    reader = (spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    return reader.parquet(folder).select(*FEED_COLUMNS)


def read_feed_table_stream(spark: SparkSession, table: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Stream of the feed records in the Parquet table at ``table``, a single file or a folder of
    part files. The path is given as a pattern, which the file source resolves to either."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table[:-1]}[{table[-1]}]").select(*FEED_COLUMNS)


def subscribed(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Rows of the listed topics only (all rows when ``topics`` is None)."""
    if topics is None:
        return records
    return records.where(F.col("topic").isin(*list(topics)))
