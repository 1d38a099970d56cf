"""From raw documents to token ids: the stages that turn a crawl into training data.

Each stage takes the documents that the one before it left, and its result is written as a table
before the next one starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.line_templates import drop_recurring_lines
from tessera.llm.mixing import mix_documents
from tessera.llm.quality import keep_good_documents, long_enough
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.storage import stored
from tessera.llm.word_bpe import encode_documents, load_word_bpe
from tessera.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their learned reliability, hold for good. Null and empty
    texts go."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that recur across them. Those of which too little is left go; null
    and empty texts are among these."""
    return long_enough(drop_recurring_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; null and empty texts are duplicates of each other."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; null and empty texts count as no words."""
    return mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with the token ids of their texts; null and empty texts have none."""
    return encode_documents(docs, load_word_bpe())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mix", source_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
