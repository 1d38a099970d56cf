"""Mixing sources of documents to target weights.

Every source gets a budget of words. A source that is smaller than its budget is taken whole as
often as it fits (complete epochs); what is left of the budget is filled by weighted sampling
without replacement: every document draws an exponential key, scaled by its quality, and the
documents with the smallest keys are taken until their sizes add up to the rest. The quality is the
probability of a good document that the quality rules give, learned from the documents to mix.

The sizes are summed in bins of the key first. Only the documents of the one bin in which a
source's budget ends are put in order, so no task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.quality import VoteModel, failed_base, fit_votes, with_signals
from tessera.llm.storage import stored
from tessera.sources.tables import read_table

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3
BINS = 65_536
SEED = 17
LEAST_WEIGHT = 0.125  # of a bad document, so that no source lacks documents to fill its budget evenly


def quality_weight(votes: VoteModel) -> Column:
    """Sampling weight of a document, ``LEAST_WEIGHT`` to 1: its probability of being good, from the columns
    of ``with_signals``. Documents that fail the base checks have the least weight."""
    return F.when(failed_base(), LEAST_WEIGHT).otherwise(F.greatest(F.lit(LEAST_WEIGHT), F.round(votes.probability(), 3)))


def sampling_key(row_id: Column, weight: Column, seed: int = SEED) -> Column:
    """Exponential draw with rate ``weight``; the same id and seed always draw the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def key_bin(key: str) -> Column:
    """Bins in the order of the keys. Whatever the weights of the documents, a bin holds few of them: the
    place of a key is the mean of its ranks among draws with weights from the least one to 1."""
    rates = [LEAST_WEIGHT, 2 * LEAST_WEIGHT, 4 * LEAST_WEIGHT, 1.0]
    below = sum((1 - F.exp(-F.col(key) * rate) for rate in rates[1:]), 1 - F.exp(-F.col(key) * rates[0]))
    return F.floor(below / len(rates) * BINS).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget of every source.

    ``sizes`` has one row per source: ``source``, ``source_size``. In code point order, null
    last, the sources weigh ``weights``, repeating, and share the sum of all sizes by weight.
    No source gets more than ``max_epochs`` times its size; the excess goes to the others by
    weight. So each budget is a common level times the weight, or that cap if it is lower, and
    the level follows from adding up caps in the order in which sources reach theirs.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    levels = (
        ranked.withColumn("cap", F.col("source_size") * float(max_epochs))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.struct("full_at", "level")))
                    .over(everything)["level"])
    )
    return levels.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its budget, the number of complete epochs, and where sampling ends.

    ``sized`` has ``source``, ``size`` and ``key`` of every document. A document is sampled when
    its key lies in a bin before ``last_bin``, or in that bin and not above ``last_key``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = (source_targets(sizes, weights, max_epochs)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    budgets = stored(budgets, "source-budgets")
    binned = sized.groupBy("source", key_bin("key").alias("bin")).agg(F.sum("size").alias("bin_size"))
    upto = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    same_source = binned["source"].eqNullSafe(budgets["source"])
    ends = (binned.withColumn("before", upto - F.col("bin_size"))
            .join(budgets, same_source).where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("bin_size")))
            .select(binned["source"], F.col("bin").alias("last_bin"), (F.col("rest") - F.col("before")).alias("room")))
    ends = stored(ends, "budget-ends")
    last = (sized.join(ends, sized["source"].eqNullSafe(ends["source"]) & (key_bin("key") == F.col("last_bin")))
            .groupBy(ends["source"], "room", "key").agg(F.sum("size").alias("size")))
    through = F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    # The document that the budget ends in is taken if that comes nearer to the budget.
    cuts = (last.withColumn("middle", through - F.col("size") / 2).where("middle <= room")
            .groupBy("source").agg(F.max("key").alias("last_key")))
    plan = (budgets.alias("b").join(ends.alias("e"), F.col("b.source").eqNullSafe(F.col("e.source")), "left")
            .join(cuts.alias("c"), F.col("b.source").eqNullSafe(F.col("c.source")), "left"))
    return stored(plan.select("b.source", "source_size", "target", "epochs", "last_bin", "last_key"), "mixing-plan")


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` (with ``source`` and ``key``) with its source's budget and ``copies``: how often
    the mix takes the document."""
    at = key_bin("key")
    sampled = (at < F.col("last_bin")) | ((at == F.col("last_bin")) & (F.col("key") <= F.col("last_key")))
    joined = keyed.join(plan.withColumnRenamed("source", "plan_source"), keyed["source"].eqNullSafe(F.col("plan_source")))
    return joined.withColumn("copies", F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int"))


def keyed_by_quality(signals: DataFrame, votes: VoteModel, row_id: str) -> DataFrame:
    """Rows of ``with_signals`` with their sampling ``key``."""
    return signals.withColumn("key", sampling_key(F.col(row_id), quality_weight(votes)))


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS,
                  id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The documents of the mix, with the columns of ``docs``: each as often as the mix takes it.

    Null and empty texts have size 0 and come along with the epochs and samples of their source.
    Repeated rows draw the same key and are taken together; null is a source like any other. An
    empty table gives an empty mix. The texts are read twice, once for the plan and once for the
    mix, so that none is shuffled or stored.
    """
    names = [f"column{i}" for i in range(len(docs.columns))]
    row_id, source, text = (names[docs.columns.index(c)] for c in (id_col, source_col, text_col))
    renamed = docs.toDF(*names)
    signals = stored(with_signals(renamed, [row_id, source], text), "mix-signals")
    votes = fit_votes(signals)
    sized = keyed_by_quality(signals, votes, row_id).select(F.col(source).alias("source"), F.col("n_words").alias("size"), "key")
    plan = mixing_plan(stored(sized, "sized"), weights, max_epochs)
    keyed = keyed_by_quality(with_signals(renamed, names, text), votes, row_id).select(*names, F.col(source).alias("source"), "key")
    taken = with_copies(keyed, plan).where("copies > 0")
    return taken.select(*names, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select(*names).toDF(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and budget."""
    signals = stored(with_signals(read_table(spark, root, "documents"), ["doc_id", "source"]), "mix-signals")
    sized = stored(keyed_by_quality(signals, fit_votes(signals), "doc_id").select(
        "doc_id", "source", F.col("n_words").alias("size"), "key"), "sized")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
