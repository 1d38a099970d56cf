"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def follow(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by the root that ``hooks`` gives for it, if any."""
    roots = hooks.select(F.col("node").alias("hooked"), F.col("root").alias("hooked_to"))
    joined = rows.join(roots, F.col(column) == F.col("hooked"), "left")
    return joined.withColumn(column, F.coalesce("hooked_to", column)).drop("hooked", "hooked_to")


def component_roots(links: DataFrame) -> DataFrame:
    """For linked nodes, the smallest node of their component: ``node``, ``root``.

    ``links`` has the columns ``a`` and ``b``. Nodes that are the smallest of their component, or
    not linked to another node, are left out; links with a null end are ignored.

    Every round hooks each node that has a smaller neighbour to the smallest one, follows chains
    of hooks to their ends, and goes on with the links between the ends. At least half of the
    linked nodes go in each round. All tables between the steps are stored, so that a join can
    split a node that very many others hang on.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not edges.isEmpty():
        hooks = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "hooks")
        while True:
            longer = stored(follow(hooks.withColumn("was", F.col("root")), "root", hooks), "hooks")
            hooks = longer.drop("was")
            if longer.where("root != was").isEmpty():
                break
        roots = hooks if roots is None else stored(follow(roots, "root", hooks).unionByName(hooks), "roots")
        ends = follow(follow(edges, "a", hooks), "b", hooks).where("a != b")
        edges = stored(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return edges.toDF("node", "root") if roots is None else roots
