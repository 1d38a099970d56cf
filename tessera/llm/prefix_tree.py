"""The tree of shared beginnings of conversations, and what it saves to keep these once.

Every node stands for a sequence of turns with which at least one conversation begins. What a node's
whole subtree holds is found on the Euler tour of the tree: a list with two arcs for each node, one
that enters it and one that leaves it after all its children. The places of the arcs in the list are
found by ranking it; the sums over a subtree are the difference of two running totals along the tour.
The depth of the tree, the number of children of a node and the length of a conversation do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.list_ranking import list_places
from tessera.llm.running_totals import running_totals
from tessera.llm.storage import stored

BLOCK = 16  # consecutive node numbers and tour places are grouped by all but so many bits
LOW = (1 << 32) - 1


def halves(name: str, *hashed: Column) -> dict[str, Column]:
    """Two 64-bit hashes as four columns of 32 bits, whose sums do not overflow."""
    a, b = (F.xxhash64(*hashed, F.lit(seed)) for seed in (1, 2))
    return {f"{name}{i}": part for i, part in enumerate((a.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(a, 32),
                                                         b.bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(b, 32)))}


def node_key(depth: Column, sums: list[Column]) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", depth, *sums)))


def beginnings(turns: DataFrame, conv_col: str, order: list[str], content: list[str], text_col: str) -> DataFrame:
    """For every turn, the node that its conversation reaches with it: ``conv_id``, ``depth``, ``node``,
    ``parent`` and ``n_bytes`` of the turn's text.

    A beginning is known by the sum of the hashes of its turns, each hashed with its place. So the
    beginnings of a very long conversation are found in pieces too. Texts are hashed where they are read.
    """
    texts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in content]
    small = turns.where(F.col(f"`{conv_col}`").isNotNull()).select(
        F.col(f"`{conv_col}`").alias("conv_id"), *[F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)],
        *[column.alias(name) for name, column in list(halves("turn", *texts).items())],
        F.octet_length(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))).cast("long").alias("n_bytes"))
    in_order = [*[f"order{i}" for i in range(len(order))], *[f"turn{i}" for i in range(4)]]
    small = stored(small.repartitionByRange("conv_id", *in_order).withColumns({"block": F.spark_partition_id(), "one": F.lit(1).cast("long")}), "turns")
    numbered = running_totals(small, ["conv_id"], "block", in_order, {"depth": "one"})
    placed = stored(numbered.select("conv_id", "block", "depth", "n_bytes", *[c.alias(n) for n, c in halves(
        "own", F.col("depth"), *[F.col(f"turn{i}") for i in range(4)]).items()]), "numbered-turns")
    summed = running_totals(placed, ["conv_id"], "block", ["depth"], {f"sum{i}": f"own{i}" for i in range(4)})
    return summed.select(
        "conv_id", "depth", "n_bytes", node_key(F.col("depth"), [F.col(f"sum{i}") for i in range(4)]).alias("node"),
        node_key(F.col("depth") - 1, [F.col(f"sum{i}") - F.col(f"own{i}") for i in range(4)]).alias("parent"))


def entering(node: Column) -> Column:
    return node * 2


def leaving(node: Column) -> Column:
    return node * 2 + 1


def tour_links(nodes: DataFrame, families: DataFrame) -> DataFrame:
    """The Euler tour as links from each arc (``a``) to the next (``b``).

    ``families`` has the first and last child of every ``parent_id`` in each ``block`` of node numbers,
    and whether they are its ``first_block``; children follow each other by number. So the children of
    a node with very many are linked by several tasks.
    """
    id_, parent = F.col("id"), F.col("parent_id")
    next_id = F.lead("id").over(Window.partitionBy("parent_id", "block").orderBy("id"))
    siblings = nodes.where("parent_id is not null").withColumn("next_id", next_id).where("next_id is not null")
    onward = F.coalesce(entering(F.col("next_first")), leaving(parent))
    return (siblings.select(leaving(id_).alias("a"), entering(F.col("next_id")).alias("b"))
            .unionAll(families.select(leaving(F.col("last")), onward))
            .unionAll(families.where("first_block").select(entering(parent), entering(F.col("first"))))
            .unionAll(nodes.where("n_children = 0").select(entering(id_), leaving(id_))))


def prefix_tree(turns: DataFrame, conv_col: str = "conv_id", order: list[str] | None = None, content: list[str] | None = None,
                text_col: str = "text", empty: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, and where each conversation ends in it.

    ``turns`` are ordered by the columns ``order`` (default: ``turn``), null first, and compared by the
    columns ``content`` (default: ``role`` and ``text``), of which null counts as empty. Turns in the same
    place of the order follow each other by content, and repeated rows are turns of their own. Rows without
    a conversation are left out. ``empty`` has the conversations without any turn, if there are such.

    The first table has a row for each node: ``node_id``; ``conv_id``, the smallest of its conversations;
    ``depth``; ``parent_id`` and ``parent_conv_id`` (null for the root); ``n_convs``; ``n_children``;
    ``n_leaves`` in its subtree; and ``saved_bytes``, the bytes of text saved in its subtree if equal
    beginnings are kept once. The second has ``conv_id`` and ``node_id``. Without conversations both are empty.
    """
    reached = stored(beginnings(turns, conv_col, order or ["turn"], content or ["role", "text"], text_col), "beginnings")
    root = node_key(F.lit(0), [F.lit(0)] * 4)
    starts = reached.where("depth = 1").select("conv_id")
    if empty is not None:
        empty = stored(empty.select(F.col(f"`{conv_col}`").alias("conv_id")).where("conv_id is not null").distinct(), "empty-conversations")
        starts = starts.unionAll(empty)
    none = F.lit(None).cast("binary")
    grouped = reached.unionByName(starts.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_bytes"),
                                                root.alias("node"), none.alias("parent")))
    nodes = grouped.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(parents, "parent", "left").drop("parent").withColumn("block", F.shiftright("id", BLOCK)), "child-nodes")

    groups = nodes.where("parent_id is not null").groupBy("parent_id", "block").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
    by_block = Window.partitionBy("parent_id").orderBy("block")
    families = stored(groups.withColumns({"next_first": F.lead("first").over(by_block), "first_block": F.lag("last").over(by_block).isNull()}), "families")
    counts = families.groupBy(F.col("parent_id").alias("id")).agg(F.sum("n").alias("n_children"))
    nodes = stored(nodes.join(counts, "id", "left").fillna(0, ["n_children"]), "counted-nodes")

    places = list_places(tour_links(nodes, families))
    values = nodes.select(entering(F.col("id")).alias("element"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    arcs = stored(places.join(values, "element", "left").fillna(0, ["leaf", "saved"]).withColumn("block", F.shiftright("place", BLOCK)), "arcs")
    totals = running_totals(arcs, [], "block", ["place"], {"leaves": "leaf", "savings": "saved"})
    enters = F.col("element") % 2 == 0

    def within(total: str, own: str) -> Column:
        """The total when the node is left, less what it was before the node was entered."""
        return F.sum(F.when(enters, F.col(own) - F.col(total)).otherwise(F.col(total)))

    subtrees = totals.groupBy(F.shiftright("element", 1).alias("id")).agg(
        within("leaves", "leaf").alias("n_leaves"), within("savings", "saved").alias("saved_bytes"))
    tree = nodes.join(subtrees, "id").select(F.col("id").alias("node_id"), "conv_id", "depth", "parent_id", "parent_conv_id",
                                             "n_convs", "n_children", "n_leaves", "saved_bytes")
    last = reached.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if empty is not None:
        last = last.unionAll(empty.select("conv_id", root))
    return tree, last.join(nodes.select("node", F.col("id").alias("node_id")), "node").select("conv_id", "node_id")
