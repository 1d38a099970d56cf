"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def running_totals(rows: DataFrame, group: list[str], block: str, order: list[str], values: dict[str, str]) -> DataFrame:
    """``rows`` with a running total for each of ``values`` (new column: column to add up), in each group.

    ``block`` cuts the rows into pieces that follow each other in order. Totals run inside the blocks of a
    group; what stands before a block comes from the totals of the blocks, of which there are few. So a
    group may be as large as the whole table. ``rows`` are read twice.
    """
    blocks = rows.groupBy(*group, block).agg(*[F.sum(value).alias(name) for name, value in values.items()])
    before = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, block]
    starts = blocks.select(*[F.col(k).alias(f"start_{k}") for k in keys], *[F.sum(name).over(before).alias(f"before_{name}") for name in values])
    # Groups within one block, which are most, need no start.
    starts = stored(starts.where(F.col(f"before_{next(iter(values))}").isNotNull()), "block-starts")
    joined = rows.join(starts, [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys], "left")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = {name: F.sum(value).over(inside) + F.coalesce(f"before_{name}", F.lit(0)) for name, value in values.items()}
    return joined.withColumns(totals).drop(*[f"start_{k}" for k in keys], *[f"before_{name}" for name in values])
