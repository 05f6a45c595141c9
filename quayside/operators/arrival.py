"""Running maxima in arrival order, without funnelling the table through one task.

"How late is this row?" needs the greatest event time among all rows that
arrived earlier.  An unpartitioned window would run in a single task.  Instead
rows are written in blocks of consecutive arrival order: the maximum of each
block is a small aggregate, a prefix maximum over those few block rows gives
what arrived before each block, and a window partitioned by block finishes the
job in parallel.  Blocks are cut by row count, so neither an outlying position
nor many rows at one moment makes a block large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored

ROWS_PER_BLOCK = 2_000_000


def arrival_blocks(df: DataFrame, order: Sequence[str | Column], rows: int, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Write ``df`` with ``_block``, a number that never decreases along ``order``.

    Spark samples the bounds, so blocks hold about ``rows_per_block`` rows each.
    """
    ranged = df.repartitionByRange(max(1, math.ceil(rows / rows_per_block)), *order)
    return stored(ranged.withColumn("_block", F.spark_partition_id().cast("long")), "arrival_blocks")


def prior_max(
    df: DataFrame,
    value: str,
    order: Sequence[str | Column],
    out: str = "prior_max",
    rows: int | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows strictly earlier in ``order``.

    ``rows`` is the rough size of ``df``, if the caller knows it more cheaply than by a count.
    """
    blocks = arrival_blocks(df, order, df.count() if rows is None else rows, rows_per_block)
    per_block = blocks.groupBy("_block").agg(F.max(value).alias("_block_max"))
    before = per_block.select(
        "_block",
        F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    )
    inside = Window.partitionBy("_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = blocks.join(before, "_block", "left")
    return joined.withColumn(out, F.greatest(F.col("_before"), F.max(value).over(inside))).drop("_block", "_before")
