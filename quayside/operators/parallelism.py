"""Spreading inputs evenly over the cluster before CPU-heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Partitions for each file split: a split of 128 MB is several times as large once decoded.
PER_SPLIT = 4


def spread(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Deal out ``df`` evenly over at least ``minimum`` partitions (default: the session's parallelism).

    The splits of a scan don't tell how its rows are spread: a Parquet row group
    goes whole to one of them and leaves the others empty, so a file with a single
    group would be decoded by one task.  Rows are therefore always dealt out
    round-robin (Spark sorts them first, so a retried task sees the same rows), over
    more partitions as the input grows.
    """
    target = minimum or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(target, PER_SPLIT * df.rdd.getNumPartitions()))
