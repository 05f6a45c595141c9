"""Keep the latest row per key: the "precombine" step of every upsert.

Of the rows sharing a key, the whole row with the greatest ordering tuple
wins.  Planned as ``row_number() = 1`` over a window partitioned by key, which
Spark turns into a partial window-group limit before the shuffle and a final
one after it, so a hot key sends one row per map task across the network, not
all of its versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(*cols: str | Column) -> list[Column]:
    """Descending sort keys with nulls last: a null never beats a value."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (use ``newest_first``)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def drop_copies(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key value, for tables whose rows with equal keys are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
