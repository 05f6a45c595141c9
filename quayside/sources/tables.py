"""Declared-schema reads of relational tables.

A load never trusts the types it finds: it binds the source's columns by
position to the declared names and types, the way ``INSERT ... SELECT *``
binds them.  The booking amount is declared ``decimal(20,0)``, so reading it
rounds cents half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.values import rescale

# Declared columns of a booking as every load reads it.
BOOKING_COLUMNS: tuple[tuple[str, str], ...] = (
    ("book_ref", "string"),
    ("book_date", "timestamp_ntz"),
    ("total_amount", "decimal(20,0)"),
)


def ddl(columns: Sequence[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in columns)


def conform(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Bind ``df``'s leading columns by position to the declared names and types.

    Decimal targets round half away from zero; every other target is a cast.
    """
    if len(df.columns) < len(columns):
        raise ValueError(f"source has {len(df.columns)} columns, the declaration needs {len(columns)}")
    out = []
    for src, (name, kind) in zip(df.columns, columns):
        c = F.col(f"`{src}`")
        if kind.startswith("decimal"):
            p, s = (int(x) for x in kind[kind.index("(") + 1 : -1].split(","))
            out.append(rescale(c, p, s).alias(name))
        else:
            out.append(c.cast(kind).alias(name))
    return df.select(*out)


def read_bookings(spark: SparkSession, source: str | DataFrame, amount_above: int | None = None) -> DataFrame:
    """Read bookings, a stored table's path or rows from any source, under the declared booking columns.

    With ``amount_above`` the rows whose rounded amount is not strictly above
    it are dropped.  The raw amount is filtered first with the same bound, a
    superset that the Parquet scan can push down (a value at or below the bound
    never rounds above it), then the exact test runs on the rounded amount.
    """
    raw = spark.read.parquet(source) if isinstance(source, str) else source
    if amount_above is not None:
        raw = raw.where(F.col(f"`{raw.columns[2]}`") > F.lit(amount_above))
    df = conform(raw, BOOKING_COLUMNS)
    if amount_above is not None:
        df = df.where(F.col("total_amount") > F.lit(amount_above))
    return df


def read_in_splits(spark: SparkSession, path: str, columns: Sequence[tuple[str, str]], splits: int) -> DataFrame:
    """Read a stored table in at least ``splits`` parallel partitions under declared columns.

    File splits give the scan its parallelism.  A table too small to yield
    ``splits`` file splits is spread over ``splits`` partitions by Spark's
    round-robin exchange (sorted first, so a retried task sees the same rows);
    a large table already has more splits and is read without any exchange.
    """
    if splits < 2:
        raise ValueError("splits must be at least 2")
    df = conform(spark.read.parquet(path), columns)
    if df.rdd.getNumPartitions() < splits:
        df = df.repartition(splits)
    return df


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple:
    """Smallest and largest value of the split column, fetched in one query run by the database."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=properties).first()
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    columns: Sequence[tuple[str, str]],
    properties: dict[str, str] | None = None,
    split_column: str | None = None,
    splits: int = 1,
) -> DataFrame:
    """Read a whole database table once, under declared columns, in ``splits`` ranges.

    With a numeric or date ``split_column`` the bounds come from one MIN/MAX
    query and Spark issues one range query per split; the first split also
    takes nulls, so every row is read exactly once.
    """
    props = dict(properties or {})
    if split_column and splits > 1:
        lo, hi = jdbc_bounds(spark, url, table, split_column, props)
        if lo is None:
            df = spark.read.jdbc(url, table, properties=props)
        else:
            df = spark.read.jdbc(
                url, table, column=split_column, lowerBound=lo, upperBound=hi, numPartitions=splits, properties=props
            )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, columns)
