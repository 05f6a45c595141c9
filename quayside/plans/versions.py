"""Tables whose writes never touch a file that readers use.

A table is a set of parts (a hash range, a day), each a folder of Parquet files.
A write stores new folders for the parts it changes and then appends one small
file: the list of all parts after it.  Readers follow the newest list, so they see
a write whole or not at all, a failed write is simply run again, and the parts that
a write doesn't change keep their files.  Earlier lists stay readable, which tells
what changed between two writes without comparing whole tables.

One writer at a time; the lists are small (one row per part), the data never
passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import partition_writes, scoped_conf

#: The column that names a row's part when it is written; it isn't stored in the files.
PART = "part"
LIST_SCHEMA = "number int, label int, name string, folder string, rows long"


class Part(NamedTuple):
    folder: str | None
    rows: int


class Version(NamedTuple):
    """The table after one write: its number, the label given to it (such as a batch), and its parts by name."""

    root: str
    schema: str
    number: int
    label: int | None
    parts: dict[str, Part]


def _few_listing_tasks(spark: SparkSession):
    """Many folders are listed by a job, which by default has a task for each of them."""
    return scoped_conf(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)})


def new_table(root: str, schema: str, names: Iterable[str] = ()) -> Version:
    """An empty table under ``root``, which nothing has been written to; ``names`` are parts it starts with."""
    return Version(root, schema, 0, None, {name: Part(None, 0) for name in names})


def open_version(spark: SparkSession, root: str, schema: str, label: int | None = None) -> Version:
    """The newest version, or the newest whose label is at most ``label``."""
    lists = spark.read.schema(LIST_SCHEMA).parquet(f"{root}/versions")
    if label is not None:
        lists = lists.where(F.col("label") <= label)
    newest = lists.agg(F.max("number")).first()[0]
    if newest is None:
        raise ValueError(f"no version of {root} has a label up to {label}")
    rows = lists.where(F.col("number") == newest).collect()
    return Version(root, schema, newest, rows[0].label, {r.name: Part(r.folder, r.rows) for r in rows if r.name is not None})


def read_parts(spark: SparkSession, version: Version, names: Iterable[str] | None = None) -> DataFrame:
    """Rows of a version, or only of some of its parts."""
    chosen = version.parts.values() if names is None else [version.parts[n] for n in names if n in version.parts]
    folders = [part.folder for part in chosen if part.folder]
    if not folders:
        return spark.createDataFrame([], version.schema)
    with _few_listing_tasks(spark):
        return spark.read.schema(version.schema).parquet(*folders)


def write_parts(
    spark: SparkSession, version: Version, rows: DataFrame, replaced: Iterable[str], label: int | None = None, kept: Iterable[str] = ()
) -> Version:
    """Put ``rows``, which name their part in the column ``part``, in place of the ``replaced`` parts.

    A replaced part that gets no row is gone, unless it is among ``kept``.
    """
    folder = f"{version.root}/data/{version.number + 1}-{uuid.uuid4().hex[:12]}"
    with partition_writes(spark):
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    with _few_listing_tasks(spark):
        counts = spark.read.schema(f"{PART} string").parquet(folder).groupBy(PART).count().collect()
    parts = {name: part for name, part in version.parts.items() if name not in set(replaced)}
    parts |= {name: Part(None, 0) for name in kept}
    parts |= {r[PART]: Part(f"{folder}/{PART}={r[PART]}", r["count"]) for r in counts}
    after = version._replace(number=version.number + 1, label=label, parts=parts)
    listed = [(after.number, label, name, part.folder, part.rows) for name, part in parts.items()] + [(after.number, label, None, None, 0)]
    # One file, which appears at once: the moment at which readers see the write.
    columns = dict(zip(["number", "label", "name", "folder", "rows"], map(list, zip(*listed))))
    spark.createDataFrame(pa.table(columns), LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{version.root}/versions")
    return after


def changed_parts(before: Version, after: Version) -> list[str]:
    """Names of the parts whose files differ between two versions."""
    names = {**before.parts, **after.parts}
    return [name for name in names if before.parts.get(name) != after.parts.get(name)]
