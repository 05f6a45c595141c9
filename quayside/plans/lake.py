"""Lake tables in Spark's catalog: declare, append, overwrite partitions, drop partitions.

Tables are Parquet tables in a database whose location is a warehouse folder.
Inserts bind columns by position, like ``INSERT INTO t SELECT *``.  Rewrites
replace only the partitions they produce rows for (dynamic partition
overwrite), and dropping a partition is Spark's ``ALTER TABLE ... DROP
PARTITION``, so the catalog, not this library, removes the data it owned.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quayside.session import dynamic_overwrite, job_dir, partition_writes, unique_name
from quayside.sources.tables import ddl


@dataclass(frozen=True)
class Warehouse:
    """A catalog database stored under one warehouse folder."""

    database: str
    location: str

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def create_warehouse(spark: SparkSession, location: str, database: str) -> Warehouse:
    """Declare a database at ``location`` (kept if it already exists)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    return Warehouse(database, location)


def run_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse for one run of a job, under the session's shared folder."""
    return create_warehouse(spark, f"{job_dir(spark, job)}/warehouse", unique_name(job))


def create_table(
    spark: SparkSession,
    warehouse: Warehouse,
    name: str,
    columns: Sequence[tuple[str, str]],
    partitioned_by: Sequence[str] = (),
) -> str:
    """Declare a Parquet table if it does not exist; partition columns must come last."""
    parts = list(partitioned_by)
    if parts and [c for c, _ in columns[-len(parts) :]] != parts:
        raise ValueError("partition columns must be the last declared columns, in order")
    clause = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    full = warehouse.table(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({ddl(columns)}) USING parquet{clause}")
    return full


def append(df: DataFrame, table: str) -> None:
    """Insert rows, binding columns by position."""
    with partition_writes(df.sparkSession):
        df.write.insertInto(table)


def append_tiny_partitions(df: DataFrame, table: str, column: str) -> None:
    """Insert rows whose partitions, by the string ``column``, are many and hold a few rows each.

    On a local or mounted disk, Hadoop's file system starts several processes
    per file to set permissions. There, tasks write the files with Arrow
    instead, and the catalog learns of the partitions once all are complete.
    Elsewhere this is ``append``.
    """
    spark = df.sparkSession
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    scheme, _, root = about.data_type.partition(":")
    if scheme != "file":
        append(df.hint("rebalance", column), table)
        return
    root = re.sub("^/+", "/", root)
    load = os.urandom(8).hex()

    def write(batches):
        task = TaskContext.get()
        written = 0
        for number, batch in enumerate(batches):
            folders = batch.column(column).to_pylist()
            rows = pa.Table.from_batches([batch]).drop_columns([column])
            firsts = [i for i, folder in enumerate(folders) if not i or folder != folders[i - 1]]
            for lo, hi in zip(firsts, [*firsts[1:], len(folders)]):
                # The characters that partition folders of Spark have in this form.
                name = re.sub(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", folders[lo])
                folder = f"{root}/{column}={name}"
                os.makedirs(folder, exist_ok=True)
                file = f"part-{task.partitionId():05d}-{number}-{load}.parquet"
                unfinished = f"{folder}/.{file}.{task.taskAttemptId()}"
                pq.write_table(rows.slice(lo, hi - lo), unfinished, compression="none", use_dictionary=False, store_schema=False)
                os.replace(unfinished, f"{folder}/{file}")
            written += len(firsts)
        yield pa.RecordBatch.from_arrays([pa.array([written])], ["files"])

    with partition_writes(spark):
        # In this order, a repeated task writes the same files again.
        rows = df.repartition(column).sortWithinPartitions(column, *[c for c in df.columns if c != column])
        rows.mapInArrow(write, "files long").write.format("noop").mode("overwrite").save()
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def overwrite_partitions(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace exactly the partitions that ``df`` has rows for; leave all others' files alone."""
    with dynamic_overwrite(spark), partition_writes(spark):
        df.write.insertInto(table, overwrite=True)


def _literal(value) -> str:
    if value is None:
        raise ValueError("cannot name a null partition value")
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return str(value)
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable) -> None:
    """Drop the partitions of ``table`` whose ``column`` equals one of ``values``."""
    specs = [f"PARTITION (`{column}` = {_literal(v)})" for v in values]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def partition_values(spark: SparkSession, table: str, column: str) -> list:
    """Values of one partition column that have data, from the table's rows."""
    return [r[0] for r in spark.table(table).select(column).distinct().collect()]
