"""Versioned tables in hash ranges of their key that grow with the table.

A key's rows lie in the part that owns its hash.  A merge reads and rewrites only
the parts of the keys that it brings and splits those that have grown beyond a
number of rows, so the share of the table that a small batch rewrites falls as the
table grows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.hashing import key_hash
from quayside.plans.versions import PART, Version, new_table, read_parts, write_parts
from quayside.session import stored

HASH_BITS = 32
#: A part is split when it may hold more rows than this.
ROWS_PER_PART = 5_000_000
#: Long before that, a part is split when it may hold more than this share of the table, so that a small
#: batch leaves most files alone; but never for this many rows or fewer.
SHARE, FEW_ROWS = 1 / 200, 64
#: Up to so many keys are sent to every executor, so that the table needn't be shuffled to find their rows.
SENT_KEYS = 4_000_000


def part_name(bits: int, prefix: int) -> str:
    """The part of all keys whose hash begins with the ``bits`` bits of ``prefix``."""
    return f"{bits:02d}-{prefix:08x}"


def halves(name: str, times: int) -> list[str]:
    """The parts that a part becomes when it is halved ``times`` times."""
    bits, prefix = int(name[:2]), int(name[3:], 16)
    times = min(times, HASH_BITS - bits)
    return [part_name(bits + times, (prefix << times) + i) for i in range(1 << times)]


def with_part(rows: DataFrame, names: Iterable[str], key: str) -> DataFrame:
    """Add the part of each row's ``key``, among parts that don't overlap.

    Ranges may differ in size: each is listed by the smallest range in use.
    """
    ranges = [(int(n[:2]), int(n[3:], 16), n) for n in names]
    finest = max((bits for bits, _, _ in ranges), default=0)
    cells = [(cell, n) for bits, prefix, n in ranges for cell in range(prefix << finest - bits, prefix + 1 << finest - bits)]
    # As an Arrow table it is part of the plan, with a known size.
    table = rows.sparkSession.createDataFrame(
        pa.table({"_cell": pa.array([c for c, _ in cells], pa.int64()), PART: pa.array([n for _, n in cells], pa.string())})
    )
    return rows.withColumn("_cell", F.shiftrightunsigned(key_hash(key), HASH_BITS - finest)).join(table, "_cell").drop("_cell")


def new_keyed_table(root: str, schema: str) -> Version:
    return new_table(root, schema, [part_name(0, 0)])


def split_parts(table: Version, incoming: dict[str, int], rows_per_part: int) -> list[str]:
    """The parts that take the place of those that get ``incoming`` rows."""
    total = sum(part.rows for part in table.parts.values()) + sum(incoming.values())
    limit = min(rows_per_part, max(FEW_ROWS, total * SHARE))
    names = []
    for name, rows in incoming.items():
        names += halves(name, math.ceil(math.log2(max(1, (table.parts[name].rows + rows) / limit))))
    return names


def keys_to_find(keys: DataFrame, count: int) -> DataFrame:
    """Keys for a semi or anti join with a table, sent to every executor unless they are too many."""
    return keys.hint("broadcast") if count <= SENT_KEYS else keys


def merge_rows(
    table: Version, rows: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame], label: int, rows_per_part: int = ROWS_PER_PART
) -> Version:
    """Bring ``rows`` into the table: ``merge`` gets them together with the stored rows of their keys.

    Other stored rows of the parts are copied as they are.  Without rows, the new
    version has the same files.
    """
    spark = rows.sparkSession
    rows = stored(rows, "merged-rows")
    incoming = {r[PART]: r["count"] for r in with_part(rows, table.parts, key).groupBy(PART).count().collect()}
    names = split_parts(table, incoming, rows_per_part)
    before = read_parts(spark, table, incoming)
    if any(table.parts[name].folder for name in incoming):
        keys = keys_to_find(rows.select(key), sum(incoming.values()))
        merged = before.join(keys, key, "left_anti").unionByName(merge(before.join(keys, key, "left_semi").unionByName(rows)))
    else:
        merged = merge(before.unionByName(rows))
    return write_parts(spark, table, with_part(merged, names, key), incoming, label, kept=names)
