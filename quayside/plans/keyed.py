"""Keyed booking tables: upserts, merge-on-read, compaction and hash buckets.

A keyed table holds one current row per ``book_ref``.  Its rows also keep the
batch and change id they came from, so that the winner rule can be applied
again to stored rows: the greatest ``book_date`` cut to milliseconds wins (a
null loses to any value), then the later batch (the initial load is batch -1),
then the greater change id.  A replayed row ties its stored copy on all three
and changes nothing.  Rows without a key are quarantined with a reason.

Two layouts are supported.  ``bucket`` (the default) partitions by hash
bucket, so an upsert rewrites only the buckets its keys fall in; ``key`` has
one folder per booking, which suits small key sets only.  Folders are named by
the key with a letter before it, since an empty partition value reads as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.formats import row_line
from quayside.functions.hashing import HASH_SPACE, bucket_lo_from_bounds, bucket_width, equal_bucket_lo, key_hash
from quayside.functions.values import rescale, truncate_millis
from quayside.operators.buckets import Bucket, cell_shift, histogram, plan_merges, plan_splits
from quayside.operators.latest import latest_per_key, newest_first
from quayside.plans.lake import (
    Warehouse,
    append,
    append_tiny_partitions,
    create_table,
    drop_partitions,
    overwrite_partitions,
    run_warehouse,
)
from quayside.plans.booking_loads import write_lines
from quayside.sources.tables import BOOKING_COLUMNS, read_bookings

KEY = "book_ref"
ORDER = ("book_date", "batch_no", "change_id")
INITIAL_BATCH = -1
NULL_KEY = "null_key"

CHANGE_COLUMNS = (*BOOKING_COLUMNS, ("batch_no", "int"), ("change_id", "bigint"))
REJECT_COLUMNS = (
    ("change_id", "bigint"),
    ("reason", "string"),
    ("book_ref", "string"),
    ("book_date", "timestamp_ntz"),
    ("total_amount", "decimal(20,0)"),
    ("batch_no", "int"),
)


def changes_path(source_dir: str) -> str:
    return f"{source_dir}/booking_changes.parquet"


def bookings_path(source_dir: str) -> str:
    return f"{source_dir}/bookings.parquet"


# ---------------------------------------------------------------------------
# Inputs as change rows


def read_change_rows(spark: SparkSession, path: str) -> DataFrame:
    """Exported booking versions as change rows: date cut to milliseconds, amount rounded."""
    raw = spark.read.parquet(path)
    return raw.select(
        F.col(KEY),
        truncate_millis("book_date").alias("book_date"),
        rescale("total_amount").alias("total_amount"),
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col("change_id").cast("long").alias("change_id"),
    )


def bookings_as_changes(bookings: DataFrame) -> DataFrame:
    """The booking table as the initial batch: date cut, no change id."""
    return bookings.select(
        KEY,
        truncate_millis("book_date").alias("book_date"),
        "total_amount",
        F.lit(INITIAL_BATCH).cast("int").alias("batch_no"),
        F.lit(None).cast("long").alias("change_id"),
    )


def winners(rows: DataFrame) -> DataFrame:
    """The current row per key among change rows (see the module docstring for the rule)."""
    return latest_per_key(rows, KEY, newest_first(*ORDER))


# ---------------------------------------------------------------------------
# The keyed table


@dataclass(frozen=True)
class KeyedTable:
    """A keyed booking table and its quarantine, in one warehouse."""

    table: str
    rejects: str
    layout: str = "bucket"
    buckets: int = 8

    @property
    def partition(self) -> str:
        return "bucket_lo" if self.layout == "bucket" else "ref_folder"

    def with_partition(self, rows: DataFrame) -> DataFrame:
        if self.layout == "bucket":
            return rows.withColumn("bucket_lo", equal_bucket_lo(key_hash(KEY), self.buckets))
        return rows.withColumn("ref_folder", F.concat(F.lit("k"), KEY))

    def rows_beside(self, changes: DataFrame) -> DataFrame:
        """Stored rows of the partitions that ``changes`` fall in; no others are read.

        Buckets are few, so they are collected and the scan is pruned by their list.
        """
        rows = changes.sparkSession.table(self.table)
        touched = changes.select(self.partition).distinct()
        if self.layout == "bucket":
            return rows.where(F.col("bucket_lo").isin([r[0] for r in touched.collect()]))
        return rows.join(touched, self.partition, "left_semi")


def create_keyed_table(
    spark: SparkSession, warehouse: Warehouse, name: str = "bookings_keyed", layout: str = "bucket", buckets: int = 8
) -> KeyedTable:
    if layout == "bucket":
        bucket_width(buckets)
        columns = (*CHANGE_COLUMNS, ("bucket_lo", "bigint"))
        parts = ["bucket_lo"]
    elif layout == "key":
        columns = (*CHANGE_COLUMNS, ("ref_folder", "string"))
        parts = ["ref_folder"]
    else:
        raise ValueError("layout is bucket or key")
    table = create_table(spark, warehouse, name, columns, parts)
    rejects = create_table(spark, warehouse, f"{name}_rejects", REJECT_COLUMNS, ["batch_no"])
    return KeyedTable(table, rejects, layout, buckets)


def quarantine(spark: SparkSession, rows: DataFrame, rejects: str) -> DataFrame:
    """Write key-less change rows to the quarantine, per batch, replacing earlier writes of those batches.

    Returns the rows that can be applied.
    """
    bad = rows.where(F.col(KEY).isNull())
    overwrite_partitions(
        spark,
        bad.select("change_id", F.lit(NULL_KEY).alias("reason"), KEY, "book_date", "total_amount", "batch_no"),
        rejects,
    )
    return rows.where(F.col(KEY).isNotNull())


def upsert(spark: SparkSession, kt: KeyedTable, changes: DataFrame, quarantined: bool = False) -> None:
    """Copy-on-write upsert of change rows (one batch or many) into the keyed table.

    Only the partitions holding touched keys are read and rewritten; dynamic
    overwrite replaces just the partitions written.
    ``quarantined`` says the key-less rows were already set aside, so only
    keyed rows are applied.
    """
    keyed_rows = changes.where(F.col(KEY).isNotNull()) if quarantined else quarantine(spark, changes, kt.rejects)
    good = kt.with_partition(keyed_rows)
    merged = winners(kt.rows_beside(good).unionByName(good)).select(*spark.table(kt.table).columns)
    # Rows go to the writer grouped by partition, so each partition gets few files; a hot one is split.
    overwrite_partitions(spark, merged.hint("rebalance", kt.partition), kt.table)


def snapshot(spark: SparkSession, kt: KeyedTable) -> DataFrame:
    """Current rows under the declared booking columns, without layout or bookkeeping columns."""
    return spark.table(kt.table).select(*[F.col(c).cast(t).alias(c) for c, t in BOOKING_COLUMNS])


def batch_numbers(changes: DataFrame) -> list[int]:
    """Distinct batch numbers, ascending: one small aggregate."""
    return sorted(r[0] for r in changes.select("batch_no").distinct().collect() if r[0] is not None)


def upsert_load(
    spark: SparkSession,
    bookings: DataFrame,
    changes: DataFrame,
    kt: KeyedTable,
    last_batch: int | None = None,
) -> KeyedTable:
    """Load bookings as the initial batch, then upsert change batches in ascending order.

    Key-less rows of every batch are quarantined in one pass first; each
    batch then costs one upsert job.
    """
    if last_batch is not None:
        changes = changes.where(F.col("batch_no") <= last_batch)
    upsert(spark, kt, bookings_as_changes(bookings))
    quarantine(spark, changes, kt.rejects)
    for b in batch_numbers(changes):
        upsert(spark, kt, changes.where(F.col("batch_no") == b), quarantined=True)
    return kt


# ---------------------------------------------------------------------------
# Merge-on-read


def create_change_log(spark: SparkSession, warehouse: Warehouse, name: str = "booking_change_log") -> tuple[str, str]:
    """A change table partitioned by batch, and its quarantine."""
    columns = (*BOOKING_COLUMNS, ("change_id", "bigint"), ("batch_no", "int"))
    table = create_table(spark, warehouse, name, columns, ["batch_no"])
    rejects = create_table(spark, warehouse, f"{name}_rejects", REJECT_COLUMNS, ["batch_no"])
    return table, rejects


def append_change_batches(spark: SparkSession, log: tuple[str, str], changes: DataFrame) -> None:
    """Write change batches to their own partitions; rewriting a batch replaces its partition."""
    table, rejects = log
    good = quarantine(spark, changes, rejects)
    overwrite_partitions(spark, good.select(*spark.table(table).columns), table)


def change_rows(spark: SparkSession, log: tuple[str, str]) -> DataFrame:
    return spark.table(log[0]).select(KEY, "book_date", "total_amount", "batch_no", "change_id")


def merge_on_read(spark: SparkSession, kt: KeyedTable, log: tuple[str, str]) -> DataFrame:
    """Current state resolved at read time: base rows and pending changes through the winner rule."""
    base = spark.table(kt.table).select(KEY, "book_date", "total_amount", "batch_no", "change_id")
    return winners(base.unionByName(change_rows(spark, log)))


def compact_changes(spark: SparkSession, kt: KeyedTable, log: tuple[str, str]) -> list[int]:
    """Fold pending change batches into the base, then drop them from the change table.

    The new base is written first; batches are dropped only after that write
    has committed, so a failure in between leaves pending changes that the
    merge-on-read view resolves to the same rows.  Returns the folded batches.
    """
    pending = batch_numbers(spark.table(log[0]))
    if not pending:
        return []
    changes = spark.table(log[0]).where(F.col("batch_no").isin(pending))
    good = kt.with_partition(changes.select(KEY, "book_date", "total_amount", "batch_no", "change_id"))
    merged = winners(kt.rows_beside(good).unionByName(good)).select(*spark.table(kt.table).columns)
    overwrite_partitions(spark, merged.hint("rebalance", kt.partition), kt.table)
    drop_partitions(spark, log[0], "batch_no", pending)
    return pending


# ---------------------------------------------------------------------------
# Statistics of an ordered load


def batch_stats(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Per change batch: keys inserted, updated and left unchanged, and rows rejected.

    Only the greatest cut ``book_date`` of each key per batch matters: a
    batch's best row beats the stored row unless the stored date is greater
    (or the batch's is null while the stored one is not), since the later
    batch wins ties.  One aggregate per (key, batch) and a window over each
    key's few batches replace replaying the batches one after another.
    """
    initial = bookings_as_changes(bookings)
    rows = initial.unionByName(changes).where(F.col(KEY).isNotNull())
    per_batch = rows.groupBy(KEY, "batch_no").agg(F.max("book_date").alias("best"))
    earlier = Window.partitionBy(KEY).orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.select(
        KEY,
        "batch_no",
        "best",
        F.max("best").over(earlier).alias("stored"),
        F.count(F.lit(1)).over(earlier).alias("seen"),
    ).where(F.col("batch_no") != INITIAL_BATCH)
    stored_wins = F.col("stored").isNotNull() & (F.col("best").isNull() | (F.col("stored") > F.col("best")))
    outcome = F.when(F.col("seen") == 0, "inserted").when(stored_wins, "unchanged").otherwise("updated")
    keyed = per_batch.select("batch_no", outcome.alias("outcome"))
    rejected = changes.where(F.col(KEY).isNull()).select("batch_no", F.lit("rejected").alias("outcome"))
    counts = keyed.unionByName(rejected).groupBy("batch_no").agg(
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(o) for o in ("inserted", "updated", "unchanged", "rejected")]
    )
    return counts


# ---------------------------------------------------------------------------
# Hash buckets


def hash_columns(df: DataFrame, buckets: int = 8) -> DataFrame:
    h = key_hash(KEY)
    return df.withColumn("hash", h).withColumn("bucket_lo", equal_bucket_lo("hash", buckets))


def split_buckets(
    spark: SparkSession,
    table: str,
    current: list[tuple[int, int]],
    max_rows: int,
    max_buckets: int = 8,
) -> list[Bucket]:
    """Split oversized buckets of a table partitioned by ``bucket_lo`` (with a ``hash`` column).

    The plan comes from a histogram of hashes; then only the rows of split
    buckets are read and written back under their new bucket, and a bucket
    partition left without rows is dropped.
    """
    cells = histogram(spark.table(table), "hash", cell_shift(max_buckets))
    final = plan_splits(cells, max_rows, max_buckets, start=current)
    for lo, hi in current:
        inside = [b for b in final if lo <= b.lo < hi]
        if len(inside) == 1:
            continue
        rows = spark.table(table).where(F.col("bucket_lo") == lo)
        moved = rows.withColumn("bucket_lo", bucket_lo_from_bounds("hash", [b.lo for b in inside]))
        overwrite_partitions(spark, moved.select(*spark.table(table).columns), table)
        if inside[0].rows == 0:
            drop_partitions(spark, table, "bucket_lo", [lo])
    return final


def merge_buckets(spark: SparkSession, table: str, current: list[Bucket], max_rows: int, min_buckets: int = 1) -> list[Bucket]:
    """Merge sibling buckets whose rows together stay within ``max_rows``.

    Rows of the upper buckets of a merge are appended to the lower bucket's
    partition, then the upper partitions are dropped.
    """
    final = plan_merges(current, max_rows, min_buckets)
    for b in final:
        absorbed = [c.lo for c in current if b.lo < c.lo < b.hi]
        if not absorbed:
            continue
        rows = spark.table(table).where(F.col("bucket_lo").isin(absorbed)).withColumn("bucket_lo", F.lit(b.lo).cast("long"))
        append(rows.select(*spark.table(table).columns), table)
        drop_partitions(spark, table, "bucket_lo", absorbed)
    return final


def bucket_report(spark: SparkSession, table: str, plan: list[Bucket], count_name: str = "rows") -> DataFrame:
    """Rows per bucket of the plan, counted from the table."""
    bounds = spark.createDataFrame([(b.lo, b.hi) for b in plan], "bucket_lo bigint, bucket_hi bigint")
    counts = spark.table(table).groupBy("bucket_lo").agg(F.count(F.lit(1)).alias(count_name))
    return bounds.join(counts, "bucket_lo", "left").select(
        "bucket_lo", "bucket_hi", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)
    )


def equal_buckets(buckets: int) -> list[tuple[int, int]]:
    w = bucket_width(buckets)
    return [(i * w, (i + 1) * w) for i in range(buckets)]


# ---------------------------------------------------------------------------
# Runs over a source folder


def _sources(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_bookings(spark, bookings_path(source_dir)), read_change_rows(spark, changes_path(source_dir))


def _loaded(
    spark: SparkSession,
    source_dir: str,
    job: str,
    last_batch: int | None = None,
    ordered: bool = False,
):
    """A keyed table as the ordered load leaves it.

    ``ordered`` applies the batches one job at a time, as they would arrive;
    otherwise all batches go in one upsert, which the winner rule makes
    equal and which costs one pass instead of one per batch.
    """
    wh = run_warehouse(spark, job)
    kt = create_keyed_table(spark, wh)
    bookings, changes = _sources(spark, source_dir)
    if ordered:
        return wh, upsert_load(spark, bookings, changes, kt, last_batch)
    upsert(spark, kt, bookings_as_changes(bookings))
    upsert(spark, kt, changes if last_batch is None else changes.where(F.col("batch_no") <= last_batch))
    return wh, kt


def bookings_snapshot_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table's current rows, each also printed as a text line."""
    wh, kt = _loaded(spark, source_dir, "snapshot_export")
    rows = snapshot(spark, kt).withColumn("line", row_line(KEY, "book_date", "total_amount"))
    write_lines(rows, "line", f"{wh.location}/printed_snapshot")
    return rows


def keyed_snapshot_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table after a partial load: bookings and change batches 0 to 5."""
    _, kt = _loaded(spark, source_dir, "partial_load", last_batch=5)
    return snapshot(spark, kt)


def bookings_key_partitioned_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keyed table's current rows laid out with one partition per ``book_ref``.

    The final state is computed in one pass (applying the batches one at a
    time gives the same rows) and written once, so each key's folder is
    written once instead of once per batch.
    """
    wh = run_warehouse(spark, "key_partitioned_load")
    kt = create_keyed_table(spark, wh, name="bookings_by_ref", layout="key")
    bookings, changes = _sources(spark, source_dir)
    good = quarantine(spark, bookings_as_changes(bookings).unionByName(changes), kt.rejects)
    current = kt.with_partition(winners(good))
    append_tiny_partitions(current.select(*spark.table(kt.table).columns), kt.table, kt.partition)
    return snapshot(spark, kt)


def booking_upsert_copy_on_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings loaded, then the whole change feed upserted in one copy-on-write pass."""
    wh = run_warehouse(spark, "upsert_copy_on_write")
    kt = create_keyed_table(spark, wh)
    bookings, changes = _sources(spark, source_dir)
    upsert(spark, kt, bookings_as_changes(bookings))
    upsert(spark, kt, changes)
    return snapshot(spark, kt)


def booking_upsert_bucketed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ordered upsert load with the keyed table in eight hash buckets, bucket shown."""
    _, kt = _loaded(spark, source_dir, "upsert_bucketed", ordered=True)
    return spark.table(kt.table).select(KEY, "book_date", "total_amount", "bucket_lo")


def booking_change_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded keyed table, then batches 3 and 7 applied again: nothing changes."""
    _, kt = _loaded(spark, source_dir, "change_replay")
    changes = read_change_rows(spark, changes_path(source_dir))
    for b in (3, 7):
        upsert(spark, kt, changes.where(F.col("batch_no") == b))
    return snapshot(spark, kt)


def booking_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per booking in the change feed, the stored row with the greatest ``book_date`` (full precision)."""
    raw = spark.read.parquet(changes_path(source_dir)).where(F.col(KEY).isNotNull())
    latest = latest_per_key(raw, KEY, newest_first("book_date", "batch_no", "change_id"))
    return latest.select(KEY, "book_date", "total_amount", "batch_no", "change_id")


def booking_changes_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change export with replayed copies (same ``change_id``) dropped."""
    raw = spark.read.parquet(changes_path(source_dir))
    return raw.dropDuplicates(["change_id"]).select(
        "change_id", "batch_no", "captured_at", KEY, "book_date", "total_amount"
    )


def booking_change_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows an upsert cannot apply, quarantined with the reason."""
    wh = run_warehouse(spark, "change_rejects")
    log = create_change_log(spark, wh)
    append_change_batches(spark, log, read_change_rows(spark, changes_path(source_dir)))
    return spark.table(log[1]).select("change_id", "batch_no", "reason")


def booking_change_log_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change batch written to its own partition of a change table."""
    wh = run_warehouse(spark, "change_log_append")
    log = create_change_log(spark, wh)
    append_change_batches(spark, log, read_change_rows(spark, changes_path(source_dir)))
    return change_rows(spark, log)


def _merge_on_read_setup(spark: SparkSession, source_dir: str, job: str):
    wh = run_warehouse(spark, job)
    kt = create_keyed_table(spark, wh, name="bookings_base")
    log = create_change_log(spark, wh)
    bookings, changes = _sources(spark, source_dir)
    upsert(spark, kt, bookings_as_changes(bookings))
    append_change_batches(spark, log, changes)
    return kt, log


def booking_merge_on_read_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current bookings resolved at read time from the base and the pending change batches."""
    kt, log = _merge_on_read_setup(spark, source_dir, "merge_on_read_view")
    return merge_on_read(spark, kt, log).select(KEY, "book_date", "total_amount")


def booking_change_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merge-on-read base after folding in and dropping every pending change batch."""
    kt, log = _merge_on_read_setup(spark, source_dir, "change_compaction")
    compact_changes(spark, kt, log)
    return snapshot(spark, kt)


def booking_upsert_batch_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per change batch: keys inserted, updated, unchanged, and rows rejected."""
    bookings, changes = _sources(spark, source_dir)
    return batch_stats(bookings, changes)


def booking_hash_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking reference with its MD5-based hash and bucket, stored by bucket."""
    wh = run_warehouse(spark, "hash_buckets")
    name = create_table(spark, wh, "booking_keys", ((KEY, "string"), ("hash", "bigint"), ("bucket_lo", "bigint")), ["bucket_lo"])
    bookings, changes = _sources(spark, source_dir)
    keys = bookings.select(KEY).unionByName(changes.select(KEY)).where(F.col(KEY).isNotNull()).distinct()
    append(hash_columns(keys).hint("rebalance", "bucket_lo"), name)
    return spark.table(name)


def _current_keys_table(spark: SparkSession, source_dir: str, job: str, buckets: int):
    wh, kt = _loaded(spark, source_dir, job)
    name = create_table(spark, wh, "booking_key_buckets", ((KEY, "string"), ("hash", "bigint"), ("bucket_lo", "bigint")), ["bucket_lo"])
    keys = spark.table(kt.table).select(KEY)
    append(hash_columns(keys, buckets).hint("rebalance", "bucket_lo"), name)
    return name


def booking_bucket_rebalance(spark: SparkSession, source_dir: str, max_rows: int = 2000) -> DataFrame:
    """Keys of the keyed table, re-bucketed from one bucket by splitting until none exceeds ``max_rows``."""
    name = _current_keys_table(spark, source_dir, "bucket_rebalance", buckets=1)
    plan = split_buckets(spark, name, [(0, HASH_SPACE)], max_rows)
    return bucket_report(spark, name, plan)


def booking_bucket_merge(spark: SparkSession, source_dir: str, max_rows: int = 20000) -> DataFrame:
    """Keys of the keyed table in eight buckets, with small sibling buckets merged (at most ``max_rows`` each)."""
    name = _current_keys_table(spark, source_dir, "bucket_merge", buckets=8)
    counts = {r["bucket_lo"]: r["count"] for r in spark.table(name).groupBy("bucket_lo").count().collect()}
    current = [Bucket(lo, hi, int(counts.get(lo, 0))) for lo, hi in equal_buckets(8)]
    plan = merge_buckets(spark, name, current, max_rows)
    return bucket_report(spark, name, plan)


def change_bucket_key_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct booking references per hash bucket of the change feed (about 1% error)."""
    changes = spark.read.parquet(changes_path(source_dir)).where(F.col(KEY).isNotNull())
    return hash_columns(changes.select(KEY)).groupBy("bucket_lo").agg(
        F.approx_count_distinct(KEY, rsd=0.01).cast("double").alias("keys_estimate")
    )


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

CHANGE_ROWS_SQL = """
SELECT book_ref, date_trunc('millisecond', book_date) AS book_date,
       CAST(total_amount AS DECIMAL(20,0)) AS total_amount, batch_no, change_id
FROM booking_changes
"""

ALL_VERSIONS_SQL = f"""
SELECT book_ref, date_trunc('millisecond', book_date) AS book_date,
       CAST(total_amount AS DECIMAL(20,0)) AS total_amount, -1 AS batch_no, CAST(NULL AS BIGINT) AS change_id
FROM bookings
UNION ALL
{CHANGE_ROWS_SQL}
"""


def current_bookings_sql(last_batch: int = 11) -> str:
    """Winner per key among bookings and change batches up to ``last_batch``."""
    return f"""
SELECT book_ref, book_date, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY book_ref
             ORDER BY book_date DESC NULLS LAST, batch_no DESC, change_id DESC NULLS LAST) AS pick
  FROM ({ALL_VERSIONS_SQL}) WHERE book_ref IS NOT NULL AND batch_no <= {last_batch})
WHERE pick = 1
"""


CURRENT_BOOKINGS_SQL = current_bookings_sql()
CURRENT_BOOKINGS_AFTER_BATCH_5_SQL = current_bookings_sql(5)

HASH_SQL = "CAST(('0x' || substring(md5(book_ref), 1, 8)) AS BIGINT)"

CURRENT_BOOKINGS_WITH_BUCKET_SQL = f"""
SELECT book_ref, book_date, total_amount, {HASH_SQL} - {HASH_SQL} % 536870912 AS bucket_lo
FROM ({CURRENT_BOOKINGS_SQL})
"""

CURRENT_BOOKINGS_WITH_LINE_SQL = f"""
SELECT book_ref, book_date, total_amount,
       '+I[' || COALESCE(book_ref, 'null') || ', '
       || COALESCE(strftime(book_date, '%Y-%m-%d %H:%M:%S') || rtrim(rtrim(strftime(book_date, '.%f'), '0'), '.'), 'null')
       || ', ' || COALESCE(CAST(total_amount AS VARCHAR), 'null') || ']' AS line
FROM ({CURRENT_BOOKINGS_SQL})
"""

BOOKING_KEY_BUCKETS_SQL = f"""
SELECT book_ref, {HASH_SQL} AS hash, {HASH_SQL} - {HASH_SQL} % 536870912 AS bucket_lo
FROM (SELECT book_ref FROM bookings UNION SELECT book_ref FROM booking_changes)
WHERE book_ref IS NOT NULL
"""

LATEST_CHANGE_PER_REF_SQL = """
SELECT book_ref, book_date, total_amount, batch_no, change_id FROM (
  SELECT *, row_number() OVER (PARTITION BY book_ref
             ORDER BY book_date DESC NULLS LAST, batch_no DESC, change_id DESC) AS pick
  FROM booking_changes WHERE book_ref IS NOT NULL)
WHERE pick = 1
"""

DISTINCT_CHANGES_SQL = """
SELECT DISTINCT change_id, batch_no, captured_at, book_ref, book_date, total_amount FROM booking_changes
"""

NULL_KEY_CHANGES_SQL = """
SELECT change_id, batch_no, 'null_key' AS reason FROM booking_changes WHERE book_ref IS NULL
"""

KEYED_CHANGE_ROWS_SQL = f"""
SELECT * FROM ({CHANGE_ROWS_SQL}) WHERE book_ref IS NOT NULL
"""

BATCH_OUTCOMES_SQL = f"""
WITH versions AS ({ALL_VERSIONS_SQL}),
best AS (SELECT book_ref, batch_no, max(book_date) AS best FROM versions
         WHERE book_ref IS NOT NULL GROUP BY book_ref, batch_no),
outcomes AS (
  SELECT b.batch_no,
         CASE WHEN (SELECT count(*) FROM versions v WHERE v.book_ref = b.book_ref AND v.batch_no < b.batch_no) = 0
                THEN 'inserted'
              WHEN (SELECT max(v.book_date) FROM versions v WHERE v.book_ref = b.book_ref AND v.batch_no < b.batch_no)
                   > coalesce(b.best, TIMESTAMP '0001-01-01')
                THEN 'unchanged'
              ELSE 'updated' END AS outcome
  FROM best b WHERE b.batch_no >= 0
  UNION ALL
  SELECT batch_no, 'rejected' FROM booking_changes WHERE book_ref IS NULL)
SELECT batch_no,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'updated') AS updated,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected
FROM outcomes GROUP BY batch_no
"""
