"""The keyed booking table in hash ranges that grow with it, and what follows from its versions.

An upsert rewrites only the parts of its keys, and every batch leaves a version of its own.  Comparing two versions reads
only the parts that differ and gives a change log with the old and the new row of
each booking, which keeps other tables in step: one partitioned by day, one of
daily revenue, or a copy elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.values import wall_clock_date
from quayside.plans.hash_ranges import ROWS_PER_PART, keys_to_find, merge_rows, new_keyed_table, split_parts, with_part
from quayside.plans.keyed import (
    ALL_VERSIONS_SQL,
    CHANGE_COLUMNS,
    CHANGE_ROWS_SQL,
    CURRENT_BOOKINGS_SQL,
    INITIAL_BATCH,
    KEY,
    REJECT_COLUMNS,
    batch_numbers,
    bookings_as_changes,
    bookings_path,
    changes_path,
    quarantine,
    read_change_rows,
    winners,
)
from quayside.plans.lake import create_table, run_warehouse
from quayside.plans.versions import PART, Version, changed_parts, new_table, open_version, read_parts, write_parts
from quayside.session import job_dir, stored
from quayside.sources.tables import BOOKING_COLUMNS, ddl, read_bookings

VALUES = [c for c, _ in BOOKING_COLUMNS]
CHANGE_SCHEMA = ddl(CHANGE_COLUMNS)
DAY_SCHEMA = f"{CHANGE_SCHEMA}, book_day date"
NO_DAY = "none"


def new_bookings_table(root: str) -> Version:
    return new_keyed_table(root, CHANGE_SCHEMA)


def upsert_version(table: Version, changes: DataFrame, batch: int, rows_per_part: int = ROWS_PER_PART) -> Version:
    """Apply keyed change rows; only parts that own one of their keys are read and written."""
    return merge_rows(table, winners(changes), KEY, winners, batch, rows_per_part)


def current_bookings(spark: SparkSession, table: Version) -> DataFrame:
    return read_parts(spark, table).select(*VALUES)


def changes_between(spark: SparkSession, before: Version, after: Version, among: DataFrame | None = None) -> DataFrame:
    """Bookings whose current row differs: ``book_ref``, structs ``old`` and ``new`` (null where absent).

    Parts that both versions share are not read.  ``among`` has the rows that were
    written in between, if known: no other bookings can differ, so only theirs are compared.
    """
    names = changed_parts(before, after)
    old, new = read_parts(spark, before, names), read_parts(spark, after, names)
    if among is not None and any(part.folder for part in before.parts.values()):
        among = stored(among.select(KEY).distinct(), "written-keys")
        keys = keys_to_find(among, among.count())
        old, new = (rows.join(keys, KEY, "left_semi") for rows in (old, new))
    row = F.struct("book_date", "total_amount", "batch_no", "change_id")
    old, new = old.select(KEY, row.alias("old")), new.select(KEY, row.alias("new"))
    return old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))


# ---------------------------------------------------------------------------
# Tables kept in step


def day_part(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(NO_DAY))


def follow_by_day(spark: SparkSession, days: Version, changed: DataFrame, batch: int) -> Version:
    """Bring a table with one part per day in line with changed bookings.

    The change log knows the day that each booking had, so a moved booking leaves
    its old day; days that no changed booking has or had keep their files.
    """
    changed = stored(changed, "changed-bookings")
    old, new = (F.when(F.col(c).isNotNull(), day_part(wall_clock_date(f"{c}.book_date"))) for c in ("old", "new"))
    touched = [r[0] for r in changed.select(F.explode(F.array(old, new)).alias(PART)).where(f"{PART} is not null").distinct().collect()]
    arrived = changed.where("new is not null").select(KEY, "new.*").withColumn("book_day", wall_clock_date("book_date"))
    staying = read_parts(spark, days, touched).join(changed.select(KEY), KEY, "left_anti")
    rows = staying.unionByName(arrived).withColumn(PART, day_part(F.col("book_day")))
    return write_parts(spark, days, rows, touched, batch)


REVENUE_SCHEMA = "book_day date, bookings long, revenue decimal(38,0), amounts long"


def follow_revenue(spark: SparkSession, summary: Version, changed: DataFrame, batch: int) -> Version:
    """Bring bookings and revenue per day in line with changed bookings.

    Each change takes its old row back and adds its new one.  The summary has one
    part per month; months without a changed day keep their files.
    """
    def side(name: str, sign: int) -> DataFrame:
        amount = F.col(f"{name}.total_amount")
        return changed.where(f"{name} is not null").select(
            wall_clock_date(f"{name}.book_date").alias("book_day"),
            F.lit(sign).cast("long").alias("bookings"),
            (amount.cast("decimal(38,0)") * F.lit(sign)).cast("decimal(38,0)").alias("revenue"),
            F.when(amount.isNotNull(), sign).otherwise(0).cast("long").alias("amounts"),
        )

    def added_up(rows: DataFrame) -> DataFrame:
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (("bookings", "long"), ("revenue", "decimal(38,0)"), ("amounts", "long"))]
        return rows.groupBy("book_day").agg(*sums)

    month = F.coalesce(F.date_format("book_day", "yyyy-MM"), F.lit(NO_DAY))
    deltas = stored(added_up(side("old", -1).unionByName(side("new", 1))).where("bookings <> 0 or revenue <> 0 or amounts <> 0"), "day-deltas")
    touched = [r[0] for r in deltas.select(month.alias(PART)).distinct().collect()]
    rows = added_up(read_parts(spark, summary, touched).unionByName(deltas)).where("bookings > 0")
    return write_parts(spark, summary, rows.withColumn(PART, month), touched, batch)


def daily_revenue(spark: SparkSession, summary: Version) -> DataFrame:
    return read_parts(spark, summary).select("book_day", "bookings", F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"))


# ---------------------------------------------------------------------------
# Corrections


def undo_batch(table: Version, history: DataFrame, bad_batch: int) -> Version:
    """Take a batch back out: bookings that it holds get their best row from the rest of ``history``.

    ``history`` has the change rows of all batches.  Versions that had lost only to
    the bad batch win again, and bookings that only it brought disappear.
    """
    spark = history.sparkSession
    held = stored(with_part(read_parts(spark, table).where(F.col("batch_no") == bad_batch).select(KEY), table.parts, KEY), "held-by-batch")
    touched = [r[0] for r in held.select(PART).distinct().collect()]
    others = history.where((F.col("batch_no") != bad_batch) & F.col(KEY).isNotNull()).join(held.select(KEY), KEY, "left_semi")
    staying = read_parts(spark, table, touched).where(F.col("batch_no") != bad_batch)
    rows = staying.unionByName(winners(others))
    return write_parts(spark, table, with_part(rows, touched, KEY), touched, table.label, kept=touched)


def sync_with_source(table: Version, source: DataFrame, batch: int) -> tuple[Version, DataFrame]:
    """Make the table hold exactly the source's bookings; also returns what differed.

    ``source`` has change rows with distinct keys.  The source wins whatever its
    dates are, and bookings that it lacks are deleted.
    """
    spark = source.sparkSession
    values = F.struct("book_date", "total_amount")
    old = read_parts(spark, table).select(KEY, values.alias("old"))
    new = source.where(F.col(KEY).isNotNull()).select(KEY, values.alias("new"))
    differing = old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    differing = stored(with_part(differing, table.parts, KEY), "source-differences")
    incoming = {r[PART]: r["count"] for r in differing.groupBy(PART).count().collect()}
    names = split_parts(table, incoming, ROWS_PER_PART)
    staying = read_parts(spark, table, incoming).join(differing.select(KEY), KEY, "left_anti")
    arrived = differing.where("new is not null").select(
        KEY, "new.*", F.lit(batch).alias("batch_no"), F.lit(None).cast("long").alias("change_id")
    )
    after = write_parts(spark, table, with_part(staying.unionByName(arrived), names, KEY), incoming, batch, kept=names)
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return after, differing.select(
        KEY, op.alias("op"), "new.*", F.col("old.book_date").alias("old_book_date"), F.col("old.total_amount").alias("old_total_amount")
    )


def version_history(rows: DataFrame) -> DataFrame:
    """Every row that was a booking's current one, with the batches between which it was.

    Each batch first shrinks to its best row per booking; a row was current if no
    earlier batch has a better one, and until the next such row.
    """
    rank = F.struct(F.col("book_date").isNotNull(), "book_date", "batch_no", F.coalesce("change_id", F.lit(-(2**63))))
    best = rows.where(F.col(KEY).isNotNull()).groupBy(KEY, "batch_no").agg(F.max_by(F.struct(*VALUES[1:]), rank).alias("row"), F.max(rank).alias("rank"))
    by_batch = Window.partitionBy(KEY).orderBy("batch_no")
    before = F.max("rank").over(by_batch.rowsBetween(Window.unboundedPreceding, -1))
    shown = best.withColumn("before", before).where("before is null or rank > before")
    return shown.select(KEY, F.col("batch_no").alias("from_batch"), F.lead("batch_no").over(by_batch).alias("to_batch"), "row.*")


# ---------------------------------------------------------------------------
# Runs over a source folder


def batches(spark: SparkSession, source_dir: str, job: str):
    """Keyed change rows batch by batch, bookings first; rows without a key go to a quarantine table."""
    warehouse = run_warehouse(spark, job)
    rejects = create_table(spark, warehouse, "booking_rejects", REJECT_COLUMNS, ["batch_no"])
    changes = read_change_rows(spark, changes_path(source_dir))
    yield INITIAL_BATCH, quarantine(spark, bookings_as_changes(read_bookings(spark, bookings_path(source_dir))), rejects)
    keyed = quarantine(spark, changes, rejects)
    for batch in batch_numbers(changes):
        yield batch, keyed.where(F.col("batch_no") == batch)


def load_versions(spark: SparkSession, source_dir: str, job: str) -> Version:
    """The keyed table after all batches, applied in order; each left a version."""
    table = new_bookings_table(job_dir(spark, job))
    for batch, rows in batches(spark, source_dir, job):
        table = upsert_version(table, rows, batch)
    return table


def bookings_upsert_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings loaded into the keyed table, then every change batch upserted in order."""
    return current_bookings(spark, load_versions(spark, source_dir, "upsert_load"))


def booking_day_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings in a table with one part per day, which every change batch brings up to date."""
    root = job_dir(spark, "day_upsert")
    table, days = new_bookings_table(f"{root}/keyed"), new_table(f"{root}/by_day", DAY_SCHEMA)
    for batch, rows in batches(spark, source_dir, "day_upsert"):
        before, table = table, upsert_version(table, rows, batch)
        days = follow_by_day(spark, days, changes_between(spark, before, table, rows), batch)
    return read_parts(spark, days).select(*VALUES, "book_day")


def booking_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and revenue per day, updated after every change batch from what it changed."""
    root = job_dir(spark, "day_revenue")
    table, summary = new_bookings_table(f"{root}/keyed"), new_table(f"{root}/revenue", REVENUE_SCHEMA)
    for batch, rows in batches(spark, source_dir, "day_revenue"):
        before, table = table, upsert_version(table, rows, batch)
        summary = follow_revenue(spark, summary, changes_between(spark, before, table, rows), batch)
    return daily_revenue(spark, summary)


def booking_incremental_read(spark: SparkSession, source_dir: str, after_batch: int = 5) -> DataFrame:
    """Bookings whose current row arrived after a batch, told apart as inserts and updates."""
    table = load_versions(spark, source_dir, "incremental_read")
    changed = changes_between(spark, open_version(spark, table.root, table.schema, after_batch), table)
    op = F.when(F.col("old").isNull(), "insert").otherwise("update")
    return changed.select(KEY, "new.book_date", "new.total_amount", "new.batch_no", op.alias("op"))


def booking_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that the keyed table has shown, with the batches between which it was current."""
    initial = bookings_as_changes(read_bookings(spark, bookings_path(source_dir)))
    return version_history(initial.unionByName(read_change_rows(spark, changes_path(source_dir))))


def booking_batch_undo(spark: SparkSession, source_dir: str, bad_batch: int = 7) -> DataFrame:
    """The keyed table after all batches, with one of them taken back."""
    table = load_versions(spark, source_dir, "batch_undo")
    initial = bookings_as_changes(read_bookings(spark, bookings_path(source_dir)))
    history = initial.unionByName(read_change_rows(spark, changes_path(source_dir)))
    return current_bookings(spark, undo_batch(table, history, bad_batch))


def booking_source_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    """What differed between a table that only followed the change export and its source, which it then equals."""
    warehouse = run_warehouse(spark, "source_sync")
    rejects = create_table(spark, warehouse, "booking_rejects", REJECT_COLUMNS, ["batch_no"])
    changes = quarantine(spark, read_change_rows(spark, changes_path(source_dir)), rejects)
    table = upsert_version(new_bookings_table(job_dir(spark, "source_sync")), changes, 0)
    _, differing = sync_with_source(table, bookings_as_changes(read_bookings(spark, bookings_path(source_dir))), 1)
    return differing


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

CURRENT_BOOKINGS_WITH_DAY_SQL = f"SELECT *, CAST(book_date AS DATE) AS book_day FROM ({CURRENT_BOOKINGS_SQL})"

DAILY_REVENUE_SQL = f"""
SELECT CAST(book_date AS DATE) AS book_day, count(*) AS bookings, CAST(sum(total_amount) AS DECIMAL(38,0)) AS revenue
FROM ({CURRENT_BOOKINGS_SQL}) GROUP BY ALL
"""

# The current row of every booking after each batch, found afresh for each of them.
CURRENT_AFTER_EACH_BATCH_SQL = f"""
SELECT * FROM (
  SELECT v.*, b.batch_no AS after_batch, row_number() OVER (PARTITION BY v.book_ref, b.batch_no
             ORDER BY v.book_date DESC NULLS LAST, v.batch_no DESC, v.change_id DESC NULLS LAST) AS pick
  FROM ({ALL_VERSIONS_SQL}) v JOIN (SELECT -1 AS batch_no UNION SELECT batch_no FROM booking_changes) b ON v.batch_no <= b.batch_no
  WHERE v.book_ref IS NOT NULL)
WHERE pick = 1
"""

VERSION_HISTORY_SQL = f"""
SELECT book_ref, batch_no AS from_batch, lead(batch_no) OVER (PARTITION BY book_ref ORDER BY batch_no) AS to_batch, book_date, total_amount
FROM (SELECT DISTINCT book_ref, batch_no, book_date, total_amount, change_id FROM ({CURRENT_AFTER_EACH_BATCH_SQL}))
"""

INCREMENTAL_READ_SQL = f"""
WITH shown AS ({CURRENT_AFTER_EACH_BATCH_SQL})
SELECT book_ref, book_date, total_amount, batch_no,
       CASE WHEN book_ref IN (SELECT book_ref FROM shown WHERE after_batch = 5) THEN 'update' ELSE 'insert' END AS op
FROM shown WHERE after_batch = (SELECT max(after_batch) FROM shown) AND batch_no > 5
"""

WITHOUT_BATCH_7_SQL = f"""
SELECT book_ref, book_date, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY book_ref
             ORDER BY book_date DESC NULLS LAST, batch_no DESC, change_id DESC NULLS LAST) AS pick
  FROM ({ALL_VERSIONS_SQL}) WHERE book_ref IS NOT NULL AND batch_no <> 7)
WHERE pick = 1
"""

SOURCE_DIFFERENCES_SQL = f"""
WITH followed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book_ref
             ORDER BY book_date DESC NULLS LAST, batch_no DESC, change_id DESC NULLS LAST) AS pick
    FROM ({CHANGE_ROWS_SQL}) WHERE book_ref IS NOT NULL) WHERE pick = 1),
source AS (SELECT * FROM ({ALL_VERSIONS_SQL}) WHERE batch_no = -1)
SELECT coalesce(s.book_ref, f.book_ref) AS book_ref,
       CASE WHEN f.book_ref IS NULL THEN 'insert' WHEN s.book_ref IS NULL THEN 'delete' ELSE 'update' END AS op,
       s.book_date, s.total_amount, f.book_date AS old_book_date, f.total_amount AS old_total_amount
FROM source s FULL JOIN followed f ON s.book_ref = f.book_ref
WHERE s.book_ref IS NULL OR f.book_ref IS NULL
   OR s.book_date IS DISTINCT FROM f.book_date OR s.total_amount IS DISTINCT FROM f.total_amount
"""
