"""Batch loads of the booking table into lake tables.

The booking table is the relational source: ``book_ref`` (the key),
``book_date`` (wall-clock time, microseconds) and ``total_amount``, declared
``decimal(20,0)`` so that every load rounds cents half away from zero.

Each ``*_job`` function does the work against tables it is given; the
functions of ``(spark, source_dir)`` at the end run a job over the
``bookings`` table of a folder and return what the job leaves, read back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.formats import booking_json_line, row_line
from quayside.functions.values import wall_clock_date, wall_clock_month
from quayside.operators.latest import latest_per_key, newest_first
from quayside.plans.lake import (
    Warehouse,
    append,
    create_table,
    overwrite_partitions,
    run_warehouse,
)
from quayside.session import job_dir, stored, unique_name
from quayside.sources.tables import BOOKING_COLUMNS, read_bookings, read_in_splits

# The amount a booking must exceed, after rounding, to be copied by the filtered load.
AMOUNT_THRESHOLD = 60000
# A file under this many bytes is small and worth compacting.
SMALL_FILE_BYTES = 104_857_600

DAY_COLUMNS = (*BOOKING_COLUMNS, ("book_day", "date"))
MONTH_COLUMNS = (*BOOKING_COLUMNS, ("book_month", "string"))


def bookings_path(source_dir: str) -> str:
    return f"{source_dir}/bookings.parquet"


# ---------------------------------------------------------------------------
# Printing


def write_lines(df: DataFrame, line: str, path: str) -> None:
    """Write one text line per row to a new text folder: printing, at any scale."""
    df.select(F.col(line).alias("value")).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def changelog_lines(df: DataFrame) -> DataFrame:
    """Every row as an insert-only changelog line, ``+I[v1, v2, ...]``."""
    return df.select(row_line(*df.columns).alias("line"))


# ---------------------------------------------------------------------------
# Jobs


def filtered_append_job(
    spark: SparkSession,
    source: str | DataFrame,
    warehouse: Warehouse,
    table: str = "bookings_sink",
    amount_above: int = AMOUNT_THRESHOLD,
    lines_path: str | None = None,
) -> str:
    """Append bookings whose rounded amount exceeds ``amount_above``; print every booking.

    The append and the printing are two scans of the source: each reads only
    what it needs, and the append's amount filter reaches the Parquet reader.
    """
    name = create_table(spark, warehouse, table, BOOKING_COLUMNS)
    append(read_bookings(spark, source, amount_above=amount_above), name)
    if lines_path:
        write_lines(changelog_lines(read_bookings(spark, source)), "line", lines_path)
    return name


def catalog_insert_job(spark: SparkSession, source: str | DataFrame, warehouse: Warehouse, table: str = "bookings_sink") -> str:
    """Declare the sink table and fill it with ``INSERT INTO ... SELECT *`` from the source."""
    name = create_table(spark, warehouse, table, BOOKING_COLUMNS)
    view = unique_name("bookings_source")
    read_bookings(spark, source).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {name} SELECT * FROM `{view}`")
    finally:
        spark.catalog.dropTempView(view)
    return name


def partitioned_append_job(
    spark: SparkSession, source: str | DataFrame, warehouse: Warehouse, grain: str = "day", table: str | None = None
) -> str:
    """Append every booking into a table partitioned by the day or month of ``book_date``.

    Rows are rebalanced by partition value before the write, so each task
    writes few partitions; adaptive execution splits an oversized day (a sale
    day) across several tasks and merges small ones.  The writer sorts by
    partition value and keeps one file open at a time, so memory does not grow
    with the number of days.
    """
    if grain == "day":
        columns, part, expr = DAY_COLUMNS, "book_day", wall_clock_date("book_date")
    elif grain == "month":
        columns, part, expr = MONTH_COLUMNS, "book_month", wall_clock_month("book_date")
    else:
        raise ValueError("grain is day or month")
    name = create_table(spark, warehouse, table or f"bookings_by_{grain}", columns, [part])
    rows = read_bookings(spark, source).withColumn(part, expr)
    append(rows.hint("rebalance", part), name)
    return name


def idempotent_append_job(
    spark: SparkSession, source_df: DataFrame, warehouse: Warehouse, table: str = "bookings_once"
) -> str:
    """Append only bookings whose ``book_ref`` the table does not hold yet.

    Within one run a repeated key keeps the row with the greatest
    ``book_date`` (nulls lowest), then the greatest amount.  Keys compare
    exactly, null included, through a null-safe anti join.  A run without new
    keys writes no file.
    """
    name = create_table(spark, warehouse, table, BOOKING_COLUMNS)
    fresh = latest_per_key(source_df, "book_ref", newest_first("book_date", "total_amount"))
    existing = spark.table(name).select(F.col("book_ref").alias("_stored_ref"))
    new = fresh.join(existing, fresh["book_ref"].eqNullSafe(existing["_stored_ref"]), "left_anti")
    if not new.isEmpty():
        append(new.select(*[c for c, _ in BOOKING_COLUMNS]), name)
    return name


def reconcile(source_df: DataFrame, loaded_df: DataFrame, amount_above: int = AMOUNT_THRESHOLD) -> DataFrame:
    """Row counts and amount sums of a filtered load: source, expected and loaded.

    Both sides go through one aggregation over their union, tagged by side.
    """
    src = source_df.select(F.lit(True).alias("_source"), "total_amount")
    dst = loaded_df.select(F.lit(False).alias("_source"), "total_amount")
    expected = F.col("_source") & (F.col("total_amount") > F.lit(amount_above))
    loaded = ~F.col("_source")
    return src.unionByName(dst).agg(
        F.count(F.when(F.col("_source"), 1)).alias("source_rows"),
        F.count(F.when(expected, 1)).alias("expected_rows"),
        F.count(F.when(loaded, 1)).alias("loaded_rows"),
        F.coalesce(F.sum(F.when(expected, F.col("total_amount"))), F.lit(0)).cast("decimal(38,0)").alias("expected_amount"),
        F.coalesce(F.sum(F.when(loaded, F.col("total_amount"))), F.lit(0)).cast("decimal(38,0)").alias("loaded_amount"),
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Bookings per calendar day, with the count of the day's month beside it.

    Days are aggregated first; the month totals are then a window over the
    few day rows, not over the bookings.
    """
    days = df.groupBy(wall_clock_date("book_date").alias("book_day")).agg(F.count(F.lit(1)).alias("rows"))
    days = days.withColumn("book_month", F.date_format("book_day", "yyyy-MM"))
    month_rows = F.when(F.col("book_month").isNotNull(), F.sum("rows").over(Window.partitionBy("book_month")))
    return days.select("book_day", "book_month", "rows", month_rows.cast("long").alias("month_rows"))


def compact_small_files_job(spark: SparkSession, table: str, partition: str, target_bytes: int = SMALL_FILE_BYTES) -> int:
    """Rewrite partitions holding two or more small files into files somewhat above ``target_bytes``.

    File sizes come from the scan's ``_metadata``; only the chosen partitions
    are read (the join prunes the others at run time) and replaced (dynamic
    overwrite).  A chosen partition of B bytes becomes about B / (1.5 * target)
    files, one at least, so uneven rows or a better compression leave them at
    the target or above.  Returns the number of rewritten partitions.
    """
    files = (
        spark.table(table)
        .select(partition, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy(partition, "file", "size")
        .count()
    )
    per_partition = files.groupBy(partition).agg(
        F.count(F.when(F.col("size") < target_bytes, 1)).alias("small"),
        F.sum("size").alias("bytes"),
    )
    chosen = per_partition.where(F.col("small") >= 2).select(
        F.col(partition).alias("_part"),
        F.greatest(F.lit(1), F.floor(F.col("bytes") / F.lit(1.5 * target_bytes))).cast("int").alias("_files"),
    )
    count, total = chosen.agg(F.count("*"), F.sum("_files")).first()
    if not count:
        return 0
    rows = spark.table(table)
    sized = rows.join(chosen, rows[partition].eqNullSafe(chosen["_part"]))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.col("_files"))
    rewritten = sized.repartition(int(total), F.col(partition), salt).select(*rows.columns)
    overwrite_partitions(spark, rewritten, table)
    return count


def source_fanout_job(spark: SparkSession, source: str | DataFrame, warehouse: Warehouse) -> dict[str, str]:
    """Fill the filtered, the day-partitioned and the catalog table from one read of a source.

    The source, such as a database read, is read once and kept as files, so that
    all tables show the same state of it even if it changes during the run.
    """
    frozen = stored(read_bookings(spark, source), "bookings-source")
    return {
        "filtered": filtered_append_job(spark, frozen, warehouse, "bookings_filtered"),
        "by_day": partitioned_append_job(spark, frozen, warehouse),
        "catalog": catalog_insert_job(spark, frozen, warehouse, "bookings"),
    }


# ---------------------------------------------------------------------------
# Runs over a source folder


def bookings_filtered_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings whose rounded amount exceeds 60,000, appended once to a fresh lake table."""
    wh = run_warehouse(spark, "filtered_append")
    name = filtered_append_job(
        spark, bookings_path(source_dir), wh, lines_path=f"{wh.location}/printed_bookings"
    )
    return spark.table(name)


def bookings_source_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filtered, the day-partitioned and the catalog booking table, all filled from one read of the source."""
    tables = source_fanout_job(spark, spark.read.parquet(bookings_path(source_dir)), run_warehouse(spark, "source_fanout"))
    columns = [c for c, _ in BOOKING_COLUMNS]
    parts = [spark.table(table).select(F.lit(target).alias("target"), *columns) for target, table in tables.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def bookings_append_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filtered append run twice into one table: a plain append doubles every row."""
    wh = run_warehouse(spark, "append_rerun")
    for _ in range(2):
        name = filtered_append_job(spark, bookings_path(source_dir), wh)
    return spark.table(name)


def bookings_catalog_insert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking, inserted by SQL into a named table of a declared database."""
    wh = run_warehouse(spark, "catalog_insert")
    return spark.table(catalog_insert_job(spark, bookings_path(source_dir), wh))


def bookings_idempotent_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings appended twice by key: the rerun writes nothing."""
    wh = run_warehouse(spark, "idempotent_append")
    for _ in range(2):
        name = idempotent_append_job(spark, read_bookings(spark, bookings_path(source_dir)), wh)
    return spark.table(name)


def bookings_partitioned_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking in a table partitioned by the calendar day of ``book_date``."""
    wh = run_warehouse(spark, "partitioned_append")
    return spark.table(partitioned_append_job(spark, bookings_path(source_dir), wh, grain="day"))


def bookings_month_partition_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking in a table partitioned by the month (yyyy-MM) of ``book_date``."""
    wh = run_warehouse(spark, "month_partition_load")
    return spark.table(partitioned_append_job(spark, bookings_path(source_dir), wh, grain="month"))


def bookings_partition_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per day and per month of ``book_date``, to choose a partition grain."""
    return partition_profile(read_bookings(spark, bookings_path(source_dir)))


def bookings_parallel_scan(spark: SparkSession, source_dir: str, splits: int = 8) -> DataFrame:
    """The whole booking table under the declared schema, read in at least ``splits`` parallel splits."""
    return read_in_splits(spark, bookings_path(source_dir), BOOKING_COLUMNS, splits)


def booking_load_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and sums of the filtered load against its source."""
    wh = run_warehouse(spark, "load_reconcile")
    name = filtered_append_job(spark, bookings_path(source_dir), wh)
    return reconcile(read_bookings(spark, bookings_path(source_dir)), spark.table(name))


def booking_record_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every booking as one JSON line, written to a text folder and read back."""
    path = f"{job_dir(spark, 'record_lines')}/lines"
    rows = read_bookings(spark, bookings_path(source_dir))
    write_lines(rows.select(booking_json_line("book_ref", "book_date", "total_amount").alias("line")), "line", path)
    return read_lines(spark, path)


def bookings_small_file_compaction(spark: SparkSession, source_dir: str, writers: int = 4) -> DataFrame:
    """The day-partitioned booking table, first written as many small files, after compaction.

    The load spreads rows round-robin over ``writers`` tasks, so most days
    get one small file per task, as repeated small appends would leave them.
    """
    wh = run_warehouse(spark, "small_file_compaction")
    name = create_table(spark, wh, "bookings_by_day", DAY_COLUMNS, ["book_day"])
    rows = read_bookings(spark, bookings_path(source_dir)).withColumn("book_day", wall_clock_date("book_date"))
    append(rows.repartition(writers), name)
    compact_small_files_job(spark, name, "book_day")
    return spark.table(name)


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

ROUNDED_BOOKINGS_SQL = """
SELECT book_ref, book_date, CAST(total_amount AS DECIMAL(20,0)) AS total_amount
FROM bookings
"""

BOOKINGS_ABOVE_THRESHOLD_SQL = f"""
SELECT * FROM ({ROUNDED_BOOKINGS_SQL}) WHERE total_amount > 60000
"""

BOOKINGS_ABOVE_THRESHOLD_TWICE_SQL = f"""
SELECT * FROM ({BOOKINGS_ABOVE_THRESHOLD_SQL})
UNION ALL
SELECT * FROM ({BOOKINGS_ABOVE_THRESHOLD_SQL})
"""

LATEST_BOOKING_PER_REF_SQL = f"""
SELECT book_ref, book_date, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY book_ref
                               ORDER BY book_date DESC NULLS LAST, total_amount DESC NULLS LAST) AS pick
  FROM ({ROUNDED_BOOKINGS_SQL}))
WHERE pick = 1
"""

BOOKINGS_WITH_DAY_SQL = f"""
SELECT *, CAST(book_date AS DATE) AS book_day FROM ({ROUNDED_BOOKINGS_SQL})
"""

BOOKINGS_WITH_MONTH_SQL = f"""
SELECT *, strftime(book_date, '%Y-%m') AS book_month FROM ({ROUNDED_BOOKINGS_SQL})
"""

SOURCE_FANOUT_SQL = f"""
SELECT 'filtered' AS target, * FROM ({BOOKINGS_ABOVE_THRESHOLD_SQL})
UNION ALL SELECT 'by_day', * FROM ({ROUNDED_BOOKINGS_SQL})
UNION ALL SELECT 'catalog', * FROM ({ROUNDED_BOOKINGS_SQL})
"""

BOOKINGS_PER_DAY_AND_MONTH_SQL = """
SELECT book_day, book_month, "rows",
       CASE WHEN book_month IS NOT NULL THEN SUM("rows") OVER (PARTITION BY book_month) END AS month_rows
FROM (SELECT CAST(book_date AS DATE) AS book_day, strftime(book_date, '%Y-%m') AS book_month,
             COUNT(*) AS "rows"
      FROM bookings GROUP BY 1, 2)
"""

FILTERED_LOAD_RECONCILIATION_SQL = f"""
SELECT COUNT(*) AS source_rows,
       COUNT(*) FILTER (WHERE total_amount > 60000) AS expected_rows,
       COUNT(*) FILTER (WHERE total_amount > 60000) AS loaded_rows,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE total_amount > 60000), 0) AS DECIMAL(38,0)) AS expected_amount,
       CAST(COALESCE(SUM(total_amount) FILTER (WHERE total_amount > 60000), 0) AS DECIMAL(38,0)) AS loaded_amount
FROM ({ROUNDED_BOOKINGS_SQL})
"""

BOOKING_JSON_LINES_SQL = f"""
SELECT '{{"book_ref":' || COALESCE(to_json(book_ref)::VARCHAR, 'null')
    || ',"book_date":' || COALESCE('"' || strftime(book_date, '%Y-%m-%d %H:%M:%S.%f') || '"', 'null')
    || ',"total_amount":' || COALESCE(CAST(total_amount AS VARCHAR), 'null') || '}}' AS line
FROM ({ROUNDED_BOOKINGS_SQL})
"""
