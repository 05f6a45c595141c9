import glob
import os

from pyspark.sql import functions as F

from quayside.plans import booking_loads as loads
from quayside.plans.lake import run_warehouse
from quayside.sources.tables import read_bookings


def test_amount_filter_reaches_parquet_scan(spark, data_root):
    df = read_bookings(spark, loads.bookings_path(f"{data_root}/sf0.001"), amount_above=60000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(total_amount), GreaterThan(total_amount,60000.00)]" in plan


def test_parallel_scan_has_requested_splits(spark, data_root):
    for splits in (2, 5, 16):
        df = loads.bookings_parallel_scan(spark, f"{data_root}/sf0.001", splits=splits)
        assert df.rdd.getNumPartitions() >= splits
        assert df.count() == spark.read.parquet(loads.bookings_path(f"{data_root}/sf0.001")).count()


def test_partitioned_append_one_folder_per_day(spark, data_root):
    source = f"{data_root}/odd"
    wh = run_warehouse(spark, "day_folders")
    name = loads.partitioned_append_job(spark, loads.bookings_path(source), wh)
    table = spark.table(name)
    days = table.select("book_day").distinct().count()
    folders = [d for d in os.listdir(f"{wh.location}/bookings_by_day") if d.startswith("book_day=")]
    assert len(folders) == days
    rows = table.select("book_day", F.col("_metadata.file_path").alias("p")).collect()
    assert all(f"book_day={r.book_day if r.book_day else '__HIVE_DEFAULT_PARTITION__'}/" in r.p for r in rows)


def test_compaction_rewrites_only_small_file_partitions(spark, data_root):
    source = f"{data_root}/sf0.001"
    wh = run_warehouse(spark, "compaction")
    name = loads.create_table(spark, wh, "bookings_by_day", loads.DAY_COLUMNS, ["book_day"])
    rows = read_bookings(spark, loads.bookings_path(source)).withColumn("book_day", F.col("book_date").cast("date"))
    loads.append(rows.repartition(6), name)
    before = sorted(spark.table(name).collect())
    files_before = {p: os.path.getmtime(p) for p in glob.glob(f"{wh.location}/bookings_by_day/*/*.parquet")}
    rewritten = loads.compact_small_files_job(spark, name, "book_day")
    files_after = {p: os.path.getmtime(p) for p in glob.glob(f"{wh.location}/bookings_by_day/*/*.parquet")}
    assert sorted(spark.table(name).collect()) == before
    per_part = {}
    for p in files_after:
        per_part.setdefault(os.path.basename(os.path.dirname(p)), []).append(p)
    kept = [p for p in files_before if files_after.get(p) == files_before[p]]
    part = lambda path: os.path.basename(os.path.dirname(path))
    changed = set(per_part) - {part(p) for p in kept}
    assert kept and len(changed) == rewritten and all(len(per_part[folder]) == 1 for folder in changed)


def test_compaction_leaves_at_most_one_small_file(spark, data_root):
    wh = run_warehouse(spark, "compaction_sizes")
    name = loads.create_table(spark, wh, "bookings_by_month", loads.MONTH_COLUMNS, ["book_month"])
    rows = read_bookings(spark, loads.bookings_path(f"{data_root}/sf0.01")).withColumn("book_month", F.lit("2024-01"))
    loads.append(rows.repartition(40), name)
    assert loads.compact_small_files_job(spark, name, "book_month", target_bytes=9000) == 1
    sizes = [os.path.getsize(p) for p in glob.glob(f"{wh.location}/bookings_by_month/*/*.parquet")]
    assert len(sizes) > 2 and sum(size < 9000 for size in sizes) <= 1
    assert spark.table(name).count() == rows.count()


def test_idempotent_rerun_writes_no_file(spark, data_root):
    wh = run_warehouse(spark, "idempotent_files")
    rows = read_bookings(spark, loads.bookings_path(f"{data_root}/sf0.001"))
    files = []
    for _ in range(2):
        name = loads.idempotent_append_job(spark, rows, wh)
        files.append(sorted(spark.table(name).inputFiles()))
    assert files[0] and files[0] == files[1]


def test_idempotent_append_rerun_and_empty_input(spark, data_root):
    source = f"{data_root}/odd"
    wh = run_warehouse(spark, "idempotent")
    rows = read_bookings(spark, loads.bookings_path(source))
    name = loads.idempotent_append_job(spark, rows, wh)
    first = spark.table(name).count()
    loads.idempotent_append_job(spark, rows, wh)
    loads.idempotent_append_job(spark, rows.limit(0), wh)
    assert spark.table(name).count() == first == rows.select("book_ref").distinct().count()
