import datetime as dt
import glob
import hashlib
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quayside.functions.hashing import HASH_SPACE
from quayside.plans import keyed
from quayside.plans.lake import append_tiny_partitions, run_warehouse

T = dt.datetime(2025, 3, 1, 10, 0)


def _changes(spark, rows):
    return spark.createDataFrame(
        rows, "book_ref string, book_date timestamp_ntz, total_amount decimal(20,0), batch_no int, change_id bigint"
    )


def test_upsert_rule_by_hand(spark):
    # Made-up bookings and change batches, one per rule of the upsert.
    hour = dt.timedelta(hours=1)
    base = [("000001", T, Decimal(1)), ("000002", T, Decimal(1)), ("000003", T, Decimal(1)), ("000004", T, Decimal(1)),
            ("000006", T + dt.timedelta(microseconds=900), Decimal(1))]
    batch1 = [("000001", T + hour, 2, 1, 1), ("000002", T - hour, 2, 1, 2), ("000003", T, 2, 1, 3),
              ("000005", T, 1, 1, 4), ("000005", T + 2 * hour, 2, 1, 5),
              ("000006", T + dt.timedelta(microseconds=100), 2, 1, 6), (None, T, 1, 1, 7)]
    wh = run_warehouse(spark, "rule_by_hand")
    kt = keyed.create_keyed_table(spark, wh)
    bookings = spark.createDataFrame(base, "book_ref string, book_date timestamp_ntz, total_amount decimal(20,0)")
    keyed.upsert(spark, kt, keyed.bookings_as_changes(bookings))
    rows = [(r, d, Decimal(a), b, c) for r, d, a, b, c in batch1]
    keyed.upsert(spark, kt, _changes(spark, rows))
    got = {r.book_ref: int(r.total_amount) for r in keyed.snapshot(spark, kt).collect()}
    assert got == {"000001": 2, "000002": 1, "000003": 2, "000004": 1, "000005": 2, "000006": 2}
    rejects = spark.table(kt.rejects).collect()
    assert [(r.change_id, r.reason) for r in rejects] == [(7, "null_key")]


def _files(location):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{location}/**/*.parquet", recursive=True)}


def test_upsert_leaves_untouched_buckets_and_replay_changes_nothing(spark, data_root):
    source = f"{data_root}/sf0.001"
    wh = run_warehouse(spark, "untouched")
    kt = keyed.create_keyed_table(spark, wh)
    bookings, changes = keyed._sources(spark, source)
    keyed.upsert(spark, kt, keyed.bookings_as_changes(bookings))
    before = _files(wh.location)
    one_key = changes.where(F.col("book_ref").isNotNull()).orderBy("change_id").limit(1)
    touched = keyed.hash_columns(one_key).select("bucket_lo").first()[0]
    keyed.upsert(spark, kt, one_key)
    after = _files(wh.location)
    unchanged = [p for p in before if f"bucket_lo={touched}/" not in p and "_rejects" not in p]
    assert unchanged and all(after.get(p) == before[p] for p in unchanged)
    keyed.upsert(spark, kt, changes)
    state = sorted(keyed.snapshot(spark, kt).collect())
    keyed.upsert(spark, kt, changes.where(F.col("batch_no").isin(3, 7)))
    assert sorted(keyed.snapshot(spark, kt).collect()) == state


def test_copy_on_write_equals_merge_on_read_and_compaction_keeps_view(spark, data_root):
    source = f"{data_root}/odd"
    kt, log = keyed._merge_on_read_setup(spark, source, "mor_check")
    view_before = sorted(keyed.merge_on_read(spark, kt, log).select("book_ref", "book_date", "total_amount").collect())
    cow = sorted(keyed.booking_upsert_copy_on_write(spark, source).collect())
    assert view_before == cow
    keyed.compact_changes(spark, kt, log)
    assert spark.table(log[0]).count() == 0
    view_after = sorted(keyed.merge_on_read(spark, kt, log).select("book_ref", "book_date", "total_amount").collect())
    assert view_after == view_before == sorted(keyed.snapshot(spark, kt).collect())


def _brute_split(hashes, max_rows):
    buckets = [(0, HASH_SPACE)]
    count = lambda lo, hi: sum(lo <= h < hi for h in hashes)
    while len(buckets) < 8:
        cands = [(lo, hi) for lo, hi in buckets if count(lo, hi) > max_rows and hi - lo > 1]
        if not cands:
            break
        lo, hi = min(cands, key=lambda b: (-count(*b), b[0]))
        buckets.remove((lo, hi))
        buckets += [(lo, lo + (hi - lo) // 2), (lo + (hi - lo) // 2, hi)]
    return sorted((lo, hi, count(lo, hi)) for lo, hi in buckets)


def test_bucket_rebalance_matches_brute_force(spark, data_root):
    source = f"{data_root}/sf0.001"
    keys = [r.book_ref for r in keyed.booking_upsert_copy_on_write(spark, source).collect()]
    hashes = [int(hashlib.md5(k.encode()).hexdigest()[:8], 16) for k in keys]
    for max_rows in (40, 100):
        got = sorted(tuple(r) for r in keyed.booking_bucket_rebalance(spark, source, max_rows=max_rows).collect())
        assert got == _brute_split(hashes, max_rows)


def test_bucket_merge_keeps_every_key(spark, data_root):
    source = f"{data_root}/sf0.001"
    report = keyed.booking_bucket_merge(spark, source, max_rows=150).collect()
    assert 1 <= len(report) <= 8
    assert sum(r.rows for r in report) == keyed.booking_upsert_copy_on_write(spark, source).count()
    assert all(r.rows <= 150 or r.bucket_hi - r.bucket_lo == HASH_SPACE // 8 for r in report)


def test_key_estimate_within_tolerance(spark, data_root):
    source = f"{data_root}/sf0.01"
    est = {r.bucket_lo: r.keys_estimate for r in keyed.change_bucket_key_estimate(spark, source).collect()}
    changes = spark.read.parquet(keyed.changes_path(source)).where("book_ref IS NOT NULL")
    exact = {r.bucket_lo: r.n for r in keyed.hash_columns(changes.select("book_ref")).groupBy("bucket_lo").agg(F.countDistinct("book_ref").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.05 * exact[b] for b in exact)


def test_key_partitioned_load_keeps_key_text(spark):
    # Made-up keys that partition folders could turn into numbers, trim or lose.
    rows = [("00012345", T, Decimal(1)), ("abc ", T, Decimal(2)), ("ABC", T, Decimal(3)), ("x=y/z", T, Decimal(4)), ("", T, Decimal(5))]
    wh = run_warehouse(spark, "key_text")
    kt = keyed.create_keyed_table(spark, wh, layout="key")
    bookings = spark.createDataFrame(rows, "book_ref string, book_date timestamp_ntz, total_amount decimal(20,0)")
    keyed.upsert(spark, kt, keyed.bookings_as_changes(bookings))
    got = sorted((r.book_ref, int(r.total_amount)) for r in keyed.snapshot(spark, kt).collect())
    assert got == sorted((r, int(a)) for r, _, a in rows)


def test_tiny_partitions_match_those_that_spark_writes(spark):
    """Made-up keys with every kind of character that folder names treat specially; both writers can add to one table."""
    keys = ["", "00012345", "abc ", "ABC", "abc", "x=y/z", "50%", "é ü 漢", "a\tb", "a:b", "{[^]}", "'\"", "\\", "#*?", "~!@$&()+,;<>|`"]
    bookings = spark.createDataFrame([(k, T, Decimal(i)) for i, k in enumerate(keys)], "book_ref string, book_date timestamp_ntz, total_amount decimal(20,0)")
    wh = run_warehouse(spark, "tiny_partitions")
    kt = keyed.create_keyed_table(spark, wh, layout="key")
    rows = kt.with_partition(keyed.bookings_as_changes(bookings)).select(*spark.table(kt.table).columns)
    append_tiny_partitions(rows, kt.table, kt.partition)
    stored = spark.table(kt.table)
    assert sorted(stored.collect(), key=str) == sorted(rows.collect(), key=str)
    assert spark.sql(f"SHOW PARTITIONS {kt.table}").count() == len(keys)
    keyed.upsert(spark, kt, keyed.bookings_as_changes(bookings.withColumn("book_date", F.col("book_date") + F.expr("interval 1 day"))))
    assert spark.table(kt.table).count() == len(keys) == spark.sql(f"SHOW PARTITIONS {kt.table}").count()


def test_key_partitioned_load_starts_no_process_per_booking(spark, tmp_path):
    """500 made-up bookings; setting permissions through the shell would start over 2,000 processes."""
    bookings = spark.range(500).selectExpr("cast(id as string) book_ref", "timestamp_ntz'2024-01-01' book_date", "cast(id as decimal(20,2)) total_amount")
    bookings.write.parquet(f"{tmp_path}/bookings.parquet")
    changes = bookings.limit(5).selectExpr("cast(book_ref as bigint) change_id", "0 batch_no", "current_timestamp() captured_at", "*")
    changes.write.parquet(f"{tmp_path}/booking_changes.parquet")
    started = lambda: next(int(line.split()[1]) for line in open("/proc/stat") if line.startswith("processes"))
    before = started()
    assert keyed.bookings_key_partitioned_load(spark, str(tmp_path)).count() == 500
    assert started() - before < 1000
