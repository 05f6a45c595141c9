"""Versioned keyed tables: results against SQL, untouched files, failed writes."""

import os

import pytest
from pyspark.sql import functions as F
from sql_compare import assert_same

from quayside.plans import booking_versions as bv
from quayside.plans.hash_ranges import merge_rows
from quayside.plans.keyed import KEY
from quayside.plans.versions import open_version, read_parts

RESULTS = {
    bv.bookings_upsert_load: bv.CURRENT_BOOKINGS_SQL,
    bv.booking_day_upsert: bv.CURRENT_BOOKINGS_WITH_DAY_SQL,
    bv.booking_day_revenue: bv.DAILY_REVENUE_SQL,
    bv.booking_incremental_read: bv.INCREMENTAL_READ_SQL,
    bv.booking_version_history: bv.VERSION_HISTORY_SQL,
    bv.booking_batch_undo: bv.WITHOUT_BATCH_7_SQL,
    bv.booking_source_sync: bv.SOURCE_DIFFERENCES_SQL,
}


@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_job_equals_sql(spark, data_root, job):
    source = os.path.join(data_root, "odd")
    assert_same(job(spark, source), RESULTS[job], source)


def bookings(spark, first, last, batch, days=10):
    """Made-up change rows with ascending dates, so that later batches win."""
    rows = spark.range(first, last)
    date = F.expr(f"timestamp_ntz'2024-03-01 00:00:00' + make_interval(0, 0, 0, cast(id % {days} as int), {batch + 1})")
    return rows.select(
        F.format_string("%08X", "id").alias(KEY), date.alias("book_date"), F.col("id").cast("decimal(20,0)").alias("total_amount"),
        F.lit(batch).alias("batch_no"), F.col("id").alias("change_id"),
    )


def files(version):
    return {name: part.folder for name, part in version.parts.items()}


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_small_batch_leaves_most_files_and_parts_grow(spark, tmp_path):
    loaded = bv.upsert_version(bv.new_bookings_table(str(tmp_path)), bookings(spark, 0, 20_000, 0), 0, rows_per_part=150)
    assert len(loaded.parts) == 256
    small = bv.upsert_version(loaded, bookings(spark, 50, 100, 1), 1, rows_per_part=150)
    same = sum(files(loaded).get(name) == folder for name, folder in files(small).items())
    assert same > 0.7 * len(small.parts)
    grown = bv.upsert_version(small, bookings(spark, 20_000, 90_000, 2), 2, rows_per_part=150)
    assert max(part.rows for part in grown.parts.values()) < 300 and len(grown.parts) > 256
    again = bv.upsert_version(grown, bookings(spark, 60, 70, 1), 3, rows_per_part=50)
    assert len({name[:2] for name in again.parts}) > 1  # ranges of different sizes
    assert bv.changes_between(spark, grown, again).count() == 0
    current = bv.current_bookings(spark, again)
    assert current.count() == current.select(KEY).distinct().count() == 90_000
    assert bv.changes_between(spark, loaded, small).where("old is not null and new.batch_no = 1").count() == 50


def test_readers_keep_the_last_version_when_a_write_fails(spark, tmp_path):
    loaded = bv.upsert_version(bv.new_bookings_table(str(tmp_path)), bookings(spark, 0, 3000, 0), 0)
    batch = bookings(spark, 1000, 4000, 1)
    broken = F.when(F.col(KEY) == "00000BB8", F.raise_error(F.lit("made-up failure")).cast("decimal(20,0)")).otherwise(F.col("total_amount"))
    with pytest.raises(Exception, match="made-up failure"):
        bv.upsert_version(loaded, batch.withColumn("total_amount", broken), 1)
    seen = open_version(spark, loaded.root, loaded.schema)
    assert seen.label == 0 and rows_of(read_parts(spark, seen)) == rows_of(bookings(spark, 0, 3000, 0).select(read_parts(spark, seen).columns))
    after = bv.upsert_version(seen, batch, 1)
    assert read_parts(spark, after).where("batch_no = 1").count() == 3000 and read_parts(spark, after).count() == 4000


def test_days_follow_moved_bookings(spark, tmp_path):
    table, days = bv.new_bookings_table(f"{tmp_path}/keyed"), bv.new_table(f"{tmp_path}/days", bv.DAY_SCHEMA)
    loaded = bv.upsert_version(table, bookings(spark, 0, 100, 0), 0)
    days = bv.follow_by_day(spark, days, bv.changes_between(spark, table, loaded), 0)
    assert len(days.parts) == 10
    # Ten bookings of the last day move to the third of twenty days, and one loses its date.
    moved = bookings(spark, 0, 100, 1).where("id % 10 = 9").withColumn("book_date", F.expr("timestamp_ntz'2024-03-23 00:00:00'"))
    after = bv.upsert_version(loaded, moved.drop("id"), 1)
    followed = bv.follow_by_day(spark, days, bv.changes_between(spark, loaded, after), 1)
    assert set(files(days)) - set(files(followed)) == {"2024-03-10"} and set(files(followed)) - set(files(days)) == {"2024-03-23"}
    assert all(files(followed)[day] == folder for day, folder in files(days).items() if day != "2024-03-10")
    assert read_parts(spark, followed).count() == 100


def test_synchronised_table_equals_its_source(spark, tmp_path):
    table = bv.upsert_version(bv.new_bookings_table(str(tmp_path)), bookings(spark, 0, 300, 0), 0)
    source = bookings(spark, 200, 400, -1)
    after, differing = bv.sync_with_source(table, source, 1)
    assert {r.op: r["count"] for r in differing.groupBy("op").count().collect()} == {"insert": 100, "delete": 200, "update": 100}
    assert rows_of(bv.current_bookings(spark, after)) == rows_of(source.select(*bv.VALUES))
    again, differing = bv.sync_with_source(after, source, 2)
    assert differing.count() == 0 and files(again) == files(after)


def test_merge_sees_only_the_keys_of_a_batch(spark, tmp_path):
    loaded = bv.upsert_version(bv.new_bookings_table(str(tmp_path)), bookings(spark, 0, 300, 0), 0)

    def marked(rows):
        return bv.winners(rows).withColumn("total_amount", F.lit(-1).cast("decimal(20,0)"))

    after = merge_rows(loaded, bookings(spark, 100, 120, 1).drop("id"), KEY, marked, 1)
    assert read_parts(spark, after).count() == 300
    assert read_parts(spark, after).where("total_amount = -1").count() == 20


def test_changes_among_written_rows_are_all_changes(spark, tmp_path):
    before = bv.upsert_version(bv.new_bookings_table(str(tmp_path)), bookings(spark, 0, 300, 0), 0)
    batch = bookings(spark, 250, 350, 1)
    after = bv.upsert_version(before, batch, 1)
    among = rows_of(bv.changes_between(spark, before, after, batch))
    assert len(among) == 100 and among == rows_of(bv.changes_between(spark, before, after))
