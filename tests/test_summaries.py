"""Broker streams and summaries kept by streams: against SQL and plain Python, in one batch and in many."""

import json

import pytest
from pyspark.sql import functions as F
from sql_compare import assert_same

from quayside.plans.events import EVENT_SCHEMA
from quayside.plans.hash_ranges import new_keyed_table
from quayside.plans.lake import create_table, run_warehouse
from quayside.plans.metrics import FIELDS
from quayside.plans.versions import new_table, read_parts
from quayside.sources.messages import MESSAGE_SCHEMA
from quayside.streaming import brokers, summaries
from quayside.streaming.runs import run_until_drained

RESULTS = {
    brokers.metric_log_stream: brokers.LOG_RECORDS_SQL,
    brokers.metric_broker_merge: brokers.MERGED_RECORDS_SQL,
    summaries.flight_hourly_errors: summaries.HOURLY_ERRORS_SQL,
    summaries.event_sessions: summaries.SESSIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", RESULTS, ids=lambda job: job.__name__)
def test_job_equals_sql(spark, data_root, job, folder):
    source = f"{data_root}/{folder}"
    assert_same(job(spark, source), RESULTS[job], source)


GOOD = b'{"request_id":"r{1}","flight_id":"F\\"}","status":200,"created_at":{"string":"5"},"more":{"a":[{}]}}'
# Invented payloads, some deliberately corrupted: (payload, what follows its record or None if it isn't listed).
PAYLOADS = [
    (GOOD, None),
    (GOOD + b" \n\r\t", None),
    (GOOD + b"\x0c", b"\x0c"),
    (b"\n " + GOOD + b" " + GOOD, b" " + GOOD),
    (GOOD + b"\xff\x00}", b"\xff\x00}"),
    (GOOD.replace(b'"status":200', b'"status":200,"status":"x"') + b"]", b"]"),
    (GOOD.replace(b'"status":200', b'"status":"x","status":200') + b"]", None),
    (GOOD[:-1] + b" x", None),
    (b"x" + GOOD + b"x", None),
    (b"[" + GOOD + b"]", None),
    (GOOD.replace(b"r{1}", b'a' * 100_000 + b'\\\\') + b'"', b'"'),
    (b"", None),
    (None, None),
]


def test_text_behind_a_record(spark):
    headers = "array(named_struct('key', 'googclient_schemaencoding', 'value', binary('BINARY')), named_struct('key', 'googclient_schemaencoding', 'value', binary('JSON')))"
    rows = spark.createDataFrame([(i, p and bytearray(p)) for i, (p, _) in enumerate(PAYLOADS)], "log_offset long, value binary")
    found = brokers.followed_records(rows.selectExpr("log_offset", "now() as log_time", f"{headers} as headers", "value")).collect()
    assert {r.log_offset: bytes(r.trailing) for r in found} == {i: rest for i, (_, rest) in enumerate(PAYLOADS) if rest is not None}
    assert all(r.status == 200 and r.flight_id == 'F"}' and r.created_at == "5" for r in found)


def test_trailing_text_of_stored_log(spark, data_root):
    """Read with Python's own JSON decoder, which also reports where an object ends."""
    source = f"{data_root}/odd"

    def first_value(pairs):
        return dict(reversed(pairs))

    want = {}
    for r in spark.read.parquet(f"{source}/metric_log.parquet").collect():
        encodings = [bytes(h.value or b"") for h in r.headers or [] if h.key == "googclient_schemaencoding"]
        text = bytes(r.value or b"").decode("latin-1").lstrip(" \t\n\r")
        if encodings[-1:] != [b"JSON"] or not text.startswith("{"):
            continue
        try:
            record, end = json.JSONDecoder(object_pairs_hook=first_value).raw_decode(text)
        except ValueError:
            continue
        made = record.get("created_at", 0)
        typed = isinstance(record.get("request_id"), str) and isinstance(record.get("flight_id"), str) and type(record.get("status")) is int
        if text[end:].strip(" \t\n\r") and typed and (made is None or isinstance(made, dict) and isinstance(made.get("string"), str)):
            want[r.log_offset] = (record["status"], text[end:].encode("latin-1"))
    got = brokers.metric_json_trailing_text(spark, source)
    assert got.columns == ["log_offset", *FIELDS, "trailing"]
    assert {r.log_offset: (r.status, bytes(r.trailing)) for r in got.collect()} == want and want


def in_batches(spark, rows, folder, batches, order):
    """Land rows in ``batches`` files, in an order of their own, and stream them one file at a time."""
    parts = rows.withColumn("_batch", F.abs(F.hash(*order)) % batches)
    for b in range(batches):
        parts.where(F.col("_batch") == b).drop("_batch").coalesce(1).write.mode("append").parquet(folder)
    return lambda schema: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_sessions_do_not_depend_on_batches_or_restarts(spark, data_root, tmp_path):
    """Copies of the feed arrive scattered over batches, and the stream stops and starts again in between."""
    source = f"{data_root}/odd"
    warehouse = run_warehouse(spark, "sessions_in_batches")
    known = create_table(spark, warehouse, "known", summaries.EVENT_COLUMNS, ["seen_hour", "batch_id"])
    aside = create_table(spark, warehouse, "aside", summaries.NO_ID_COLUMNS, ["batch_id"])
    sessions = new_keyed_table(f"{tmp_path}/sessions", summaries.SESSION_SCHEMA)
    feed = spark.read.schema(EVENT_SCHEMA).parquet(f"{source}/event_feed.parquet")
    for _ in range(2):
        stream = in_batches(spark, feed, f"{tmp_path}/feed", 3, ["seq"])
        run_until_drained(summaries.session_writer(stream(EVENT_SCHEMA), sessions, known, aside, f"{tmp_path}/checkpoint", "sessions_in_batches"))
    newest = summaries.newest_or(spark, sessions)
    assert newest.label == 5
    assert_same(read_parts(spark, newest), summaries.SESSIONS_SQL, source)
    assert spark.table(aside).count() == 2 * feed.where("id is null").count()


def test_hourly_counts_do_not_depend_on_batches(spark, data_root, tmp_path):
    source = f"{data_root}/odd"
    warehouse = run_warehouse(spark, "hours_in_batches")
    counted = create_table(spark, warehouse, "counted", summaries.COUNTED_COLUMNS, ["seen_hour", "batch_id"])
    quarantine = create_table(spark, warehouse, "quarantine", summaries.QUARANTINE_COLUMNS, ["batch_id"])
    counts = new_table(f"{tmp_path}/hours", summaries.HOURLY_SCHEMA)
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{source}/metric_messages.parquet")
    stream = in_batches(spark, messages.union(messages), f"{tmp_path}/messages", 3, [F.rand(1)])
    run_until_drained(summaries.hourly_writer(stream(MESSAGE_SCHEMA), counts, counted, quarantine, f"{tmp_path}/checkpoint", "hours_in_batches"))
    assert_same(read_parts(spark, summaries.newest_or(spark, counts)), summaries.HOURLY_ERRORS_SQL, source)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([("A", 0), ("A", 10), ("A", 31), ("B", 5)], "id string, ts_ms long").withColumn("value", F.lit(1))
    warehouse = run_warehouse(spark, "repeated_batch")
    known = create_table(spark, warehouse, "known", summaries.EVENT_COLUMNS, ["seen_hour", "batch_id"])
    keys = ["id", "value", "ts_ms"]
    first = sorted(summaries.new_arrivals(rows, known, keys, F.col("ts_ms"), 0).collect())
    assert len(first) == 4
    assert sorted(summaries.new_arrivals(rows, known, keys, F.col("ts_ms"), 0).collect()) == first
    assert summaries.new_arrivals(rows, known, keys, F.col("ts_ms"), 1).count() == 0
    spans = summaries.join_sessions(summaries.event_spans(rows, 20), 20)
    assert sorted(tuple(r) for r in spans.collect()) == [("A", 0, 10, 2, 2), ("A", 31, 31, 1, 1), ("B", 5, 5, 1, 1)]


def test_new_arrivals_have_one_file_an_hour(spark):
    table = create_table(spark, run_warehouse(spark, "arrivals"), "known", (("id", "bigint"), ("seen_hour", "bigint"), ("batch_id", "bigint")), ["seen_hour", "batch_id"])
    rows = spark.range(3000).repartition(8)
    new = summaries.new_arrivals(rows, table, ["id"], F.col("id") % 3 * summaries.HOUR_MS, 0)
    assert new.count() == 3000 and new.select(F.input_file_name()).distinct().count() == 3
