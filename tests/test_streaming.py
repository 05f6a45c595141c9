import datetime as dt
import json

from pyspark.sql import functions as F

from quayside.plans import metrics
from quayside.session import job_dir, unique_name
from quayside.streaming import events as ev
from quayside.streaming import messages as ms
from quayside.streaming.runs import final_event_time, land, run_until_drained

T = 1700000000000
# The five events of the out-of-orderness example, with the clock fixed at T.
FIVE = [(1, "A", 100, T - 5000), (2, "B", 200, T), (3, "A", 150, T - 2000), (4, "C", 150, T - 20000), (5, "D", 150, T + 20000)]


def test_five_events_print_and_watermark(spark):
    run = job_dir(spark, "five_events")
    rows = spark.createDataFrame(FIVE, "seq bigint, id string, value int, ts_ms bigint")
    land(rows, f"{run}/landing", ["seq"], 5)
    stream = ev.printed(ev.with_watermark(ev.read_event_stream(spark, f"{run}/landing", max_files=1)))
    query = run_until_drained(ev._file_sink(stream, run, unique_name("five")))
    lines = {r.seq: r.line for r in spark.read.schema(ev.PRINTED_SCHEMA).parquet(f"{run}/sink").collect()}
    assert len(lines) == 5
    assert lines[1] == "MyEvent{id='A', value=100, timestamp=1699999995000}"
    top, mark = final_event_time(query, 3000)
    assert top == dt.datetime.fromtimestamp((T + 20000) / 1000, dt.timezone.utc)
    assert mark == dt.datetime.fromtimestamp((T + 17000) / 1000, dt.timezone.utc)


def test_late_flags_of_the_five_events(spark):
    from quayside.plans.events import late_events

    rows = spark.createDataFrame(FIVE, "seq bigint, id string, value int, ts_ms bigint")
    got = {r.seq: r.late for r in late_events(rows).collect()}
    assert got == {1: False, 2: False, 3: False, 4: True, 5: False}


def test_event_restart_holds_every_event_once(spark, data_root):
    source = f"{data_root}/odd"
    out = ev.event_stream_restart(spark, source, portions=3, files_per_portion=2)
    feed = spark.read.parquet(f"{source}/event_feed.parquet")
    assert out.count() == feed.count() == out.select("seq").distinct().count()


def test_trace_watermarks_follow_earlier_batches(spark, data_root):
    trace = sorted(ev.event_watermark_trace(spark, f"{data_root}/sf0.001", files=4).collect())
    assert len(trace) == 4
    assert trace[0].watermark is None
    for prev, cur in zip(trace, trace[1:]):
        assert cur.watermark >= (prev.watermark or cur.watermark)
    assert sum(r.rows for r in trace) == 600


def test_traced_watermarks_of_the_five_events(spark):
    """One event per batch: the fourth is the only one behind the watermark that the batches before it left."""
    from quayside.plans.lake import create_table, run_warehouse

    run = job_dir(spark, "five_traced")
    for event in FIVE:
        ev.land(spark.createDataFrame([event], "seq bigint, id string, value int, ts_ms bigint"), f"{run}/landing", ["seq"], 1)
    batches = create_table(spark, run_warehouse(spark, "five"), "b", (("seq", "bigint"), ("event_time", "timestamp"), ("batch_id", "bigint")), ["batch_id"])
    stream = ev.with_watermark(ev.read_event_stream(spark, f"{run}/landing", max_files=1))
    trace = sorted(ev.trace_watermarks(stream, batches, f"{run}/checkpoint", unique_name("five")).collect())
    marks = [r.watermark and round(r.watermark.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - T for r in trace]
    assert [r.late_rows for r in trace] == [0, 0, 0, 1, 0] and marks == [None, -8000, -3000, -3000, -3000]


def test_message_ingest_equals_batch_decode_across_restart(spark, data_root):
    source = f"{data_root}/odd"
    batch = metrics.decoded_records(metrics.decoded_messages(spark, metrics.messages_path(source)))
    want = sorted(batch.select("message_id", *metrics.FIELDS).collect())
    assert sorted(ms.metric_stream_restart(spark, source, portions=3).collect()) == want


def test_rate_limit_bounds_every_batch(spark, data_root):
    source = f"{data_root}/sf0.001"
    run = job_dir(spark, "rate_limit")
    tables = ms.create_ingest_tables(spark, __import__("quayside.plans.lake", fromlist=["x"]).run_warehouse(spark, "rate"))
    ms.land_messages(spark, source, f"{run}/landing", files=6)
    stream = ms.decode_stream(spark, f"{run}/landing", 2)
    writer = stream.writeStream.foreachBatch(ms.ingest_batch(tables)).option("checkpointLocation", f"{run}/cp")
    query = run_until_drained(writer.queryName(unique_name("rate")))
    batches = [p for p in query.recentProgress if p.numInputRows > 0]
    assert len(batches) == 3
    assert spark.table(tables.records).select("batch_id").distinct().count() == 3


def test_raw_landing_keeps_every_row_once(spark, data_root):
    source = f"{data_root}/odd"
    out = ms.metric_raw_landing_ingest(spark, source, portions=3)
    raw = spark.read.parquet(metrics.messages_path(source))
    assert out.count() == raw.count()
    cols = ["message_id", "publish_time", "ordering_key", "data"]
    assert out.select(*cols).exceptAll(raw.select(*cols)).count() == 0
    assert out.where(F.col("publish_day") != F.to_date(F.col("publish_time"))).count() == 0


def test_landing_read_is_independent_of_parallelism(spark, data_root):
    source = f"{data_root}/sf0.001"
    a = sorted(ms.message_landing_read(spark, source, parallelism=2).collect())
    b = sorted(ms.message_landing_read(spark, source, parallelism=5).collect())
    assert a == b and len(a) == spark.read.parquet(metrics.messages_path(source)).count()


def test_continuing_ingest_resumes_after_stop(spark, data_root):
    from quayside.plans.lake import run_warehouse

    source = f"{data_root}/sf0.001"
    run = job_dir(spark, "continuing")
    tables = ms.create_ingest_tables(spark, run_warehouse(spark, "continuing"))
    ms.land_messages(spark, source, f"{run}/landing", files=4)
    name = unique_name("continuing")
    query = ms.start_ingest(spark, f"{run}/landing", f"{run}/cp", tables, name, max_files=2, interval="1 second")
    query.processAllAvailable()
    query.stop()
    first = spark.table(tables.records).count()
    ms.land_messages(spark, source, f"{run}/landing", files=2)
    query = ms.start_ingest(spark, f"{run}/landing", f"{run}/cp", tables, name, max_files=2, interval="1 second")
    query.processAllAvailable()
    query.stop()
    assert spark.table(tables.records).count() == 2 * first


def test_event_feed_stored_as_a_folder(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/event_feed.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/event_feed.parquet")
    assert sorted(ev.event_bounded_stream(spark, str(tmp_path)).collect()) == sorted(feed.collect())


def test_flight_upsert_resumes_after_a_stop(spark, data_root):
    from quayside.streaming import messages

    source = f"{data_root}/sf0.001"
    resumed, straight = messages.metric_upsert_restart(spark, source), messages.metric_stream_upsert(spark, source)
    assert sorted(resumed.collect(), key=str) == sorted(straight.collect(), key=str)


def test_quarantine_replay(spark, data_root):
    """The replay is checked against plain-Python readers; it leaves newer records alone and can be repeated."""
    from avro_plain import METRIC_FIELDS, Bad, read_binary, read_json

    from quayside.streaming import replay

    tables = ms.run_flight_upsert(spark, f"{data_root}/odd", "replay")
    failed = {r.message_id: bytes(r.data) for r in spark.table(tables.quarantine).where("reason <> 'event_time'").collect()}
    want = {}
    for key, data in failed.items():
        try:
            record = json.loads(data, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
            made = record.get("created_at")
            read_json(json.dumps({**record, "created_at": {"string": made} if isinstance(made, str) else made}), METRIC_FIELDS)
            want[key] = ("JSON", record["status"])
        except (Bad, ValueError, AttributeError, TypeError):
            try:
                want[key] = ("BINARY", read_binary(data, METRIC_FIELDS)["status"])
            except Bad:
                pass
    recovered = replay.replay_quarantine(spark, tables)
    assert {r.message_id: (r.encoding, r.status) for r in recovered.collect()} == want and {e for e, _ in want.values()} == {"JSON", "BINARY"}
    view = sorted(ms.flight_view(spark, tables).collect(), key=str)
    replay.replay_quarantine(spark, tables)
    assert sorted(ms.flight_view(spark, tables).collect(), key=str) == view
    left = {r.message_id for r in replay.still_quarantined(spark, tables, recovered).where("reason <> 'event_time'").collect()}
    assert left == failed.keys() - want.keys()


def test_landing_read_takes_in_bounded_portions(spark, data_root, tmp_path):
    messages = spark.read.parquet(f"{data_root}/sf0.001/metric_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/metric_messages.parquet")
    read = ms.message_landing_read(spark, str(tmp_path), parallelism=2, max_bytes=1)
    assert read.count() == messages.count()
    assert read.select(F.input_file_name()).distinct().count() == 6  # two tasks for each file
