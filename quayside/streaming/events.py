"""The event feed as a stream: event time, a 3-second watermark, printed lines.

Nothing downstream of the watermark is stateful, so no row is ever dropped
for being late; the watermark is tracked and reported, and late rows can be
counted against it.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from quayside.functions.formats import event_line
from quayside.functions.values import millis_to_time
from quayside.plans.events import DELAY_MS, EVENT_SCHEMA, events_path, read_events
from quayside.plans.lake import create_table, overwrite_partitions, run_warehouse
from quayside.session import job_dir, unique_name
from quayside.streaming.runs import final_event_time, instant, land, land_in_portions, run_until_drained

DELAY = f"{DELAY_MS // 1000} seconds"
PRINTED_SCHEMA = "seq bigint, line string"


class BatchReports(StreamingQueryListener):
    """Spark's own progress reports of one query: a row per micro-batch with its watermark.

    Reports arrive after their batch, on a thread of Spark's; ``rows`` waits for the last one.
    """

    def __init__(self, name: str):
        self.name, self.query, self.ended = name, None, threading.Event()
        self.reports: dict[int, tuple] = {}

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.query = event.id

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.id == self.query and progress.numInputRows:
            times = progress.eventTime
            mark = instant(times.get("watermark"))
            # Before any event time is known, Spark reports the epoch.
            self.reports[progress.batchId] = (instant(times.get("max")), mark if mark and mark.timestamp() > 0 else None)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.id == self.query:
            self.ended.set()

    def rows(self) -> list[tuple]:
        if not self.ended.wait(60):
            raise RuntimeError(f"no end of stream {self.name} was reported")
        return [(batch, *times) for batch, times in sorted(self.reports.items())]


def read_event_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream event files from a folder under the declared event schema."""
    reader = spark.readStream.schema(EVENT_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.load(folder)


def stored_feed(source_dir: str) -> str:
    """The event table as a stream source, whether it is stored as one file or as a folder of files.

    A stream source must be a folder or a pattern; the pattern matches just this table.
    """
    return f"{source_dir}/event_feed.parque[t]"


def with_watermark(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """Event time from ``ts_ms`` (epoch milliseconds, UTC), with a bounded-out-of-orderness watermark."""
    return events.withColumn("event_time", millis_to_time("ts_ms")).withWatermark("event_time", delay)


def printed(events: DataFrame) -> DataFrame:
    return events.select("seq", event_line("id", "value", "ts_ms").alias("line"))


def _file_sink(df: DataFrame, run: str, name: str):
    return (
        df.writeStream.format("parquet")
        .option("path", f"{run}/sink")
        .option("checkpointLocation", f"{run}/checkpoint")
        .queryName(name)
    )


def event_bounded_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored event feed run as a stream that stops once drained, read back from its sink."""
    run = job_dir(spark, "event_bounded_stream")
    stream = read_event_stream(spark, stored_feed(source_dir))
    run_until_drained(_file_sink(stream, run, unique_name("event_feed")))
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{run}/sink")


def event_watermark_print(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event printed in its text form, after assigning event time and a 3-second watermark."""
    run = job_dir(spark, "event_watermark_print")
    stream = printed(with_watermark(read_event_stream(spark, stored_feed(source_dir))))
    run_until_drained(_file_sink(stream, run, unique_name("event_print")))
    return spark.read.schema(PRINTED_SCHEMA).parquet(f"{run}/sink")


def event_final_watermark(spark: SparkSession, source_dir: str, files: int | None = None) -> DataFrame:
    """Greatest event time and the watermark once the event feed, landed as several files, is drained."""
    run = job_dir(spark, "event_final_watermark")
    land(read_events(spark, events_path(source_dir)), f"{run}/landing", ["seq"], files)
    stream = printed(with_watermark(read_event_stream(spark, f"{run}/landing", max_files=1)))
    query = run_until_drained(_file_sink(stream, run, unique_name("event_watermark")))
    top, mark = final_event_time(query, DELAY_MS)
    return spark.createDataFrame([(top, mark)], "max_event_time timestamp, watermark timestamp")


def trace_watermarks(stream: DataFrame, batches: str, checkpoint: str, name: str) -> DataFrame:
    """Run a stream with a watermark on ``event_time`` and report each micro-batch.

    Returns the batch's number of rows, how many of them were behind the watermark in
    force, the greatest event time and that watermark, as Spark reported it.  Rows are
    kept in the table ``batches``, partitioned by ``batch_id``.
    """
    spark = stream.sparkSession

    def store(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.sparkSession, batch.select("seq", "event_time", F.lit(batch_id).cast("long").alias("batch_id")), batches)

    listener = BatchReports(name)
    spark.streams.addListener(listener)
    try:
        run_until_drained(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).queryName(name))
        reports = spark.createDataFrame(listener.rows(), "batch_id long, max_event_time timestamp, watermark timestamp")
    finally:
        spark.streams.removeListener(listener)
    late = F.count(F.when(F.col("event_time") < F.col("watermark"), 1))
    counts = spark.table(batches).join(F.broadcast(reports), "batch_id").groupBy("batch_id", "max_event_time", "watermark")
    return counts.agg(F.count("*").alias("rows"), late.alias("late_rows")).select("batch_id", "rows", "late_rows", "max_event_time", "watermark")


def event_watermark_trace(spark: SparkSession, source_dir: str, files: int | None = None) -> DataFrame:
    """Per micro-batch of the event feed: rows, rows behind the watermark in force, greatest event time, watermark."""
    run = job_dir(spark, "event_watermark_trace")
    columns = (("seq", "bigint"), ("event_time", "timestamp"), ("batch_id", "bigint"))
    batches = create_table(spark, run_warehouse(spark, "event_trace"), "event_batches", columns, ["batch_id"])
    land(read_events(spark, events_path(source_dir)), f"{run}/landing", ["seq"], files)
    stream = with_watermark(read_event_stream(spark, f"{run}/landing", max_files=1))
    return trace_watermarks(stream, batches, f"{run}/checkpoint", unique_name("event_trace"))


def event_stream_restart(spark: SparkSession, source_dir: str, portions: int = 2, files_per_portion: int | None = None) -> DataFrame:
    """The watermarked print stream stopped after the first landed portion and restarted from its checkpoint."""
    run = job_dir(spark, "event_stream_restart")
    events = read_events(spark, events_path(source_dir))
    name = unique_name("event_restart")
    for _ in land_in_portions(events, f"{run}/landing", F.col("seq"), portions, files_per_portion):
        stream = printed(with_watermark(read_event_stream(spark, f"{run}/landing")))
        run_until_drained(_file_sink(stream, run, name))
    return spark.read.schema(PRINTED_SCHEMA).parquet(f"{run}/sink")


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

PRINTED_EVENTS_SQL = """
SELECT seq, 'MyEvent{id=''' || COALESCE(id, 'null') || ''', value=' || CAST(value AS VARCHAR)
       || ', timestamp=' || CAST(ts_ms AS VARCHAR) || '}' AS line
FROM event_feed
"""

EVENT_FEED_SQL = "SELECT seq, id, value, ts_ms FROM event_feed"

FINAL_WATERMARK_SQL = f"""
SELECT make_timestamp(max(ts_ms) * 1000) AS max_event_time,
       make_timestamp((max(ts_ms) - {DELAY_MS}) * 1000) AS watermark
FROM event_feed
"""
