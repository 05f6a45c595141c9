"""Checkpointed ingest of the request-metric message stream.

A stream of messages, from any source, takes in at most a bounded amount per
micro-batch (the intake bound), decodes each payload by its encoding
attribute and hands every micro-batch to ``foreachBatch``, which writes
decoded records, quarantined messages and printed lines into tables
partitioned by batch id.  A replayed batch overwrites its own partitions, so
the sinks hold every row once even when Spark runs a batch again after a
failure; the checkpoint lets a restarted query continue where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.formats import row_line
from quayside.functions.hashing import equal_bucket_lo, key_hash
from quayside.functions.values import digits_order_key, utc_date
from quayside.operators.latest import latest_per_key
from quayside.operators.parallelism import spread
from quayside.plans.lake import Warehouse, create_table, drop_partitions, overwrite_partitions, run_warehouse
from quayside.plans.metrics import FIELDS, LATE_BOUND, decode_messages, messages_path, with_event_time
from quayside.session import job_dir, unique_name
from quayside.sources.messages import MESSAGE_SCHEMA, normalise, read_message_stream, read_messages
from quayside.sources.streams import stream_table
from quayside.streaming.runs import land, land_in_portions, run_until_drained

REASON_EVENT_TIME = "event_time"
# What one micro-batch takes in unless a job says otherwise.
MAX_BYTES = 1 << 30
# The same for a read whose number of tasks is given, so that only this bounds what each of them reads.
READ_BYTES = 128 << 20

RECORD_COLUMNS = (
    ("message_id", "string"),
    ("publish_time", "timestamp"),
    ("request_id", "string"),
    ("flight_id", "string"),
    ("status", "int"),
    ("created_at", "string"),
    ("batch_id", "bigint"),
)
QUARANTINE_COLUMNS = (
    ("message_id", "string"),
    ("publish_time", "timestamp"),
    ("encoding", "string"),
    ("reason", "string"),
    ("data", "binary"),
    ("batch_id", "bigint"),
)
FLIGHT_COLUMNS = (
    ("flight_id", "string"),
    ("request_id", "string"),
    ("status", "int"),
    ("created_at", "string"),
    ("event_time", "timestamp"),
    ("publish_time", "timestamp"),
    ("message_id", "string"),
)


def land_messages(spark: SparkSession, source_dir: str, landing: str, files: int | None = None) -> None:
    """Land the stored messages, unchanged, as files in publish-time order."""
    land(read_messages(spark, messages_path(source_dir)), landing, ["publish_time"], files)


def _portions(spark: SparkSession, source_dir: str, landing: str, portions: int, files: int | None = None):
    msgs = read_messages(spark, messages_path(source_dir))
    return land_in_portions(msgs, landing, F.unix_micros("publish_time"), portions, files)


# ---------------------------------------------------------------------------
# Decoding ingest


@dataclass(frozen=True)
class IngestTables:
    records: str
    quarantine: str
    lines: str


def create_ingest_tables(spark: SparkSession, wh: Warehouse) -> IngestTables:
    records = create_table(spark, wh, "metric_records", RECORD_COLUMNS, ["batch_id"])
    quarantine = create_table(spark, wh, "metric_quarantine", QUARANTINE_COLUMNS, ["batch_id"])
    lines = create_table(spark, wh, "metric_lines", (("line", "string"), ("batch_id", "bigint")), ["batch_id"])
    return IngestTables(records, quarantine, lines)


def ingest_batch(tables: IngestTables):
    """The ``foreachBatch`` body of the decoding ingest: three idempotent partition writes."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_messages(spread(batch)).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            good = decoded.where(F.col("ok"))
            overwrite_partitions(spark, good.select(*[c for c, _ in RECORD_COLUMNS]), tables.records)
            overwrite_partitions(
                spark,
                decoded.where(~F.col("ok")).select(
                    "message_id", "publish_time", F.col("encoding"), "reason", "data", "batch_id"
                ),
                tables.quarantine,
            )
            overwrite_partitions(spark, good.select(row_line(*FIELDS).alias("line"), "batch_id"), tables.lines)
        finally:
            decoded.unpersist()

    return write


def decode_stream(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """Messages of a landing folder, or of any stream with the columns of stored messages."""
    return normalise(read_message_stream(spark, source, max_files_per_trigger=max_files) if isinstance(source, str) else source)


def stored_messages(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    return stream_table(spark, source_dir, "metric_messages", MESSAGE_SCHEMA, max_bytes)


def run_ingest(spark: SparkSession, source: str | DataFrame, run: str, tables: IngestTables, name: str, max_files: int | None = None) -> None:
    writer = (
        decode_stream(spark, source, max_files)
        .writeStream.foreachBatch(ingest_batch(tables))
        .option("checkpointLocation", f"{run}/checkpoint")
        .queryName(name)
    )
    run_until_drained(writer)


def start_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    checkpoint: str,
    tables: IngestTables,
    name: str,
    max_files: int | None = None,
    interval: str = "10 seconds",
):
    """Start the decoding ingest as a continuing stream, one micro-batch per ``interval``.

    The query name and checkpoint stay the same across restarts, so a
    restarted query resumes after the last committed batch.  Returns the
    running ``StreamingQuery``.
    """
    return (
        decode_stream(spark, source, max_files)
        .writeStream.foreachBatch(ingest_batch(tables))
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .trigger(processingTime=interval)
        .start()
    )


def ingested_records(spark: SparkSession, tables: IngestTables) -> DataFrame:
    return spark.table(tables.records).select("message_id", *FIELDS)


def metric_stream_print(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES, name: str = "metric_ingest") -> DataFrame:
    """Decoded records of the message stream, ingested with a checkpoint and at most ``max_bytes`` per batch."""
    run = job_dir(spark, "metric_stream_print")
    tables = create_ingest_tables(spark, run_warehouse(spark, "metric_stream_print"))
    run_ingest(spark, stored_messages(spark, source_dir, max_bytes), run, tables, name)
    return ingested_records(spark, tables)


def metric_rate_limited_ingest(spark: SparkSession, source_dir: str, max_files: int = 4) -> DataFrame:
    """A backlog of landed files, as many as the messages need, ingested at most ``max_files`` per micro-batch."""
    run = job_dir(spark, "metric_rate_limited_ingest")
    tables = create_ingest_tables(spark, run_warehouse(spark, "metric_rate_limited"))
    land_messages(spark, source_dir, f"{run}/landing")
    run_ingest(spark, f"{run}/landing", run, tables, unique_name("metric_backlog"), max_files)
    return ingested_records(spark, tables)


def metric_stream_restart(spark: SparkSession, source_dir: str, portions: int = 2) -> DataFrame:
    """The decoding ingest stopped after the first landed portion and restarted from its checkpoint."""
    run = job_dir(spark, "metric_stream_restart")
    tables = create_ingest_tables(spark, run_warehouse(spark, "metric_stream_restart"))
    name = unique_name("metric_restart")
    for _ in _portions(spark, source_dir, f"{run}/landing", portions):
        run_ingest(spark, f"{run}/landing", run, tables, name, 2)
    return ingested_records(spark, tables)


def message_landing_read(spark: SparkSession, source_dir: str, parallelism: int = 5, max_bytes: int = READ_BYTES) -> DataFrame:
    """Stored messages read as a stream by ``parallelism`` tasks and normalised to id, time, encoding, payload.

    The tasks share at most ``max_bytes`` of files at a time, however many messages there are.
    """
    run = job_dir(spark, "message_landing_read")
    stream = normalise(stored_messages(spark, source_dir, max_bytes), parallelism=parallelism)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", f"{run}/sink")
        .option("checkpointLocation", f"{run}/checkpoint")
        .queryName(unique_name("message_landing"))
    )
    run_until_drained(writer)
    return spark.read.schema("message_id string, publish_time timestamp, encoding string, data binary").parquet(f"{run}/sink")


def metric_raw_landing_ingest(spark: SparkSession, source_dir: str, portions: int = 2) -> DataFrame:
    """Raw messages copied, before decoding, into a file table partitioned by UTC publish day, across a restart."""
    run = job_dir(spark, "metric_raw_landing_ingest")
    name = "raw_landing"
    for _ in _portions(spark, source_dir, f"{run}/landing", portions):
        stream = read_message_stream(spark, f"{run}/landing").withColumn("publish_day", utc_date("publish_time"))
        writer = (
            stream.writeStream.format("parquet")
            .partitionBy("publish_day")
            .option("path", f"{run}/raw")
            .option("checkpointLocation", f"{run}/checkpoint")
            .queryName(name)
        )
        run_until_drained(writer)
    return spark.read.schema(f"{MESSAGE_SCHEMA}, publish_day date").parquet(f"{run}/raw")


# ---------------------------------------------------------------------------
# Per-flight latest record, merge-on-read


def flight_order() -> list:
    """Greatest event time first, then the later publish time, then the greater message id as a number."""
    key = digits_order_key("message_id")
    return [
        F.col("event_time").desc_nulls_last(),
        F.col("publish_time").desc_nulls_last(),
        key["digits"].desc_nulls_last(),
        key["text"].desc_nulls_last(),
    ]


@dataclass(frozen=True)
class FlightTables:
    base: str
    changes: str
    quarantine: str
    buckets: int = 8


def create_flight_tables(spark: SparkSession, wh: Warehouse, buckets: int = 8) -> FlightTables:
    base = create_table(spark, wh, "flight_latest", (*FLIGHT_COLUMNS, ("bucket_lo", "bigint")), ["bucket_lo"])
    changes = create_table(spark, wh, "flight_changes", (*FLIGHT_COLUMNS, ("batch_id", "bigint")), ["batch_id"])
    quarantine = create_table(spark, wh, "flight_quarantine", QUARANTINE_COLUMNS, ["batch_id"])
    return FlightTables(base, changes, quarantine, buckets)


def flight_batch(tables: FlightTables):
    """The ``foreachBatch`` body of the per-flight upsert: append the batch's changes, quarantine the rest."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            good = F.col("ok") & F.col("event_time").isNotNull()
            overwrite_partitions(spark, rows.where(good).select(*[c for c, _ in FLIGHT_COLUMNS], "batch_id"), tables.changes)
            reason = F.coalesce(F.col("reason"), F.lit(REASON_EVENT_TIME))
            overwrite_partitions(
                spark,
                rows.where(~good).select("message_id", "publish_time", "encoding", reason.alias("reason"), "data", "batch_id"),
                tables.quarantine,
            )
        finally:
            rows.unpersist()

    return write


def flight_view(spark: SparkSession, tables: FlightTables) -> DataFrame:
    """Latest record per flight, resolved at read time over the base and pending changes."""
    cols = [c for c, _ in FLIGHT_COLUMNS]
    rows = spark.table(tables.base).select(*cols).unionByName(spark.table(tables.changes).select(*cols))
    return latest_per_key(rows, "flight_id", flight_order())


def compact_flights(spark: SparkSession, tables: FlightTables) -> list[int]:
    """Fold pending change batches into the base (touched buckets only), then drop them."""
    pending = sorted(r[0] for r in spark.table(tables.changes).select("batch_id").distinct().collect())
    if not pending:
        return []
    cols = [c for c, _ in FLIGHT_COLUMNS]
    bucket = equal_bucket_lo(key_hash("flight_id"), tables.buckets)
    changes = spark.table(tables.changes).where(F.col("batch_id").isin(pending)).select(*cols).withColumn("bucket_lo", bucket)
    touched = [r[0] for r in changes.select("bucket_lo").distinct().collect()]
    stored = spark.table(tables.base).where(F.col("bucket_lo").isin(touched))
    merged = latest_per_key(stored.unionByName(changes), "flight_id", flight_order())
    overwrite_partitions(spark, merged.select(*spark.table(tables.base).columns).hint("rebalance", "bucket_lo"), tables.base)
    drop_partitions(spark, tables.changes, "batch_id", pending)
    return pending


def flight_upsert_writer(
    spark: SparkSession, source: str | DataFrame, checkpoint: str, tables: FlightTables, name: str, max_files: int | None = None
):
    """The per-flight upsert of a message folder or stream, ready to start with any trigger.

    Started again with the same name, checkpoint and tables, it goes on after
    the last finished batch, so a stop loses and repeats nothing.
    """
    stream = with_event_time(decode_messages(decode_stream(spark, source, max_files))).withWatermark("event_time", LATE_BOUND)
    return stream.writeStream.foreachBatch(flight_batch(tables)).option("checkpointLocation", checkpoint).queryName(name)


def run_flight_upsert(spark: SparkSession, source_dir: str, job: str, name: str = "flight_upsert") -> FlightTables:
    run = job_dir(spark, job)
    tables = create_flight_tables(spark, run_warehouse(spark, job))
    run_until_drained(flight_upsert_writer(spark, stored_messages(spark, source_dir), f"{run}/checkpoint", tables, name))
    return tables


def metric_upsert_restart(spark: SparkSession, source_dir: str, portions: int = 2) -> DataFrame:
    """The per-flight upsert stopped after the first landed portion and resumed from its checkpoint."""
    run = job_dir(spark, "metric_upsert_restart")
    tables = create_flight_tables(spark, run_warehouse(spark, "metric_upsert_restart"))
    for _ in _portions(spark, source_dir, f"{run}/landing", portions):
        run_until_drained(flight_upsert_writer(spark, f"{run}/landing", f"{run}/checkpoint", tables, "flight_upsert_restart"))
    return flight_view(spark, tables).select("flight_id", "request_id", "status", "created_at", "event_time")


def metric_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest record per flight from the decoded message stream, served by a merge-on-read view."""
    tables = run_flight_upsert(spark, source_dir, "metric_stream_upsert")
    return flight_view(spark, tables).select("flight_id", "request_id", "status", "created_at", "event_time")


def flight_change_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-flight base after folding in and dropping every pending change batch."""
    tables = run_flight_upsert(spark, source_dir, "flight_change_compaction")
    compact_flights(spark, tables)
    return spark.table(tables.base).select("flight_id", "request_id", "status", "created_at", "event_time")
