"""Request metrics from a log broker, alone or together with the message subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.avro_json import decode_object, only_white_space, split_object
from quayside.operators.parallelism import spread
from quayside.plans.lake import create_table, overwrite_partitions, run_warehouse
from quayside.plans.metrics import (
    DECODED_MESSAGES_SQL,
    FIELDS,
    REQUEST_METRIC_SCHEMA,
    avro_binary_sql,
    avro_json_sql,
    decode_messages,
)
from quayside.session import job_dir, unique_name
from quayside.sources.log import LOG_SCHEMA, normalise_log
from quayside.sources.messages import JSON, MESSAGE_SCHEMA, normalise
from quayside.sources.streams import stream_table
from quayside.streaming.messages import MAX_BYTES
from quayside.streaming.runs import run_until_drained

FIELD_COLUMNS = (("request_id", "string"), ("flight_id", "string"), ("status", "int"), ("created_at", "string"))
MESSAGE_SOURCE, LOG_SOURCE = "message", "log"


# ---------------------------------------------------------------------------
# The log alone


def log_writer(records: DataFrame, decoded: str, quarantine: str, checkpoint: str, name: str):
    """Decode a stream of log records; those that fail go to the quarantine table with a reason.

    Both tables are partitioned by batch, so a batch that runs again replaces its own rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_messages(spread(batch)).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            overwrite_partitions(batch.sparkSession, rows.where("ok").select("log_offset", *FIELDS, "batch_id"), decoded)
            failed = rows.where("not ok").select("log_offset", "log_time", "encoding", "reason", "data", "batch_id")
            overwrite_partitions(batch.sparkSession, failed, quarantine)
        finally:
            rows.unpersist()

    return normalise_log(records).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)


def metric_log_stream(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Decoded records of the log, read as a stream; all others are quarantined with a reason."""
    warehouse = run_warehouse(spark, "metric_log_stream")
    decoded = create_table(spark, warehouse, "log_records", (("log_offset", "bigint"), *FIELD_COLUMNS, ("batch_id", "bigint")), ["batch_id"])
    failed = (("log_offset", "bigint"), ("log_time", "timestamp"), ("encoding", "string"), ("reason", "string"), ("data", "binary"), ("batch_id", "bigint"))
    quarantine = create_table(spark, warehouse, "log_quarantine", failed, ["batch_id"])
    records = stream_table(spark, source_dir, "metric_log", LOG_SCHEMA, max_bytes)
    run_until_drained(log_writer(records, decoded, quarantine, f"{warehouse.location}/checkpoint", unique_name("metric_log")))
    return spark.table(decoded).select("log_offset", *FIELDS)


def followed_records(records: DataFrame) -> DataFrame:
    """JSON payloads whose first object is a good record but which go on after it.

    Returns that record's fields and, in ``trailing``, every byte after its closing brace.
    """
    found = split_object(normalise_log(records).where(F.col("encoding") == JSON), "data", "record", "trailing")
    found = found.where(~only_white_space(F.col("trailing")))
    return decode_object(found, "record", REQUEST_METRIC_SCHEMA).where("ok").select("log_offset", *FIELDS, "trailing")


def metric_json_trailing_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records recovered from JSON payloads that strict decoding rejects because more text follows, with that text."""
    return followed_records(spread(spark.read.schema(LOG_SCHEMA).parquet(f"{source_dir}/metric_log.parquet")))


# ---------------------------------------------------------------------------
# Both brokers in one ingest


MERGED_COLUMNS = (*FIELD_COLUMNS, ("first_seen", "timestamp"), ("in_messages", "boolean"), ("in_log", "boolean"), ("batch_id", "bigint"))
UNREADABLE_COLUMNS = (
    ("source", "string"), ("row_id", "string"), ("seen_at", "timestamp"), ("encoding", "string"),
    ("reason", "string"), ("data", "binary"), ("batch_id", "bigint"),
)


def _distinct(records: DataFrame) -> DataFrame:
    """One row per record, which is all of its fields (nulls are equal), with its earliest time and its sources."""
    return records.groupBy(*FIELDS).agg(
        F.min("first_seen").alias("first_seen"), F.max("in_messages").alias("in_messages"), F.max("in_log").alias("in_log")
    )


def broker_writer(messages: DataFrame, log: DataFrame, merged: str, quarantine: str, checkpoint: str, name: str):
    """One ingest of a message stream and a log stream, from any source, with one checkpoint.

    A micro-batch adds its distinct records to its own partition and never
    rewrites others; copies in different batches meet when the table is read.
    """
    messages = normalise(messages).select(
        F.lit(MESSAGE_SOURCE).alias("source"), F.col("message_id").alias("row_id"), F.col("publish_time").alias("seen_at"), "encoding", "data"
    )
    log = normalise_log(log).select(
        F.lit(LOG_SOURCE).alias("source"), F.col("log_offset").cast("string").alias("row_id"), F.col("log_time").alias("seen_at"), "encoding", "data"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_messages(spread(batch)).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            records = rows.where("ok").select(
                *FIELDS, F.col("seen_at").alias("first_seen"),
                (F.col("source") == MESSAGE_SOURCE).alias("in_messages"), (F.col("source") == LOG_SOURCE).alias("in_log"),
            )
            overwrite_partitions(batch.sparkSession, _distinct(records).withColumn("batch_id", F.lit(batch_id).cast("long")), merged)
            overwrite_partitions(batch.sparkSession, rows.where("not ok").select(*[c for c, _ in UNREADABLE_COLUMNS]), quarantine)
        finally:
            rows.unpersist()

    return messages.unionByName(log).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)


def merged_records(spark: SparkSession, merged: str) -> DataFrame:
    """Every record once, with the time it was first seen and whether messages, the log or both brought it."""
    source = F.when(F.col("in_messages") & F.col("in_log"), "both").when(F.col("in_messages"), MESSAGE_SOURCE).otherwise(LOG_SOURCE)
    return _distinct(spark.table(merged)).select(*FIELDS, "first_seen", source.alias("source"))


def metric_broker_merge(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Request metrics of the message subscription and the log broker in one table, every record once."""
    warehouse = run_warehouse(spark, "metric_broker_merge")
    merged = create_table(spark, warehouse, "merged_records", MERGED_COLUMNS, ["batch_id"])
    quarantine = create_table(spark, warehouse, "unreadable_rows", UNREADABLE_COLUMNS, ["batch_id"])
    messages = stream_table(spark, source_dir, "metric_messages", MESSAGE_SCHEMA, max_bytes)
    log = stream_table(spark, source_dir, "metric_log", LOG_SCHEMA, max_bytes)
    run_until_drained(broker_writer(messages, log, merged, quarantine, f"{job_dir(spark, 'broker_merge')}/checkpoint", unique_name("broker_merge")))
    return merged_records(spark, merged)


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

_LOG = """
SELECT log_offset, log_time, value, try(decode(value)) AS _text,
       try(decode(list_filter(headers, lambda h: h.key = 'googclient_schemaencoding')[-1].value)) AS encoding
FROM metric_log
"""
_KEPT = ["log_offset", "log_time"]
_DECODED_LOG = f"""
SELECT * FROM ({avro_binary_sql(f"SELECT * FROM ({_LOG}) WHERE encoding = 'BINARY'", "value", _KEPT)})
UNION ALL SELECT * FROM ({avro_json_sql(f"SELECT * FROM ({_LOG}) WHERE encoding = 'JSON'", "_text", _KEPT)})
"""
_FIELDS = ", ".join(FIELDS)
LOG_RECORDS_SQL = f"SELECT log_offset, {_FIELDS} FROM ({_DECODED_LOG}) WHERE ok"
MERGED_RECORDS_SQL = f"""
SELECT {_FIELDS}, min(seen) AS first_seen, CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS source
FROM (SELECT {_FIELDS}, publish_time AS seen, 'message' AS source FROM ({DECODED_MESSAGES_SQL}) WHERE ok
      UNION ALL SELECT {_FIELDS}, log_time, 'log' FROM ({_DECODED_LOG}) WHERE ok)
GROUP BY {_FIELDS}
"""
