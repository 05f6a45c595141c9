"""Summaries that a stream keeps right, however late and however often its rows arrive.

Each micro-batch first finds its rows that no earlier batch brought, then adds them
to a summary table and rewrites only the parts that they fall in.  Both steps can be
repeated: the rows lie in partitions of their batch, and the summary's version is
labelled with the last batch that it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.values import utc_date
from quayside.operators.parallelism import spread
from quayside.plans.events import EVENT_SCHEMA
from quayside.plans.hash_ranges import merge_rows, new_keyed_table
from quayside.plans.lake import create_table, overwrite_partitions, run_warehouse
from quayside.plans.metrics import TIMED_RECORDS_SQL, decode_messages, with_event_time
from quayside.plans.versions import PART, Version, new_table, open_version, read_parts, write_parts
from quayside.session import stored, unique_name
from quayside.sources.messages import MESSAGE_SCHEMA, normalise
from quayside.sources.streams import stream_table
from quayside.streaming.messages import MAX_BYTES, QUARANTINE_COLUMNS, REASON_EVENT_TIME
from quayside.streaming.runs import run_until_drained

HOUR_MS = 3_600_000


def newest_or(spark: SparkSession, table: Version) -> Version:
    """The newest version under the table's root, or ``table`` itself when nothing has been written there."""
    try:
        return open_version(spark, table.root, table.schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return table


def new_arrivals(rows: DataFrame, table: str, keys: list[str], millis: Column, batch_id: int) -> DataFrame:
    """Add the rows whose keys no earlier batch had to ``table``, once each, and return them.

    ``millis`` is a time that all copies of a row share.  The table, which ends in the
    columns ``seen_hour`` and ``batch_id``, is partitioned by both, so only the hours
    of this batch are looked up.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("seen_hour", ((millis - F.pmod(millis, F.lit(HOUR_MS))) / HOUR_MS).cast("long"))
    hours = [r[0] for r in rows.select("seen_hour").distinct().collect()]
    known = spark.table(table).where(F.col("seen_hour").isin(hours))
    new = rows.dropDuplicates(keys).join(known.where(F.col("batch_id") < batch_id).select(keys), keys, "left_anti")
    columns = spark.table(table).columns
    # Each hour's rows go to one task, or every task would write a file for every hour.
    new = new.withColumn("batch_id", F.lit(batch_id).cast("long")).select(columns).hint("rebalance", "seen_hour")
    overwrite_partitions(spark, new, table)
    return spark.table(table).where(F.col("seen_hour").isin(hours) & (F.col("batch_id") == batch_id))


def keep_summary(spark: SparkSession, table: Version, add: Callable[[Version, DataFrame, int], Version]):
    """A function that adds a batch's new rows to the newest version, unless it holds that batch already."""
    newest = [newest_or(spark, table)]

    def follow(rows: DataFrame, batch_id: int) -> None:
        if newest[0].label is None or newest[0].label < batch_id:
            newest[0] = add(newest[0], rows, batch_id)

    return follow


# ---------------------------------------------------------------------------
# Requests and errors per flight and hour


HOURLY_SCHEMA = "flight_id string, hour_start timestamp, requests long, errors long"
COUNTED_COLUMNS = (("message_id", "string"), ("flight_id", "string"), ("status", "int"), ("event_time", "timestamp"), ("seen_hour", "bigint"), ("batch_id", "bigint"))


def add_hourly(table: Version, records: DataFrame, batch_id: int) -> Version:
    """Add records to the counts per flight and hour; the table has one part per day."""
    spark = records.sparkSession
    micros = F.unix_micros("event_time")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MS * 1000)))
    errors = F.count(F.when(F.col("status").between(500, 599), 1))
    counts = records.groupBy("flight_id", hour.alias("hour_start")).agg(F.count("*").alias("requests"), errors.alias("errors"))
    counts = stored(counts, "hourly-counts")
    day = utc_date("hour_start").cast("string")
    touched = [r[0] for r in counts.select(day).distinct().collect()]
    rows = read_parts(spark, table, touched).unionByName(counts).groupBy("flight_id", "hour_start")
    rows = rows.agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return write_parts(spark, table, rows.withColumn(PART, day), touched, batch_id)


def hourly_writer(messages: DataFrame, counts: Version, counted: str, quarantine: str, checkpoint: str, name: str):
    """Count the requests of a message stream; messages without a record or an event time are quarantined."""
    add = keep_summary(messages.sparkSession, counts, add_hourly)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_event_time(decode_messages(spread(batch))).withColumn("batch_id", F.lit(batch_id).cast("long")).persist()
        try:
            good = F.col("ok") & F.col("event_time").isNotNull()
            failed = rows.where(~good).withColumn("reason", F.coalesce("reason", F.lit(REASON_EVENT_TIME)))
            overwrite_partitions(batch.sparkSession, failed.select(*[c for c, _ in QUARANTINE_COLUMNS]), quarantine)
            # Redelivered copies of a message keep its publish time.
            published = F.unix_millis("publish_time")
            records = rows.where(good).select("message_id", "flight_id", "status", "event_time", "publish_time")
            add(new_arrivals(records, counted, ["message_id"], published, batch_id), batch_id)
        finally:
            rows.unpersist()

    return normalise(messages).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)


def flight_hourly_errors(spark: SparkSession, source_dir: str, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Requests and server errors per flight and hour of event time, counted while the message stream runs."""
    warehouse = run_warehouse(spark, "flight_hourly_errors")
    counted = create_table(spark, warehouse, "counted_messages", COUNTED_COLUMNS, ["seen_hour", "batch_id"])
    quarantine = create_table(spark, warehouse, "metric_quarantine", QUARANTINE_COLUMNS, ["batch_id"])
    counts = new_table(f"{warehouse.location}/hourly", HOURLY_SCHEMA)
    messages = stream_table(spark, source_dir, "metric_messages", MESSAGE_SCHEMA, max_bytes)
    run_until_drained(hourly_writer(messages, counts, counted, quarantine, f"{warehouse.location}/checkpoint", unique_name("hourly")))
    return read_parts(spark, newest_or(spark, counts))


# ---------------------------------------------------------------------------
# Sessions of each event source


GAP_MS = 30 * 60 * 1000
SESSION_SCHEMA = "id string, start_ms long, end_ms long, events long, value_sum long"
EVENT_COLUMNS = (("id", "string"), ("value", "int"), ("ts_ms", "bigint"), ("seen_hour", "bigint"), ("batch_id", "bigint"))
NO_ID_COLUMNS = (("seq", "bigint"), ("value", "int"), ("ts_ms", "bigint"), ("batch_id", "bigint"))


def _sums() -> list[Column]:
    return [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("events").alias("events"), F.sum("value_sum").alias("value_sum")]


def join_sessions(sessions: DataFrame, gap_ms: int) -> DataFrame:
    """Join sessions of an id that are at most ``gap_ms`` apart or overlap."""
    by_start = Window.partitionBy("id").orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = sessions.withColumn("starts", F.when(F.col("start_ms") - reached <= gap_ms, 0).otherwise(1))
    numbered = starts.withColumn("number", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "number").agg(*_sums()).drop("number")


def event_spans(events: DataFrame, gap_ms: int) -> DataFrame:
    """Events of an id that fall in the same span of ``gap_ms`` always share a session; this adds them up.

    It leaves even the busiest id one row per span, before any of its rows are ordered.
    """
    span = F.col("ts_ms") - F.pmod("ts_ms", F.lit(gap_ms)) if gap_ms else F.col("ts_ms")
    return events.select(
        "id", span.alias("span"), F.col("ts_ms").alias("start_ms"), F.col("ts_ms").alias("end_ms"),
        F.lit(1).cast("long").alias("events"), F.col("value").cast("long").alias("value_sum"),
    ).groupBy("id", "span").agg(*_sums()).drop("span")


def session_writer(events: DataFrame, sessions: Version, known: str, without_id: str, checkpoint: str, name: str, gap_ms: int = GAP_MS):
    """Keep the sessions of an event stream; events without an id are set aside."""

    def merge(rows: DataFrame) -> DataFrame:
        return join_sessions(rows, gap_ms)

    def grow(table: Version, rows: DataFrame, batch_id: int) -> Version:
        return merge_rows(table, stored(merge(event_spans(rows, gap_ms)), "batch-sessions"), "id", merge, batch_id)

    add = keep_summary(events.sparkSession, sessions, grow)

    def write(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        overwrite_partitions(batch.sparkSession, numbered.where("id is null").select(*[c for c, _ in NO_ID_COLUMNS]), without_id)
        add(new_arrivals(batch.where("id is not null"), known, ["id", "value", "ts_ms"], F.col("ts_ms"), batch_id), batch_id)

    return events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)


def event_sessions(spark: SparkSession, source_dir: str, gap_ms: int = GAP_MS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Sessions of each event source, joined when a late event closes the gap between them."""
    warehouse = run_warehouse(spark, "event_sessions")
    known = create_table(spark, warehouse, "known_events", EVENT_COLUMNS, ["seen_hour", "batch_id"])
    without_id = create_table(spark, warehouse, "events_without_id", NO_ID_COLUMNS, ["batch_id"])
    sessions = new_keyed_table(f"{warehouse.location}/sessions", SESSION_SCHEMA)
    events = stream_table(spark, source_dir, "event_feed", EVENT_SCHEMA, max_bytes)
    run_until_drained(session_writer(events, sessions, known, without_id, f"{warehouse.location}/checkpoint", unique_name("sessions"), gap_ms))
    return read_parts(spark, newest_or(spark, sessions))


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

HOURLY_ERRORS_SQL = f"""
SELECT flight_id, date_trunc('hour', event_time) AS hour_start, count(*) AS requests, count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors
FROM ({TIMED_RECORDS_SQL}) GROUP BY ALL
"""

SESSIONS_SQL = f"""
SELECT id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events, CAST(sum(value) AS BIGINT) AS value_sum FROM (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY ts_ms, value ROWS UNBOUNDED PRECEDING) AS number FROM (
    SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, value) <= {GAP_MS} THEN 0 ELSE 1 END AS starts
    FROM (SELECT DISTINCT id, value, ts_ms FROM event_feed WHERE id IS NOT NULL)))
GROUP BY id, number
"""
