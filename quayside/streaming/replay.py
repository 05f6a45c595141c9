"""A second try for quarantined messages of the per-flight table.

Some messages were set aside only because they name the wrong encoding, or because
their JSON is ordinary JSON instead of Avro's.  Their records are recovered and
upserted by the table's usual rule, so an older record never displaces a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.avro import decode_binary
from quayside.functions.avro_json import decode_json
from quayside.operators.latest import drop_copies
from quayside.operators.parallelism import spread
from quayside.plans.lake import overwrite_partitions
from quayside.plans.metrics import FIELDS, REQUEST_METRIC_SCHEMA, with_event_time
from quayside.session import stored
from quayside.sources.messages import BINARY, JSON
from quayside.streaming.messages import FLIGHT_COLUMNS, REASON_EVENT_TIME, FlightTables, run_flight_upsert

#: The batch of the change table that holds recovered records; stream batches count from 0.
REPLAY_BATCH = -1


def recover(messages: DataFrame) -> DataFrame:
    """Read each payload as JSON, plain JSON included, or else as Avro binary, whatever its encoding attribute says.

    Adds the record's fields and ``encoding``, as which it was read; null if neither works.
    """
    read = decode_binary(decode_json(messages, "data", REQUEST_METRIC_SCHEMA, "_j_", plain=True), "data", REQUEST_METRIC_SCHEMA, "_b_")
    encoding = F.when(F.col("_j_ok"), JSON).when(F.col("_b_ok"), BINARY)
    values = {name: F.when(F.col("_j_ok"), F.col(f"_j_{name}")).otherwise(F.col(f"_b_{name}")) for name in FIELDS}
    return read.withColumns({"encoding": encoding, **values}).select("message_id", "publish_time", "encoding", *FIELDS)


def replay_quarantine(spark: SparkSession, tables: FlightTables) -> DataFrame:
    """Recover quarantined messages, each message id once, and upsert their records into the per-flight table.

    Recovered records form one batch of their own, so a second replay changes nothing.
    """
    failed = spark.table(tables.quarantine).where(F.col("reason") != REASON_EVENT_TIME)
    messages = drop_copies(failed.select("message_id", "publish_time", "data"), "message_id")
    recovered = stored(recover(spread(messages)).where("encoding is not null"), "recovered-messages")
    timed = with_event_time(recovered).where("event_time is not null").withColumn("batch_id", F.lit(REPLAY_BATCH).cast("long"))
    overwrite_partitions(spark, timed.select(*[c for c, _ in FLIGHT_COLUMNS], "batch_id"), tables.changes)
    return recovered.select("message_id", "encoding", *FIELDS)


def still_quarantined(spark: SparkSession, tables: FlightTables, recovered: DataFrame) -> DataFrame:
    """Quarantined messages, with their reason, that a replay did not recover."""
    return spark.table(tables.quarantine).join(recovered.select("message_id"), "message_id", "left_anti")


def metric_quarantine_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages recovered from the quarantine of the per-flight upsert, which then also hold in its table."""
    return replay_quarantine(spark, run_flight_upsert(spark, source_dir, "metric_quarantine_replay"))
