"""Request-metric messages and archives: decoding, quarantine, encoding, event time.

A request metric is a flat Avro record.  Messages carry it as Avro binary or
Avro JSON, as the message's encoding attribute says; the archive keeps it as
framed single-object records that name their writer schema by fingerprint,
written under several schema revisions.

Every job here is a column-expression pipeline: decoding runs in the JVM with
no Python on the rows, and the only aggregates are per-group counts and
approximate quantiles, which Spark pre-aggregates before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.avro import (
    FRAME_HEADER_BYTES,
    FRAME_MARKER_HEX,
    RecordSchema,
    decode_binary,
    encode_binary,
    frame,
    resolve_fields,
)
from quayside.functions.avro_json import decode_json
from quayside.functions.values import digits_order_key, epoch_millis_time, millis_between
from quayside.operators.arrival import prior_max
from quayside.operators.latest import drop_copies
from quayside.operators.parallelism import spread
from quayside.plans.lake import append, create_table, run_warehouse
from quayside.session import stored
from quayside.sources.messages import BINARY, JSON, encoding_of, read_messages

# The request-metric record that messages carry: its field names and Avro types.
REQUEST_METRIC_SCHEMA = RecordSchema.from_json(
    """{"type": "record", "name": "RequestMetric", "fields": [
        {"name": "request_id", "type": "string"},
        {"name": "flight_id", "type": "string"},
        {"name": "status", "type": "int"},
        {"name": "created_at", "type": ["null", "string"], "default": null}]}"""
)
FIELDS = REQUEST_METRIC_SCHEMA.names

# Reasons a message or archived record is set aside.
REASON_ENCODING = "encoding"
REASON_PAYLOAD = "payload"
REASON_NO_HEADER = "no_header"
REASON_UNKNOWN_SCHEMA = "unknown_schema"
REASON_BAD_RECORD = "bad_record"

# The schema revision that readers of the archive use unless told otherwise.
CURRENT_REVISION = 2
# Allowed delay behind the latest event time before a metric counts as late.
LATE_BOUND = "20 seconds"
LATE_BOUND_MS = 20_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Accuracy of approximate quantiles: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def messages_path(source_dir: str) -> str:
    return f"{source_dir}/metric_messages.parquet"


def archive_path(source_dir: str) -> str:
    return f"{source_dir}/metric_archive.parquet"


def registry_path(source_dir: str) -> str:
    return f"{source_dir}/schema_registry.parquet"


# ---------------------------------------------------------------------------
# Message decoding


def decode_messages(df: DataFrame, schema: RecordSchema = REQUEST_METRIC_SCHEMA) -> DataFrame:
    """Decode each message by its encoding attribute (compared exactly).

    Adds ``ok``, ``reason`` (``encoding`` for a missing or unknown attribute,
    ``payload`` when the chosen decoding fails, null when decoded) and the
    record's fields.  Each decoder only sees the payloads meant for it.
    """
    enc = encoding_of("attributes") if "encoding" not in df.columns else F.col("encoding")
    df = df.withColumn("_enc", enc)
    df = df.withColumn("_bin", F.when(F.col("_enc") == F.lit(BINARY), F.col("data")))
    df = df.withColumn("_txt", F.when(F.col("_enc") == F.lit(JSON), F.col("data")))
    df = decode_binary(df, "_bin", schema, prefix="_b_")
    df = decode_json(df, "_txt", schema, prefix="_j_")
    is_bin = F.coalesce(F.col("_enc") == F.lit(BINARY), F.lit(False))
    is_json = F.coalesce(F.col("_enc") == F.lit(JSON), F.lit(False))
    ok = F.when(is_bin, F.col("_b_ok")).when(is_json, F.col("_j_ok")).otherwise(F.lit(False))
    reason = F.when(~(is_bin | is_json), F.lit(REASON_ENCODING)).when(~ok, F.lit(REASON_PAYLOAD))
    values = {n: F.when(is_bin, F.col(f"_b_{n}")).when(is_json, F.col(f"_j_{n}")) for n in schema.names}
    df = df.withColumns({"ok": ok, "reason": reason, **values})
    temp = ["_enc", "_bin", "_txt", "_b_ok", "_b_end", "_j_ok"] + [f"_b_{n}" for n in schema.names] + [f"_j_{n}" for n in schema.names]
    return df.drop(*temp)


def decoded_messages(spark: SparkSession, path: str) -> DataFrame:
    """Every stored message with its decoding outcome and encoding attribute."""
    msgs = spread(read_messages(spark, path))
    return decode_messages(msgs.withColumn("encoding", encoding_of("attributes")))


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Rows that decoded, with the record fields."""
    return decoded.where(F.col("ok")).select("message_id", "publish_time", *FIELDS)


def failed_messages(decoded: DataFrame) -> DataFrame:
    """Rows that did not decode, with the reason and the payload unchanged."""
    return decoded.where(~F.col("ok")).select("message_id", "publish_time", "encoding", "reason", "data")


def decode_summary(decoded: DataFrame) -> DataFrame:
    """Messages, decoded records and failures per encoding attribute value."""
    return decoded.groupBy("encoding").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("ok"), 1)).alias("decoded"),
        F.count(F.when(~F.col("ok"), 1)).alias("failed"),
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``event_time`` read from ``created_at`` as epoch milliseconds; null when it does not parse."""
    return records.withColumn("event_time", epoch_millis_time("created_at"))


def arrival_order(message_id: str = "message_id") -> list[Column]:
    """Messages arrive in order of publish time, then message id read as a number."""
    key = digits_order_key(message_id)
    return [F.col("publish_time"), key["digits"], key["text"]]


def timed_records(decoded: DataFrame) -> DataFrame:
    """Decoded records whose ``created_at`` parses, one per message id."""
    records = with_event_time(decoded_records(decoded)).where(F.col("event_time").isNotNull())
    return drop_copies(records, "message_id")


def late_flags(records: DataFrame, bound_ms: int = LATE_BOUND_MS, arrivals: DataFrame | None = None) -> DataFrame:
    """Flag records whose event time is more than ``bound_ms`` behind the latest earlier event time.

    Arrival is publish time then message id; the running maximum comes from
    ``prior_max`` in blocks of arrival order, so no single task sees every row.
    The number of blocks follows the size of ``arrivals`` (by default the
    records), such as the raw messages, which are cheaper to count than decoded
    records.
    """
    rows = None if arrivals is None else arrivals.count()
    flagged = prior_max(records, "event_time", arrival_order(), rows=rows)
    late = F.coalesce(F.col("event_time") < F.col("prior_max") - F.expr(f"INTERVAL {bound_ms} MILLISECONDS"), F.lit(False))
    return flagged.select("message_id", "event_time", "prior_max", late.alias("late"))


def quantile_rows(df: DataFrame, value: str, out: str, quantiles=QUANTILES) -> DataFrame:
    """One row per quantile: an approximate quantile with rank error at most rows / ``QUANTILE_ACCURACY``."""
    agg = df.agg(F.percentile_approx(value, list(quantiles), QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("_q").alias(out))
    return agg.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col(out).cast("long"))


# ---------------------------------------------------------------------------
# Encoding


def encoded_record(schema: RecordSchema = REQUEST_METRIC_SCHEMA) -> Column:
    """Bare Avro binary payload of the record held in the columns named by its fields."""
    return encode_binary(schema)


# ---------------------------------------------------------------------------
# Framed archive records


@dataclass(frozen=True)
class Registry:
    """Writer schemas by fingerprint (16 upper-case hex digits)."""

    by_fingerprint: dict[str, tuple[int, RecordSchema]]

    def revision(self, number: int) -> tuple[str, RecordSchema]:
        for fp, (rev, schema) in self.by_fingerprint.items():
            if rev == number:
                return fp, schema
        raise KeyError(f"no schema revision {number}")

    @property
    def newest(self) -> int:
        return max(rev for rev, _ in self.by_fingerprint.values())


def load_registry(spark: SparkSession, path: str, max_schemas: int = 10_000) -> Registry:
    """Collect the schema registry: a few rows of schema text, checked against ``max_schemas``."""
    rows = spark.read.parquet(path).select("fingerprint", "revision", "schema_json").limit(max_schemas + 1).collect()
    if len(rows) > max_schemas:
        raise ValueError("schema registry larger than expected")
    return Registry({r["fingerprint"].upper(): (int(r["revision"]), RecordSchema.from_json(r["schema_json"])) for r in rows})


def decode_framed(df: DataFrame, payload: str, registry: Registry, reader: RecordSchema) -> DataFrame:
    """Decode framed records under their writer schema and read them into ``reader`` by field name.

    Adds ``writer_revision``, ``ok``, ``reason`` (``no_header``,
    ``unknown_schema`` or ``bad_record``, checked in that order) and the
    reader's fields; bytes after a record are ignored.
    """
    p = F.col(payload)
    header_ok = (F.length(p) >= FRAME_HEADER_BYTES) & (p.substr(1, 2) == F.unhex(F.lit(FRAME_MARKER_HEX)))
    df = df.withColumn("_fp", F.when(header_ok, F.hex(p.substr(3, 8))))
    df = df.withColumn("_body", p.substr(F.lit(FRAME_HEADER_BYTES + 1), F.length(p)))
    revision = F.lit(None).cast("int")
    ok = F.lit(False)
    values: dict[str, Column] = {f.name: F.lit(None).cast(f.spark_type) for f in reader.fields}
    temp = ["_fp", "_body"]
    for i, (fp, (rev, writer)) in enumerate(sorted(registry.by_fingerprint.items())):
        mine = F.col("_fp") == F.lit(fp)
        df = df.withColumn(f"_in{i}", F.when(mine, F.col("_body")))
        df = decode_binary(df, f"_in{i}", writer, prefix=f"_w{i}_")
        resolved = resolve_fields(writer, reader, {n: F.col(f"_w{i}_{n}") for n in writer.names})
        usable = F.col(f"_w{i}_ok") if resolved is not None else F.lit(False)
        revision = F.when(mine, F.lit(rev)).otherwise(revision)
        ok = F.when(mine, usable).otherwise(ok)
        if resolved is not None:
            values = {n: F.when(mine, resolved[n]).otherwise(values[n]) for n in values}
        temp += [f"_in{i}", f"_w{i}_ok", f"_w{i}_end"] + [f"_w{i}_{n}" for n in writer.names]
    df = df.withColumn("writer_revision", revision).withColumn("ok", F.coalesce(ok, F.lit(False)))
    reason = (
        F.when(~header_ok, F.lit(REASON_NO_HEADER))
        .when(F.col("writer_revision").isNull(), F.lit(REASON_UNKNOWN_SCHEMA))
        .when(~F.col("ok"), F.lit(REASON_BAD_RECORD))
    )
    df = df.withColumn("reason", reason)
    df = df.withColumns({n: F.when(F.col("ok"), c) for n, c in values.items()})
    return df.drop(*temp)


def decoded_archive(spark: SparkSession, source_dir: str, reader_revision: int | None = CURRENT_REVISION) -> DataFrame:
    registry = load_registry(spark, registry_path(source_dir))
    _, reader = registry.revision(reader_revision if reader_revision is not None else registry.newest)
    archive = spread(spark.read.parquet(archive_path(source_dir)))
    return decode_framed(archive, "payload", registry, reader), reader


# ---------------------------------------------------------------------------
# Runs over a source folder


def _decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return decoded_messages(spark, messages_path(source_dir))


def _decode_one(spark: SparkSession, source_dir: str, encoding: str) -> DataFrame:
    msgs = spread(read_messages(spark, messages_path(source_dir))).withColumn("encoding", encoding_of("attributes"))
    picked = msgs.where(F.col("encoding") == F.lit(encoding)).select("message_id", "encoding", "data")
    return decode_messages(picked).select("message_id", "ok", *FIELDS)


def metric_avro_binary_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages marked BINARY, decoded from headerless Avro binary, with an ``ok`` flag."""
    return _decode_one(spark, source_dir, BINARY)


def metric_avro_json_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages marked JSON, decoded from Avro JSON as strictly as the encoding demands."""
    return _decode_one(spark, source_dir, JSON)


def metric_decode_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the reason; decoded rows are stored apart."""
    wh = run_warehouse(spark, "decode_failures")
    decoded_t = create_table(
        spark, wh, "metric_records",
        (("message_id", "string"), ("publish_time", "timestamp"), ("request_id", "string"),
         ("flight_id", "string"), ("status", "int"), ("created_at", "string")),
    )
    failed_t = create_table(
        spark, wh, "metric_quarantine",
        (("message_id", "string"), ("publish_time", "timestamp"), ("encoding", "string"),
         ("reason", "string"), ("data", "binary")),
    )
    # Both tables come from one decode, which is written for them.
    decoded = stored(_decoded(spark, source_dir), "decoded_messages")
    append(decoded_records(decoded), decoded_t)
    append(failed_messages(decoded), failed_t)
    return spark.table(failed_t)


def metric_decode_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages, decoded records and failures per encoding attribute value."""
    return decode_summary(_decoded(spark, source_dir))


def metric_event_time_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each decoded record's ``created_at`` read as epoch milliseconds, or null."""
    records = with_event_time(decoded_records(_decoded(spark, source_dir)))
    return records.select("message_id", "created_at", "event_time")


def metric_avro_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded records exported as bare Avro binary payloads."""
    records = decoded_records(_decoded(spark, source_dir))
    return records.select("message_id", encoded_record().alias("payload"))


def metric_framed_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded records exported as framed Avro records naming the current writer schema."""
    registry = load_registry(spark, registry_path(source_dir))
    fp, _ = registry.revision(CURRENT_REVISION)
    records = decoded_records(_decoded(spark, source_dir))
    return records.select("message_id", frame(fp, encoded_record()).alias("payload"))


def metric_redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per broker message id: redelivered copies dropped, publisher retries kept."""
    msgs = read_messages(spark, messages_path(source_dir))
    unique = drop_copies(msgs.select("message_id", "publish_time", "ordering_key", encoding_of("attributes").alias("encoding"), "data"), "message_id")
    return unique


def metric_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of publish time minus event time, in milliseconds."""
    records = timed_records(_decoded(spark, source_dir))
    delays = records.select(millis_between("publish_time", "event_time").alias("delay_ms"))
    return quantile_rows(delays, "delay_ms", "delay_ms")


def metric_late_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records more than 20 seconds behind the latest event time received before them."""
    raw = read_messages(spark, messages_path(source_dir))
    return late_flags(timed_records(_decoded(spark, source_dir)), arrivals=raw)


def metric_archive_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived framed records read into the current schema revision, with the writer's revision.

    Payloads that do not decode are written to a quarantine table with the reason.
    """
    wh = run_warehouse(spark, "archive_decode")
    decoded, reader = decoded_archive(spark, source_dir, CURRENT_REVISION)
    decoded = stored(decoded, "decoded_archive")
    failed = decoded.where(~F.col("ok")).select("archive_id", "reason", "payload")
    append(failed, create_table(spark, wh, "archive_quarantine", failed.dtypes))
    return decoded.where(F.col("ok")).select("archive_id", "writer_revision", *reader.names)


def metric_archive_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived records read into the newest schema revision, missing fields from defaults."""
    decoded, reader = decoded_archive(spark, source_dir, None)
    return decoded.where(F.col("ok")).select("archive_id", *reader.names)


def metric_archive_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archived payloads that cannot be decoded, with the reason."""
    decoded, _ = decoded_archive(spark, source_dir, CURRENT_REVISION)
    return decoded.where(~F.col("ok")).select("archive_id", "reason")


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.
#
# The statements decode payloads byte by byte from their hex text, following
# the Avro rules directly; they share nothing with the Spark expressions above.


def _sql_byte(offset: str) -> str:
    """Byte at a 0-based offset of the payload hex ``_h``, null past the end."""
    o = f"CAST({offset} AS BIGINT)"
    return f"(CASE WHEN {o} * 2 + 2 <= length(_h) THEN ('0x' || substr(_h, {o} * 2 + 1, 2))::INTEGER END)"


def _sql_varint(src: str, pos: str, tag: str, max_bytes: int) -> str:
    """Add {tag}_n (bytes used, null when the varint does not end in time) and {tag}_v (its value)."""
    ends = " ".join(f"WHEN {_sql_byte(f'{pos} + {i}')} < 128 THEN {i + 1}" for i in range(max_bytes))
    s1 = f"SELECT *, CASE {ends} END AS {tag}_n FROM ({src})"
    terms = " + ".join(
        f"(CASE WHEN {i} < {tag}_n THEN (({_sql_byte(f'{pos} + {i}')} & 127)::HUGEINT << {7 * i}) ELSE 0 END)"
        for i in range(max_bytes)
    )
    s2 = f"SELECT *, ({terms}) AS {tag}_r FROM ({s1})"
    return f"SELECT *, xor({tag}_r >> 1, -({tag}_r & 1)) AS {tag}_v FROM ({s2})"


def _sql_string(src: str, pos: str, ok: str, tag: str, out: str, new_pos: str, new_ok: str) -> str:
    s = _sql_varint(src, pos, tag, 10)
    fits = f"({ok} AND {tag}_n IS NOT NULL AND {tag}_v >= 0 AND {pos} + {tag}_n + {tag}_v <= length(_h) // 2)"
    value = f"try(decode(unhex(substr(_h, CAST({pos} + {tag}_n AS BIGINT) * 2 + 1, CAST({tag}_v AS BIGINT) * 2))))"
    return (
        f"SELECT *, {fits} AS {new_ok}, CASE WHEN {fits} THEN {value} END AS {out}, "
        f"CASE WHEN {fits} THEN CAST({pos} + {tag}_n + {tag}_v AS BIGINT) ELSE {pos} END AS {new_pos} FROM ({s})"
    )


def _sql_int(src: str, pos: str, ok: str, tag: str, out: str, new_pos: str, new_ok: str) -> str:
    s = _sql_varint(src, pos, tag, 5)
    fits = f"({ok} AND {tag}_n IS NOT NULL AND {tag}_v BETWEEN -2147483648 AND 2147483647)"
    return (
        f"SELECT *, {fits} AS {new_ok}, CASE WHEN {fits} THEN CAST({tag}_v AS INTEGER) END AS {out}, "
        f"CASE WHEN {fits} THEN {pos} + {tag}_n ELSE {pos} END AS {new_pos} FROM ({s})"
    )


def avro_binary_sql(source: str, blob: str, keep: list[str]) -> str:
    """DuckDB statement: ``keep`` columns of ``source``, then ok and the request-metric fields of ``blob``."""
    s = f"SELECT *, hex({blob}) AS _h, 0::BIGINT AS p0, ({blob}) IS NOT NULL AS ok0 FROM ({source})"
    s = _sql_string(s, "p0", "ok0", "a", "v_request_id", "p1", "ok1")
    s = _sql_string(s, "p1", "ok1", "b", "v_flight_id", "p2", "ok2")
    s = _sql_int(s, "p2", "ok2", "c", "v_status", "p3", "ok3")
    s = _sql_varint(s, "p3", "u", 5)
    s = (
        f"SELECT *, (ok3 AND u_n IS NOT NULL AND u_v IN (0, 1)) AS ok4, u_v = 0 AS u_null, "
        f"CASE WHEN u_n IS NOT NULL THEN p3 + u_n ELSE p3 END AS p4 FROM ({s})"
    )
    s = _sql_string(s, "p4", "(ok4 AND NOT u_null)", "d", "v_created_at", "p5", "ok5")
    ok = "COALESCE(ok4 AND (u_null OR ok5), false)"
    cols = ", ".join(keep)
    fields = ", ".join(f"CASE WHEN {ok} THEN v_{n} END AS {n}" for n in FIELDS)
    return f"SELECT {cols}, {ok} AS ok, {fields} FROM ({s})"


def avro_json_sql(source: str, text: str, keep: list[str]) -> str:
    """DuckDB statement: ``keep`` columns, then ok and the fields of the strict Avro JSON in ``text``."""
    t = "_valid_json"
    ok = (
        f"COALESCE({t} IS NOT NULL AND json_type({t}) = 'OBJECT'"
        f" AND json_type({t}, '$.request_id') = 'VARCHAR'"
        f" AND json_type({t}, '$.flight_id') = 'VARCHAR'"
        f" AND json_type({t}, '$.status') IN ('BIGINT', 'UBIGINT')"
        f" AND TRY_CAST(json_extract({t}, '$.status') AS HUGEINT) BETWEEN -2147483648 AND 2147483647"
        f" AND (json_type({t}, '$.created_at') = 'NULL'"
        f"      OR (json_type({t}, '$.created_at') = 'OBJECT'"
        f"          AND json_keys({t}, '$.created_at') = ['string']"
        f"          AND json_type({t}, '$.created_at.string') = 'VARCHAR')), false)"
    )
    values = {
        "request_id": f"json_extract_string({t}, '$.request_id')",
        "flight_id": f"json_extract_string({t}, '$.flight_id')",
        "status": f"CAST(json_extract({t}, '$.status') AS INTEGER)",
        "created_at": f"json_extract_string({t}, '$.created_at.string')",
    }
    fields = ", ".join(f"CASE WHEN ok THEN {values[n]} END AS {n}" for n in FIELDS)
    cols = ", ".join(keep)
    valid = f"SELECT *, CASE WHEN json_valid({text}) THEN {text} END AS {t} FROM ({source})"
    return f"SELECT {cols}, ok, {fields} FROM (SELECT *, {ok} AS ok FROM ({valid}))"


MESSAGES_WITH_ENCODING_SQL = """
SELECT message_id, publish_time, ordering_key, attributes['googclient_schemaencoding'] AS encoding, data
FROM metric_messages
"""

_KEEP = ["message_id", "publish_time", "encoding", "data"]
_BINARY = avro_binary_sql(
    f"SELECT * FROM ({MESSAGES_WITH_ENCODING_SQL}) WHERE encoding = 'BINARY'", "data", _KEEP
)
_JSON = avro_json_sql(
    f"SELECT *, try(decode(data)) AS _text FROM ({MESSAGES_WITH_ENCODING_SQL}) WHERE encoding = 'JSON'", "_text", _KEEP
)
_FIELDS = ", ".join(FIELDS)

DECODED_MESSAGES_SQL = f"""
SELECT *, CASE WHEN encoding IS NULL OR encoding NOT IN ('BINARY', 'JSON') THEN 'encoding'
               WHEN NOT ok THEN 'payload' END AS reason
FROM ({_BINARY}
      UNION ALL {_JSON}
      UNION ALL SELECT message_id, publish_time, encoding, data, false AS ok,
                       NULL::VARCHAR, NULL::VARCHAR, NULL::INTEGER, NULL::VARCHAR
                FROM ({MESSAGES_WITH_ENCODING_SQL})
                WHERE encoding IS NULL OR encoding NOT IN ('BINARY', 'JSON'))
"""

BINARY_DECODE_SQL = f"SELECT message_id, ok, {_FIELDS} FROM ({DECODED_MESSAGES_SQL}) WHERE encoding = 'BINARY'"
JSON_DECODE_SQL = f"SELECT message_id, ok, {_FIELDS} FROM ({DECODED_MESSAGES_SQL}) WHERE encoding = 'JSON'"
DECODE_FAILURES_SQL = f"""
SELECT message_id, publish_time, encoding, reason, data FROM ({DECODED_MESSAGES_SQL}) WHERE NOT ok
"""
DECODE_SUMMARY_SQL = f"""
SELECT encoding, count(*) AS messages, count(*) FILTER (WHERE ok) AS decoded, count(*) FILTER (WHERE NOT ok) AS failed
FROM ({DECODED_MESSAGES_SQL}) GROUP BY encoding
"""
DECODED_RECORDS_SQL = f"SELECT message_id, {_FIELDS} FROM ({DECODED_MESSAGES_SQL}) WHERE ok"

EVENT_TIME_SQL = """
CASE WHEN regexp_full_match(created_at, '[+-]?[0-9]+')
          AND TRY_CAST(created_at AS HUGEINT) BETWEEN -9223372036854775 AND 9223372036854775
     THEN make_timestamp(CAST(created_at AS BIGINT) * 1000) END
"""
EVENT_TIMES_SQL = f"SELECT message_id, created_at, {EVENT_TIME_SQL} AS event_time FROM ({DECODED_MESSAGES_SQL}) WHERE ok"

TIMED_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY message_id) AS copy
  FROM (SELECT message_id, publish_time, {_FIELDS}, {EVENT_TIME_SQL} AS event_time
        FROM ({DECODED_MESSAGES_SQL}) WHERE ok))
WHERE copy = 1 AND event_time IS NOT NULL
"""

LATE_METRICS_SQL = f"""
SELECT message_id, event_time, prior_max,
       COALESCE(event_time < prior_max - INTERVAL 20 SECOND, false) AS late
FROM (SELECT message_id, event_time,
             max(event_time) OVER (ORDER BY publish_time, length(ltrim(message_id, '0')), ltrim(message_id, '0')
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM ({TIMED_RECORDS_SQL}))
"""

LATEST_PER_FLIGHT_SQL = f"""
SELECT flight_id, request_id, status, created_at, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id
             ORDER BY event_time DESC, publish_time DESC,
                      length(ltrim(message_id, '0')) DESC, ltrim(message_id, '0') DESC) AS pick
  FROM ({TIMED_RECORDS_SQL}))
WHERE pick = 1
"""

FLIGHT_BUCKETS_SQL = f"""
SELECT flight_id, h AS hash, h - h % 536870912 AS bucket_lo, records FROM (
  SELECT flight_id, CAST(('0x' || substring(md5(flight_id), 1, 8)) AS BIGINT) AS h, count(*) AS records
  FROM ({TIMED_RECORDS_SQL}) GROUP BY flight_id)
"""

DISTINCT_MESSAGES_SQL = f"SELECT DISTINCT * FROM ({MESSAGES_WITH_ENCODING_SQL})"
LANDED_MESSAGES_SQL = f"SELECT message_id, publish_time, encoding, data FROM ({MESSAGES_WITH_ENCODING_SQL})"
