import random

import pytest
from pyspark.sql import functions as F

from avro_plain import METRIC_FIELDS, Bad, read_binary, read_json, write_binary
from quayside.functions.avro import RecordSchema, decode_binary, encode_binary, frame, resolve_fields
from quayside.functions.avro_json import decode_json
from quayside.plans.metrics import REQUEST_METRIC_SCHEMA as SCHEMA

# Golden payloads of the request-metric record, produced with the Avro library.
GOLDEN = [
    ("0472310446319003021A31373030303030303030303030", ("r1", "F1", 200, "1700000000000")),
    ("0472320446320100", ("r2", "F2", -1, None)),
    ("0004C3A9FEFFFFFF0F020278", ("", "é", 2147483647, "x")),
    ("047234044634FFFFFFFF0F00", ("r4", "F4", -2147483648, None)),
]


def _decode_hex(spark, hexes):
    df = spark.createDataFrame([(h,) for h in hexes], "h string").withColumn("data", F.unhex("h"))
    return decode_binary(df, "data", SCHEMA).collect()


def test_golden_payloads_decode(spark):
    rows = _decode_hex(spark, [h for h, _ in GOLDEN])
    for row, (_, want) in zip(rows, GOLDEN):
        assert row.ok
        assert (row.request_id, row.flight_id, row.status, row.created_at) == want


@pytest.mark.parametrize(
    "payload, ok",
    [("0472", False), ("0472320446320104", False), ("0472320446320100FFFF", True), ("", False), ("0472320446320102", False),
     ("03", False), ("047232044632FFFFFFFF7F00", False), ("047232044632FFFFFFFFFF00", False)],
)
def test_malformed_payloads(spark, payload, ok):
    (row,) = _decode_hex(spark, [payload])
    assert row.ok is ok
    if not ok:
        assert row.request_id is None and row.status is None


def test_encoding_matches_golden_bytes(spark):
    rows = [want for _, want in GOLDEN]
    df = spark.createDataFrame(rows, "request_id string, flight_id string, status int, created_at string")
    got = [r.p for r in df.select(F.hex(encode_binary(SCHEMA)).alias("p")).collect()]
    assert got == [h for h, _ in GOLDEN]


def test_framed_header(spark):
    df = spark.createDataFrame([GOLDEN[0][1]], "request_id string, flight_id string, status int, created_at string")
    got = df.select(F.hex(frame("4a20d40bf1056e85", encode_binary(SCHEMA))).alias("p")).first().p
    assert got == "C3014A20D40BF1056E85" + GOLDEN[0][0]


def test_random_records_round_trip_against_plain_python(spark):
    rnd = random.Random(7)
    alphabet = "ab€é\u0000\n\"\\ \U0001F600"
    records = []
    for _ in range(300):
        rec = {
            "request_id": "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 70))),
            "flight_id": "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 3))),
            "status": rnd.choice([0, -1, 1, 63, 64, -64, -65, 2**31 - 1, -(2**31), rnd.randint(-(2**31), 2**31 - 1)]),
            "created_at": rnd.choice([None, "", str(rnd.randint(0, 10**15))]),
        }
        records.append(rec)
    df = spark.createDataFrame([tuple(r.values()) for r in records], "request_id string, flight_id string, status int, created_at string")
    encoded = [bytes(r.p) for r in df.select(encode_binary(SCHEMA).alias("p")).collect()]
    assert encoded == [write_binary(r, METRIC_FIELDS) for r in records]
    back = decode_binary(spark.createDataFrame([(e,) for e in encoded], "data binary"), "data", SCHEMA).collect()
    for row, rec in zip(back, records):
        assert row.ok and (row.request_id, row.flight_id, row.status, row.created_at) == tuple(rec.values())


def test_encoding_matches_avro_library(spark):
    """Bytes from the Avro library on Spark's classpath equal the Spark expression's bytes."""
    jvm = spark.sparkContext._jvm
    schema_text = '{"type":"record","name":"M","fields":[{"name":"request_id","type":"string"},{"name":"flight_id","type":"string"},{"name":"status","type":"int"},{"name":"created_at","type":["null","string"],"default":null}]}'
    jschema = jvm.org.apache.avro.Schema.Parser().parse(schema_text)
    rows = [("r1", "F1", 200, "1700000000000"), ("", "é", -2147483648, None), ("x" * 300, "F", 2147483647, "")]
    expected = []
    for r in rows:
        rec = jvm.org.apache.avro.generic.GenericData.Record(jschema)
        for name, value in zip(["request_id", "flight_id", "status", "created_at"], r):
            rec.put(name, value)
        out = jvm.java.io.ByteArrayOutputStream()
        enc = jvm.org.apache.avro.io.EncoderFactory.get().binaryEncoder(out, None)
        jvm.org.apache.avro.generic.GenericDatumWriter(jschema).write(rec, enc)
        enc.flush()
        expected.append(bytes(out.toByteArray()))
    df = spark.createDataFrame(rows, "request_id string, flight_id string, status int, created_at string")
    assert [bytes(r.p) for r in df.select(encode_binary(SCHEMA).alias("p")).collect()] == expected


# Avro JSON texts, made up for the test, covering what the encoding accepts and rejects.
JSON_CASES = [
    ('{"request_id":"r1","flight_id":"F1","status":200,"created_at":{"string":"1700000000000"}}', True),
    ('{"status":1,"created_at":null,"flight_id":"F1","request_id":"x","extra":[1]}', True),
    ('{"request_id":"r1","flight_id":"F1","status":200,"created_at":"17"}', False),
    ('{"request_id":"r1","flight_id":"F1","status":200}', False),
    ('{"request_id":"r1","flight_id":"F1","status":"1","created_at":null}', False),
    ('{"request_id":5,"flight_id":"F1","status":1,"created_at":null}', False),
    ('{"request_id":"r1","flight_id":"F1","status":1.0,"created_at":null}', False),
    ('{"request_id":"r1","flight_id":"F1","status":2147483648,"created_at":null}', False),
    ('{"request_id":"r1","flight_id":"F1","status":1,"created_at":{"string":"1","x":1}}', False),
    ('{"request_id":"r1","flight_id":"F1","status":1,"created_at":{"string":null}}', False),
    ('[1,2]', False),
    ('{"request_id":"r1","flight_id":"F1","st', False),
    (None, False),
]


def test_json_strictness(spark):
    df = spark.createDataFrame([(t,) for t, _ in JSON_CASES], "t string")
    rows = decode_json(df, "t", SCHEMA).collect()
    for row, (text, ok) in zip(rows, JSON_CASES):
        assert bool(row.ok) is ok, text
        if ok:
            want = read_json(text, METRIC_FIELDS)
            assert row.request_id == want["request_id"].decode() and row.status == want["status"]


def test_schema_resolution_by_name():
    old = RecordSchema.from_json('{"type":"record","name":"R","fields":[{"name":"a","type":"string"}]}')
    new = RecordSchema.from_json(
        '{"type":"record","name":"R","fields":[{"name":"a","type":"string"},{"name":"b","type":"int","default":-1}]}'
    )
    strict = RecordSchema.from_json(
        '{"type":"record","name":"R","fields":[{"name":"a","type":"string"},{"name":"c","type":"int"}]}'
    )
    assert set(resolve_fields(old, new, {"a": F.lit("x")})) == {"a", "b"}
    assert resolve_fields(old, strict, {"a": F.lit("x")}) is None


def test_real_payloads_against_plain_python(spark, data_root):
    """Every stored payload of the small tables decodes as the plain-Python reader says."""
    from quayside.plans.metrics import decoded_messages, messages_path

    for folder in ("sf0.001", "odd"):
        decoded = decoded_messages(spark, messages_path(f"{data_root}/{folder}"))
        for row in decoded.select("encoding", "data", "ok", "request_id", "flight_id", "status", "created_at").collect():
            data = bytes(row.data)
            try:
                if row.encoding == "BINARY":
                    want = read_binary(data, METRIC_FIELDS)
                elif row.encoding == "JSON":
                    want = read_json(data.decode("utf-8"), METRIC_FIELDS)
                else:
                    want = None
            except (Bad, UnicodeDecodeError):
                want = None
            assert bool(row.ok) == (want is not None), data
            if want is not None:
                assert row.status == want["status"]
                assert (row.created_at is None) == (want["created_at"] is None)


def test_json_followed_by_anything_does_not_decode(spark):
    """Invented payloads, all but the first two deliberately broken after or inside their record."""
    from quayside.functions.avro import AvroField, RecordSchema
    from quayside.functions.avro_json import decode_json

    schema = RecordSchema("Point", (AvroField("x", "int"),))
    good = b'{"x": 1}'
    payloads = [good, b" " + good + b"\n", good + b" x", good + b"]", good + b"}", good + b", " + good, good + good, good + b"\xff", b'{"x": 1, "y": "\xff"}']
    rows = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i int, raw binary").selectExpr("i", "cast(raw as string) as text")
    ok = {r.i: r.ok for r in decode_json(rows, "text", schema).collect()}
    assert [ok[i] for i in range(len(payloads))] == [True, True] + [False] * 7
