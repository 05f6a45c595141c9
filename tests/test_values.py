import datetime as dt
from decimal import Decimal


from quayside.functions.formats import booking_json_line, event_line, row_line
from quayside.functions.hashing import equal_bucket_lo, key_hash
from quayside.functions.values import parse_epoch_millis, rescale, truncate_millis, utc_date
from quayside.session import scoped_conf


def test_rescale_rounds_half_away_from_zero(spark):
    rows = [(Decimal("60000.00"),), (Decimal("60000.49"),), (Decimal("60000.50"),), (Decimal("-2.50"),), (None,)]
    df = spark.createDataFrame(rows, "a decimal(12,2)").select(rescale("a").alias("r"))
    assert [r.r for r in df.collect()] == [Decimal("60000"), Decimal("60000"), Decimal("60001"), Decimal("-3"), None]
    assert df.schema["r"].dataType.simpleString() == "decimal(20,0)"


def test_truncate_millis_keeps_wall_clock_and_type(spark):
    rows = [(dt.datetime(2025, 3, 9, 2, 30, 0, 900),), (dt.datetime(2025, 3, 9, 2, 30, 0, 123999),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    with scoped_conf(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        out = df.select(truncate_millis("t").alias("c"))
        got = [r.c for r in out.collect()]
    assert out.schema["c"].dataType.simpleString() == "timestamp_ntz"
    assert got == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 30, 0, 123000), None]


def test_parse_epoch_millis_accepts_only_signed_digits(spark):
    texts = ["1700000000000", "+7", "-5", None, "", "x", "1.5", " 12 ", "12\n", "99999999999999999999", "9223372036854776"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_epoch_millis("t").alias("v")).collect()]
    assert got == [1700000000000, 7, -5, None, None, None, None, None, None, None, None]


def test_utc_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    with scoped_conf(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2025, 3, 1)


def test_event_line_matches_printed_form(spark):
    rows = [("A", 100, 1699999995000), (None, -1, -20)]
    df = spark.createDataFrame(rows, "id string, value int, ts bigint")
    got = [r.l for r in df.select(event_line("id", "value", "ts").alias("l")).collect()]
    assert got == ["MyEvent{id='A', value=100, timestamp=1699999995000}", "MyEvent{id='null', value=-1, timestamp=-20}"]


def test_booking_json_line_and_row_line(spark):
    rows = [('a"é', dt.datetime(2024, 1, 2, 3, 4, 5, 6), Decimal("12")), (None, None, None)]
    df = spark.createDataFrame(rows, "r string, d timestamp_ntz, a decimal(20,0)")
    got = [x.l for x in df.select(booking_json_line("r", "d", "a").alias("l")).collect()]
    assert got == [
        '{"book_ref":"a\\"é","book_date":"2024-01-02 03:04:05.000006","total_amount":12}',
        '{"book_ref":null,"book_date":null,"total_amount":null}',
    ]
    lines = [x.l for x in df.select(row_line("r", "a").alias("l")).collect()]
    assert lines == ['+I[a"é, 12]', "+I[null, null]"]


def test_key_hash_and_bucket(spark):
    import hashlib

    keys = ["00012345", "abc ", "é", ""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(key_hash("k").alias("h"), equal_bucket_lo(key_hash("k"), 8).alias("b")).collect()
    for k, r in zip(keys, got):
        h = int(hashlib.md5(k.encode("utf-8")).hexdigest()[:8], 16)
        assert (r.h, r.b) == (h, h - h % 536870912)
