import datetime as dt

from pyspark.sql import functions as F

from quayside.plans import events, metrics
from quayside.streaming import messages as streams


def test_decode_accounts_for_every_message(spark, data_root):
    source = f"{data_root}/odd"
    total = spark.read.parquet(metrics.messages_path(source)).count()
    failed = metrics.metric_decode_failures(spark, source).count()
    decoded = metrics.metric_event_time_parse(spark, source).count()
    assert failed + decoded == total
    summary = metrics.metric_decode_summary(spark, source).collect()
    assert sum(r.messages for r in summary) == total
    assert all(r.decoded + r.failed == r.messages for r in summary)
    assert sum(r.failed for r in summary) == failed


def test_encoded_payloads_decode_back_and_match_clean_binary(spark, data_root):
    source = f"{data_root}/sf0.001"
    enc = metrics.metric_avro_encode(spark, source)
    records = metrics.decoded_records(metrics.decoded_messages(spark, metrics.messages_path(source)))
    back = metrics.decode_binary(enc, "payload", metrics.REQUEST_METRIC_SCHEMA)
    assert back.where(~F.col("ok")).count() == 0
    joined = back.join(records.select("message_id", *[F.col(c).alias("o_" + c) for c in metrics.FIELDS]), "message_id")
    same = F.lit(True)
    for c in metrics.FIELDS:
        same = same & F.col(c).eqNullSafe(F.col("o_" + c))
    assert joined.where(~same).count() == 0
    msgs = metrics.read_messages(spark, metrics.messages_path(source)).withColumn("encoding", metrics.encoding_of("attributes"))
    pairs = enc.join(msgs.select("message_id", "data", "encoding"), "message_id").where(F.col("encoding") == "BINARY")
    clean = pairs.where(F.length("data") == F.length("payload"))
    assert clean.count() > 0 and clean.where(F.col("data") != F.col("payload")).count() == 0


def test_framed_payloads_decode_with_the_archive_reader(spark, data_root):
    source = f"{data_root}/sf0.001"
    framed = metrics.metric_framed_encode(spark, source)
    registry = metrics.load_registry(spark, metrics.registry_path(source))
    _, reader = registry.revision(2)
    back = metrics.decode_framed(framed, "payload", registry, reader)
    assert back.where(~F.col("ok")).count() == 0
    assert back.where(F.col("writer_revision") != 2).count() == 0


def test_archive_decode_and_quarantine_partition_the_archive(spark, data_root):
    source = f"{data_root}/odd"
    total = spark.read.parquet(metrics.archive_path(source)).count()
    good = metrics.metric_archive_decode(spark, source)
    bad = metrics.metric_archive_quarantine(spark, source)
    assert good.count() + bad.count() == total
    assert {r.reason for r in bad.collect()} <= {"no_header", "unknown_schema", "bad_record"}
    upgraded = metrics.metric_archive_upgrade(spark, source)
    assert upgraded.count() == good.count()
    rev1 = good.where("writer_revision = 1").select("archive_id")
    assert upgraded.join(rev1, "archive_id").where("created_at IS NOT NULL OR latency_ms <> -1").count() == 0


def _brute_prior_max(rows):
    best, out = None, {}
    for key, value in rows:
        out[key] = best
        best = value if best is None else max(best, value)
    return out


def test_metric_late_flags_match_brute_force(spark, data_root):
    source = f"{data_root}/sf0.001"
    flags = metrics.metric_late_flags(spark, source).collect()
    records = metrics.timed_records(metrics.decoded_messages(spark, metrics.messages_path(source)))
    ordered = sorted(records.select("message_id", "publish_time", "event_time").collect(),
                     key=lambda r: (r.publish_time, len(r.message_id.lstrip("0")), r.message_id.lstrip("0")))
    want = _brute_prior_max([(r.message_id, r.event_time) for r in ordered])
    times = {r.message_id: r.event_time for r in ordered}
    for f in flags:
        assert f.prior_max == want[f.message_id]
        late = want[f.message_id] is not None and times[f.message_id] < want[f.message_id] - dt.timedelta(seconds=20)
        assert f.late == late


def _rank_ok(values, q, got, tol=0.001):
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n + 1 for r in ranks)


def test_quantiles_within_rank_tolerance(spark, data_root):
    source = f"{data_root}/sf0.01"
    ev = events.read_events(spark, events.events_path(source))
    lateness = [max(0, (r.prior_max_ms or r.ts_ms) - r.ts_ms) for r in events.with_prior_max(ev).collect()]
    for r in events.event_disorder_quantiles(spark, source).collect():
        assert _rank_ok(lateness, r.quantile, r.lateness_ms)
    recs = metrics.timed_records(metrics.decoded_messages(spark, metrics.messages_path(source)))
    delays = [r.d for r in recs.select(metrics.millis_between("publish_time", "event_time").alias("d")).collect()]
    for r in metrics.metric_delay_quantiles(spark, source).collect():
        assert _rank_ok(delays, r.quantile, r.delay_ms)
