"""Event-feed jobs in arrival order: lateness flags, re-send removal, disorder quantiles.

``seq`` is the arrival order and ``ts_ms`` the event time in epoch
milliseconds.  A row is late when its event time lies more than the
out-of-orderness bound behind the greatest event time that arrived before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.arrival import prior_max
from quayside.plans.metrics import quantile_rows

# Out-of-orderness bound of the event stream, and the wider bound used elsewhere.
DELAY_MS = 3000
WIDE_DELAY_MS = 20000

EVENT_SCHEMA = "seq bigint, id string, value int, ts_ms bigint"


def events_path(source_dir: str) -> str:
    return f"{source_dir}/event_feed.parquet"


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def with_prior_max(events: DataFrame) -> DataFrame:
    """Add ``prior_max_ms``, the greatest ``ts_ms`` among rows with a smaller ``seq``."""
    return prior_max(events, "ts_ms", ["seq"], out="prior_max_ms")


def late_events(events: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Every event with ``prior_max_ms`` and ``late`` (strictly behind the bound; the first row is not late)."""
    flagged = with_prior_max(events)
    late = F.coalesce(F.col("ts_ms") < F.col("prior_max_ms") - F.lit(delay_ms), F.lit(False))
    return flagged.select("seq", "ts_ms", "prior_max_ms", late.alias("late"))


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per distinct (id, value, ts_ms), null ids equal, with the smallest ``seq``.

    Grouping pre-aggregates in every map task, so a hot id costs one row per
    task and distinct event before the shuffle.
    """
    return events.groupBy("id", "value", "ts_ms").agg(F.min("seq").alias("seq")).select("seq", "id", "value", "ts_ms")


def disorder_quantiles(events: DataFrame) -> DataFrame:
    """Quantiles of how far each event lies behind the latest earlier event time (0 when not behind)."""
    flagged = with_prior_max(events)
    lateness = F.greatest(F.coalesce(F.col("prior_max_ms") - F.col("ts_ms"), F.lit(0)), F.lit(0))
    return quantile_rows(flagged.select(lateness.alias("lateness_ms")), "lateness_ms", "lateness_ms")


def event_late_flags(spark: SparkSession, source_dir: str, delay_ms: int = DELAY_MS) -> DataFrame:
    """Each event flagged late when it trails the greatest earlier event time by more than 3 seconds."""
    return late_events(read_events(spark, events_path(source_dir)), delay_ms)


def event_resend_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events with re-sent copies removed, keeping each one's first arrival."""
    return first_arrivals(read_events(spark, events_path(source_dir)))


def event_disorder_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles (0.5 to 0.999) of event lateness behind the latest earlier event time."""
    return disorder_quantiles(read_events(spark, events_path(source_dir)))


# ---------------------------------------------------------------------------
# Expected results in plain SQL over the source tables, used by the tests.

LATE_EVENTS_SQL = f"""
SELECT seq, ts_ms, prior_max_ms, COALESCE(ts_ms < prior_max_ms - {DELAY_MS}, false) AS late
FROM (SELECT seq, ts_ms,
             max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ms
      FROM event_feed)
"""

FIRST_ARRIVALS_SQL = """
SELECT min(seq) AS seq, id, value, ts_ms FROM event_feed GROUP BY id, value, ts_ms
"""
