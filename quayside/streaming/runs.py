"""Running streams that end, landing stored tables as arriving files, and reading progress.

A stored table becomes a stream by landing it in a folder as files, in
arrival order, possibly in several portions; ``trigger(availableNow=True)``
then processes what has landed and stops by itself.  A checkpoint folder
records which files were taken, so a restart takes only new ones.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


#: Rows of a landed file, unless the number of files is given.
ROWS_PER_FILE = 1_000_000


def portion_of(df: DataFrame, position: Column, portions: int) -> Column:
    """Portion number (0 to portions-1) by equal ranges of a numeric arrival position."""
    stats = df.agg(F.min(position).alias("lo"), F.max(position).alias("hi")).first()
    if stats["lo"] is None:
        return F.lit(0)
    lo, hi = int(stats["lo"]), int(stats["hi"])
    width = max(1, math.ceil((hi - lo + 1) / portions))
    return F.least(F.floor((position - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(portions - 1))


def land(df: DataFrame, landing: str, order: list[str | Column], files: int | None = None) -> None:
    """Append rows to a landing folder as ``files`` files, each holding a range of arrival order.

    By default the number of files follows that of the rows.
    """
    files = files or math.ceil(df.count() / ROWS_PER_FILE)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    df.repartitionByRange(max(1, files), *cols).sortWithinPartitions(*cols).write.mode("append").parquet(landing)


def land_in_portions(df: DataFrame, landing: str, position: Column, portions: int, files_per_portion: int | None = None):
    """Yield after landing each of ``portions`` consecutive arrival ranges (for stop-and-restart runs)."""
    part = portion_of(df, position, portions)
    tagged = df.withColumn("_portion", part)
    for k in range(portions):
        land(tagged.where(F.col("_portion") == k).drop("_portion"), landing, [position], files_per_portion)
        yield k


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Start a writer set to ``availableNow`` and wait, however long it takes, until it has processed what landed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
    return query


def instant(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    return dt.datetime.strptime(text.replace("Z", "+0000"), "%Y-%m-%dT%H:%M:%S.%f%z")


def final_event_time(query: StreamingQuery, delay_ms: int) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Greatest event time seen by a drained stream, and the watermark it implies.

    Each progress report carries the batch's greatest event time and the
    watermark left by all earlier batches, so the last reports alone give the
    maximum over the whole run, even when older reports have been discarded.
    """
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delay = dt.timedelta(milliseconds=delay_ms)
    best = None
    for p in query.recentProgress:
        et = p.eventTime or {}
        seen = []
        if et.get("max"):
            seen.append(instant(et["max"]))
        if et.get("watermark") and instant(et["watermark"]) > epoch:
            seen.append(instant(et["watermark"]) + delay)
        for t in seen:
            best = t if best is None or t > best else best
    if best is None:
        return None, None
    return best, best - delay
