"""Request metrics as read from a log broker, whose records carry a list of headers.

The header ``googclient_schemaencoding`` names the payload's encoding, as the
attribute of a message does.  A header may be given more than once; the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.messages import ENCODING_ATTRIBUTE

LOG_SCHEMA = "log_offset bigint, log_time timestamp, headers array<struct<key:string,value:binary>>, value binary"


def last_header(headers: str, key: str) -> Column:
    """The value, as text, of the last header with exactly this key; null when there is none."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == key), F.lit(-1))["value"].cast("string")


def normalise_log(records: DataFrame) -> DataFrame:
    """Offset, time, encoding and payload of each record."""
    encoding = last_header("headers", ENCODING_ATTRIBUTE)
    return records.select("log_offset", "log_time", encoding.alias("encoding"), F.col("value").alias("data"))
