"""Request-metric messages as pulled from a subscription.

A message is payload bytes plus string attributes; the attribute
``googclient_schemaencoding`` says whether the payload is Avro binary or Avro
JSON.  Messages land as files; a stream reads the landing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Attribute naming the payload encoding, and the two values it may take.
ENCODING_ATTRIBUTE = "googclient_schemaencoding"
BINARY, JSON = "BINARY", "JSON"

MESSAGE_SCHEMA = (
    "message_id string, publish_time timestamp, ordering_key string, "
    "attributes map<string,string>, data binary"
)


def encoding_of(attributes: Column | str = "attributes") -> Column:
    """Value of the encoding attribute exactly as stored, or null when absent."""
    a = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.try_element_at(a, F.lit(ENCODING_ATTRIBUTE))


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored messages under the declared message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Stream landed message files under the declared schema.

    ``max_files_per_trigger`` bounds each micro-batch's intake, the file
    counterpart of a per-pull message limit.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(landing)


def normalise(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Id, publish time, encoding attribute and payload of each message.

    ``parallelism`` sets how many tasks process the messages downstream,
    the counterpart of a source's reader count.
    """
    out = df.select("message_id", "publish_time", encoding_of("attributes").alias("encoding"), "data")
    if parallelism:
        out = out.repartition(int(parallelism))
    return out
