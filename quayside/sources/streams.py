"""Stored tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_table(spark: SparkSession, source_dir: str, table: str, schema: str, max_bytes: int | None = None) -> DataFrame:
    """A Parquet table of a folder as a stream, whether it is stored as one file or as a folder of files.

    ``max_bytes`` bounds what one micro-batch takes in, however large the table
    grows (a single file is always taken whole).  A stream source must be a folder
    or a pattern; the pattern used here matches just this table.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(f"{source_dir}/{table}.parque[t]")
