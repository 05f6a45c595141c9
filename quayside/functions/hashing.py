"""Hash buckets that own equal ranges of 32-bit hash values.

A key's hash is the first 8 hex digits of the MD5 digest of its UTF-8 bytes,
read as an unsigned 32-bit number.  A bucket is named by the lower bound of its
range, so splitting one bucket renames no other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 1 << 32


def key_hash(col: Column | str) -> Column:
    """Unsigned 32-bit hash from the first 8 hex digits of MD5 (0 to 4294967295)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long")


def bucket_width(buckets: int) -> int:
    """Width of each of ``buckets`` equal ranges; ``buckets`` must be a power of two."""
    if buckets < 1 or buckets & (buckets - 1):
        raise ValueError("bucket count must be a power of two")
    return HASH_SPACE // buckets


def equal_bucket_lo(hash_col: Column | str, buckets: int) -> Column:
    """Lower bound of the equal-width bucket holding the hash."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    width = bucket_width(buckets)
    return (h - F.pmod(h, F.lit(width))).cast("long")


def bucket_lo_from_bounds(hash_col: Column | str, lower_bounds: list[int]) -> Column:
    """Lower bound of the bucket holding the hash, for contiguous ranges given by their lower bounds."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    bounds = sorted(lower_bounds)
    expr = F.lit(bounds[0]).cast("long")
    for lo in bounds[1:]:
        expr = F.when(h >= F.lit(lo), F.lit(lo).cast("long")).otherwise(expr)
    return expr
