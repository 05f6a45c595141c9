"""Planning hash-bucket splits and merges from row counts.

A bucket owns the hash range [lo, hi) and is named by lo.  Splitting halves
the range, so the lower half keeps the bucket's name and no other bucket is
renamed; merging two sibling halves gives the parent back its range.

Plans are made from a histogram of hashes at the finest width any plan can
reach (at most ``max_buckets - 1`` halvings), computed by Spark as one small
aggregate; the plan itself is a loop over at most a few hundred numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.hashing import HASH_SPACE

MAX_HISTOGRAM_CELLS = 1 << 16


@dataclass(frozen=True)
class Bucket:
    lo: int
    hi: int
    rows: int

    @property
    def width(self) -> int:
        return self.hi - self.lo


def cell_shift(max_buckets: int) -> int:
    """Bits dropped from a hash to get its histogram cell."""
    shift = max(0, 32 - max(0, max_buckets - 1))
    if (1 << (32 - shift)) > MAX_HISTOGRAM_CELLS:
        raise ValueError("max_buckets too large for a single histogram")
    return shift


def histogram(df: DataFrame, hash_col: str | Column, shift: int) -> dict[int, int]:
    """Row counts per aligned cell of width 2**shift (at most 2**(32-shift) rows come back)."""
    h = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    rows = df.groupBy(F.shiftright(h, shift).alias("cell")).count().collect()
    return {int(r["cell"]) << shift: int(r["count"]) for r in rows}


def _rows(cells: dict[int, int], lo: int, hi: int) -> int:
    return sum(c for start, c in cells.items() if lo <= start < hi)


def plan_splits(cells: dict[int, int], max_rows: int, max_buckets: int = 8, start: list[tuple[int, int]] | None = None) -> list[Bucket]:
    """Split the fullest oversized bucket in halves until none qualifies or ``max_buckets`` exist.

    A bucket qualifies when it holds more than ``max_rows`` rows and is wider
    than one hash value; ties go to the lowest ``lo``.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be a positive integer")
    ranges = start or [(0, HASH_SPACE)]
    buckets = [Bucket(lo, hi, _rows(cells, lo, hi)) for lo, hi in ranges]
    while len(buckets) < max_buckets:
        candidates = [b for b in buckets if b.rows > max_rows and b.width > 1]
        if not candidates:
            break
        target = min(candidates, key=lambda b: (-b.rows, b.lo))
        mid = target.lo + target.width // 2
        buckets.remove(target)
        buckets += [Bucket(target.lo, mid, _rows(cells, target.lo, mid)), Bucket(mid, target.hi, _rows(cells, mid, target.hi))]
    return sorted(buckets, key=lambda b: b.lo)


def plan_merges(buckets: list[Bucket], max_rows: int, min_buckets: int = 1) -> list[Bucket]:
    """Merge sibling buckets whose combined rows stay within ``max_rows``.

    Siblings are the two halves of one aligned parent range.  The pair with
    the fewest combined rows merges first (ties: lowest ``lo``), until no pair
    qualifies or ``min_buckets`` remain.
    """
    current = sorted(buckets, key=lambda b: b.lo)
    while len(current) > min_buckets:
        pairs = []
        for a, b in zip(current, current[1:]):
            width = a.width
            if b.width == width and a.hi == b.lo and a.lo % (2 * width) == 0 and a.rows + b.rows <= max_rows:
                pairs.append((a.rows + b.rows, a.lo, a, b))
        if not pairs:
            break
        _, _, a, b = min(pairs, key=lambda p: (p[0], p[1]))
        current = sorted([x for x in current if x not in (a, b)] + [Bucket(a.lo, b.hi, a.rows + b.rows)], key=lambda x: x.lo)
    return current
