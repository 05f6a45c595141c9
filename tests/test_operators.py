import random

from pyspark.sql import functions as F

from quayside.functions.hashing import HASH_SPACE
from quayside.operators.arrival import arrival_blocks, prior_max
from quayside.operators.buckets import Bucket, plan_merges, plan_splits
from quayside.operators.latest import latest_per_key, newest_first
from quayside.operators.parallelism import spread
from quayside.session import scoped_conf


def test_prior_max_matches_brute_force_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "pos long, v long")
    for per_block in (1, 7, 1000):
        got = {r.pos: r.prior for r in prior_max(df, "v", ["pos"], out="prior", rows_per_block=per_block).collect()}
        best = None
        for pos, v in sorted(rows):
            assert got[pos] == best, (per_block, pos)
            if v is not None:
                best = v if best is None else max(best, v)


def test_an_outlying_position_does_not_fill_one_block(spark):
    df = spark.range(10_000).union(spark.createDataFrame([(10**15,)], "id long"))
    sizes = [r["count"] for r in arrival_blocks(df, ["id"], 10_001, rows_per_block=1_000).groupBy("_block").count().collect()]
    assert sum(sizes) == 10_001 and len(sizes) > 5 and max(sizes) < 3_000


def test_latest_per_key_rule(spark):
    # Made-up versions: a null date loses, ties go to the later batch, then the greater id.
    rows = [
        ("k1", None, 5, 1), ("k1", 3, 0, 2), ("k1", 3, 1, 0),
        ("k2", None, 0, 1), ("k2", None, 1, 1),
        (None, 9, 9, 9), (None, 8, 9, 9),
    ]
    df = spark.createDataFrame(rows, "k string, d int, b int, c int")
    got = {r.k: (r.d, r.b, r.c) for r in latest_per_key(df, "k", newest_first("d", "b", "c")).collect()}
    assert got == {"k1": (3, 1, 0), "k2": (None, 1, 1), None: (9, 9, 9)}


def _brute_splits(hashes, max_rows, max_buckets):
    buckets = [(0, HASH_SPACE)]
    count = lambda lo, hi: sum(lo <= h < hi for h in hashes)
    while len(buckets) < max_buckets:
        cands = [(lo, hi) for lo, hi in buckets if count(lo, hi) > max_rows and hi - lo > 1]
        if not cands:
            break
        lo, hi = min(cands, key=lambda b: (-count(*b), b[0]))
        buckets.remove((lo, hi))
        mid = lo + (hi - lo) // 2
        buckets += [(lo, mid), (mid, hi)]
    return sorted((lo, hi, count(lo, hi)) for lo, hi in buckets)


def test_plan_splits_matches_brute_force():
    rnd = random.Random(11)
    for trial in range(20):
        hot = rnd.randrange(HASH_SPACE)
        hashes = [rnd.randrange(HASH_SPACE) for _ in range(rnd.randint(0, 300))] + [hot] * rnd.randint(0, 200)
        max_rows = rnd.randint(1, 120)
        shift = 25
        cells = {}
        for h in hashes:
            cells[(h >> shift) << shift] = cells.get((h >> shift) << shift, 0) + 1
        got = [(b.lo, b.hi, b.rows) for b in plan_splits(cells, max_rows, 8)]
        assert got == _brute_splits(hashes, max_rows, 8)


def test_plan_merges_merges_siblings_only():
    w = HASH_SPACE // 8
    current = [Bucket(i * w, (i + 1) * w, r) for i, r in enumerate([1, 1, 5, 1, 9, 9, 1, 1])]
    merged = plan_merges(current, max_rows=4)
    assert [(b.lo // w, b.hi // w, b.rows) for b in merged] == [(0, 2, 2), (2, 3, 5), (3, 4, 1), (4, 5, 9), (5, 6, 9), (6, 8, 2)]
    assert sum(b.rows for b in merged) == sum(b.rows for b in current)
    for b in merged:
        assert b.lo % b.width == 0


def test_spread_deals_out_the_rows_of_one_row_group(spark, tmp_path):
    spark.range(80_000).coalesce(1).write.parquet(f"{tmp_path}/rows")
    with scoped_conf(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        stored = spark.read.parquet(f"{tmp_path}/rows")
        assert stored.rdd.getNumPartitions() >= 4
        sizes = spread(stored, 4).rdd.glom().map(len).collect()
    assert sum(sizes) == 80_000 and max(sizes) <= 20_000
