"""Similarity join of documents on their word shingles, by grouped prefixes.

Two documents link when the Jaccard similarity of their shingle sets reaches
``SIMILARITY``.  Documents with equal sets are one class from the start, and
only its first document takes part in what follows:

1.  A document can only link if most of its shingles occur elsewhere.  A sample
    of each set shows which documents those are.
2.  The shingles of the rest are ordered from rare to frequent.  Sets that are similar
    enough share one of the first quarter (the prefix).  Documents with the
    same prefix and size form a group, and groups that share a prefix shingle
    and have fitting sizes are candidates.
3.  Bitmaps of the sets, in which every shingle flips one bit, bound how many
    shingles a pair can share, and rule most candidates out before their sets meet.
4.  The others are verified on the whole sets.  First each group is compared
    with two groups of each of its shingles only, one of them that with the
    most frequent shingles, which is most like the others.  That joins a
    large family of near copies by few pairs.  Then all pairs that are still in
    different components are compared.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import mix, shingle_sets, signed, text_blocks
from quayside.llm.components import connected_components
from quayside.llm.tables import stored, texts_of

SHINGLE = 5
#: Sets link when 100 * intersection >= 75 * union.
PERCENT = 75
#: Shingles that a sample aims at, and the chance of missing a document that has a link.
SAMPLE = 64
MISS = 1e-12
FREQUENCY_BINS = 1 << 18
#: 64-bit words of a set's bitmap.
BITMAP = 8
BITS = [f"bits{k}" for k in range(BITMAP)]


def _least_shared(n_sampled: int) -> int:
    """Fewest sampled shingles that a document with a link shares, but for a chance below ``MISS``.

    A link needs ``PERCENT`` of the whole set to be shared; Chernoff's bound
    for drawing without replacement gives the tail of the sampled part.
    """
    p, limit = PERCENT / 100, -np.log(MISS)
    for shared in range(n_sampled):
        q = shared / n_sampled
        tail = (q * np.log(q / p) if q else 0) + (1 - q) * np.log((1 - q) / (1 - p))
        if n_sampled * tail < limit:
            return max(shared, 1)
    return max(n_sampled, 1)


_LEAST_SHARED = np.array([_least_shared(n) for n in range(4 * SAMPLE)])


def _describe(batches):
    """Per document: set size, a 128-bit digest of the set, its sampled shingles and how many must be shared."""
    for block in text_blocks(batches):
        sizes, first, second, need, own, samples = [], [], [], [], [], []
        for s in shingle_sets(block, SHINGLE):
            n = len(s)
            sizes.append(n)
            first.append(s.sum(dtype=np.uint64))
            second.append(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
            reach = SAMPLE / max(n, 1)
            taken = s if reach >= 1 else s[: np.searchsorted(s, np.uint64(int(reach * 2**64)))]
            samples.append(taken.view(np.int64))
            if reach * PERCENT / 100 >= 1:
                need.append(-(-PERCENT * n // 100))
                own.append(2**63 - 1)
            else:
                border = int(reach * PERCENT / 100 * 2**64)
                judged = int(np.searchsorted(s, np.uint64(border)))
                need.append(int(_LEAST_SHARED[min(judged, len(_LEAST_SHARED) - 1)]))
                own.append(border >> 1)
        lengths = np.concatenate([[0], np.cumsum([len(s) for s in samples])])
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column(0), pa.array(sizes, pa.int64()), signed(np.array(first, np.uint64)),
                signed(np.array(second, np.uint64)), pa.array(need, pa.int64()), pa.array(own, pa.int64()),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate([*samples, np.zeros(0, np.int64)]))),
            ],
            ["doc_id", "n", "key_a", "key_b", "need", "border", "sample"],
        )


def _pack_sets(batches):
    for block in text_blocks(batches):
        sets = [s.tobytes() for s in shingle_sets(block, SHINGLE)]
        yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _count_bins(batches):
    counts = np.zeros(FREQUENCY_BINS, np.int64)
    for batch in batches:
        for s in batch.column(0).to_pylist():
            counts += np.bincount(np.frombuffer(s, np.uint64) % np.uint64(FREQUENCY_BINS), minlength=FREQUENCY_BINS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bin", "n"])


def _prefixes(sets: DataFrame) -> DataFrame:
    """``doc_id``, set size, group, prefix (rare shingles first), bitmap and ``typical`` of every set.

    Frequencies are counted in a fixed number of bins.  Any order that all
    sets share finds every pair; the bins only keep frequent shingles last.
    ``typical`` is greater the more frequent the shingles of a set are.
    """
    counted = sets.select("shingles").mapInArrow(_count_bins, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FREQUENCY_BINS, np.int64)
    counts[counted.bin] = counted.n
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def prefix(batches):
        for batch in batches:
            sizes, groups, prefixes, typical, bitmaps = [], [], [], [], []
            for packed in batch.column(1).to_pylist():
                s = np.frombuffer(packed, np.uint64)
                frequency = shared.value[s % np.uint64(FREQUENCY_BINS)]
                length = len(s) - -(-PERCENT * len(s) // 100) + 1
                chosen = s[np.lexsort((s, frequency))[:length]]
                sizes.append(len(s))
                groups.append(mix(chosen * np.uint64(2) + np.uint64(1)).sum(dtype=np.uint64) ^ mix(np.array([len(s)], np.uint64))[0])
                prefixes.append(chosen.view(np.int64))
                typical.append(int(1000 * np.log(frequency).mean()))
                flips = np.bincount((s >> np.uint64(20)) % np.uint64(64 * BITMAP), minlength=64 * BITMAP)
                bitmaps.append(np.packbits(flips.astype(np.uint8) & 1).view(np.int64))
            bitmaps = np.array(bitmaps, np.int64).reshape(-1, BITMAP)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), signed(np.array(groups, np.uint64)), pa.array(typical, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), *(pa.array(bitmaps[:, k]) for k in range(BITMAP))],
                ["doc_id", "n", "gid", "typical", "prefix", *BITS],
            )

    kind = sets.schema["doc_id"].dataType.simpleString()
    bits = "".join(f", {name} long" for name in BITS)
    return sets.mapInArrow(prefix, f"doc_id {kind}, n long, gid long, typical long, prefix array<long>{bits}")


def _similar_sizes(a: str, b: str):
    return 100 * F.least(f"{a}n", f"{b}n") >= PERCENT * F.greatest(f"{a}n", f"{b}n")


def _similar_bitmaps(a: str, b: str):
    """Whether two sets can be similar enough: at least as many shingles differ as bits do.  Unknown bitmaps can."""
    differ = reduce(add, (F.bit_count(F.col(f"{a}{k}").bitwiseXOR(F.col(f"{b}{k}"))) for k in BITS))
    both = F.col(f"{a}n") + F.col(f"{b}n")
    return F.coalesce(100 * (both - differ) >= PERCENT * (both + differ), F.lit(True))


def _similar_from(a: str, b: str):
    """Whether two sets can be similar enough if the shingle at place ``at`` is the first that they share.

    A pair that is similar enough passes at its first common shingle.
    """
    common = F.least(F.col(f"{a}n") - F.col(f"{a}at"), F.col(f"{b}n") - F.col(f"{b}at"))
    return 100 * common >= PERCENT * (F.col(f"{a}n") + F.col(f"{b}n") - common)


def _similar_pairs(pairs: DataFrame, members: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are similar enough, by their bitmaps first and then by the whole sets."""

    def compare(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    kind = sets.schema["doc_id"].dataType.simpleString()
    p, q = members.select("doc_id", "n", *BITS).alias("p"), members.select("doc_id", "n", *BITS).alias("q")
    possible = pairs.join(p, F.col("a") == F.col("p.doc_id")).join(q, (F.col("b") == F.col("q.doc_id")) & _similar_bitmaps("p.", "q."))
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    return possible.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "x", "y").mapInArrow(compare, f"a {kind}, b {kind}")


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets; not every pair of a component is among them."""
    members = stored(_prefixes(sets), "prefixes")
    groups = members.groupBy("gid", "n").agg(F.min("doc_id").alias("rep"), F.max("doc_id").alias("last"))
    tokens = stored(
        members.select("doc_id", "typical", "prefix").join(groups.withColumnRenamed("rep", "doc_id"), "doc_id")
        .select("gid", "n", "typical", "doc_id", F.posexplode("prefix").alias("at", "token")),
        "prefix-shingles",
    )
    ends = tokens.groupBy("token").agg(
        F.max(F.struct("typical", "gid", "n", "doc_id")).alias("hi"), F.min(F.struct("gid", "typical", "n", "doc_id")).alias("lo"), F.count("*").alias("groups")
    ).where("groups > 1").select("token", F.explode(F.array("hi", F.struct("lo.typical", "lo.gid", "lo.n", "lo.doc_id"))).alias("end"))
    # Written first, so that Spark can split the join at a shingle that very many groups have.
    ends = stored(ends, "shingle-ends")
    near = tokens.join(ends, "token").where((F.col("end.doc_id") != F.col("doc_id")) & _similar_sizes("", "end."))
    pairs = near.select(F.least("doc_id", "end.doc_id").alias("a"), F.greatest("doc_id", "end.doc_id").alias("b"))
    inside = members.join(groups.where("rep <> last"), ["gid", "n"]).where("doc_id <> rep").select(F.col("rep").alias("a"), F.col("doc_id").alias("b"))
    tried = stored(pairs.union(inside).distinct(), "first-candidates")
    links = stored(_similar_pairs(tried, members, sets), "first-links")

    known = connected_components(links)
    placed = members.select("doc_id", "gid").join(known, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "gid", F.coalesce("component", "doc_id").alias("component")
    )
    placed = stored(placed, "placed")
    spread = placed.groupBy("gid").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    # Groups of several documents have no bitmap, so that the bound holds for each of their members.
    alone = members.join(groups.where("rep = last").select(F.col("rep").alias("doc_id")), "doc_id").select("gid", *BITS)
    mixed = tokens.select("token", "at", "gid", "n").join(spread, "gid")
    open_tokens = mixed.groupBy("token").agg(F.min("lo").alias("least"), F.max("hi").alias("most")).where("least <> most")
    mixed = stored(mixed.join(open_tokens.select("token"), "token").join(alone, "gid", "left"), "open-shingles")
    x, y = mixed.alias("x"), mixed.alias("y")
    rest = x.join(
        y,
        (F.col("x.token") == F.col("y.token")) & (F.col("x.gid") <= F.col("y.gid"))
        & ((F.col("x.lo") != F.col("y.lo")) | (F.col("x.hi") != F.col("y.hi")) | (F.col("x.lo") != F.col("x.hi")))
        & _similar_from("x.", "y.") & _similar_bitmaps("x.", "y."),
    ).select(F.col("x.gid").alias("g"), F.col("y.gid").alias("h")).distinct()
    p, q = placed.alias("p"), placed.alias("q")
    rest = rest.join(p, F.col("g") == F.col("p.gid")).join(q, (F.col("h") == F.col("q.gid")) & (F.col("p.component") != F.col("q.component")))
    rest = rest.select(F.least("p.doc_id", "q.doc_id").alias("a"), F.greatest("p.doc_id", "q.doc_id").alias("b")).distinct()
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "last-candidates")
    return links.union(_similar_pairs(rest, members, sets))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Sets hold the distinct 5-word shingles of the whole text, A-Z in lower
    case; a text of one to four words has one shingle.  ``component_id`` is the
    smallest id reachable by links.  Documents without words (or text) have no
    shingles and stay alone.  Ids must be unique.
    """
    rows = texts_of(documents, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = stored(
        rows.mapInArrow(_describe, f"doc_id {kind}, n long, key_a long, key_b long, need long, border long, sample array<long>"),
        "shingle-samples",
    )
    classes = described.where("n > 0").groupBy("key_a", "key_b", "n").agg(F.min("doc_id").alias("first"))
    classes = stored(classes, "equal-sets")

    sampled = described.select("doc_id", "key_a", "need", "border", F.explode("sample").alias("token"))
    elsewhere = sampled.groupBy("token").agg(F.min("key_a").alias("lo"), F.max("key_a").alias("hi")).where("lo <> hi").select("token")
    judged = F.shiftrightunsigned("token", 1) < F.col("border")
    open_ = sampled.where(judged).join(elsewhere, "token").groupBy("doc_id").agg(F.count("*").alias("shared"), F.first("need").alias("need"))
    open_ = open_.where("shared >= need").join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id")
    sets = stored(rows.join(open_, "doc_id", "left_semi").mapInArrow(_pack_sets, f"doc_id {kind}, shingles binary"), "shingle-sets")

    found = connected_components(_links(sets))
    named = classes.join(found, F.col("first") == F.col("node"), "left").select(
        "key_a", "key_b", "n", F.coalesce("component", "first").alias("component_id")
    )
    # The first document of a class names it; the smallest member of a component is the first of its class.
    return described.select("doc_id", "n", "key_a", "key_b").join(named, ["key_a", "key_b", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
