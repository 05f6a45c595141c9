"""Removal of every byte that lies in a long string which also occurs earlier in the corpus.

A table of all suffixes would be many times the corpus, so only some suffixes
are compared, and the order of the others follows from them.  In each window
of ``LENGTH`` bytes the ``GRAM``-byte string with the smallest hash is its anchor.
Equal windows have equal anchors, and neighbouring windows mostly share one,
so the corpus becomes a short list of segments: the windows of one anchor.

1.  Anchors that occur once can't lie in a repeated window; their segments drop out.
2.  Segments that are equal as a whole are repeats, but for the first of them.
3.  Of the first ones, those whose anchor has several different segments (the
    edges of copied passages) are cut into parts of a few windows, at fixed
    distances from the anchor.  Parts are compared like segments, by the bytes
    that all their windows have; what is still open is compared window by window.

All comparisons are shuffles and joins that Spark sorts and spills on disk.
Keys to join with are written first, so that Spark can split frequent ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import TextBlock, hash_ranges, rolling_sums, signed, text_blocks
from quayside.llm.tables import stored, texts_of

LENGTH = 100
GRAM = 40
#: Windows per part of an open segment, from one comparison to the next.
PARTS = (8, 1)


class Segments:
    """Windows of a block by their anchor: first start, number of windows, anchor and its key, and row."""

    def __init__(self, block: TextBlock):
        data, offsets = block.data, block.offsets
        starts = [np.arange(a, b - LENGTH + 1) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()) if b - a >= LENGTH]
        self.sums = rolling_sums(data)
        if not starts:
            self.first = self.count = self.anchor = self.row = np.zeros(0, np.int64)
            self.key = np.zeros(0, np.uint64)
            return
        starts = np.concatenate(starts)
        grams = np.arange(len(data) - GRAM + 1)
        least, place = hash_ranges(self.sums, grams, grams + GRAM), grams
        hashes, width, target = least, 1, LENGTH - GRAM + 1
        while width < target:
            step = min(width, target - width)
            later = least[step:] < least[:-step]
            least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
            width += step
        anchor = place[starts]
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        self.first = starts[new]
        self.count = np.diff(np.append(new, len(starts)))
        self.anchor = anchor[new]
        self.key = hashes[self.anchor]
        self.row = np.searchsorted(offsets, self.first, "right") - 1


def _runs(block: TextBlock, row, start, count, lead, key, whole) -> pa.RecordBatch:
    """Runs of windows: ``lead`` bytes lie between the first start and the anchor."""
    columns = [start - block.offsets[row], count, lead]
    return pa.RecordBatch.from_arrays(
        [block.rows.column(0).take(pa.array(row)), *(pa.array(c.astype(np.int64)) for c in columns), signed(key), signed(whole)],
        ["doc_id", "start", "n", "lead", "key", "whole"],
    )


def _segments(batches):
    """All segments, with their anchor's key and the hash of all their bytes."""
    for block in text_blocks(batches):
        s = Segments(block)
        whole = hash_ranges(s.sums, s.first, s.first + s.count + LENGTH - 1)
        yield _runs(block, s.row, s.first, s.count, s.anchor - s.first, s.key, whole)


def _parts(batches, size: int):
    """The runs in each row's list, cut where the distance to the anchor is a multiple of ``size``."""
    for block in text_blocks(batches):
        edges = block.rows.column(2)
        row = np.repeat(np.arange(len(edges)), np.diff(edges.offsets.to_numpy()))
        starts, counts, leads = (column.to_numpy() for column in edges.flatten().flatten())
        owner = np.repeat(np.arange(len(row)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        lead = leads[owner] - inside
        part = lead // size
        new = np.flatnonzero((inside == 0) | (np.diff(part, prepend=-1) != 0))
        count, owner, lead, part = np.diff(np.append(new, len(inside))), owner[new], lead[new], part[new]
        first = block.offsets[row[owner]] + starts[owner] + inside[new]
        # The bytes that every window of a part has, also of one that its segment's end cuts short.
        core = first + lead - part * size
        sums = rolling_sums(block.data)
        yield _runs(
            block, row[owner], first, count, lead,
            hash_ranges(sums, core, core + LENGTH - size + 1), hash_ranges(sums, first, first + count + LENGTH - 1),
        )


def _compare(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Spans of the runs that equal an earlier one, and per document a list of those that are still open.

    A run is open if it is the first of its kind and its key has other kinds too.
    """
    place = F.struct("doc_id", "start")
    shared = stored(runs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), f"{name}-keys")
    runs = stored(runs.join(shared.hint("merge"), "key"), f"{name}-shared")
    first = runs.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = stored(first, f"{name}-first")
    is_first = F.coalesce(F.col("first") == place, F.lit(True))
    placed = stored(runs.join(first.hint("merge"), "whole", "left").select("doc_id", "start", "n", "lead", "key", is_first.alias("is_first")), f"{name}-placed")
    repeats = placed.where("not is_first").select("doc_id", "start", (F.col("n") + LENGTH - 1).alias("size"))
    heads = placed.where("is_first")
    several = stored(heads.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key"), f"{name}-open")
    edges = heads.join(several.hint("merge"), "key").groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "lead")).alias("edges"))
    return repeats, edges


def repeated_spans(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of byte ranges that repeat earlier text; ranges may overlap."""
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, n long, lead long, key long, whole long"
    repeats, edges = _compare(rows.select("doc_id", "text").mapInArrow(_segments, schema), "segments")
    for size in PARTS:
        parts = rows.join(edges, "doc_id").select("doc_id", "text", "edges").mapInArrow(partial(_parts, size=size), schema)
        again, edges = _compare(stored(parts, f"parts-of-{size}"), f"parts-of-{size}")
        repeats = repeats.union(again)
    return repeats


def _remove(batches):
    for block in text_blocks(batches):
        raw, out = block.data.tobytes(), []
        for i, spans in enumerate(block.rows.column(2).to_pylist()):
            a, b = int(block.offsets[i]), int(block.offsets[i + 1])
            cut, end, pieces, removed, runs = a, a, [], 0, 0
            for start, size in sorted((s["start"], s["size"]) for s in spans or ()):
                lo, hi = a + start, a + start + size
                if lo > end or not runs:
                    pieces.append(raw[cut:lo])
                    runs += 1
                    removed += hi - lo
                    end = hi
                elif hi > end:
                    removed += hi - end
                    end = hi
                cut = end
            pieces.append(raw[cut:b])
            out.append((b - a, removed, runs, b"".join(pieces)))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column(0), *(pa.array([o[k] for o in out], pa.int64()) for k in range(3)), pa.array([o[3] for o in out], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_substrings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its size, the removed bytes and runs, and ``kept``, the bytes that remain.

    A byte goes if any ``LENGTH``-byte string that covers it starts earlier too:
    in a document with a smaller id, or further left in the same one.  Strings
    are judged on the input, may overlap, and never cross documents.  A null
    text counts as empty.  Ids must be unique.
    """
    rows = texts_of(documents, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(rows).groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
