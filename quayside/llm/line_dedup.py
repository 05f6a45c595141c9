"""Removal of text that an earlier document already has, by aligning pairs of documents line by line.

A run is a shortest stretch of neighbouring lines with enough words to count as
a repeat.  Every document is aligned with the first holder of each of its runs,
which finds the same text as comparing all holders.  Patience diff aligns the
lines of a pair; runs that it leaves, because they moved or occur several times,
are looked up one by one.  What both have is deleted from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import hash_ranges, line_spans, rolling_sums, text_blocks, word_spans
from quayside.llm.tables import stored, texts_of

#: Shorter common blocks (in words) are chance matches and stay.
MIN_WORDS = 10
#: Pairs of documents that a task holds as Python objects at once.
PAIRS = 64


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs (sorted by the first number) whose second numbers rise."""
    tails, ends, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        tails[at:at + 1] = [j]
        ends[at:at + 1] = [k]
        back.append(ends[at - 1] if at else -1)
    found, k = [], ends[-1] if ends else -1
    while k >= 0:
        found.append(pairs[k])
        k = back[k]
    return found[::-1]


def patience_pairs(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Aligned positions of equal lines in ``a`` and ``b``, in rising order.

    Equal lines at the ends of a range are aligned first.  Lines that occur once
    on either side are the next fixed points, and the ranges between them
    are aligned in the same way.
    """
    found, ranges = [], [(0, len(a), 0, len(b))]
    while ranges:
        i, i_end, j, j_end = ranges.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {line: k for k, line in enumerate(b[j:j_end], j) if in_b[line] == 1}
        fixed = _rising([(k, place[line]) for k, line in enumerate(a[i:i_end], i) if in_a[line] == 1 and line in place])
        if fixed:
            starts = [(i, j), *fixed]
            ranges += [(p, q, r, s) for (p, r), (q, s) in zip(starts, [*fixed, (i_end, j_end)])]
    return sorted(found)


def short_runs(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first line and end of the shortest runs of lines with ``min_words`` words, from every line on and up to every line.

    ``words`` counts those of each line, and the lines of row i are ``bounds[i]``
    up to ``bounds[i + 1]``.  The runs inside a block of at least ``min_words``
    words cover all of its lines.
    """
    sums, lines = np.concatenate([[0], np.cumsum(words)]), np.arange(len(words))
    rows = np.searchsorted(bounds, lines, "right") - 1
    ends = np.searchsorted(sums, sums[:-1] + min_words)
    starts = np.searchsorted(sums, sums[1:] - min_words, "right") - 1
    onward, upto = ends <= bounds[rows + 1], starts >= bounds[rows]
    return (
        np.concatenate([rows[onward], rows[upto]]), np.concatenate([lines[onward], starts[upto]]),
        np.concatenate([ends[onward], lines[upto] + 1]),
    )


def _runs(lines: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    _, starts, ends = short_runs(np.array(words, np.int64), np.array([0, len(lines)]), min_words)
    return list(zip(starts.tolist(), ends.tolist()))


def repeated_lines(earlier: list[int], later: list[int], words: list[int], min_words: int) -> list[int]:
    """Lines of ``later`` in common blocks of at least ``min_words`` words, wherever ``earlier`` has them.

    ``words`` counts the words of the lines of ``later``.
    """
    removed, block, size, last = [], [], 0, None
    for i, j in [*patience_pairs(earlier, later), (-2, -2)]:
        if last is None or (i, j) != (last[0] + 1, last[1] + 1):
            if size >= min_words:
                removed += block
            block, size = [], 0
        if j >= 0:
            block.append(j)
            size += words[j]
        last = (i, j)
    gone, known = set(removed), set(earlier)
    if any(line in known and j not in gone for j, line in enumerate(later)):
        # A line that only the earlier document has ends a run there, which then matches nothing.
        size_of = dict(zip(later, words))
        held = {tuple(earlier[i:end]) for i, end in _runs(earlier, [size_of.get(line, min_words) for line in earlier], min_words)}
        for j, end in _runs(later, words, min_words):
            if tuple(later[j:end]) in held:
                gone.update(range(j, end))
    return sorted(gone)


def _describe(batches, min_words):
    """Per document the hash and the number of words of each line, and the hashes of its runs."""
    for block in text_blocks(batches):
        lines, words = line_spans(block), word_spans(block)
        sums = rolling_sums(block.data)
        hashes = hash_ranges(sums, lines.starts, lines.ends).view(np.int64)
        counts = np.searchsorted(words.starts, lines.ends) - np.searchsorted(words.starts, lines.starts)
        rows, starts, ends = short_runs(counts, lines.bounds, min_words)
        runs = hash_ranges(sums, lines.starts[starts], lines.ends[ends - 1]).view(np.int64)
        order = np.lexsort((runs, rows))
        rows, runs = rows[order], runs[order]
        new = np.ones(len(runs), bool)
        new[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
        run_bounds = np.searchsorted(rows[new], np.arange(len(lines.bounds)))
        bounds = pa.array(lines.bounds, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [block.rows.column(0), pa.ListArray.from_arrays(bounds, pa.array(hashes)),
             pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
             pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), pa.array(runs[new]))],
            ["doc_id", "lines", "words", "runs"],
        )


def _delete(batches):
    for block in text_blocks(batches):
        texts, counts = [], []
        for text, removed in zip(block.rows.column(1).to_pylist(), block.rows.column(2).to_pylist()):
            gone = set(removed or ())
            texts.append("\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone) if gone else text)
            counts.append(len(gone))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_removed"]
        )


def remove_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the number of removed lines of every document.

    A line goes if it stands in a block of neighbouring lines with at least
    ``min_words`` words that an earlier document has too.  The document with the
    smaller id is the earlier one, so the first copy of a text always stays.
    Repeats inside one document stay too.  A null text stays null; a document that
    is an exact copy ends with an empty text.
    """
    rows = texts_of(documents, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = stored(rows.where("text is not null").mapInArrow(
        lambda batches: _describe(batches, min_words), f"doc_id {kind}, lines array<long>, words array<int>, runs array<long>"
    ), "lines")
    held = described.select("doc_id", F.explode("runs").alias("run"))
    shared = held.groupBy("run").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").select("run", "a")
    # Written first, so that Spark can split the join at a run that very many documents have.
    shared = stored(shared, "shared-runs")
    pairs = held.join(shared, "run").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()

    def align(batches):
        for batch in (b.slice(at, PAIRS) for b in batches for at in range(0, b.num_rows, PAIRS)):
            ids, gone = [], []
            for b, earlier, later, words in zip(*(c.to_pylist() for c in batch.columns)):
                removed = repeated_lines(earlier, later, words, min_words)
                if removed:
                    ids.append(b)
                    gone.append(removed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(gone, pa.list_(pa.int32()))], ["doc_id", "removed"]
            )

    later = described.select(F.col("doc_id").alias("b"), F.col("lines").alias("later"), "words")
    earlier = described.select(F.col("doc_id").alias("a"), F.col("lines").alias("earlier"))
    aligned = pairs.join(later, "b").join(earlier, "a").select("b", "earlier", "later", "words").mapInArrow(
        align, f"doc_id {kind}, removed array<int>"
    )
    gone = aligned.select("doc_id", F.explode("removed").alias("line")).distinct().groupBy("doc_id").agg(F.collect_list("line").alias("removed"))
    return rows.join(gone, "doc_id", "left").mapInArrow(_delete, f"doc_id {kind}, text string, n_removed long")
