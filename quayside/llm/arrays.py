"""Text columns as flat numpy arrays: words, lines and their hashes without per-word Python.

Tasks receive Arrow batches, whose string columns already are one byte buffer
plus offsets.  ``text_blocks`` cuts a batch into blocks of about ``BLOCK_BYTES``
(a longer document is a block of its own), so the memory of a task depends on
its longest document and never on the number of documents.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_U64 = np.uint64

#: White space of the word pattern ``[^\x20\x09-\x0D]+``.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class TextBlock(NamedTuple):
    """Some rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is the text of row i."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Pieces of a block; those of row i are ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_blocks(batches, column: int = 1, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut Arrow batches into blocks of whole documents; null texts count as empty.

    After each batch Arrow gives the memory that it no longer uses back to the
    system, since Python workers live on from task to task.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column)
        if texts.null_count:
            texts = texts.fill_null("")
        size = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, size)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            own = offsets[row : end + 1]
            yield TextBlock(batch.slice(row, end - row), data[own[0] : own[-1]], own - own[0])
            row = end
        del batch, texts, data
        pa.default_memory_pool().release_unused()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_UNIT = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept between blocks."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def rolling_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``hash_ranges`` hashes any byte range in constant time."""
    units = _UNIT[data] if data.dtype == np.uint8 else mix(data.astype(np.uint64) + _U64(1))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(units * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte (or character) ranges; equal content gives equal hashes anywhere."""
    inverse = _power_table(_BASE_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> Spans:
    """Maximal runs of True that don't cross a document's border."""
    n = len(inside)
    before = np.empty(n, bool)
    before[1:] = inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < n)]
    before[borders] = False
    if n:
        before[0] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty(n, bool)
    after[:-1] = inside[1:]
    after[borders - 1] = False
    if n:
        after[-1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Spans(starts, ends, np.searchsorted(starts, offsets))


def word_spans(block: TextBlock) -> Spans:
    return spans_of(~IS_SPACE[block.data], block.offsets)


def line_spans(block: TextBlock) -> Spans:
    r"""Lines between ``\n``, empty ones included; an empty text is one empty line."""
    breaks = np.flatnonzero(block.data == 10)
    rows = np.arange(len(block.offsets) - 1)
    row_of_break = np.searchsorted(block.offsets, breaks, "right") - 1
    rows_of_line = np.concatenate([rows, row_of_break])
    starts = np.concatenate([block.offsets[:-1], breaks + 1])
    ends = np.concatenate([breaks, block.offsets[1:]])
    end_rows = np.concatenate([row_of_break, rows])
    by_start, by_end = np.lexsort((starts, rows_of_line)), np.lexsort((ends, end_rows))
    bounds = np.concatenate([[0], np.cumsum(np.bincount(rows_of_line, minlength=len(rows)))])
    return Spans(starts[by_start], ends[by_end], bounds)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values (runs may cross documents)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * (_UNIT[i] | _U64(1))
    return mix(total)


def shingle_sets(block: TextBlock, size: int) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its ``size``-word shingles, A-Z in lower case.

    A text of fewer words has one shingle of them all; one without words has none.
    """
    words = word_spans(block)
    hashes = hash_ranges(rolling_sums(LOWER[block.data]), words.starts, words.ends)
    shingles = window_hashes(hashes, size)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= size:
            yield np.unique(shingles[lo : hi - size + 1])
        elif hi > lo:
            yield window_hashes(hashes[lo:hi], hi - lo) ^ _U64(hi - lo)
        else:
            yield np.zeros(0, np.uint64)


def signed(hashes: np.ndarray) -> pa.Array:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


def letter_words(block: TextBlock) -> tuple[np.ndarray, Spans]:
    """Lower-case code points of the texts, and their maximal runs of letters."""
    texts = [(t or "").lower() for t in block.rows.column(1).to_pylist()]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, spans_of(_is_letter()[codes], np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``values`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
