"""Quality rules with host verdicts.

Every document is measured on its whole text.  Two base rules reject a
document by itself.  Softer signs (symbols, repeated lines, odd word lengths)
are common in good documents too, so they only count on hosts that show them
often: failures are counted per host, each host's rate is shrunk towards the
rate of all hosts with a beta prior fitted to the hosts, and the verdict on
the host is joined back to its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    IS_SPACE, hash_ranges, line_spans, rolling_sums, text_blocks, window_hashes, word_spans,
)
from quayside.llm.tables import stored

WINDOW = 8
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Softer rules by name, each a condition that a failing document meets.
SOFT_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines >= 3",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def _repeated_words(hashes: np.ndarray, n_words: int) -> int:
    """Words in windows that occur twice or more; ``hashes`` has one value per window."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    steps = np.zeros(n_words + 1, np.int64)
    found = np.flatnonzero(np.isin(hashes, twice))
    np.add.at(steps, found, 1)
    np.add.at(steps, found + WINDOW, -1)
    return int((np.cumsum(steps) > 0).sum())


def _measure(batches):
    for block in text_blocks(batches, column=2):
        data, offsets = block.data, block.offsets
        in_word = ~IS_SPACE[data]
        words = word_spans(block)
        sums = rolling_sums(data)
        windows = window_hashes(hash_ranges(sums, words.starts, words.ends), WINDOW)
        lines = line_spans(block)
        filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
        line_hashes = hash_ranges(sums, lines.starts, lines.ends)
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        repeats, copies = [], []
        for i in range(block.rows.num_rows):
            lo, hi = words.bounds[i], words.bounds[i + 1]
            repeats.append(_repeated_words(windows[lo : hi - WINDOW + 1], hi - lo) if hi - lo > WINDOW else 0)
            own = line_hashes[lines.bounds[i] : lines.bounds[i + 1]][filled[lines.bounds[i] : lines.bounds[i + 1]]].tolist()
            copies.append(len(own) - len(set(own)))
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column(0), block.rows.column(1), pa.array(np.diff(words.bounds)),
                pa.array(total(in_word & (data & 0xC0 != 0x80))), pa.array(total(IS_SYMBOL[data])),
                pa.array(copies, pa.int64()), pa.array(repeats, pa.int64()),
            ],
            ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        )


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    r"""Word, symbol and repetition counts of every whole text.

    Words are ``[^\x20\x09-\x0D]+``; ``n_repeat_words`` counts the words that
    lie in an 8-word window found at least twice in the text.
    """
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measure, f"doc_id {kind}, host string, {MEASURES}")


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def host_verdicts(measured: DataFrame, max_rate: float) -> DataFrame:
    """Per host and soft rule, the failure rate under a beta prior, and whether it exceeds ``max_rate``.

    The prior has the mean and spread of the hosts' own rates (method of
    moments over hosts with at least two documents), so a host with few
    documents stays near the usual rate.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in SOFT_RULES.items())
    )
    hosts = stored(hosts, "host-failures")
    seen = hosts.where("n > 1")
    moments = seen.agg(
        *(F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean") for r in SOFT_RULES),
        *(F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in SOFT_RULES),
    ).first()
    rates = []
    for rule in SOFT_RULES:
        mean = min(max(moments[f"{rule}_mean"] or 0.0, 1e-4), 1 - 1e-4)
        spread = max(moments[f"{rule}_var"] or 0.0, 1e-6)
        weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e4)
        rates.append(((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(f"{rule}_rate"))
    return hosts.select("host", *rates).select(
        "*", *((F.col(f"{r}_rate") > max_rate).alias(f"{r}_strict") for r in SOFT_RULES)
    )


def quality_verdicts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = 0.02
) -> DataFrame:
    """One row per document: its measures, ``base_failed``, its failed soft rules and ``kept``.

    A document is rejected if it fails a base rule, or if it fails a soft rule
    that more than ``max_rate`` of its host's documents fail.  Clean documents
    of a bad host stay.  Documents without a host form one host of their own.
    A null or empty text has no words and fails the base rules; equal rows are
    judged alike; an empty table gives an empty result.
    """
    measured = stored(measure(documents, id_col, text_col, host_col), "quality-measures")
    verdicts = host_verdicts(measured, max_rate)
    joined = measured.alias("m").join(verdicts.alias("v"), F.col("m.host").eqNullSafe(F.col("v.host")), "left")
    fails = F.lit(False)
    for name, rule in SOFT_RULES.items():
        fails = fails | (F.expr(rule) & F.coalesce(F.col(f"{name}_strict"), F.lit(False)))
    return joined.select(
        "doc_id", "m.host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), fails.alias("host_failed"), (~base_failed() & ~fails).alias("kept"),
    )
