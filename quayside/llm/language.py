"""Language identification, by words first and by character n-grams where a word is unknown.

Every word adds its log frequency in each language.  A word that training
never saw is scored by the character 5-grams it shares with training words, or
else by its 4-grams, and so on down to single letters.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import hash_ranges, letter_words, lookup, rolling_sums, text_blocks
from quayside.llm.tables import texts_of

UNDETERMINED = "und"
LONGEST_GRAM = 5


class LanguageModel(NamedTuple):
    """Sorted hashes with one log frequency per language; ``grams[n]`` for n-grams, ``grams[0]`` for words."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]


def _word_counts(batches):
    for block in text_blocks(batches):
        codes, words = letter_words(block)
        text = codes.tobytes()
        languages = block.rows.column(2).to_pylist()
        counts: Counter = Counter()
        for language, lo, hi in zip(languages, words.bounds[:-1], words.bounds[1:]):
            counts.update(
                (language, text[4 * a : 4 * b].decode("utf-32-le"))
                for a, b in zip(words.starts[lo:hi].tolist(), words.ends[lo:hi].tolist())
            )
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
             pa.array(list(counts.values()), pa.int64())],
            ["lang", "word", "n"],
        )


def _log_frequencies(counts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted text hashes and smoothed log frequencies per language."""
    texts, table = list(counts), np.array(list(counts.values()), np.float64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) for t in texts])
    hashes = hash_ranges(rolling_sums(codes), np.concatenate([[0], ends[:-1]]), ends)
    order = np.argsort(hashes)
    scores = np.log((table + 0.5) / (table.sum(0) + 0.5 * len(table)))
    return hashes[order], scores[order].astype(np.float32)


def train(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    documents_per_language: int = 1000,
) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents.

    Training reads a sample of about ``documents_per_language`` whole documents
    of each language, which bounds the size of the model.  Rows without a text or
    a language teach nothing.
    """
    rows = documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [])
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, documents_per_language / n)))
    sample = rows.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counted = sample.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    words: dict[str, np.ndarray] = {}
    for language, word, n in counted.select("lang", "word", "n").toPandas().itertuples(index=False):
        words.setdefault(word, np.zeros(len(languages)))[languages.index(language)] = n
    if not words:
        return LanguageModel([], [])
    grams = [_log_frequencies(words)]
    for size in range(1, LONGEST_GRAM + 1):
        counts: dict[str, np.ndarray] = {}
        for word, n in words.items():
            for at in range(len(word) - size + 1):
                gram = word[at : at + size]
                if gram in counts:
                    counts[gram] += n
                else:
                    counts[gram] = n.copy()
        grams.append(_log_frequencies(counts) if counts else (np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)))
    return LanguageModel(languages, grams)


def score_words(model: LanguageModel, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log frequencies of words per language, backing off from the word to ever shorter n-grams."""
    table, values = model.grams[0]
    at, known = lookup(table, hash_ranges(sums, starts, ends))
    scores = np.where(known[:, None], values[at], np.float32(0))
    open_ = np.flatnonzero(~known)
    for size in range(LONGEST_GRAM, 0, -1):
        table, values = model.grams[size]
        n = np.maximum(ends[open_] - starts[open_] - size + 1, 0)
        owner = np.repeat(np.arange(len(open_)), n)
        first = starts[open_][owner] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at, found = lookup(table, hash_ranges(sums, first, first + size))
        hits = np.bincount(owner[found], minlength=len(open_))
        done = hits > 0
        for i in range(len(model.languages)):
            total = np.bincount(owner[found], values[at[found], i], minlength=len(open_))
            scores[open_[done], i] = total[done] / hits[done]
        open_ = open_[~done]
    return scores


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``lang_pred`` and its probability ``score`` for every whole text.

    A null text or one without a letter is ``und`` with score 0; so is every
    text if the model learned no language.  Ties go to the language that comes
    first in the alphabet.
    """
    rows = texts_of(documents, id_col, text_col)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for block in text_blocks(batches):
            codes, words = letter_words(block)
            languages, scores = [UNDETERMINED] * block.rows.num_rows, np.zeros(block.rows.num_rows)
            if model.languages and len(words.starts):
                sums = rolling_sums(codes)
                _, first, which = np.unique(
                    hash_ranges(sums, words.starts, words.ends), return_index=True, return_inverse=True
                )
                by_word = score_words(model, sums, words.starts[first], words.ends[first])
                running = np.zeros((len(which) + 1, len(model.languages)))
                np.cumsum(by_word[which], axis=0, dtype=np.float64, out=running[1:])
                totals = running[words.bounds[1:]] - running[words.bounds[:-1]]
                best = totals.argmax(1)
                chance = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
                some = np.diff(words.bounds) > 0
                languages = [model.languages[i] if s else UNDETERMINED for i, s in zip(best, some)]
                scores = np.where(some, chance, 0.0)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column(0), pa.array(languages, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
