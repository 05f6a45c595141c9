"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Nobody has confirmed any text as harmless, so the classifier minimises the
non-negative positive-unlabelled risk: the loss of unlabelled text taken as
harmless, less the share of it that toxic text in there causes (known from the
class prior), and never below zero.  It is a linear model in numpy over the
presence of words and word beginnings that toxic examples use more often.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import hash_ranges, letter_words, lookup, rolling_sums, signed, text_blocks
from quayside.llm.tables import texts_of

#: Word beginnings of these lengths are features besides whole words.
STEMS = (4, 5)
#: Features must be this many standard deviations more frequent in toxic texts than chance allows.
MIN_EXCESS = 5.0


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(block) -> tuple[np.ndarray, np.ndarray]:
    """Row number and feature hash of every word and word beginning."""
    codes, words = letter_words(block)
    sums = rolling_sums(codes)
    rows = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    found = [(rows, hash_ranges(sums, words.starts, words.ends))]
    for size in STEMS:
        long = words.ends - words.starts > size
        found.append((rows[long], hash_ranges(sums, words.starts[long], words.starts[long] + size) ^ np.uint64(size)))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _known_features(block, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, position in the table) pairs of the features that the table has."""
    rows, hashes = _features(block)
    at, known = lookup(table, hashes)
    pairs = np.unique(rows[known] * max(len(table), 1) + at[known])
    return pairs // max(len(table), 1), pairs % max(len(table), 1)


def _count_features(batches):
    """Per block: in how many toxic and how many unlabelled texts each feature occurs."""
    for block in text_blocks(batches):
        toxic = np.array(block.rows.column(2).to_pylist(), bool)
        rows, hashes = _features(block)
        order = np.lexsort((rows, hashes))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        values, which = np.unique(hashes[new], return_inverse=True)
        positive = np.bincount(which, toxic[rows[new]], minlength=len(values)).astype(np.int64)
        total = np.bincount(which, minlength=len(values))
        yield pa.RecordBatch.from_arrays(
            [signed(values), pa.array(positive), pa.array(total - positive)], ["feature", "toxic", "other"]
        )


def fit_nnpu(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], n_features: int, prior: float,
    epochs: int = 300, rate: float = 0.1, decay: float = 3e-4, batch: int = 50_000, seed: int = 0,
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the non-negative PU risk with the logistic loss (Adam steps)."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(n_features + 1)
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    weights[-1] = np.log(prior / (1 - prior))

    def part(texts: list[np.ndarray]):
        sizes = [len(t) for t in texts]
        rows, columns = np.repeat(np.arange(len(texts)), sizes), np.concatenate([*texts, np.zeros(0, np.int64)])
        z = weights[-1] + np.bincount(rows, weights[columns], minlength=len(texts))
        return rows, columns, 1 / (1 + np.exp(-z)), z

    def gradient(rows, columns, by_text):
        out = np.bincount(columns, by_text[rows], minlength=n_features + 1)
        out[-1] = by_text.sum()
        return out

    batches = max(1, len(unlabelled) // batch)
    for _ in range(epochs):
        p_order, u_order = rng.permutation(len(positive)), rng.permutation(len(unlabelled))
        for p, u in zip(np.array_split(p_order, batches), np.array_split(u_order, batches)):
            if not len(p) or not len(u):
                continue
            p_rows, p_columns, p_chance, p_z = part([positive[i] for i in p])
            u_rows, u_columns, u_chance, u_z = part([unlabelled[i] for i in u])
            harmless = np.logaddexp(0, u_z).mean() - prior * np.logaddexp(0, p_z).mean()
            as_harmless = gradient(u_rows, u_columns, u_chance / len(u)) - prior * gradient(p_rows, p_columns, p_chance / len(p))
            if harmless >= 0:
                slope = prior * gradient(p_rows, p_columns, (p_chance - 1) / len(p)) + as_harmless
            else:
                slope = -as_harmless
            slope[:-1] += decay * weights[:-1]
            step += 1
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def train(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample: int = 6000,
) -> ToxicityModel:
    """Fit on at most about ``sample`` toxic and ``2 * sample`` unlabelled whole texts.

    The class prior is the share of toxic texts among the labelled ones.
    Labels other than "toxic" are not used as examples.  Without any toxic
    example every text scores 0.
    """
    rows = texts_of(documents, id_col, text_col).where("text is not null")
    marks = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).where("toxic is not null")
    seen = marks.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -30.0)
    if not seen["toxic"]:
        return nothing
    prior = min(max(seen["toxic"] / seen["n"], 0.001), 0.9)
    draw = lambda share, salt: F.pmod(F.xxhash64(F.col("doc_id"), F.lit(salt)), F.lit(1_000_000)) < int(min(1.0, share) * 1_000_000)
    # About ``sample`` ids at most, whatever the number of labels: no text moves to find them.
    chosen = marks.where("toxic = 1").where(draw(sample / seen["toxic"], 1)).select("doc_id")
    toxic = rows.join(F.broadcast(chosen), "doc_id", "left_semi")
    unlabelled = rows.where(draw(2 * sample / max(rows.count(), 1), 2))
    examples = toxic.withColumn("toxic", F.lit(True)).union(unlabelled.withColumn("toxic", F.lit(False)))
    examples = examples.persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
        if not sizes.get(True) or not sizes.get(False):
            return nothing
        counts = examples.mapInArrow(_count_features, "feature long, toxic long, other long").groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
        )
        share_toxic, share_other = F.col("toxic") / sizes[True], (F.col("other") + 1) / sizes[False]
        excess = (share_toxic - share_other) / F.sqrt(share_other / sizes[True])
        best = counts.where(excess >= MIN_EXCESS)
        table = np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64))

        def known(batches):
            for block in text_blocks(batches):
                rows, at = _known_features(block, table)
                lists = np.split(at.astype(np.int32), np.searchsorted(rows, np.arange(1, block.rows.num_rows)))
                yield pa.RecordBatch.from_arrays([block.rows.column(2), pa.array([x.tobytes() for x in lists])], ["toxic", "features"])

        found = examples.mapInArrow(known, "toxic boolean, features binary").toPandas()
    finally:
        examples.unpersist()
    parts = {k: [np.frombuffer(x, np.int32) for x in found.features[found.toxic == k]] for k in (True, False)}
    weights, intercept = fit_nnpu(parts[True], parts[False], len(table), prior)
    return ToxicityModel(table, weights, intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; a null text scores as an empty one."""
    rows = texts_of(documents, id_col, text_col)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for block in text_blocks(batches):
            found, at = _known_features(block, model.features)
            z = model.intercept + np.bincount(found, model.weights[at], minlength=block.rows.num_rows)
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.array(1 / (1 + np.exp(-z)))], ["doc_id", "score"])

    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
