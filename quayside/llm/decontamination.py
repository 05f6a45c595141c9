"""Benchmark items inside a corpus, also reworded ones, by latent semantic retrieval.

Passages of the corpus are TF-IDF vectors over the words of the benchmark.  A
randomised block-Krylov SVD gives a small latent space: it starts from the
items' own vectors and random ones, and one distributed pass multiplies them
by the passage matrix and its transpose.  Every passage of every document is
compared with every item by cosine there, a long item in pieces of a passage's
length, and candidates are settled on the words of the whole item: the longest
common subsequence must cover most of the item, or a good part of it together with
its answer, the last sentence.  Of an item whose parts stand in another order,
most of each sentence, or of the item begun at another word, must be there.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import IS_SPACE, LOWER, hash_ranges, lookup, rolling_sums, spans_of, text_blocks, window_hashes
from quayside.llm.tables import texts_of

#: Passages are two neighbouring steps of so many words; each step starts one.
STEP = 16
PASSAGE = 2 * STEP
#: Extra random directions of the latent space besides one per piece.
EXTRA = 32
#: Pieces are searched for in groups of this many, each with its own latent space.
GROUP = 256
LEAST_COSINE = 0.35
#: A candidate also holds this share of the piece's TF-IDF weight. Three passages cover a piece of up to
#: two passages' length, so one of them has a third of it.
LEAST_WEIGHT = 0.25
#: Share of the item's words in order that settles it, or does so together with the answer.
COPIED, REWORDED, ANSWERED = 0.57, 0.53, 0.8
#: Share of its words that settles an item in another order, and the share in order that even such an item has.
MOVED, STILL = 0.8, 0.3
#: Words in more than this share of the passages tell little. Copies of items don't count, or a much-copied
#: item would hide itself; a copy is text that has so many words in a row in common with an item.
COMMON, COPY = 0.02, 4
#: Cells of the largest matrix and length of the longest list that a task keeps at once.
CELLS = 1 << 22

IS_WORD = ~IS_SPACE
IS_WORD[[b for b in range(33, 128) if not chr(b).isalnum()]] = False


class Piece(NamedTuple):
    """A part to search for, with its item's number, all words of the item and those of each sentence (as hashes)."""

    item: int
    part: np.ndarray
    words: np.ndarray
    sentences: list[np.ndarray]


class Holders(NamedTuple):
    """Pieces that hold term t, ``pieces[bounds[t]:bounds[t + 1]]``, and its share of their TF-IDF weight."""

    bounds: np.ndarray
    pieces: np.ndarray
    shares: np.ndarray


class Items(NamedTuple):
    """A group of pieces of benchmark items, and their latent vectors."""

    pieces: list[Piece]
    latent: np.ndarray
    terms: np.ndarray
    basis: np.ndarray
    holders: Holders


def _words(data: np.ndarray, offsets: np.ndarray):
    spans = spans_of(IS_WORD[data], offsets)
    return spans, hash_ranges(rolling_sums(LOWER[data]), spans.starts, spans.ends)


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return _words(data, np.array([0, len(data)]))[1]


def _sentences(text: str) -> list[np.ndarray]:
    return [words for words in map(_hashes, re.split(r"(?<=[.?!])\s+", text.strip())) if len(words)]


def pieces_of(item: int, text: str) -> list[Piece]:
    """The whole item, or parts of at most a passage's length if it is longer than two passages."""
    words, sentences = _hashes(text), _sentences(text)
    parts = np.array_split(words, -(-len(words) // PASSAGE)) if len(words) > 2 * PASSAGE else [words]
    return [Piece(item, part, words, sentences) for part in parts]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence; one bit of an integer per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_ = full
    for word in b.tolist():
        hit = open_ & places.get(word, 0)
        if hit:
            open_ = (open_ + hit | open_ - hit) & full
    return len(a) - open_.bit_count()


def share_found(piece: Piece, near: np.ndarray) -> float:
    """The share of the item's words that ``near`` has, or 0 if that doesn't settle it."""
    n = len(piece.words)
    share = common_words(piece.words, near) / n
    if share >= COPIED:
        return share
    answer = piece.sentences[-1] if len(piece.sentences) > 1 else ()
    if share >= REWORDED and len(answer) and common_words(answer, near) >= ANSWERED * len(answer):
        return share
    if share >= STILL:
        moved = max(sum(common_words(words, near) for words in piece.sentences), common_words(np.tile(piece.words, 2), near)) / n
        if moved >= MOVED:
            return min(moved, 1.0)
    return 0.0


def _steps(block, terms: np.ndarray):
    """Occurrences of ``terms`` (term, step, word), the document and number of each step that has some, and the words."""
    spans, hashes = _words(block.data, block.offsets)
    at, known = lookup(terms, hashes)
    place = np.flatnonzero(known)
    row = np.searchsorted(spans.bounds, place, "right") - 1
    inside = (place - spans.bounds[row]) // STEP
    code, step = np.unique(row << 32 | inside, return_inverse=True)
    return at[place], step, place, code, spans, hashes


def phrases_of(pieces: list[Piece]) -> dict[int, np.ndarray]:
    """Sorted hashes of all runs of ``COPY`` words in the items, by length; a shorter item is one run."""
    runs: dict[int, list[np.ndarray]] = {}
    for piece in pieces:
        size = min(COPY, len(piece.part))
        runs.setdefault(size, []).append(window_hashes(piece.part, size))
    return {size: np.unique(np.concatenate(found)) for size, found in runs.items()}


def _in_copies(place: np.ndarray, hashes: np.ndarray, phrases: dict[int, np.ndarray]) -> np.ndarray:
    """Whether the words at ``place`` (all that items have) stand in a copy of an item."""
    copied = np.zeros(len(hashes), bool)
    for size, table in phrases.items():
        firsts = np.flatnonzero(place[size - 1 :] - place[: len(place) - size + 1] == size - 1)
        words = place[firsts]
        runs = window_hashes(hashes[place], size)[firsts]
        for k in range(size):
            copied[words[lookup(table, runs)[1]] + k] = True
    return copied[place]


def _count_terms(batches, terms, phrases):
    counts, steps = np.zeros(len(terms), np.int64), 0
    for block in text_blocks(batches):
        at, step, place, _, spans, hashes = _steps(block, terms)
        pairs = np.unique((step * len(terms) + at)[~_in_copies(place, hashes, phrases)])
        counts += np.bincount(pairs % len(terms), minlength=len(terms))
        steps += int((-(-np.diff(spans.bounds) // STEP)).sum())
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(terms))), pa.array(np.concatenate([[steps], counts]))], ["term", "n"])


def _add_pairs(total: np.ndarray, start: np.ndarray, pairs: np.ndarray) -> None:
    """Add to ``total`` what pairs of terms (first * number of terms + second) give for ``start``, in both directions."""
    n = len(start)
    height = max(1, CELLS // n)
    for lo in range(0, n, height):
        hi = min(lo + height, n)
        own = pairs[(pairs >= lo * n) & (pairs < hi * n)] - lo * n
        counts = np.bincount(own, minlength=(hi - lo) * n).reshape(-1, n).astype(np.float32)
        total[lo:hi] += counts @ start
        total += counts.T @ start[lo:hi]


def _multiply(batches, terms, start):
    """This task's share of A'(A start), with A the TF-IDF steps: ``start`` has the term weights in it.

    A'A says how often two terms share a step. Steps are short, so counting
    these pairs takes far less time than adding up rows of ``start`` for each.
    """
    total = np.zeros(start.shape, np.float64)
    alone = np.zeros(len(terms), np.int64)
    pairs, waiting = [], 0
    for block in text_blocks(batches):
        at, step, *_ = _steps(block, terms)
        alone += np.bincount(at, minlength=len(terms))
        for k in range(1, STEP):
            first = np.flatnonzero(step[k:] == step[:-k])
            if not len(first):
                break
            pairs.append(at[first] * len(terms) + at[first + k])
            waiting += len(first)
            if waiting >= CELLS:
                _add_pairs(total, start, np.concatenate(pairs))
                pairs, waiting = [], 0
    if pairs:
        _add_pairs(total, start, np.concatenate(pairs))
    total += alone[:, None] * start
    yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["part"])


def latent_items(rows: DataFrame, pieces: list[Piece]) -> Items:
    """Latent space, fitted on all passages, and vectors for one group of pieces."""
    terms = np.unique(np.concatenate([piece.part for piece in pieces]))
    phrases = phrases_of(pieces)
    counted = rows.mapInArrow(lambda b: _count_terms(b, terms, phrases), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1)
    counts[counted.term + 1] = counted.n
    steps, counts = max(counts[0], 1), counts[1:]
    telling = counts <= max(COMMON * steps, 3)
    for piece in pieces:
        # Reworded copies are counted, so every piece keeps the rarer half of its words.
        own_terms = np.searchsorted(terms, np.unique(piece.part))
        telling[own_terms[np.argsort(counts[own_terms], kind="stable")[: -(-len(own_terms) // 2)]]] = True
    weight = np.where(telling, np.log((steps + 1) / (counts + 1)), 0)
    own = np.zeros((len(terms), len(pieces)))
    for i, piece in enumerate(pieces):
        np.add.at(own[:, i], np.searchsorted(terms, piece.part), 1)
    own *= weight[:, None]
    start = np.hstack([own, np.random.default_rng(0).normal(size=(len(terms), EXTRA))])
    # Words without weight would only add zeros.
    useful = weight > 0
    known, scaled = terms[useful], (start * weight[:, None])[useful].astype(np.float32)
    parts = rows.mapInArrow(lambda b: _multiply(b, known, scaled), "part binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32))
    product = np.zeros(start.shape)
    product[useful] = parts.treeReduce(np.add).reshape(scaled.shape) * weight[useful, None]
    # Rayleigh-Ritz in spirit: the items' own directions stay exact, the strongest others complete them.
    exact, _ = np.linalg.qr(own)
    rest = product - exact @ (exact.T @ product)
    others, strengths, _ = np.linalg.svd(rest, full_matrices=False)
    # Directions without strength are rounding errors, and not at right angles to the items' own.
    others = others[:, strengths > 1e-8 * np.linalg.norm(product)]
    basis = np.hstack([exact, others[:, :EXTRA]])
    latent = own.T @ basis
    norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    latent /= norms[:, None]
    shares = (own * weight[:, None] / norms**2)[useful]
    term, piece = np.nonzero(shares)
    holders = Holders(np.searchsorted(term, np.arange(len(known) + 1)), piece, shares[term, piece])
    return Items(pieces, latent.astype(np.float32), known, (basis * weight[:, None])[useful].astype(np.float32), holders)


def _near_pieces(at: np.ndarray, step: np.ndarray, joined: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Passages (by their first step) and pieces of whose weight they hold ``LEAST_WEIGHT``.

    The latent space has the items' own directions exactly, so this needs only
    the words that a passage shares with a piece, not its latent vector.
    """
    bounds, pieces, shares = items.holders
    n, found = len(items.pieces), []
    height = max(1, CELLS // n)
    for lo in range(0, len(joined), height):
        hi = min(lo + height, len(joined))
        # The last passage reaches into the step after it.
        own = slice(*np.searchsorted(step, [lo, hi + 1]))
        sizes = bounds[at[own] + 1] - bounds[at[own]]
        ends = np.cumsum(sizes)
        holder = np.arange(sizes.sum()) + np.repeat(bounds[at[own]] - ends + sizes, sizes)
        held = np.bincount(np.repeat(step[own] - lo, sizes) * n + pieces[holder], shares[holder], (hi + 1 - lo) * n).reshape(-1, n)
        passages = held[:-1] + held[1:] * joined[lo:hi, None]
        passage, piece = np.nonzero(passages >= LEAST_WEIGHT)
        found.append((passage + lo, piece))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _cosines(passage: np.ndarray, piece: np.ndarray, at: np.ndarray, step: np.ndarray, joined: np.ndarray, items: Items) -> np.ndarray:
    """Cosines of passages and pieces in the latent space; only the steps of these passages are added up."""
    wanted = np.zeros(len(joined) + 1, bool)
    wanted[passage] = True
    wanted[passage[joined[passage]] + 1] = True
    own = np.flatnonzero(wanted[step])
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(step[own])) + 1])
    sums = np.vstack([np.add.reduceat(items.basis[at[own]], firsts), np.zeros((1, items.basis.shape[1]), np.float32)])
    place = np.cumsum(wanted) - 1
    different, which = np.unique(passage, return_inverse=True)
    vectors = sums[place[different]] + sums[np.where(joined[different], place[different + 1], -1)]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return np.einsum("ij,ij->i", vectors[which], items.latent[piece])


def _search(block, items: Items, best: dict[tuple[int, int], tuple[float, float]]) -> None:
    """Put the share of common words and the cosine of every item found in a block into ``best``, by row and item."""
    at, step, _, code, spans, hashes = _steps(block, items.terms)
    if not len(code):
        return
    joined = np.append(code[1:] == code[:-1] + 1, False)
    near, pieces = _near_pieces(at, step, joined, items)
    if not len(near):
        return
    cosines = _cosines(near, pieces, at, step, joined, items)
    shares: dict[tuple[int, int, int], float] = {}
    for k in np.flatnonzero(cosines >= LEAST_COSINE).tolist():
        p, cosine = near[k], float(cosines[k])
        piece = items.pieces[pieces[k]]
        item, words = piece.item, piece.words
        row, first = int(code[p] >> 32), int(code[p] & 0xFFFFFFFF) * STEP
        lo, hi = spans.bounds[row], spans.bounds[row + 1]
        lo, hi = int(max(lo, lo + first - len(words))), int(min(hi, lo + first + PASSAGE + len(words)))
        if (item, lo, hi) not in shares:
            shares[item, lo, hi] = share_found(piece, hashes[lo:hi])
        if shares[item, lo, hi]:
            best[row, item] = max(best.get((row, item), (0.0, 0.0)), (shares[item, lo, hi], cosine))


def find_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``common`` (share of the item's words) and ``cosine``.

    The benchmark is the query set and must fit in memory; it is searched for
    in groups of ``GROUP`` pieces, and ``cosine`` is that of an item's closest piece.  Null or wordless documents and items match
    nothing.
    """
    rows = texts_of(documents, id_col, text_col).where("text is not null")
    kind = rows.schema["doc_id"].dataType.simpleString()
    own = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").collect()
    items = sorted((r["item"], r["text"]) for r in own if len(_hashes(r["text"])))
    pieces = [piece for number, (_, text) in enumerate(items) for piece in pieces_of(number, text)]
    groups = [latent_items(rows, pieces[k : k + GROUP]) for k in range(0, len(pieces), GROUP)]
    shared = documents.sparkSession.sparkContext.broadcast((groups, [item for item, _ in items]))

    def search(batches):
        groups, ids = shared.value
        for block in text_blocks(batches):
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for group in groups:
                _search(block, group, best)
            found = [(row, ids[item], *scores) for (row, item), scores in best.items()]
            yield pa.RecordBatch.from_arrays(
                [
                    block.rows.column(0).take(pa.array([f[0] for f in found], pa.int64())), pa.array([f[1] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.float64()), pa.array([f[3] for f in found], pa.float64()),
                ],
                ["doc_id", "item_id", "common", "cosine"],
            )

    return rows.mapInArrow(search, f"doc_id {kind}, item_id long, common double, cosine double")
