"""Alignment of two tokenizers: which tokens of a text cover the same bytes.

Both tokenizers cut the bytes of a text into consecutive tokens.  Walking both
lists of token ends in ascending order visits every overlapping pair once, and
where both lists end a token, a group of tokens is complete.  That walk is
partitioned along its merge path: the texts of a block form one long merge, a
binary search on each of its diagonals finds where a piece of equal work begins,
however long or short the texts are, and all pieces advance side by side in
numpy.  Pieces report overlaps and common ends; groups that reach across pieces
are put together from these.

How many texts link a pair of ids is counted over all documents.  Blocks ask for
the counts of their distinct pairs, so a pair that every text has costs one row
a block, and no table of pairs is sent to all tasks.
"""

from __future__ import annotations

import functools
import json
import os
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import text_blocks
from quayside.llm.tables import stored, texts_of

#: Steps of the merge that one piece takes.
PIECE = 64
#: The usual word pattern of byte-level BPE.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Runs of white space that the pattern's look-ahead can't take.
LONG_GAP = re.compile(r"\s{100000}")


class ByteTokens:
    """A byte-level BPE tokenizer file: ids of texts, and the bytes of every id."""

    def __init__(self, content: str):
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        model = json.loads(content)
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(map(self.byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.content = content
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece
        self.sizes = np.array(list(map(len, self.pieces)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [self._gaps(t) if len(t) > 100_000 and LONG_GAP.search(t) else self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]

    def _gaps(self, text: str) -> np.ndarray:
        """The same ids from the slower library, which takes any white space."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        slow = tokenizers.Tokenizer.from_str(self.content)
        slow.encode_special_tokens = True
        return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)


class PieceTokens:
    """A sentencepiece model: ids of texts, and the bytes of every id."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            plain = not self.model.is_control(i) and not self.model.is_unknown(i)
            self.pieces.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() if plain else b"")
        self.sizes = np.array(list(map(len, self.pieces)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.uint32) for ids in self.model.encode(texts, num_threads=1)]


class Merge(NamedTuple):
    """Overlapping tokens (positions in both lists), and how many tokens of each list end at each common end."""

    a: np.ndarray
    b: np.ndarray
    a_done: np.ndarray
    b_done: np.ndarray


def merge_ends(a_ends: np.ndarray, b_ends: np.ndarray, piece: int = PIECE) -> Merge:
    """Merge two ascending lists of token ends over the same bytes, in pieces of ``piece`` steps.

    Of equal ends the one of list A comes first.
    """
    n_a, n_b = len(a_ends), len(b_ends)
    if not n_a or not n_b:
        return Merge(*[np.zeros(0, np.int64)] * 4)
    diagonals = np.arange(0, n_a + n_b, piece)
    low, high = np.maximum(0, diagonals - n_b), np.minimum(diagonals, n_a)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        further = open_ & (a_ends[np.minimum(middle, n_a - 1)] <= b_ends[np.maximum(diagonals - 1 - middle, 0)])
        low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
    a_at, b_at = low, diagonals - low
    far = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a_ends, far), np.append(b_ends, far)
    shape = (piece, len(diagonals))
    a_seen, b_seen, overlap, common = np.empty(shape, np.int64), np.empty(shape, np.int64), np.empty(shape, bool), np.empty(shape, bool)
    start = np.maximum(np.where(a_at > 0, a_ends[a_at - 1], 0), np.where(b_at > 0, b_ends[b_at - 1], 0))
    for step in range(piece):
        a_end, b_end = a_ends[a_at], b_ends[b_at]
        end = np.minimum(a_end, b_end)
        a_seen[step], b_seen[step], common[step] = a_at, b_at, a_end == b_end
        overlap[step] = (end > start) & (end < far)
        from_a = a_end <= b_end
        a_at = np.minimum(a_at + from_a, n_a)
        b_at = np.minimum(b_at + ~from_a, n_b)
        start = end
    overlap, common = overlap.T, common.T & overlap.T
    a_seen, b_seen = a_seen.T, b_seen.T
    return Merge(a_seen[overlap], b_seen[overlap], a_seen[common] + 1, b_seen[common] + 1)


class Aligned(NamedTuple):
    """Texts of a block by both tokenizers: all ids, and where each text's ids begin."""

    a: np.ndarray
    b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray

    def merge(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Merge:
        return merge_ends(np.cumsum(a_sizes[self.a]), np.cumsum(b_sizes[self.b]))


def _bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def tokenize(texts: list[str | None], a: ByteTokens, b: PieceTokens) -> Aligned:
    """Ids of both tokenizers; a text that either doesn't give back byte by byte has none."""
    some = [i for i, t in enumerate(texts) if t]
    found = [(np.zeros(0, np.uint32),) * 2] * len(texts)
    a_ids, b_ids = a.encode([" " + texts[i] for i in some]), b.encode([texts[i] for i in some])
    for i, x, y in zip(some, a_ids, b_ids):
        want = b" " + texts[i].encode()
        if want == b"".join(map(a.pieces.__getitem__, x.tolist())) == b"".join(map(b.pieces.__getitem__, y.tolist())):
            found[i] = x, y
    nothing = [np.zeros(0, np.uint32)]
    return Aligned(
        np.concatenate([x for x, _ in found] + nothing), np.concatenate([y for _, y in found] + nothing),
        _bounds([len(x) for x, _ in found]), _bounds([len(y) for _, y in found]),
    )


def pair_keys(texts: Aligned, merge: Merge) -> np.ndarray:
    """The ids of each overlapping pair as one number."""
    return texts.a[merge.a].astype(np.int64) << 32 | texts.b[merge.b].astype(np.int64)


@functools.cache
def id_words(n: int) -> list[str]:
    """The ids below ``n`` as text, each with the three marks that may follow it."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def pack_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """Ids in as few bytes as the vocabulary needs, compressed."""
    return pa.compress(ids.astype(np.min_scalar_type(vocabulary)).tobytes(), "zstd", asbytes=True)


def unpack_ids(packed: bytes, n: int, vocabulary: int) -> np.ndarray:
    kind = np.min_scalar_type(vocabulary)
    return np.frombuffer(pa.decompress(packed, n * kind.itemsize, "zstd", asbytes=True), kind).astype(np.uint32)


def group_texts(texts: Aligned, merge: Merge) -> list[str]:
    """Per text its groups as ``a1,a2|b1;a3|b2,b3``."""
    n = len(texts.a) + len(texts.b)
    a_before, b_before = np.append(0, merge.a_done), np.append(0, merge.b_done)
    a_group = np.repeat(np.arange(len(merge.a_done)), np.diff(a_before))
    b_group = np.repeat(np.arange(len(merge.b_done)), np.diff(b_before))
    ids, ends = np.empty(n, np.int64), np.full(n, 0)
    a_place = np.arange(len(texts.a)) + b_before[a_group]
    b_place = np.arange(len(texts.b)) + a_before[b_group + 1]
    ids[a_place], ids[b_place] = texts.a, texts.b
    ends[a_place[merge.a_done - 1]], ends[b_place[merge.b_done - 1]] = 1, 2
    words = id_words(1 << int(max(ids, default=0)).bit_length())
    bounds, which = (texts.a_bounds + texts.b_bounds).tolist(), (ids * 3 + ends).tolist()
    return ["".join([words[i] for i in which[lo:hi]])[:-1] for lo, hi in zip(bounds, bounds[1:])]


_loaded: dict[tuple, tuple[ByteTokens, PieceTokens]] = {}


def _tokenizers(a_content: str, b_content: bytes) -> tuple[ByteTokens, PieceTokens]:
    """Both tokenizers of this Python worker, made once."""
    key = hash(a_content), hash(b_content)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = ByteTokens(a_content), PieceTokens(b_content)
    return _loaded[key]


def align_tokenizers(documents: DataFrame, byte_bpe_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every whole text, and count how usual its links are.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``
    (overlapping pairs), ``n_best`` (links whose pair of ids no other pair with
    the same first id beats in the number of texts that have it), ``count_sum``
    (those numbers added up over the links) and ``groups`` as text.  A null or
    empty text, or one that a tokenizer changes, has no tokens: zeros and ''.
    Rows that share an id are texts of their own.  The tokenizer files are read
    where the job is defined and travel with it.
    """
    with open(byte_bpe_path, encoding="utf-8") as f:
        a_content = f.read()
    with open(piece_path, "rb") as f:
        b_content = f.read()
    rows = texts_of(documents, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast((a_content, b_content))

    def tokens(batches):
        a, b = _tokenizers(*shared.value)
        for number, block in enumerate(text_blocks(batches)):
            texts = tokenize(block.rows.column(1).to_pylist(), a, b)
            merge = texts.merge(a.sizes, b.sizes)
            pairs, which = np.unique(pair_keys(texts, merge), return_inverse=True)
            owner = np.searchsorted(texts.a_bounds, merge.a, "right")
            once = np.unique(owner * max(len(pairs), 1) + which) % max(len(pairs), 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()),
                    pa.ListArray.from_arrays([0, block.rows.num_rows], block.rows.column(0)),
                    pa.array([np.diff(texts.a_bounds)], pa.list_(pa.int64())),
                    pa.array([np.diff(texts.b_bounds)], pa.list_(pa.int64())),
                    pa.array([pack_ids(texts.a, len(a.pieces))]),
                    pa.array([pack_ids(texts.b, len(b.pieces))]),
                    pa.array([pairs], pa.list_(pa.int64())),
                    pa.array([np.bincount(once, minlength=len(pairs))], pa.list_(pa.int64())),
                ],
                ["block", "ids", "n_a", "n_b", "a", "b", "pairs", "texts"],
            )

    blocks = stored(
        rows.mapInArrow(
            tokens,
            f"block long, ids array<{kind}>, n_a array<long>, n_b array<long>, a binary, b binary, pairs array<long>, texts array<long>",
        ),
        "token-blocks",
    )
    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "texts")).alias("pair")).select("block", "pair.pairs", "pair.texts")
    counts = stored(asked.groupBy("pairs").agg(F.sum("texts").alias("count")), "token-pairs")
    first = F.shiftright("pairs", 32)
    # One row for each id of the first vocabulary.
    most = counts.groupBy(first.alias("a")).agg(F.max("count").alias("most"))
    answers = asked.drop("texts").join(counts, "pairs").join(F.broadcast(most), first == F.col("a")).select(
        "block", "pairs", "count", (F.col("count") == F.col("most")).alias("best")
    )

    def settle(answers: pa.Table, block: pa.Table) -> pa.Table:
        a, b = _tokenizers(*shared.value)
        own = block.slice(0, 1)
        n_a, n_b = (np.array(own[c][0].as_py(), np.int64) for c in ("n_a", "n_b"))
        a_ids = unpack_ids(own["a"][0].as_py(), n_a.sum(), len(a.pieces))
        b_ids = unpack_ids(own["b"][0].as_py(), n_b.sum(), len(b.pieces))
        texts = Aligned(a_ids, b_ids, _bounds(n_a), _bounds(n_b))
        merge = texts.merge(a.sizes, b.sizes)
        pairs, count, best = (answers[c].to_numpy() for c in ("pairs", "count", "best"))
        order = np.argsort(pairs)
        at = order[np.searchsorted(pairs, pair_keys(texts, merge), sorter=order)]
        owner = np.searchsorted(texts.a_bounds, merge.a, "right") - 1
        groups = np.searchsorted(texts.a_bounds, merge.a_done - 1, "right") - 1

        def add_up(values, rows=owner):
            sums = np.zeros(len(n_a), np.int64)
            np.add.at(sums, rows, values)
            return sums

        return pa.table(
            {
                "doc_id": own["ids"].combine_chunks().values if own["ids"].num_chunks else [],
                "n_a": n_a, "n_b": n_b, "n_groups": add_up(1, groups), "n_links": add_up(1),
                "n_best": add_up(best[at].astype(np.int64)), "count_sum": add_up(count[at]),
                "groups": pa.array(group_texts(texts, merge), pa.string()),
            }
        )

    texts = blocks.drop("pairs", "texts").withColumnRenamed("block", "own")
    return answers.groupBy("block").cogroup(texts.groupBy("own")).applyInArrow(
        settle, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
