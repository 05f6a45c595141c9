"""SentencePiece BPE encoding and decoding with the ids of the sentencepiece library.

BPE merges adjacent symbols by the score of the merged piece.  Its result is
the only sequence of pieces in which every adjacent pair is *compatible*, that
is, merging the text of the two pieces again gives just these two.  So a text
is encoded from left to right: take the longest piece that matches (one
Aho-Corasick pass finds them all) and is compatible with the piece before it;
where none fits, go back one piece and try a shorter one.  A prefix has one
encoding only, so a position that failed once always fails, and a bitfield of
failed positions keeps the search linear.

Merges never cross a point where two characters meet that no piece contains
side by side, such as a letter before a space.  Texts are cut there into chunks,
and the ids of recent chunks are remembered while a task runs.
"""

from __future__ import annotations

import codecs
import itertools

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import text_blocks
from quayside.llm.tables import texts_of

SPACE = "▁"
#: Stands for the piece before the first one.
START = (1 << 31) - 1
#: Stands for no further match.
NONE = -1
#: Most known pairs that a Python worker remembers, and most bytes of its latest and of its older chunks.
PAIRS = 50_000
CHUNK_BYTES = 3 << 20

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class BpeModel:
    """Encoder and decoder for one sentencepiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        self.byte_ids, self.ids, self.scores = {}, {}, {}
        self.pieces: list[bytes] = []
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.pieces.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i):
                self.pieces.append(b"")
            elif sp.is_unknown(i):
                self.pieces.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.scores[piece] = i, sp.get_score(i)
                self.pieces.append(piece.replace(SPACE, " ").encode())
        self._check(sp)
        self.texts = {i: piece for piece, i in self.ids.items()}
        self.sizes = {i: len(piece) for piece, i in self.ids.items()}
        self.characters = {piece for piece in self.ids if len(piece) == 1}
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.pieces))]
        self._index_matches()
        self.joined = self._joined_bytes()
        self.pairs: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drop the remembered chunks."""
        self.memory: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.remembered = 0

    def _check(self, sp) -> None:
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have byte fallback")
        if any(c not in self.ids for piece in self.ids for c in piece):
            raise ValueError("a piece has a character that is no piece itself")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece spans two words")
        if sp.encode("a  b") != sp.encode("a" + SPACE * 2 + "b") or sp.decode(sp.encode(" ﬁ ")) != " ﬁ ":
            raise ValueError("the model must not normalise its input")

    def _index_matches(self) -> None:
        """The automaton of all pieces, and what its longest match leads to.

        ``longest[prefix]`` is the longest piece that ``prefix``, a node of the
        automaton, starts with; ``shorter[piece]`` is the next shorter piece
        that the piece starts with.
        """
        self.automaton = ahocorasick.Automaton()
        self.reach = max(map(len, self.ids))
        self.longest: dict[str, int] = {}
        self.shorter: dict[int, int] = {}
        for piece in sorted(self.ids):
            self.automaton.add_word(piece, piece)
            best = NONE
            for size in range(1, len(piece) + 1):
                own = self.ids.get(piece[:size])
                if own is not None:
                    self.shorter[own], best = best, own
                self.longest[piece[:size]] = best

    def _joined_bytes(self) -> np.ndarray:
        """Whether two neighbouring UTF-8 bytes may lie in one piece, at first * 256 + second."""
        joined = np.zeros((256, 256), bool)
        joined[192:, 128:192] = joined[128:192, 128:192] = True
        for piece in self.ids:
            text = piece.replace(SPACE, " ").encode()
            joined[list(text[:-1]), list(text[1:])] = True
        return joined.ravel()

    def merge(self, text: str) -> list[str]:
        """Plain BPE: merge the best-scored adjacent pair, the leftmost of equals, until none is a piece."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their text is merged again."""
        known = self.pairs.get(left << 32 | right)
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            texts = [self.texts[i] for i in (left, right) if i != START]
            known = self.pairs[left << 32 | right] = self.merge("".join(texts)) == texts
        return known

    def _search(self, text: str) -> list[int]:
        """Ids of a text whose characters all are pieces."""
        match, longest, sizes, pairs, reach = self.automaton.longest_prefix, self.longest, self.sizes, self.pairs, self.reach
        path, before, at, failed = [], START, 0, bytearray(len(text) // 8 + 1)
        # The matcher reads all that it is given, so it gets no more than the longest piece may have.
        piece = longest[text[: match(text[:reach])]]
        while True:
            while piece != NONE:
                end = at + sizes[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = pairs.get(before << 32 | piece)
                    if fits or fits is None and self.compatible(before, piece):
                        break
                piece = self.shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= sizes[piece]
                piece, before = self.shorter[piece], path[-1] if path else START
                continue
            path.append(piece)
            rest = text[end : end + reach]
            if not rest:
                return path
            before, at, piece = piece, end, longest[rest[: match(rest)]]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode().replace(" ", SPACE)
        if self.characters.issuperset(text):
            return b"".join([self.packed[i] for i in self._search(text)])
        ids: list[int] = []
        for known, part in itertools.groupby(text, self.characters.__contains__):
            part = "".join(part)
            ids += self._search(part) if known else [self.byte_ids[b] for b in part.encode()]
        return b"".join([self.packed[i] for i in ids])

    def _recall(self, chunk: bytes) -> bytes:
        """Ids of a chunk, from memory if it came up lately."""
        packed = self.memory.get(chunk)
        if packed is None:
            packed = self.older.get(chunk) or self._encode_chunk(chunk)
            self.remembered += len(chunk) + len(packed)
            if self.remembered > CHUNK_BYTES:
                self.older, self.memory, self.remembered = self.memory, {}, len(chunk) + len(packed)
            self.memory[chunk] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids with begin and end ids, as little-endian 32-bit integers."""
        raw = [b" " + t.replace(SPACE, " ").encode() if t else b"" for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in raw])])
        content = b"".join(raw)
        begin, end = self.packed[self.begin], self.packed[self.end]
        if not content:
            return [begin + end] * len(texts)
        data = np.frombuffer(content, np.uint8)
        cut = ~self.joined[data[:-1].astype(np.int64) << 8 | data[1:]]
        cut[offsets[(offsets > 0) & (offsets < len(data))] - 1] = True
        starts = np.concatenate([[0], np.flatnonzero(cut) + 1])
        ends = np.append(starts[1:], len(data))
        recall, latest = self._recall, self.memory.get
        packed = [latest(chunk) or recall(chunk) for chunk in (content[a:b] for a, b in zip(starts.tolist(), ends.tolist()))]
        bounds = np.searchsorted(starts, offsets).tolist()
        return [begin + b"".join(packed[a:b]) + end for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; control ids give nothing, bytes that are no UTF-8 give U+FFFD each."""
        numbers = np.frombuffer(ids, "<u4")
        text = b"".join(map(self.pieces.__getitem__, numbers.tolist()))
        first = next((i for i in numbers[:16].tolist() if self.pieces[i]), None)
        if text[:1] == b" " and first not in self.byte_ids.values():
            text = text[1:]
        return text.decode("utf-8", "each_byte")


_loaded: dict[bytes, BpeModel] = {}


def _model(content: bytes) -> BpeModel:
    """The model of this Python worker, built once."""
    if content not in _loaded:
        _loaded.clear()
        _loaded[content] = BpeModel(content)
    return _loaded[content]


def _encoded(batches, model: BpeModel):
    """Ids and packed token ids of documents, block by block."""
    try:
        for block in text_blocks(batches):
            texts = [t or "" for t in block.rows.column(1).to_pylist()]
            yield block.rows.column(0), model.encode(texts)
    finally:
        model.forget()


def _read(model_path: str) -> bytes:
    with open(model_path, "rb") as f:
        return f.read()


def encode_documents(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (packed little-endian 32-bit integers) of every whole text.

    A null or empty text has just the begin and the end id.  The model file is
    read where the job is defined and travels with it (it has a fixed size).
    """
    content = _read(model_path)

    def encode(batches):
        for doc_ids, ids in _encoded(batches, _model(content)):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = texts_of(documents, id_col, text_col)
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds ``decoded``, the text of ``ids``, to the rows of ``encode_documents``."""
    content = _read(model_path)

    def decode(batches):
        model = _model(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = pa.array([model.decode(x) for x in rows.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(decode, f"doc_id {kind}, ids binary, decoded string")


def encode_and_decode(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``encode_documents`` followed by ``decode_documents``, in one pass through one Python worker per task."""
    content = _read(model_path)

    def both(batches):
        model = _model(content)
        for doc_ids, ids in _encoded(batches, model):
            texts = pa.array([model.decode(x) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary()), texts], ["doc_id", "ids", "decoded"])

    rows = texts_of(documents, id_col, text_col)
    return rows.mapInArrow(both, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded string")


def token_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """Number of ids and digests of the ids and of the text decoded from them."""
    return encode_and_decode(documents, model_path).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
