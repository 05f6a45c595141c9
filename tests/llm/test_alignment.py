"""Token alignment against both tokenizer libraries and plain loops over bytes."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers

from quayside.llm.alignment import align_tokenizers, merge_ends
from quayside.llm.queries import document_alignment


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def plain_alignment(texts, libraries):
    """Rows of the result in order, by comparing all tokens of a text byte by byte."""
    a, b = libraries
    byte_of = {v: k for k, v in bytes_to_characters().items()}
    everything = []
    for text in texts:
        tokens = [], []
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            tokens[0].extend((i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in encoded.ids)
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                tokens[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if any(b"".join(p for _, p in side) != b" " + text.encode() for side in tokens):
                tokens = [], []
        owners = [[n for n, (_, p) in enumerate(side) for _ in p] for side in tokens]
        links = list(dict.fromkeys(zip(*owners)))
        groups, group = [], ([], [])
        ends = [np.cumsum([len(p) for _, p in side]).tolist() for side in tokens]
        for end in sorted({*ends[0], *ends[1]}):
            for side in (0, 1):
                if end in ends[side]:
                    group[side].append(str(tokens[side][ends[side].index(end)][0]))
            if end in ends[0] and end in ends[1]:
                groups.append("|".join(map(",".join, group)))
                group = [], []
        everything.append((tokens, [(tokens[0][i][0], tokens[1][j][0]) for i, j in links], groups))
    counts = collections.Counter(pair for _, links, _ in everything for pair in set(links))
    most = collections.defaultdict(int)
    for (first, _), n in counts.items():
        most[first] = max(most[first], n)
    return [
        (len(t[0]), len(t[1]), len(groups), len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for t, links, groups in everything
    ]


def bytes_to_characters():
    """How byte-level vocabularies show bytes: printable ones as themselves, others from U+0100 on."""
    shown = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    return shown | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}


@pytest.mark.parametrize("piece", [1, 2, 7, 64])
def test_merge_in_pieces_equals_a_walk(piece):
    rng = random.Random(piece)
    for _ in range(60):
        size = rng.randint(1, 300)
        a, b = (np.array(sorted({size, *rng.sample(range(1, size + 1), rng.randint(0, size))})) for _ in "ab")
        spans = [list(zip([0, *ends[:-1].tolist()], ends.tolist())) for ends in (a, b)]
        want = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if max(s, t) < min(e, f)]
        found = merge_ends(a, b, piece)
        assert list(zip(found.a.tolist(), found.b.tolist())) == want
        both = sorted({*a.tolist()} & {*b.tolist()})
        assert a[found.a_done - 1].tolist() == b[found.b_done - 1].tolist() == both


def test_alignment_equals_plain_loops(spark, odd_documents, odd_texts, libraries, tmp_path):
    more = ["say <|endoftext|> and <s> aloud", "a▁b", "nul\x00 byte", " \t x", "👩‍👩‍👧 family", "of the of the of"]
    texts = [t if t is None or len(t) < 20_000 else t[:20_000] for t in odd_texts] + more
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string").repartition(3)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    want = plain_alignment(texts, libraries)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found = sorted(document_alignment(spark, str(tmp_path)).select(columns).collect())
    assert [tuple(r) for r in found] == [
        (i, *w[:-1], hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "") for i, w in enumerate(want)
    ]


def test_very_long_white_space(spark, libraries):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_200_000 + "b"
    rows = spark.createDataFrame([(1, text), (1, "b")], "doc_id int, text string")
    found = align_tokenizers(rows, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").orderBy("n_a").collect()
    assert found[1].n_a == len(libraries[0].encode(" " + text, add_special_tokens=False).ids) and found[0].groups


def test_no_texts(spark, no_documents):
    folder = os.environ["TOKENIZER_DIR"]
    assert align_tokenizers(no_documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0
