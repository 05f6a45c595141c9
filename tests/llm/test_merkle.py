"""The stored trees and proofs against a plain recursive version."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import merkle
from quayside.llm.queries import document_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and every leaf's siblings from the bottom up."""
    siblings, at, row = [""] * len(leaves), list(range(len(leaves))), list(leaves)
    while len(row) > 1:
        for i, node in enumerate(at):
            first = node // 16 * 16
            siblings[i] += "".join(row[first:node] + row[node + 1 : first + 16])
        row = [digest("".join(row[i : i + 16])) for i in range(0, len(row), 16)]
        at = [node // 16 for node in at]
    return row[0], siblings


def plain_proofs(rows):
    """Per (group, id, leaf): subroot, root and all siblings."""
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[g] = plain_tree([leaf for _, leaf in groups[g]])
    root, above = plain_tree([trees[g][0] for g in names])
    return sorted(
        (str(key), leaf, trees[g][0], root, own + above[i])
        for i, g in enumerate(names)
        for (key, leaf), own in zip(groups[g], trees[g][1])
    )


@pytest.mark.parametrize("height", [1, 2, 3, 4, 5])
def test_places_fill_the_tree_once(height):
    found = np.concatenate([merkle.places(depth, np.arange(16**depth), height) for depth in range(height)])
    assert np.array_equal(np.sort(found), np.arange(merkle.n_nodes(height)))


@pytest.mark.parametrize("block_levels", [1, 2, 3])
def test_proofs_equal_a_plain_tree(spark, block_levels):
    rng = random.Random(block_levels)
    sizes = {None: 3, "": 1, "hot": 700, "é": 17, "z": 16, "Z": 257, **{f"s{i}": 1 + i % 3 for i in range(20)}}
    rows = [(g, rng.randrange(10**6), digest(str(rng.random()))) for g, n in sizes.items() for _ in range(n)]
    rows += [("hot", None, digest("no id")), rows[10], rows[10]]
    table = spark.createDataFrame(rows, "source string, id long, leaf string").repartition(5)
    claimed = F.when(F.col("id") % 7 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = merkle.prove(merkle.build_manifest(table.withColumn("copy", claimed), "id", "source", "leaf", "copy", block_levels)).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.siblings) for r in found) == plain_proofs(rows)
    assert all((r.folded_root == r.root) == (r.id is None or r.id % 7 != 0) for r in found)


def test_manifest_of_odd_documents(spark, odd_documents, odd_texts, tmp_path):
    odd_texts = [text and text.capitalize() for text in odd_texts]
    odd_documents.withColumn("text", F.concat(F.upper(F.substring("text", 1, 1)), F.lower(F.substring("text", 2, 10**6)))).withColumn(
        "n_chars", F.length("text")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_manifest(spark, str(tmp_path)).collect()
    rows = []
    for i, text in enumerate(odd_texts):
        source = "here" if i % 3 else None
        rows.append((source, i, plain_leaf([i, source, "en", None if text is None else len(text), text])))
    want = plain_proofs(rows)
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == [(*w[:4], digest(w[4])) for w in want]
    changed = {i for i, text in enumerate(odd_texts) if zlib.crc32(str(i).encode()) % 5 == 0 and re.search("[A-Z]", text or "")}
    assert changed and {r.doc_id for r in found if not r.verified} == changed


def test_no_rows_give_no_proofs(spark):
    table = spark.createDataFrame([], "source string, id long, leaf string")
    assert merkle.prove(merkle.build_manifest(table, "id", "source", "leaf")).count() == 0
