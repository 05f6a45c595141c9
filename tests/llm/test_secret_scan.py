"""Sure findings against a plain search, and the network's held-out accuracy.  All secrets here are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from quayside.llm import secret_scan
from quayside.llm.queries import document_secrets


def plain_spans(text):
    """Kind, start and end of the sure findings, found one kind after another from left to right."""
    found = []
    names = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "apikey", "api_key"))
    for m in re.finditer(f"({names})[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", text):
        if len(m.group(2)) >= 6:
            found.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m.group()) >= least]
    return [span for _, _, span in sorted(found)]


SECRETS = [
    "Password: hunter2", 'say "api_key" = \'abc.DEF/12+3=\' now', "token: short", "TOKEN=secret=abcdefgh", "password: token: abcdefgh",
    "AKIA" + "Q7" * 8, "xAKIA" + "Q" * 15 + " AKIA", "é日 " + "0a" * 12 + "g" + "f" * 23, "ſecret=abcdefg", "toKen=abcdefg",
    "toKen = " + "9f" * 20 + '"', "passwd=" + "x" * 5000, "0123456789" * 300, "auth_key = 'fK29sLq8Zx01bTrW7uYc'", "secret\n=abcdefgh",
]


def test_sure_findings_equal_a_plain_search(spark, odd_texts, tmp_path):
    rng = random.Random(2)
    texts = odd_texts + SECRETS + [" ".join(rng.choices(SECRETS, k=rng.randint(1, 9))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, findings int").repartition(3)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_secrets(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        want = plain_spans(text)
        counts = tuple(sum(s.startswith(kind) for s in want) for kind in ("assign", "access", "hex"))
        assert (row.n_assign, row.n_access, row.n_hex) == counts, text
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        spans = row.spans.split(",") if row.spans else []
        assert [s for s in spans if not s.startswith("learned")] == want
        bounds = [tuple(map(int, s.split(":")[1:])) for s in spans]
        assert bounds == sorted(bounds, key=lambda b: b[0])
        added = [b for s, b in zip(spans, bounds) if s.startswith("learned")]
        sure = [b for s, b in zip(spans, bounds) if not s.startswith("learned")]
        assert all(end <= s or start >= e for start, end in added for s, e in sure)


def test_network_finds_other_secrets_and_leaves_prose_alone(spark):
    secret = "fK29sLq8Zx01bTrW7uYc"
    rows = [(1, f"é auth_key = '{secret}' next"), (2, "An incomprehensibilities-rich paragraph about www.example.com/index.html"), (3, None)]
    found = {r.doc_id: r.findings for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(f.kind, rows[0][1][f.start : f.end]) for f in found[1]] == [("learned", secret)]
    assert found[2] == found[3] == []


def test_held_out_accuracy():
    model, fresh = secret_scan.default_model(), secret_scan.made_up_findings(4000, seed=99)
    texts = [(f.before.encode(), f.candidate.encode(), f.after.encode()) for f in fresh]
    offsets = np.concatenate([[0], np.cumsum([sum(map(len, t)) for t in texts])])
    starts = offsets[:-1] + [len(t[0]) for t in texts]
    data = np.frombuffer(b"".join(b"".join(t) for t in texts), np.uint8)
    codes = secret_scan.windows(data, offsets, starts, starts + [len(t[1]) for t in texts])
    scores, secret = secret_scan.score_windows(model, codes), np.array([f.secret for f in fresh])
    passed = scores >= np.array(model.thresholds)[secret_scan.is_named(codes).astype(int)]
    assert passed[secret].mean() >= 0.93 and passed[~secret].mean() <= 0.01
    sure = scores > 0.8
    assert secret[sure].mean() == pytest.approx(scores[sure].mean(), abs=0.05)


def test_no_documents(spark, no_documents):
    assert secret_scan.find_secrets(no_documents).count() == 0
