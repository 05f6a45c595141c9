"""Secrets in texts: three sure patterns, and a small convolutional network for the rest.

The patterns find values assigned to names such as ``password``, cloud access
keys, and long hexadecimal strings.  Everything else that could be a secret (a
long unbroken string, or a shorter one that mixes letters and digits) is a
candidate, and a network reads the characters of each candidate and around it.
It is trained in numpy on labelled findings.  Its scores are calibrated on
findings that it has not learned from, and its thresholds recall a given
share of the secrets among those with as few false findings as possible.
"""

from __future__ import annotations

import functools
import random
import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import spans_of, text_blocks
from quayside.llm.tables import texts_of

#: The sure patterns by kind, the group that must have a least length, and that length.
PATTERNS = {
    "assign": (
        re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII), 2, 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+(?<=[0-9a-f]{24})"), 0, 24),
}
#: The kind of spans that only the network finds.
LEARNED = "learned"
#: Candidates have this many characters, or the smaller number if they have both letters and digits.
LONG, MIXED = 16, 8

#: Characters that the network sees: before a candidate, of its beginning, of its end, and behind it.
BEFORE, HEAD, TAIL, BEHIND = 20, 28, 8, 4
WIDTH, FILTERS = 5, 12


def _byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


IS_LETTER, IS_DIGIT = _byte_table(string.ascii_letters), _byte_table(string.digits)
IS_SECRET = IS_LETTER | IS_DIGIT | _byte_table("+/_.=-~")
#: Codes of bytes: 0 outside the text, 1 white space, 2 not ASCII, then the printable characters.
CODES = np.full(256, 2, np.int64)
CODES[:33] = CODES[127] = 1
CODES[33:127] = np.arange(3, 97)
N_CODES = 97


class Finding(NamedTuple):
    """A labelled finding: the candidate, the text before and after it, and whether it is a secret."""

    before: str
    candidate: str
    after: str
    secret: bool


class SecretModel(NamedTuple):
    """Filters over character codes, the output layer, the calibration, and a threshold for bare and for named candidates."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    calibration: tuple[float, float]
    thresholds: tuple[float, float]


def made_up_findings(n: int = 12_000, seed: int = 11) -> list[Finding]:
    """Labelled findings, made up from the forms of secrets and of strings that look similar."""
    rng = random.Random(seed)
    syllables = "an ber che de en fou ga heit io ka lich men ness ouv per que re sch tion und ver wh xi za the er ed in".split()
    names = (
        "pwd pass passphrase auth auth_key access_key client_key private_key credentials DB_PASS ACCESS_KEY bearer signing_key "
        "webhook_key session_key encryption_key admin_pw login_pw refresh_key master_key".split()
    )
    other_names = "file path url host version id name date page title ref size class style image build order phone model".split()

    def letters(alphabet: str, low: int, high: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    def word(low: int = 1, high: int = 4) -> str:
        text = "".join(rng.choices(syllables, k=rng.randint(low, high)))
        return rng.choice([text, text, text.capitalize(), text.upper()])

    def prose() -> str:
        return " ".join(word() for _ in range(rng.randint(0, 5))) + rng.choice([" ", " ", "\n", ". ", ", ", " (", ' "'])

    base62 = string.ascii_letters + string.digits
    secrets = [
        lambda: letters(base62, 16, 44),
        lambda: letters(base62 + "+/", 20, 60) + rng.choice(["", "=", "=="]),
        lambda: rng.choice(["ghp_", "sk_live_", "xoxb-", "glpat-", "npm_", "pk_test_"]) + letters(base62, 16, 40),
        lambda: "eyJ" + letters(base62, 14, 30) + "." + letters(base62 + "_-", 20, 40),
        lambda: letters(string.digits + "ABCDEF", 32, 64),
        lambda: letters(string.digits + "abcdef", 32, 64),
        lambda: letters(string.digits + string.ascii_uppercase, 20, 32),
    ]
    plain = [
        lambda: word(5, 12),
        lambda: word(2, 5) + "." + word(2, 5),
        lambda: letters(string.ascii_lowercase, 16, 26),
        lambda: letters("aeinrstlhuowydbcg", 16, 24).capitalize(),
        lambda: letters("AEINRSTLHUOWYDBCG", 3, 9) + "." + letters("AEINRSTLHUOWYDBCG", 12, 20),
        lambda: letters(string.digits, 16, 19),
        lambda: f"{rng.randint(1, 99)}.{rng.randint(1, 99)}.{rng.randint(1, 99)}-{word()}",
        lambda: f"{word()}{rng.randint(1, 99)}.{rng.choice(['example.com', 'example.org/index.html', 'pdf', 'tar.gz', 'html'])}",
        lambda: f"www.{word()}.com/{word()}/{word()}-{rng.randint(1, 9999)}.html",
        lambda: f"/{word()}/{word()}/{word()}_{rng.randint(1, 99)}/{word()}",
        lambda: f"20{rng.randint(10, 39)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}",
        lambda: "_".join([word(), word(), word()]) + str(rng.randint(1, 9)),
        lambda: "-".join([word(), word(), word(), str(rng.randint(1, 2030))]),
        lambda: rng.choice("=-_.") * rng.randint(16, 60),
        lambda: word(2, 4) + str(rng.randint(1, 2030)),
    ]
    found = []
    for i in range(n):
        secret = i % 3 == 0
        named = rng.random() < (0.7 if secret else 0.3)
        before = prose()
        if named:
            before += rng.choice(names if secret or rng.random() < 0.1 else other_names) + rng.choice(["=", ": ", " = ", '="', ": '", " = \""])
        short = secret and named and rng.random() < 0.3
        value = letters(base62, MIXED, 15) + "7x" if short else rng.choice(secrets if secret else plain)()
        found.append(Finding(before, value, rng.choice([" ", "\n", '" ', "' ", ", ", ""]) + prose(), secret))
    return found


def windows(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Character codes that the network sees of each candidate; those of the candidate and around it differ."""
    rows = np.searchsorted(offsets, starts, "right") - 1
    low, high = offsets[rows][:, None], offsets[rows + 1][:, None]
    starts, ends = starts[:, None], ends[:, None]
    at = np.concatenate(
        [starts + np.arange(-BEFORE, 0), starts + np.arange(HEAD), ends + np.arange(-TAIL, 0), ends + np.arange(BEHIND)], axis=1
    )
    codes = np.where((at >= low) & (at < high), CODES[data[np.clip(at, 0, max(len(data) - 1, 0))]], 0) if len(data) else np.zeros(at.shape, np.int64)
    own = (at >= starts) & (at < ends)
    own[:, :BEFORE] = False
    return codes + own * N_CODES


def _convolve(model: SecretModel, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greatest response of each filter (at least 0), and where it is."""
    steps = codes.shape[1] - WIDTH + 1
    response = np.broadcast_to(model.bias, (len(codes), steps, FILTERS)).copy()
    for k in range(WIDTH):
        response += model.filters[k][codes[:, k : k + steps]]
    where = response.argmax(axis=1)
    return np.maximum(np.take_along_axis(response, where[:, None], axis=1)[:, 0], 0), where


def _raw_scores(model: SecretModel, codes: np.ndarray) -> np.ndarray:
    parts = [_convolve(model, codes[i : i + 2048])[0] for i in range(0, len(codes), 2048)]
    return np.concatenate([*parts, np.zeros((0, FILTERS))]) @ model.weights[:-1] + model.weights[-1]


def score_windows(model: SecretModel, codes: np.ndarray) -> np.ndarray:
    """Calibrated probability of being a secret."""
    slope, offset = model.calibration
    return 1 / (1 + np.exp(-np.clip(slope * _raw_scores(model, codes) + offset, -30, 30)))


def is_named(codes: np.ndarray) -> np.ndarray:
    """Whether ``:`` or ``=`` stands within three characters before the candidate."""
    return np.isin(codes[:, BEFORE - 3 : BEFORE], CODES[list(b":=")]).any(axis=1)


def _calibrate(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-out scores (Newton's method, slightly regularised)."""
    x = np.stack([raw, np.ones(len(raw))], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (chance - labels) + 0.01 * (fit - [1.0, 0.0])
        fit = fit - np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + 0.01 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def _threshold(secret: np.ndarray, other: np.ndarray, recall: float) -> float:
    """The highest threshold that recalls enough of the secrets, lowered as far as no other string passes, but not below 0.5."""
    highest = secret[int((1 - recall) * len(secret))]
    below = other[other < highest]
    lowest = max(below[-1] if len(below) else 0.0, 0.5)
    return float(min(highest, secret[secret > lowest].min(initial=highest)))


def train(findings: list[Finding], recall: float = 0.95, epochs: int = 12, batch: int = 256, rate: float = 0.01, seed: int = 3) -> SecretModel:
    """Fit on three quarters of the labelled findings; calibrate and set thresholds on the rest.

    ``recall`` is the share of held-out secrets that each threshold must keep; a
    kind of candidate without held-out secrets gets the threshold 1.
    """
    texts = [(f.before.encode(), f.candidate.encode(), f.after.encode()) for f in findings]
    offsets = np.concatenate([[0], np.cumsum([sum(map(len, t)) for t in texts])])
    starts = offsets[:-1] + [len(t[0]) for t in texts]
    codes = windows(
        np.frombuffer(b"".join(b"".join(t) for t in texts), np.uint8), offsets, starts, starts + [len(t[1]) for t in texts]
    )
    labels = np.array([f.secret for f in findings], float)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(codes))
    held, learned = np.split(order, [len(order) // 4])
    shape = (WIDTH, 2 * N_CODES, FILTERS)
    parameters = [rng.normal(0, 0.15, shape), np.zeros(FILTERS), np.append(rng.normal(0, 0.5, FILTERS), 0.0)]
    means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
    for _ in range(epochs):
        rng.shuffle(learned)
        for at in range(0, len(learned), batch):
            rows = learned[at : at + batch]
            model = SecretModel(*parameters, (1.0, 0.0), (1.0, 1.0))
            hidden, where = _convolve(model, codes[rows])
            error = (1 / (1 + np.exp(-np.clip(hidden @ model.weights[:-1] + model.weights[-1], -30, 30))) - labels[rows]) / len(rows)
            back = error[:, None] * model.weights[:-1] * (hidden > 0)
            seen = np.stack([np.take_along_axis(codes[rows], where + k, axis=1) for k in range(WIDTH)])
            place = (np.arange(WIDTH)[:, None, None] * 2 * N_CODES + seen) * FILTERS + np.arange(FILTERS)
            slopes = [
                np.bincount(place.ravel(), np.broadcast_to(back, seen.shape).ravel(), minlength=np.prod(shape)).reshape(shape),
                back.sum(axis=0),
                np.append(hidden.T @ error, error.sum()),
            ]
            step += 1
            for p, slope, mean, square in zip(parameters, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = SecretModel(*parameters, (1.0, 0.0), (1.0, 1.0))
    model = model._replace(calibration=_calibrate(_raw_scores(model, codes[held]), labels[held]))
    scores, named = score_windows(model, codes[held]), is_named(codes[held])
    thresholds = []
    for kind in (False, True):
        secret, other = (np.sort(scores[(named == kind) & (labels[held] == label)]) for label in (1, 0))
        thresholds.append(_threshold(secret, other, recall) if len(secret) else 1.0)
    return model._replace(thresholds=tuple(thresholds))


@functools.cache
def default_model() -> SecretModel:
    """The network trained on the made-up findings."""
    return train(made_up_findings())


def candidates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of strings that could be secrets."""
    spans = spans_of(IS_SECRET[data], offsets)
    starts, ends = spans.starts, spans.ends
    some = ends - starts >= MIXED
    starts, ends = starts[some], ends[some]
    if not len(starts):
        return starts, ends
    letters, digits = (np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)]) for table in (IS_LETTER, IS_DIGIT))
    mixed = (letters[ends] > letters[starts]) & (digits[ends] > digits[starts])
    keep = mixed | (ends - starts >= LONG)
    return starts[keep], ends[keep]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, rank of the kind, and end of every sure finding, in that order."""
    found = []
    for rank, (pattern, group, least) in enumerate(PATTERNS.values()):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def find_secrets(documents: DataFrame, model: SecretModel | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``findings`` of every whole text: kind, start, end (in characters) and score of each.

    Findings of the patterns always stay; the network adds candidates that
    overlap none of them.  A null or empty text has no findings.
    """
    rows = texts_of(documents, id_col, text_col)
    shared = rows.sparkSession.sparkContext.broadcast(model or default_model())
    kinds = [*PATTERNS, LEARNED]
    finding = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches):
        model = shared.value
        for block in text_blocks(batches):
            data, offsets = block.data, block.offsets
            texts = block.rows.column(1).to_pylist()
            sure = [(row, *span) for row, text in enumerate(texts) if text for span in pattern_spans(text)]
            sure = np.array(sure, np.int64).reshape(-1, 4)
            # Characters begun up to and with each byte, to turn bytes into characters and back.
            begun = np.cumsum((data & 0xC0) != 0x80)
            first = np.append(0, begun)[offsets]
            in_bytes = [np.append(np.searchsorted(begun, first[sure[:, 0]] + sure[:, c] + 1), 0)[:-1] for c in (1, 3)]
            in_bytes[1] = np.minimum(in_bytes[1], offsets[sure[:, 0] + 1])
            starts, ends = candidates(data, offsets)
            covered = np.zeros(len(data) + 1, np.int32)
            np.add.at(covered, in_bytes[0], 1)
            np.add.at(covered, in_bytes[1], -1)
            covered = np.append(0, np.cumsum(np.cumsum(covered) > 0))
            free = covered[ends] == covered[starts]
            starts, ends = starts[free], ends[free]
            codes = windows(data, offsets, np.append(in_bytes[0], starts), np.append(in_bytes[1], ends))
            scores = score_windows(model, codes)
            added = scores[len(sure) :] >= np.array(model.thresholds)[is_named(codes[len(sure) :]).astype(int)]
            row = np.searchsorted(offsets, starts[added], "right") - 1
            more = np.stack(
                [row, np.append(0, begun)[starts[added]] - first[row], np.full(len(row), len(PATTERNS)), np.append(0, begun)[ends[added]] - first[row]],
                axis=1,
            )
            found = np.concatenate([sure, more])
            scores = np.append(scores[: len(sure)], scores[len(sure) :][added])
            order = np.lexsort((found[:, 2], found[:, 1], found[:, 0]))
            found, scores = found[order], scores[order]
            values = pa.StructArray.from_arrays(
                [pa.array([kinds[k] for k in found[:, 2].tolist()], pa.string()), pa.array(found[:, 1]), pa.array(found[:, 3]), pa.array(scores)],
                fields=list(finding),
            )
            bounds = np.searchsorted(found[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([block.rows.column(0), pa.ListArray.from_arrays(bounds, values)], ["doc_id", "findings"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, findings array<struct<kind: string, start: long, end: long, score: double>>")
