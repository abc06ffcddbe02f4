"""Secrets in text: fixed patterns, and a small character network for what they miss.

Every long unbroken string with a digit is a candidate, whatever stands around it. A
convolutional network over the characters of the candidate and its surroundings scores all of
them. It learns from findings known to be secrets or harmless and is calibrated on findings held
back from training. Its threshold recalls at least the wanted share of those. Where harmless
ones score well below, it lies halfway, as keys of a new kind score lower than known ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of

Span = tuple[str, int, int]  # kind, first character, end

KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")  # one of these is in every such assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 16  # characters of a candidate
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
# Numbers, and words that may end with a short number, as in paths and addresses.
HARMLESS = re.compile(r"[/_=+-]*(?:(?:[0-9]+|[A-Za-z][a-z]{0,19}[0-9]{0,4}|[A-Z]{2,20})(?:[/_=+-]+|\Z))+")

BEFORE, INSIDE, AFTER = 24, 48, 8  # characters that the network sees at once
STEP = 24                          # characters from one view of a long candidate to the next
WIDTH, FILTERS = 5, 24


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and then kind."""
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Unbroken strings of 16 characters or more with a digit."""
    return [m.span() for m in CANDIDATE.finditer(text) if re.search("[0-9]", m[0])]


def own_length(first: int, last: int, spans: list[dict]) -> int:
    """The longest part of a candidate that lies outside all pattern matches."""
    at, longest = first, 0
    for span in sorted((s for s in spans if s["score"] is None), key=lambda s: s["first"]):
        longest = max(longest, min(span["first"], last) - at)
        at = max(at, span["last"])
    return max(longest, last - at)


def surroundings(text: str, first: int, last: int) -> str:
    """Fixed-width view of a candidate: what precedes it, its start, what follows it."""
    return (text[max(0, first - BEFORE):first].rjust(BEFORE, "\0") + text[first:min(last, first + INSIDE)].ljust(INSIDE, "\0")
            + text[last:last + AFTER].ljust(AFTER, "\0"))


def windows(first: int, last: int) -> Iterator[tuple[int, int]]:
    """Overlapping parts of a candidate, each short enough for one view, that cover all of it."""
    for start in (*range(first, last - INSIDE, STEP), max(first, last - INSIDE)):
        yield start, min(start + INSIDE, last)


def without_keyword(text: str, first: int, last: int) -> list[str]:
    """Views of an assigned value without its keyword, and of a random key in its place.

    The random key has letters of both cases, which the values at hand may lack. No views if
    nothing but the keyword marks the value as a secret.
    """
    value = text[ASSIGN.match(text, first).start(2):last]
    if HARMLESS.fullmatch(value) or candidates(value) != [(0, len(value))]:
        return []
    before, after = text[max(0, first - BEFORE):first], text[last:last + AFTER]
    key = base64.b64encode(hashlib.sha512(value.encode()).digest()).decode()[:len(value)]
    return [surroundings(before + v + after, a, b) for v in (value, key)
            for a, b in windows(len(before), len(before) + len(v))]


def codes(views: list[str]) -> np.ndarray:
    """Characters as numbers under 128; all beyond ASCII are one."""
    points = np.frombuffer("".join(views).encode("utf-32-le"), "<u4").reshape(len(views), -1)
    return np.minimum(points, 127).astype(np.int64)


class SecretNetwork(NamedTuple):
    kernel: np.ndarray     # width, character, filter
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float           # calibration: score = 1 / (1 + exp(-(scale * output + offset)))
    offset: float
    threshold: float


def _convolve(kernel: np.ndarray, shift: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's largest response over the view, and where it was."""
    n = x.shape[1] - WIDTH + 1
    response = sum(kernel[k][x[:, k:k + n]] for k in range(WIDTH)) + shift
    at = response.argmax(axis=1)
    return np.maximum(np.take_along_axis(response, at[:, None], 1)[:, 0], 0), at


def network_scores(net: SecretNetwork, x: np.ndarray) -> np.ndarray:
    outputs = np.concatenate([_convolve(net.kernel, net.shift, x[i:i + 1024])[0] @ net.weights + net.bias
                              for i in range(0, len(x), 1024)])
    return 1 / (1 + np.exp(-np.clip(net.scale * outputs + net.offset, -30, 30)))


def candidate_scores(net: SecretNetwork, found: list[tuple[str, int, int]]) -> np.ndarray:
    """The highest score among the views of each candidate ``(text, first, last)``."""
    best = np.zeros(len(found))
    views = ((i, surroundings(text, a, b)) for i, (text, *place) in enumerate(found) for a, b in windows(*place))
    for part in batched(views, 4096):
        np.maximum.at(best, [i for i, _ in part], network_scores(net, codes([v for _, v in part])))
    return best


def fit_network(x: np.ndarray, y: np.ndarray, recall: float = 0.98, steps: int = 600, rate: float = 0.01) -> SecretNetwork:
    """Train on four fifths of the findings; calibrate and set the threshold on the rest."""
    random = np.random.default_rng(11)
    shuffled = random.permutation(len(y))
    held, train = shuffled[:max(2, len(y) // 5)], shuffled[max(2, len(y) // 5):]
    params = [random.normal(0, 0.1, (WIDTH, 128, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, FILTERS), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    kinds = [train[y[train] == k] for k in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(k, 32) for k in kinds if len(k)])
        kernel, shift, weights, bias = params
        pooled, at = _convolve(kernel, shift, x[rows])
        off = (1 / (1 + np.exp(-(pooled @ weights + bias[0]))) - y[rows]) / len(rows)
        back = off[:, None] * weights * (pooled > 0)
        grown = np.zeros_like(kernel)
        for k in range(WIDTH):  # only the place of the largest response had a say
            np.add.at(grown[k], (np.take_along_axis(x[rows], at + k, 1), np.arange(FILTERS)), back)
        slopes = [grown + 1e-4 * kernel, back.sum(axis=0), off @ pooled + 1e-4 * weights, np.array([off.sum()])]
        for p, g, a, b in zip(params, slopes, first, second):
            a += 0.1 * (g - a)
            b += 0.001 * (g * g - b)
            p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    net = SecretNetwork(params[0], params[1], params[2], float(params[3][0]), 1.0, 0.0, 0.5)
    outputs = _convolve(net.kernel, net.shift, x[held])[0] @ net.weights + net.bias
    scale, offset = 1.0, 0.0
    # Targets a little inside 0 and 1 keep the fit finite when the held-back findings are separable.
    n_true = y[held].sum()
    target = np.where(y[held] == 1, (n_true + 1) / (n_true + 2), 1 / (len(held) - n_true + 2))
    for _ in range(2000):
        off = 1 / (1 + np.exp(-np.clip(scale * outputs + offset, -30, 30))) - target
        scale, offset = scale - 0.02 * float((off * outputs).mean()), offset - 0.1 * float(off.mean())
    net = net._replace(scale=scale, offset=offset)
    true = np.sort(network_scores(net, x[held][y[held] == 1])) if n_true else np.array([0.5])
    highest = float(true[int((1 - recall) * len(true))])
    harmless = network_scores(net, x[held][y[held] == 0]).max() if n_true < len(held) else highest
    return net._replace(threshold=min(highest, (highest + float(harmless)) / 2))


def labelled_findings(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(view, is_secret)`` of candidates, or parts of long ones, that are known to be secrets or harmless.

    Those that a fixed pattern confirms are secrets. Assigned values are shown without their
    keyword too, so that the network knows keys by themselves. Numbers, paths and addresses are
    harmless. Any other candidate may be a secret that the patterns miss, and has no label.
    """
    schema = pa.schema([("view", pa.string()), ("is_secret", pa.int32())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                if found := candidates(text or ""):
                    known = pattern_spans(text)
                    for first, last in found:
                        near = [(s, e) for _, s, e in known if s < last and first < e]
                        harmless = not near and HARMLESS.fullmatch(text, first, last)
                        for a, b in windows(first, last) if near or harmless else ():
                            # A part that holds little of the secret shows neither.
                            if harmless or any(min(b, e) - max(a, s) >= min(16, e - s) for s, e in near):
                                rows.append((surroundings(text, a, b), int(not harmless)))
                    rows += [(v, 1) for kind, s, e in known if kind == "assign" for v in without_keyword(text, s, e)]
            if rows:
                yield batch_of(schema, *zip(*rows))

    return docs.select(F.col(text_col).alias("text")).mapInArrow(scan, "view string, is_secret int")


def fit_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: DataFrame | None = None,
                most_rows: int = 6000, recall: float = 0.98) -> SecretNetwork | None:
    """A network trained on at most ``most_rows`` labelled findings of each label, chosen by hash.

    ``findings(view, is_secret)`` default to the labelled candidates in ``docs``. None without findings of both labels.
    """
    findings = labelled_findings(docs, id_col, text_col) if findings is None else findings
    ranked = findings.dropna().distinct()
    rows = [r for label in (0, 1) for r in
            ranked.filter(F.col("is_secret") == label).orderBy(F.xxhash64("view")).limit(most_rows).collect()]
    y = np.array([r.is_secret for r in rows])
    if len(y) < 20 or y.min() == y.max():
        return None
    return fit_network(codes([r.view for r in rows]), y, recall)


def secret_spans(docs: DataFrame, network: SecretNetwork | None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, spans)`` of every row: pattern matches, and candidates that the network finds.

    Every candidate is scored. Those that lie in pattern matches but for a few characters are no
    finds of their own.

    ``spans`` is an array of ``(kind, first, last, score)`` in characters, ``last`` exclusive, by
    start and kind; ``score`` is null for pattern matches. A null text counts as empty; repeated
    rows all appear; an empty table gives no rows; other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("id", pa.int64()), ("spans", pa.list_(span))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, in_row, open_candidates = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                known = pattern_spans(text)
                found.append([dict(kind=k, first=a, last=b, score=None) for k, a, b in known])
                for a, b in candidates(text) if network else ():
                    open_candidates.append((text, a, b))
                    in_row.append(row)
            if open_candidates:
                scores = candidate_scores(network, open_candidates).tolist()
                for row, (_, a, b), score in zip(in_row, open_candidates, scores):
                    if score >= network.threshold and own_length(a, b, found[row]) >= SHORTEST:
                        found[row].append(dict(kind="network", first=a, last=b, score=score))
            for spans in found:
                spans.sort(key=lambda s: (s["first"], KINDS.index(s["kind"])))
            yield batch_of(schema, batch.column(0), found)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, spans array<struct<kind: string, first: long, last: long, score: double>>"))
