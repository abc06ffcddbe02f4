"""Document quality by a sparse ensemble of rules that runs as one Spark column.

Small decision trees are grown over a few text statistics. Each path in a tree is a rule, a
conjunction of thresholds. A logistic regression with a lasso penalty keeps the few rules that
matter, and these are compiled into a column expression, so whole corpora are scored without
leaving Spark's own functions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Test = tuple[str, bool, float]  # statistic, whether it must be above the threshold, threshold

SYMBOLS = "#$%&*|!<>{}[]\\^~=_@+"


class QualityRules(NamedTuple):
    bias: float
    rules: list[tuple[tuple[Test, ...], float]]  # conjunction, weight


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; all are 0 for a text without words."""
    text = F.coalesce(F.when(text.rlike(r"\S"), text), F.lit(""))
    words = F.array_remove(F.split(text, r"\s+"), "")
    lines = F.array_remove(F.split(text, r"\n"), "")
    size, n_words = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / size

    return {
        "log_words": F.log(n_words),
        "word_length": F.length(text) / n_words,
        "symbols": share(SYMBOLS),
        "capitals": share(string.ascii_uppercase),
        "digits": share(string.digits),
        "sentence_ends": share(".?"),
        "repeated_words": 1 - F.greatest(F.size(F.array_distinct(words)), F.lit(1)) / n_words,
        "doubled_words": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s++\1(?!\S)")) / n_words,
        "repeated_lines": 1 - F.greatest(F.size(F.array_distinct(lines)), F.lit(1)) / F.greatest(F.size(lines), F.lit(1)),
        "words_per_line": F.log(n_words / F.greatest(F.size(lines), F.lit(1))),
    }


def tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], tries: list[int], depth: int,
               least: int) -> list[tuple[Test, ...]]:
    """The paths to every node but the root of a tree grown on the statistics numbered ``tries``."""
    if not depth or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (0.0, -1, 0.0)
    for j in tries:
        by = np.argsort(x[:, j], kind="stable")
        values, ones = x[by, j], np.cumsum(y[by])
        n = np.arange(1, len(y))
        left, right = ones[:-1] / n, (ones[-1] - ones[:-1]) / (len(y) - n)
        gain = n * (len(y) - n) * (left - right) ** 2  # what the split takes off the variance, up to a factor
        gain[(values[1:] == values[:-1]) | (n < least) | (len(y) - n < least)] = 0
        i = int(gain.argmax())
        if gain[i] > best[0]:
            best = (float(gain[i]), j, float((values[i] + values[i + 1]) / 2))
    _, j, threshold = best
    if j < 0:
        return []
    rules = []
    for above in (False, True):
        rows = (x[:, j] > threshold) == above
        test = (names[j], above, threshold)
        rules += [(test,), *((test, *rest) for rest in tree_rules(x[rows], y[rows], names, tries, depth - 1, least))]
    return rules


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic regression whose weights shrink to exactly zero."""
    mean = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
    w, bias = np.zeros(x.shape[1]), float(np.log(mean / (1 - mean)))
    ahead, ahead_bias, t = w.copy(), bias, 1.0
    rate = 4 / (1 + np.linalg.norm(x, 2) ** 2 / len(y))
    for _ in range(steps):  # accelerated proximal gradient
        off = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - y
        new = ahead - rate * (off @ x) / len(y)
        new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
        new_bias, new_t = ahead_bias - rate * float(off.mean()), (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_bias = new + (t - 1) / new_t * (new - w), new_bias + (t - 1) / new_t * (new_bias - bias)
        w, bias, t = new, new_bias, new_t
    return bias, w


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_id_col: str = "doc_id", label_col: str = "quality", most_rows: int = 20_000, trees: int = 24,
                depth: int = 3, penalty: float = 1e-3) -> QualityRules:
    """Rules learned from at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    Rows without id or label are left out. Without labels every text scores one half.
    """
    # At most `most_rows` rows of two numbers.
    sample = F.broadcast(labels.select(F.col(label_id_col).cast("long").alias("sample_id"),
                                       F.col(label_col).cast("double").alias("label"))
                         .dropna().orderBy(F.xxhash64("sample_id"), "sample_id").limit(most_rows))
    rows = (docs.select(F.col(id_col).cast("long").alias("sample_id"), F.col(text_col).alias("text"))
            .join(sample, "sample_id"))
    stats = text_statistics(F.col("text"))
    found = np.array([tuple(r) for r in rows.select("label", *[c.alias(n) for n, c in stats.items()]).collect()],
                     dtype=float).reshape(-1, len(stats) + 1)
    y, x, names = found[:, 0], found[:, 1:], list(stats)
    if not len(y):
        return QualityRules(0.0, [])
    random = np.random.default_rng(7)
    rules: dict[tuple[Test, ...], None] = {}
    for _ in range(trees):
        rows_in = random.integers(0, len(y), len(y))
        tries = random.choice(len(names), 5, replace=False).tolist()
        rules.update(dict.fromkeys(tree_rules(x[rows_in], y[rows_in], names, tries, depth, max(5, len(y) // 500))))
    place = {n: j for j, n in enumerate(names)}
    holds = np.array([np.all([(x[:, place[n]] > t) == above for n, above, t in rule], axis=0) for rule in rules],
                     dtype=float).reshape(len(rules), len(y)).T
    if not rules:
        return QualityRules(float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))), [])
    bias, weights = lasso_logistic(holds, y, penalty)
    return QualityRules(bias, [(rule, float(w)) for rule, w in zip(rules, weights) if w])


def quality_score(text: Column, model: QualityRules) -> Column:
    """The probability, from 0 to 1, that a text is good; null counts as empty."""
    stats = F.struct(*[c.alias(n) for n, c in text_statistics(text).items()])

    def score(s: Column) -> Column:
        total = F.lit(model.bias)
        for rule, weight in model.rules:
            holds = F.lit(True)
            for name, above, threshold in rule:
                holds = holds & ((s[name] > threshold) if above else (s[name] <= threshold))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    return F.get(F.transform(F.array(stats), score), 0)  # so that the statistics are worked out once a text
