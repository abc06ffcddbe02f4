"""Toxic text from confirmed examples and unlabelled text alone.

Few documents are ever confirmed as toxic and nobody confirms the rest as clean, so unlabelled
text is a mixture with a known share of toxic documents. The classifier minimises the
non-negative positive-unlabelled risk: the loss of the unlabelled text as negatives, less the
part that its hidden toxic documents contribute, never below zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.common import batch_of, cut

STEMS = (4, 5, 6, 7)     # leading letters of a word that count beside the word itself
MOST_WORDS = 4           # different words with a feature that count; one alone is often chance
CACHED_WORDS = 1_000_000
EDGES = b" .,;:!?\"'()[]{}<>|*#$%&-_"


class ToxicityModel(NamedTuple):
    features: dict[bytes, int]
    weights: np.ndarray
    bias: float


def word_features(word: bytes) -> list[bytes]:
    """The word between white space without punctuation at its edges, and its stems."""
    word = word.strip(EDGES)
    letters = word.decode()
    return [word, *(letters[:n].encode() + b"*" for n in STEMS if len(letters) > n)] if word else []


def text_words(text: bytes) -> set[bytes]:
    return set(text.decode().lower().encode().split())


def positive_unlabelled_fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 800,
                            rate: float = 0.03, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear weights and bias that minimise the non-negative risk with the sigmoid loss.

    While the estimated loss of the clean part is below zero, the step undoes that excess
    instead of following the whole risk. Weights are never negative: the features were chosen as
    signs of toxic text, and none of them can clear a text. ``penalty`` shrinks them to exactly zero.
    """
    w = np.zeros(toxic.shape[1] + 1)
    w[-1] = -1.0
    first, second = np.zeros_like(w), np.zeros_like(w)

    def loss_and_slope(x: np.ndarray) -> tuple[float, np.ndarray]:
        """Mean loss as negatives; as positives it is one less that, with the opposite slope."""
        p = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
        g = p * (1 - p)
        return float(p.mean()), np.append(g @ x, g.sum()) / len(x)

    for step in range(1, steps + 1):
        (toxic_loss, toxic_slope), (rest_loss, rest_slope) = loss_and_slope(toxic), loss_and_slope(unlabelled)
        clean = rest_slope - prior * toxic_slope
        step_by = clean - prior * toxic_slope if rest_loss >= prior * toxic_loss else -clean
        first = 0.9 * first + 0.1 * step_by
        second = 0.999 * second + 0.001 * step_by ** 2
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        w[:-1] = np.maximum(w[:-1] - rate * penalty, 0)
    return w[:-1], float(w[-1])


def found_in(text: str) -> Counter:
    """In how many different words of a text each feature occurs."""
    return Counter(f for w in text_words(text.encode()) for f in word_features(w))


def telling_features(texts: DataFrame, n_toxic: int, n_unlabelled: int, most_features: int) -> dict[bytes, int]:
    """The features most over-represented in toxic texts, numbered, from rows of ``(kind, text)``.

    They are ranked by how many standard errors their share of toxic texts lies above the usual one.
    """
    schema = pa.schema([("kind", pa.int32()), ("feature", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(found_in(text))
                yield batch_of(schema, [kind] * len(found), found)

    usual = (F.col("rest") + 0.5) / (n_unlabelled + 1)
    surplus = (F.col("toxic") / n_toxic - usual) / F.sqrt(usual * (1 - F.least(usual, F.lit(0.99))) / n_toxic)
    best = (texts.mapInArrow(scan, "kind int, feature binary").groupBy("feature")
            .agg(F.count_if(F.col("kind") == 1).alias("toxic"), F.count_if(F.col("kind") == 0).alias("rest"))
            .where(F.col("toxic") >= max(3, 0.01 * n_toxic)).orderBy(surplus.desc(), "feature").limit(most_features))
    return {bytes(r.feature): i for i, r in enumerate(best.select("feature").collect())}


def feature_counts(texts: DataFrame, features: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """A row for each toxic and each unlabelled text with its count of every feature, one byte each."""
    schema = pa.schema([("kind", pa.int32()), ("counts", pa.binary())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(features)), dtype=np.uint8)
            for row, text in zip(counts, batch.column(1).to_pylist()):
                found = found_in(text)
                for f in found.keys() & features.keys():
                    row[features[f]] = min(found[f], MOST_WORDS)
            yield batch_of(schema, batch.column(0), [row.tobytes() for row in counts])

    rows = texts.mapInArrow(scan, "kind int, counts binary").collect()
    return tuple(np.frombuffer(b"".join(r.counts for r in rows if r.kind == kind), np.uint8)
                 .reshape(-1, len(features)).astype(np.float32) for kind in (1, 0))


def fit_toxicity(docs: DataFrame, toxic_ids: DataFrame, unlabelled_ids: DataFrame, prior: float,
                 id_col: str = "doc_id", text_col: str = "text", most_toxic: int = 3000, most_unlabelled: int = 6000,
                 most_features: int = 400) -> ToxicityModel:
    """Train on at most ``most_toxic`` confirmed and ``most_unlabelled`` unlabelled documents.

    Both id tables have one column; the documents are chosen by a hash of their ids.
    ``prior`` is the share of toxic documents in unlabelled text. Without any confirmed example,
    or any word that tells them apart, every text scores ``prior``. Texts stay in Spark's tasks: the driver gets the names of
    ``most_features`` features and one byte for each of them and each training row.
    """
    def chosen(ids: DataFrame, most: int, kind: int) -> DataFrame:
        number = F.col(ids.columns[0]).cast("long").alias("sample_id")
        return ids.select(number).orderBy(F.xxhash64("sample_id"), "sample_id").limit(most).withColumn("kind", F.lit(kind))

    # At most `most_toxic + most_unlabelled` rows of two numbers.
    sample = F.broadcast(chosen(toxic_ids, most_toxic, 1).union(chosen(unlabelled_ids, most_unlabelled, 0)))
    texts = cut(docs.select(F.col(id_col).cast("long").alias("sample_id"), F.col(text_col).alias("text"))
                .join(sample, "sample_id").select("kind", F.coalesce("text", F.lit("")).alias("text")))
    sizes = {r.kind: r["count"] for r in texts.groupBy("kind").count().collect()}
    prior = min(max(prior, 1e-3), 0.5)
    features = telling_features(texts, sizes[1], sizes[0], most_features) if len(sizes) == 2 else {}
    if not features:
        return ToxicityModel({}, np.zeros(0), float(np.log(prior / (1 - prior))))
    return ToxicityModel(features, *positive_unlabelled_fit(*feature_counts(texts, features), prior))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` of every row, from 0 to 1, over the whole text.

    A null text counts as empty and scores what a text without telling words does. Repeated
    rows all appear; an empty table gives no rows; other columns are not read.
    """
    schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[int, ...]] = {}

        def hits(word: bytes) -> tuple[int, ...]:
            found = known.get(word)
            if found is None:
                if len(known) > CACHED_WORDS:
                    known.clear()
                found = known[word] = tuple(model.features[f] for f in word_features(word) if f in model.features)
            return found

        for batch in batches:
            sums = []
            for text in batch.column(1).to_pylist():
                found = [i for w in text_words((text or "").encode()) for i in hits(w)]
                counts = np.minimum(np.bincount(found, minlength=len(model.weights)), MOST_WORDS) if found else None
                sums.append(model.bias + (float(counts @ model.weights) if found else 0.0))
            yield batch_of(schema, batch.column(0), 1 / (1 + np.exp(-np.clip(sums, -30, 30))))

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(scan, "id long, score double"))
