"""Quality classifier trained without labels.

A few heuristic labellers each vote good, bad or nothing on a document.  Their
votes overlap, so expectation-maximisation can estimate how accurate each one is
and how likely each pattern of votes means a good document.  These posteriors
then label the training rows of a linear scorer over hashed word features,
which also judges documents on which the labellers stay silent.

All documents are counted for the EM step; only patterns of votes, of which
there are at most three to the number of labellers, reach the driver.  The
scorer is fitted on a bounded sample, ``training_rows``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 256
CACHE_WORDS = 1_000_000
SYMBOLS = "#$%&*|<>{}[]\\^~=_@+"
#: Punctuation that plain words may carry at their edges.
EDGE_MARKS = ".,;:!?()'\"-–—«»„“”‘’¿¡…"
GOOD, BAD, SILENT = "+", "-", "0"


def _vote(value: float, good_up_to: float, bad_from: float) -> str:
    return GOOD if value <= good_up_to else BAD if value >= bad_from else SILENT


def votes(text: str) -> str:
    """One character per labeller; a text of under three words gets no vote.

    The first asks for plain prose.  The others each look for one defect (symbol
    runs, repeated words, separators standing alone, missing sentence ends), so
    a bad document is usually seen by two of them.
    """
    words = text.split()
    n = len(words)
    if n < 3:
        return SILENT * 5
    symbols = sum(map(text.count, SYMBOLS)) / n
    repeats = sum(map(eq, words, words[1:])) / n
    loners = sum(len(w) == 1 and not w.isalnum() for w in words) / n
    plain = sum(map(str.isalpha, [w.strip(EDGE_MARKS) for w in words])) / n - repeats
    sentences = sum(map(text.count, ".!?")) / n
    return (
        _vote(-plain, -0.9, -0.8)
        + _vote(symbols, -1, 0.15)
        + _vote(repeats, -1, 0.1)
        + _vote(loners, -1, 0.1)
        + (_vote(-sentences, -0.03, -0.005) if n >= 50 else SILENT)
    )


def estimate_labellers(patterns: dict[str, int], rounds: int = 100) -> tuple[np.ndarray, dict[str, float]]:
    """Accuracy table [labeller, class, vote] and the probability of good for each pattern, by EM.

    It starts from labellers that are right four times in five, which fixes
    which class is the good one.
    """
    if not patterns:
        return np.zeros((0, 2, 3)), {}
    keys = sorted(patterns)
    weight = np.array([patterns[k] for k in keys], float)
    cast = np.array([[(GOOD + BAD + SILENT).index(v) for v in k] for k in keys])
    one_hot = np.eye(3)[cast]
    table = np.tile([[0.64, 0.16, 0.2], [0.16, 0.64, 0.2]], (cast.shape[1], 1, 1))
    prior = np.array([0.8, 0.2])
    for _ in range(rounds):
        joint = np.log(prior) + np.einsum("plv,lcv->pc", one_hot, np.log(table))
        posterior = np.exp(joint - joint.max(1, keepdims=True))
        posterior /= posterior.sum(1, keepdims=True)
        mass = posterior * weight[:, None]
        table = np.einsum("pc,plv->lcv", mass, one_hot) + 1.0
        table /= table.sum(2, keepdims=True)
        prior = (mass.sum(0) + 1) / (weight.sum() + 2)
    return table, dict(zip(keys, posterior[:, 0].tolist()))


class _WordFeature(dict):
    """Feature of a word: short words by themselves, others by their shape (letters a, digits 0, symbols)."""

    def __missing__(self, word: str) -> int:
        shape = word.lower() if len(word) <= 4 else re.sub(r"[0-9]+", "0", re.sub(r"[^\W\d_]+", "a", word))
        code = 1469598103934665603
        for byte in shape.encode("utf-8", "replace")[:64]:
            code = (code ^ byte) * 1099511628211 % (1 << 64)
        if len(self) > CACHE_WORDS:
            self.clear()
        self[word] = feature = 1 + (code >> 32) % (FEATURES - 1)
        return feature


_features = _WordFeature()


def features(text: str) -> np.ndarray:
    """Share of each hashed feature among the words; entry 0 is the share of words that repeat the one before."""
    words = text.split()
    counts = np.bincount(np.fromiter(map(_features.__getitem__, words), np.int64, len(words)), minlength=FEATURES).astype(float)
    counts[0] = sum(map(eq, words, words[1:]))
    return counts / max(len(words), 1)


def _map_texts(docs: DataFrame, kept: str, compute, name: str, kind: str, arrow: pa.DataType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([compute(text or "") for text in batch.column(1).to_pylist()], arrow)
            yield pa.RecordBatch.from_arrays([batch.column(0), values], [kept, name])

    return docs.select(kept, "text").mapInArrow(run, f"{kept} {docs.schema[kept].dataType.simpleString()}, {name} {kind}")


def score_quality(docs: DataFrame, threshold: float = 0.5, training_rows: int = 10_000, seed: int = 7) -> DataFrame:
    """(doc_id, score, keep) of every document: probability of good text, and whether it reaches ``threshold``.

    Null text counts as empty; a text without words has no feature and gets the
    scorer's base rate.  If all training documents look alike, everyone gets the
    mean posterior.  Each input row gives one output row.
    """
    cast = _map_texts(docs, "doc_id", votes, "votes", "string", pa.string())
    patterns = {r["votes"]: r["count"] for r in cast.groupBy("votes").count().collect()}
    total = sum(patterns.values())
    _, posterior = estimate_labellers(patterns)

    def training_row(text: str) -> list[float]:
        good = posterior.get(votes(text), 0.5)
        return [good, *features(text)]

    sample = docs.sample(fraction=min(1.0, training_rows / max(total, 1)), seed=seed)
    rows = _map_texts(sample, "doc_id", training_row, "row", "array<double>", pa.list_(pa.float64()))
    labelled = rows.select(
        (F.col("row")[0] >= 0.5).cast("double").alias("label"),
        F.abs(F.col("row")[0] * 2 - 1).alias("weight"),
        array_to_vector(F.slice("row", 2, FEATURES)).alias("features"),
    ).where(F.col("weight") > 0)
    mean = sum(posterior[k] * n for k, n in patterns.items()) / max(total, 1)
    weights, intercept = np.zeros(FEATURES), float(np.log((mean + 1e-6) / (1 - mean + 1e-6)))
    if labelled.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30).fit(labelled)
        weights, intercept = model.coefficients.toArray(), model.intercept

    def score(text: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(features(text) @ weights + intercept, -500, 500))))

    scored = _map_texts(docs, "doc_id", score, "score", "double", pa.float64())
    return scored.withColumn("keep", F.col("score") >= threshold)
