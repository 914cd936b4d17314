"""Document quality learned from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewright.llm.common import Scratch

# Scores are counted in steps of 1 / GRID; the chance of a preference changes by less than 0.002 within one.
GRID = 128
PENALTY = 1e-4
# Multiples of a Newton step that are tried, and the share of the loss that a step must gain for another one to follow.
STEPS = (0.25, 0.5, 1.0, 2.0, 4.0)
LEAST_GAIN = 1e-3


def text_features(text: str | None) -> np.ndarray:
    """How a text is written, not what it is about: byte frequencies and the shape of its words and lines."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(len(data), 1)
    lines = data.split(b"\n")
    words = data.split()
    spaces = counts[32] + counts[9] + counts[10] + counts[13]
    letters = counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum()
    shape = (
        np.log1p(len(data)) / 10,
        np.log1p(size / (spaces + 1)) / 3,
        len(set(lines)) / len(lines),
        np.log1p(size / len(lines)) / 10,
        counts[65:91].sum() / max(letters, 1),
        letters / size,
        sum(map(eq, words, words[1:])) / max(len(words), 1),
        float(not data),
    )
    return np.concatenate((np.sqrt(counts / size), shape)).astype(np.float32)


@dataclass(frozen=True)
class PairwiseModel:
    """Weights of a linear document score; ``threshold`` splits good from bad, ``scale`` is the scores' spread."""

    center: np.ndarray
    weights: np.ndarray
    threshold: float
    scale: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1, 0.5 at the threshold."""
        raw = (features - self.center) @ self.weights
        return 1 / (1 + np.exp(-np.clip((raw - self.threshold) / self.scale, -30, 30)))


def _packed_features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([text_features(t).tobytes() for t in texts], dtype=object)


def _matrix(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["features"]), np.float32).reshape(len(batch), -1)


def _score_counts(rows: DataFrame, center: np.ndarray, candidates: Sequence[np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """For each candidate's weights: the lowest grid place of a score, and the bad and good documents at each place from there."""
    weights = np.stack(candidates, axis=1) * GRID

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.rint((_matrix(batch) - center) @ weights).astype(np.int64)
            for k, column in enumerate(places.T):
                frame = pd.DataFrame({"candidate": k, "good": batch["good"], "place": column})
                yield frame.groupby(["candidate", "good", "place"], as_index=False).size()

    found = rows.mapInPandas(counted, "candidate int, good boolean, place bigint, size bigint")
    sums = found.groupBy("candidate", "good", "place").agg(F.sum("size").alias("size")).toPandas()
    counts = []
    for k in range(len(candidates)):
        part = sums[sums["candidate"] == k]
        lowest = int(part["place"].min()) if len(part) else 0
        table = np.zeros((2, int(part["place"].max()) - lowest + 1 if len(part) else 1))
        table[part["good"].to_numpy(int), part["place"].to_numpy(int) - lowest] = part["size"]
        counts.append((lowest, table))
    return counts


def _moments(rows: DataFrame, center: np.ndarray, spread: np.ndarray, weights: np.ndarray, lowest: int, table: np.ndarray) -> np.ndarray:
    """Sums over all documents of z z' by their curvature and, as the last row, of z by their pull.

    z are the standardised features and a constant 1.  ``table`` holds pull and
    curvature by kind and grid place of the score.
    """
    width = len(center) + 1

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            features = _matrix(batch) - center
            places = np.rint(features @ (weights * GRID)).astype(np.int64) - lowest
            pull, curvature = table[:, batch["good"].to_numpy(int), places.clip(0, table.shape[2] - 1)]
            z = np.column_stack((features / spread, np.ones(len(batch))))
            total += np.vstack((z.T * curvature, pull)) @ z
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.mapInPandas(summed, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums).reshape(width + 1, width))
    return parts.treeAggregate(np.zeros((width + 1, width)), np.add, np.add)


def _over_pairs(measure: Callable[[np.ndarray], np.ndarray], shares: np.ndarray) -> np.ndarray:
    """For every grid place, the mean of ``measure(other - own)`` over documents with these shares at each place."""
    n = len(shares)
    kernel = measure(np.arange(n - 1, -n, -1) / GRID)
    return np.fft.irfft(np.fft.rfft(shares, 2 * n - 1) * np.fft.rfft(kernel), 2 * n - 1)[n - 1 :]


def _chance(difference: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(difference, -30, 30)))


def _newton_step(
    rows: DataFrame, center: np.ndarray, spread: np.ndarray, w: np.ndarray, lowest: int, counts: np.ndarray
) -> np.ndarray:
    """Direction in which the loss over all pairs falls, from the score counts of the weights ``w``."""
    size = counts.sum(axis=1, keepdims=True)
    bad, good = counts / size
    # How likely a pair of each document is ranked wrongly, and how far from certain its pairs are.
    pull = np.stack((_over_pairs(lambda d: _chance(-d), good), -_over_pairs(_chance, bad)))
    curvature = np.stack([_over_pairs(lambda d: _chance(d) * _chance(-d), other) for other in (good, bad)])
    sums = _moments(rows, center, spread, w / spread, lowest, np.stack((pull / size, curvature / size)))
    mean, weight = sums[-2, :-1], sums[-2, -1]
    second = sums[:-2, :-1] - np.outer(mean, mean) / weight + PENALTY * np.eye(len(w))
    return -np.linalg.solve(second, sums[-1, :-1] + PENALTY * w)


def _loss(w: np.ndarray, counts: np.ndarray) -> float:
    """Mean logistic loss over all pairs of a good and a bad document, and the penalty on the weights."""
    bad, good = counts / counts.sum(axis=1, keepdims=True)
    return float(good @ _over_pairs(lambda d: np.logaddexp(0, d), bad) + PENALTY / 2 * w @ w)


def fit_pairwise(rows: DataFrame) -> PairwiseModel:
    """Bradley-Terry fit: P(a preferred to b) = sigmoid(score(a) - score(b)), over all pairs of a good and a bad document.

    ``rows`` (good, features) is read several times.  A document's part in the
    loss depends only on its own score and on how many documents of the other
    kind have which score.  Each Newton step therefore counts all scores on a
    fine grid and then sums the features of all documents, weighted by their
    pairs, without forming a pair.  The threshold is the score that leaves as
    many documents below it as there are bad ones.  With labels of one kind only
    there are no pairs, and every document scores on the side of that kind.
    """
    zero = np.zeros(len(text_features(None)))
    [(lowest, counts)] = _score_counts(rows, zero, [zero])
    bad, good = counts.sum(axis=1)
    if not bad or not good:
        return PairwiseModel(zero, zero, 1.0 if bad else -1.0, 1.0)
    sums = _moments(rows, zero, zero + 1, zero, 0, np.ones((2, 2, 1))) / (bad + good)
    covariance = sums[:-2, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1])
    # Rounded, so that the order in which the sums of the tasks are added leaves no trace.
    center = sums[-1, :-1].round(9)
    spread = np.sqrt(np.maximum(covariance.diagonal(), 0)).round(6) + 0.01

    w, loss, gain = zero, _loss(zero, counts), 1.0
    while gain > LEAST_GAIN:
        direction = _newton_step(rows, center, spread, w, lowest, counts)
        candidates = [(w + step * direction).round(6) for step in STEPS]
        found = _score_counts(rows, center, [c / spread for c in candidates])
        losses = [_loss(c, table) for c, (_, table) in zip(candidates, found)]
        best = int(np.argmin(losses))
        gain = 1 - losses[best] / loss
        if gain > 0:
            w, loss, (lowest, counts) = candidates[best], losses[best], found[best]

    weights = w / spread
    scale = round(float(np.sqrt(max(weights @ covariance @ weights, 0))) / 4, 9) + 1e-6
    [(lowest, counts)] = _score_counts(rows, center, [weights / scale])
    low, high = np.searchsorted(counts.sum(axis=0).cumsum(), [bad, bad + 1])
    return PairwiseModel(center, weights, (lowest + (low + high) / 2) / GRID * scale, scale)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PairwiseModel:
    """Fit a model on all labelled documents.

    Null labels and labels without a document are passed over.  The features
    are computed before the join, so that no text is shuffled, and stored while
    the model is fitted.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("good"))
    featured = docs.select(F.col(id_col).alias("id"), F.pandas_udf(_packed_features, "binary")(F.col(text_col)).alias("features"))
    scratch = Scratch(docs.sparkSession)
    rows = scratch.store(featured.join(known, "id").select("good", "features"))
    model = fit_pairwise(rows)
    scratch.drop(rows)
    return model


def quality_score(model: PairwiseModel, text: Column) -> Column:
    """Score of a whole text between 0 and 1; null counts as the empty text."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = [text_features(t) for t in texts]
            yield pd.Series(model.score(np.stack(features)) if features else [], dtype="float64")

    return F.pandas_udf(scores, "double")(text)
