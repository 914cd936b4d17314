"""Language of whole texts by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Labelled documents of each language that a network is trained on.
TRAINING_ROWS = 1_000
TRAINING_WINDOWS = 4
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
# Windows that one pass holds in memory.
PASS_WINDOWS = 32


def text_windows(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows of WINDOW bytes (the last one padded with zeros), and each window's text number."""
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    data = [d + bytes(-len(d) % WINDOW) for d in data]
    owner = np.repeat(np.arange(len(data)), [len(d) // WINDOW for d in data])
    return np.frombuffer(b"".join(data), np.uint8).reshape(-1, WINDOW), owner


@dataclass
class ByteNetwork:
    """Byte embedding, filters of several widths with max pooling, and a softmax layer.

    All filters are stored as wide as the widest one; ``reach`` is 0 where a
    narrower filter ends.
    """

    languages: list[str]
    embedding: np.ndarray  # bytes x EMBEDDING
    filters: np.ndarray  # filters x width x EMBEDDING
    reach: np.ndarray  # filters x width x 1
    dense: np.ndarray  # filters and a constant x languages

    @classmethod
    def random(cls, languages: list[str], rng: np.random.Generator) -> ByteNetwork:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        widths = np.repeat(WIDTHS, FILTERS)
        reach = (np.arange(max(WIDTHS)) < widths[:, None]).astype(np.float32)[:, :, None]
        filters = draw(len(widths), max(WIDTHS), EMBEDDING, scale=0.25) * reach
        return cls(languages, draw(256, EMBEDDING, scale=1.0), filters, reach, draw(len(widths) + 1, len(languages), scale=0.1))

    def _filtered(self, windows: np.ndarray) -> np.ndarray:
        """Value of every filter at every place of every window: filters x windows x places."""
        width, places = self.filters.shape[1], windows.shape[1] - self.filters.shape[1] + 1
        planes = self.embedding.T.take(windows, axis=1)
        runs = np.concatenate([planes[:, :, k : k + places] for k in range(width)])
        values = self.filters.reshape(len(self.filters), -1) @ runs.reshape(len(runs), -1)
        return values.reshape(len(values), len(windows), places)

    def _scores(self, largest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        top = np.concatenate((largest.T, np.ones((largest.shape[1], 1), np.float32)), axis=1)
        return top, softmax(top @ self.dense)

    def step(self, windows: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One gradient step on the softmax loss; only the places that won the pooling carry a gradient."""
        values = self._filtered(windows)
        at = values.argmax(axis=2)
        top, error = self._scores(np.take_along_axis(values, at[:, :, None], 2)[:, :, 0])
        error[np.arange(len(target)), target] -= 1
        error /= len(target)
        back = (error @ self.dense[:-1].T).T
        self.dense -= rate * (top.T @ error)
        taken = windows[np.arange(len(windows))[:, None], at[:, :, None] + np.arange(self.filters.shape[1])]
        change = np.zeros_like(self.embedding)
        np.add.at(change, taken, back[:, :, None, None] * self.filters[:, None])
        self.filters -= rate * np.einsum("fn,fnwe->fwe", back, self.embedding[taken]) * self.reach
        self.embedding -= rate * change

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Language number and its probability per text, from the mean of the log-probabilities of all its windows."""
        windows, owner = text_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(windows), PASS_WINDOWS):
            scores = np.log(self._scores(self._filtered(windows[i : i + PASS_WINDOWS]).max(axis=2))[1] + 1e-6)
            np.add.at(total, owner[i : i + PASS_WINDOWS], scores)
        chance = softmax(total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None])
        return chance.argmax(axis=1), chance.max(axis=1)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def train_network(windows: np.ndarray, languages: Sequence[str], seed: int = 3, steps: int = 1500, batch: int = 48) -> ByteNetwork:
    """Train on windows and their languages; every language is drawn equally often."""
    known = sorted(set(languages))
    rng = np.random.default_rng(seed)
    network = ByteNetwork.random(known, rng)
    number = np.searchsorted(known, languages)
    pools = [np.flatnonzero(number == k) for k in range(len(known))]
    for i in range(steps if len(known) > 1 else 0):
        picked = np.concatenate([rng.choice(p, batch // len(pools) + 1) for p in pools])
        network.step(windows[picked], number[picked], 0.5 * (1 - i / steps))
    return network


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """TRAINING_WINDOWS windows of each text, at even distances from beginning to end."""
    for batch in batches:
        rows = []
        for lang, text in zip(batch["lang"], batch["text"]):
            windows, _ = text_windows([text])
            places = np.unique(np.linspace(0, len(windows) - 1, TRAINING_WINDOWS).astype(int))
            rows += [(lang, windows[k].tobytes()) for k in places]
        yield pd.DataFrame(rows, columns=["lang", "window"])


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """Train on windows of about TRAINING_ROWS documents of every language, chosen by a hash; None without any.

    A language with fewer documents gives all of them, however rare it is.
    Documents without a language or without a letter are passed over.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    labelled = docs.select(key.alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # One row per language.
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("size"))
    place = F.pmod("key", F.lit(1 << 30)) / F.lit(1 << 30)
    texts = labelled.join(F.broadcast(sizes), "lang").filter(place * F.col("size") < TRAINING_ROWS).select("lang", "text")
    sample = texts.mapInPandas(_sampled, "lang string, window binary").distinct().toPandas()
    if not len(sample):
        return None
    # Rows arrive in any order; sorting them makes the training repeatable.
    sample = sample.sort_values(["window", "lang"])
    windows = np.frombuffer(b"".join(sample["window"]), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, sample["lang"].to_list())


def language_of(network: ByteNetwork | None, text: Column) -> Column:
    """struct(lang, score) of a whole text; texts that are null or hold no letter are ``und`` with score 0."""

    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = network.predict(texts.to_list())
            yield pd.DataFrame({"lang": [network.languages[k] for k in lang], "score": score})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return unknown
    predicted = F.pandas_udf(predictions, "lang string, score double")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predicted).otherwise(unknown)
