"""A quality classifier by nearest-neighbour voting in a latent-semantic space.

A text is described by its words, by how often each pair of character classes occurs in it and
by the share of its words that repeat the word before. Words are hashed to a fixed number of
terms. A bounded sample of labelled texts gives term weights and a latent basis (the leading
singular vectors of the sample). The labelled
vectors, ``sample * dimensions`` floats, are broadcast; every text is compared with all of
them by blocked cosine products, and the labels of its nearest neighbours are averaged with
their similarity as weight.

Defined results: a null or empty text is like no other and gets the mean label; without any
labelled text every score is 1; rows without a label are not learnt from; repeated rows get
equal scores.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.llm.words import words

# Labelled texts to learn from, at most: 1 MB of vectors to broadcast.
LABELLED_SAMPLE = 4096
DIMENSIONS = 64
NEIGHBOURS = 16
# Similarities near 1 are common, so votes weigh by a power of them.
SHARPNESS = 8
_BLOCK = 512

# Classes of bytes: one for each punctuation mark, and one each for these.
_GROUPS = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation]
_CLASS = np.zeros(256, np.int32)
_CLASS[128:] = 1
for _i, _group in enumerate(_GROUPS):
    _CLASS[[ord(c) for c in _group]] = _i + 2
_N = len(_GROUPS) + 2
_PAIRS = _N * _N
# Terms that words are hashed to.
WORD_TERMS = 2048


def describe(texts: list[str]) -> np.ndarray:
    """One row of term frequencies per text: square roots of shares, so that a short passage
    of junk still shows in a long text. Pairs of character classes come first, then words; the
    last column is the share of repeated words."""
    out = np.zeros((len(texts), _PAIRS + WORD_TERMS + 1), np.float32)
    for i, text in enumerate(texts):
        kinds = _CLASS[np.frombuffer(text.encode(), np.uint8)]
        if len(kinds) > 1:
            out[i, :_PAIRS] = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_PAIRS) / (len(kinds) - 1)
        for part in words(text):
            terms = [crc32(word.encode()) % WORD_TERMS for word in part]
            out[i, _PAIRS:-1] += np.bincount(terms, minlength=WORD_TERMS)
        out[i, _PAIRS:-1] /= max(1, out[i, _PAIRS:-1].sum())
        spaced = text.split()
        if len(spaced) > 1:
            out[i, -1] = sum(map(eq, spaced, spaced[1:])) / len(spaced)
    return np.sqrt(out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _leading_vectors(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration."""
    start = np.random.default_rng(0).standard_normal((rows.shape[1], count)).astype(np.float32)
    vectors, _ = np.linalg.qr(start)
    for _ in range(rounds if len(rows) else 0):
        vectors, _ = np.linalg.qr(rows.T @ (rows @ vectors))
    return np.ascontiguousarray(vectors)


@dataclass
class VotingModel:
    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> VotingModel:
        found = (terms[:, :-1] > 0).sum(0)
        weights = (np.log((1 + len(terms)) / (1 + found)) + 0.1).astype(np.float32)
        weighted = cls._weigh(terms, weights)
        basis = _leading_vectors(weighted, dimensions)
        return cls(weights, basis, _unit(weighted @ basis), labels.astype(np.float32))

    @staticmethod
    def _weigh(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Character terms count as much together as words do, and as the share of repeated
        words can."""
        weighted = terms[:, :-1] * weights
        return _unit(np.hstack([_unit(weighted[:, :_PAIRS]), _unit(weighted[:, _PAIRS:]), terms[:, -1:]]))

    def score(self, texts: list[str], neighbours: int = NEIGHBOURS) -> np.ndarray:
        if not len(self.labels):
            return np.ones(len(texts))
        likeness = _unit(self._weigh(describe(texts), self.weights) @ self.basis) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(likeness, nearest, 1), 0) ** SHARPNESS
        total = votes.sum(1)
        mean = (votes * self.labels[nearest]).sum(1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-12, np.clip(mean, 0, 1), self.labels.mean()).astype(float)


def train(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample: int = LABELLED_SAMPLE
) -> VotingModel:
    """Learns from at most ``sample`` labelled documents, chosen by a hash of their ids."""
    chosen = (
        labels.where(F.col(label_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(sample)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = describe(list(batch["text"]))
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "terms": [r.tobytes() for r in rows]})

    joined = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")
    rows = joined.mapInPandas(terms, f"id {texts.schema['id'].dataType.simpleString()}, label double, terms binary")
    found = rows.toPandas().sort_values(["id", "label"])
    matrix = np.frombuffer(b"".join(found["terms"]), np.float32).reshape(len(found), _PAIRS + WORD_TERMS + 1)
    return VotingModel.fit(matrix, found["label"].to_numpy())


def quality(model: VotingModel, docs: DataFrame, text_col: str = "text") -> Column:
    """The score of a text, 0 to 1, as a column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = [shared.value.score([t or "" for t in texts.iloc[i : i + _BLOCK]]) for i in range(0, len(texts), _BLOCK)]
        return pd.Series(np.concatenate(out) if out else np.array([], float))

    return score(F.col(text_col))
