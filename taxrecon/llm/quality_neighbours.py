"""Quality scores by nearest neighbours among labelled latent-semantic vectors.

The terms of a text are hashed 4-grams of character classes (letters, capitals,
digits; other signs as they are), which look alike in every language, and the
three-word windows it repeats.  Their TF-IDF vectors, with document frequencies
over the whole corpus, are reduced by latent semantic analysis of the labelled
examples.  The examples' vectors are small and broadcast; each block of documents
is multiplied with all of them, which gives the exact cosines, and the nearest
vote with weights that fall with the distance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.arrays import SOLID, Texts, blocks, repeated
from taxrecon.llm.frames import add_text_columns
from taxrecon.llm.labelled import examples, vote

BUCKETS = 1024
BUCKET_SHIFT = np.uint32(22)
DIMENSIONS = 32
NEIGHBOURS = 7
SHARPNESS = 8
EXAMPLES = 4096

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 65, 97, 48, 97


def term_counts(texts: Texts) -> np.ndarray:
    """Occurrences of each term in each text; the last term stands for repeated windows."""
    counts = np.zeros(len(texts) * BUCKETS, np.int64)
    for gram, owner in texts.fourgrams(_CLASS):
        counts += np.bincount(owner * BUCKETS + (gram >> BUCKET_SHIFT), minlength=len(counts))
    first, hashes = texts.windows(3)
    owner = texts.word_text[first]
    repeats = np.bincount(owner[repeated(owner, hashes)[0]], minlength=len(texts))
    return np.column_stack([counts.reshape(len(texts), BUCKETS), repeats])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The IDF of each term over all documents."""
    def count(batches):
        seen = np.zeros(BUCKETS + 2, np.int64)
        for batch in batches:
            for texts in blocks(batch.column(0), SOLID):
                seen[:-1] += (term_counts(texts) > 0).sum(axis=0)
                seen[-1] += len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(BUCKETS + 2)
    seen[sums["term"]] = sums["n"]
    return (np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 0.1).astype(np.float32)


@dataclass
class Neighbours:
    """What scoring needs: the projection, the examples' unit vectors and their labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @staticmethod
    def weights(texts: Texts) -> np.ndarray:
        """Term frequencies of each text, by its length and dampened."""
        return np.log1p(1000 * term_counts(texts) / np.maximum(np.diff(texts.offsets), 1)[:, None]).astype(np.float32)

    def embed(self, texts: Texts) -> np.ndarray:
        vectors = self.weights(texts) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: Texts) -> np.ndarray:
        cosine = self.embed(texts) @ self.vectors.T
        count = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
        weights = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 0) ** SHARPNESS
        return vote(weights, self.labels[nearest], float(self.labels.mean()))


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int = EXAMPLES) -> Neighbours | None:
    """Latent vectors of at most ``most`` labelled documents; None without any."""
    rows = examples(docs, labels, label, usable, most)
    if not len(rows):
        return None
    idf = inverse_frequencies(docs)
    column = rows.column("text").combine_chunks()
    weights = np.concatenate([Neighbours.weights(texts) for texts in blocks(column, SOLID)]) * idf
    _, axes = np.linalg.eigh(weights.T @ weights)
    model = Neighbours(idf[:, None] * axes[:, -DIMENSIONS:].astype(np.float32), np.empty(0), rows.column("label").to_numpy())
    model.vectors = np.concatenate([model.embed(texts) for texts in blocks(column, SOLID)])
    return model


def with_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", most: int = EXAMPLES,
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (double, 0 to 1): how likely the whole text has label 1.

    Only the row's own ``text`` enters the score.  Texts under four bytes, null and
    empty ones included, have no terms and get the share of label 1 among the examples; without examples every score is 0.5;
    repeated rows score alike; an empty table stays empty; a column named ``score``
    is replaced.
    """
    model = fit(docs, labels, label, usable, most)

    def compute(column: pa.Array) -> list:
        if model is None:
            return [np.full(len(column), 0.5)]
        return [np.concatenate([np.zeros(0), *(model.score(texts) for texts in blocks(column, SOLID))])]

    return add_text_columns(docs, "score double", compute, keep)
