"""Toxicity scores by nearest labelled examples under exact TF-IDF cosine.

Terms are word stems (the first five characters of a lower-cased word), in scripts
without spaces every two neighbouring characters.  Those count that go with toxic
examples beyond chance, and the common ones: rare words of a topic would drown the
abusive ones, and against common words one slip in a long text differs from abuse all
over it.

The examples lie in a block-max index, which finds the nearest ones of a text without
comparing it with all.  They vote with weights that fall with the distance, and the
share of label 1 that such a vote had among the examples themselves is the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.arrays import LETTERS, Texts, blocks
from taxrecon.llm.frames import add_text_columns
from taxrecon.llm.labelled import examples, vote

STEM_CHARACTERS = 5
GRAM_CHARACTERS = 2
#: First two UTF-8 bytes of scripts without spaces: Thai, Lao and Tibetan, Burmese, Khmer, Chinese and Japanese, rare Chinese signs.
UNSPACED = ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE2BA, 0xE9BF), (0xF0A0, 0xF0B3))
#: Chi-squared statistic of a stem with toxic examples from which it counts; chance alone gives as much to a few in ten thousand stems.
SURE = 16
#: Share of the examples that hold a common stem.
COMMON = 0.125
BLOCK_EXAMPLES = 64
#: Blocks compared before any is skipped; the number changes the speed only.
FIRST_BLOCKS = 2
QUERIES = 256
NEIGHBOURS = 9
SHARPNESS = 4
EXAMPLES = 8192


def stems(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of the stem of each word, and of each pair of characters in scripts without spaces."""
    starts, ends = texts.words
    size = len(texts.data)
    letters = np.concatenate([np.flatnonzero((texts.data & 0xC0) != 0x80), np.full(STEM_CHARACTERS, size)])
    high = np.flatnonzero(texts.data[:-1] >= 0xE0)
    code = texts.data[high].astype(np.int32) << 8 | texts.data[high + 1]
    grams = high[np.any([(code >= low) & (code <= top) for low, top in UNSPACED], axis=0)]
    if not len(grams):
        return texts.span_hashes(starts, np.minimum(ends, letters[np.searchsorted(letters, starts) + STEM_CHARACTERS])), texts.word_text
    # a word of another script begins at the start of a word or right after a sign of these
    after = letters[np.searchsorted(letters, grams) + 1]
    begins = np.setdiff1d(np.union1d(starts, after[after < size]), grams)
    begins = begins[texts.inside[begins]]
    stop = np.append(grams, size)[np.searchsorted(grams, begins)]
    first = np.concatenate([begins, grams])
    last = np.concatenate([np.minimum(stop, letters[np.searchsorted(letters, begins) + STEM_CHARACTERS]),
                           letters[np.searchsorted(letters, grams) + GRAM_CHARACTERS]])
    word = np.searchsorted(starts, first, "right") - 1
    return texts.span_hashes(first, np.minimum(last, ends[word])), texts.word_text[word]


def term_counts(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in a sorted vocabulary and occurrences of each known stem, ordered by text."""
    hashes, text = stems(texts)
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    cell, count = np.unique(text[known] * len(vocabulary) + place[known], return_counts=True)
    return cell // len(vocabulary), cell % len(vocabulary), count


def choose_vocabulary(column: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the stems that count: those bound to label 1, and those that many texts hold."""
    pairs, done = [], 0
    for texts in blocks(column, LETTERS, lower=True):
        hashes, text = stems(texts)
        pairs.append(np.unique(np.stack([hashes, (text + done).astype(np.uint64)]), axis=1))
        done += len(texts)
    stem, owner = np.concatenate(pairs, axis=1)
    known, number = np.unique(stem, return_inverse=True)
    label = labels[owner.astype(np.int64)]
    with_one, with_zero = (np.bincount(number, label == value, minlength=len(known)) for value in (1, 0))
    ones, zeros = float((labels == 1).sum()), float((labels == 0).sum())
    apart = np.maximum(with_one * zeros - with_zero * ones, 0)
    seen = with_one + with_zero
    chi = len(labels) * apart ** 2 / np.maximum(ones * zeros * seen * (len(labels) - seen), 1)
    return known[(chi >= SURE) | (seen >= COMMON * len(labels))]


def inverse_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """The IDF of each stem over all documents."""
    def count(batches):
        seen = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for texts in blocks(batch.column(0), LETTERS, lower=True):
                seen[:-1] += np.bincount(term_counts(texts, vocabulary)[1], minlength=len(vocabulary))
                seen[-1] += len(texts)
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(seen[term])], names=["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(len(vocabulary) + 1)
    seen[sums["term"]] = sums["n"]
    return np.log((seen[-1] + 1) / np.maximum(seen[:-1], 1))


class BlockMaxIndex:
    """Vectors of the examples by term, in blocks, with each term's greatest value in each block.

    A text's terms times these maxima bound its cosine with every example of a block.
    The blocks with the highest bounds are compared first; a block whose bound is below
    the neighbours found so far is skipped, so the nearest neighbours are exact.
    """

    def __init__(self, column: pa.Array, labels: np.ndarray, ids: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray):
        self.vocabulary, self.weights = vocabulary, weights
        vectors = np.concatenate([self.vectors(texts) for texts in blocks(column, LETTERS, lower=True)])
        # like examples in one block make its maxima tight
        order = np.lexsort([ids, -vectors.max(axis=1), vectors.argmax(axis=1)])
        self.labels, self.ids, vectors = labels[order], ids[order], vectors[order]
        self.rank = np.empty(len(ids), np.int64)
        self.rank[np.argsort(self.ids, kind="stable")] = np.arange(len(ids))[::-1]
        self.parts = []
        for start in range(0, len(ids), BLOCK_EXAMPLES):
            part = vectors[start:start + BLOCK_EXAMPLES]
            term = np.flatnonzero(part.any(axis=0))
            self.parts.append((start, term, np.ascontiguousarray(part[:, term].T)))
        self.most = np.stack([vectors[start:start + BLOCK_EXAMPLES].max(axis=0) for start, _, _ in self.parts], axis=1)
        self.votes, self.shares = np.array([0.0, 1.0]), np.array([0.0, 1.0])
        self._calibrate(vectors)

    def vectors(self, texts: Texts) -> np.ndarray:
        """The TF-IDF vector of each text, of length 1 (0 without a known stem)."""
        text, term, count = term_counts(texts, self.vocabulary)
        out = np.zeros((len(texts), len(self.vocabulary)), np.float32)
        out[text, term] = (1 + np.log(count)) * self.weights[term]
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def nearest(self, queries: np.ndarray, count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Cosines and places of the nearest examples, nearest first; of equally near ones that with the smaller id."""
        count = min(count, len(self.ids))
        bound = queries @ self.most + 1e-5
        cosine = np.full((len(queries), len(self.ids)), -1, np.float32)

        def compare(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(axis=0)):
                start, term, values = self.parts[block]
                rows = np.flatnonzero(wanted[:, block])
                cosine[rows, start:start + values.shape[1]] = queries[np.ix_(rows, term)] @ values

        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argsort(-bound, axis=1, kind="stable")[:, :FIRST_BLOCKS], True, axis=1)
        compare(first)
        reached = np.partition(cosine, -count, axis=1)[:, -count]
        compare((bound >= reached[:, None]) & ~first)
        # whole numbers that order by cosine, to six digits, then by id
        key = np.rint(cosine * 1e6).astype(np.int64) * len(self.ids) + self.rank
        top = np.argpartition(-key, count - 1, axis=1)[:, :count]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(key, top, axis=1), axis=1), axis=1)
        return np.maximum(np.take_along_axis(cosine, top, axis=1), 0), top

    def _calibrate(self, vectors: np.ndarray) -> None:
        """Learn which share of examples with a vote has label 1, each voted on by the others."""
        votes = []
        for start in range(0, len(vectors), QUERIES):
            cosine, example = self.nearest(vectors[start:start + QUERIES], NEIGHBOURS + 1)
            own = example == np.arange(start, start + len(example))[:, None]
            own[~own.any(axis=1), -1] = True
            others = lambda values: values[~own].reshape(len(own), -1)
            votes.append(self._vote(others(cosine), others(example)))
        known, share = vectors.any(axis=1), self.labels.mean()
        self.unknown = (self.labels[~known].sum() + share) / ((~known).sum() + 1)
        order = np.flatnonzero(known)[np.argsort(np.concatenate(votes)[known], kind="stable")]
        votes = np.concatenate(votes)
        groups: list[list[float]] = []
        for vote_, label in zip(votes[order], self.labels[order], strict=True):
            groups.append([float(vote_), float(label), 1.0])
            while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
                last = groups.pop()
                groups[-1] = [one + other for one, other in zip(groups[-1], last, strict=True)]
        total, ones, size = np.array(groups).T
        self.votes, self.shares = total / size, (ones + share) / (size + 1)

    def _vote(self, cosine: np.ndarray, example: np.ndarray) -> np.ndarray:
        return vote(cosine ** SHARPNESS, self.labels[example], float(self.labels.mean()))

    def score(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text and the ids of the examples that voted, nearest first (-1: none)."""
        scores, names = [np.zeros(0)], [np.zeros((0, min(NEIGHBOURS, len(self.ids))), np.int64)]
        queries = self.vectors(texts)
        for start in range(0, len(texts), QUERIES):
            cosine, example = self.nearest(queries[start:start + QUERIES])
            votes = np.interp(self._vote(cosine, example), self.votes, self.shares)
            scores.append(np.where(cosine[:, 0] > 0, votes, self.unknown))
            names.append(np.where(cosine > 0, self.ids[example], -1))
        return np.concatenate(scores), np.concatenate(names)


def fit(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int = EXAMPLES) -> BlockMaxIndex | None:
    """Index of at most ``most`` labelled documents; None if they have no words."""
    rows = examples(docs, labels, label, usable, most)
    if not len(rows):
        return None
    column, marks = rows.column("text").combine_chunks(), rows.column("label").to_numpy()
    vocabulary = choose_vocabulary(column, marks)
    if not len(vocabulary):
        return None
    return BlockMaxIndex(column, marks, rows.column("doc_id").to_numpy(), vocabulary, inverse_frequencies(docs, vocabulary))


def with_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most: int = EXAMPLES,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (double, 0 to 1), how likely the whole text is toxic, and ``evidence``.

    ``evidence`` lists the doc_ids of the labelled examples that voted, nearest
    first.  Only ``text`` enters the score.  Null texts, empty ones and those without
    a known stem have no neighbours and get the share of toxic ones among such examples; without
    examples every score is 0; repeated rows score alike; an empty table stays empty;
    columns with the names of added ones are replaced.
    """
    index = fit(docs, labels, label, usable, most)

    def compute(column: pa.Array) -> list:
        if index is None:
            return [np.zeros(len(column)), [[]] * len(column)]
        found = [index.score(texts) for texts in blocks(column, LETTERS, lower=True)]
        scores, names = [np.zeros(0), *(one for one, _ in found)], [row for _, some in found for row in some]
        return [np.concatenate(scores), [row[row >= 0] for row in names]]

    return add_text_columns(docs, "score double, evidence array<bigint>", compute, keep)


def drop_toxic(docs: DataFrame, labels: DataFrame, usable: Column, threshold: float, most: int = EXAMPLES) -> DataFrame:
    """The documents that score below the threshold, with their columns."""
    index = fit(docs, labels, "toxic", usable, most)

    def compute(column: pa.Array) -> list:
        if index is None:
            return [np.full(len(column), threshold > 0)]
        return [np.concatenate([np.zeros(0, bool), *(index.score(texts)[0] < threshold for texts in blocks(column, LETTERS, lower=True))])]

    return add_text_columns(docs, "__kept boolean", compute, only="__kept")
