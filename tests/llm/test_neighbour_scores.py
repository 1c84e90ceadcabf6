"""Scores by nearest neighbours: exact search, calibration, and texts judged on their own."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from taxrecon.llm import quality_neighbours, toxicity_neighbours
from taxrecon.llm.arrays import LETTERS, blocks
from taxrecon.llm.toxicity_neighbours import NEIGHBOURS, BlockMaxIndex, choose_vocabulary


def made_up_texts(draw: random.Random, count: int) -> tuple[list[str], np.ndarray]:
    """Texts of made-up words in three topics; label 1 goes with words of its own."""
    topics = [["".join(draw.choices(signs, k=5)) for _ in range(60)] for signs in ("abcd", "efgh", "ijkl")]
    bad = ["".join(draw.choices("xyz", k=5)) for _ in range(30)]
    labels = np.array([int(draw.random() < 0.2) for _ in range(count)])
    # some texts carry the other label's sign, so votes are unsure
    return [" ".join(draw.choices(draw.choice(topics), k=12) + (draw.choices(bad, k=2) if label != (draw.random() < 0.1) else [])) for label in labels], labels


def test_block_max_search_equals_comparing_all():
    texts, labels = made_up_texts(random.Random(1), 1500)
    column, ids = pa.array(texts), np.random.default_rng(2).permutation(1500)
    vocabulary = choose_vocabulary(column, labels)
    index = BlockMaxIndex(column, labels, ids, vocabulary, np.linspace(1, 3, len(vocabulary)))
    vectors = np.concatenate([index.vectors(part) for part in blocks(column, LETTERS, lower=True)])
    place = {number: at for at, number in enumerate(ids)}
    queries = vectors[:400]
    cosine, example = index.nearest(queries)
    every = queries @ vectors.T
    for row in range(400):
        near = index.ids[example[row]]
        expected = sorted(ids, key=lambda number: (-round(float(every[row, place[number]]), 5), number))[:NEIGHBOURS]
        assert np.allclose(cosine[row], [every[row, place[number]] for number in expected], atol=2e-5)
        assert np.allclose([every[row, place[number]] for number in near], cosine[row], atol=1e-5)


def test_scores_are_the_shares_seen(spark):
    texts, labels = made_up_texts(random.Random(3), 6000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([(at, int(label)) for at, label in enumerate(labels)], "doc_id long, toxic int")
    found = toxicity_neighbours.with_toxicity(docs, marks, F.col("doc_id") < 3000).filter("doc_id >= 3000").toPandas()
    found["label"] = labels[found["doc_id"]]
    for _, part in found.groupby(np.digitize(found["score"], [0.1, 0.3, 0.5, 0.7])):
        if len(part) >= 100:
            assert abs(part["score"].mean() - part["label"].mean()) < 0.08


def test_a_text_scores_the_same_beside_any_other(spark):
    # made-up texts; the short ones are most easily swayed by what follows them
    texts = ["Call me.", "ok", "", None, "A longer text, with some words in it.", "## | | 77 %%"]
    rows = [(at, text, at % 2) for at, text in enumerate(texts * 40)]
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, quality int")

    def scores(order) -> dict:
        docs = spark.createDataFrame([rows[at][:2] for at in order], "doc_id long, text string").coalesce(1)
        return {row.doc_id: round(row.score, 6) for row in quality_neighbours.with_quality(docs, labels, F.lit(True)).collect()}

    order = list(range(len(rows)))
    first = scores(order)
    random.Random(5).shuffle(order)
    assert scores(order) == first
    assert len({first[at] for at in range(0, len(rows), 6)}) == 1


@pytest.mark.parametrize("score, label", [(quality_neighbours.with_quality, "quality"), (toxicity_neighbours.with_toxicity, "toxic")])
def test_odd_tables(spark, score, label):
    rows = [(1, "good words here", "a"), (1, "good words here", "a"), (None, None, None), (2, "", "b"), (3, "bad words there", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (3, None), (None, 1)], f"doc_id long, {label} int")
    found = score(docs, labels, F.lit(True))
    assert dict(found.dtypes)["score"] == "double" and found.count() == 5
    assert all(0 <= row.score <= 1 for row in found.collect())
    assert score(docs.limit(0), labels, F.lit(True)).count() == 0
    assert score(docs, labels.limit(0), F.lit(True)).count() == 5
