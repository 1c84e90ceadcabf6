"""Labelled examples for classifiers: a bounded, repeatable sample with its texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def examples(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> pa.Table:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents.

    ``usable`` says which rows of ``labels`` may be learnt from.  The sample is that
    with the smallest hashes of doc_id, so it doesn't change between runs.  Of a
    document with several labels the most frequent counts (a tie: 1); of several
    documents with one doc_id, one.  Null labels and null doc_ids are left out.
    """
    known = labels.filter(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    ids = (known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(ids), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy("doc_id").toArrow())


def vote(weights, labels, prior: float, prior_weight: float = 1e-3):
    """Share of label 1 among neighbours by weight; without any weight, the prior."""
    return ((weights * labels).sum(axis=1) + prior * prior_weight) / (weights.sum(axis=1) + prior_weight)
