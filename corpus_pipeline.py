"""From raw documents to training sequences, one written stage after another.

Low-quality and toxic documents go first, so that later stages have less to do; then
all but one of each group of near copies, then documents with benchmark passages.
What is left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrecon.llm import decontaminate, near_duplicates, packing, quality_rules, toxicity_neighbours
from taxrecon.llm.frames import written
from taxrecon.llm.queries import SCORE_LIMIT, fold, table, tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.judge(docs, only_kept=True)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose nearest labelled examples are toxic."""
    return toxicity_neighbours.drop_toxic(docs, table(spark, folder, "labels"), ~fold(3, 1), SCORE_LIMIT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    return decontaminate.decontaminate(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), keep=["doc_id"])


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written and read by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
