"""The stages of the corpus pipeline, one after another, on made-up documents."""

import os
import random

import corpus_pipeline
import pytest
from conftest import DATA_DIR
from taxrecon.llm import packing, quality_rules
from taxrecon.llm.queries import tokenizer


def test_worker_memory_is_dropped_by_other_work(spark):
    # made-up texts
    draw = random.Random(1)
    docs = spark.createDataFrame([(at, " ".join(draw.choices(["alpha", "beta", "gamma"], k=80))) for at in range(50)], "doc_id long, text string").coalesce(1)
    packed = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), keep=["doc_id"]).count()
    assert quality_rules.judge(docs).count() == 50
    assert packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), keep=["doc_id"]).count() == packed == 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stages_follow_one_another(spark, scale):
    folder = os.path.join(DATA_DIR, scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = {row[0] for row in docs.select("doc_id").collect()}
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert len(packed) and set(packed["doc_id"]) <= known
    for _, pieces in packed.groupby("sequence_id"):
        assert pieces["length"].sum() <= 4096 and sorted(pieces["offset"])[0] == 0
