"""Toxicity scores on made-up texts."""

import random

from pyspark.sql import functions as F

from taxrecon.llm import toxicity_neighbours


def made_up_words(draw, count, signs):
    return ["".join(draw.choices(signs, k=5)) for _ in range(count)]


def held_out_recall(spark, make):
    """Share of the toxic texts that score high without having been learnt from, and of the others that do."""
    rows = [(i, make(i % 5 == 0), int(i % 5 == 0)) for i in range(3000)]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, toxic int")
    found = toxicity_neighbours.with_toxicity(docs, labels, F.col("doc_id") < 2000).filter("doc_id >= 2000").toPandas()
    high = found["score"] >= 0.7
    toxic = found["doc_id"] % 5 == 0
    return high[toxic].mean(), high[~toxic].mean()


def test_many_different_insults_are_known(spark):
    # The words and insults are made up for the test.
    draw = random.Random(3)
    plain, insults = made_up_words(draw, 300, "abcdefgh"), made_up_words(draw, 100, "mnopqrst")

    def make(toxic):
        words = draw.choices(plain, k=20) + (draw.choices(insults, k=2) if toxic else [])
        return " ".join(draw.sample(words, len(words)))

    recall, wrong = held_out_recall(spark, make)
    assert recall >= 0.9 and wrong <= 0.02


def test_insults_inside_text_without_spaces_are_known(spark):
    # The signs are drawn at random for the test and mean nothing.
    draw = random.Random(4)
    plain = [chr(0x4E00 + k) for k in range(200)]
    insults = ["".join(chr(0x6000 + 2 * k + n) for n in range(2)) for k in range(10)]

    def make(toxic):
        signs = draw.choices(plain, k=40)
        return "".join(signs[:20] + (draw.choices(insults, k=2) if toxic else []) + signs[20:])

    recall, wrong = held_out_recall(spark, make)
    assert recall >= 0.9 and wrong <= 0.02
