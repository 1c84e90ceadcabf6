"""Shards where most rows have copies, so that little room is left for moves."""

import random

from pyspark.sql import functions as F

from taxrecon.llm import sharding
from taxrecon.llm.frames import written


def test_copies_meet_where_shards_have_little_room(spark):
    draw, links, group = random.Random(1), [], 0
    while len(links) < 3000:
        group += 1
        links += [group] * min(int(2 * 200 ** draw.random()), 3002 - len(links))
    links += [None] * (4000 - len(links))
    rows = written(spark.createDataFrame(list(enumerate(links)), "doc_id long, link long"), "made-up-links")
    placed = sharding.balanced_shards(rows, "link", ["doc_id"], 8).filter("link is not null")
    held = placed.groupBy("link", "shard").count().groupBy("link").agg((F.sum("count") - F.max("count")).alias("apart"))
    assert held.agg(F.sum("apart")).first()[0] <= 400
