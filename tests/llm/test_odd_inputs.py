"""Empty tables, null cells and columns whose names clash with results."""

import pytest

from taxrecon.llm import decontaminate, near_duplicates, quality_rules, sharding

ROWS = [(1, "one two three four five six", "x"), (1, "one two three four five six", "x"), (None, None, None), (2, "", "y"), (3, "one, Two three four five SIX", "z")]


@pytest.mark.parametrize("rows", [[], ROWS])
def test_filters_keep_columns(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    items = spark.createDataFrame([(7, "three four"), (8, None)], "item_id bigint, text string")
    clean = decontaminate.decontaminate(docs, items)
    assert clean.columns == docs.columns and clean.count() == (2 if rows else 0)
    assert quality_rules.judge(docs).count() == len(rows)
    once = near_duplicates.drop_near_duplicates(docs)
    assert once.columns == docs.columns and once.count() == (2 if rows else 0)
    placed = sharding.balanced_shards(docs, "text", ["doc_id", "text"], 2)
    assert placed.count() == len(rows)
