"""The corpus operators applied to whole tables with production parameters.

Every function takes the session and the folder of the corpus tables and returns one
row per document, piece or page.  Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.llm import (
    decontaminate,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    prefix_trie,
    quality_neighbours,
    quality_rules,
    sharding,
    token_counts,
    toxicity_neighbours,
    url_filters,
    warc,
)
from taxrecon.llm.frames import written
from taxrecon.operators.ordering import running_total

TOKEN_LIMIT = 512
SCORE_LIMIT = 0.7
SHARDS = 8

#: Weights of the sources in the order of their names, repeated as often as needed.
SOURCE_WEIGHTS = (5, 2, 1)

#: Host, path and verdict of the URL rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, number: int) -> Column:
    """Whether a row's doc_id falls into one of several folds (false without a doc_id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == number, F.lit(False))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and tokens of each document, and whether it exceeds the token limit."""
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    counted = token_counts.with_token_counts(docs, tokenizer("byte_bpe_50k.json"), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def _judged(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= SCORE_LIMIT).cast("int").alias("predicted"),
                         *[name for name in scored.columns if name not in ("doc_id", "score")])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; one fold of four is never learnt from."""
    held_out = fold(4, 2)
    return _judged(quality_neighbours.with_quality(
        table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out, keep=["doc_id"]), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document with its evidence; one fold of three is never learnt from."""
    held_out = fold(3, 1)
    return _judged(toxicity_neighbours.with_toxicity(
        table(spark, folder, "documents"), table(spark, folder, "labels"), ~held_out, keep=["doc_id"]), held_out)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items."""
    found = decontaminate.find_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda one: one["item_id"].cast("string"))))
    hit = decontaminate.hit_words("matches").cast("bigint")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text figures of each document and the verdict of the quality rules."""
    return quality_rules.judge(table(spark, folder, "documents"), keep=["doc_id"])


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for each document; numbers of rows even, equal texts together."""
    rows = written(sharding.document_sizes(table(spark, folder, "documents")), "document-sizes")
    placed = sharding.balanced_shards(rows, "text_key", ["doc_id", "text_key"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of each document and its number of links."""
    return near_duplicates.join_similar(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each tokenized piece in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), with_ids=False, keep=["doc_id"])


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule and verdict of each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from WARC archives written from the table."""
    return warc.read_warcs(warc.write_warcs(table(spark, folder, "pages")), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations, and what caching it would save."""
    return prefix_trie.shared_beginnings(turns, ids)


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document: their number, the longest, and digests of all and of the text without them."""
    found = periodic_runs.with_runs(docs.select("doc_id", "text"), keep=["doc_id"])
    longest = F.element_at(F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(F.sign(b["length"] - a["length"]), F.lit(0)), F.nullif(F.sign(a["start"] - b["start"]), F.lit(0)),
        F.sign(a["period"] - b["period"])).cast("int")), 1)
    lines = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    found = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.when(F.size("runs") > 0, longest).alias("longest"),
                         F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("").alias("lines"), "collapsed")
    return found.select("doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
                        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("bigint").alias("exponent_milli"),
                        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mixture of all sources takes of each document."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("size"))
    names = running_total(docs.select("source").distinct(), [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*[F.lit(one) for one in SOURCE_WEIGHTS]), (F.col("number") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    rows, mixture = mixing.mix(docs, names.select("source", weight.alias("weight")))
    taken = mixture.groupBy("row").agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot")
