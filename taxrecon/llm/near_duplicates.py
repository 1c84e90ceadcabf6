"""Similarity join of documents on their word 5-grams, by MinHash banding.

1. Every document becomes a set of hashed 5-word shingles and a MinHash signature.
   The signature is cut into bands; their number and width are chosen so that two
   sets at the threshold share a band with the target recall.
2. Documents with the same words are one class from here on, however many there are.
3. Classes are shuffled on their band hashes.  Sharing a band links a class to the
   first one of the bucket, and the components of these links hold every candidate
   pair.
4. The texts of each component come together and every pair in it is verified on the
   full shingle sets.  A large component is cut into blocks, and each pair of blocks
   is a group of its own.  Pairs are counted, not listed: what leaves a group is a
   number of links for each class and a spanning star of each linked part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.arrays import LETTERS, Texts, blocks, byte_column, mix, repeated
from taxrecon.llm.components import components
from taxrecon.llm.frames import add_text_columns, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.999
ROWS = 5
GROUP_CLASSES = 1024
COLUMNS_AT_ONCE = 4096
BROADCAST_ROWS = 500_000


def band_count(threshold: float = THRESHOLD, recall: float = RECALL, rows: int = ROWS) -> int:
    """Fewest bands of ``rows`` values with which sets at the threshold meet with the target recall."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each shingle, repeats included; every document has one at least.

    A text of one to four words has one shingle, all its words.  A text without
    words has one for its bytes, so only equal ones are alike.
    """
    first, hashes = texts.windows(SHINGLE_WORDS)
    owner = texts.word_text[first]
    words = np.diff(texts.first_word)
    short = np.flatnonzero(words < SHINGLE_WORDS)
    total = texts.span_hashes(texts.offsets[short], texts.offsets[short + 1])
    some = words[short] > 0
    total[some] = 0
    for at in range(SHINGLE_WORDS - 1):
        more = words[short] > at
        total[more] = mix(total[more] + texts.word_hashes[texts.first_word[short[more]] + at], at + 1)
    return np.concatenate([owner, short]), np.concatenate([hashes, total])


def signatures(texts: Texts, bands: int, rows: int = ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit key of the words of each text, and its band hashes."""
    owner, hashes = shingles(texts)
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    first = np.searchsorted(owner, np.arange(len(texts)))
    keys = np.stack([np.add.reduceat(mix(hashes, salt), first) for salt in (1, 2)], axis=1)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    low = hashes.astype(np.uint32) | np.uint32(1)
    out = np.empty((len(texts), bands), np.uint64)
    for band in range(bands):
        total = np.full(len(texts), band, np.uint64)
        for row in range(rows):
            value = high + low * np.uint32(2 * (band * rows + row) + 1)
            value ^= value >> np.uint32(15)
            value *= np.uint32(0x2C1B3C6D)
            value ^= value >> np.uint32(12)
            total = mix(total ^ np.minimum.reduceat(value, first).astype(np.uint64), row + 1)
        out[:, band] = total
    return keys, out


def _signed(docs: DataFrame, bands: int) -> DataFrame:
    def compute(column: pa.Array) -> list:
        found = [signatures(texts, bands) for texts in blocks(column, LETTERS, lower=True)]
        keys = np.concatenate([np.zeros((0, 2), np.uint64), *(one for one, _ in found)])
        values = np.concatenate([np.zeros((0, bands), np.uint64), *(one for _, one in found)]).astype(np.int64)
        return [[one.tobytes() for one in keys], keys[:, 0].astype(np.int64),
                pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * bands), pa.array(values.ravel()))]

    return add_text_columns(docs, "class binary, node bigint, bands array<bigint>", compute, ["doc_id", "text_hash"])


def similar(texts: Texts, left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """For texts ``left`` by texts ``right``: whether the Jaccard index of their shingle sets reaches the threshold."""
    owner, hashes = shingles(texts)
    once = ~repeated(owner, hashes)[1]
    owner, hashes = owner[once], hashes[once]
    size = np.bincount(owner, minlength=len(texts))
    _, column, seen = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS_AT_ONCE]))
        table = np.zeros((len(texts), min(COLUMNS_AT_ONCE, int(column.max()) + 1 - start)), np.float32)
        table[owner[part], column[part] - start] = 1
        both += table[left] @ table[right].T
    return both >= threshold * (size[left][:, None] + size[right][None, :] - both) - 1e-3


def _linked_parts(found: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each text, the first one of those it is linked to directly or through others."""
    part = np.arange(size)
    while True:
        before = part.copy()
        part[left] = np.minimum(part[left], np.where(found, part[right][None, :], size).min(axis=1, initial=size))
        part[right] = np.minimum(part[right], np.where(found, part[left][:, None], size).min(axis=0, initial=size))
        if (part == before).all():
            return part


def _verify(threshold: float):
    """Links of each class within a group of candidates, and stars that span the linked parts.

    ``side`` is -1 where a component is compared with itself, else 0 and 1 for the
    two blocks to compare.
    """
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.group_by(["component", "class", "side"]).aggregate([("text", "min"), ("copies", "min")]).sort_by("component")
        component, side, copies = (rows.column(name).to_numpy() for name in ("component", "side", "copies_min"))
        keys = rows.column("class").to_pylist()
        text = rows.column("text_min").combine_chunks()
        links, near = np.zeros(len(keys), np.int64), np.arange(len(keys))
        edges = np.flatnonzero(np.diff(component)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)], strict=True):
            own = side[start:end]
            left, right = np.flatnonzero(own <= 0), np.flatnonzero(own != 0)
            if len(left) and len(right) and end - start > 1:
                texts = Texts(*byte_column(text.slice(start, end - start)), LETTERS, lower=True)
                found = similar(texts, left, right, threshold) & (left[:, None] != right[None, :])
                links[start + left] += found @ copies[start + right]
                if own[0] >= 0:
                    links[start + right] += found.T @ copies[start + left]
                near[start:end] = start + _linked_parts(found, left, right, end - start)
        return pa.table({"class": pa.array(keys, pa.binary()), "near": pa.array([keys[k] for k in near], pa.binary()), "links": links})

    return run


def _if_small(rows: DataFrame) -> DataFrame:
    """A written table, marked for broadcast if its size allows; beyond it the planner shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text_hash", F.xxhash64("text"))


def _same_row(a: DataFrame, b: DataFrame):
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def _candidates(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The classes that share a band with another, by component of such links."""
    banded = members.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first != last")
    parts = components(banded.join(shared, "band").select("node", "first").distinct(), "node", "first")
    return written(classes.join(parts, "node").select("class", "copies", "one.doc_id", "one.text_hash", "component"), "candidate-classes")


def _grouped(candidates: DataFrame) -> DataFrame:
    """Deal components to groups of bounded size; the blocks of a large one meet pair by pair."""
    sizes = candidates.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    groups = 1 + candidates.count() // GROUP_CLASSES
    rows = candidates.join(sizes, "component").withColumn("blocks", F.ceil(F.col("size") * 2 / GROUP_CLASSES).cast("int"))
    large = F.col("size") > GROUP_CLASSES
    own = F.when(large, F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")).otherwise(0)
    other = F.explode(F.when(large, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.lit(0))))
    return (rows.withColumn("own", own).withColumn("other", other)
            .select("class", "copies", "doc_id", "text_hash", "component",
                    F.when(large, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(groups))).alias("group"),
                    F.when(large, F.least("own", "other")).otherwise(-1).alias("low"), F.greatest("own", "other").alias("high"),
                    F.when(F.col("own") == F.col("other"), -1).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side")))


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> tuple[DataFrame, DataFrame]:
    """Every row's class of equal words, and the linked classes.

    The first table has ``doc_id``, ``text_hash`` and ``class`` for each row.  The
    second has the classes with more than one row or a similar class: ``class``,
    ``links`` (rows that a row of it is similar to), ``class_id`` (smallest doc_id of
    all that are linked, directly or through others) and ``keeper`` (the row with it).
    """
    members = written(_signed(_hashed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))), band_count(threshold, recall)), "signatures")
    classes = written(members.groupBy("class", "node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("one")), "text-classes")
    grouped = _if_small(written(_grouped(_candidates(members, classes)), "candidate-groups"))
    texts = _hashed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    verified = written(
        texts.join(grouped, _same_row(texts, grouped)).select("group", "low", "high", "component", "class", "side", "copies", "text")
        .groupBy("group", "low", "high").applyInArrow(_verify(threshold), "class binary, near binary, links bigint"), "verified-links")
    parts = components(verified.select("class", "near"), "class", "near").withColumnRenamed("node", "class")
    links = verified.groupBy("class").agg(F.sum("links").alias("links")).filter("links > 0")
    linked = written(classes.join(links, "class", "left").filter("copies > 1 or links > 0").join(parts, "class", "left")
                     .select("class", "one", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                             F.coalesce("component", "class").alias("component")), "linked-classes")
    first = linked.groupBy("component").agg(F.min("one").alias("keeper"))
    return members.select("doc_id", "text_hash", "class"), written(
        linked.join(first, "component").select("class", "links", F.col("keeper.doc_id").alias("class_id"), "keeper"), "similar-classes")


def join_similar(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard index of their sets of word 5-grams
    reaches ``threshold``; equal texts always are.  ``n_links`` counts a document's
    links, ``class_id`` is the smallest doc_id of all it is linked to directly or
    through others (its own without links).

    Texts of one to four words are one shingle; texts without words, null as empty,
    are linked to equal ones only.  Repeated rows count as documents.  Null doc_ids
    stay null and give no class_id unless nothing else is there.  An empty table
    gives no rows.
    """
    rows, linked = similarity_classes(docs, threshold, recall)
    return (rows.join(linked.select("class", "class_id", "links"), "class", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The documents without all but one of each linked group: that with the smallest doc_id stays.

    All columns stay as they are.  Of repeated rows that would stay, one does.
    """
    rows, linked = similarity_classes(docs, threshold, recall)
    marked = rows.join(linked.select("class", "keeper"), "class").groupBy("doc_id", "text_hash").agg(
        F.first(F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("keeper.text_hash") == F.col("text_hash"))).alias("keeps"),
        F.count(F.lit(1)).alias("copies"))
    marked = written(marked.filter("not keeps or copies > 1"), "dropped-rows")
    gone, repeated_rows = _if_small(marked.filter("not keeps")), marked.filter("keeps")
    named = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    kept = named.join(gone, _same_row(named, gone), "left_anti")
    if not repeated_rows.isEmpty():
        twice = F.broadcast(repeated_rows) if repeated_rows.count() <= BROADCAST_ROWS else repeated_rows
        once = kept.join(twice, _same_row(kept, twice), "left_semi").groupBy("doc_id", "text_hash").agg(F.first("doc").alias("doc"))
        kept = kept.join(twice, _same_row(kept, twice), "left_anti").select("doc").union(once.select("doc"))
    return kept.select("doc.*")
