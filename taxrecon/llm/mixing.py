"""Mixing the documents of several sources to target weights by a low-discrepancy schedule.

The mixture is a long row of slots, each of which takes one block of words from one
source.  Slot i belongs to the source in whose share of the weights the i-th point of
a golden-ratio sequence falls, so every stretch of the mixture has the sources in
nearly their target shares.  A source's documents are shuffled once, laid end to end
and cut into blocks of equal length; its slots take them in order and start again at
the end.  The blocks of a source are as long as makes its slots hold exactly its
target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.llm.frames import written
from taxrecon.operators.ordering import running_total

SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 4096

#: Points of the sequence are multiples of 1 / 2**31; the step is the odd number next to the golden ratio's share of it.
POINTS = 1 << 31
GOLDEN_STEP = 1327217885


def source_targets(sources: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to sources with ``weight`` and ``source_size``.

    Together the targets are ``share`` times all sizes.  None exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight until none is above.
    """
    cap, level = F.col("source_size") * float(most), 0.0
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = F.col("weight") * level > cap
        fixed, free = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight").cast("double")))).first()
        higher = (total - (fixed or 0)) / free if free else level
        if higher <= level:
            return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))
        level = higher


def schedule(sources: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """``slot``, ``number`` (of the source) and ``rank`` (of the slot among the source's) for ``quota`` words of each source.

    A source too small for any point gets one slot at the end.
    """
    spark = sources.sparkSession
    words, count = sources.agg(F.sum("quota"), F.count(F.lit(1))).first()
    slots = -(-(words or 0) // block)
    shift = 31 - min(30, max(1, (4 * count).bit_length()))
    edge = lambda column: F.floor(F.col(column) / F.lit(max(words or 0, 1)) * POINTS)
    shares = running_total(sources.filter("quota > 0").select("number", "quota"), ["number"], "before", "quota")
    shares = (shares.withColumn("after", F.col("before") + F.col("quota")).select("number", edge("before").alias("low"), edge("after").alias("high"))
              .filter("low < high").withColumn("cell", F.explode(F.sequence(F.shiftright("low", shift), F.shiftright(F.col("high") - 1, shift)))))
    point = F.col("id") % POINTS * GOLDEN_STEP % POINTS
    taken = (spark.range(slots).select(F.col("id").alias("slot"), point.alias("point")).withColumn("cell", F.shiftright("point", shift))
             .join(shares, "cell").filter("low <= point and point < high").select("slot", "number"))
    taken = written(taken, "mixture-slots")
    missed = sources.filter("quota > 0").join(taken.select("number").distinct(), "number", "left_anti")
    every = taken.union(missed.select((F.lit(slots) + F.col("number")).alias("slot"), "number"))
    placed = written(running_total(every, ["number", "slot"], "place"), "mixture-places")
    return placed.join(placed.groupBy("number").agg(F.min("place").alias("first")), "number").select(
        "slot", "number", (F.col("place") - F.col("first")).alias("rank"))


def mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, most: float = MOST_REPEATS, block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' figures, and the mixture itself.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words), ``weights`` has ``source``
    and ``weight`` (null: 0) once for each source.  The first table has a row for each
    document: those columns, ``row`` (a number of its own), ``source_size`` and
    ``target``.  The second lists what each slot takes: ``slot``, ``row``, ``begin``
    (first word) and ``length``; read by slot it is the training order.

    Each source gives its target, rounded to whole words; no document is taken more
    than ``most`` times, rounded up.  Order and result are the same in every run.
    Null and negative sizes count as 0; documents without words, and those of sources
    without weight, are in no slot.  A null source is a source; repeated rows are
    documents of their own; extra columns are ignored; empty tables give empty ones.
    """
    sized = docs.select("doc_id", "source", F.greatest(F.coalesce(F.col("size").cast("bigint"), F.lit(0)), F.lit(0)).alias("size"))
    sized = written(sized, "document-words")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("total")
    known = weights.groupBy("source").agg(F.max("weight").alias("weight")).alias("given")
    sources = written(running_total(
        totals.join(known, F.col("total.source").eqNullSafe(F.col("given.source")), "left").select("total.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")),
        [F.asc_nulls_last("source")], "number"), "mixture-sources")
    sources = written(source_targets(sources, share, most).withColumn("quota", F.round("target").cast("bigint")), "mixture-targets")
    slots = schedule(sources, block)

    rows = sized.alias("doc").join(sources.alias("of"), F.col("doc.source").eqNullSafe(F.col("of.source"))).select(
        "doc.*", "number", F.xxhash64("doc_id", "size").alias("shuffled"))
    laid = written(running_total(rows, ["number", "shuffled", "doc_id"], "at", "size").withColumn("row", F.monotonically_increasing_id()), "mixture-rows")
    first = laid.groupBy("number").agg(F.min("at").alias("first"))
    counts = slots.groupBy("number").agg(F.count(F.lit(1)).alias("slots"))
    figures = written(sources.join(first, "number").join(counts, "number", "left").select(
        "number", "source_size", "target", "quota", "first", F.ceil(F.col("quota") / F.col("slots")).alias("block")), "mixture-figures")

    # documents as stretches of their source's endless row of words, then as parts of its blocks
    turns = laid.filter("size > 0").join(figures.filter("quota > 0"), "number").withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.floor((F.col("quota") - 1) / F.col("source_size")))))
    turns = turns.withColumn("begins", F.col("turn") * F.col("source_size") + F.col("at") - F.col("first"))
    turns = turns.withColumn("ends", F.least(F.col("begins") + F.col("size"), "quota")).filter("begins < ends")
    parts = turns.withColumn("rank", F.explode(F.sequence(F.floor(F.col("begins") / F.col("block")), F.floor((F.col("ends") - 1) / F.col("block")))))
    begin = F.greatest("begins", F.col("rank") * F.col("block"))
    parts = parts.select("row", "number", "rank", (begin - F.col("begins")).alias("begin"),
                         (F.least("ends", (F.col("rank") + 1) * F.col("block")) - begin).alias("length"))
    mixture = parts.join(slots, ["number", "rank"]).select("slot", "row", "begin", "length")
    return laid.join(figures, "number").select("doc_id", "source", "size", "row", "source_size", "target"), mixture
