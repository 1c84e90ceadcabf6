"""Balanced label propagation: put documents into shards so that linked ones meet.

Documents are linked by a shared key (equal texts, say).  Every document starts in a
shard given by its hash.  In each round the documents of a key ask to move to the
shard that holds most of their neighbours among the shards with room; requests are
granted up to the shard's quota, whole keys before parts of one.  Rounds follow until
they bring no more documents together.  Documents without links fill the rest, so the
numbers of rows differ by one at most.

All of it is joins and sums over ids and hashes; texts are read once and never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.llm.frames import numbered, written

#: Rounds without gain that end the propagation: one may only make the room that the next needs.
IDLE_ROUNDS = 2
TICKETS = 1024
_GRAIN = 1 << 20


def _propagate(linked: DataFrame, quota: int, shards: int, turn: int) -> DataFrame:
    """One round over ``linked`` (``row``, ``link``, ``shard``): the same rows with their new shard."""
    held = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    every = linked.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    room = (every.join(held.groupBy("shard").agg(F.sum("n").alias("n")), "shard", "left")
            .select("shard", (quota - F.coalesce("n", F.lit(0))).alias("room")).filter("room > 0"))
    best = held.join(F.broadcast(room), "shard").groupBy("link").agg(F.max(F.struct("n", "shard")).alias("best"))
    asks = (held.join(best, "link").filter(F.struct("n", "shard") < F.col("best"))
            .select("link", "shard", "n", F.col("best.shard").alias("to"),
                    F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(TICKETS)).alias("ticket")))
    before = Window.partitionBy("to").orderBy("asked", "ticket").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("room") - F.coalesce(F.sum("asked").over(before), F.lit(0))
    grants = (asks.groupBy("to", "ticket").agg(F.sum("n").alias("asked"))
              .join(F.broadcast(room.withColumnRenamed("shard", "to")), "to").withColumn("left", left)
              .select("to", "ticket", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("left") / F.col("asked"))).alias("share")))
    moves = asks.join(grants, ["to", "ticket"]).filter("share > 0").select("link", "shard", "to", "share")
    lucky = F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(_GRAIN)) < F.col("share") * _GRAIN
    return linked.join(moves, ["link", "shard"], "left").select("row", "link", F.when(lucky, F.col("to")).otherwise(F.col("shard")).alias("shard"))


def _apart(linked: DataFrame) -> int:
    """Rows outside the shard that holds most of their link."""
    held = linked.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    return held.groupBy("link").agg((F.sum("n") - F.max("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def _settle(linked: DataFrame, quota: int, shards: int) -> DataFrame:
    """Repeat rounds until they no longer lower the number of rows apart; the rows as they lay at the lowest."""
    best, least, turn, idle = linked, _apart(linked), 0, 0
    while least and idle < IDLE_ROUNDS:
        linked = written(_propagate(linked, quota, shards, turn), "linked-rows")
        apart, turn, idle = _apart(linked), turn + 1, idle + 1
        if apart < least:
            best, least, idle = linked, apart, 0
    return best


def _by_shard(values: list[int], shard: str = "shard") -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col(shard) + 1).cast("bigint")


def balanced_shards(rows: DataFrame, link: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard`` (int, from 0) and ``slot`` (bigint, gapless from 0 in each shard).

    Rows with equal ``link`` are kept together as far as the quotas allow; a null
    links nothing.  ``order`` names columns that tell rows apart; rows equal in them
    are interchangeable.  ``rows`` is read several times and should be a written
    table.  The numbers of rows differ by one at most.  An empty table stays empty;
    columns named ``shard`` or ``slot`` are replaced.
    """
    names = [name for name in rows.columns if name not in ("shard", "slot")]
    first = F.pmod(F.xxhash64(*order), F.lit(shards)).cast("int")
    total = rows.count()
    shared = rows.groupBy(link).agg(F.count(F.lit(1)).alias("__n")).filter(F.col(link).isNotNull() & (F.col("__n") > 1))
    marked = rows.select(*names).join(shared, link, "left").withColumn("__row", F.xxhash64(*order))
    linked = written(marked.filter("__n > 1").select(F.col("__row").alias("row"), F.col(link).alias("link"), first.alias("shard")), "linked-rows")
    linked = _settle(linked, total // shards, shards)
    labels = linked.groupBy(F.col("row").alias("__row"), F.col("link").alias("__link")).agg(F.min("shard").alias("__label"))
    placed = (marked.join(labels, (marked["__row"] == labels["__row"]) & (marked[link] == labels["__link"]), "left")
              .select(*[marked[name] for name in names], F.coalesce("__label", first).alias("shard"), F.col("__label").isNull().cast("int").alias("__free")))
    placed = written(placed.withColumn("__pile", 2 * F.col("shard") + F.col("__free")), "shard-labels")

    piles = [0] * (2 * shards)
    for row in placed.groupBy("__pile").count().collect():
        piles[row["__pile"]] = row["count"]
    held = [piles[2 * k] + piles[2 * k + 1] for k in range(shards)]
    quota = [total // shards + (k < total % shards) for k in range(shards)]
    over, under = ([sum(max(0, sign * (a - b)) for a, b in zip(held[:k], quota[:k], strict=True)) for k in range(shards + 1)] for sign in (1, -1))
    # linked rows come first in their shard; what exceeds the quota fills the gaps of other shards in order
    place = numbered(placed, "__pile", order, "__number").withColumn(
        "__place", F.col("__number") + F.when(F.col("__free") == 1, _by_shard(piles[::2])).otherwise(0))
    place = place.withColumn("__extra", F.when(F.col("__place") >= _by_shard(quota), F.col("__place") - _by_shard(quota) + _by_shard(over[:-1])))
    gap = F.lit(0)
    for k in range(1, shards):
        gap = F.when(F.col("__extra") >= under[k], F.lit(k)).otherwise(gap)
    place = place.withColumn("__gap", gap)
    return place.select(*[F.col(f"`{name}`") for name in names],
                        F.when(F.col("__extra").isNull(), F.col("shard")).otherwise(F.col("__gap")).cast("int").alias("shard"),
                        F.when(F.col("__extra").isNull(), F.col("__place"))
                        .otherwise(_by_shard(held, "__gap") + F.col("__extra") - _by_shard(under[:-1], "__gap")).alias("slot"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32`` and ``text_key`` of each document (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.unhex(F.md5(text)).alias("text_key"))
