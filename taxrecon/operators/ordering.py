"""Numbers that depend on the order of a whole table, without a window over all of it."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.session import run_dir

PARTITION_SHIFT = 33


def running_total(rows: DataFrame, order: Sequence[Column | str], name: str, value: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before, or their number without ``value``.

    The rows are dealt to ranges of ``order``, sorted there and written to the shared
    folder, so that later reads see the same ranges.  Each range is summed on its own;
    only one sum for each range goes through Spark's driver.  Rows with equal sort keys get
    their places in any order.  ``value`` must be a whole number; null counts as 0.
    """
    spark = rows.sparkSession
    path = run_dir(spark, "ordered")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("__at", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("__range", F.shiftright("__at", PARTITION_SHIFT))
    amount = F.lit(1) if value is None else F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    sums = sorted(placed.groupBy("__range").agg(F.sum(amount)).collect())
    before, total = [], 0
    for _, part in sums:
        before.append(total)
        total += part
    offsets = spark.createDataFrame(pa.table({"__range": pa.array([one[0] for one in sums], pa.int64()), "__before": pa.array(before, pa.int64())}))
    if value is None:
        within = F.col("__at") - F.shiftleft("__range", PARTITION_SHIFT)
    else:
        earlier = Window.partitionBy("__range").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
        within = F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    return (placed.withColumn("__within", within).join(F.broadcast(offsets), "__range")
            .select(*[F.col(f"`{column}`") for column in rows.columns if column != name], (F.col("__before") + F.col("__within")).alias(name)))
