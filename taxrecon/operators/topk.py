"""Exact top-k per group without sorting a whole hot group in one task.

A single key may hold a large share of all rows.  Rows are first spread over
``buckets`` sub-groups by a hash of their own identity; the top k of every
sub-group is taken there (each sub-group is a fraction of the hot group), and
the final top k is picked among at most ``k * buckets`` survivors per key.
The overall top k of a group is always among the survivors, so the result is
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, spread: list[str],
          buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``group`` by ``order``; adds ``rank_col`` 1..k.

    ``spread`` names the columns hashed to form sub-groups; ``order`` must be a
    total order within a group for the ranks to be deterministic.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(*spread), F.lit(buckets)))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (salted.withColumn("_local", F.row_number().over(local))
                 .filter(F.col("_local") <= k).drop("_local", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final).cast("long"))
            .filter(F.col(rank_col) <= k))
