"""Continuous application of rate-change batches to the rate dimension.

Every arrival leaves a whole rate table behind, in a folder of its own version, so
readers always find a merged table and its history stays small: one row per state
pair and version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxrecon.operators import dimensions as dims
from taxrecon.streaming.common import read_arrivals, run, trigger_kwargs

COLUMNS = [*dims.RATE_COLUMNS, "change_id"]


def merge(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Per state pair the row with the largest change id; rows of the starting matrix have none and lose."""
    rows = table.select(*COLUMNS).unionByName(changes.select(*COLUMNS))
    picked = dims.latest_per_pair(rows.withColumn("_order", F.coalesce("change_id", F.lit(-1))), "_order")
    return picked.select(*COLUMNS)


def _version(spark: SparkSession, out_dir: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/version={version}")


def start_rate_merge(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     processing_time: str | None = None, existing: DataFrame | None = None) -> StreamingQuery:
    """Merge every arrival into the rate table, which starts as ``existing`` (the generated matrix).

    Version n is version n - 1 with the n-th arrival merged in.  An arrival that is
    processed again after a failure starts from the same version and rewrites its own,
    so it is neither applied twice nor skipped.  Arrivals may come in any order: a row
    never replaces one with a larger change id.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first = existing if existing is not None else dims.icms_rate_matrix(session)
        table = _version(session, out_dir, batch_id - 1) if batch_id else dims.with_change_id(first)
        merge(table, batch).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/version={batch_id}")

    return (read_arrivals(spark, landing_dir, "rate_changes", max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
            .trigger(**trigger_kwargs(available_now, processing_time)).start())


def merge_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> None:
    run(start_rate_merge(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def current_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published rate table."""
    latest = spark.read.parquet(out_dir).agg(F.max("version")).first()[0]
    return _version(spark, out_dir, latest).select(*COLUMNS)
