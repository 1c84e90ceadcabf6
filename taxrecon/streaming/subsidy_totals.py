"""Running subsidy totals per year and tax treatment, updated as item files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxrecon.operators import dimensions
from taxrecon.operators import subsidy as sub
from taxrecon.streaming.common import batch_log_writer, read_arrivals, run, trigger_kwargs

GROUP = ["year", "cst_treatment_label"]


def start_subsidy_totals(spark: SparkSession, landing_dir: str, out_dir: str,
                         checkpoint_dir: str, through_year: int = 2024,
                         home_route: str = "PR/PR", max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep the running totals in the query's state and publish the updated groups.

    The group totals live in the state store of the checkpoint, so they survive
    restarts; without a watermark, rows of an earlier year arriving late still
    update their group.  Each micro-batch's updated groups are written to a
    per-batch folder, and the current table is the latest row of each group.
    """
    items = read_arrivals(spark, landing_dir, "fiscal_items", max_files_per_trigger)
    detail = sub.subsidy_detail(items, dimensions.icms_rate_matrix(spark),
                                through_year=through_year, home_route=home_route)
    totals = detail.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("item_rows"),
                                        F.sum("icms_difference").alias("difference_total"))
    return (totals.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(batch_log_writer(out_dir))
            .trigger(**trigger_kwargs(available_now, processing_time)).start())


def totals_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    run(start_subsidy_totals(spark, landing_dir, out_dir, checkpoint_dir,
                             max_files_per_trigger=max_files_per_trigger))


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each group's latest published totals."""
    log = spark.read.parquet(out_dir)
    latest = log.groupBy(*GROUP).agg(
        F.max_by(F.struct("item_rows", "difference_total"), F.col("batch")).alias("_t"))
    return latest.select(F.col("year").cast("long"), "cst_treatment_label",
                         F.col("_t.item_rows").cast("long").alias("item_rows"),
                         F.col("_t.difference_total").cast("decimal(18,2)").alias("difference_total"))
