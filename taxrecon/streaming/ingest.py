"""Continuous ingest of invoice-item uploads into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxrecon.operators import quality
from taxrecon.session import open_partitions
from taxrecon.streaming.common import read_arrivals, run, trigger_kwargs


def start_typed_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append arriving rows to the typed and the quarantine table, the two halves of one folder.

    One stream parses each file once; the file sink commits it exactly once.  No
    watermark is set: a late period is an ordinary row, never dropped.
    """
    flagged = quality.with_rule_flags(read_arrivals(spark, landing_dir, "fiscal_items", max_files_per_trigger))
    return (flagged.withColumn("failed_rules", quality.failed_rules()).writeStream.format("parquet")
            .option("path", f"{out_dir}/items").option("checkpointLocation", checkpoint_dir)
            .partitionBy(*quality.INGEST_PARTITIONS).outputMode("append")
            .trigger(**trigger_kwargs(available_now, processing_time)).start())


def ingest_available(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Process every file that has arrived so far, then stop."""
    with open_partitions(spark):
        run(start_typed_ingest(spark, landing_dir, out_dir, checkpoint_dir, max_files_per_trigger))


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The committed rows of both tables, with the rule flags."""
    return quality.read_ingested(spark, out_dir).select(
        "cnpj", "source_file", "source_row", "period_date", "year", "cfop_code",
        "route_ok", "cst_ok", "rate_ok", "amounts_ok", "quarantined")
