"""Continuous screening of ledger uploads for input-credit candidates."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxrecon.operators import ledger
from taxrecon.streaming.common import read_arrivals, run, trigger_kwargs

OUTPUT = ["cnpj", "source_file", "source_row", "account", "closing_balance", "invoice_number"]


def start_candidate_screening(spark: SparkSession, landing_dir: str, chart: DataFrame,
                              out_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True,
                              processing_time: str | None = None) -> StreamingQuery:
    """Screen arriving ledger files against the chart of accounts (read whole as a lookup).

    Every step is row-local or a stream-static join, so a file's metadata row
    is recognised by its own content and ordinal even when the file's rows are
    split across micro-batches.  Candidates are appended through the file sink.
    """
    postings = read_arrivals(spark, landing_dir, "ledger", max_files_per_trigger)
    # The chart is reduced to one row per account once and kept (memory, then
    # disk; recomputed from its lineage if lost) for every micro-batch's join.
    latest = ledger.latest_chart_rows(chart).persist(StorageLevel.MEMORY_AND_DISK)
    found = ledger.credit_candidates(postings, chart, latest=latest).select(*OUTPUT)
    return (found.writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir).outputMode("append")
            .trigger(**trigger_kwargs(available_now, processing_time)).start())


def screen_available(spark: SparkSession, landing_dir: str, chart: DataFrame, out_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    run(start_candidate_screening(spark, landing_dir, chart, out_dir, checkpoint_dir,
                                  max_files_per_trigger))


def candidates(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*OUTPUT)
