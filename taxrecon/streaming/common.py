"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taxrecon.schemas import TABLES


def read_arrivals(spark: SparkSession, landing_dir: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``landing_dir``, with the table's schema."""
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def trigger_kwargs(available_now: bool, processing_time: str | None) -> dict:
    if processing_time:
        return {"processingTime": processing_time}
    return {"availableNow": True} if available_now else {}


def batch_log_writer(out_dir: str):
    """foreachBatch function writing each micro-batch to ``out_dir/batch=<id>``.

    The folder of a batch is overwritten whole, so replaying a batch after a
    failure rewrites the same rows instead of adding them again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return write
