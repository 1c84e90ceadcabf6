"""Report sinks: detail/summary pairs as Parquet datasets and CSV exports.

Each write goes to a folder of its own and is a whole overwrite of that
folder, so a rerun after a failure leaves the same files instead of doubled
rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite the table at ``path`` whole (all partitions, whatever the session's
    partition-overwrite mode), so no partition of an earlier run survives."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions that ``df`` has rows for; all others stay as they are."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    return path


def write_report_pair(detail: DataFrame, summary: DataFrame, out_dir: str,
                      detail_partition_by: list[str] | None = None) -> dict[str, str]:
    """Write a report as its two tables, ``detail`` and ``summary``, side by side."""
    return {
        "detail": write_table(detail, f"{out_dir}/detail", detail_partition_by),
        "summary": write_table(summary, f"{out_dir}/summary"),
    }


def read_back(spark: SparkSession, path: str, columns_like) -> DataFrame:
    """Read a written table with the schema and column order of ``columns_like``
    (a DataFrame or a StructType)."""
    schema = columns_like if isinstance(columns_like, StructType) else columns_like.schema
    back = spark.read.schema(schema).parquet(path)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def export_name(kind: str, run_date: dt.date | None = None) -> str:
    """Export folder name: ``<kind>_<run date>``."""
    return f"{kind}_{(run_date or dt.date.today()).isoformat()}"


def write_csv(df: DataFrame, export_dir: str, kind: str, run_date: dt.date | None = None) -> str:
    """CSV files with a header row, ',' separator, UTF-8, minimal quoting, nulls empty."""
    path = f"{export_dir.rstrip('/')}/{export_name(kind, run_date)}"
    (df.write.mode("overwrite")
       .option("header", True).option("sep", ",").option("encoding", "UTF-8")
       .option("quoteAll", False).option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", "")
       .option("dateFormat", "yyyy-MM-dd")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("sep", ",")
            .option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
