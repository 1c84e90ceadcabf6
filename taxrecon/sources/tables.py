"""Typed scans of the uploaded sheets and dimensions stored as Parquet.

Every scan gives the stored columns the types of :mod:`taxrecon.schemas`.  A
declared column that isn't stored stays missing, so a job that needs it fails
instead of computing with nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taxrecon.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``: the declared columns that are stored, with their declared types."""
    path = table_path(base_dir, name)
    stored = set(spark.read.parquet(path).columns)
    return spark.read.schema(StructType([field for field in TABLES[name] if field.name in stored])).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export of a sheet (header row, explicit schema)."""
    return (spark.read.schema(TABLES[name]).option("header", True)
            .option("mode", "PERMISSIVE").csv(path))
