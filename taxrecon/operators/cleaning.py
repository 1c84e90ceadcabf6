"""Sheet cleaning: all-null columns, accent folding, bookkeeping metadata rows."""

from __future__ import annotations

import logging
import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from taxrecon.functions.text import fold_upper

LOG = logging.getLogger("taxrecon")
ORIGIN_COLUMNS = ("source_file", "source_row")
# A bookkeeping export's first line: '[', optional white space, 'ecd' in any case, a digit.
METADATA_PATTERN = r"(?iU)\[\s*ecd\d"


def text_columns(df: DataFrame, exclude=("source_file",)) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]


def fold_text_columns(df: DataFrame, exclude=("source_file",)) -> DataFrame:
    """Fold accents and upper-case every text column (one projection)."""
    return df.withColumns({c: fold_upper(c) for c in text_columns(df, exclude)})


def all_null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Columns of ``df`` with no value in any row ('' counts as a value).

    An empty table lists no column.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
    long = counts.unpivot(["_rows"], df.columns, "column_name", "non_null")
    return (long.filter((F.col("_rows") > 0) & (F.col("non_null") == 0))
            .select(F.lit(table_name).alias("table_name"), "column_name"))


def drop_all_null_columns(df: DataFrame, protect=()) -> tuple[DataFrame, list[str]]:
    """Drop the columns that hold no value; returns the cleaned frame and their names.

    Needs one aggregate job (the schema depends on the data); columns in
    ``protect`` are kept because later steps read them.
    """
    dropped = [r["column_name"] for r in
               all_null_columns(df, "t").select("column_name").collect()]
    dropped = [c for c in dropped if c not in protect]
    if dropped:
        LOG.info("dropping all-null columns: %s", ", ".join(dropped))
    return df.drop(*dropped), dropped


def metadata_flag(df: DataFrame) -> F.Column:
    """True for a file's first row when its joined cells look like a bookkeeping header."""
    cells = [F.col(c).cast("string") for c in df.columns if c not in ORIGIN_COLUMNS]
    joined = F.concat_ws(" ", *cells)
    return (F.col("source_row") == 1) & F.coalesce(joined.rlike(METADATA_PATTERN), F.lit(False))


def drop_metadata_rows(df: DataFrame) -> DataFrame:
    """Remove the metadata row that heads a bookkeeping export, once per file."""
    return df.filter(~metadata_flag(df))


def metadata_rows_by_file(df: DataFrame, table_name: str) -> DataFrame:
    flagged = df.filter(metadata_flag(df))
    return (flagged.groupBy("source_file").agg(F.count(F.lit(1)).alias("metadata_rows"))
            .select(F.lit(table_name).alias("table_name"), "source_file", "metadata_rows"))


def present_columns(df: DataFrame, columns) -> DataFrame:
    """Tolerant projection: the listed columns that ``df`` has, in list order."""
    have = set(df.columns)
    return df.select(*[c for c in columns if c in have])


def snake_case(header: str) -> str:
    """A sheet header as a snake_case column name (accents kept out)."""
    plain = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode()
    return re.sub(r"[^0-9a-zA-Z]+", "_", plain).strip("_").lower()
