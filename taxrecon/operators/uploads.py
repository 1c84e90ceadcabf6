"""What the uploads delivered: which analyses can start, and which files loaded whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.operators.cleaning import metadata_flag

# The tables that each analysis needs, in ascending order.
ANALYSES = {
    "subsidy": ("fiscal_items",),
    "difal_exclusion": ("contributions", "difal_assessment"),
    "icms_exclusion": ("contributions", "icms_assessment", "pis_cofins_items"),
    "pis_cofins_inputs": ("chart_of_accounts", "fiscal_inputs", "ledger"),
}
# Tables whose files may start with a metadata row of the bookkeeping export.
WITH_METADATA = ("ledger", "fiscal_inputs")


def readiness(sheets: dict[str, DataFrame]) -> DataFrame:
    """Per company and analysis, whether every needed table has rows of it and which have none.

    A metadata row shows that the company exists but delivers nothing.
    """
    rows = [sheet.select("cnpj", F.lit(name).alias("_table"), (~metadata_flag(sheet) if name in WITH_METADATA else F.lit(True)).alias("_row"))
            for name, sheet in sheets.items()]
    delivered = reduce(DataFrame.unionByName, rows).groupBy("cnpj").agg(
        *[F.bool_or((F.col("_table") == name) & F.col("_row")).alias(name) for name in sheets])
    missing = [F.concat_ws(",", *[F.when(~F.col(name), F.lit(name)) for name in needed]).alias(analysis) for analysis, needed in ANALYSES.items()]
    long = delivered.select("cnpj", *missing).unpivot(["cnpj"], list(ANALYSES), "analysis", "missing")
    return long.select("cnpj", "analysis", (F.col("missing") == "").alias("ready"), "missing")


def load_audit(sheets: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """Every uploaded file by the tables that hold its rows, and how its load went.

    ``files`` is the screened manifest (``path``, ``accepted``).  Rows are numbered from 1
    without gaps, so a number that no row has is a lost row.  Numbers are made distinct
    before they are counted by file, so one very large file stays spread.
    """
    rows = reduce(DataFrame.unionByName, [
        sheet.select(F.col("source_file").alias("path"), F.lit(name).alias("table_name"), "source_row") for name, sheet in sheets.items()])
    numbers = rows.groupBy("path", "table_name", "source_row").agg(F.count(F.lit(1)).alias("_copies"))
    loaded = numbers.groupBy("path", "table_name").agg(
        F.sum("_copies").alias("row_count"),
        (F.greatest(F.max("source_row"), F.lit(0)) - F.count_if(F.col("source_row") > 0)).alias("missing_rows"))
    listed = files.groupBy("path").agg(F.bool_or("accepted").alias("accepted")).withColumn("listed", F.lit(True))
    no, none = F.lit(False), F.lit(0)
    found = loaded.join(listed, "path", "full").select(
        "path", F.coalesce("table_name", F.lit("")).alias("table_name"), F.coalesce("listed", no).alias("listed"), F.coalesce("accepted", no).alias("accepted"),
        F.coalesce("row_count", none).alias("row_count"), F.coalesce("missing_rows", none).alias("missing_rows"))
    outcome = (F.when(~F.col("accepted") & (F.col("row_count") == 0), "rejected").when(~F.col("accepted"), "wrongly loaded")
               .when(F.col("row_count") == 0, "empty").when(F.col("missing_rows") > 0, "incomplete").otherwise("loaded"))
    return found.withColumn("outcome", outcome)
