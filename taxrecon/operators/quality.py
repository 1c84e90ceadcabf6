"""Data-quality checks on the invoice-item sheets: row rules, repeats, late rows, routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from taxrecon.functions import routes
from taxrecon.functions.dates import period_date, period_year
from taxrecon.functions.text import ascii_int
from taxrecon.schemas import TABLES, require_columns

# Declared row rules: (rule name, flag column).
RULES = [("route_format", "route_ok"), ("cst_format", "cst_ok"), ("rate_range", "rate_ok"),
         ("amount_min", "amounts_ok")]
ROUTE_PATTERN = r"^[A-Z]{2}/[A-Z]{2}\z"
ITEMS = "the item sheet"
CST_PATTERN = r"^[0-9]{2,3}\z"


def _false_if_null(c):
    return F.coalesce(c, F.lit(False))


def with_rule_flags(items: DataFrame) -> DataFrame:
    """Typed period, year and CFOP, the four rule flags and the quarantine mark.

    A flag is false when a value it tests is null; nothing is trimmed first.
    """
    require_columns(items, ("period", "cfop", "route", "cst", "stated_rate", "operation_value", "icms_value"), ITEMS)
    flags = {
        "period_date": period_date("period"),
        "year": period_year("period"),
        "cfop_code": ascii_int("cfop"),
        "route_ok": _false_if_null(F.col("route").rlike(ROUTE_PATTERN)),
        "cst_ok": _false_if_null(F.col("cst").rlike(CST_PATTERN)),
        "rate_ok": _false_if_null(F.col("stated_rate").between(0, 100)),
        "amounts_ok": _false_if_null((F.col("operation_value") >= 0) & (F.col("icms_value") >= 0)),
    }
    rows = items.withColumns(flags)
    passed = F.col("route_ok") & F.col("cst_ok") & F.col("rate_ok") & F.col("amounts_ok")
    return rows.withColumn("quarantined", ~passed)


def failed_rules() -> F.Column:
    """Array of the names of the rules a row breaks."""
    return F.filter(F.array(*[F.when(~F.col(flag), F.lit(name)) for name, flag in RULES]),
                    lambda x: x.isNotNull())


def rule_violations(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule, and all rows checked, as one row per rule."""
    counts = flagged.agg(F.count(F.lit(1)).alias("checked_rows"),
                         *[F.count_if(~F.col(flag)).alias(name) for name, flag in RULES])
    long = counts.unpivot(["checked_rows"], [name for name, _ in RULES], "rule", "violating_rows")
    return long.select("rule", "violating_rows", "checked_rows")


def late_rows_by_file(items: DataFrame) -> DataFrame:
    """Per file: latest period year, rows, rows of an earlier year and undated rows.

    Counts per (file, year) first, so a file holding a large share of all rows
    is combined map-side; the per-file window then runs over a handful of years.
    """
    require_columns(items, ("source_file", "period"), ITEMS)
    per_year = (items.withColumn("year", period_year("period"))
                .groupBy("source_file", "year").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("source_file")
    per_year = per_year.withColumn("latest_year", F.max("year").over(w))
    return (per_year.groupBy("source_file")
            .agg(F.max("latest_year").alias("latest_year"),
                 F.sum("n").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("year") < F.col("latest_year"), F.col("n"))),
                            F.lit(0)).alias("late_rows"),
                 F.coalesce(F.sum(F.when(F.col("year").isNull(), F.col("n"))),
                            F.lit(0)).alias("undated_rows"))
            .select("source_file", "latest_year", F.col("rows").cast("long"),
                    F.col("late_rows").cast("long"), F.col("undated_rows").cast("long")))


def exact_repeats_by_file(items: DataFrame) -> DataFrame:
    """Files with exact repeated rows (all columns equal, nulls equal) and their surplus."""
    distinct = items.groupBy(*items.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = distinct.groupBy("source_file").agg(F.sum("_copies").cast("long").alias("rows"),
                                                   F.count(F.lit(1)).alias("distinct_rows"))
    return (per_file.filter(F.col("rows") > F.col("distinct_rows"))
            .withColumn("surplus_rows", F.col("rows") - F.col("distinct_rows")))


def conflicting_keys(items: DataFrame) -> DataFrame:
    """(cnpj, document key, item number) occurring in several different rows.

    Two plain aggregates: first per source row (collapsing exact repeats
    map-side), then per key; no distinct-aggregate expansion.
    """
    keys = ["cnpj", "document_key", "item_number"]
    require_columns(items, [*keys, "source_file", "source_row"], ITEMS)
    where = items.filter(F.col("document_key").isNotNull() & F.col("item_number").isNotNull())
    per_row = where.groupBy(*keys, "source_file", "source_row").agg(
        F.count(F.lit(1)).alias("_copies"))
    grouped = per_row.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_copies").cast("long").alias("row_count"),
        F.min(F.struct("source_file", "source_row")).alias("_first"))
    return (grouped.filter(F.col("versions") > 1)
            .select(*keys, "versions", "row_count",
                    F.col("_first.source_file").alias("first_source_file"),
                    F.col("_first.source_row").alias("first_source_row")))


def split_routes(items: DataFrame) -> DataFrame:
    require_columns(items, ("source_file", "source_row", "route"), ITEMS)
    return items.withColumns({"uf_origin": routes.clean_field("route", 0),
                              "uf_destination": routes.clean_field("route", 1)})


def invalid_route_examples(split: DataFrame, examples: int = 5) -> DataFrame:
    """The first invalid routes in upload order, each with the total invalid count.

    The count is one aggregate (a scalar), the examples a bounded top-n.
    """
    invalid = split.filter(F.col("uf_origin").isNull() | F.col("uf_destination").isNull())
    n = invalid.agg(F.count(F.lit(1))).first()[0]
    first = invalid.orderBy("source_file", "source_row").limit(examples)
    ranked = first.withColumn("example_rank", F.row_number().over(
        Window.orderBy("source_file", "source_row")).cast("long"))
    return ranked.select("example_rank", F.col("route").alias("example_route"),
                         F.lit(n).cast("long").alias("invalid_rows"))


INGEST_PARTITIONS = ["quarantined", "year"]


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of a typed ingest, batch or streaming, whichever of its partitions exist."""
    fields = with_rule_flags(spark.createDataFrame([], TABLES["fiscal_items"])).withColumn("failed_rules", failed_rules()).schema
    return spark.read.schema(fields).parquet(f"{out_dir}/items").select(*fields.names)


def date_range(items: DataFrame, column: str, start, end) -> tuple[DataFrame, Observation]:
    """Rows whose ``column`` lies in [start, end], and their number as ``kept`` of ``total``.

    The numbers are observed as the rows are read for the first time; before that,
    asking for them waits.  A reversed range is an error.
    """
    if start > end:
        raise ValueError(f"reversed date range: {start} > {end}")
    inside = F.col(column).between(F.lit(start), F.lit(end))
    seen = Observation()
    return items.observe(seen, F.count(F.lit(1)).alias("total"), F.count_if(inside).alias("kept")).filter(inside), seen
