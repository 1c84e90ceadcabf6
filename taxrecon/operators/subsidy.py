"""ICMS investment subsidy: which ICMS was waived on outbound items.

The detail chain is narrow transformations plus one broadcast lookup of the
fixed-size rate matrix, so it never shuffles the item table; only the
summaries aggregate (partial aggregation first, then a small final shuffle).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from taxrecon.functions import codes, routes
from taxrecon.functions.dates import iso_text, period_date, period_year
from taxrecon.functions.text import ascii_int
from taxrecon.operators.ordering import running_total
from taxrecon.schemas import require_columns

CENT = Decimal("0.01")
PIVOT_SCHEMA = StructType([StructField("row_label", StringType()),
                           StructField("column_label", StringType()),
                           StructField("amount", DecimalType(18, 2)),
                           StructField("row_order", LongType())])
TOTAL_ROW = "TOTAL GERAL"
TOTAL_COLUMN = "TOTAL"

DETAIL_COLUMNS = ["cnpj", "source_file", "source_row", "period", "period_date", "year", "cfop",
                  "cst_treatment", "cst_treatment_label", "route", "uf_origin", "uf_destination",
                  "operation_value", "stated_rate", "effective_rate", "icms_value",
                  "icms_difference"]


#: Columns of the item sheet that each analysis can't do without.
EXPORT_NEEDS = ("cfop", "period", "stated_rate")
FALLBACK_NEEDS = ("route", "stated_rate", "cfop")
DETAIL_NEEDS = ("cnpj", "source_file", "source_row", "period", "cfop", "cst", "route", "operation_value", "stated_rate", "icms_value")


def money(c):
    return c.cast("decimal(18,2)")


def rate(c):
    return c.cast("decimal(7,4)")


def with_cst_parts(items: DataFrame, column: str = "cst") -> DataFrame:
    """Origin digit and treatment code of the CST, with their labels."""
    origin, treatment = codes.cst_origin(column), codes.cst_treatment(column)
    return items.withColumns({
        "cst_origin": origin,
        "cst_origin_label": codes.origin_label(origin),
        "cst_treatment": treatment,
        "cst_treatment_label": codes.treatment_label(treatment),
    })


def outbound(items: DataFrame) -> DataFrame:
    """Outbound operations: CFOP made of ASCII digits with value >= 5000."""
    return items.filter(ascii_int("cfop") >= 5000)


def rate_lookup(items: DataFrame, rates: DataFrame, origin: str = "uf_origin",
                destination: str = "uf_destination", broadcast: bool = True) -> DataFrame:
    """Left join of the rate matrix on the exact (origin, destination) pair.

    Adds ``_old_rate``, ``_effective_date``, ``_new_rate`` and ``_rate_found``.
    The matrix is a fixed-size dimension (one row per state pair), so it is
    broadcast and the item table is never shuffled for this join.
    """
    side = rates.select(
        F.col("origin").alias("_origin"), F.col("destination").alias("_destination"),
        F.col("old_rate").alias("_old_rate"), F.col("effective_date").alias("_effective_date"),
        F.col("new_rate").alias("_new_rate"), F.lit(True).alias("_rate_found"))
    if broadcast:
        side = F.broadcast(side)
    cond = (F.col(origin) == F.col("_origin")) & (F.col(destination) == F.col("_destination"))
    return items.join(side, cond, "left").drop("_origin", "_destination")


def effective_rate(stated="stated_rate", on="period_date"):
    """Stated rate, or for a stated 0 the matrix rate in force on the period date."""
    stated = F.col(stated)
    on = F.col(on)
    before_cutover = F.col("_effective_date").isNull() | (on < F.col("_effective_date"))
    return (F.when(stated.isNull(), F.lit(None))
            .when(stated != 0, stated)
            .when(F.col("_rate_found").isNull(), F.lit(None))
            .when(before_cutover, F.col("_old_rate"))
            .otherwise(F.col("_new_rate")))


def icms_difference(value="operation_value", rate_col="effective_rate", icms="icms_value"):
    """round(round(value * rate / 100, 2) - icms, 2); a null result counts as 0."""
    rate_col = F.col(rate_col) if isinstance(rate_col, str) else rate_col
    due = F.round(F.col(value) * rate_col * F.lit(CENT), 2)
    return money(F.coalesce(F.round(due - F.col(icms), 2), F.lit(0)))


def subsidy_detail(items: DataFrame, rates: DataFrame, through_year: int = 2024,
                   home_route: str | Column = "PR/PR", broadcast_rates: bool = True,
                   keep: tuple[str, ...] = ("participant_code",),
                   pad_cst: bool = False) -> DataFrame:
    """Per outbound item up to ``through_year``: effective rate and ICMS difference.

    The year cut-off is cumulative (every year up to and including it) and is
    read from the period text, so it survives a period that is not a real date.
    The chain is one filter, one projection, the broadcast rate lookup and one
    final projection.  Input columns named in ``keep`` pass through when present
    (a tolerant projection: absent ones are skipped).  With ``pad_cst`` a
    two-digit CST is read as having lost its leading origin zero.
    """
    require_columns(items, DETAIL_NEEDS, "the item sheet")
    cfop, year = ascii_int("cfop"), period_year("period")
    treatment = codes.cst_treatment(codes.padded_cst("cst") if pad_cst else F.col("cst"))
    route = routes.home_route("route", home_route)
    origin = routes.raw_field(route, 0)
    extra = [c for c in keep if c in items.columns and c not in DETAIL_COLUMNS]
    prepared = items.filter((cfop >= 5000) & (year <= through_year)).select(
        "cnpj", "source_file", "source_row", "period", period_date("period").alias("period_date"),
        year.alias("year"), cfop.alias("cfop"), treatment.alias("cst_treatment"),
        codes.treatment_label(treatment).alias("cst_treatment_label"), route.alias("route"),
        origin.alias("uf_origin"),
        F.coalesce(routes.raw_field(route, 1), origin).alias("uf_destination"),
        "operation_value", "stated_rate", "icms_value", *extra)
    joined = rate_lookup(prepared, rates, broadcast=broadcast_rates)
    rated = rate(effective_rate())
    return joined.select(
        *DETAIL_COLUMNS[:14], rated.alias("effective_rate"), "icms_value",
        icms_difference(rate_col=rated).alias("icms_difference"), *extra)


def rate_profile(items: DataFrame) -> DataFrame:
    """Rows, zero stated rates and missing stated rates of the unfiltered sheet."""
    return items.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("stated_rate") == 0).alias("zero_rate_rows"),
                     F.count_if(F.col("stated_rate").isNull()).alias("null_rate_rows"))


def by_year_and_treatment(detail: DataFrame) -> DataFrame:
    """Item rows and total difference per (year, treatment label)."""
    return (detail.groupBy("year", "cst_treatment_label")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 money(F.sum("icms_difference")).alias("difference_total")))


def pivot_report(detail: DataFrame) -> DataFrame:
    """Treatment rows by year columns, with row totals and a grand-total row.

    Long form: (row_label, column_label, amount, row_order).  Aggregates first
    (partial aggregation on the item table), pivots the small result on the
    years present, fills gaps with 0 and appends the total row once.
    """
    cells = (detail.groupBy("cst_treatment_label", "year")
             .agg(F.sum("icms_difference").alias("amount")))
    cells = cells.cache()
    years = [r[0] for r in cells.select("year").distinct().orderBy("year").collect()]
    if not years:
        return detail.sparkSession.createDataFrame([], PIVOT_SCHEMA)
    labels = [f"{y:04d}" for y in years]
    wide = (cells.withColumn("year_label", F.format_string("%04d", "year"))
            .groupBy(F.col("cst_treatment_label").alias("row_label"))
            .pivot("year_label", labels).agg(F.sum("amount")))
    wide = wide.select("row_label", *[money(F.coalesce(F.col(y), F.lit(0))).alias(y) for y in labels])
    wide = wide.withColumn(TOTAL_COLUMN, money(sum((F.col(y) for y in labels), F.lit(0))))
    value_cols = labels + [TOTAL_COLUMN]
    grand = wide.agg(*[money(F.sum(c)).alias(c) for c in value_cols]).select(
        F.lit(TOTAL_ROW).alias("row_label"), *value_cols)
    rows = (wide.withColumn("_is_total", F.lit(False))
            .unionByName(grand.withColumn("_is_total", F.lit(True))))
    rows = running_total(rows, ["_is_total", F.col(TOTAL_COLUMN).desc(), F.col("row_label").asc_nulls_last()], "row_order")
    rows = rows.withColumn("row_order", F.col("row_order") + 1).drop("_is_total")
    long = rows.unpivot(["row_label", "row_order"], value_cols, "column_label", "amount")
    return long.select("row_label", "column_label", money(F.col("amount")).alias("amount"),
                       F.col("row_order").cast("long").alias("row_order"))


def preview(detail: DataFrame, limit: int = 50_000) -> DataFrame:
    """The first ``limit`` detail rows in upload order (file, then row).

    The rows of each file are counted first: only files that begin within the limit
    are sorted, however many there are.
    """
    files = running_total(detail.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows")), ["source_file"], "_before", "_rows")
    first = detail.join(files.filter(F.col("_before") < limit).select("source_file"), "source_file", "left_semi")
    return first.orderBy("source_file", "source_row").limit(limit)


def by_company_year(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("cnpj", "year")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 F.count_if(F.col("stated_rate") == 0).alias("zero_rate_rows"),
                 money(F.sum("icms_difference")).alias("difference_total")))


def by_route(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("uf_origin", "uf_destination", "year")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 money(F.coalesce(F.sum("operation_value"), F.lit(0))).alias("operation_value_total"),
                 money(F.sum("icms_difference")).alias("difference_total")))


def silent_zero_differences(detail: DataFrame) -> DataFrame:
    """Zero-rated items whose route found no matrix rate, per company and route."""
    silent = detail.filter((F.col("stated_rate") == 0) & F.col("effective_rate").isNull())
    return (silent.groupBy("cnpj", "route")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 money(F.coalesce(F.sum("operation_value"), F.lit(0))).alias("operation_value_total")))


def outdated_rates(items: DataFrame, rates: DataFrame) -> DataFrame:
    """In-state sales stated at a state's old rate after it changed, or at the new one before.

    ``rates`` has one row per state (``uf``, ``old_rate``, ``new_rate``,
    ``effective_date``, the first day of the new rate).  ``icms_short`` is the ICMS that
    the late rows leave out.
    """
    require_columns(items, ("cnpj", "cfop", "route", "period", "stated_rate", "operation_value"), "the item sheet")
    sold = outbound(items).select(
        "cnpj", routes.clean_field("route", 0).alias("uf"), routes.clean_field("route", 1).alias("_to"),
        period_date("period").alias("_on"), "stated_rate", "operation_value").filter("uf = _to")
    late = (F.col("_on") >= F.col("effective_date")) & (F.col("stated_rate") == F.col("old_rate"))
    early = (F.col("_on") < F.col("effective_date")) & (F.col("stated_rate") == F.col("new_rate"))
    short = F.round(F.col("operation_value") * (F.col("new_rate") - F.col("old_rate")) * F.lit(CENT), 2)
    return (sold.join(rates.filter("new_rate <> old_rate"), "uf").filter(late | early)
            .groupBy("cnpj", "uf").agg(F.count_if(late).alias("late_rows"), F.count_if(early).alias("early_rows"),
                                       money(F.coalesce(F.sum(F.when(late, short)), F.lit(0))).alias("icms_short")))


def unparseable_periods(detail: DataFrame) -> DataFrame:
    """Per company, detail rows whose period is not a real date."""
    bad = detail.filter(F.col("period_date").isNull())
    return (bad.groupBy("cnpj")
            .agg(F.count(F.lit(1)).alias("bad_period_rows"),
                 F.count_if(F.col("stated_rate") == 0).alias("zero_rate_rows"),
                 money(F.sum("icms_difference")).alias("difference_total")))


def monthly_running_total(detail: DataFrame) -> DataFrame:
    """Per company and month, the month's difference and the running total.

    The window runs over the already aggregated months of one company (at most
    a few dozen rows per partition key), never over item rows.
    """
    months = (detail.filter(F.col("period_date").isNotNull())
              .groupBy("cnpj", F.trunc("period_date", "month").alias("month"))
              .agg(F.sum("icms_difference").alias("month_total")))
    w = Window.partitionBy("cnpj").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select("cnpj", "month", money(F.col("month_total")).alias("month_total"),
                         money(F.sum("month_total").over(w)).alias("running_total"))


# ----- the older analysis (database lookups, dated export rate) and its unused tail

def dated_export_rate(items: DataFrame, old_rate, new_rate, cutover: dt.date | None) -> DataFrame:
    """Outbound items with the chosen state's old or new rate.

    Zero-rated exports (CFOP >= 7000) keep the old rate up to and including
    the cut-over day (or always, without a cut-over); every other row gets
    the new rate.
    """
    require_columns(items, EXPORT_NEEDS, "the item sheet")
    cfop = ascii_int("cfop")
    rows = items.filter(cfop >= 5000).withColumns(
        {"cfop": cfop, "period_date": period_date("period")})
    in_force = F.lit(True) if cutover is None else (F.col("period_date") <= F.lit(cutover))
    keep_old = (F.col("cfop") >= 7000) & (F.col("stated_rate") == 0) & in_force
    return rows.withColumn("export_rate", rate(F.when(keep_old, F.lit(old_rate))
                                               .otherwise(F.lit(new_rate))))


def zero_rate_fallbacks(items: DataFrame, rates: DataFrame, foreign_rate=Decimal("18"),
                        export_rate=Decimal("18")) -> DataFrame:
    """Undated fallbacks: foreign-route rate, matrix rate for zero rates, flat export rate."""
    require_columns(items, FALLBACK_NEEDS, "the item sheet")
    rows = items.withColumns({"uf_origin": routes.clean_field("route", 0),
                              "uf_destination": routes.clean_field("route", 1)})
    rows = rate_lookup(rows, rates)
    stated = F.col("stated_rate")
    return (rows.withColumns({
        "matrix_rate": rate(F.col("_old_rate")),
        "foreign_rate": rate(F.when(F.col("route") == routes.FOREIGN_ROUTE, F.lit(foreign_rate))),
    }).withColumn("fallback_rate", rate(F.when(stated == 0, F.col("matrix_rate")).otherwise(stated)))
      .withColumn("export_rate", rate(F.when(ascii_int("cfop") >= 7000, F.lit(export_rate))
                                      .otherwise(F.col("fallback_rate"))))
      .drop("_old_rate", "_effective_date", "_new_rate", "_rate_found"))


def single_rounding_subsidy(rows: DataFrame, rate_col: str = "export_rate") -> DataFrame:
    """round(value * rate% - icms, 2), rounded once; any null operand gives null."""
    fraction = (F.col(rate_col) * F.lit(CENT)).cast("decimal(9,6)")
    return rows.withColumn("rate_fraction", fraction).withColumn(
        "subsidy", money(F.round(F.col("operation_value") * F.col("rate_fraction")
                                 - F.col("icms_value"), 2)))


def legacy_by_company_year(rows: DataFrame, detail: DataFrame) -> DataFrame:
    """Total ``subsidy`` per company and year beside the routed analysis's difference.

    The two sides meet as sums, so repeated items can't multiply each other.
    Years that the routed analysis leaves out have no ``routed_total``.
    """
    legacy = rows.groupBy("cnpj", period_year("period").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_if(F.col("subsidy").isNull()).alias("null_rows"),
        money(F.coalesce(F.sum("subsidy"), F.lit(0))).alias("legacy_total"))
    routed = by_company_year(detail).select("cnpj", "year", F.col("difference_total").alias("routed_total"))
    return legacy.join(routed, ["cnpj", "year"], "left")


def flat_rate_variant(items: DataFrame, rates: DataFrame) -> DataFrame:
    """Outbound items with blank routes as EX/EX, matrix rates for zero rates,
    exports at 18% and the subsidy rounded once."""
    require_columns(items, DETAIL_NEEDS, "the item sheet")
    rows = outbound(items).withColumn("route", routes.blank_fill("route"))
    rows = single_rounding_subsidy(zero_rate_fallbacks(rows, rates))
    return rows.select("cnpj", "source_file", "source_row", "period", "cfop", "route",
                       "uf_origin", "uf_destination", "operation_value", "stated_rate",
                       "icms_value", "matrix_rate", "foreign_rate", "fallback_rate",
                       "export_rate", "rate_fraction", "subsidy")


def legacy_subsidy(items: DataFrame, rates: DataFrame, cfop_codes: DataFrame, old_rate, new_rate,
                   cutover: dt.date | None) -> DataFrame:
    """The older subsidy analysis.

    Outbound items; exports without a route go abroad; the route is split and
    cleaned, a missing destination takes the origin (before the lookup); the
    database rate matrix, the CFOP description and the treatment name and
    description are attached; the chosen state's dated export rate applies.
    """
    require_columns(items, DETAIL_NEEDS, "the item sheet")
    cfop = ascii_int("cfop")
    rows = (items.filter(cfop >= 5000)
            .withColumns({"cfop_code": cfop, "period_text": iso_text(period_date("period"))})
            .withColumn("route", routes.export_fill("route", F.col("cfop_code")))
            .withColumns({"uf_origin": routes.clean_field("route", 0),
                          "uf_destination": routes.clean_field("route", 1)})
            .withColumn("uf_destination", F.coalesce("uf_destination", "uf_origin")))
    rows = rate_lookup(rows, rates).withColumn("matrix_rate", rate(F.col("_old_rate")))
    desc = (cfop_codes.select(ascii_int("cfop").alias("_cfop"),
                                         F.coalesce("description", F.lit("")).alias("cfop_description")))
    rows = rows.join(desc, F.col("cfop_code") == F.col("_cfop"), "left").drop("_cfop")
    code = codes.treatment_code("cst")
    name, description = codes.treatment_name_description(code)
    rows = rows.withColumns({
        "cst_origin": codes.cst_origin("cst").try_cast("long"),
        "cst_treatment": code,
        "treatment_name": name,
        "treatment_description": description,
    })
    rated = dated_export_rate(rows, old_rate, new_rate, cutover)
    return rated.select("cnpj", "source_file", "source_row", "period", "period_text", "cfop",
                        "cfop_description", "cst", "cst_origin", "cst_treatment",
                        "treatment_name", "treatment_description", "route", "uf_origin",
                        "uf_destination", "operation_value", "stated_rate", "icms_value",
                        "matrix_rate", "export_rate")
