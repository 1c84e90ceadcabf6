"""ICMS investment-subsidy jobs: detail, summaries, audits and the older variants.

Default parameters are those of the routed analysis: every year through 2024,
a company based in PR (home route PR/PR) and the generated rate matrix.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.functions import formats
from taxrecon.functions.dates import period_year
from taxrecon.functions.text import ascii_int as ascii_int_col
from taxrecon.operators import approx, dimensions, quality
from taxrecon.operators import subsidy as sub
from taxrecon.operators.topk import top_k
from taxrecon.plans.sql_parts import (
    RATE_MATRIX_CTE,
    SUBSIDY_CTE,
    ascii_int,
    origin_label,
    period_date,
    strip,
    treatment_label,
)
from taxrecon.plans.sql_parts import period_year as period_year_sql
from taxrecon.session import run_dir
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table

THROUGH_YEAR = 2024
HOME_ROUTE = "PR/PR"
HOME_STATE = "PR"


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fiscal_items")


def detail(spark: SparkSession, tables_dir: str, through_year: int = THROUGH_YEAR,
           home_route: str = HOME_ROUTE) -> DataFrame:
    """The subsidy detail over the item sheets in ``tables_dir``."""
    return sub.subsidy_detail(items(spark, tables_dir), dimensions.icms_rate_matrix(spark),
                              through_year=through_year, home_route=home_route)


DETAIL_OUTPUT = sub.DETAIL_COLUMNS


def write_subsidy_report(d: DataFrame, out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Write a subsidy detail partitioned by year and its pivot beside it.

    The pivot is computed from the written detail (three columns of it), so the
    item sheets are scanned and parsed once and the summary's lineage starts at
    the written table.  Returns the written detail and the two paths.
    """
    spark = d.sparkSession
    detail_path = sinks.write_table(d, f"{out_dir}/detail", partition_by=["year"])
    written = sinks.read_back(spark, detail_path, d)
    summary_path = sinks.write_table(sub.pivot_report(written), f"{out_dir}/summary")
    return written, {"detail": detail_path, "summary": summary_path}


def subsidy_report(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the subsidy report for the item sheets in ``tables_dir``."""
    return write_subsidy_report(detail(spark, tables_dir).select(*DETAIL_OUTPUT), out_dir)[1]


# ---------------------------------------------------------------- detail and codes

def cst_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin digit and treatment code of every item's CST, with their labels."""
    return sub.with_cst_parts(items(spark, tables_dir)).select(
        "source_file", "source_row", "cst", "cst_origin", "cst_origin_label", "cst_treatment",
        "cst_treatment_label")


CST_DECODE_SQL = f"""
SELECT source_file, source_row, cst, substr(cst, 1, 1) AS cst_origin,
       {origin_label('substr(cst, 1, 1)')} AS cst_origin_label,
       substr(cst, 2) AS cst_treatment, {treatment_label('substr(cst, 2)')} AS cst_treatment_label
FROM fiscal_items
"""


def icms_subsidy_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outbound item through 2024: effective rate and ICMS difference.

    Runs the report job (detail partitioned by year, pivot beside it) and
    returns the written detail.
    """
    d = detail(spark, tables_dir).select(*DETAIL_OUTPUT)
    return write_subsidy_report(d, run_dir(spark, "icms_subsidy_report"))[0]


ICMS_SUBSIDY_DETAIL_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT cnpj, source_file, source_row, period, period_date, year, cfop, cst_treatment,
       cst_treatment_label, route, uf_origin, uf_destination, operation_value, stated_rate,
       effective_rate, icms_value, icms_difference
FROM subsidy_detail
"""


def icms_subsidy_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail item rows and total ICMS difference per year and treatment label."""
    return sub.by_year_and_treatment(detail(spark, tables_dir))


ICMS_SUBSIDY_BY_YEAR_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT year, cst_treatment_label, COUNT(*)::BIGINT AS item_rows,
       CAST(SUM(icms_difference) AS DECIMAL(18,2)) AS difference_total
FROM subsidy_detail GROUP BY year, cst_treatment_label
"""


def icms_subsidy_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment rows by year columns with totals, in report order (long form).

    Runs the report job, so the pivot is written next to the detail as the
    report's summary, and returns the written summary.
    """
    d = detail(spark, tables_dir).select(*DETAIL_OUTPUT)
    _written, paths = write_subsidy_report(d, run_dir(spark, "icms_subsidy_report"))
    return sinks.read_back(spark, paths["summary"], sub.PIVOT_SCHEMA)


ICMS_SUBSIDY_PIVOT_SQL = f"""
WITH {SUBSIDY_CTE},
cells AS (SELECT cst_treatment_label AS label, year, SUM(icms_difference) AS amount
          FROM subsidy_detail GROUP BY 1, 2),
labels AS (SELECT DISTINCT label FROM cells),
years AS (SELECT DISTINCT year FROM cells),
grid AS (SELECT l.label, y.year, COALESCE(c.amount, 0) AS amount
         FROM labels l CROSS JOIN years y
         LEFT JOIN cells c ON c.label IS NOT DISTINCT FROM l.label AND c.year = y.year),
row_totals AS (SELECT label, SUM(amount) AS total FROM grid GROUP BY label),
ranked AS (SELECT label, total, ROW_NUMBER() OVER (ORDER BY total DESC, label ASC NULLS LAST)
                  AS row_order FROM row_totals),
body AS (
  SELECT g.label AS row_label, printf('%04d', g.year) AS column_label, g.amount, r.row_order
  FROM grid g JOIN ranked r ON r.label IS NOT DISTINCT FROM g.label
  UNION ALL
  SELECT label, 'TOTAL', total, row_order FROM ranked
),
n AS (SELECT COUNT(*) AS n FROM labels)
SELECT row_label, column_label, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(row_order AS BIGINT) AS row_order FROM body
UNION ALL
SELECT 'TOTAL GERAL', column_label, CAST(SUM(amount) AS DECIMAL(18,2)),
       CAST((SELECT n FROM n) + 1 AS BIGINT)
FROM body GROUP BY column_label
"""


def icms_subsidy_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, zero stated rates and missing stated rates of the whole item sheet."""
    return sub.rate_profile(items(spark, tables_dir))


ICMS_SUBSIDY_RATE_PROFILE_SQL = """
SELECT COUNT(*)::BIGINT AS total_rows,
       COUNT(*) FILTER (WHERE stated_rate = 0)::BIGINT AS zero_rate_rows,
       COUNT(*) FILTER (WHERE stated_rate IS NULL)::BIGINT AS null_rate_rows
FROM fiscal_items
"""


def icms_subsidy_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50,000 detail rows in upload order; the export itself is not cut."""
    return sub.preview(detail(spark, tables_dir)).select(
        "cnpj", "source_file", "source_row", "year", "cst_treatment_label", "effective_rate",
        "icms_difference")


ICMS_SUBSIDY_PREVIEW_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT cnpj, source_file, source_row, year, cst_treatment_label, effective_rate, icms_difference
FROM subsidy_detail ORDER BY source_file, source_row LIMIT 50000
"""


# ---------------------------------------------------------------- summaries and audits

def subsidy_by_company_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidy difference per company and year across all uploaded companies."""
    return sub.by_company_year(detail(spark, tables_dir))


SUBSIDY_BY_COMPANY_YEAR_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT cnpj, year, COUNT(*)::BIGINT AS item_rows,
       COUNT(*) FILTER (WHERE stated_rate = 0)::BIGINT AS zero_rate_rows,
       CAST(SUM(icms_difference) AS DECIMAL(18,2)) AS difference_total
FROM subsidy_detail GROUP BY cnpj, year
"""


def subsidy_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation value and subsidy difference per origin, destination and year."""
    return sub.by_route(detail(spark, tables_dir))


SUBSIDY_BY_ROUTE_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT uf_origin, uf_destination, year, COUNT(*)::BIGINT AS item_rows,
       CAST(COALESCE(SUM(operation_value), 0) AS DECIMAL(18,2)) AS operation_value_total,
       CAST(SUM(icms_difference) AS DECIMAL(18,2)) AS difference_total
FROM subsidy_detail GROUP BY uf_origin, uf_destination, year
"""


def silent_zero_difference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-rated outbound items whose route found no matrix rate."""
    return sub.silent_zero_differences(detail(spark, tables_dir))


SILENT_ZERO_DIFFERENCE_AUDIT_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT cnpj, route, COUNT(*)::BIGINT AS item_rows,
       CAST(COALESCE(SUM(operation_value), 0) AS DECIMAL(18,2)) AS operation_value_total
FROM subsidy_detail WHERE stated_rate = 0 AND effective_rate IS NULL GROUP BY cnpj, route
"""


def unparseable_period_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound items whose period text is not a real date, per company."""
    return sub.unparseable_periods(detail(spark, tables_dir))


UNPARSEABLE_PERIOD_AUDIT_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT cnpj, COUNT(*)::BIGINT AS bad_period_rows,
       COUNT(*) FILTER (WHERE stated_rate = 0)::BIGINT AS zero_rate_rows,
       CAST(SUM(icms_difference) AS DECIMAL(18,2)) AS difference_total
FROM subsidy_detail WHERE period_date IS NULL GROUP BY cnpj
"""


def monthly_subsidy_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's subsidy difference per month, with a running total."""
    return sub.monthly_running_total(detail(spark, tables_dir))


MONTHLY_SUBSIDY_RUNNING_TOTAL_SQL = f"""
WITH {SUBSIDY_CTE},
months AS (SELECT cnpj, date_trunc('month', period_date)::DATE AS month,
                  SUM(icms_difference) AS month_total
           FROM subsidy_detail WHERE period_date IS NOT NULL GROUP BY 1, 2)
SELECT cnpj, month, CAST(month_total AS DECIMAL(18,2)) AS month_total,
       CAST(SUM(month_total) OVER (PARTITION BY cnpj ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total
FROM months
"""


def top_participants_by_difference(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per company, the ten counterparties with the largest total subsidy difference."""
    totals = (detail(spark, tables_dir).groupBy("cnpj", "participant_code")
              .agg(F.sum("icms_difference").alias("difference_total")))
    order = [F.col("difference_total").desc(), F.col("participant_code").asc_nulls_last()]
    ranked = top_k(totals, ["cnpj"], order, k, spread=["participant_code"])
    return ranked.select("cnpj", "rank", "participant_code",
                         sub.money(F.col("difference_total")).alias("difference_total"))


TOP_PARTICIPANTS_BY_DIFFERENCE_SQL = f"""
WITH {SUBSIDY_CTE},
totals AS (SELECT cnpj, participant_code, SUM(icms_difference) AS difference_total
           FROM subsidy_detail GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj
                  ORDER BY difference_total DESC, participant_code ASC NULLS LAST) AS rank
           FROM totals)
SELECT cnpj, rank::BIGINT AS rank, participant_code,
       CAST(difference_total AS DECIMAL(18,2)) AS difference_total
FROM ranked WHERE rank <= 10
"""


# ---------------------------------------------------------------- report formats

def subsidy_report_ptbr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly summary with Brazilian number formats."""
    by_year = icms_subsidy_by_year(spark, tables_dir)
    return by_year.select("year", "cst_treatment_label",
                          formats.ptbr_integer("item_rows").alias("item_rows_text"),
                          formats.ptbr_currency("difference_total").alias("difference_text"))


def report_csv_export(spark: SparkSession, tables_dir: str, export_dir: str | None = None) -> DataFrame:
    """Write the yearly summary as CSV (``subsidy_<run date>``) and read it back typed."""
    summary = icms_subsidy_by_year(spark, tables_dir)
    export_dir = export_dir or run_dir(spark, "exports")
    path = sinks.write_csv(summary, export_dir, "subsidy")
    return sinks.read_csv(spark, path, summary.schema)


# ---------------------------------------------------------------- the older analysis

def dated_export_rate(spark: SparkSession, tables_dir: str, state: str = HOME_STATE) -> DataFrame:
    """Outbound items with the chosen state's old or new rate (old for zero-rated
    exports up to and including the cut-over day)."""
    old, new, cutover = dimensions.state_rate(state)
    rows = sub.dated_export_rate(items(spark, tables_dir), old, new, cutover)
    return rows.select("source_file", "source_row", "cfop", "stated_rate", "period_date",
                       "export_rate")


DATED_EXPORT_RATE_SQL = f"""
SELECT source_file, source_row, {ascii_int('cfop')} AS cfop, stated_rate,
       {period_date('period')} AS period_date,
       CAST(CASE WHEN {ascii_int('cfop')} >= 7000 AND stated_rate = 0
                      AND {period_date('period')} <= DATE '2023-03-13' THEN 18 ELSE 19 END
            AS DECIMAL(7,4)) AS export_rate
FROM fiscal_items WHERE {ascii_int('cfop')} >= 5000
"""


def zero_rate_fallbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older analysis's undated fallbacks: foreign-route, matrix and flat export rates."""
    rows = sub.zero_rate_fallbacks(items(spark, tables_dir), dimensions.icms_rate_matrix(spark))
    return rows.select("source_file", "source_row", "stated_rate", "matrix_rate", "foreign_rate",
                       "fallback_rate", "export_rate")


_FALLBACKS_CTE = f"""{RATE_MATRIX_CTE},
_split AS (
  SELECT *, NULLIF({strip("string_split(route, '/')[1]")}, '') AS uf_origin,
            NULLIF({strip("string_split(route, '/')[2]")}, '') AS uf_destination
  FROM fiscal_items
),
fallbacks AS (
  SELECT s.*, m.old_rate AS matrix_rate,
    CAST(CASE WHEN s.route = 'EX/EX' THEN 18 END AS DECIMAL(7,4)) AS foreign_rate,
    CAST(CASE WHEN s.stated_rate = 0 THEN m.old_rate ELSE s.stated_rate END AS DECIMAL(7,4))
      AS fallback_rate
  FROM _split s LEFT JOIN icms_rate_matrix m
    ON m.origin = s.uf_origin AND m.destination = s.uf_destination
),
rated AS (
  SELECT *, CAST(CASE WHEN {ascii_int('cfop')} >= 7000 THEN 18 ELSE fallback_rate END
                 AS DECIMAL(7,4)) AS export_rate
  FROM fallbacks
)"""

ZERO_RATE_FALLBACKS_SQL = f"""
WITH {_FALLBACKS_CTE}
SELECT source_file, source_row, stated_rate, matrix_rate, foreign_rate, fallback_rate, export_rate
FROM rated
"""


def subsidy_single_rounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented formula: value times the rate as a fraction, minus ICMS, rounded once."""
    rows = sub.zero_rate_fallbacks(items(spark, tables_dir), dimensions.icms_rate_matrix(spark))
    rows = sub.single_rounding_subsidy(rows)
    return rows.select("source_file", "source_row", "operation_value", "icms_value",
                       "rate_fraction", "subsidy")


SUBSIDY_SINGLE_ROUNDING_SQL = f"""
WITH {_FALLBACKS_CTE}
SELECT source_file, source_row, operation_value, icms_value,
       CAST(export_rate * 0.01 AS DECIMAL(9,6)) AS rate_fraction,
       CAST(ROUND(CAST(operation_value AS DECIMAL(38,2)) * CAST(export_rate * 0.01 AS DECIMAL(9,6))
                  - icms_value, 2) AS DECIMAL(18,2)) AS subsidy
FROM rated
"""


def subsidy_legacy_difference(spark: SparkSession, tables_dir: str, state: str = HOME_STATE,
                              out_dir: str | None = None) -> DataFrame:
    """The older analysis's subsidy per company and year, beside the routed analysis's figure.

    Writes the outbound items with their export rate and subsidy to ``out_dir``
    and totals what was written.
    """
    rated = sub.dated_export_rate(items(spark, tables_dir), *dimensions.state_rate(state))
    rows = sub.single_rounding_subsidy(rated).select(
        "cnpj", "source_file", "source_row", "period", "cfop", "operation_value", "stated_rate",
        "icms_value", "export_rate", "subsidy")
    path = sinks.write_table(rows, f"{out_dir or run_dir(spark, 'legacy-subsidy')}/detail")
    return sub.legacy_by_company_year(sinks.read_back(spark, path, rows), detail(spark, tables_dir))


SUBSIDY_LEGACY_DIFFERENCE_SQL = f"""
WITH {SUBSIDY_CTE},
rated AS (
  SELECT cnpj, {period_year_sql('period')} AS year,
         CASE WHEN {ascii_int('cfop')} >= 7000 AND stated_rate = 0
                   AND {period_date('period')} <= DATE '2023-03-13' THEN 18 ELSE 19 END AS percent,
         operation_value, icms_value
  FROM fiscal_items WHERE {ascii_int('cfop')} >= 5000
),
legacy AS (
  SELECT cnpj, year, ROUND(CAST(operation_value AS DECIMAL(30,2)) * CAST(percent * 0.01 AS DECIMAL(4,2))
                           - icms_value, 2) AS subsidy
  FROM rated
),
routed AS (
  SELECT cnpj, year, SUM(icms_difference) AS routed_total FROM subsidy_detail GROUP BY cnpj, year
)
SELECT l.cnpj, l.year, COUNT(*)::BIGINT AS item_rows, COUNT(*) FILTER (WHERE subsidy IS NULL)::BIGINT AS null_rows,
       CAST(COALESCE(SUM(subsidy), 0) AS DECIMAL(18,2)) AS legacy_total,
       CAST(ANY_VALUE(routed_total) AS DECIMAL(18,2)) AS routed_total
FROM legacy l LEFT JOIN routed r ON l.cnpj = r.cnpj AND l.year = r.year
GROUP BY l.cnpj, l.year
"""


def subsidy_flat_rate_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidy with blank routes as EX/EX, matrix rates for zero rates, exports at 18%
    and a single rounding, over the outbound items."""
    return sub.flat_rate_variant(items(spark, tables_dir), dimensions.icms_rate_matrix(spark))


def icms_subsidy_legacy(spark: SparkSession, tables_dir: str, state: str = HOME_STATE) -> DataFrame:
    """The older subsidy analysis with database rates and descriptions."""
    old, new, cutover = dimensions.state_rate(state)
    codes = read_table(spark, tables_dir, "cfop_codes")
    return sub.legacy_subsidy(items(spark, tables_dir), dimensions.database_rate_matrix(spark),
                              codes, old, new, cutover)


# ---------------------------------------------------------------- estimates and samples

def approx_difference_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of the subsidy difference per treatment."""
    return approx.quantiles(detail(spark, tables_dir), "cst_treatment_label", "icms_difference",
                            {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least 1% of the outbound subsidy items."""
    return approx.frequent_pairs(detail(spark, tables_dir), ["uf_origin", "uf_destination"],
                                 share=Decimal("0.01"))


def audit_sample_by_treatment(spark: SparkSession, tables_dir: str, seed: int = 20240101) -> DataFrame:
    """A seeded uniform sample of up to 25 detail items per treatment."""
    sample = approx.sample_per_group(detail(spark, tables_dir), "cst_treatment_label", 25, seed,
                                     identity=["source_file", "source_row"])
    return sample.select("cst_treatment_label", "source_file", "source_row", "icms_difference")


def approx_distinct_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counterparties per company and year."""
    rows = items(spark, tables_dir)
    return approx.distinct_estimate(rows.withColumn("year", period_year("period")),
                                    ["cnpj", "year"], "participant_code", "participants_estimate")


# ---------------------------------------------------------------- review aids

def subsidy_by_cfop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidy difference per operation code and year, with the code's description.

    The CFOP dimension is small and the planner broadcasts it; the detail is
    aggregated before the lookup, so the join sees one row per (code, year).
    """
    totals = (detail(spark, tables_dir).groupBy("cfop", "year")
              .agg(F.count(F.lit(1)).alias("item_rows"),
                   sub.money(F.sum("icms_difference")).alias("difference_total")))
    lookup = dimensions.cfop_dimension(read_table(spark, tables_dir, "cfop_codes"))
    lookup = lookup.select(ascii_int_col("cfop").alias("_code"),
                           F.col("description").alias("cfop_description"))
    lookup = lookup.groupBy("_code").agg(F.min("cfop_description").alias("cfop_description"))
    joined = totals.join(lookup, F.col("cfop") == F.col("_code"), "left")
    return joined.select("cfop", "year", "cfop_description", "item_rows", "difference_total")


SUBSIDY_BY_CFOP_SQL = f"""
WITH {SUBSIDY_CTE},
codes AS (SELECT {ascii_int('cfop')} AS code, MIN(COALESCE(description, '')) AS d
          FROM cfop_codes GROUP BY 1)
SELECT s.cfop, s.year, c.d AS cfop_description, COUNT(*)::BIGINT AS item_rows,
       CAST(SUM(s.icms_difference) AS DECIMAL(18,2)) AS difference_total
FROM subsidy_detail s LEFT JOIN codes c ON c.code = s.cfop
GROUP BY s.cfop, s.year, c.d
"""


def rate_snapshot_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidy difference per year and treatment under the dated matrix and under the
    2025 snapshot of in-state rates, side by side, to show how much of a claim
    depends on the rate table chosen."""
    rows = items(spark, tables_dir)
    dated = sub.by_year_and_treatment(
        sub.subsidy_detail(rows, dimensions.icms_rate_matrix(spark)))
    snapshot = sub.by_year_and_treatment(
        sub.subsidy_detail(rows, dimensions.rate_snapshot_2025(spark)))
    keys = ["year", "cst_treatment_label"]
    joined = dated.alias("a").join(snapshot.alias("b"), [
        F.col("a.year") == F.col("b.year"),
        F.col("a.cst_treatment_label").eqNullSafe(F.col("b.cst_treatment_label"))], "inner")
    return joined.select(*[F.col(f"a.{k}").alias(k) for k in keys],
                         F.col("a.item_rows").alias("item_rows"),
                         F.col("a.difference_total").alias("dated_difference"),
                         F.col("b.difference_total").alias("snapshot_difference"),
                         sub.money(F.col("b.difference_total") - F.col("a.difference_total"))
                         .alias("change"))


def detail_from_ingest(spark: SparkSession, ingest_dir: str, through_year: int = THROUGH_YEAR,
                       home_route: str = HOME_ROUTE) -> DataFrame:
    """The subsidy detail over the output of the typed ingest (typed and quarantine tables).

    Both tables are partitioned by year and carry the integer CFOP, so the year
    cut-off prunes whole partitions and the CFOP test reaches the Parquet reader
    as a pushed filter.  The rows and figures are those of :func:`detail` on the sheets.
    """
    from taxrecon.schemas import FISCAL_ITEMS
    keep = [f.name for f in FISCAL_ITEMS.fields]
    wanted = (F.col("year") <= through_year) & (F.col("cfop_code") >= 5000)
    rows = quality.read_ingested(spark, ingest_dir).filter(wanted).select(*keep)
    return sub.subsidy_detail(rows, dimensions.icms_rate_matrix(spark),
                              through_year=through_year, home_route=home_route)


def outdated_state_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies that invoiced in-state sales at a state's old ICMS rate after it changed, or at the new one too early."""
    return sub.outdated_rates(items(spark, tables_dir), dimensions.state_rates(spark))


def _changed_rates() -> str:
    return ", ".join(f"('{uf}', {old}, {new}, DATE '{day}')" for uf, old, new, day in dimensions.state_rate_rows() if day)


OUTDATED_STATE_RATES_SQL = f"""
WITH rates(uf, old_rate, new_rate, day) AS (VALUES {_changed_rates()}),
sold AS (
  SELECT cnpj, {strip("string_split(route, '/')[1]")} AS uf, {strip("string_split(route, '/')[2]")} AS uf_to,
         {period_date('period')} AS sold_on, stated_rate, operation_value
  FROM fiscal_items WHERE {ascii_int('cfop')} >= 5000
),
marked AS (
  SELECT s.cnpj, s.uf, sold_on >= day AND stated_rate = old_rate AS late, sold_on < day AND stated_rate = new_rate AS early,
         ROUND(operation_value * (new_rate - old_rate) * 0.01, 2) AS short
  FROM sold s JOIN rates r ON r.uf = s.uf AND r.uf = s.uf_to
)
SELECT cnpj, uf, COUNT(*) FILTER (late) AS late_rows, COUNT(*) FILTER (early) AS early_rows,
       CAST(COALESCE(SUM(short) FILTER (late), 0) AS DECIMAL(18,2)) AS icms_short
FROM marked WHERE late OR early GROUP BY cnpj, uf
"""
