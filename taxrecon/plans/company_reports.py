"""The reports that companies download: full layouts, one folder per company.

Each detail has the headers and the column order of the sheet it comes from.  Rows
are rebalanced by company before they are written, so a small company has one file
and a large one several, none of them written by a single task alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.functions.text import strip_ws
from taxrecon.operators import dimensions, exclusions
from taxrecon.operators import subsidy as sub
from taxrecon.plans.sql_parts import origin_label, subsidy_cte_by_company
from taxrecon.schemas import FISCAL_ITEMS, PIS_COFINS_ITEMS
from taxrecon.session import file_tasks, run_dir
from taxrecon.sources import layouts, sinks
from taxrecon.sources.tables import read_table

COMPANY = "company"
DEFAULT_STATE = "PR"
TOTAL = sub.TOTAL_ROW


def home_routes(assessments: DataFrame) -> DataFrame:
    """``cnpj`` and ``home_route`` (UF/UF), from the latest ICMS assessment that names a state."""
    latest = F.max_by("uf", F.struct("period", "source_file", "source_row"))
    named = assessments.filter(strip_ws(F.col("uf")) != "").groupBy("cnpj").agg(latest.alias("uf"))
    return named.select("cnpj", F.concat_ws("/", "uf", "uf").alias("home_route"))


def subsidy_rows(spark: SparkSession, tables_dir: str, through_year: int = 2024) -> DataFrame:
    """The subsidy detail with all columns of the item sheet and each company's own home route."""
    items = read_table(spark, tables_dir, "fiscal_items")
    homes = home_routes(read_table(spark, tables_dir, "icms_assessment"))
    routed = items.join(homes, "cnpj", "left").fillna({"home_route": f"{DEFAULT_STATE}/{DEFAULT_STATE}"})
    detail = sub.subsidy_detail(routed, dimensions.icms_rate_matrix(spark), through_year, F.col("home_route"), keep=tuple(items.columns))
    return sub.with_cst_parts(detail).withColumn("period", F.col("period_date"))


def write_detail(rows: DataFrame, layout: dict[str, str], path: str, few: bool = False) -> DataFrame:
    """Write rows under the headers of ``layout``, a folder for each company, and read them back.

    Where every company has ``few`` rows, making its file is the work: then companies
    are dealt over all tasks, as rebalancing by size would leave them to one.
    """
    named = rows.select(F.col("cnpj").alias(COMPANY), *[F.col(column).alias(header) for header, column in layout.items()])
    dealt = named.repartition(file_tasks(rows.sparkSession), COMPANY) if few else named.hint("rebalance", F.col(COMPANY))
    sinks.write_table(dealt, path, [COMPANY])
    return sinks.read_back(rows.sparkSession, path, named)


def write_summary(rows: DataFrame, order: list, path: str, hidden: str = "last") -> str:
    """Write a company's summary rows in their order, one file for each company, the companies dealt over all tasks."""
    return sinks.write_table(rows.repartition(file_tasks(rows.sparkSession), COMPANY).sortWithinPartitions(COMPANY, *order).drop(hidden), path, [COMPANY])


def treatments_by_year(detail: DataFrame) -> DataFrame:
    """Each company's difference by treatment and year, with a total column and a total row."""
    label, year, amount = "CST Resto Descrição", "Ano", "Diferença ICMS"
    cells = detail.groupBy(COMPANY, label, year).agg(F.sum(amount).alias(amount))
    years = [row[0] for row in cells.select(year).distinct().orderBy(year).collect()]
    rows = cells.withColumn("last", F.lit(False)).unionByName(cells.withColumns({label: F.lit(TOTAL), "last": F.lit(True)}))
    wide = rows.groupBy(COMPANY, label, "last").pivot(year, years).agg(F.sum(amount)).fillna(0)
    total = reduce(lambda one, other: one + other, [F.col(f"`{year}`") for year in years], F.lit(0))
    return wide.select(COMPANY, label, "last", *[sub.money(F.col(f"`{year}`")).alias(f"{year:04d}") for year in years],
                       sub.money(total).alias(sub.TOTAL_COLUMN))


def by_year(detail: DataFrame, amounts: list[str]) -> DataFrame:
    """Sums per company and year of the period."""
    return detail.groupBy(COMPANY, F.year("Período").alias("Ano")).agg(*[exclusions.total(f"`{name}`").alias(f"{name} - Soma") for name in amounts])


def write_pack(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Write every company's three reports, each as ``detail`` and ``summary``.

    Returns the written details with the columns that add up to the claim.  The
    summaries are computed from the written details, so nothing is joined twice.
    """
    written = {}
    detail = write_detail(subsidy_rows(spark, tables_dir), layouts.SUBSIDY_REPORT, f"{out_dir}/subsidy/detail")
    summary = treatments_by_year(detail)
    write_summary(summary, ["last", F.col(sub.TOTAL_COLUMN).desc(), "CST Resto Descrição"], f"{out_dir}/subsidy/summary")
    written["subsidy"] = detail, ["Diferença ICMS"]

    difal = exclusions.with_regime_credit(read_table(spark, tables_dir, "difal_assessment"), read_table(spark, tables_dir, "contributions"))
    detail = write_detail(difal, layouts.difal_report(), f"{out_dir}/difal/detail", few=True)
    write_summary(by_year(detail, ["Vlr Recolhimento DIFAL", "CRÉDITO PIS COFINS"]), ["Ano"], f"{out_dir}/difal/summary")
    written["difal"] = detail, ["CRÉDITO PIS COFINS"]

    detail = write_detail(read_table(spark, tables_dir, "pis_cofins_items"), layouts.PIS_COFINS_ITEMS, f"{out_dir}/icms_exclusion/detail")
    differences = ["Vlr Diferença PIS", "Vlr Diferença Cofins"]
    write_summary(by_year(detail, differences), ["Ano"], f"{out_dir}/icms_exclusion/summary")
    written["icms_exclusion"] = detail, differences
    return written


def company_report_pack(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all companies' reports and list them: rows, filled cells and the claim each adds up to."""
    parts = []
    for report, (detail, claims) in write_pack(spark, tables_dir, out_dir or run_dir(spark, "company-reports")).items():
        filled = reduce(lambda one, other: one + other, [F.col(f"`{name}`").isNotNull().cast("int") for name in detail.columns if name != COMPANY])
        claim = reduce(lambda one, other: one + other, [F.coalesce(F.col(f"`{name}`"), F.lit(0)) for name in claims])
        parts.append(detail.groupBy(F.col(COMPANY).alias("cnpj"), F.lit(report).alias("report")).agg(
            F.count(F.lit(1)).alias("detail_rows"), F.sum(filled).alias("filled_cells"), sub.money(F.sum(claim)).alias("claim_total")))
    return reduce(DataFrame.unionByName, parts)


def _filled(columns) -> str:
    return " + ".join(f"({column} IS NOT NULL)::INT" for column in columns)


_ORIGIN = ("source_file", "source_row")

COMPANY_REPORT_PACK_SQL = f"""
WITH homes AS (
  SELECT cnpj, max_by(uf, (period, source_file, source_row)) AS uf FROM icms_assessment WHERE trim(uf) <> '' GROUP BY cnpj
),
routed_items AS (
  SELECT i.*, COALESCE(h.uf || '/' || h.uf, 'PR/PR') AS home_route,
         {_filled(c for c in FISCAL_ITEMS.names if c not in (*_ORIGIN, 'period', 'route'))} AS _filled
  FROM fiscal_items i LEFT JOIN homes h USING (cnpj)
),
{subsidy_cte_by_company('_filled, cst')},
details AS (
  SELECT cnpj, 'subsidy' AS report, icms_difference AS claim,
         _filled + {_filled(['period_date', 'route', 'year', 'uf_origin', 'uf_destination', 'effective_rate', 'icms_difference', 'substr(cst, 1, 1)',
                             'cst_treatment', origin_label('substr(cst, 1, 1)'), 'cst_treatment_label'])} AS filled
  FROM subsidy_detail
  UNION ALL
  SELECT d.cnpj, 'difal', ROUND(difal_paid * CASE c.regime WHEN '2 - Cumulativo' THEN 0.0365 WHEN '1 - Não-cumulativo' THEN 0.0925 END, 2),
         {_filled('d.' + c for c in layouts.DIFAL_ASSESSMENT.values())} + (c.regime IS NOT NULL)::INT
         + COALESCE(difal_paid IS NOT NULL AND c.regime IN ('2 - Cumulativo', '1 - Não-cumulativo'), FALSE)::INT
  FROM difal_assessment d LEFT JOIN contributions c ON c.cnpj = d.cnpj AND c.period = d.period
  UNION ALL
  SELECT cnpj, 'icms_exclusion', COALESCE(pis_difference, 0) + COALESCE(cofins_difference, 0),
         {_filled(c for c in PIS_COFINS_ITEMS.names if c not in _ORIGIN)}
  FROM pis_cofins_items
)
SELECT cnpj, report, COUNT(*) AS detail_rows, SUM(filled)::BIGINT AS filled_cells, CAST(COALESCE(SUM(claim), 0) AS DECIMAL(18,2)) AS claim_total
FROM details GROUP BY cnpj, report
"""
