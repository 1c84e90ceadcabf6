"""Jobs that review a recovery claim before it is filed or issued again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.functions.codes import ORIGIN_DESCRIPTIONS
from taxrecon.operators import claims, dimensions
from taxrecon.operators import subsidy as sub
from taxrecon.plans.exclusions import COMPANY_RECOVERY_OVERVIEW_SQL
from taxrecon.plans.sql_parts import SUBSIDY_CTE, case_map, origin_label, subsidy_cte_carrying, with_difference
from taxrecon.session import run_dir
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table

NEW_SINCE = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)


def _detail(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return sub.subsidy_detail(read_table(spark, tables_dir, "fiscal_items"), dimensions.icms_rate_matrix(spark), keep=keep)


def subsidy_by_goods_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the subsidy claim rests on imported and on national goods."""
    return claims.by_goods_origin(_detail(spark, tables_dir, "cst"))


SUBSIDY_BY_GOODS_ORIGIN_SQL = f"""
WITH {subsidy_cte_carrying('cst')},
totals AS (
  SELECT year, substr(cst, 1, 1) AS code, COUNT(*) AS item_rows, COALESCE(SUM(operation_value), 0) AS value, SUM(icms_difference) AS difference
  FROM subsidy_detail GROUP BY ALL
)
SELECT year, code AS origin_code, {origin_label('code')} AS origin_name, {case_map('code', ORIGIN_DESCRIPTIONS)} AS origin_description,
       item_rows, CAST(value AS DECIMAL(18,2)) AS operation_value_total, CAST(difference AS DECIMAL(18,2)) AS difference_total
FROM totals
"""


def subsidy_double_counting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each yearly claim is counted twice or disputed."""
    return claims.double_counting(_detail(spark, tables_dir, "document_key", "item_number"))


SUBSIDY_DOUBLE_COUNTING_SQL = f"""
WITH {subsidy_cte_carrying('document_key, item_number')},
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, source_row) > 1 AS surplus FROM subsidy_detail
),
marked AS (
  SELECT *, NOT surplus AND document_key IS NOT NULL AND item_number IS NOT NULL
            AND COUNT(*) FILTER (NOT surplus) OVER (PARTITION BY cnpj, document_key, item_number) > 1 AS clashes
  FROM numbered
),
sums AS (
  SELECT cnpj, year, SUM(icms_difference) AS claimed, COUNT(*) FILTER (surplus) AS surplus_rows,
         COALESCE(SUM(icms_difference) FILTER (surplus), 0) AS surplus, COUNT(*) FILTER (clashes) AS clashing_rows,
         COALESCE(SUM(icms_difference) FILTER (clashes), 0) AS clashing
  FROM marked GROUP BY cnpj, year
)
SELECT cnpj, year, CAST(claimed AS DECIMAL(18,2)) AS claimed_total, surplus_rows, CAST(surplus AS DECIMAL(18,2)) AS surplus_difference,
       clashing_rows, CAST(clashing AS DECIMAL(18,2)) AS clashing_difference, CAST(claimed - surplus - clashing AS DECIMAL(18,2)) AS undisputed_total
FROM sums
"""


def subsidy_restated_by_rate_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The yearly claims that each loaded batch of rate changes moved, before and after.

    Writes the moved items with both rates and differences, and sums the claims from them.
    """
    detail = _detail(spark, tables_dir)
    versions = claims.rate_versions(dimensions.icms_rate_matrix(spark), read_table(spark, tables_dir, "rate_changes"))
    items = claims.restated_items(detail, versions)
    path = sinks.write_table(items, out_dir or run_dir(spark, "restated-items"))
    return claims.restated_totals(sub.by_company_year(detail), sinks.read_back(spark, path, items))


SUBSIDY_RESTATED_BY_RATE_BATCH_SQL = f"""
WITH {SUBSIDY_CTE},
batches AS (SELECT batch, ROW_NUMBER() OVER (ORDER BY batch) AS n FROM (SELECT DISTINCT batch FROM rate_changes)),
loaded AS (
  SELECT b.n, c.origin, c.destination, c.old_rate, c.effective_date, c.new_rate
  FROM batches b JOIN rate_changes c ON c.batch <= b.batch
  QUALIFY ROW_NUMBER() OVER (PARTITION BY b.n, c.origin, c.destination ORDER BY c.change_id DESC) = 1
),
steps AS (SELECT 0 AS n UNION ALL SELECT n FROM batches),
rates AS (
  SELECT * FROM loaded
  UNION ALL
  SELECT s.n, m.* FROM steps s CROSS JOIN icms_rate_matrix m
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.n = s.n AND l.origin = m.origin AND l.destination = m.destination)
),
items AS (SELECT * EXCLUDE (effective_rate, icms_difference), ROW_NUMBER() OVER () AS item FROM subsidy_detail),
rated AS (
  SELECT i.*, s.n, CAST(CASE WHEN stated_rate <> 0 THEN stated_rate WHEN stated_rate IS NULL OR r.origin IS NULL THEN NULL
                             WHEN r.effective_date IS NULL OR period_date < r.effective_date THEN r.old_rate ELSE r.new_rate END AS DECIMAL(7,4)) AS effective_rate
  FROM items i CROSS JOIN steps s LEFT JOIN rates r ON r.n = s.n AND r.origin = i.uf_origin AND r.destination = i.uf_destination
),
restated AS ({with_difference('rated')}),
followed AS (SELECT *, LAG(icms_difference) OVER (PARTITION BY item ORDER BY n) AS difference_before FROM restated)
SELECT b.batch, cnpj, year, COUNT(*) FILTER (icms_difference <> difference_before) AS changed_items,
       CAST(SUM(difference_before) AS DECIMAL(18,2)) AS total_before, CAST(SUM(icms_difference) AS DECIMAL(18,2)) AS total_after
FROM followed f JOIN batches b USING (n) GROUP BY b.batch, cnpj, year HAVING changed_items > 0
"""


def claims_changed_by_uploads(spark: SparkSession, tables_dir: str, since: dt.datetime = NEW_SINCE, store: str | None = None) -> DataFrame:
    """The yearly recovery figures that files uploaded since a moment moved, before and after.

    All years of a company with a change go to ``store``, a table with a folder for each
    company; the folders of other companies stay as they are.
    """
    table = lambda name: read_table(spark, tables_dir, name)
    uploads = table("upload_files").groupBy("path").agg(F.max("modified_at").alias("modified_at"))
    figures = claims.claims_with_new_files(
        _detail(spark, tables_dir), table("difal_assessment"), table("contributions"), table("pis_cofins_items"),
        uploads.filter(F.col("modified_at") >= F.lit(since)))
    figures = sinks.read_back(spark, sinks.write_table(figures, run_dir(spark, "claims-with-new-files")), figures)
    moved = claims.changed(figures)
    redone = figures.join(moved.select("cnpj").distinct(), "cnpj", "left_semi").select(
        F.col("cnpj").alias("company"), "year", *[F.col(f"{name}_after").alias(name) for name in claims.AMOUNTS])
    sinks.replace_partitions(redone.repartition("company"), store or run_dir(spark, "recovery-figures"), ["company"])
    return moved


def _overview(kept: str) -> str:
    """The recovery overview over the rows of each sheet that meet a condition."""
    statement = COMPANY_RECOVERY_OVERVIEW_SQL
    for sheet in ("fiscal_items", "difal_assessment", "contributions", "pis_cofins_items"):
        statement = statement.replace(f"FROM {sheet}", f"FROM (SELECT * FROM {sheet} WHERE {kept})").replace(
            f"JOIN {sheet}", f"JOIN (SELECT * FROM {sheet} WHERE {kept})")
    return statement


CLAIMS_CHANGED_BY_UPLOADS_SQL = f"""
WITH new_files AS (SELECT path FROM upload_files GROUP BY path HAVING MAX(modified_at) >= TIMESTAMPTZ '2025-10-01 00:00:00+00'),
earlier AS ({_overview('source_file NOT IN (SELECT path FROM new_files)')}),
later AS ({COMPANY_RECOVERY_OVERVIEW_SQL}),
both_figures AS (
  SELECT l.cnpj, l.year, COALESCE(e.subsidy_difference, 0) AS subsidy_before, l.subsidy_difference AS subsidy_after,
         COALESCE(e.difal_credit, 0) AS difal_credit_before, l.difal_credit AS difal_credit_after,
         COALESCE(e.pis_difference, 0) AS pis_before, l.pis_difference AS pis_after,
         COALESCE(e.cofins_difference, 0) AS cofins_before, l.cofins_difference AS cofins_after
  FROM later l LEFT JOIN earlier e ON e.cnpj = l.cnpj AND e.year IS NOT DISTINCT FROM l.year
)
SELECT * FROM both_figures
WHERE subsidy_before <> subsidy_after OR difal_credit_before <> difal_credit_after OR pis_before <> pis_after OR cofins_before <> cofins_after
"""
