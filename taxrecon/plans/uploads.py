"""Jobs that check uploads before a claim is built on them, and recompute what the sheets state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxrecon.operators import dimensions, recalculation, uploads
from taxrecon.plans.inputs import ECD_METADATA_ROWS_SQL
from taxrecon.plans.quality import INPUT_MANIFEST_SQL
from taxrecon.plans.sql_parts import RATE_MATRIX_CTE, ascii_int, period_date, strip
from taxrecon.session import run_dir
from taxrecon.sources import manifest, sinks
from taxrecon.sources.tables import read_table

SHEETS = ("fiscal_items", "pis_cofins_items", "contributions", "icms_assessment", "difal_assessment",
          "chart_of_accounts", "ledger", "fiscal_inputs")


def _sheets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SHEETS}


def analysis_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the four analyses can start for every company, and which uploads are missing."""
    return uploads.readiness(_sheets(spark, tables_dir))


def _delivered() -> str:
    metadata = " OR ".join(f"(t.name = '{name}' AND t.source_row = 1 AND EXISTS (SELECT 1 FROM headed h WHERE h.table_name = t.name AND h.source_file = t.source_file))"
                           for name in uploads.WITH_METADATA)
    rows = " UNION ALL ".join(f"SELECT cnpj, '{name}' AS name, source_file, source_row FROM {name}" for name in SHEETS)
    return f"""headed AS ({ECD_METADATA_ROWS_SQL}),
found AS ({rows}),
delivered AS (SELECT DISTINCT cnpj, name FROM found t WHERE NOT ({metadata}))"""


_NEEDS = ", ".join(f"('{analysis}', '{name}')" for analysis, names in uploads.ANALYSES.items() for name in names)

ANALYSIS_READINESS_SQL = f"""
WITH {_delivered()},
needs(analysis, name) AS (VALUES {_NEEDS}),
companies AS (SELECT DISTINCT cnpj FROM found)
SELECT c.cnpj, n.analysis, COUNT(d.name) = COUNT(*) AS ready,
       COALESCE(STRING_AGG(n.name, ',' ORDER BY n.name) FILTER (d.name IS NULL), '') AS missing
FROM companies c CROSS JOIN needs n LEFT JOIN delivered d ON d.cnpj = c.cnpj AND d.name = n.name
GROUP BY c.cnpj, n.analysis
"""


def upload_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files that loaded nothing or lost rows, and rows of files that should have been rejected."""
    return uploads.load_audit(_sheets(spark, tables_dir), manifest.screen(read_table(spark, tables_dir, "upload_files")))


UPLOAD_LOAD_AUDIT_SQL = f"""
WITH files AS (SELECT path, BOOL_OR(accepted) AS accepted FROM ({INPUT_MANIFEST_SQL}) GROUP BY path),
found AS ({" UNION ALL ".join(f"SELECT source_file AS path, '{name}' AS table_name, source_row FROM {name}" for name in SHEETS)}),
loaded AS (
  SELECT path, table_name, COUNT(*) AS row_count, GREATEST(MAX(source_row), 0) - COUNT(DISTINCT source_row) FILTER (source_row > 0) AS missing_rows
  FROM found GROUP BY ALL
),
traced AS (
  SELECT l.path, l.table_name, f.path IS NOT NULL AS listed, COALESCE(f.accepted, FALSE) AS accepted, l.row_count, l.missing_rows
  FROM loaded l LEFT JOIN files f ON f.path = l.path
  UNION ALL
  SELECT path, '', TRUE, accepted, 0, 0 FROM files WHERE path NOT IN (SELECT path FROM loaded)
)
SELECT *, CASE WHEN NOT accepted THEN CASE WHEN row_count = 0 THEN 'rejected' ELSE 'wrongly loaded' END
               WHEN row_count = 0 THEN 'empty' WHEN missing_rows > 0 THEN 'incomplete' ELSE 'loaded' END AS outcome
FROM traced
"""


def icms_debit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's monthly ICMS on outbound items against its assessment, to find incomplete uploads."""
    return recalculation.icms_debits(read_table(spark, tables_dir, "fiscal_items"), read_table(spark, tables_dir, "icms_assessment"))


ICMS_DEBIT_RECONCILIATION_SQL = f"""
WITH invoiced AS (
  SELECT cnpj, CAST(date_trunc('month', {period_date('period')}) AS DATE) AS month, COUNT(*) AS item_rows, SUM(icms_value) AS icms
  FROM fiscal_items WHERE {ascii_int('cfop')} >= 5000 GROUP BY ALL
),
assessed AS (
  SELECT cnpj, CAST(date_trunc('month', period) AS DATE) AS month, icms_debit FROM icms_assessment
  QUALIFY ROW_NUMBER() OVER (PARTITION BY cnpj, date_trunc('month', period) ORDER BY source_file DESC, source_row DESC) = 1
),
months AS (SELECT cnpj, month FROM invoiced UNION SELECT cnpj, month FROM assessed)
SELECT m.cnpj, m.month, COALESCE(i.item_rows, 0) AS item_rows, CAST(COALESCE(i.icms, 0) AS DECIMAL(18,2)) AS items_icms,
       a.cnpj IS NOT NULL AS assessed, a.icms_debit AS assessed_debit,
       CAST(COALESCE(i.icms, 0) - a.icms_debit AS DECIMAL(18,2)) AS gap
FROM months m LEFT JOIN invoiced i ON i.cnpj = m.cnpj AND i.month IS NOT DISTINCT FROM m.month
LEFT JOIN assessed a ON a.cnpj = m.cnpj AND a.month = m.month
"""


def difal_due_from_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DIFAL that interstate sales to non-taxpayers call for, against the DIFAL assessed."""
    return recalculation.difal_due(read_table(spark, tables_dir, "fiscal_items"), read_table(spark, tables_dir, "difal_assessment"),
                                   dimensions.icms_rate_matrix(spark))


DIFAL_DUE_FROM_INVOICES_SQL = f"""
WITH {RATE_MATRIX_CTE},
sold AS (
  SELECT *, upper({strip("string_split(route, '/')[1]")}) AS uf_from, upper({strip("string_split(route, '/')[2]")}) AS uf, {period_date('period')} AS day
  FROM fiscal_items WHERE cfop IN ('6107', '6108')
  QUALIFY ROW_NUMBER() OVER (PARTITION BY source_file, source_row) = 1
),
rated AS (
  SELECT s.cnpj, s.uf, CAST(date_trunc('month', day) AS DATE) AS month, COALESCE(stated_rate > 0, FALSE) AS rated,
         ROUND(CAST(operation_value AS DECIMAL(24,2)) * (CASE WHEN m.effective_date IS NULL OR day < m.effective_date THEN m.old_rate ELSE m.new_rate END - stated_rate) * 0.01, 2) AS owed
  FROM sold s JOIN icms_rate_matrix m ON m.origin = s.uf AND m.destination = s.uf
  WHERE s.uf_from <> s.uf AND s.uf_from IN (SELECT origin FROM icms_rate_matrix)
),
expected AS (
  SELECT cnpj, uf, month, COUNT(*) AS item_rows, COUNT(*) FILTER (NOT rated) AS unrated_rows,
         COALESCE(SUM(GREATEST(COALESCE(owed, 0), 0)) FILTER (rated), 0) AS expected
  FROM rated GROUP BY ALL
),
assessed AS (
  SELECT cnpj, uf, CAST(date_trunc('month', period) AS DATE) AS month, SUM(debit_value) AS assessed
  FROM (SELECT * FROM difal_assessment QUALIFY ROW_NUMBER() OVER (PARTITION BY source_file, source_row) = 1) GROUP BY ALL
),
keys AS (SELECT cnpj, uf, month FROM expected UNION SELECT cnpj, uf, month FROM assessed)
SELECT k.cnpj, k.uf, k.month, COALESCE(item_rows, 0) AS item_rows, COALESCE(unrated_rows, 0) AS unrated_rows,
       CAST(COALESCE(expected, 0) AS DECIMAL(18,2)) AS expected_difal, CAST(assessed AS DECIMAL(18,2)) AS assessed_difal,
       CAST(COALESCE(expected, 0) - assessed AS DECIMAL(18,2)) AS gap
FROM keys k LEFT JOIN expected e ON e.cnpj = k.cnpj AND e.uf = k.uf AND e.month IS NOT DISTINCT FROM k.month
LEFT JOIN assessed a ON a.cnpj = k.cnpj AND a.uf = k.uf AND a.month = k.month
"""


def icms_exclusion_recalculation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The PIS/COFINS claim from excluding ICMS, computed anew beside the stated one.

    Writes the items whose differences aren't stated or whose claim deviates, with both amounts.
    """
    items = recalculation.recalculated_claims(read_table(spark, tables_dir, "pis_cofins_items"))
    sinks.write_table(items.filter("unstated OR deviating"), out_dir or run_dir(spark, "deviating-claims"))
    return recalculation.claims_by_year(items)


ICMS_EXCLUSION_RECALCULATION_SQL = """
WITH taxed AS (
  SELECT *, CAST(ROUND(pis_cofins_base * pis_rate * 0.01, 2) - ROUND((pis_cofins_base - icms_value) * pis_rate * 0.01, 2) AS DECIMAL(18,2)) AS pis,
         CAST(ROUND(pis_cofins_base * cofins_rate * 0.01, 2) - ROUND((pis_cofins_base - icms_value) * cofins_rate * 0.01, 2) AS DECIMAL(18,2)) AS cofins
  FROM pis_cofins_items
),
claimed AS (
  SELECT *, pis + cofins + ROUND(pis * (selic_accumulated - 1), 2) + ROUND(cofins * (selic_accumulated - 1), 2) AS claim FROM taxed
)
SELECT cnpj, YEAR(period) AS year, COUNT(*) AS item_rows, COUNT(*) FILTER (claim IS NULL) AS uncomputable_rows,
       COUNT(*) FILTER (pis_difference IS NULL OR cofins_difference IS NULL) AS unstated_rows,
       COUNT(*) FILTER (ABS(claim - total_to_recover) > 0.05) AS deviating_rows,
       CAST(COALESCE(SUM(pis), 0) + COALESCE(SUM(cofins), 0) AS DECIMAL(18,2)) AS difference_total,
       CAST(COALESCE(SUM(pis_difference), 0) + COALESCE(SUM(cofins_difference), 0) AS DECIMAL(18,2)) AS stated_difference_total,
       CAST(COALESCE(SUM(claim), 0) AS DECIMAL(18,2)) AS claim_total, CAST(COALESCE(SUM(total_to_recover), 0) AS DECIMAL(18,2)) AS stated_claim_total
FROM claimed GROUP BY ALL
"""
