"""DIFAL and ICMS exclusion jobs, the period audits and the per-company overview.

Company periods join on (cnpj, period), so a multi-company upload never mixes
one company's returns into another's items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxrecon.operators import exclusions as ex
from taxrecon.operators import subsidy as sub
from taxrecon.plans import subsidy as subsidy_jobs
from taxrecon.schemas import require_columns
from taxrecon.session import run_dir
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- DIFAL

DIFAL_DETAIL_COLUMNS = ["cnpj", "period_text", "uf", "difal_paid", "regime", "pis_cofins_credit",
                        "source_file", "source_row"]


def difal_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DIFAL rows with the company-period regime and credit (period kept for summaries)."""
    return ex.difal_detail(_t(spark, tables_dir, "difal_assessment"),
                           _t(spark, tables_dir, "contributions"))


def difal_report(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the DIFAL report pair: the detail and the yearly summary."""
    d = difal_detail(spark, tables_dir)
    return sinks.write_report_pair(d.select(*DIFAL_DETAIL_COLUMNS), ex.difal_yearly(d), out_dir)


def difal_exclusion_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DIFAL exclusion detail, as written by the report job."""
    paths = difal_report(spark, tables_dir, run_dir(spark, "difal_report"))
    shape = difal_detail(spark, tables_dir).select(*DIFAL_DETAIL_COLUMNS)
    return sinks.read_back(spark, paths["detail"], shape)


_DIFAL_CTE = """difal_detail AS (
  SELECT d.cnpj, strftime(d.period, '%Y-%m-%d') AS period_text, d.period, d.uf, d.difal_paid,
         c.regime,
         CAST(ROUND(CASE WHEN c.regime = '2 - Cumulativo' THEN d.difal_paid * 0.0365
                         WHEN c.regime = '1 - Não-cumulativo' THEN d.difal_paid * 0.0925 END, 2)
              AS DECIMAL(18,2)) AS pis_cofins_credit,
         d.source_file, d.source_row
  FROM difal_assessment d LEFT JOIN contributions c ON c.cnpj = d.cnpj AND c.period = d.period
)"""

DIFAL_EXCLUSION_DETAIL_SQL = f"""
WITH {_DIFAL_CTE}
SELECT cnpj, period_text, uf, difal_paid, regime, pis_cofins_credit, source_file, source_row
FROM difal_detail
"""


def difal_exclusion_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DIFAL paid and credit per company and year."""
    return ex.difal_yearly(difal_detail(spark, tables_dir))


DIFAL_EXCLUSION_YEARLY_SQL = f"""
WITH {_DIFAL_CTE}
SELECT cnpj, CAST(year(period) AS BIGINT) AS year,
       CAST(COALESCE(SUM(difal_paid), 0) AS DECIMAL(18,2)) AS difal_paid_total,
       CAST(COALESCE(SUM(pis_cofins_credit), 0) AS DECIMAL(18,2)) AS credit_total
FROM difal_detail GROUP BY 1, 2
"""


def difal_credit_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DIFAL paid and credit per destination state and year, all companies."""
    return ex.difal_by_state(difal_detail(spark, tables_dir))


DIFAL_CREDIT_BY_STATE_SQL = f"""
WITH {_DIFAL_CTE}
SELECT uf, CAST(year(period) AS BIGINT) AS year, COUNT(DISTINCT cnpj)::BIGINT AS companies,
       CAST(COALESCE(SUM(difal_paid), 0) AS DECIMAL(18,2)) AS difal_paid_total,
       CAST(COALESCE(SUM(pis_cofins_credit), 0) AS DECIMAL(18,2)) AS credit_total
FROM difal_detail GROUP BY 1, 2
"""


def difal_credit_carryforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's DIFAL balance rolled forward per destination state."""
    return ex.difal_carryforward(_t(spark, tables_dir, "difal_assessment"))


_ROLL_CTE = """periods AS (
  SELECT cnpj, uf, period,
         SUM(COALESCE(prior_credit_balance, 0)) AS prior,
         SUM(COALESCE(debit_value, 0) + COALESCE(other_debits, 0) - COALESCE(credit_value, 0)
             - COALESCE(other_credits, 0)) AS net_debit,
         SUM(COALESCE(credit_carried_forward, 0)) AS reported
  FROM difal_assessment GROUP BY 1, 2, 3
),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY cnpj, uf ORDER BY period) AS n FROM periods
),
roll AS (
  SELECT cnpj, uf, period, n, net_debit, reported, CAST(prior AS DECIMAL(38,2)) AS carry_in,
         CAST(GREATEST(prior - net_debit, 0) AS DECIMAL(38,2)) AS carry_out
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.cnpj, x.uf, x.period, x.n, x.net_debit, x.reported, r.carry_out,
         CAST(GREATEST(r.carry_out - x.net_debit, 0) AS DECIMAL(38,2))
  FROM roll r JOIN numbered x ON x.cnpj = r.cnpj AND x.uf = r.uf AND x.n = r.n + 1
)"""

DIFAL_CREDIT_CARRYFORWARD_SQL = f"""
WITH RECURSIVE {_ROLL_CTE}
SELECT cnpj, uf, period, CAST(carry_in AS DECIMAL(18,2)) AS carry_in,
       CAST(GREATEST(net_debit - carry_in, 0) AS DECIMAL(18,2)) AS due,
       CAST(carry_out AS DECIMAL(18,2)) AS carry_out,
       CAST(reported AS DECIMAL(18,2)) AS reported_carry_out
FROM roll
"""


def difal_paid_vs_rolled_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DIFAL paid against the amount due by the balance roll-forward, to find over- and underpaid years."""
    return ex.difal_paid_vs_due(_t(spark, tables_dir, "difal_assessment"))


DIFAL_PAID_VS_ROLLED_DUE_SQL = f"""
WITH RECURSIVE {_ROLL_CTE},
due AS (
  SELECT cnpj, uf, YEAR(period) AS year, SUM(GREATEST(net_debit - carry_in, 0)) AS due FROM roll GROUP BY ALL
),
paid AS (
  SELECT cnpj, uf, YEAR(period) AS year, COUNT(DISTINCT period) AS periods,
         COALESCE(SUM(difal_paid), 0) AS paid, COUNT(*) - COUNT(difal_paid) AS unstated_rows
  FROM difal_assessment GROUP BY ALL
)
SELECT cnpj, uf, year, periods, CAST(paid AS DECIMAL(18,2)) AS difal_paid_total, unstated_rows,
       CAST(due AS DECIMAL(18,2)) AS due_total, CAST(paid - due AS DECIMAL(18,2)) AS paid_minus_due
FROM paid JOIN due USING (cnpj, uf, year)
"""


# ---------------------------------------------------------------- ICMS exclusion

def icms_exclusion_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue gap per company period and whether it fits ICMS left in the base."""
    return ex.icms_periods(_t(spark, tables_dir, "contributions"),
                           _t(spark, tables_dir, "icms_assessment"))


_PERIODS_CTE = """periods AS (
  SELECT c.cnpj, c.period, c.source_file, c.source_row, c.gross_revenue, c.contribution_base,
         CAST(ROUND(c.gross_revenue - c.contribution_base, 2) AS DECIMAL(18,2)) AS gap,
         CAST(ROUND(a.icms_debit, 2) AS DECIMAL(18,2)) AS icms_debit
  FROM contributions c LEFT JOIN icms_assessment a ON a.cnpj = c.cnpj AND a.period = c.period
),
classified AS (
  SELECT *,
    CASE WHEN abs(gap) < 0.30 * icms_debit THEN 'CONSIDERAR' ELSE 'NÃO CONSIDERAR' END AS status,
    CASE WHEN icms_debit <> 0 THEN
      CAST(sign(icms_debit) * ((2 * CAST(abs(gap) * 100 AS HUGEINT) * 100
                                + CAST(abs(icms_debit) * 100 AS HUGEINT))
                               // (2 * CAST(abs(icms_debit) * 100 AS HUGEINT))) AS DECIMAL(18,2))
      / 100 END AS gap_ratio
  FROM periods
)"""

ICMS_EXCLUSION_PERIODS_SQL = f"""
WITH {_PERIODS_CTE}
SELECT cnpj, period, source_file, source_row, gross_revenue, contribution_base, gap, icms_debit,
       status, CAST(gap_ratio AS DECIMAL(18,2)) AS gap_ratio
FROM classified
"""

ITEM_COLUMNS = ["cnpj", "period", "document_number", "item_number", "pis_difference",
                "cofins_difference"]


def listed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PIS/COFINS items, for reports that list them."""
    rows = _t(spark, tables_dir, "pis_cofins_items")
    require_columns(rows, [*ITEM_COLUMNS, "source_file", "source_row"], "the PIS/COFINS item sheet")
    return rows


def marked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.mark_items(_t(spark, tables_dir, "pis_cofins_items"),
                         _t(spark, tables_dir, "contributions"))


def icms_exclusion_report(spark: SparkSession, tables_dir: str, out_dir: str,
                          only_considered: bool = False) -> dict[str, str]:
    """Write the ICMS exclusion report pair: marked item detail and yearly summary.

    By default the summary covers every item; with ``only_considered`` it covers
    only items of periods that passed the tolerance test.
    """
    marked = ex.mark_items(listed_items(spark, tables_dir), _t(spark, tables_dir, "contributions"))
    d = marked.select(*ITEM_COLUMNS, "period_status", "source_file", "source_row")
    summed = considered_items(spark, tables_dir) if only_considered else marked
    return sinks.write_report_pair(d, ex.yearly_differences(summed), out_dir)


def icms_exclusion_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items marked by whether their company period is in the returns, as written."""
    paths = icms_exclusion_report(spark, tables_dir, run_dir(spark, "icms_exclusion_report"))
    shape = marked_items(spark, tables_dir).select(*ITEM_COLUMNS, "period_status", "source_file",
                                                   "source_row")
    return sinks.read_back(spark, paths["detail"], shape)


_MARKED_CTE = """filed AS (SELECT DISTINCT cnpj, period FROM contributions),
marked AS (
  SELECT i.*, CASE WHEN f.cnpj IS NOT NULL THEN 'Considerar' ELSE 'Não considerar' END
              AS period_status
  FROM pis_cofins_items i LEFT JOIN filed f ON f.cnpj = i.cnpj AND f.period = i.period
)"""

ICMS_EXCLUSION_ITEMS_SQL = f"""
WITH {_MARKED_CTE}
SELECT cnpj, period, document_number, item_number, pis_difference, cofins_difference,
       period_status, source_file, source_row
FROM marked
"""


def icms_exclusion_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PIS and COFINS differences of all items per company and year."""
    return ex.yearly_differences(_t(spark, tables_dir, "pis_cofins_items"))


ICMS_EXCLUSION_YEARLY_SQL = """
SELECT cnpj, CAST(year(period) AS BIGINT) AS year,
       CAST(COALESCE(SUM(pis_difference), 0) AS DECIMAL(18,2)) AS pis_difference_total,
       CAST(COALESCE(SUM(cofins_difference), 0) AS DECIMAL(18,2)) AS cofins_difference_total
FROM pis_cofins_items GROUP BY 1, 2
"""


def considered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ex.items_in_considered(_t(spark, tables_dir, "pis_cofins_items"),
                                  icms_exclusion_periods(spark, tables_dir))


def items_in_considered_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose company period passed the 30 percent tolerance test."""
    considered = ex.items_in_considered(listed_items(spark, tables_dir), icms_exclusion_periods(spark, tables_dir))
    return considered.select(*ITEM_COLUMNS, "source_file", "source_row")


_CONSIDERED_CTE = f"""{_PERIODS_CTE},
considered AS (
  SELECT i.* FROM pis_cofins_items i
  WHERE EXISTS (SELECT 1 FROM classified p WHERE p.cnpj = i.cnpj AND p.period = i.period
                AND p.status = 'CONSIDERAR')
)"""

ITEMS_IN_CONSIDERED_PERIODS_SQL = f"""
WITH {_CONSIDERED_CTE}
SELECT cnpj, period, document_number, item_number, pis_difference, cofins_difference,
       source_file, source_row
FROM considered
"""


def considered_yearly_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PIS and COFINS differences per company and year, considered periods only."""
    items = _t(spark, tables_dir, "pis_cofins_items")
    require_columns(items, [*ex.PERIOD_KEYS, *ex.DIFFERENCE_NEEDS], "the PIS/COFINS item sheet")
    return ex.yearly_differences(ex.items_in_considered(items, icms_exclusion_periods(spark, tables_dir)))


CONSIDERED_YEARLY_DIFFERENCES_SQL = f"""
WITH {_CONSIDERED_CTE}
SELECT cnpj, CAST(year(period) AS BIGINT) AS year,
       CAST(COALESCE(SUM(pis_difference), 0) AS DECIMAL(18,2)) AS pis_difference_total,
       CAST(COALESCE(SUM(cofins_difference), 0) AS DECIMAL(18,2)) AS cofins_difference_total
FROM considered GROUP BY 1, 2
"""


def pis_cofins_recovery_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recoverable PIS and COFINS stated on the items, per company, year and period status."""
    items = _t(spark, tables_dir, "pis_cofins_items")
    require_columns(items, [*ex.PERIOD_KEYS, *ex.RECOVERY_NEEDS], "the PIS/COFINS item sheet")
    return ex.recovery_by_status(ex.mark_items(items, _t(spark, tables_dir, "contributions")))


PIS_COFINS_RECOVERY_BY_COMPANY_SQL = f"""
WITH {_MARKED_CTE}
SELECT cnpj, CAST(year(period) AS BIGINT) AS year, period_status, COUNT(*)::BIGINT AS item_rows,
       CAST(COALESCE(SUM(pis_to_recover), 0) AS DECIMAL(18,2)) AS pis_to_recover,
       CAST(COALESCE(SUM(cofins_to_recover), 0) AS DECIMAL(18,2)) AS cofins_to_recover,
       CAST(COALESCE(SUM(total_to_recover), 0) AS DECIMAL(18,2)) AS total_to_recover
FROM marked GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- period audits

def duplicate_period_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company periods reported more than once in the returns or the assessments."""
    return (ex.repeated_periods(_t(spark, tables_dir, "contributions"), "contributions")
            .unionByName(ex.repeated_periods(_t(spark, tables_dir, "icms_assessment"),
                                             "icms_assessment")))


DUPLICATE_PERIOD_AUDIT_SQL = """
SELECT 'contributions' AS table_name, cnpj, period, COUNT(*)::BIGINT AS row_count
FROM contributions GROUP BY cnpj, period HAVING COUNT(*) > 1
UNION ALL
SELECT 'icms_assessment', cnpj, period, COUNT(*)::BIGINT
FROM icms_assessment GROUP BY cnpj, period HAVING COUNT(*) > 1
"""


def return_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with a PIS/COFINS return but no ICMS assessment, or the reverse."""
    return ex.one_sided_periods(_t(spark, tables_dir, "contributions"), "contributions",
                                _t(spark, tables_dir, "icms_assessment"), "icms_assessment")


RETURN_MONTH_GAPS_SQL = """
WITH c AS (SELECT DISTINCT cnpj, period FROM contributions),
     a AS (SELECT DISTINCT cnpj, period FROM icms_assessment)
SELECT cnpj, period, 'icms_assessment' AS missing_from FROM c
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.cnpj = c.cnpj AND a.period = c.period)
UNION ALL
SELECT cnpj, period, 'contributions' FROM a
WHERE NOT EXISTS (SELECT 1 FROM c WHERE a.cnpj = c.cnpj AND a.period = c.period)
"""


# ---------------------------------------------------------------- overview

def company_recovery_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subsidy difference, DIFAL credit and PIS/COFINS differences per company and year.

    The three yearly summaries are stacked and summed per (cnpj, year): one
    aggregate instead of a chain of full outer joins.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    parts = [
        subsidy_jobs.subsidy_by_company_year(spark, tables_dir).select(
            "cnpj", "year", F.col("difference_total").alias("subsidy_difference"),
            zero.alias("difal_credit"), zero.alias("pis_difference"),
            zero.alias("cofins_difference")),
        difal_exclusion_yearly(spark, tables_dir).select(
            "cnpj", "year", zero.alias("subsidy_difference"),
            F.col("credit_total").alias("difal_credit"), zero.alias("pis_difference"),
            zero.alias("cofins_difference")),
        icms_exclusion_yearly(spark, tables_dir).select(
            "cnpj", "year", zero.alias("subsidy_difference"), zero.alias("difal_credit"),
            F.col("pis_difference_total").alias("pis_difference"),
            F.col("cofins_difference_total").alias("cofins_difference")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    sums = ["subsidy_difference", "difal_credit", "pis_difference", "cofins_difference"]
    return stacked.groupBy("cnpj", "year").agg(*[sub.money(F.sum(c)).alias(c) for c in sums])


COMPANY_RECOVERY_OVERVIEW_SQL = f"""
WITH {subsidy_jobs.SUBSIDY_CTE},
{_DIFAL_CTE},
s AS (SELECT cnpj, year, SUM(icms_difference) AS v FROM subsidy_detail GROUP BY 1, 2),
d AS (SELECT cnpj, CAST(year(period) AS BIGINT) AS year, COALESCE(SUM(pis_cofins_credit), 0) AS v
      FROM difal_detail GROUP BY 1, 2),
p AS (SELECT cnpj, CAST(year(period) AS BIGINT) AS year, COALESCE(SUM(pis_difference), 0) AS pv,
             COALESCE(SUM(cofins_difference), 0) AS cv FROM pis_cofins_items GROUP BY 1, 2),
k AS (SELECT cnpj, year FROM s UNION SELECT cnpj, year FROM d UNION SELECT cnpj, year FROM p)
SELECT k.cnpj, k.year,
       CAST(COALESCE(s.v, 0) AS DECIMAL(18,2)) AS subsidy_difference,
       CAST(COALESCE(d.v, 0) AS DECIMAL(18,2)) AS difal_credit,
       CAST(COALESCE(p.pv, 0) AS DECIMAL(18,2)) AS pis_difference,
       CAST(COALESCE(p.cv, 0) AS DECIMAL(18,2)) AS cofins_difference
FROM k
LEFT JOIN s ON s.cnpj = k.cnpj AND s.year IS NOT DISTINCT FROM k.year
LEFT JOIN d ON d.cnpj = k.cnpj AND d.year IS NOT DISTINCT FROM k.year
LEFT JOIN p ON p.cnpj = k.cnpj AND p.year IS NOT DISTINCT FROM k.year
"""
