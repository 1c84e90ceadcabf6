"""PIS/COFINS credits on inputs: ledger postings screened against the chart of accounts.

The chart is reduced to one row per (company, account) with an aggregate
(the latest sheet row wins) before it meets the ledger, so the join is a
plain equi-join without duplicates on the chart side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.functions.invoice import invoice_number
from taxrecon.functions.terms import has_excluded_term
from taxrecon.functions.text import (
    ascii_int,
    comma_decimal,
    fold_upper,
    nonblank,
    plain_decimal,
    ptbr_decimal,
    whole_number_text,
)
from taxrecon.operators.cleaning import drop_metadata_rows, fold_text_columns, metadata_flag
from taxrecon.schemas import require_columns

ACCOUNT_KEYS = ["cnpj", "account"]
CHART_ATTRIBUTES = ["nature", "description", "account_type"]
RESULT_NATURE = "04 - CONTAS DE RESULTADO"
ANALYTIC_TYPE = "A - ANALITICA"
CREDIT_FLAG = "C"

#: Columns that the screening can't do without.
CHART_NEEDS = (*ACCOUNT_KEYS, *CHART_ATTRIBUTES, "source_file", "source_row")
LEDGER_NEEDS = (*ACCOUNT_KEYS, "entry_date", "narrative", "dc", "closing_balance", "source_file", "source_row")
LINE_NEEDS = ("cnpj", "document_number", "item_value", "source_file", "source_row")


def latest_chart_rows(chart: DataFrame) -> DataFrame:
    """One chart row per (cnpj, account): the one with the greatest (file, row)."""
    require_columns(chart, CHART_NEEDS, "the chart of accounts")
    order = F.struct("source_file", "source_row")
    best = chart.groupBy(*ACCOUNT_KEYS).agg(
        F.max_by(F.struct(*CHART_ATTRIBUTES), order).alias("_chart"))
    return best.select(*ACCOUNT_KEYS, *[F.col("_chart")[c].alias(c) for c in CHART_ATTRIBUTES],
                       F.lit(True).alias("_in_chart"))


def enrich_with_chart(ledger: DataFrame, chart: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Attach nature, description and type; an unknown account is copied into all three.

    ``latest`` may pass :func:`latest_chart_rows` already computed (a stream
    reuses it for every micro-batch).
    """
    latest = latest if latest is not None else latest_chart_rows(chart)
    require_columns(ledger, ACCOUNT_KEYS, "the ledger")
    joined = ledger.join(latest, ACCOUNT_KEYS, "left")
    attrs = {c: F.when(F.col("_in_chart"), F.col(c)).otherwise(F.col("account"))
             for c in CHART_ATTRIBUTES}
    return joined.withColumns(attrs).drop("_in_chart")


def with_invoice_number(df: DataFrame, text: str = "narrative") -> DataFrame:
    number, rule = invoice_number(text)
    return df.withColumns({"invoice_number": number, "rule": rule})


def credit_candidates(ledger: DataFrame, chart: DataFrame, debits_only: bool = False,
                      latest: DataFrame | None = None, ptbr_balances: bool = False,
                      exclude_terms: bool = False) -> DataFrame:
    """Ledger debits of analytic result accounts with positive balance, with the cited invoice.

    Steps in order: chart attributes, metadata row, plain-number balance,
    non-blank narrative and D/C (D/C not exactly 'C'), folding, positive
    balance, invoice number, result nature and analytic type.  With
    ``debits_only`` the D/C test runs on the folded flag instead, so 'c' and
    'C ' are dropped too; with ``ptbr_balances`` a balance such as '1.234,56'
    is read instead of dropped; with ``exclude_terms`` accounts whose description
    names a tax, payroll or deduction term are left out.
    """
    require_columns(ledger, LEDGER_NEEDS, "the ledger")
    flagged = ledger.withColumn("_metadata", metadata_flag(ledger))
    rows = enrich_with_chart(flagged, chart, latest).filter(~F.col("_metadata")).drop("_metadata")
    parse = ptbr_decimal if ptbr_balances else plain_decimal
    rows = rows.withColumn("closing_balance", parse("closing_balance"))
    rows = rows.filter(nonblank("narrative") & nonblank("dc")
                       & (F.col("dc") != F.lit(CREDIT_FLAG)))
    rows = fold_text_columns(rows)
    if debits_only:
        rows = rows.filter(F.trim(F.col("dc")) != F.lit(CREDIT_FLAG))
    rows = rows.filter(F.col("closing_balance") > 0)
    rows = with_invoice_number(rows).drop("rule")
    rows = rows.filter((F.col("nature") == RESULT_NATURE) & (F.col("account_type") == ANALYTIC_TYPE))
    if exclude_terms:
        rows = rows.filter(~F.coalesce(has_excluded_term("description"), F.lit(False)))
    return rows


def positive_pis_inputs(fiscal_inputs: DataFrame) -> DataFrame:
    """Fiscal input lines without metadata rows, folded, with a positive PIS rate."""
    require_columns(fiscal_inputs, ("cnpj", "pis_rate", "source_file", "source_row"), "the fiscal input sheet")
    rows = fold_text_columns(drop_metadata_rows(fiscal_inputs))
    rows = rows.withColumn("pis_rate", comma_decimal("pis_rate"))
    return rows.filter(F.col("pis_rate") > 0)


def invoice_matches(candidates: DataFrame, fiscal_inputs: DataFrame) -> DataFrame:
    """Each candidate posting with the fiscal lines of the invoice it cites (or none).

    Both sides are keyed by (cnpj, invoice number as an integer); repeated
    rows on either side multiply, as a match list should.  A hot invoice
    number is split by adaptive skew-join handling.
    """
    require_columns(fiscal_inputs, LINE_NEEDS, "the fiscal input sheet")
    left = (candidates.filter(F.col("invoice_number").isNotNull())
            .select("cnpj", F.col("source_file").alias("ledger_source_file"),
                    F.col("source_row").alias("ledger_source_row"), "invoice_number",
                    "closing_balance",
                    F.col("invoice_number").try_cast("long").alias("_invoice")))
    right = (drop_metadata_rows(fiscal_inputs)
             .select(F.col("cnpj").alias("_cnpj"),
                     F.col("source_file").alias("fiscal_source_file"),
                     F.col("source_row").alias("fiscal_source_row"), "document_number",
                     "item_value", ascii_int("document_number").alias("_document")))
    cond = (F.col("cnpj") == F.col("_cnpj")) & (F.col("_invoice") == F.col("_document"))
    return left.join(right, cond, "left").select(
        "cnpj", "ledger_source_file", "ledger_source_row", "invoice_number", "closing_balance",
        "fiscal_source_file", "fiscal_source_row", "document_number", "item_value")


def unclaimed_candidates(candidates: DataFrame, credited: DataFrame) -> DataFrame:
    """Candidates on accounts that may yield a credit, without those whose invoice a credited line covers.

    ``credited`` has the fiscal lines with a positive PIS rate; its invoices are made
    distinct first, so no posting is repeated.  A posting that cites no invoice gets a
    key of its own row: it matches nothing, and such rows don't meet in one task.
    """
    taken = credited.select("cnpj", whole_number_text("document_number").alias("_invoice")).filter("_invoice IS NOT NULL").distinct()
    own_row = F.concat_ws("/", F.lit("row"), "source_file", "source_row")
    eligible = candidates.filter(F.col("description").isNotNull() & ~has_excluded_term("description"))
    keyed = eligible.withColumn("_invoice", F.coalesce(whole_number_text("invoice_number"), own_row))
    return keyed.join(taken, ["cnpj", "_invoice"], "left_anti").drop("_invoice")


def candidates_by_account(candidates: DataFrame) -> DataFrame:
    return (candidates.groupBy("cnpj", "account", F.year("entry_date").cast("long").alias("year"))
            .agg(F.max("description").alias("description"),
                 F.count(F.lit(1)).alias("candidate_rows"),
                 F.sum("closing_balance").cast("decimal(18,2)").alias("balance_total"),
                 F.count("invoice_number").alias("with_invoice_rows")))


def excluded_account_split(chart: DataFrame) -> DataFrame:
    """Chart rows with a description, folded, marked 'removed' or 'kept' by the term list."""
    require_columns(chart, (*ACCOUNT_KEYS, "description", "source_file", "source_row"), "the chart of accounts")
    rows = chart.filter(F.col("description").isNotNull()).withColumn(
        "description", fold_upper("description"))
    side = F.when(has_excluded_term("description"), F.lit("removed")).otherwise(F.lit("kept"))
    return rows.withColumn("side", side)


def account_duplicates(chart: DataFrame) -> DataFrame:
    """(cnpj, account) listed more than once, with the first and the winning description."""
    require_columns(chart, (*ACCOUNT_KEYS, "description", "source_file", "source_row"), "the chart of accounts")
    order = F.struct("source_file", "source_row")
    return (chart.groupBy(*ACCOUNT_KEYS)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min_by("description", order).alias("first_description"),
                 F.max_by("description", order).alias("winning_description"))
            .filter(F.col("row_count") > 1))


def unmatched_accounts(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Ledger account codes the company's chart lacks, with their posting counts."""
    require_columns(chart, ACCOUNT_KEYS, "the chart of accounts")
    require_columns(ledger, ACCOUNT_KEYS, "the ledger")
    known = chart.select(*ACCOUNT_KEYS).distinct()
    missing = ledger.filter(F.col("account").isNotNull()).join(known, ACCOUNT_KEYS, "left_anti")
    return missing.groupBy(*ACCOUNT_KEYS).agg(F.count(F.lit(1)).alias("postings"))
