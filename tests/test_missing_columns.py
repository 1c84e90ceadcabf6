"""Every job on a sheet that lacks columns it needs names all of them, before anything runs."""

import os

import pyarrow.parquet as pq
import pytest
from conftest import DATA_DIR

from taxrecon.plans import claims, dimensions, exclusions, inputs, quality, uploads
from taxrecon.schemas import MissingColumnsError

SF = os.path.join(DATA_DIR, "sf0.001")
ITEMS, PERIOD, ORIGIN, CHART = "pis_cofins_items", ("cnpj", "period"), ("source_file", "source_row"), "chart_of_accounts"

CASES = [
    (exclusions.difal_exclusion_detail, "difal_assessment", ("uf", "difal_paid")),
    (exclusions.difal_exclusion_yearly, "contributions", ("period", "regime")),
    (exclusions.difal_credit_by_state, "difal_assessment", ("uf", "difal_paid")),
    (exclusions.difal_credit_carryforward, "difal_assessment", ("debit_value", "other_credits")),
    (exclusions.difal_paid_vs_rolled_due, "difal_assessment", ("difal_paid", "credit_value")),
    (exclusions.icms_exclusion_periods, "contributions", ("gross_revenue", "contribution_base")),
    (exclusions.icms_exclusion_periods, "icms_assessment", ("period", "icms_debit")),
    (exclusions.icms_exclusion_items, ITEMS, ("document_number", "pis_difference")),
    (exclusions.icms_exclusion_yearly, ITEMS, ("pis_difference", "cofins_difference")),
    (exclusions.items_in_considered_periods, ITEMS, ("period", "item_number")),
    (exclusions.considered_yearly_differences, ITEMS, ("period", "pis_difference")),
    (exclusions.pis_cofins_recovery_by_company, ITEMS, ("period", "pis_to_recover")),
    (exclusions.duplicate_period_audit, "icms_assessment", PERIOD),
    (exclusions.return_month_gaps, "contributions", PERIOD),
    (inputs.chart_account_duplicates, CHART, ("account", "description")),
    (inputs.excluded_account_split, CHART, ("account", "description")),
    (inputs.ledger_chart_enrichment, CHART, ("nature", "account_type")),
    (inputs.ledger_credit_candidates, "ledger", ("narrative", "dc")),
    (inputs.fiscal_inputs_positive_pis, "fiscal_inputs", ("cnpj", "pis_rate")),
    (inputs.ledger_invoice_match, "fiscal_inputs", ("document_number", "item_value")),
    (inputs.credit_candidates_by_account, "ledger", ("entry_date", "closing_balance")),
    (inputs.ledger_unmatched_accounts, "ledger", ("cnpj", "account")),
    (inputs.unclaimed_input_credits, "ledger", ("account", "narrative")),
    (quality.fiscal_items_typed_ingest, "fiscal_items", ("cst", "route")),
    (quality.row_rule_violations, "fiscal_items", ("cst", "route")),
    (quality.route_split_clean, "fiscal_items", ("route", "source_row")),
    (quality.late_items_by_file, "fiscal_items", ("period", "source_file")),
    (quality.conflicting_item_keys, "fiscal_items", ("document_key", "item_number")),
    (dimensions.cfop_description_join, "fiscal_items", ("cfop", "source_row")),
    (dimensions.treatment_description_join, "fiscal_items", ("cst", "source_row")),
    (claims.subsidy_by_goods_origin, "fiscal_items", ("cst", "route")),
    (uploads.icms_debit_reconciliation, "icms_assessment", ("period", "icms_debit")),
    (uploads.difal_due_from_invoices, "difal_assessment", ("uf", "debit_value")),
    (uploads.icms_exclusion_recalculation, ITEMS, ("pis_rate", "selic_accumulated")),
]


@pytest.mark.parametrize("job,table,missing", CASES, ids=[f"{job.__name__}-{table}" for job, table, _ in CASES])
def test_all_missing_columns_are_named(spark, tmp_path, job, table, missing):
    for name in os.listdir(SF):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(SF, name), tmp_path / name)
    pq.write_table(pq.read_table(os.path.join(SF, f"{table}.parquet")).drop_columns(list(missing)), tmp_path / f"{table}.parquet")
    with pytest.raises(MissingColumnsError) as failure:
        job(spark, str(tmp_path))
    assert all(name in str(failure.value) for name in missing)
