"""Claim reviews and upload checks beyond their SQL statements: written tables, laws and made-up rows."""

import os
from collections import defaultdict

import pytest
from conftest import DATA_DIR
from pyspark.sql import functions as F

from taxrecon.operators import claims as claim_ops
from taxrecon.operators import recalculation
from taxrecon.operators import uploads as upload_ops
from taxrecon.plans import claims, exclusions, inputs, subsidy, uploads
from taxrecon.sources.tables import read_table

SF, ODD = os.path.join(DATA_DIR, "sf0.001"), os.path.join(DATA_DIR, "odd")


@pytest.mark.parametrize("tables", [SF, ODD])
def test_unclaimed_credits_are_candidates_that_no_credited_line_covers(spark, tables):
    as_number = lambda text: int(text) if text and text.isascii() and text.isdigit() else None
    credited = {(row.cnpj, as_number(row.document_number)) for row in inputs.fiscal_inputs_positive_pis(spark, tables).collect()}
    removed = {row.description for row in inputs.excluded_account_split(spark, tables).collect() if row.side == "removed"}
    columns = ["cnpj", "source_file", "source_row", "entry_date", "account", "description", "narrative", "invoice_number", "closing_balance"]
    candidates = inputs.ledger_credit_candidates(spark, tables).select(*columns).collect()
    number = lambda row: as_number(row.invoice_number)
    expected = [row for row in candidates if row.description is not None and row.description not in removed
                and (number(row) is None or (row.cnpj, number(row)) not in credited)]
    assert 0 < len(expected) < len(candidates)
    assert sorted(map(str, inputs.unclaimed_input_credits(spark, tables).collect())) == sorted(map(str, expected))


def test_restated_claims_start_from_the_claim_and_follow_each_other(spark, tmp_path):
    rows = claims.subsidy_restated_by_rate_batch(spark, ODD, str(tmp_path / "items")).collect()
    first = {(row.cnpj, row.year): row.difference_total for row in subsidy.subsidy_by_company_year(spark, ODD).collect()}
    assert rows
    for row in sorted(rows, key=lambda row: row.batch):
        assert row.total_before == first[row.cnpj, row.year]
        first[row.cnpj, row.year] = row.total_after
    assert spark.read.parquet(str(tmp_path / "items")).count() == sum(row.changed_items for row in rows)


def test_a_late_batch_with_older_rows_changes_no_rate(spark):
    # made-up rates and changes
    rates = spark.createDataFrame([("PR", "PR", 18, None, None)], "origin string, destination string, old_rate int, effective_date date, new_rate int")
    changes = spark.createDataFrame([(9, "a", "PR", "PR", 19), (3, "b", "PR", "PR", 17), (10, "c", "PR", "PR", 20), (4, "b", "SP", "SP", 18)],
                                    "change_id long, batch string, origin string, destination string, old_rate int")
    changes = changes.withColumns({"effective_date": F.lit(None).cast("date"), "new_rate": F.lit(None).cast("int")})
    found = {(row.origin, row.batch): (row.before and row.before.old_rate, row.after.old_rate) for row in claim_ops.rate_versions(rates, changes).collect()}
    assert found == {("PR", "a"): (18, 19), ("PR", "c"): (19, 20), ("SP", "b"): (None, 18)}


def test_only_folders_of_companies_with_changed_claims_are_replaced(spark, tmp_path):
    store = str(tmp_path / "figures")
    changed = {row.cnpj for row in claims.claims_changed_by_uploads(spark, SF).select("cnpj").distinct().collect()}
    kept = [("another", 2020, 1)] + [(company, 1999, 1) for company in changed]
    spark.createDataFrame(kept, "company string, year long, subsidy int").withColumn("subsidy", F.col("subsidy").cast("decimal(18,2)")).write.partitionBy("company").parquet(store)
    claims.claims_changed_by_uploads(spark, SF, store=store)
    years = defaultdict(set)
    for row in exclusions.company_recovery_overview(spark, SF).filter(F.col("cnpj").isin(*changed)).collect():
        years[row.cnpj].add(row.year)
    stored = defaultdict(set)
    for folder in os.listdir(store):
        if "=" in folder:
            stored[folder.removeprefix("company=")] = {row.year for row in spark.read.parquet(f"{store}/{folder}").collect()}
    assert changed and stored == {**years, "another": {2020}}


def test_goods_origins_add_up_to_the_yearly_claim(spark):
    sums = lambda rows: {row.year: (row[1], row[2]) for row in rows.groupBy("year").agg(F.sum("item_rows"), F.sum("difference_total")).collect()}
    assert sums(claims.subsidy_by_goods_origin(spark, ODD)) == sums(subsidy.icms_subsidy_by_year(spark, ODD))


def test_lost_rows_and_unlisted_files_are_found(spark):
    # made-up files: one lost its second row, one has a repeated row, one isn't listed, one is too large
    sheet = spark.createDataFrame([("gap", 1), ("gap", 3), ("whole", 1), ("whole", 1), ("whole", 2), ("stray", 1)], "source_file string, source_row long")
    files = spark.createDataFrame([("gap", True), ("whole", True), ("whole", False), ("unread", True), ("large", False)], "path string, accepted boolean")
    found = {(row.path, row.table_name): (row.row_count, row.missing_rows, row.outcome) for row in upload_ops.load_audit({"ledger": sheet}, files).collect()}
    assert found == {("gap", "ledger"): (2, 1, "incomplete"), ("whole", "ledger"): (3, 0, "loaded"), ("stray", "ledger"): (1, 0, "wrongly loaded"),
                     ("unread", ""): (0, 0, "empty"), ("large", ""): (0, 0, "rejected")}


def test_each_check_finds_something_on_the_tables(spark):
    assert claims.subsidy_double_counting(spark, ODD).filter("surplus_rows > 0").count() and claims.subsidy_double_counting(spark, ODD).filter("clashing_rows > 0").count()
    assert uploads.analysis_readiness(spark, ODD).select("ready").distinct().count() == 2
    assert uploads.difal_due_from_invoices(spark, ODD).filter("expected_difal > 0 AND assessed_difal IS NOT NULL").count()
    assert uploads.icms_debit_reconciliation(spark, ODD).filter("gap <> 0").count()


def test_claims_are_computed_to_the_cent_and_compared(spark):
    # made-up items: 18 of ICMS in a base of 100, at 1.65 and 7.6 percent with 25 percent interest
    names = ("pis_cofins_base", "icms_value", "pis_rate", "cofins_rate", "selic_accumulated", "pis_difference", "cofins_difference", "total_to_recover")
    items = spark.createDataFrame([(row, *values) for row, values in enumerate([
        ("100", "18", "1.65", "7.6", "1.25", "0.30", "1.37", "2.09"), ("100", "18", "1.65", "7.6", "1.25", "0.30", None, "2.20"),
        ("100", None, "1.65", "7.6", "1.25", "0.30", "1.37", "2.09")])], ["source_row", *names])
    types = {"pis_rate": "decimal(7,4)", "cofins_rate": "decimal(7,4)", "selic_accumulated": "decimal(12,6)"}
    items = items.withColumns({name: F.col(name).cast(types.get(name, "decimal(18,2)")) for name in names})
    items = items.withColumns({"cnpj": F.lit("1"), "source_file": F.lit("a"), "period": F.lit("2024-05-01").cast("date")})
    found = [(row.claim and float(row.claim), row.unstated, row.deviating) for row in recalculation.recalculated_claims(items).orderBy("source_row").collect()]
    assert found == [(2.09, False, False), (2.09, True, True), (None, False, False)]
