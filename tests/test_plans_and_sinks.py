"""Physical-plan properties and sink round trips."""

import datetime as dt
import os
import tempfile

import pytest
from conftest import DATA_DIR
from pyspark.sql import functions as F
from taxrecon.operators import quality as quality_rules
from taxrecon.plans import dimensions, quality
from taxrecon.plans import subsidy as subsidy_jobs
from taxrecon.schemas import TABLES
from taxrecon.sources import sinks
from taxrecon.sources.tables import read_table
from taxrecon.streaming import ingest

SF = os.path.join(DATA_DIR, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rate_lookup_is_a_broadcast_join(spark):
    text = plan(subsidy_jobs.detail(spark, SF))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_detail_prunes_columns_at_the_scan(spark):
    text = plan(subsidy_jobs.icms_subsidy_by_year(spark, SF))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "item_description" not in scan and "participant_name" not in scan


def test_no_python_evaluation_in_jobs(spark):
    for job in (subsidy_jobs.icms_subsidy_by_year, subsidy_jobs.top_participants_by_difference,
                dimensions.cfop_description_join, quality.row_rule_violations):
        text = plan(job(spark, SF))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_repartitioning_changes_nothing(spark):
    from taxrecon.operators import dimensions as dims
    from taxrecon.operators import subsidy
    items = read_table(spark, SF, "fiscal_items")
    a = subsidy.by_year_and_treatment(subsidy.subsidy_detail(items, dims.icms_rate_matrix(spark)))
    b = subsidy.by_year_and_treatment(
        subsidy.subsidy_detail(items.repartition(7, "source_row"), dims.icms_rate_matrix(spark)))
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_pivot_total_equals_detail_sum(spark):
    detail = subsidy_jobs.detail(spark, SF)
    total = sum(r[0] for r in detail.select("icms_difference").collect())
    pivot = subsidy_jobs.icms_subsidy_pivot(spark, SF)
    cell = pivot.filter("row_label = 'TOTAL GERAL' AND column_label = 'TOTAL'").first()
    assert cell["amount"] == total
    by_company = subsidy_jobs.subsidy_by_company_year(spark, SF).groupBy("year").sum(
        "difference_total").collect()
    grand = {r["column_label"]: r["amount"] for r in
             pivot.filter("row_label = 'TOTAL GERAL'").collect()}
    for r in by_company:
        assert grand[str(r[0])] == r[1]


def test_csv_export_round_trip(spark):
    summary = subsidy_jobs.icms_subsidy_by_year(spark, SF)
    out = tempfile.mkdtemp(prefix="csv-")
    path = sinks.write_csv(summary, out, "subsidy", dt.date(2025, 1, 31))
    assert path.endswith("subsidy_2025-01-31")
    back = sinks.read_csv(spark, path, summary.schema)
    expected = [tuple(None if v == "" else v for v in row) for row in summary.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)
    header = [f for f in os.listdir(path) if f.endswith(".csv")]
    with open(os.path.join(path, header[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "year,cst_treatment_label,item_rows,difference_total"


def test_typed_ingest_rerun_leaves_same_tables(spark):
    out = tempfile.mkdtemp(prefix="typed-")
    items = read_table(spark, SF, "fiscal_items")
    quality.typed_ingest(items, out)
    snapshot = sorted(map(str, quality.typed_items(spark, out).collect()))
    failed = quality.typed_items(spark, out, quarantined=True).filter("size(failed_rules) > 0").count()
    quality.typed_ingest(items, out)
    assert sorted(map(str, quality.typed_items(spark, out).collect())) == snapshot
    quarantine = quality.typed_items(spark, out, quarantined=True)
    assert quarantine.count() == failed
    assert len(snapshot) + failed == items.count()
    assert "PartitionFilters: [isnotnull(quarantined" in plan(quarantine)


def test_rate_upsert_snapshot_is_stable(spark):
    out = tempfile.mkdtemp(prefix="rates-")
    a = sorted(map(str, dimensions.rate_upsert(spark, SF, out + "/snap").collect()))
    b = sorted(map(str, dimensions.rate_upsert(spark, SF, out + "/snap").collect()))
    assert a == b


def test_required_columns_and_manifest(spark):
    rows = {(r[0], r[1]): r[2] for r in quality.required_columns_check(spark, SF).collect()}
    assert rows[("icms_calculation", "stated_rate")] is True
    assert len(rows) == 5
    manifest = quality.input_manifest(spark, SF).collect()
    for r in manifest:
        if r["path"].lower().endswith(".xlsx") and r["size_bytes"] <= 200 * 1024 * 1024:
            assert r["accepted"] and r["reason"] is None
        if r["path"].endswith(".xlsx.tmp"):
            assert r["reason"] == "extension"


def test_reversed_date_range_is_an_error(spark):
    import pytest
    from taxrecon.operators.quality import date_range
    items = read_table(spark, SF, "fiscal_items")
    with pytest.raises(ValueError):
        date_range(items, "document_date", dt.date(2024, 6, 30), dt.date(2024, 1, 1))


def test_date_range_figures_lie_beside_the_rows(spark):
    items = read_table(spark, SF, "fiscal_items")
    for rows in (items, items.limit(0)):
        paths = quality.date_range_report(rows, dt.date(2024, 1, 1), dt.date(2024, 6, 30), tempfile.mkdtemp(prefix="range-"))
        kept, total = spark.read.parquet(paths["items"]).count(), rows.count()
        figures = spark.read.parquet(paths["statistics"]).first()
        assert (figures.kept_rows, figures.total_rows) == (kept, total)
        assert figures.percent_kept == (round(kept / total * 100, 2) if total else 0)


def test_dimension_joins_keep_row_count(spark):
    from taxrecon.plans import inputs
    from taxrecon.sources.tables import read_table as rt
    ledger = rt(spark, SF, "ledger").count()
    assert inputs.ledger_chart_enrichment(spark, SF).count() == ledger
    items = rt(spark, SF, "fiscal_items").count()
    assert dimensions.treatment_description_join(spark, SF).count() == items
    codes = rt(spark, SF, "cfop_codes")
    if codes.count() == codes.select("cfop").distinct().count():
        assert dimensions.cfop_description_join(spark, SF).count() == items


def test_folding_and_maintenance_are_idempotent(spark):
    from taxrecon.operators import cleaning
    from taxrecon.operators import dimensions as dims
    chart = read_table(spark, SF, "chart_of_accounts")
    once = cleaning.fold_text_columns(chart)
    twice = cleaning.fold_text_columns(once)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    changes = read_table(spark, SF, "rate_changes")
    seeded = dims.insert_if_absent(dims.icms_rate_matrix(spark), changes)
    again = dims.insert_if_absent(seeded, changes)
    assert sorted(map(str, seeded.collect())) == sorted(map(str, again.collect()))


def test_partitioned_overwrite_replaces_every_partition(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        path = str(tmp_path / "t")
        sinks.write_table(spark.createDataFrame([(1, 2021), (2, 2022)], "v int, year int"), path, ["year"])
        sinks.write_table(spark.createDataFrame([(3, 2022)], "v int, year int"), path, ["year"])
        assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2022)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_run_reports_writes_every_report(spark, tmp_path):
    from taxrecon.plans.reports import run_reports
    written = run_reports(spark, SF, str(tmp_path / "reports"))
    assert set(written) == {"subsidy", "difal", "icms_exclusion", "inputs", "overview"}
    assert spark.read.parquet(written["subsidy"]["summary"]).count() > 0
    assert spark.read.parquet(written["inputs"]["candidates"]).count() > 0
    assert "ledger" in written["inputs"]["dropped_columns"]


def test_detail_from_ingest_prunes_and_matches(spark, tmp_path):
    out = str(tmp_path / "ingest")
    quality.typed_ingest(read_table(spark, SF, "fiscal_items"), out)
    from_ingest = subsidy_jobs.detail_from_ingest(spark, out)
    direct = subsidy_jobs.detail(spark, SF)
    assert sorted(map(str, from_ingest.collect())) == sorted(map(str, direct.collect()))
    text = plan(from_ingest)
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    pruned = [line for line in scans if "PartitionFilters: [isnotnull(year" in line]
    assert scans and pruned and pruned == scans
    assert all("GreaterThanOrEqual(cfop_code,5000)" in line for line in pruned)


def test_missing_stored_columns_fail_by_name(spark, tmp_path):
    from taxrecon.plans import subsidy
    from taxrecon.schemas import MissingColumnsError

    read_table(spark, SF, "fiscal_items").drop("stated_rate", "icms_value").write.parquet(f"{tmp_path}/fiscal_items.parquet")
    with pytest.raises(MissingColumnsError, match="stated_rate, icms_value"):
        subsidy.icms_subsidy_by_year(spark, str(tmp_path))


def test_unreadable_tables_count_no_rows(spark, tmp_path):
    spark.range(3).select(F.col("id").cast("string").alias("cfop_code")).write.parquet(str(tmp_path / "cfop_codes.parquet"))
    for name in ("ledger", "rate_changes"):
        spark.range(3).select(F.col("id").cast("string").alias("cnpj")).coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    # Made up for the test: a file that isn't Parquet beside a good one, and one alone.
    (tmp_path / "ledger.parquet" / "part-99999.parquet").write_bytes(b"not a parquet file")
    (tmp_path / "upload_files.parquet").write_bytes(b"not a parquet file")
    counts = {row.table_name: row.row_count for row in quality.dimension_row_counts(spark, str(tmp_path)).collect()}
    assert counts == dict.fromkeys(quality.COUNTED_TABLES, 0) | {"cfop_codes": 3, "rate_changes": 3}


@pytest.mark.parametrize("quarantined", [True, False])
def test_streamed_ingest_with_one_table_empty(spark, tmp_path, quarantined):
    items = quality_rules.with_rule_flags(read_table(spark, SF, "fiscal_items"))
    rows = items.filter(F.col("quarantined") == quarantined).select(*TABLES["fiscal_items"].names)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows.write.parquet(landing)
    ingest.ingest_available(spark, landing, out, str(tmp_path / "checkpoints"))
    found = ingest.ingested(spark, out)
    assert found.count() == rows.count() > 0
    assert found.filter(F.col("quarantined") != quarantined).count() == 0
