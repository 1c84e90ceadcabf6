"""Company report packs, the inputs report, typed workbooks and whole-table numbering."""

import datetime as dt
import os
import random
import zipfile

import pytest
from conftest import DATA_DIR
from pyspark.sql import functions as F

from taxrecon.operators.ordering import running_total
from taxrecon.plans import company_reports, dimensions, inputs, subsidy
from taxrecon.schemas import MissingColumnsError
from taxrecon.sources import typed_workbooks
from taxrecon.sources.layouts import DIFAL_ASSESSMENT, ICMS_ASSESSMENT, PIS_COFINS_ITEMS, SUBSIDY_REPORT
from taxrecon.sources.tables import read_table
from taxrecon.streaming import rate_changes

SF, ODD = os.path.join(DATA_DIR, "sf0.001"), os.path.join(DATA_DIR, "odd")
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def test_running_totals_follow_the_order(spark):
    draw = random.Random(6)
    rows = [(at, draw.choice([None, 1, 2, 2, 9]), draw.choice([None, 0, 5, 70])) for at in range(500)]
    frame = spark.createDataFrame(rows, "id int, key int, amount int").repartition(7)
    rows.sort(key=lambda row: (row[1] is None, row[1] or 0, row[0]))
    order = [F.asc_nulls_last("key"), "id"]
    assert {row.id: row.n for row in running_total(frame, order, "n").collect()} == {row[0]: at for at, row in enumerate(rows)}
    before, total = {}, 0
    for number, _, amount in rows:
        before[number], total = total, total + (amount or 0)
    assert {row.id: row.total for row in running_total(frame, order, "total", "amount").collect()} == before
    assert running_total(frame.limit(0), order, "n").count() == 0


def test_preview_sorts_only_the_first_files(spark):
    detail = subsidy.detail(spark, SF)
    for limit in (1, 137, 10 ** 6):
        expected = detail.orderBy("source_file", "source_row").limit(limit)
        keys = lambda rows: sorted(map(tuple, rows.select("source_file", "source_row").collect()))
        assert keys(subsidy.sub.preview(detail, limit)) == keys(expected)


def test_company_reports_have_the_sheets_headers_and_summaries(spark, tmp_path):
    written = company_reports.write_pack(spark, ODD, str(tmp_path))
    details = {report: detail for report, (detail, _) in written.items()}
    assert details["subsidy"].columns == ["company", *SUBSIDY_REPORT]
    assert details["icms_exclusion"].columns == ["company", *PIS_COFINS_ITEMS] and len(PIS_COFINS_ITEMS) == 45
    assert details["difal"].columns[13:16] == ["Vlr Recolhimento DIFAL", "Regime Incidência Tributária", "CRÉDITO PIS COFINS"]
    companies = {row[0] for row in read_table(spark, ODD, "pis_cofins_items").select("cnpj").distinct().collect()}
    assert {name.removeprefix("company=") for name in os.listdir(tmp_path / "icms_exclusion/detail") if "=" in name} == companies
    for folder in tmp_path.glob("subsidy/summary/company=*"):
        rows = spark.read.parquet(str(folder)).toPandas()
        company = folder.name.removeprefix("company=")
        total = details["subsidy"].filter(F.col("company") == company).agg(F.sum("Diferença ICMS")).first()[0]
        assert rows["CST Resto Descrição"].iloc[-1] == "TOTAL GERAL" and rows["TOTAL"].iloc[-1] == total
        assert rows["TOTAL"].iloc[:-1].sum() == total and list(rows["TOTAL"].iloc[:-1]) == sorted(rows["TOTAL"].iloc[:-1], reverse=True)
    years = spark.read.parquet(str(next(tmp_path.glob("difal/summary/company=*")))).toPandas()["Ano"]
    assert list(years) == sorted(years)


def test_companies_with_few_rows_are_written_by_many_tasks(spark, tmp_path):
    # made-up companies with one row each
    rows = spark.range(40).selectExpr("CAST(id AS STRING) AS company", "CAST(id AS STRING) AS cnpj", "2024 AS Ano", "false AS last")
    company_reports.write_summary(rows.drop("cnpj"), ["Ano"], str(tmp_path / "summary"))
    company_reports.write_detail(rows.drop("company"), {"Ano": "Ano"}, str(tmp_path / "detail"), few=True)
    for folder in ("summary", "detail"):
        files = [file.name for file in tmp_path.glob(f"{folder}/company=*/part-*.parquet")]
        assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1


def test_inputs_report_tells_what_each_table_lost(spark, tmp_path):
    for tables in (SF, ODD):
        rows = {row.table_name: row for row in inputs.pis_cofins_inputs_report(spark, tables).collect()}
        jobs = {"chart_of_accounts": inputs.chart_of_accounts_clean, "fiscal_inputs": inputs.fiscal_inputs_positive_pis, "ledger": inputs.ledger_credit_candidates}
        metadata = {row[0]: row[1] for row in inputs.ecd_metadata_rows(spark, tables).groupBy("table_name").agg(F.sum("metadata_rows")).collect()}
        for table, job in jobs.items():
            assert rows[table].written_rows == job(spark, tables).count()
            assert rows[table].input_rows == read_table(spark, tables, table).count()
            assert rows[table].metadata_rows == metadata.get(table, 0)
        assert rows["ledger"].dropped_columns == "notes"


def test_a_column_filled_only_in_metadata_rows_is_dropped(spark, tmp_path):
    # a made-up ledger of two rows; only the metadata row has notes, and no balance is a number
    schema = "cnpj string, narrative string, notes string, closing_balance string, source_file string, source_row bigint"
    rows = [(None, "[ ecd200 ]", "x", "1", "a", 1), ("1", "NF 10", None, "abc", "a", 2)]
    figures = inputs.sheet_figures(spark.createDataFrame(rows, schema), numbers={"closing_balance": inputs.plain_decimal})
    assert figures == {"input_rows": 2, "metadata_rows": 1, "dropped": ["closing_balance", "notes"]}


def test_rates_are_merged_whatever_the_order_of_arrival(spark, tmp_path):
    changes = read_table(spark, ODD, "rate_changes")
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    newest = changes.agg(F.max("change_id")).first()[0]
    for wave in (F.col("change_id") > newest // 2, F.col("change_id") <= newest // 2):
        changes.filter(wave).coalesce(1).write.mode("append").parquet(landing)
        rate_changes.merge_available(spark, landing, out, progress, 1)
    rate_changes.merge_available(spark, landing, out, progress, 1)
    expected = dimensions.dims.upsert(dimensions.dims.icms_rate_matrix(spark), changes)
    versions = sorted(name for name in os.listdir(out) if name.startswith("version="))
    assert versions == ["version=0", "version=1"]
    assert sorted(map(str, rate_changes.current_rates(spark, out).collect())) == sorted(map(str, expected.collect()))


def workbook(path, header: list[str], rows: list[list[str]]) -> None:
    """A made-up workbook with text cells."""
    cells = lambda values: "".join(f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values)
    lines = "".join(f'<row r="{at}">{cells(values)}</row>' for at, values in enumerate([header, *rows], 1))
    relations = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{relations}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>')


def test_headers_are_read_by_sheet_and_none_is_lost(spark, tmp_path):
    workbook(tmp_path / "difal.xlsx", ["Período", "Vlr Débito", "Vlr Recolhimento DIFAL", "Vlr Débito", "Observação"], [["2024-01-01", "5.00", "1.50", "7", " x "]])
    workbook(tmp_path / "icms.xlsx", ["Período ", "Vlr Débito"], [["45292", "012"]])
    files = [(str(tmp_path / "difal.xlsx"), "difal_assessment"), (f"file://{tmp_path}/icms.xlsx", "icms_assessment"),
             (str(tmp_path / "old.xls"), "icms_assessment"), (str(tmp_path / "other.xlsx"), None)]
    layouts = {"difal_assessment": DIFAL_ASSESSMENT, "icms_assessment": ICMS_ASSESSMENT}
    out = typed_workbooks.ingest(spark, spark.createDataFrame(files, "path string, table_name string"), str(tmp_path / "out"), layouts)
    difal, icms = (spark.read.parquet(out[table]).first() for table in layouts)
    assert (difal.period, float(difal.debit_value), float(difal.difal_paid), difal.cnpj) == (dt.date(2024, 1, 1), 5, 1.5, None)
    assert (icms.period, float(icms.icms_debit), icms.source_row) == (dt.date(2024, 1, 1), 12, 1)
    unread = {tuple(row) for row in spark.read.parquet(out["unread_headers"]).collect()}
    assert unread == {("difal_assessment", "Vlr Débito (2)", 1), ("difal_assessment", "Observação", 1)}
    assert spark.read.parquet(out["unread_files"]).count() == 2


def test_text_rows_keep_what_no_column_takes(spark, tmp_path):
    workbook(tmp_path / "icms.xlsx", ["Período", "Nota", "Vlr Débito"], [["45292", "a &amp; b", "1"], ["45323", "", "2"]])
    files = spark.createDataFrame([(str(tmp_path / "icms.xlsx"), "icms_assessment")], "path string, table_name string")
    typed_workbooks.ingest(spark, files, str(tmp_path / "out"), {"icms_assessment": ICMS_ASSESSMENT})
    rows = spark.read.parquet(str(tmp_path / "out/cells")).filter("source_row > 0").orderBy("source_row").collect()
    assert [(row.cells.icms_debit, row.cells.cnpj, row.others) for row in rows] == [("1", None, {"Nota": "a & b"}), ("2", None, {"Nota": ""})]


def test_numbers_are_profiled_apart_from_texts(spark):
    # made-up rows; '' isn't filled, white space is
    table = spark.createDataFrame([("", 10), (" ", 9), (None, None)], "note string, amount bigint")
    profile = typed_workbooks.profile(table, "sheet", ["note", "amount"])
    assert {tuple(row) for row in profile.collect()} == {("sheet", "note", 3, 1, " ", " "), ("sheet", "amount", 3, 2, "9", "10")}
    assert "HashAggregate" in profile._jdf.queryExecution().executedPlan().toString()


def test_every_required_column_that_a_sheet_lacks_is_named(spark, tmp_path):
    workbook(tmp_path / "items.xlsx", ["CNPJ", "CST ICMS", "Vlr ICMS"], [["1", "000", "2"]])
    files = spark.createDataFrame([(str(tmp_path / "items.xlsx"), "fiscal_items")], "path string, table_name string")
    with pytest.raises(MissingColumnsError) as failure:
        typed_workbooks.ingest(spark, files, str(tmp_path / "out"))
    assert all(header in str(failure.value) for header in ("Vlr Operação", "Alíquota ICMS", "UF Origem/Destino"))


@pytest.mark.parametrize("job", [subsidy.icms_subsidy_by_year, subsidy.icms_subsidy_legacy, subsidy.subsidy_flat_rate_variant,
                                 subsidy.zero_rate_fallbacks, subsidy.dated_export_rate, subsidy.outdated_state_rates])
def test_jobs_name_all_missing_columns(spark, tmp_path, job):
    read_table(spark, SF, "fiscal_items").drop("cfop", "stated_rate").write.parquet(f"{tmp_path}/fiscal_items.parquet")
    read_table(spark, SF, "cfop_codes").write.parquet(f"{tmp_path}/cfop_codes.parquet")
    with pytest.raises(MissingColumnsError) as failure:
        job(spark, str(tmp_path))
    assert "cfop" in str(failure.value) and "stated_rate" in str(failure.value)
