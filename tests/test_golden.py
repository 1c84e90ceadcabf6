"""Hand-derived cases for the operators, on small rows built by each test."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from taxrecon.functions.invoice import invoice_number
from taxrecon.functions.routes import clean_field
from taxrecon.functions.terms import has_excluded_term
from taxrecon.functions.text import comma_decimal, fold_upper
from taxrecon.operators import cleaning, dimensions, exclusions, ledger, subsidy
from taxrecon.schemas import (
    CHART_OF_ACCOUNTS,
    CONTRIBUTIONS,
    DIFAL_ASSESSMENT,
    FISCAL_INPUTS,
    FISCAL_ITEMS,
    ICMS_ASSESSMENT,
    LEDGER,
)


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are null."""
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


# (period, cfop, cst, route, value, stated rate, icms, expected difference or None if dropped)
SUBSIDY_CASES = [
    ("01/01/2024", "6102", "000", "SP/RJ", "1000", "12", "120", "0.00"),
    ("01/01/2024", "6102", "010", "RJ/SP", "2000", "7", "140", "0.00"),
    ("01/01/2024", "6102", "040", "SP/BA", "1000", "0", "0", "70.00"),
    ("12/03/2023", "5102", "040", "PR/PR", "1000", "0", "0", "180.00"),
    ("13/03/2023", "5102", "040", "PR/PR", "1000", "0", "0", "190.00"),
    ("31/02/2023", "5102", "040", "PR/PR", "1000", "0", "0", "190.00"),
    ("01/06/2024", "7101", "041", "SP/EX", "1000", "0", "0", "190.00"),
    ("01/06/2024", "5102", "020", "SP", "1000", "0", "50", "130.00"),
    ("01/06/2024", "6102", "040", "sp/rj", "1000", "0", "0", "0.00"),
    ("01/06/2024", "6102", "040", "SP/RJ", "1000", None, "0", "0.00"),
    ("01/06/2024", "6102", "000", "SP/RJ", "1000", "12", "150", "-30.00"),
    ("01/06/2024", "1102", "040", "SP/RJ", "1000", "0", "0", None),
    ("01/01/2025", "6102", "040", "SP/RJ", "1000", "0", "0", None),
]


@pytest.fixture(scope="module")
def subsidy_items(spark):
    rows = [{"cnpj": "1", "period": p, "cfop": c, "cst": t, "route": r,
             "operation_value": D(v), "stated_rate": None if s is None else D(s),
             "icms_value": D(i), "source_file": "f.xlsx", "source_row": n + 1}
            for n, (p, c, t, r, v, s, i, _) in enumerate(SUBSIDY_CASES)]
    return frame(spark, FISCAL_ITEMS, rows)


def test_subsidy_detail_golden(spark, subsidy_items):
    detail = subsidy.subsidy_detail(subsidy_items, dimensions.icms_rate_matrix(spark))
    got = {r["source_row"]: r["icms_difference"] for r in detail.collect()}
    expected = {n + 1: D(case[-1]) for n, case in enumerate(SUBSIDY_CASES) if case[-1]}
    assert got == expected


def test_subsidy_pivot_golden(spark, subsidy_items):
    detail = subsidy.subsidy_detail(subsidy_items, dimensions.icms_rate_matrix(spark))
    cells = {(r["row_label"], r["column_label"]): (r["amount"], r["row_order"])
             for r in subsidy.pivot_report(detail).collect()}
    rows = [("Isenta", 560, 70, 630), ("Não tributada", 0, 190, 190),
            ("Com redução de base de cálculo", 0, 130, 130),
            ("Tributada e com cobrança do ICMS por substituição tributária", 0, 0, 0),
            ("Tributada integralmente", 0, -30, -30), ("TOTAL GERAL", 560, 360, 920)]
    for order, (label, y2023, y2024, total) in enumerate(rows, start=1):
        assert cells[(label, "2023")] == (D(y2023), order)
        assert cells[(label, "2024")] == (D(y2024), order)
        assert cells[(label, "TOTAL")] == (D(total), order)
    assert len(cells) == len(rows) * 3


def test_rate_profile_golden(subsidy_items):
    row = subsidy.rate_profile(subsidy_items).first()
    assert (row["total_rows"], row["zero_rate_rows"], row["null_rate_rows"]) == (13, 9, 1)


def test_pivot_of_empty_detail_has_no_rows(spark, subsidy_items):
    empty = subsidy_items.filter(F.lit(False))
    detail = subsidy.subsidy_detail(empty, dimensions.icms_rate_matrix(spark))
    assert subsidy.pivot_report(detail).count() == 0


def test_rate_matrix_rule(spark):
    cells = {(r["origin"], r["destination"]): r for r in dimensions.icms_rate_matrix(spark).collect()}
    assert len(cells) == 729
    assert cells[("SP", "BA")]["old_rate"] == D("7")
    assert cells[("BA", "SP")]["old_rate"] == D("12")
    assert cells[("SP", "RJ")]["old_rate"] == D("12")
    assert cells[("ES", "BA")]["old_rate"] == D("12")
    assert cells[("RO", "RO")]["old_rate"] == D("17.5")
    pr = cells[("PR", "PR")]
    assert (pr["old_rate"], pr["effective_date"], pr["new_rate"]) == (D("18"), dt.date(2023, 3, 13), D("19"))
    assert sum(1 for r in cells.values() if r["old_rate"] == D("7")) == 126


INVOICE_CASES = [
    ("COMPRA 12345 N.F. FORNEC", "12345", 1),
    ("2024 NF 5555", "2024", 1),
    ("PGTO NF NUMERO: 004567", "004567", 2),
    ("NF 12345678901", "123456789", 2),
    ("98765 - FORNECEDOR", "98765", 3),
    ("ALUGUEL REF 01/2024", "2024", 4),
    ("BOLETO 0001234567890 E 99999999999", "99999999999", 5),
    ("NF 123", None, None),
    ("PAGTO Nº12345", None, None),
    (None, None, None),
]


def test_invoice_number_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in INVOICE_CASES], "narrative string")
    number, rule = invoice_number("narrative")
    got = [(r[0], r[1]) for r in df.select(number, rule).collect()]
    assert got == [(n, r) for _, n, r in INVOICE_CASES]


def test_excluded_terms(spark):
    removed = ["(-) ESTORNO", "icms a recolher", "PRO LABORE", "PRO-LABORE", "MULTA CONTRATUAL",
               "13º SALARIO", "13 SALARIO", "13.SALARIO", "IMPOSTO  DE RENDA", "I.C.M.S A PAGAR"]
    kept = ["ENERGIA ELETRICA", "COMISSOES", "PISO INDUSTRIAL", "FÉRIAS", "PROLABORE", "PISCINA"]
    df = spark.createDataFrame([(t,) for t in removed + kept], "d string")
    flags = [r[0] for r in df.select(has_excluded_term("d")).collect()]
    assert flags == [True] * len(removed) + [False] * len(kept)
    folded = spark.createDataFrame([("FÉRIAS",)], "d string").select(has_excluded_term(fold_upper("d")))
    assert folded.first()[0] is True


def test_excluded_split_law(spark):
    chart = frame(spark, CHART_OF_ACCOUNTS, [
        {"cnpj": "1", "account": str(i), "description": d, "source_file": "c", "source_row": i}
        for i, d in enumerate(["ICMS A RECOLHER", "ENERGIA", None, "Férias", "JUROS PAGOS"])])
    split = ledger.excluded_account_split(chart)
    sides = {r["account"]: r["side"] for r in split.collect()}
    assert sides == {"0": "removed", "1": "kept", "3": "removed", "4": "removed"}
    assert split.count() + chart.filter(F.col("description").isNull()).count() == chart.count()


def test_fold_upper(spark):
    df = spark.createDataFrame([("A - Analítica",), ("ñ",), ("º ç",), (None,)], "s string")
    got = [r[0] for r in df.select(fold_upper("s")).collect()]
    assert got == ["A - ANALITICA", "Ñ", "º C", None]
    twice = [r[0] for r in df.select(fold_upper(fold_upper("s"))).collect()]
    assert twice == got


def test_clean_route_split(spark):
    df = spark.createDataFrame([(" SP / RJ ",), ("SP/",), ("/RJ",), ("SP",), (None,),
                                (" SP\t/ RJ",)], "route string")
    got = [(r[0], r[1]) for r in df.select(clean_field("route", 0), clean_field("route", 1)).collect()]
    assert got == [("SP", "RJ"), ("SP", None), (None, "RJ"), ("SP", None), (None, None), ("SP", "RJ")]


def test_difal_credit(spark):
    difal = frame(spark, DIFAL_ASSESSMENT, [
        {"cnpj": "1", "period": dt.date(2024, m, 1), "uf": "SP", "difal_paid": D("1000.00"),
         "source_file": "d", "source_row": m} for m in (1, 2, 3, 4)])
    contributions = frame(spark, CONTRIBUTIONS, [
        {"cnpj": "1", "period": dt.date(2024, 1, 1), "regime": "2 - Cumulativo"},
        {"cnpj": "1", "period": dt.date(2024, 2, 1), "regime": "1 - Não-cumulativo"},
        {"cnpj": "1", "period": dt.date(2024, 3, 1), "regime": "2 - CUMULATIVO"},
        {"cnpj": "1", "period": dt.date(2024, 4, 1), "regime": "1 - Não-cumulativo"},
        {"cnpj": "1", "period": dt.date(2024, 4, 1), "regime": "2 - Cumulativo"},
    ])
    detail = exclusions.difal_detail(difal, contributions)
    credits = sorted((r["source_row"], r["pis_cofins_credit"]) for r in detail.collect())
    assert credits == [(1, D("36.50")), (2, D("92.50")), (3, None), (4, D("36.50")), (4, D("92.50"))]
    yearly = exclusions.difal_yearly(detail).first()
    assert yearly["difal_paid_total"] == D("5000.00")
    assert yearly["credit_total"] == D("258.00")


def test_null_credits_sum_to_zero(spark):
    difal = frame(spark, DIFAL_ASSESSMENT, [
        {"cnpj": "1", "period": dt.date(2023, 5, 1), "uf": "SP", "difal_paid": None,
         "source_file": "d", "source_row": 1}])
    empty = frame(spark, CONTRIBUTIONS, [])
    yearly = exclusions.difal_yearly(exclusions.difal_detail(difal, empty)).first()
    assert (yearly["difal_paid_total"], yearly["credit_total"]) == (D("0.00"), D("0.00"))


def test_tolerance_classes(spark):
    gaps = [("299.99", "1000"), ("300", "1000"), ("-100", "1000"), ("50", None), ("50", "0")]
    contributions = frame(spark, CONTRIBUTIONS, [
        {"cnpj": "1", "period": dt.date(2024, i + 1, 1), "gross_revenue": D(g),
         "contribution_base": D("0"), "source_file": "c", "source_row": i + 1}
        for i, (g, _) in enumerate(gaps)])
    assessment = frame(spark, ICMS_ASSESSMENT, [
        {"cnpj": "1", "period": dt.date(2024, i + 1, 1),
         "icms_debit": None if d is None else D(d), "source_file": "a", "source_row": i + 1}
        for i, (_, d) in enumerate(gaps)])
    out = sorted((r["source_row"], r["status"], r["gap_ratio"])
                 for r in exclusions.icms_periods(contributions, assessment).collect())
    assert out == [(1, "CONSIDERAR", D("0.30")), (2, "NÃO CONSIDERAR", D("0.30")),
                   (3, "CONSIDERAR", D("0.10")), (4, "NÃO CONSIDERAR", None),
                   (5, "NÃO CONSIDERAR", None)]


def test_credit_candidates_steps(spark):
    chart = frame(spark, CHART_OF_ACCOUNTS, [
        {"cnpj": "1", "account": "10", "nature": "04 - Contas de Resultado", "description": "old",
         "account_type": "A - Analítica", "source_file": "c", "source_row": 1},
        {"cnpj": "1", "account": "10", "nature": "04 - Contas de Resultado",
         "description": "Energia Elétrica", "account_type": "A - Analítica", "source_file": "c",
         "source_row": 2},
    ])
    base = {"cnpj": "1", "account": "10", "source_file": "l"}
    rows = [
        {**base, "narrative": "[ ecd200, ecd350 ]", "account": None, "source_row": 1},
        {**base, "narrative": "PAGTO NF 123456", "dc": "D", "closing_balance": "10.00", "source_row": 2},
        {**base, "narrative": "PAGTO NF 123457", "dc": "c", "closing_balance": "5", "source_row": 3},
        {**base, "narrative": "PAGTO NF 123458", "dc": "X", "closing_balance": "1", "source_row": 4},
        {**base, "narrative": "PAGTO NF 123459", "dc": "C", "closing_balance": "1", "source_row": 5},
        {**base, "narrative": "   ", "dc": "D", "closing_balance": "1", "source_row": 6},
        {**base, "narrative": "PAGTO", "dc": " ", "closing_balance": "1", "source_row": 7},
        {**base, "narrative": "PAGTO", "dc": None, "closing_balance": "1", "source_row": 8},
        {**base, "narrative": "PAGTO", "dc": "D", "closing_balance": "1.234,56", "source_row": 9},
        {**base, "narrative": "PAGTO", "dc": "D", "closing_balance": "-3", "source_row": 10},
        {**base, "narrative": "PAGTO", "dc": "D", "closing_balance": "NaN", "source_row": 11},
        {**base, "account": "99", "narrative": "PAGTO", "dc": "D", "closing_balance": "7",
         "source_row": 12},
        {**base, "narrative": "[ecd1] not first", "dc": "D", "closing_balance": "2", "source_row": 13},
    ]
    found = ledger.credit_candidates(frame(spark, LEDGER, rows), chart)
    out = {r["source_row"]: r for r in found.collect()}
    assert sorted(out) == [2, 3, 4, 13]
    assert out[2]["description"] == "ENERGIA ELETRICA"
    assert out[2]["invoice_number"] == "123456"
    assert out[3]["dc"] == "C"
    assert out[2]["closing_balance"] == D("10.00")


def test_chart_enrichment_latest_wins_and_unknown_copies(spark):
    chart = frame(spark, CHART_OF_ACCOUNTS, [
        {"cnpj": "1", "account": "10", "nature": "N1", "description": "first", "account_type": "T",
         "source_file": "c", "source_row": 1},
        {"cnpj": "1", "account": "10", "nature": "N2", "description": None, "account_type": "T",
         "source_file": "c", "source_row": 5},
    ])
    rows = [{"cnpj": "1", "account": a, "source_file": "l", "source_row": i}
            for i, a in enumerate(["10", "999", None, "10"])]
    out = ledger.enrich_with_chart(frame(spark, LEDGER, rows), chart).orderBy("source_row").collect()
    assert [(r["nature"], r["description"], r["account_type"]) for r in out] == [
        ("N2", None, "T"), ("999", "999", "999"), (None, None, None), ("N2", None, "T")]


def test_positive_pis_rates(spark):
    rates = ["1,65", "1.65", "1,6500", " 1,65 ", "0", "0,00", "abc", "1.234,5", None]
    rows = [{"cnpj": "1", "pis_rate": r, "source_file": "f", "source_row": i + 2}
            for i, r in enumerate(rates)]
    rows.append({"cnpj": None, "period": "[ecd100]", "source_file": "f", "source_row": 1})
    out = ledger.positive_pis_inputs(frame(spark, FISCAL_INPUTS, rows)).orderBy("source_row")
    assert [r["pis_rate"] for r in out.collect()] == [D("1.65")] * 3


def test_comma_decimal_reads_first_comma_only(spark):
    df = spark.createDataFrame([("1,65",), ("-2,5",), ("1.234,5",), ("+3",)], "s string")
    assert [r[0] for r in df.select(comma_decimal("s")).collect()] == [
        D("1.6500"), D("-2.5000"), None, D("3.0000")]


def test_metadata_row_only_first(spark):
    rows = [{"narrative": "[ ecd200, ecd350 ]", "cnpj": "1", "source_file": f, "source_row": r}
            for f, r in (("a", 1), ("a", 2), ("b", 1), ("b", 1))]
    rows.append({"narrative": "ordinary", "cnpj": "1", "source_file": "c", "source_row": 1})
    df = frame(spark, LEDGER, rows)
    kept = cleaning.drop_metadata_rows(df)
    assert sorted((r["source_file"], r["source_row"]) for r in kept.collect()) == [("a", 2), ("c", 1)]
    per_file = {r["source_file"]: r["metadata_rows"]
                for r in cleaning.metadata_rows_by_file(df, "ledger").collect()}
    assert per_file == {"a": 1, "b": 2}


def test_all_null_columns(spark):
    rows = [{"cnpj": "1", "account": "", "source_file": "c", "source_row": 1}]
    nulls = {r["column_name"] for r in
             cleaning.all_null_columns(frame(spark, CHART_OF_ACCOUNTS, rows), "t").collect()}
    assert nulls == {"nature", "description", "account_type", "level", "parent_account"}
    assert cleaning.all_null_columns(frame(spark, CHART_OF_ACCOUNTS, []), "t").count() == 0


def test_detail_keeps_present_pass_through_columns(spark, subsidy_items):
    detail = subsidy.subsidy_detail(subsidy_items, dimensions.icms_rate_matrix(spark),
                                    keep=("item_description", "no_such_column", "ncm"))
    assert detail.columns[-2:] == ["item_description", "ncm"]
    assert cleaning.present_columns(detail, ["ncm", "missing", "cnpj"]).columns == ["ncm", "cnpj"]


def test_ptbr_formats(spark):
    from taxrecon.functions.formats import ptbr_currency, ptbr_integer
    df = spark.createDataFrame([(1234567, D("1234.56")), (0, D("-30")), (12, D("0.005"))],
                               "n long, v decimal(18,3)")
    got = [(r[0], r[1]) for r in df.select(ptbr_integer("n"), ptbr_currency("v")).collect()]
    assert got == [("1.234.567", "R$ 1.234,56"), ("0", "R$ -30,00"), ("12", "R$ 0,01")]


def test_csv_quotes_only_when_needed(spark, tmp_path):
    from taxrecon.sources import sinks
    df = spark.createDataFrame([(1, 'a,b'), (2, 'say "x"'), (3, "line\nbreak"), (4, "plain"),
                                (5, None)], "k long, s string")
    path = sinks.write_csv(df.coalesce(1), str(tmp_path), "t", dt.date(2025, 1, 1))
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "k,s"
    assert '1,"a,b"' in text and '2,"say ""x"""' in text and "4,plain" in text and "\n5,\n" in text
    back = sinks.read_csv(spark, path, df.schema).orderBy("k").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("k").collect()]


def test_codes_and_periods_reject_trailing_line_breaks(spark):
    from taxrecon.functions.dates import period_date, period_year
    from taxrecon.functions.text import ascii_int, plain_decimal
    df = spark.createDataFrame([("5102\n", "01/02/2024\n", "1.5\n"), ("5102", "1/2/2024", "1.5")],
                               "c string, p string, v string")
    got = [tuple(r) for r in df.select(ascii_int("c"), period_date("p"), period_year("p"),
                                       plain_decimal("v")).collect()]
    assert got == [(None, None, None, None), (5102, dt.date(2024, 2, 1), 2024, D("1.50"))]


def test_legacy_subsidy_rows(spark):
    from taxrecon.schemas import CFOP_CODES
    items = frame(spark, FISCAL_ITEMS, [
        {"cnpj": "1", "period": "10/03/2023", "cfop": "7101", "cst": "041", "route": None,
         "operation_value": D("100"), "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 1},
        {"cnpj": "1", "period": "14/03/2023", "cfop": "7101", "cst": "041", "route": "  ",
         "operation_value": D("100"), "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 2},
        {"cnpj": "1", "period": "10/03/2023", "cfop": "5102", "cst": "000", "route": " SP / ",
         "operation_value": D("100"), "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 3},
        {"cnpj": "1", "period": "10/03/2023", "cfop": "1102", "cst": "000", "route": "SP/SP",
         "operation_value": D("100"), "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 4},
    ])
    codes = frame(spark, CFOP_CODES, [{"cfop": "7101", "description": "Venda exterior "},
                                      {"cfop": "5102", "description": None}])
    old, new, cut = dimensions.state_rate("PR")
    out = {r["source_row"]: r for r in subsidy.legacy_subsidy(
        items, dimensions.database_rate_matrix(spark), codes, old, new, cut).collect()}
    assert sorted(out) == [1, 2, 3]
    assert (out[1]["route"], out[1]["uf_origin"], out[1]["uf_destination"]) == ("EX/EX", "EX", "EX")
    assert out[1]["export_rate"] == D("18") and out[2]["export_rate"] == D("19")
    assert (out[3]["uf_origin"], out[3]["uf_destination"], out[3]["matrix_rate"]) == ("SP", "SP", D("18"))
    assert out[1]["cfop_description"] == "Venda exterior " and out[3]["cfop_description"] == ""
    assert (out[1]["cst_origin"], out[1]["cst_treatment"], out[1]["treatment_name"]) == (0, 41, "Não tributada")
    assert out[3]["period_text"] == "2023-03-10"


def test_flat_rate_variant_rows(spark):
    items = frame(spark, FISCAL_ITEMS, [
        {"cnpj": "1", "period": "01/01/2024", "cfop": "7101", "route": "", "operation_value": D("100"),
         "stated_rate": D("12"), "icms_value": D("1"), "source_file": "f", "source_row": 1},
        {"cnpj": "1", "period": "01/01/2024", "cfop": "6102", "route": "SP/BA",
         "operation_value": D("100.05"), "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 2},
        {"cnpj": "1", "period": "01/01/2024", "cfop": "6102", "route": "SP/BA",
         "operation_value": None, "stated_rate": D("0"), "icms_value": D("0"),
         "source_file": "f", "source_row": 3},
    ])
    out = {r["source_row"]: r for r in
           subsidy.flat_rate_variant(items, dimensions.icms_rate_matrix(spark)).collect()}
    assert out[1]["route"] == "EX/EX" and out[1]["foreign_rate"] == D("18")
    assert out[1]["export_rate"] == D("18") and out[1]["subsidy"] == D("17.00")
    assert out[2]["fallback_rate"] == D("7") and out[2]["subsidy"] == D("7.00")
    assert out[3]["subsidy"] is None


def test_padded_cst_option(spark):
    items = frame(spark, FISCAL_ITEMS, [
        {"cnpj": "1", "period": "01/06/2024", "cfop": "5102", "cst": c, "route": "PR/PR",
         "operation_value": D("100"), "stated_rate": D("18"), "icms_value": D("18"),
         "source_file": "f", "source_row": i} for i, c in enumerate(["40", "040", "4"])])
    plain = {r["source_row"]: r["cst_treatment"] for r in
             subsidy.subsidy_detail(items, dimensions.icms_rate_matrix(spark)).collect()}
    padded = {r["source_row"]: r["cst_treatment"] for r in
              subsidy.subsidy_detail(items, dimensions.icms_rate_matrix(spark), pad_cst=True).collect()}
    assert plain == {0: "0", 1: "40", 2: ""}
    assert padded == {0: "40", 1: "40", 2: ""}


def test_ptbr_decimal(spark):
    from taxrecon.functions.text import ptbr_decimal
    values = ["1.234,56", "1234.56", "-12,5", "1.234", "12.5", "1.23.4", "abc", None, "1.234.567,8"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(ptbr_decimal("s")).collect()]
    assert got == [D("1234.56"), D("1234.56"), D("-12.50"), D("1234.00"), D("12.50"), None, None,
                   None, D("1234567.80")]


def test_candidate_options(spark):
    chart = frame(spark, CHART_OF_ACCOUNTS, [
        {"cnpj": "1", "account": "10", "nature": "04 - CONTAS DE RESULTADO", "description": "ENERGIA",
         "account_type": "A - ANALITICA", "source_file": "c", "source_row": 1},
        {"cnpj": "1", "account": "11", "nature": "04 - CONTAS DE RESULTADO",
         "description": "JUROS PAGOS", "account_type": "A - ANALITICA", "source_file": "c",
         "source_row": 2}])
    rows = [{"cnpj": "1", "account": a, "narrative": "PAGTO", "dc": dc, "closing_balance": b,
             "source_file": "l", "source_row": i + 2}
            for i, (a, dc, b) in enumerate([("10", "D", "1.234,56"), ("10", "c", "5"), ("11", "D", "9")])]
    ledger_rows = frame(spark, LEDGER, rows)
    default = sorted(r["source_row"] for r in ledger.credit_candidates(ledger_rows, chart).collect())
    assert default == [3, 4]
    opted = ledger.credit_candidates(ledger_rows, chart, debits_only=True, ptbr_balances=True,
                                     exclude_terms=True).collect()
    assert [(r["source_row"], r["closing_balance"]) for r in opted] == [(2, D("1234.56"))]


def test_uniqueness_check_on_period_joins(spark):
    contributions = frame(spark, CONTRIBUTIONS, [
        {"cnpj": "1", "period": dt.date(2024, 1, 1), "regime": "2 - Cumulativo"},
        {"cnpj": "1", "period": dt.date(2024, 1, 1), "regime": "1 - Não-cumulativo"}])
    difal = frame(spark, DIFAL_ASSESSMENT, [{"cnpj": "1", "period": dt.date(2024, 1, 1), "uf": "SP",
                                             "source_file": "d", "source_row": 1}])
    assert exclusions.difal_detail(difal, contributions).count() == 2
    with pytest.raises(ValueError):
        exclusions.difal_detail(difal, contributions, check_unique=True)


def test_difal_due_carries_a_credit_into_the_next_year(spark):
    rows = [{"cnpj": "1", "uf": "SP", "period": dt.date(2023, 12, 1), "difal_paid": D(0), "debit_value": D(100), "credit_value": D(250)},
            {"cnpj": "1", "uf": "SP", "period": dt.date(2024, 1, 1), "debit_value": D(200)},
            {"cnpj": "1", "uf": "SP", "period": dt.date(2024, 2, 1), "difal_paid": D(40), "debit_value": D(30)}]
    found = {tuple(row) for row in exclusions.difal_paid_vs_due(frame(spark, DIFAL_ASSESSMENT, rows)).collect()}
    # The credit of 150 left in December lowers January's due amount from 200 to 50.
    assert found == {("1", "SP", 2023, 1, D(0), 0, D(0), D(0)), ("1", "SP", 2024, 2, D(40), 1, D(80), D(-40))}


def test_legacy_subsidy_is_rounded_once_and_stands_beside_the_routed_total(spark):
    def item(period, cfop, stated, value, icms):
        return {"cnpj": "1", "period": period, "cfop": cfop, "stated_rate": D(stated), "operation_value": D(value), "icms_value": icms}

    rows = [item("01/03/2023", "7101", 0, 100, D(0)),         # old rate, 18%: 18.00
            item("01/03/2023", "5101", 12, "10.50", D(1)),    # 19%: 0.995, so 1.00
            item("01/04/2023", "5101", 12, 100, None),        # no ICMS, no subsidy
            item("01/04/2023", "1101", 12, 100, D(0)),        # inbound
            item("01/01/2025", "5101", 12, 100, D(20))]       # -1.00, after the routed years
    rated = subsidy.dated_export_rate(frame(spark, FISCAL_ITEMS, rows), 18, 19, dt.date(2023, 3, 13))
    routed = spark.createDataFrame([("1", 2023, D(0), D(7)), ("1", 2023, D(12), D(2))],
                                   "cnpj string, year bigint, stated_rate decimal(7,4), icms_difference decimal(18,2)")
    found = {tuple(row) for row in subsidy.legacy_by_company_year(subsidy.single_rounding_subsidy(rated), routed).collect()}
    assert found == {("1", 2023, 3, 1, D(19), D(9)), ("1", 2025, 1, 0, D(-1), None)}
