"""Jobs without a SQL statement, checked against brute force or their laws."""

import datetime as dt
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import DATA_DIR
from taxrecon.operators import dimensions, exclusions
from taxrecon.operators.topk import top_k
from taxrecon.plans import subsidy as subsidy_jobs
from taxrecon.schemas import DIFAL_ASSESSMENT, RATE_CHANGES, RATE_MATRIX

SF = os.path.join(DATA_DIR, "sf0.01")


def test_carryforward_matches_sequential_loop(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(6):
        for month in rnd.sample(range(1, 13), 8):
            for _ in range(rnd.choice([1, 1, 2])):
                def amount():
                    return None if rnd.random() < 0.1 else D(rnd.randint(-50000, 90000)) / 100
                rows.append((f"c{key % 3}", "SP" if key < 3 else "RJ", dt.date(2024, month, 1),
                             amount(), amount(), amount(), amount(), amount(), amount()))
    schema = ("cnpj string, uf string, period date, prior_credit_balance decimal(18,2), "
              "debit_value decimal(18,2), other_debits decimal(18,2), credit_value decimal(18,2), "
              "other_credits decimal(18,2), credit_carried_forward decimal(18,2)")
    df = spark.createDataFrame(rows, schema)

    def z(v):
        return v or D(0)

    sums = defaultdict(lambda: [D(0), D(0), D(0)])
    for cnpj, uf, period, prior, deb, odeb, cred, ocred, fwd in rows:
        s = sums[(cnpj, uf, period)]
        s[0] += z(prior)
        s[1] += z(deb) + z(odeb) - z(cred) - z(ocred)
        s[2] += z(fwd)
    expected = {}
    for key in sorted({(c, u) for c, u, _ in sums}):
        carry = None
        for period in sorted(p for c, u, p in sums if (c, u) == key):
            prior, net_debit, fwd = sums[(*key, period)]
            carry_in = prior if carry is None else carry
            net = net_debit - carry_in
            carry = max(-net, D(0))
            expected[(*key, period)] = (carry_in, max(net, D(0)), carry, fwd)
    got = {(r["cnpj"], r["uf"], r["period"]): (r["carry_in"], r["due"], r["carry_out"],
                                                 r["reported_carry_out"])
           for r in exclusions.difal_carryforward(df).collect()}
    assert got == expected


def test_top_k_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]) if rnd.random() < 0.9 else "hot",
             f"p{rnd.randint(0, 60)}" if rnd.random() < 0.95 else None, rnd.randint(-5, 5))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, p string, v int").groupBy("g", "p").agg(
        F.sum("v").alias("v"))
    order = [F.col("v").desc(), F.col("p").asc_nulls_last()]
    got = {(r["g"], r["rank"]): (r["p"], r["v"]) for r in top_k(df, ["g"], order, 10, ["p"], 8).collect()}
    totals = defaultdict(Counter)
    for g, p, v in rows:
        totals[g][p] += v
    expected = {}
    for g, ps in totals.items():
        ranked = sorted(ps.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        for i, (p, v) in enumerate(ranked[:10], start=1):
            expected[(g, i)] = (p, v)
    assert got == expected


def test_quantiles_within_rank_tolerance(spark):
    detail = subsidy_jobs.detail(spark, SF)
    values = defaultdict(list)
    for r in detail.select("cst_treatment_label", "icms_difference").collect():
        values[r[0]].append(r[1])
    out = subsidy_jobs.approx_difference_quantiles(spark, SF).collect()
    assert {r["cst_treatment_label"] for r in out} == set(values)
    for r in out:
        vals = sorted(values[r["cst_treatment_label"]])
        n = len(vals)
        assert r["rows"] == n
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_distinct_participants_within_five_percent(spark):
    out = {(r["cnpj"], r["year"]): r["participants_estimate"]
           for r in subsidy_jobs.approx_distinct_participants(spark, SF).collect()}
    exact = defaultdict(set)
    rows = subsidy_jobs.items(spark, SF).select("cnpj", "period", "participant_code").collect()
    for cnpj, period, code in rows:
        year = int(period[-4:]) if period and period[-4:].isdigit() and len(period) >= 4 else None
        exact[(cnpj, year)]
        if code is not None:
            exact[(cnpj, year)].add(code)
    assert set(out) == set(exact)
    for key, codes in exact.items():
        assert abs(out[key] - len(codes)) <= 0.05 * len(codes)


def test_frequent_routes_bounds(spark):
    detail = subsidy_jobs.detail(spark, SF)
    counts = Counter((r[0], r[1]) for r in detail.select("uf_origin", "uf_destination").collect())
    n = sum(counts.values())
    out = {(r[0], r[1]): r[2] for r in subsidy_jobs.approx_frequent_routes(spark, SF).collect()}
    for pair, c in counts.items():
        if c >= 0.01 * n:
            assert pair in out
        if c < 0.005 * n:
            assert pair not in out
    for pair, est in out.items():
        assert counts[pair] - 0.005 * n <= est <= counts[pair]


def test_audit_sample_sizes_and_rerun(spark):
    detail = subsidy_jobs.detail(spark, SF)
    sizes = Counter(r[0] for r in detail.select("cst_treatment_label").collect())
    first = subsidy_jobs.audit_sample_by_treatment(spark, SF).collect()
    again = subsidy_jobs.audit_sample_by_treatment(spark, SF).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    got = Counter(r["cst_treatment_label"] for r in first)
    assert got == Counter({k: min(25, v) for k, v in sizes.items()})
    pool = Counter((r["cst_treatment_label"], r["source_file"], r["source_row"], r["icms_difference"])
                   for r in detail.collect())
    picked = Counter((r["cst_treatment_label"], r["source_file"], r["source_row"],
                      r["icms_difference"]) for r in first)
    assert all(pool[k] >= v for k, v in picked.items())


def _rates(spark, rows):
    return spark.createDataFrame(rows, RATE_CHANGES)


def test_rate_maintenance_laws(spark):
    ts = dt.datetime(2025, 1, 1)
    incoming = _rates(spark, [
        (1, "lote-01", "SP", "RJ", D("13"), None, None, ts),
        (2, "lote-02", "SP", "RJ", None, dt.date(2025, 1, 1), D("14"), ts),
        (3, "lote-01", "sp", "RJ", D("9"), None, None, ts),
        (4, "lote-03", "SP ", "RJ", D("8"), None, None, ts),
        (5, "lote-03", "sp", "RJ", D("10"), None, None, ts),
    ])
    matrix = dimensions.icms_rate_matrix(spark)
    upserted = dimensions.upsert(matrix, incoming)
    cells = {(r["origin"], r["destination"]): r for r in upserted.collect()}
    assert len(cells) == 731
    assert (cells[("SP", "RJ")]["old_rate"], cells[("SP", "RJ")]["new_rate"],
            cells[("SP", "RJ")]["change_id"]) == (None, D("14"), 2)
    assert cells[("sp", "RJ")]["change_id"] == 5
    twice = dimensions.upsert(upserted.drop("change_id"), incoming)
    assert sorted(map(str, twice.collect())) == sorted(map(str, upserted.collect()))
    inserted = dimensions.insert_if_absent(matrix, incoming)
    cells = {(r["origin"], r["destination"]): r for r in inserted.collect()}
    assert cells[("SP", "RJ")]["old_rate"] == D("12") and cells[("SP", "RJ")]["change_id"] is None
    assert cells[("sp", "RJ")]["change_id"] == 3 and cells[("SP ", "RJ")]["change_id"] == 4
    again = dimensions.insert_if_absent(inserted, incoming)
    assert sorted(map(str, again.collect())) == sorted(map(str, inserted.collect()))


def test_matrix_schema(spark):
    assert dimensions.icms_rate_matrix(spark).schema == RATE_MATRIX
    assert DIFAL_ASSESSMENT["uf"].dataType.simpleString() == "string"


def test_rate_snapshot_comparison_consistent(spark):
    out = subsidy_jobs.rate_snapshot_comparison(spark, SF).collect()
    by_year = {(r["year"], r["cst_treatment_label"]): (r["item_rows"], r["difference_total"])
               for r in subsidy_jobs.icms_subsidy_by_year(spark, SF).collect()}
    assert {(r["year"], r["cst_treatment_label"]) for r in out} == set(by_year)
    for r in out:
        assert (r["item_rows"], r["dated_difference"]) == by_year[(r["year"], r["cst_treatment_label"])]
        assert r["change"] == r["snapshot_difference"] - r["dated_difference"]


def _invoice_by_hand(text):
    """The five rules, written directly with Python's Unicode-aware regular expressions."""
    import re
    if text is None:
        return None, None
    rules = [r"\b(\d{4,9})\s*N\.?F", r"(?i)\bNF(?:\s*N[ÚU]MERO)?[:\s]*([0-9]{4,9})",
             r"^(\d{4,9})\s*-", r"\b(\d{4,9})\b"]
    for number, pattern in enumerate(rules, start=1):
        m = re.search(pattern, text)
        if m:
            return m.group(1), number
    runs = [int(x) for x in re.findall(r"\b(\d{4,18})\b", text) if x.isascii()]
    return (str(max(runs)), 5) if runs else (None, None)


def test_invoice_numbers_match_direct_rules(spark):
    from taxrecon.plans import inputs
    rows = inputs.invoice_number_extract(spark, SF).collect()
    assert rows
    for r in rows:
        assert (r["invoice_number"], r["rule"]) == _invoice_by_hand(r["folded_narrative"]), r


def test_invoice_match_against_pandas(spark):
    from taxrecon.operators.cleaning import drop_metadata_rows
    from taxrecon.plans import inputs
    from taxrecon.sources.tables import read_table
    got = Counter(tuple(r) for r in inputs.ledger_invoice_match(spark, SF).collect())
    cand = inputs.candidates(spark, SF).filter("invoice_number IS NOT NULL").collect()
    fiscal = drop_metadata_rows(read_table(spark, SF, "fiscal_inputs")).collect()
    by_key = defaultdict(list)
    for f in fiscal:
        doc = f["document_number"]
        if doc is not None and doc.isascii() and doc.isdigit():
            by_key[(f["cnpj"], int(doc))].append(f)
    expected = Counter()
    for c in cand:
        matches = by_key.get((c["cnpj"], int(c["invoice_number"])), [])
        base = (c["cnpj"], c["source_file"], c["source_row"], c["invoice_number"], c["closing_balance"])
        if not matches:
            expected[base + (None, None, None, None)] += 1
        for f in matches:
            expected[base + (f["source_file"], f["source_row"], f["document_number"],
                             f["item_value"])] += 1
    assert got == expected
