"""SQL fragments shared by the cross-check statements of the jobs."""

from __future__ import annotations

from taxrecon.functions.codes import ORIGIN_LABELS, TREATMENT_DIMENSION, TREATMENT_LABELS
from taxrecon.operators.dimensions import (
    IN_STATE_RATES,
    REDUCED_RATE_ORIGINS,
    STATES,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def case_map(expr: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN {_q(str(k))} THEN {_q(v)}" for k, v in mapping.items())
    return f"COALESCE(CASE {expr} {whens} END, {default})"


def int_case_map(expr: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {k} THEN {_q(v)}" for k, v in mapping.items())
    return f"CASE {expr} {whens} END"


def strip(expr: str) -> str:
    """Remove surrounding Unicode white space."""
    ws = r"[\s\pZ\x{85}\x{0B}]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def ascii_int(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def period_year(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, '[0-9]{{4}}$') THEN TRY_CAST(right({expr}, 4) AS BIGINT) END)"


def period_date(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(TRY_STRPTIME({expr}, '%d/%m/%Y') AS DATE) END)")


def origin_label(expr: str) -> str:
    return case_map(expr, ORIGIN_LABELS, expr)


def treatment_label(expr: str) -> str:
    return case_map(expr, TREATMENT_LABELS, expr)


def treatment_name(expr: str) -> str:
    return int_case_map(expr, {k: v[0] for k, v in TREATMENT_DIMENSION.items()})


def treatment_description(expr: str) -> str:
    return int_case_map(expr, {k: v[1] for k, v in TREATMENT_DIMENSION.items()})


def _in_state_values() -> str:
    rows = []
    for uf, (old, cut, new) in IN_STATE_RATES.items():
        rows.append(f"({_q(uf)}, {old}, {_q(cut) + '::DATE' if cut else 'NULL'}, "
                    f"{new if new else 'NULL'})")
    return ", ".join(rows)


_STATES = ", ".join(_q(s) for s in STATES)
_REDUCED = ", ".join(_q(s) for s in sorted(REDUCED_RATE_ORIGINS))

# The rate matrix as a CTE named icms_rate_matrix.
RATE_MATRIX_CTE = f"""icms_rate_matrix AS (
  SELECT o.uf AS origin, d.uf AS destination,
    CAST(CASE WHEN o.uf = d.uf THEN i.old_rate
              WHEN o.uf IN ({_REDUCED}) AND d.uf NOT IN ({_REDUCED}) THEN 7
              ELSE 12 END AS DECIMAL(7,4)) AS old_rate,
    CASE WHEN o.uf = d.uf THEN i.effective_date END AS effective_date,
    CAST(CASE WHEN o.uf = d.uf THEN i.new_rate END AS DECIMAL(7,4)) AS new_rate
  FROM (SELECT unnest([{_STATES}]) AS uf) o
  CROSS JOIN (SELECT unnest([{_STATES}]) AS uf) d
  LEFT JOIN (SELECT * FROM (VALUES {_in_state_values()})
             AS t(uf, old_rate, effective_date, new_rate)) i ON i.uf = o.uf
)"""

# The subsidy detail (through 2024, home route PR/PR) as a CTE named icms_subsidy_detail.
SUBSIDY_DETAIL_CTE = f"""{RATE_MATRIX_CTE},
_kept AS (
  SELECT *, {ascii_int('cfop')} AS _cfop, {period_year('period')} AS _year,
         {strip('route')} AS _route
  FROM fiscal_items
),
_routed AS (
  SELECT *, CASE WHEN _route IS NULL OR _route = '' OR upper(_route) LIKE '%EX%'
                 THEN 'PR/PR' ELSE _route END AS _home
  FROM _kept WHERE _cfop >= 5000 AND _year <= 2024
),
_split AS (
  SELECT *, string_split(_home, '/')[1] AS _o,
         COALESCE(string_split(_home, '/')[2], string_split(_home, '/')[1]) AS _d
  FROM _routed
),
icms_subsidy_detail AS (
  SELECT s.cnpj, s.source_file, s.source_row, s.period, {period_date('s.period')} AS period_date,
    s._year AS year, s._cfop AS cfop, substr(s.cst, 2) AS cst_treatment,
    {treatment_label('substr(s.cst, 2)')} AS cst_treatment_label,
    s._home AS route, s._o AS uf_origin, s._d AS uf_destination,
    s.operation_value, s.stated_rate,
    CAST(CASE WHEN s.stated_rate IS NULL THEN NULL
              WHEN s.stated_rate <> 0 THEN s.stated_rate
              WHEN m.origin IS NULL THEN NULL
              WHEN m.effective_date IS NULL OR {period_date('s.period')} < m.effective_date
                THEN m.old_rate
              ELSE m.new_rate END AS DECIMAL(7,4)) AS effective_rate,
    s.icms_value, s.participant_code
  FROM _split s LEFT JOIN icms_rate_matrix m ON m.origin = s._o AND m.destination = s._d
)"""


def with_difference(detail_cte: str) -> str:
    """Add the icms_difference column to a detail CTE's rows."""
    return (f"SELECT *, CAST(COALESCE(ROUND(ROUND(CAST(operation_value AS DECIMAL(38,2)) "
            f"* effective_rate * 0.01, 2) - icms_value, 2), 0) AS DECIMAL(18,2)) "
            f"AS icms_difference FROM {detail_cte}")


# The subsidy detail with its difference, as a CTE named subsidy_detail.
SUBSIDY_CTE = f"""{SUBSIDY_DETAIL_CTE},
subsidy_detail AS ({with_difference('icms_subsidy_detail')})"""


def subsidy_cte_carrying(carried: str) -> str:
    """The subsidy detail with further columns of the item sheet, listed in ``carried``."""
    return SUBSIDY_CTE.replace("s.participant_code", "s." + ", s.".join(carried.split(", ")))


def subsidy_cte_by_company(carried: str) -> str:
    """The subsidy detail with each item's own home route, read from a column ``home_route``
    of a relation ``routed_items``; ``carried`` names further columns of it to keep."""
    return subsidy_cte_carrying(carried).replace("FROM fiscal_items", "FROM routed_items").replace("THEN 'PR/PR'", "THEN home_route")
