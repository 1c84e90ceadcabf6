"""Lookup dimensions: the effective-dated ICMS rate matrix, state rates, CFOP codes,
and their maintenance (insert-if-absent, upsert, keep-first).

The rate matrix is generated from its rule instead of stored: interstate
rates are 7% from the South/Southeast states (except ES) to any state outside
that group and 12% otherwise; in-state rates carry an old rate, an optional
cut-over date and a new rate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import functions as F

from taxrecon.schemas import RATE_MATRIX, STATE_RATES

# The 27 federative units, alphabetical.
STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]

# Origins whose interstate sales to states outside this group pay the reduced rate.
REDUCED_RATE_ORIGINS = {"MG", "PR", "RJ", "RS", "SC", "SP"}
REDUCED_INTERSTATE_RATE = Decimal("7")
STANDARD_INTERSTATE_RATE = Decimal("12")

# In-state ICMS rates: old rate, cut-over date (None if none), new rate (None if none).
IN_STATE_RATES = {
    "AC": ("17", "2023-04-01", "19"),
    "AL": ("17", "2023-04-01", "19"),
    "AM": ("18", "2023-03-29", "20"),
    "AP": ("18", None, None),
    "BA": ("18", "2023-03-22", "19"),
    "CE": ("18", None, None),
    "DF": ("18", None, None),
    "ES": ("17", None, None),
    "GO": ("17", None, None),
    "MA": ("18", "2023-04-01", "20"),
    "MG": ("18", None, None),
    "MS": ("17", None, None),
    "MT": ("17", None, None),
    "PA": ("17", "2023-03-16", "19"),
    "PB": ("18", None, None),
    "PE": ("18", "2023-03-22", "18"),
    "PI": ("18", "2023-03-08", "21"),
    "PR": ("18", "2023-03-13", "19"),
    "RJ": ("20", None, None),
    "RN": ("18", "2023-12-31", "20"),
    "RO": ("17.5", None, None),
    "RR": ("17", "2023-03-30", "20"),
    "RS": ("17", None, None),
    "SC": ("17", "2023-03-20", "22"),
    "SE": ("18", "2023-03-20", "22"),
    "SP": ("18", None, None),
    "TO": ("18", "2023-04-01", "20"),
}

# In-state cells where the older analysis's database copy of the matrix differs.
DATABASE_IN_STATE_OVERRIDES = {
    "BA": ("19", "2023-03-22", "18"),
    "PE": ("18", None, None),
    "SC": ("17", None, None),
}

# 2025 snapshot of in-state rates (one undated rate per state).
IN_STATE_RATES_2025 = {
    "AC": "19", "AL": "19", "AM": "20", "AP": "18", "BA": "20.5", "CE": "20", "DF": "20",
    "ES": "17", "GO": "19", "MA": "23", "MG": "18", "MS": "17", "MT": "17", "PA": "19",
    "PB": "20", "PE": "20.5", "PI": "22.5", "PR": "19.5", "RJ": "20", "RN": "20", "RO": "19.5",
    "RR": "20", "RS": "17", "SC": "17", "SE": "19", "SP": "18", "TO": "20",
}


def _dec(x):
    return None if x is None else Decimal(x)


def _date(x):
    return None if x is None else dt.date.fromisoformat(x)


def interstate_rate(origin: str, destination: str) -> Decimal:
    reduced = origin in REDUCED_RATE_ORIGINS and destination not in REDUCED_RATE_ORIGINS
    return REDUCED_INTERSTATE_RATE if reduced else STANDARD_INTERSTATE_RATE


def rate_matrix_rows(in_state: dict) -> list[tuple]:
    """The matrix cells as Python tuples (for tests and small lookups on the driver)."""
    rows = []
    for origin in STATES:
        for destination in STATES:
            if origin == destination:
                old, cut, new = in_state[origin]
                rows.append((origin, destination, _dec(old), _date(cut), _dec(new)))
            else:
                rows.append((origin, destination, interstate_rate(origin, destination), None, None))
    return rows


def literal_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small fixed table as a local relation (one Arrow batch, no Python workers).

    The planner knows the relation's size, so joins broadcast it.
    """
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) if rows else [() for _ in schema.fields]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type)
                                  for c, f in zip(columns, arrow_schema)], schema=arrow_schema)
    return spark.createDataFrame(table)


def rate_matrix(spark: SparkSession, in_state: dict) -> DataFrame:
    """The 27 x 27 matrix generated from the interstate rule and the in-state cells.

    A fixed-size (729-row) local relation, safe to broadcast.
    """
    return literal_rows(spark, rate_matrix_rows(in_state), RATE_MATRIX)


def icms_rate_matrix(spark: SparkSession) -> DataFrame:
    """The 729-cell effective-dated rate matrix used by the subsidy analysis."""
    return rate_matrix(spark, IN_STATE_RATES)


def database_rate_matrix(spark: SparkSession) -> DataFrame:
    """The older analysis's copy of the matrix (three in-state cells differ)."""
    cells = dict(IN_STATE_RATES)
    cells.update(DATABASE_IN_STATE_OVERRIDES)
    return rate_matrix(spark, cells)


def rate_snapshot_2025(spark: SparkSession) -> DataFrame:
    """One undated rate per pair, with the 2025 in-state rates."""
    return rate_matrix(spark, {uf: (rate, None, None) for uf, rate in IN_STATE_RATES_2025.items()})


def state_rate_rows() -> list[tuple]:
    """Per state: old rate, new rate (equal to old when there is no change), cut-over."""
    rows = []
    for uf in STATES:
        old, cut, new = {**IN_STATE_RATES, "PE": ("18", None, None),
                         "SC": ("17", None, None)}[uf]
        rows.append((uf, _dec(old), _dec(new if new is not None else old), _date(cut)))
    return rows


def state_rates(spark: SparkSession) -> DataFrame:
    """State rates dimension (percent): uf, old_rate, new_rate, effective_date."""
    return literal_rows(spark, state_rate_rows(), STATE_RATES)


def state_rate(uf: str) -> tuple[Decimal, Decimal, dt.date | None]:
    """(old rate, new rate, cut-over) of one state, from the fixed 27-row dimension."""
    for row in state_rate_rows():
        if row[0] == uf:
            return row[1], row[2], row[3]
    raise ValueError(f"unknown state {uf!r}")


RATE_COLUMNS = ["origin", "destination", "old_rate", "effective_date", "new_rate"]
PAIR = ["origin", "destination"]


def _pick(incoming: DataFrame, order: str, agg) -> DataFrame:
    """One row per pair: the row with the smallest/largest ``order`` value.

    An aggregate (partial, then final) rather than a window, so a pair with many
    incoming rows is combined map-side instead of sorted inside one task.
    """
    others = [c for c in incoming.columns if c not in PAIR]
    picked = incoming.groupBy(*PAIR).agg(agg(F.struct(*others), F.col(order)).alias("_row"))
    return picked.select(*PAIR, *[F.col("_row")[c].alias(c) for c in others])


def dedupe_first(incoming: DataFrame, order: str = "change_id") -> DataFrame:
    """Keep the first-loaded row per (origin, destination), keys compared exactly."""
    return _pick(incoming, order, F.min_by)


def latest_per_pair(incoming: DataFrame, order: str = "change_id") -> DataFrame:
    return _pick(incoming, order, F.max_by)


def with_change_id(existing: DataFrame) -> DataFrame:
    if "change_id" in existing.columns:
        return existing.select(*RATE_COLUMNS, "change_id")
    return existing.select(*RATE_COLUMNS, F.lit(None).cast("long").alias("change_id"))


def insert_if_absent(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Existing rows win; a pair the existing rows lack gets its first incoming row."""
    first = dedupe_first(incoming.select(*RATE_COLUMNS, "change_id"))
    current = with_change_id(existing)
    new = first.join(current.select(*PAIR), PAIR, "left_anti")
    return current.unionByName(new.select(*RATE_COLUMNS, "change_id"))


def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """The latest incoming row of a pair replaces the existing row, nulls included."""
    latest = latest_per_pair(incoming.select(*RATE_COLUMNS, "change_id"))
    current = with_change_id(existing)
    kept = current.join(latest.select(*PAIR), PAIR, "left_anti")
    return kept.unionByName(latest.select(*RATE_COLUMNS, "change_id"))


def cfop_dimension(cfop_codes: DataFrame) -> DataFrame:
    """CFOP lookup: every row kept, a missing description as ''."""
    return cfop_codes.select("cfop", F.coalesce("description", F.lit("")).alias("description"))
