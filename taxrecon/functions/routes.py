"""Origin/destination routes written as 'UF/UF'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import col, strip_ws

FOREIGN_ROUTE = "EX/EX"


def home_route(c, home: str | Column) -> Column:
    """Trimmed route; null, empty or foreign ('EX' in any case) routes become the home route (a text or a column)."""
    r = strip_ws(col(c))
    foreign = r.isNull() | (r == F.lit("")) | F.upper(r).contains("EX")
    return F.when(foreign, F.lit(home)).otherwise(r)


def raw_field(c, i: int) -> Column:
    """The i-th '/' field, untrimmed; null when absent, '' when empty."""
    return F.get(F.split(col(c), "/"), i)


def clean_field(c, i: int) -> Column:
    """The i-th '/' field without surrounding white space; missing or empty gives null."""
    return F.nullif(strip_ws(raw_field(c, i)), F.lit(""))


def export_fill(route, cfop_code: Column) -> Column:
    """Exports (CFOP >= 7000) without a route are sent abroad: 'EX/EX'."""
    r = col(route)
    empty = r.isNull() | (strip_ws(r) == F.lit(""))
    return F.when((cfop_code >= 7000) & empty, F.lit(FOREIGN_ROUTE)).otherwise(r)


def blank_fill(route) -> Column:
    """Null or exactly empty routes become 'EX/EX', whatever the operation."""
    return F.coalesce(F.nullif(col(route), F.lit("")), F.lit(FOREIGN_ROUTE))
