"""Brazilian number formats for reports: 1.234.567 and R$ 1.234,56."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import col


def ptbr_integer(c) -> Column:
    """Integer with '.' between groups of three digits."""
    return F.translate(F.format_number(col(c), 0), ",", ".")


def ptbr_currency(c) -> Column:
    """'R$ ' and the amount with two decimals, '.' thousands and ',' decimals."""
    rounded = F.round(col(c), 2)
    return F.concat(F.lit("R$ "), F.translate(F.format_number(rounded, 2), ",.", ".,"))
