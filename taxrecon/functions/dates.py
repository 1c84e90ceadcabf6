"""Period parsing.  The sheets carry the period as dd/mm/yyyy text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import col


def period_date(c) -> Column:
    """d/m/yyyy text (one or two digits for day and month) as a real date, else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(c, "d/M/yyyy"))


def period_year(c) -> Column:
    """The last four characters of the period as a year when they are all digits.

    Taken from the text, so the year survives a period that is not a real date.
    """
    c = col(c)
    return F.when(c.rlike(r"[0-9]{4}\z"), F.substring(c, -4, 4).cast("long"))


def iso_text(c) -> Column:
    """A date as yyyy-mm-dd text."""
    return F.date_format(col(c), "yyyy-MM-dd")
