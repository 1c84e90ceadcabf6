"""Invoice numbers cited in ledger narratives.

Five ordered rules; the first that matches wins.  They run on folded
(upper-case) text and use Unicode-aware boundaries and digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxrecon.functions.text import col

# The five rules, in priority order.
DIGITS_BEFORE_MARKER = r"(?U)\b(\d{4,9})\s*N\.?F"
DIGITS_AFTER_MARKER = r"(?iU)\bNF(?:\s*N[ÚU]MERO)?[:\s]*([0-9]{4,9})"
LEADING_DIGITS_HYPHEN = r"(?U)^(\d{4,9})\s*-"
FIRST_STANDALONE_RUN = r"(?U)\b(\d{4,9})\b"
LONG_RUNS = r"(?U)\b(\d{4,18})\b"


def _first(c: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def invoice_rules(c) -> list[Column]:
    """The candidate number of each rule (null where that rule does not match)."""
    c = col(c)
    runs = F.regexp_extract_all(c, F.lit(LONG_RUNS), 1)
    largest = F.array_max(F.transform(runs, lambda x: x.try_cast("long"))).cast("string")
    return [_first(c, DIGITS_BEFORE_MARKER), _first(c, DIGITS_AFTER_MARKER),
            _first(c, LEADING_DIGITS_HYPHEN), _first(c, FIRST_STANDALONE_RUN), largest]


def invoice_number(c) -> tuple[Column, Column]:
    """(invoice number, number of the rule that produced it)."""
    hits = invoice_rules(c)
    rule = None
    for i in range(len(hits), 0, -1):
        branch = F.when(hits[i - 1].isNotNull(), F.lit(i).cast("long"))
        rule = branch if rule is None else branch.otherwise(rule)
    return F.coalesce(*hits), rule
