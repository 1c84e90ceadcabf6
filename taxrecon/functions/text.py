"""Text helpers: Unicode-aware trimming, blank tests, accent folding, digit codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 48 accented letters that fold to their plain base letter, upper case
# first, then their lower-case forms.  Other letters (such as Ñ or º) only
# go through Unicode upper-casing.
ACCENTED = "ÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ" + "áàâãäåéèêëíìîïóòôõöúùûüç"
PLAIN = "AAAAAAEEEEIIIIOOOOOUUUUC" * 2

_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space, Unicode spaces, tabs and no-break spaces included."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for null or text that is empty after removing white space."""
    c = col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def nonblank(c) -> Column:
    c = col(c)
    return c.isNotNull() & (strip_ws(c) != F.lit(""))


def fold_upper(c) -> Column:
    """Fold the accented letters to their base letter, then upper-case the text."""
    return F.upper(F.translate(col(c), ACCENTED, PLAIN))


def ascii_int(c) -> Column:
    """The text as a long when it is only ASCII digits (and fits), else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("long"))


def whole_number_text(c) -> Column:
    """Text of ASCII digits without its leading zeros ('0' for zero), of any length; else null."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), F.coalesce(F.nullif(F.ltrim(c, F.lit("0")), F.lit("")), F.lit("0")))


def plain_decimal(c, dtype: str = "decimal(18,2)") -> Column:
    """Text of an optional sign, digits and an optional '.' fraction as a decimal, else null."""
    c = col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?\z"), c.try_cast(dtype))


def ptbr_decimal(c, dtype: str = "decimal(18,2)") -> Column:
    """A number written either plainly (1234.56) or the Brazilian way (1.234,56)."""
    c = col(c)
    brazilian = c.rlike(r"^[+-]?[0-9]{1,3}(\.[0-9]{3})*(,[0-9]+)?\z") & (
        c.contains(",") | c.rlike(r"\.[0-9]{3}(\.|\z)"))
    as_plain = F.translate(F.regexp_replace(c, r"\.", ""), ",", ".")
    return F.when(brazilian, plain_decimal(as_plain, dtype)).otherwise(plain_decimal(c, dtype))


def comma_decimal(c, dtype: str = "decimal(7,4)") -> Column:
    """Like :func:`plain_decimal` after replacing the first ',' by '.'."""
    return plain_decimal(F.regexp_replace(col(c), "^([^,]*),", "$1."), dtype)
