"""Amounts worked out anew from the items, to compare with what the sheets state."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxrecon.functions import routes
from taxrecon.functions.dates import period_date
from taxrecon.operators.dimensions import STATES
from taxrecon.operators.exclusions import money, total
from taxrecon.operators.subsidy import CENT, effective_rate, outbound, rate, rate_lookup
from taxrecon.schemas import require_columns

ORIGIN = ["source_file", "source_row"]
# Interstate sales to buyers who don't pay ICMS: own production and resale.
NON_TAXPAYER_SALES = ("6107", "6108")
ROUNDING_ALLOWANCE = Decimal("0.05")


def _month(day) -> F.Column:
    return F.trunc(day, "month").alias("month")


def recalculated_claims(items: DataFrame) -> DataFrame:
    """Each item with its PIS and COFINS differences and its claim, computed from base, ICMS and rates.

    The difference is the tax on the base less the tax on the base without ICMS; the
    claim adds interest on each (``selic_accumulated`` is a factor).  Every amount is
    rounded to the cent; a missing operand gives null.
    """
    require_columns(items, ("cnpj", "period", "pis_cofins_base", "icms_value", "pis_rate", "cofins_rate", "selic_accumulated",
                            "pis_difference", "cofins_difference", "total_to_recover", *ORIGIN), "the PIS/COFINS item sheet")
    base, icms = F.col("pis_cofins_base"), F.col("icms_value")

    def difference(percent: str):
        tax = lambda amount: F.round(amount * F.col(percent) * F.lit(CENT), 2)
        return money(tax(base) - tax(base - icms))

    interest = lambda amount: F.round(F.col(amount) * (F.col("selic_accumulated") - 1), 2)
    rows = items.withColumns({"pis": difference("pis_rate"), "cofins": difference("cofins_rate")})
    return rows.withColumn("claim", money(F.col("pis") + F.col("cofins") + interest("pis") + interest("cofins"))).select(
        "cnpj", "period", *ORIGIN, "pis", "cofins", "claim", "pis_difference", "cofins_difference", "total_to_recover",
        (F.col("pis_difference").isNull() | F.col("cofins_difference").isNull()).alias("unstated"),
        F.coalesce(F.abs(F.col("claim") - F.col("total_to_recover")) > F.lit(ROUNDING_ALLOWANCE), F.lit(False)).alias("deviating"))


def claims_by_year(recalculated: DataFrame) -> DataFrame:
    """Computed and stated differences and claims per company and year."""
    both = lambda one, other: money(total(one) + total(other))
    return recalculated.groupBy("cnpj", F.year("period").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_if(F.col("claim").isNull()).alias("uncomputable_rows"),
        F.count_if("unstated").alias("unstated_rows"), F.count_if("deviating").alias("deviating_rows"),
        both("pis", "cofins").alias("difference_total"), both("pis_difference", "cofins_difference").alias("stated_difference_total"),
        total("claim").alias("claim_total"), total("total_to_recover").alias("stated_claim_total"))


def difal_due(items: DataFrame, assessments: DataFrame, rates: DataFrame) -> DataFrame:
    """DIFAL that interstate sales to non-taxpayers call for, against the DIFAL assessed.

    An item owes its value times the destination's own rate less the stated rate; one
    without a positive stated rate owes nothing and is counted as unrated.  Repeated rows
    of either sheet count once.  Both sides are summed by company, state and month and
    then stacked, so neither can repeat the other's rows.
    """
    require_columns(items, ("cnpj", "cfop", "route", "period", "stated_rate", "operation_value", *ORIGIN), "the item sheet")
    require_columns(assessments, ("cnpj", "uf", "period", "debit_value", *ORIGIN), "the DIFAL assessment")
    keys = ["cnpj", "uf", "month"]
    end = lambda at: F.upper(routes.clean_field("route", at))
    sold = items.filter(F.col("cfop").isin(*NON_TAXPAYER_SALES)).dropDuplicates(ORIGIN).select(
        "cnpj", end(0).alias("_from"), end(1).alias("uf"), period_date("period").alias("period_date"), "stated_rate", "operation_value",
        F.lit(0).alias("_unstated")).filter(F.col("_from").isin(*STATES) & F.col("uf").isin(*STATES) & (F.col("_from") != F.col("uf")))
    own_rate = rate(effective_rate("_unstated"))
    owed = F.round(F.col("operation_value") * (own_rate - F.col("stated_rate")) * F.lit(CENT), 2)
    rated = F.coalesce(F.col("stated_rate") > 0, F.lit(False))
    expected = rate_lookup(sold, rates, "uf", "uf").groupBy("cnpj", "uf", _month("period_date")).agg(
        F.count(F.lit(1)).alias("item_rows"), F.count_if(~rated).alias("unrated_rows"),
        F.sum(F.when(rated & (owed > 0), owed)).alias("expected_difal"))
    assessed = assessments.dropDuplicates(ORIGIN).groupBy("cnpj", "uf", _month("period")).agg(F.sum("debit_value").alias("assessed_difal"))
    sums = expected.unionByName(assessed, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("item_rows", "unrated_rows")],
        total("expected_difal").alias("expected_difal"), money(F.sum("assessed_difal")).alias("assessed_difal"))
    return sums.withColumn("gap", money(F.col("expected_difal") - F.col("assessed_difal")))


def icms_debits(items: DataFrame, assessments: DataFrame) -> DataFrame:
    """ICMS on outbound items against the assessed debit, per company and month.

    The latest assessment row of a month stands for it, as it corrects earlier ones.
    Items whose period is no real date form a month of their own (null).
    """
    require_columns(items, ("cnpj", "cfop", "period", "icms_value"), "the item sheet")
    require_columns(assessments, ("cnpj", "period", "icms_debit", *ORIGIN), "the ICMS assessment")
    invoiced = outbound(items).groupBy("cnpj", _month(period_date("period"))).agg(
        F.count(F.lit(1)).alias("item_rows"), F.sum("icms_value").alias("items_icms"))
    latest = F.max_by(F.struct("icms_debit"), F.struct(*ORIGIN))["icms_debit"]
    assessed = assessments.groupBy("cnpj", _month("period")).agg(latest.alias("assessed_debit")).withColumn("assessed", F.lit(True))
    sums = invoiced.unionByName(assessed, allowMissingColumns=True).groupBy("cnpj", "month").agg(
        F.coalesce(F.sum("item_rows"), F.lit(0)).alias("item_rows"), total("items_icms").alias("items_icms"),
        F.coalesce(F.bool_or("assessed"), F.lit(False)).alias("assessed"), money(F.max("assessed_debit")).alias("assessed_debit"))
    return sums.withColumn("gap", money(F.col("items_icms") - F.col("assessed_debit")))
