"""Exclusions from the PIS/COFINS base: DIFAL and ICMS.

Both analyses join monthly figures on the company period.  The period side
(returns and assessments) holds one row per company month, so these joins
are narrow in practice; repeated periods multiply rows exactly as the
analysis defines it.  Yearly summaries aggregate partially before shuffling.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.functions.dates import iso_text
from taxrecon.schemas import require_columns

CUMULATIVE = "2 - Cumulativo"
NON_CUMULATIVE = "1 - Não-cumulativo"
# Combined PIS/COFINS rates by regime (cumulative 0.65% + 3%, non-cumulative 1.65% + 7.6%).
CUMULATIVE_RATE = Decimal("0.0365")
NON_CUMULATIVE_RATE = Decimal("0.0925")
TOLERANCE = Decimal("0.30")
CONSIDER = "CONSIDERAR"
DISREGARD = "NÃO CONSIDERAR"
IN_RETURNS = "Considerar"
NOT_IN_RETURNS = "Não considerar"

PERIOD_KEYS = ["cnpj", "period"]

#: Columns that each analysis can't do without.
DIFAL_NEEDS = ("uf", "difal_paid", "source_file", "source_row")
ROLL_NEEDS = ("uf", "prior_credit_balance", "debit_value", "other_debits", "credit_value", "other_credits", "credit_carried_forward")
REVENUE_NEEDS = ("gross_revenue", "contribution_base", "source_file", "source_row")
DIFFERENCE_NEEDS = ("pis_difference", "cofins_difference")
RECOVERY_NEEDS = ("pis_to_recover", "cofins_to_recover", "total_to_recover")


def _require(table: DataFrame, what: str, needs, keys=PERIOD_KEYS) -> None:
    require_columns(table, [*keys, *(name for name in needs if name not in keys)], what)


def money(c):
    return c.cast("decimal(18,2)")


def total(c: str):
    """Sum that is 0, not null, when every value is null."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def pis_cofins_credit(paid: str = "difal_paid", regime: str = "regime"):
    """Credit from excluding DIFAL from the base, by the exact regime label."""
    r, p = F.col(regime), F.col(paid)
    return money(F.round(F.when(r == CUMULATIVE, p * F.lit(CUMULATIVE_RATE))
                         .when(r == NON_CUMULATIVE, p * F.lit(NON_CUMULATIVE_RATE)), 2))


def assert_unique(df: DataFrame, keys, what: str) -> None:
    """Fail, naming a few offending keys, when ``keys`` repeat in ``df`` (one aggregate job)."""
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).limit(5).collect())
    if repeated:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in repeated)
        raise ValueError(f"{what} repeats {keys}: {shown}")


def with_regime_credit(difal: DataFrame, contributions: DataFrame, keys=PERIOD_KEYS) -> DataFrame:
    """Add the company-period ``regime`` and the ``pis_cofins_credit`` to DIFAL assessment rows."""
    _require(difal, "the DIFAL assessment", ["difal_paid"], keys)
    _require(contributions, "the contributions sheet", ["regime"], keys)
    joined = difal.join(contributions.select(*keys, "regime"), keys, "left")
    return joined.withColumn("pis_cofins_credit", pis_cofins_credit())


def difal_detail(difal: DataFrame, contributions: DataFrame, keys=PERIOD_KEYS,
                 check_unique: bool = False) -> DataFrame:
    """DIFAL assessment rows with the company-period regime and the resulting credit.

    Repeated company periods in the returns multiply rows; ``check_unique``
    refuses such returns instead.
    """
    _require(difal, "the DIFAL assessment", DIFAL_NEEDS, keys)
    if check_unique:
        assert_unique(contributions, keys, "contributions")
    return with_regime_credit(difal, contributions, keys).select(
        "cnpj", iso_text("period").alias("period_text"), "uf", "difal_paid", "regime",
        "pis_cofins_credit", "source_file", "source_row", "period")


def difal_yearly(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("cnpj", F.year("period").cast("long").alias("year"))
            .agg(total("difal_paid").alias("difal_paid_total"),
                 total("pis_cofins_credit").alias("credit_total")))


def difal_by_state(detail: DataFrame) -> DataFrame:
    return (detail.groupBy("uf", F.year("period").cast("long").alias("year"))
            .agg(F.countDistinct("cnpj").cast("long").alias("companies"),
                 total("difal_paid").alias("difal_paid_total"),
                 total("pis_cofins_credit").alias("credit_total")))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def difal_carryforward(difal: DataFrame) -> DataFrame:
    """Roll each (company, destination state) balance forward period by period.

    The recurrence carry_out = max(carry_in - net_debit, 0) has the closed form
    carry_out_t = X_t + max(c_0, -min_{k<=t} X_k), where X is the running sum of
    the credits net of debits and c_0 the first period's prior balance.  It is
    computed with running-window aggregates over the summed periods of each key
    (a few dozen rows), instead of a sequential loop over rows.
    """
    _require(difal, "the DIFAL assessment", ROLL_NEEDS)
    periods = (difal.groupBy("cnpj", "uf", "period")
               .agg(F.sum(_zero("prior_credit_balance")).alias("prior"),
                    F.sum(_zero("debit_value") + _zero("other_debits") - _zero("credit_value")
                          - _zero("other_credits")).alias("net_debit"),
                    F.sum(_zero("credit_carried_forward")).alias("reported")))
    key = Window.partitionBy("cnpj", "uf").orderBy("period")
    upto = key.rowsBetween(Window.unboundedPreceding, 0)
    rolled = (periods
              .withColumn("c0", F.first("prior").over(upto))
              .withColumn("x", F.sum(-F.col("net_debit")).over(upto)))
    rolled = rolled.withColumn("lowest", F.min("x").over(upto))
    rolled = rolled.withColumn("closing", F.col("x") + F.greatest(F.col("c0"), -F.col("lowest")))
    rolled = rolled.withColumn("carry_in", F.coalesce(F.lag("closing").over(key), F.col("c0")))
    net = F.col("net_debit") - F.col("carry_in")
    return rolled.select(
        "cnpj", "uf", "period", money(F.col("carry_in")).alias("carry_in"),
        money(F.greatest(net, F.lit(0))).alias("due"),
        money(F.greatest(-net, F.lit(0))).alias("carry_out"),
        money(F.col("reported")).alias("reported_carry_out"))


def difal_paid_vs_due(difal: DataFrame) -> DataFrame:
    """DIFAL paid against the due amount of the roll-forward, per company, state and year.

    Paid rows and rolled periods are stacked and summed together, so neither side
    can repeat the other's rows.
    """
    _require(difal, "the DIFAL assessment", (*ROLL_NEEDS, "difal_paid"))
    keys = ["cnpj", "uf", F.year("period").cast("long").alias("year")]
    paid = difal.select(*keys, "difal_paid", F.col("difal_paid").isNull().alias("unstated"))
    due = difal_carryforward(difal).select(*keys, "due")
    return (paid.unionByName(due, allowMissingColumns=True).groupBy("cnpj", "uf", "year")
            .agg(F.count("due").alias("periods"), total("difal_paid").alias("difal_paid_total"),
                 F.count_if("unstated").alias("unstated_rows"), total("due").alias("due_total"))
            .withColumn("paid_minus_due", money(F.col("difal_paid_total") - F.col("due_total"))))


def icms_periods(contributions: DataFrame, assessment: DataFrame, keys=PERIOD_KEYS,
                 tolerance: Decimal = TOLERANCE, check_unique: bool = False) -> DataFrame:
    """Gap between gross revenue and contribution base per company period, and
    whether it fits ICMS left in the base (|gap| < tolerance * ICMS debit).

    ``check_unique`` refuses assessments with repeated company periods."""
    _require(contributions, "the contributions sheet", REVENUE_NEEDS, keys)
    _require(assessment, "the ICMS assessment", ["icms_debit"], keys)
    if check_unique:
        assert_unique(assessment, keys, "icms_assessment")
    debits = assessment.select(*keys, F.round("icms_debit", 2).alias("icms_debit"))
    joined = contributions.join(debits, keys, "left")
    gap = money(F.round(F.col("gross_revenue") - F.col("contribution_base"), 2))
    rows = joined.withColumn("gap", gap)
    fits = F.abs(F.col("gap")) < F.lit(tolerance) * F.col("icms_debit")
    ratio = F.when(F.col("icms_debit") != 0,
                   F.round(F.try_divide(F.abs(F.col("gap")), F.col("icms_debit")), 2))
    return rows.select(
        "cnpj", "period", "source_file", "source_row", "gross_revenue", "contribution_base",
        "gap", money(F.col("icms_debit")).alias("icms_debit"),
        F.when(fits, F.lit(CONSIDER)).otherwise(F.lit(DISREGARD)).alias("status"),
        money(ratio).alias("gap_ratio"))


def mark_items(items: DataFrame, contributions: DataFrame, keys=PERIOD_KEYS) -> DataFrame:
    """Mark items whose company period appears in the returns (any gap status)."""
    _require(items, "the PIS/COFINS item sheet", (), keys)
    _require(contributions, "the contributions sheet", (), keys)
    filed = contributions.select(*keys).distinct().withColumn("_filed", F.lit(True))
    marked = items.join(filed, keys, "left")
    return marked.withColumn(
        "period_status",
        F.when(F.col("_filed"), F.lit(IN_RETURNS)).otherwise(F.lit(NOT_IN_RETURNS))).drop("_filed")


def items_in_considered(items: DataFrame, periods: DataFrame, keys=PERIOD_KEYS) -> DataFrame:
    """Items whose company period passed the tolerance test (a semi-join, never multiplying)."""
    passed = periods.filter(F.col("status") == CONSIDER).select(*keys)
    return items.join(passed, keys, "left_semi")


def yearly_differences(items: DataFrame) -> DataFrame:
    _require(items, "the PIS/COFINS item sheet", DIFFERENCE_NEEDS)
    return (items.groupBy("cnpj", F.year("period").cast("long").alias("year"))
            .agg(total("pis_difference").alias("pis_difference_total"),
                 total("cofins_difference").alias("cofins_difference_total")))


def recovery_by_status(marked: DataFrame) -> DataFrame:
    _require(marked, "the PIS/COFINS item sheet", RECOVERY_NEEDS)
    return (marked.groupBy("cnpj", F.year("period").cast("long").alias("year"), "period_status")
            .agg(F.count(F.lit(1)).alias("item_rows"),
                 total("pis_to_recover").alias("pis_to_recover"),
                 total("cofins_to_recover").alias("cofins_to_recover"),
                 total("total_to_recover").alias("total_to_recover")))


def repeated_periods(table: DataFrame, name: str, keys=PERIOD_KEYS) -> DataFrame:
    """Company periods that occur in more than one row of ``table``."""
    _require(table, name, (), keys)
    return (table.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1)
            .select(F.lit(name).alias("table_name"), *keys, "row_count"))


def one_sided_periods(left: DataFrame, left_name: str, right: DataFrame, right_name: str,
                      keys=PERIOD_KEYS) -> DataFrame:
    """Company periods present in exactly one of two tables, naming the table lacking it.

    A union and one aggregate (duplicates collapse map-side), not an outer join.
    """
    _require(left, left_name, (), keys)
    _require(right, right_name, (), keys)
    tagged = (left.select(*keys, F.lit(right_name).alias("_lacks"))
              .unionByName(right.select(*keys, F.lit(left_name).alias("_lacks"))))
    seen = tagged.groupBy(*keys).agg(F.min("_lacks").alias("_a"), F.max("_lacks").alias("_b"))
    return seen.filter(F.col("_a") == F.col("_b")).select(*keys, F.col("_a").alias("missing_from"))
