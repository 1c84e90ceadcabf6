"""Reviews of the subsidy claim: goods origins, double counting, and what rate batches
and new uploads change.

All of them start from the subsidy detail or the sheets behind it and aggregate before
anything is joined or ordered, so a company with a third of all items stays spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxrecon.functions import codes
from taxrecon.operators import exclusions as ex
from taxrecon.operators.dimensions import PAIR
from taxrecon.operators.subsidy import icms_difference, money, rate

VERSION = ("change_id", "old_rate", "effective_date", "new_rate")
AMOUNTS = ("subsidy", "difal_credit", "pis", "cofins")


def by_goods_origin(detail: DataFrame) -> DataFrame:
    """Items, value and difference per year and goods-origin digit of the CST as stored."""
    totals = detail.groupBy("year", codes.cst_origin("cst").alias("origin_code")).agg(
        F.count(F.lit(1)).alias("item_rows"), ex.total("operation_value").alias("operation_value_total"),
        money(F.sum("icms_difference")).alias("difference_total"))
    code = F.col("origin_code")
    return totals.select("year", "origin_code", codes.origin_label(code).alias("origin_name"),
                         codes.origin_description(code).alias("origin_description"),
                         "item_rows", "operation_value_total", "difference_total")


def double_counting(detail: DataFrame) -> DataFrame:
    """Per company and year, how much of the claim rests on repeated rows or clashing versions.

    Rows of one file and row number are copies of each other: one stays, the rest are
    surplus.  Staying rows clash when several of a company share an invoice key and
    item number, in whatever years.  Items are summed by key and year before the years
    of a key are compared, so rows without a key don't gather in one task.
    """
    item = ["cnpj", "document_key", "item_number"]
    copies = detail.groupBy(*item, "year", "source_file", "source_row", "icms_difference").agg(F.count(F.lit(1)).alias("_copies"))
    amount, surplus = F.col("icms_difference"), F.col("_copies") - 1
    keyed = copies.groupBy(*item, "year").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount"),
        F.sum(surplus).alias("_surplus"), F.sum(amount * surplus).alias("_surplus_amount"))
    versions = F.sum("_rows").over(Window.partitionBy(*item))
    clashes = F.col("document_key").isNotNull() & F.col("item_number").isNotNull() & (versions > 1)
    sums = keyed.withColumn("_clashes", clashes).groupBy("cnpj", "year").agg(
        money(F.sum(F.col("_amount") + F.col("_surplus_amount"))).alias("claimed_total"),
        F.sum("_surplus").alias("surplus_rows"), money(F.sum("_surplus_amount")).alias("surplus_difference"),
        F.coalesce(F.sum(F.when(F.col("_clashes"), F.col("_rows"))), F.lit(0)).alias("clashing_rows"),
        money(F.coalesce(F.sum(F.when(F.col("_clashes"), F.col("_amount"))), F.lit(0))).alias("clashing_difference"))
    return sums.withColumn("undisputed_total", money(F.expr("claimed_total - surplus_difference - clashing_difference")))


def rate_versions(rates: DataFrame, changes: DataFrame) -> DataFrame:
    """The state pairs whose rate row each batch of changes replaces, with the row ``before`` and ``after``.

    Batches apply in the order of their names.  After a batch, a pair has the row with the
    greatest ``change_id`` of all batches so far, so a late batch with older rows changes nothing.
    """
    latest = changes.groupBy(*PAIR, "batch").agg(F.max(F.struct(*VERSION)).alias("_row"))
    order = Window.partitionBy(*PAIR).orderBy("batch")
    applied = latest.withColumn("after", F.max("_row").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    applied = applied.withColumn("_previous", F.lag("after").over(order))
    first = rates.select(*PAIR, F.struct(F.lit(None).cast("long").alias("change_id"), *VERSION[1:]).alias("_first"))
    rows = applied.join(first, PAIR, "left").withColumn("before", F.coalesce("_previous", "_first"))
    return rows.filter(F.col("_previous").isNull() | (F.col("_previous.change_id") != F.col("after.change_id"))).select(
        *PAIR, "batch", "before", "after")


def _rate_on(version: str, day: str = "period_date"):
    """The rate of a version in force on a day; null without a version."""
    row = F.col(version)
    old = row["effective_date"].isNull() | (F.col(day) < row["effective_date"])
    return rate(F.when(row.isNull(), F.lit(None)).when(old, row["old_rate"]).otherwise(row["new_rate"]))


def restated_items(detail: DataFrame, versions: DataFrame) -> DataFrame:
    """The items whose difference a batch of rate changes moves, with rate and difference before and after.

    Only items with a stated rate of zero take their rate from the table.
    """
    found = detail.filter("stated_rate = 0").join(versions, [F.col("uf_origin") == F.col("origin"), F.col("uf_destination") == F.col("destination")])
    rated = found.withColumns({"rate_before": _rate_on("before"), "rate_after": _rate_on("after")})
    rows = rated.select("batch", "cnpj", "year", "source_file", "source_row", "rate_before", "rate_after",
                        icms_difference(rate_col="rate_before").alias("difference_before"),
                        icms_difference(rate_col="rate_after").alias("difference_after"))
    return rows.filter("difference_before <> difference_after")


def restated_totals(totals: DataFrame, items: DataFrame) -> DataFrame:
    """Each company-year's claim just before and after every batch that moved one of its items.

    ``totals`` has the claims before the first batch; later ones follow from the moves
    of the items, so no batch goes through the whole detail again.
    """
    moves = items.groupBy("batch", "cnpj", "year").agg(
        F.count(F.lit(1)).alias("changed_items"), F.sum(F.expr("difference_after - difference_before")).alias("_move"))
    so_far = F.sum("_move").over(Window.partitionBy("cnpj", "year").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0))
    after = F.col("difference_total") + F.col("_so_far")
    return moves.withColumn("_so_far", so_far).join(totals.select("cnpj", "year", "difference_total"), ["cnpj", "year"]).select(
        "batch", "cnpj", "year", "changed_items", money(after - F.col("_move")).alias("total_before"), money(after).alias("total_after"))


def with_new_flag(sheet: DataFrame, new_files: DataFrame, name: str = "_new") -> DataFrame:
    """Mark the rows of files listed in ``new_files`` (distinct ``path``)."""
    flagged = sheet.join(new_files.select(F.col("path").alias("source_file"), F.lit(True).alias(name)), "source_file", "left")
    return flagged.withColumn(name, F.coalesce(name, F.lit(False)))


def claims_with_new_files(detail: DataFrame, difal: DataFrame, contributions: DataFrame, items: DataFrame, new_files: DataFrame) -> DataFrame:
    """The recovery figures of every company and year without and with new files.

    Both figures come from one pass: an amount counts as before when no row behind it is
    from a new file.  A DIFAL credit rests on two rows, the assessment and the return
    that names the regime.
    """
    returns = with_new_flag(contributions, new_files, "_new_return").select(*ex.PERIOD_KEYS, "regime", "_new_return")
    credits = with_new_flag(difal, new_files).join(returns, ex.PERIOD_KEYS, "left").withColumn("difal_credit", ex.pis_cofins_credit())
    year = F.year("period").cast("long").alias("year")
    marked = with_new_flag(items, new_files)
    parts = [with_new_flag(detail, new_files).select("cnpj", "year", F.col("icms_difference").alias("subsidy"), "_new"),
             credits.select("cnpj", year, "difal_credit", (F.col("_new") | F.coalesce("_new_return", F.lit(False))).alias("_new")),
             marked.select("cnpj", year, F.col("pis_difference").alias("pis"), F.col("cofins_difference").alias("cofins"), "_new")]
    sums = []
    for part in parts:
        amounts = [name for name in AMOUNTS if name in part.columns]
        sums.append(part.groupBy("cnpj", "year").agg(*[F.sum(F.when(~F.col("_new"), F.col(name))).alias(f"{name}_before") for name in amounts],
                                                     *[F.sum(name).alias(f"{name}_after") for name in amounts]))
    stacked = sums[0].unionByName(sums[1], allowMissingColumns=True).unionByName(sums[2], allowMissingColumns=True)
    columns = [f"{name}_{when}" for name in AMOUNTS for when in ("before", "after")]
    return stacked.groupBy("cnpj", "year").agg(*[ex.total(name).alias(name) for name in columns])


def changed(figures: DataFrame) -> DataFrame:
    """The company-years where an amount differs between before and after."""
    return figures.filter(" OR ".join(f"{name}_before <> {name}_after" for name in AMOUNTS))
