"""Each merchant's monthly volume over both acquirers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.amounts import parse_brazilian
from cardledger.functions.dates import parse_day_first
from cardledger.operators.filters import approved_only
from cardledger.operators.history import full_merge
from cardledger.operators.joins import materialize
from cardledger.operators.windows import fill_from_group
from cardledger.plans.payouts import distinct_sales, feed_tax_id
from cardledger.plans.volume import acquirer_daily
from cardledger.sources.tables import read_table

MONEY = "decimal(28,2)"


def build_monthly_volume(portal_sales: DataFrame, report: DataFrame) -> DataFrame:
    """One row per merchant and month, from its first month to the last month of any merchant.

    ``change`` compares a month with the one before.  A month without a legal
    name takes that of the merchant's earliest month that has one.  Sales
    without a tax id or date are left out.
    """
    portal = approved_only(distinct_sales(portal_sales)).select(
        feed_tax_id("merchant_tax_id").alias("tax_id"), parse_day_first("date_time").alias("date"), parse_brazilian("amount_text").alias("amount"))
    portal = portal.groupBy("tax_id", "date").agg(F.sum("amount").alias("portal"))
    acquirer = acquirer_daily(report).groupBy(feed_tax_id("merchant_tax_id").alias("tax_id"), "date").agg(
        F.sum("amount").alias("acquirer"), F.min("legal_name").alias("legal_name"))
    known = "tax_id is not null and date is not null"
    daily = full_merge(portal.filter(known), acquirer.filter(known), on=["tax_id", "date"])

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    both = F.coalesce("portal", F.lit(0)) + F.coalesce("acquirer", F.lit(0))
    months = materialize(daily.groupBy("tax_id", F.trunc("date", "month").alias("month")).agg(
        total("portal").alias("portal_amount"), total("acquirer").alias("acquirer_amount"),
        F.count_if(both > 0).cast("int").alias("active_days"), F.min("legal_name").alias("legal_name")))
    last = months.agg(F.max("month")).first()[0]
    calendar = months.groupBy("tax_id").agg(F.min("month").alias("first")).select(
        "tax_id", F.explode(F.sequence("first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month"))
    full = calendar.join(months, ["tax_id", "month"], "left").fillna(0, ["portal_amount", "acquirer_amount", "active_days"])
    full = fill_from_group(full.withColumn("_none", F.col("legal_name").isNull()), "tax_id", ["legal_name"], ["_none", "month"])
    full = full.withColumn("total", (F.col("portal_amount") + F.col("acquirer_amount")).cast(MONEY))
    before = F.lag("total").over(Window.partitionBy("tax_id").orderBy("month"))
    return full.select("tax_id", "month", "legal_name", "portal_amount", "acquirer_amount", "total", "active_days",
                       (F.col("total") - before).cast(MONEY).alias("change"))


def merchant_monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Who grows and who leaves: monthly volume of every merchant over both acquirers."""
    return build_monthly_volume(read_table(spark, root, "portal_sales"), read_table(spark, root, "acquirer_report"))
