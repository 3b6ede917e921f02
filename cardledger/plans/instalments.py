"""What has been paid out of every sale in instalments, and what is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.payouts import payable_instalments
from cardledger.plans.settlement import lines_table

AS_OF = "2025-06-30"
MONEY = "decimal(28,2)"


def build_instalment_tracking(lines: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per sale in two instalments or more.

    Instalments posted up to ``as_of`` are paid, later ones due; ``missing``
    lists those that no record has.  A record sent again counts once.  An
    instalment number has two digits, so a sale gathers a hundred records at most.
    """
    rows = payable_instalments(lines).filter("txn_id is not null and instalment_no is not null and instalments >= 2")
    sales = rows.groupBy("txn_id").agg(F.max("instalments").alias("instalments"), F.collect_list(
        F.struct("instalment_no", "posting_date", "net", "tax_id")).alias("_all"))
    sales = sales.withColumn("_own", F.filter("_all", lambda r: r["instalment_no"].between(1, F.col("instalments"))))
    day = F.lit(as_of).cast("date")
    paid = F.filter("_own", lambda r: r["posting_date"] <= day)
    due = F.filter("_own", lambda r: r["posting_date"] > day)

    def net(records: Column) -> Column:
        return F.aggregate(records, F.lit(0).cast(MONEY), lambda total, r: (total + r["net"]).cast(MONEY))

    return sales.select(
        "txn_id", F.array_min(F.transform("_own", lambda r: r["tax_id"])).alias("tax_id"), "instalments",
        F.size(paid).alias("paid"), net(paid).alias("paid_net"), F.size(due).alias("due"), net(due).alias("due_net"),
        F.array_min(F.transform(due, lambda r: r["posting_date"])).alias("next_posting"),
        F.array_except(F.sequence(F.lit(1), "instalments"), F.transform("_own", lambda r: r["instalment_no"])).alias("missing"))


def instalment_tracking(spark: SparkSession, root: str) -> DataFrame:
    """Follow every sale in instalments through the settlement feed."""
    return build_instalment_tracking(lines_table(spark, root))
