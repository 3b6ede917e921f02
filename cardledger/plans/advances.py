"""Cash-advance quotes for customers' credit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.tables import read_table

# Offered plans: instalments and the advance rate in percent.
ADVANCE_PLANS = (
    (1, "23.00"),
    (3, "55.10"),
    (10, "55.80"),
    (18, "67.94"),
)


def quote_advances_for(limits: DataFrame, plans=ADVANCE_PLANS) -> DataFrame:
    """One quote per customer with a positive limit and plan.

    advance = limit / (1 + rate / 100); instalment = advance / instalments,
    from the unrounded advance.  Both are rounded half up to cents at the
    end.  The plans are a literal array exploded per customer, so no join.
    """
    plan_arr = F.array(*[
        F.struct(F.lit(n).cast("int").alias("instalments"), F.lit(r).cast("decimal(5,2)").alias("rate"))
        for n, r in plans
    ])
    rows = limits.filter(F.col("limit_amount") > 0).select(
        "customer_id", F.col("limit_amount").cast("decimal(18,2)").alias("limit_amount"),
        F.explode(plan_arr).alias("p"))
    factor = F.lit(1) + F.col("p.rate").cast("decimal(10,6)") / F.lit(100)
    advance = F.col("limit_amount").cast("decimal(30,10)") / factor
    return rows.select(
        "customer_id",
        F.col("p.instalments").alias("instalments"),
        F.col("p.rate").alias("rate"),
        F.round(advance, 2).cast("decimal(18,2)").alias("advance"),
        F.round(advance / F.col("p.instalments"), 2).cast("decimal(18,2)").alias("instalment_value"),
    )


def quote_advances(spark: SparkSession, root: str) -> DataFrame:
    return quote_advances_for(read_table(spark, root, "credit_limits"))
