"""One master row per merchant, put together from every list that names merchants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.plans.terminals import build_terminal_rows
from cardledger.sources.tables import ORDER_COLUMNS, read_table

FILLED = ("name", "trade_name", "city", "state")
# The lists in order of trust, with the columns that hold the tax id and each filled value.
SOURCES = {
    "registry": {"tax_id": "tax_id", "name": "name", "trade_name": "trade_name", "city": "city", "state": "state"},
    "terminals": {"tax_id": "cpf_cnpj", "name": "name", "trade_name": "fantasy_name", "city": "city_name", "state": "state_name"},
    "acquirer": {"tax_id": "merchant_tax_id", "name": "legal_name", "trade_name": "trade_name"},
    "stock": {"tax_id": "tax_id", "name": "merchant_name"},
}


def build_merchant_master(registry: DataFrame, terminals: DataFrame, acquirer: DataFrame, stock: DataFrame) -> DataFrame:
    """Each value comes from the first list that has a non-blank one.

    ``registry`` carries its stored order, which decides among its own rows;
    in the other lists the least value does.  All lists are stacked and reduced
    by one aggregate, so a merchant with very many rows is reduced before the
    shuffle, and no list is joined with another.
    """
    stacked = []
    for rank, (source, rows) in enumerate(zip(SOURCES, (registry, terminals, acquirer, stock))):
        columns = SOURCES[source]
        order = [F.col(c) if rank == 0 else F.lit(None).cast(t) for c, t in zip(ORDER_COLUMNS, ("string", "bigint"))]
        values = [F.trim(F.col(columns[c])) if c in columns else F.lit(None).cast("string") for c in FILLED]
        stacked.append(rows.select(
            normalize_tax_id(columns["tax_id"], drop_leading_zeros=True).alias("tax_id"), F.lit(rank).alias("rank"),
            *[o.alias(c) for c, o in zip(ORDER_COLUMNS, order)], *[v.alias(c) for c, v in zip(FILLED, values)]))
    rows = reduce(DataFrame.unionByName, stacked).filter(F.col("tax_id").isNotNull())
    best = [F.min(F.when(F.col(c) != "", F.struct("rank", *ORDER_COLUMNS, F.col(c).alias("value")))).alias(c) for c in FILLED]
    held = [F.max(F.col("rank") == rank).alias(f"in_{source}") for rank, source in enumerate(SOURCES)]
    merged = rows.groupBy("tax_id").agg(*best, *held)
    return merged.select("tax_id", *[F.col(f"{c}.value").alias(c) for c in FILLED], *[f"in_{s}" for s in SOURCES])


def merchant_master(spark: SparkSession, root: str) -> DataFrame:
    """The master list of the registry, terminal list, second acquirer's report and stock list."""
    return build_merchant_master(
        read_table(spark, root, "merchants", stored_order=True), build_terminal_rows(read_table(spark, root, "terminal_batches")),
        read_table(spark, root, "acquirer_report"), read_table(spark, root, "stock_list"))
