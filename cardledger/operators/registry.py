"""The merchant registry as a dimension: one row per normalised tax id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.schemas import LEDGER_ATTRIBUTES


def registry_by_tax_id(merchants: DataFrame, order=("_file", "_row")) -> DataFrame:
    """Reduce the registry to its first row (in stored order) per normalised id.

    ``merchants`` must carry the stored-order columns.  Rows whose id holds no
    digit are dropped; ``registry_rows`` counts the raw rows of each id, so
    repeated registrations stay visible.  One aggregate does both, with
    partial aggregation before the shuffle.
    """
    attrs = [c for c in merchants.columns if c not in ("tax_id", *order)]
    keyed = merchants.select(
        normalize_tax_id("tax_id").alias("tax_id"), *order, *attrs
    ).filter(F.col("tax_id").isNotNull())
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in attrs])).alias("_first")
    out = keyed.groupBy("tax_id").agg(first, F.count(F.lit(1)).alias("registry_rows"))
    return out.select("tax_id", *[F.col(f"_first.{c}").alias(c) for c in attrs], "registry_rows")


def enrich_merchants(txns: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join on the normalised tax id, adding the ledger's merchant
    attributes; the name comes from the transaction unless it is null or
    empty.  A null tax id matches nothing.

    ``registry`` has one row per id (see :func:`registry_by_tax_id`), so the
    join never multiplies transactions.  Spark picks the join strategy; with
    adaptive execution a small registry is broadcast at run time.
    """
    reg = registry.select(
        F.col("tax_id").alias("_reg_id"),
        F.col("name").alias("_reg_name"),
        *[F.col(src).alias(dst) for dst, src in LEDGER_ATTRIBUTES],
    )
    joined = txns.join(reg, txns["tax_id"] == reg["_reg_id"], "left")
    name = F.when(F.col("name").isNull() | (F.col("name") == ""), F.col("_reg_name")).otherwise(F.col("name"))
    return joined.withColumn("name", name).drop("_reg_id", "_reg_name")


def backfill_names(df: DataFrame, registry: DataFrame, pick: str = "first", order=("_file", "_row"),
                   key: str = "tax_id", name: str = "name") -> DataFrame:
    """Fill a null or empty name from the registry without adding rows; a name
    the registry lacks too stays as it is.

    The registry is first reduced to one row per normalised id, taking the
    ``first`` or the ``last`` row in stored order, so the join cannot
    multiply rows.
    """
    from cardledger.operators.dedupe import first_per_key, last_per_key

    keyed = registry.select(normalize_tax_id(key).alias("_reg_id"), F.col(name).alias("_reg_name"), *order) \
        .filter(F.col("_reg_id").isNotNull())
    chooser = first_per_key if pick == "first" else last_per_key
    names = chooser(keyed, ["_reg_id"], list(order)).select("_reg_id", "_reg_name")
    joined = df.join(names, df[key] == names["_reg_id"], "left")
    filled = F.coalesce(F.nullif(F.col(name), F.lit("")), F.col("_reg_name"), F.col(name))
    return joined.withColumn(name, filled).drop("_reg_id", "_reg_name")
