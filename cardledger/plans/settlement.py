"""Settlement feed jobs: canonical transactions, detailed records, ingest
report, summaries and trailing volume.

Each job has a DataFrame form (``build_*``, taking the lines) and a runnable
form ``job(spark, root)`` over a folder of Parquet tables that holds
``settlement_lines`` (``source_file``, ``line_no``, ``line``).

Plan shape of the canonical table: one scan, a filter on the record type,
one projection of ``substring`` fields, and one aggregate on the id
(partial aggregation before the shuffle keeps a heavily repeated id cheap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.codes import rename_pix
from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.operators.dedupe import first_per_key
from cardledger.operators.registry import registry_by_tax_id
from cardledger.schemas import SETTLEMENT_DETAIL_SCHEMA, TRANSACTION_COLUMNS
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import read_by_key, read_latest_snapshot, replace_table, write_by_key
from cardledger.sources.settlement import (
    settlement_detail_records,
    settlement_records,
    settlement_transaction_records,
)
from cardledger.sources.tables import read_table

TRAILING_AS_OF = "2025-06-30"


def lines_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "settlement_lines").select("source_file", "line_no", "line")


def build_settlement_transactions(lines: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per transaction id, the first record by file then line.

    Instalment records and re-sent files repeat an id; blank and all-zero ids
    are null and together form one id.  Amounts are gross, names null.  With
    ``ids``, only transactions whose ``txn_id`` is in that table are built.
    """
    records = settlement_transaction_records(lines)
    if ids is not None:
        records = records.join(ids.select("txn_id"), "txn_id", "left_semi")
    return first_transactions(records)


def first_transactions(records: DataFrame) -> DataFrame:
    """The first of the parsed records per transaction id, by file then line."""
    return first_per_key(records, ["txn_id"], ["source_file", "line_no"]).select(*TRANSACTION_COLUMNS)


def build_settlement_detail(lines: DataFrame) -> DataFrame:
    """Every record, typed and decoded, not de-duplicated."""
    return settlement_detail_records(lines)


def with_feed_tax_ids(txns: DataFrame) -> DataFrame:
    """Tax ids of settlement transactions normalised as numbers: the feed's
    ids lose leading zeros before padding."""
    return txns.withColumn("tax_id", normalize_tax_id("tax_id", drop_leading_zeros=True))


def normalized_batch(lines: DataFrame) -> DataFrame:
    """Canonical transactions with normalised tax ids."""
    return with_feed_tax_ids(build_settlement_transactions(lines))


def build_ingest_report(lines: DataFrame) -> DataFrame:
    """Records per file that gave any, plus a grand-total row (null file)."""
    per_file = settlement_records(lines).groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    return per_file.rollup("source_file").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
    )


def summarize_transactions(txns: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Rows, first and last date, total amount and distinct brands and
    merchants.

    With ``approximate`` the distinct counts (and distinct ids) come from
    HyperLogLog sketches of ``2**lg_k`` buckets, about 0.8% relative error at
    the default, merged across partitions instead of shuffling values.
    """
    base = [
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    ]
    if approximate:
        extra = [
            F.hll_sketch_estimate(F.hll_sketch_agg("brand", lg_k)).cast("double").alias("brands"),
            F.hll_sketch_estimate(F.hll_sketch_agg("tax_id", lg_k)).cast("double").alias("merchants"),
            F.hll_sketch_estimate(F.hll_sketch_agg("txn_id", lg_k)).cast("double").alias("txn_ids"),
        ]
    else:
        extra = [
            F.count_distinct("brand").alias("brands"),
            F.count_distinct("tax_id").alias("merchants"),
        ]
    return txns.agg(*base, *extra)


def build_trailing_volume(txns: DataFrame, as_of: str = TRAILING_AS_OF) -> DataFrame:
    """Per merchant: ages 0-29 days, 30-59 days, their sum, and all time."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("date"))
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(28,2)")

    def window_sum(lo, hi):
        return F.coalesce(F.sum(F.when(age.between(lo, hi), amount)), zero).cast("decimal(28,2)")

    out = txns.filter(F.col("tax_id").isNotNull()).groupBy("tax_id").agg(
        window_sum(0, 29).alias("tpv_last_30_d"),
        window_sum(30, 59).alias("tpv_30_d"),
        F.coalesce(F.sum(amount), zero).cast("decimal(28,2)").alias("tpv_historico"),
    )
    return out.select(
        "tax_id",
        (F.col("tpv_30_d") + F.col("tpv_last_30_d")).cast("decimal(28,2)").alias("tpv_60_d"),
        "tpv_30_d", "tpv_last_30_d", "tpv_historico",
    )


def build_merchant_daily_method_state(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Amount and sale count per merchant, day, method (Pix named) and state.

    A merchant has one state (the registry is reduced to one row per id), so
    the sales are summed per merchant, day and method first, with a partial
    step before the shuffle, and only those sums meet the registry: the join
    sees merchant-day rows, not sales, and a merchant with a large share of
    the sales does not make it skewed.
    """
    batch = normalized_batch(lines)
    daily = batch.groupBy("tax_id", "date", rename_pix("method").alias("method")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).alias("sales"),
    )
    states = registry_by_tax_id(merchants).select(F.col("tax_id").alias("_reg_id"), "state")
    joined = daily.join(states, daily["tax_id"] == states["_reg_id"], "left")
    return joined.select("tax_id", "date", "method", "state", "amount", "sales")


# Runnable jobs over a folder of tables.

def settlement_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every settlement file into the canonical transaction table and
    publish it as the current version of the table at ``out``."""
    out = out or new_work_dir(spark, "settlement_transactions")
    replace_table(build_settlement_transactions(lines_table(spark, root)), out, new_run_id())
    return read_latest_snapshot(spark, out)


def settlement_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every record, written as one output per source file."""
    out = new_work_dir(spark, "settlement_detail")
    detail = build_settlement_detail(lines_table(spark, root))
    write_by_key(detail, out, "source_file", new_run_id())
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(SETTLEMENT_DETAIL_SCHEMA + ", version string")
    from cardledger.schemas import SETTLEMENT_DETAIL_COLUMNS

    return read_by_key(spark, out, schema=schema).select(*SETTLEMENT_DETAIL_COLUMNS)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return build_ingest_report(lines_table(spark, root))


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_transactions(build_settlement_transactions(lines_table(spark, root)))


def approx_ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize_transactions(build_settlement_transactions(lines_table(spark, root)), approximate=True)


def trailing_volume(spark: SparkSession, root: str) -> DataFrame:
    return build_trailing_volume(normalized_batch(lines_table(spark, root)))


def merchant_daily_method_state(spark: SparkSession, root: str) -> DataFrame:
    merchants = read_table(spark, root, "merchants", stored_order=True)
    return build_merchant_daily_method_state(lines_table(spark, root), merchants)
