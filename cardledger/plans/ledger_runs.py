"""Ledger updates that start from the ledger an earlier run wrote.

A ledger folder holds one snapshot per run.  Every run reads the latest
completed snapshot, merges its batch and writes the next one, so a run that
fails part way leaves the ledger as it was and can be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.operators.dedupe import first_per_key
from cardledger.operators.filters import approved_only
from cardledger.operators.registry import backfill_names, enrich_merchants, registry_by_tax_id
from cardledger.plans.ledger import merge_ledger, publish_order, type_history
from cardledger.plans.portal import canonical_portal
from cardledger.plans.settlement import lines_table, with_feed_tax_ids
from cardledger.schemas import LEDGER_COLUMNS
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import read_latest_snapshot, write_bucketed_snapshot, write_snapshot
from cardledger.sources.portal import scan_portal_exports
from cardledger.sources.settlement import settlement_transaction_records
from cardledger.sources.tables import ORDER_COLUMNS, read_table

RUN_REPORT = "month string, batch_rows bigint, batch_amount decimal(28,2), added bigint, replaced bigint, ledger_rows bigint"
# Rows of all batches and the first ledger for each bucket of the snapshots.
ROWS_PER_BUCKET = 1_000_000


def stored_once(history: DataFrame) -> DataFrame:
    """The stored ledger typed, the first row in stored order per transaction id; null ids count as one."""
    return type_history(first_per_key(history, ["txn_id"], list(ORDER_COLUMNS)))


def month_of(file_name: str) -> F.Column:
    """Year and month digits of the date that ends a settlement file's name; empty if it ends in none."""
    return F.regexp_extract(file_name, r"([0-9]{6})[0-9]{2}\.[^.]*$", 1)


def monthly_batches(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """The enriched batch of every month's files, each with one row per transaction id, and its month in column ``run``."""
    records = settlement_transaction_records(lines).withColumn("run", F.concat(F.lit("m"), F.coalesce(month_of("source_file"), F.lit(""))))
    first = first_per_key(records, ["run", "txn_id"], ["source_file", "line_no"])
    return enrich_merchants(with_feed_tax_ids(first), registry_by_tax_id(merchants)).select("run", *LEDGER_COLUMNS)


def update_ledger(ledger: str, stored: DataFrame, batch: DataFrame, buckets: int) -> DataFrame:
    """Merge an enriched batch into ``stored``, the ledger folder's latest
    snapshot, the batch winning, write the next snapshot and return it.

    Snapshots are bucketed by transaction id, so only the batch is shuffled.
    Each of their files is in published order.
    """
    merged = merge_ledger(stored, batch.repartition(buckets, "txn_id"), "replace")
    ordered = merged.sortWithinPartitions(F.col("date").asc_nulls_last(), "txn_id")
    return write_bucketed_snapshot(ordered, ledger, new_run_id(), "txn_id", buckets)


def run_months(spark: SparkSession, ledger: str, lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Update the ledger folder with one run per month of settlement files, and
    report what each run added and replaced.

    The batches of all months are built together and written once, a folder per
    month, so that each run reads its own month only.  The driver holds one
    report row per month.
    """
    batches = monthly_batches(lines, merchants)
    by_month = new_work_dir(spark, "monthly_batches")
    batches.write.partitionBy("run").parquet(by_month)
    batches = spark.read.schema(batches.schema).parquet(by_month)
    sizes = batches.groupBy("run").agg(F.count(F.lit(1)), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")).collect()
    stored = read_latest_snapshot(spark, ledger)
    rows_before = stored.count()
    buckets = max(spark.sparkContext.defaultParallelism, (rows_before + sum(s[1] for s in sizes)) // ROWS_PER_BUCKET)
    stored = stored.repartition(buckets, "txn_id")
    report = []
    for run, size, amount in sorted(sizes):
        stored = update_ledger(ledger, stored, batches.filter(F.col("run") == run), buckets)
        rows = stored.count()
        # Batch and ledger hold each id once, so the ledger grows by exactly the new ids.
        added = rows - rows_before
        report.append((run[1:] or None, size, amount, added, size - added, rows))
        rows_before = rows
    return spark.createDataFrame(report, RUN_REPORT)


def build_portal_ledger(exports: DataFrame, merchants: DataFrame, history: DataFrame) -> DataFrame:
    """Merge approved portal sales into the stored ledger, stored rows staying,
    and fill missing names of both from the registry.

    A sale exported in several files counts once, from the first file by name.
    ``merchants`` and ``history`` carry their stored order.
    """
    sales = first_per_key(approved_only(exports), ["sale_id"], ["source_file"], keep_order=True)
    batch, stored = [rows.withColumn("tax_id", normalize_tax_id("tax_id")) for rows in (canonical_portal(sales), stored_once(history))]
    enriched = enrich_merchants(batch, registry_by_tax_id(merchants))
    return backfill_names(merge_ledger(stored, enriched, "history_wins"), merchants).select(*LEDGER_COLUMNS)


# Runnable jobs over a folder of tables.

def ledger_monthly_runs(spark: SparkSession, root: str) -> DataFrame:
    """Start a ledger from the stored one and update it month by month."""
    ledger = new_work_dir(spark, "monthly_ledger")
    write_snapshot(stored_once(read_table(spark, root, "ledger_history", stored_order=True)), ledger, new_run_id())
    return run_months(spark, ledger, lines_table(spark, root), read_table(spark, root, "merchants", stored_order=True))


def portal_ledger(spark: SparkSession, root: str, exports: str) -> DataFrame:
    """Build the ledger from the portal export files in folder ``exports`` and write it as a new snapshot."""
    merged = build_portal_ledger(scan_portal_exports(spark, exports), read_table(spark, root, "merchants", stored_order=True),
                                 read_table(spark, root, "ledger_history", stored_order=True))
    out = new_work_dir(spark, "portal_ledger")
    write_snapshot(publish_order(merged), out, new_run_id())
    return read_latest_snapshot(spark, out)
