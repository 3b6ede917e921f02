"""Repeated runs over a folder of raw settlement files.

A run lists the folder, leaves out the files that an earlier run processed and
writes one output for each of the others that holds records.  Which files are
done is known from those outputs alone, so a run that stops midway is simply
repeated, and a file without records is read again next time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.dedupe import first_per_key
from cardledger.operators.joins import materialize
from cardledger.schemas import TRANSACTION_COLUMNS
from cardledger.session import new_run_id
from cardledger.sinks import read_by_key, write_by_key
from cardledger.sources.portal import folder_manifest
from cardledger.sources.settlement import scan_settlement_files, settlement_transaction_records

RECORDS = ("date date, brand string, amount decimal(18,2), tax_id string, name string, method string, instalments int, "
           "txn_id string, line_no int, source_file string, version string")
ACTION_COLUMNS = ("action", "source_file", "files", "size", "records", "added")


def stored_records(spark: SparkSession, store: str) -> DataFrame:
    """Every record of the processed files."""
    return read_by_key(spark, store, schema=RECORDS).drop("version")


def merged_transactions(spark: SparkSession, store: str) -> DataFrame:
    """One transaction per id over all processed files: its first record by file name and line."""
    return first_per_key(stored_records(spark, store), ["txn_id"], ["source_file", "line_no"]).select(*TRANSACTION_COLUMNS)


def run_folder(spark: SparkSession, landing: str, store: str) -> DataFrame:
    """Process the new ``.txt`` files of ``landing`` and report what became of each file.

    ``action`` is ``skipped`` for files done before, ``processed``, or ``empty``
    for files without records.  ``added`` counts the transaction ids that no
    file processed before it holds, files going in name order; a missing id is
    one id.  Rows without ``source_file`` hold the sums of each action.
    """
    known = materialize(stored_records(spark, store).select("txn_id", "source_file").distinct())
    files = folder_manifest(spark, landing).select(F.col("filename").alias("source_file"), "key", "size")
    done = known.select("source_file", F.lit(True).alias("done")).distinct()
    files = materialize(files.join(done, "source_file", "left"))
    # Spark is told which files to read, as it would list them itself.
    new = [r["key"] for r in files.filter("done is null").select("key").collect()]
    if new:
        records = settlement_transaction_records(scan_settlement_files(spark, new))
        write_by_key(records, store, "source_file", new_run_id())
    read = stored_records(spark, store).join(done, "source_file", "left_anti")
    counts = read.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"))
    ids = read.groupBy("txn_id").agg(F.min("source_file").alias("source_file"))
    old = known.select(F.col("txn_id").alias("_id")).distinct()
    added = ids.join(old, ids["txn_id"].eqNullSafe(old["_id"]), "left_anti").groupBy("source_file").agg(F.count(F.lit(1)).alias("added"))
    report = files.join(counts, "source_file", "left").join(added, "source_file", "left").select(
        F.when(F.col("done"), "skipped").when(F.col("records") > 0, "processed").otherwise("empty").alias("action"), "source_file",
        F.lit(1).cast("long").alias("files"), "size", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("records", "added")])
    report = materialize(report)
    sums = report.groupBy("action").agg(*[F.sum(c).alias(c) for c in ACTION_COLUMNS[2:]]).withColumn("source_file", F.lit(None).cast("string"))
    return report.select(*ACTION_COLUMNS).unionByName(sums)
