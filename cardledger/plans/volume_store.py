"""Daily merchant volume kept by day between runs.

The store has one output per day.  A run replaces the days its batch holds and
writes nothing else; every other day stays where an earlier run put it.  Each
run also writes by how much it changed the merchants of those days, so a
merchant's total is the sum of a few changes and not of all its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.volume import batch_volume, distinct_days, stored_volume
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import completed_runs, persist_table, read_by_key, write_by_key, write_snapshot
from cardledger.sinks.files import KEYS
from cardledger.sources.tables import read_table

CELLS = "tax_id string, amount decimal(18,2), date date, version string"
# Folder of the changes in merchants' totals, and of the log of replaced days.
CHANGES, LOG = "_changes", "_log"
ZERO = "cast(0 as decimal(28,2))"


def current_volume(spark: SparkSession, store: str) -> DataFrame:
    """``(tax_id, date, amount)``: the stored cells, one per merchant and day."""
    return read_by_key(spark, store, schema=CELLS).select("tax_id", "date", "amount")


def _completed(spark: SparkSession, store: str, folder: str, schema: str) -> DataFrame:
    """What the completed runs wrote into ``folder``; an interrupted run's part does not count."""
    runs = completed_runs(spark, f"{store}/{KEYS}")
    return spark.read.schema(schema).parquet(*[f"{store}/{folder}/run_id={r}" for r in runs]) if runs else spark.createDataFrame([], schema)


def merchant_volume(spark: SparkSession, store: str) -> DataFrame:
    """``(tax_id, total, active_days)`` of every merchant, from the runs' changes."""
    changes = _completed(spark, store, CHANGES, "tax_id string, total decimal(28,2), active_days long")
    return changes.groupBy("tax_id").agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("active_days").cast("int").alias("active_days"))


def replaced_days(spark: SparkSession, store: str) -> DataFrame:
    """Every day that a run wrote, with the day's sum and merchants before and after."""
    return _completed(spark, store, LOG, "run string, date date, old_amount decimal(28,2), new_amount decimal(28,2), old_merchants long, new_merchants long")


def replace_days(spark: SparkSession, store: str, batch: DataFrame, run: str | None = None) -> None:
    """Replace each day of ``batch`` for all merchants; other days are neither read nor written.

    ``batch`` has one row per merchant and day.  ``run`` names the run in
    :func:`replaced_days`.  Repeating a run changes nothing.  A run that stops
    midway leaves the store as it was.
    """
    run_id = new_run_id()
    new = persist_table(batch.filter("tax_id is not null and date is not null").select("tax_id", "date", "amount"), new_work_dir(spark, "volume_batch"))
    days = distinct_days(new)
    old = current_volume(spark, store).filter(F.col("date").isin(days))
    both = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    both = persist_table(both, new_work_dir(spark, "volume_replaced"))

    def total(side: bool) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("new") == side, F.col("amount"))), F.expr(ZERO)).cast("decimal(28,2)")

    def active(side: bool) -> F.Column:
        return F.count_if((F.col("new") == side) & (F.col("amount") > 0))

    changes = both.groupBy("tax_id").agg((total(True) - total(False)).cast("decimal(28,2)").alias("total"), (active(True) - active(False)).alias("active_days"))
    write_snapshot(changes.filter("total != 0 or active_days != 0"), f"{store}/{CHANGES}", run_id)
    log = both.groupBy("date").agg(total(False).alias("old_amount"), total(True).alias("new_amount"), active(False).alias("old_merchants"), active(True).alias("new_merchants"))
    write_snapshot(log.withColumn("run", F.lit(run).cast("string")), f"{store}/{LOG}", run_id)
    write_by_key(new, store, "date", run_id, cluster=True, spread=["tax_id"])


def start_store(spark: SparkSession, store: str, cells: DataFrame) -> None:
    """Fill a new store with ``cells``; a store that has had a run is left alone."""
    if not completed_runs(spark, f"{store}/{KEYS}"):
        replace_days(spark, store, cells.groupBy("tax_id", "date").agg(F.max("amount").alias("amount")), "start")


# Runnable jobs over a folder of tables.

def run_periods(spark: SparkSession, store: str, sales: DataFrame) -> list[str]:
    """One run for each period of the exports, in order, those without a period first; returns the runs' names.

    The sales are sorted into their periods once, so each run reads its own only.
    """
    period = F.try_to_date(F.regexp_extract("source_file", r"([0-9]{2}-[0-9]{2}-[0-9]{4})[.][^.]*$", 1), "dd-MM-yyyy")
    folder = new_work_dir(spark, "volume_periods")
    write_by_key(sales.withColumn("period", period), folder, "period", new_run_id())
    exports = spark.read.schema(sales.schema.add("period", "date")).parquet(folder)
    periods = [r["period"] for r in exports.select("period").distinct().orderBy(F.col("period").asc_nulls_first()).collect()]  # one row per export period
    for p in periods:
        batch = batch_volume(exports.filter(F.col("period").eqNullSafe(F.lit(p))).drop("period"))
        replace_days(spark, store, batch, str(p or ""))
    return [str(p or "") for p in periods]


def volume_period_runs(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the stored volume up to date, one run per export period, and report what every run restated.

    ``store`` is a folder to go on from; a new one starts with the stored sheet.
    """
    store = store or new_work_dir(spark, "volume_store")
    start_store(spark, store, stored_volume(read_table(spark, root, "volume_history")))
    run_periods(spark, store, read_table(spark, root, "portal_sales"))
    return replaced_days(spark, store).filter("run != 'start'").select(
        F.try_to_date("run", "yyyy-MM-dd").alias("period"), "date", "old_amount", "new_amount", "old_merchants", "new_merchants")
