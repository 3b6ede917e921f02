"""Checking settlement records before they are booked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.codes import METHOD_CODES, decode_brand
from cardledger.plans.settlement import lines_table
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import write_snapshot
from cardledger.sources.settlement import detail_fields, settlement_records

NO_BRAND = "00"
# Fields that must have a readable value.
READABLE = ("txn_id", "date", "gross", "admin_fee", "net", "posting_date")


def checked_records(lines: DataFrame) -> DataFrame:
    """Every settlement record in its detailed form, with its ``line`` and the ``reasons`` against it.

    A record fails for each value that can't be read, for a tax id without
    digits other than 0, and for a method or brand code that no table knows.
    """
    records = settlement_records(lines.withColumn("_line", F.col("line")))
    brand = F.col("brand_code")
    known_brand = (brand == NO_BRAND) | (decode_brand(brand) != brand)  # an unknown code is decoded to itself
    known = records.select(*detail_fields(), F.col("_line").alias("line"), F.col("method_code").isin(*METHOD_CODES).alias("_method"), known_brand.alias("_brand"))
    faults = {c: F.col(c).isNull() for c in READABLE} | {
        "tax_id": ~F.coalesce(F.col("tax_id"), F.lit("")).rlike("[1-9]"), "method": ~F.coalesce("_method", F.lit(False)), "brand": ~F.coalesce("_brand", F.lit(False))}
    reasons = F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))
    return known.withColumn("reasons", reasons).drop("_method", "_brand")


def check_settlement(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the accepted records under ``out/accepted=true``, the others with their reasons
    under ``out/accepted=false``, and both counts per file under ``out_counts``; return the rejected ones."""
    checked_records(lines).withColumn("accepted", F.size("reasons") == 0).write.partitionBy("accepted").mode("errorifexists").parquet(out)
    written = spark.read.parquet(out)
    counts = written.groupBy("source_file").agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    write_snapshot(counts, f"{out}_counts", new_run_id())
    return written.filter("not accepted").select("source_file", "line_no", "txn_id", "reasons", "line")


def settlement_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settlement records that can't be booked, and why."""
    return check_settlement(spark, lines_table(spark, root), out or new_work_dir(spark, "settlement_check"))
