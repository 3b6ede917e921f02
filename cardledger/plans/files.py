"""File-level jobs over bucket listings (``side``, ``key``, ``size``,
``modified``, ``filename``): pending files, the waiting-file manifest and a
copy plan between the landing and processed folders.  Nothing is moved."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import persist_table, write_snapshot
from cardledger.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE = "source"
TARGET = "target"
EXCLUDED_PREFIX = "leia-me"


def stem(col: str = "filename") -> F.Column:
    """File name without its last extension."""
    return F.regexp_replace(F.col(col), r"\.[^.]*$", "")


def is_txt(col: str = "filename") -> F.Column:
    return F.lower(F.col(col)).endswith(".txt")


def build_pending_files(listing: DataFrame) -> DataFrame:
    """Landing ``.txt`` files (extension in any case) whose stem has no
    output in the processed folder, whatever its extension."""
    inputs = listing.filter((F.col("side") == SOURCE) & is_txt()).select("key", "filename", stem().alias("_stem"))
    done = listing.filter(F.col("side") == TARGET).select(stem().alias("_stem")).distinct()
    return inputs.join(done, "_stem", "left_anti").select("key", "filename").distinct()


def build_file_manifest(listing: DataFrame, exclude_prefix: str = EXCLUDED_PREFIX) -> DataFrame:
    """Settlement files waiting in the landing folder, newest first."""
    waiting = listing.filter((F.col("side") == SOURCE) & is_txt()
                             & ~F.col("filename").startswith(exclude_prefix))
    return waiting.select("key", "filename", "size", "modified").distinct() \
        .orderBy(F.desc("modified"), F.asc("key"))


def build_file_sync_plan(listing: DataFrame, counts: Observation) -> DataFrame:
    """For each landing file: ``copy`` when the processed copy is missing or
    older, else ``skip``; ``size_mismatch`` when a copy exists with another
    size.  ``counts`` gets the files per action and the size mismatches once the
    plan has run."""
    sources = listing.filter(F.col("side") == SOURCE).select("key", "filename", "size", "modified").distinct()
    targets = listing.filter(F.col("side") == TARGET).groupBy("filename").agg(
        F.max(F.struct("modified", "size")).alias("_t"))
    joined = sources.join(targets, "filename", "left")
    t_mod, t_size = F.col("_t.modified"), F.col("_t.size")
    has = F.col("_t").isNotNull()
    plan = joined.select(
        "key", "filename",
        F.when(~has | (t_mod < F.col("modified")), F.lit("copy")).otherwise(F.lit("skip")).alias("action"),
        (has & (t_size != F.col("size"))).alias("size_mismatch"),
        t_size.alias("target_size"),
        t_mod.alias("target_modified"),
    )
    return plan.observe(
        counts,
        F.count_if(F.col("action") == "copy").alias("copy"),
        F.count_if(F.col("action") == "skip").alias("skip"),
        F.count_if(F.col("size_mismatch")).alias("size_mismatch"),
    )


# Runnable jobs over a folder of tables.

def pending_files(spark: SparkSession, root: str) -> DataFrame:
    return build_pending_files(read_table(spark, root, "landing_files"))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return build_file_manifest(read_table(spark, root, "landing_files"))


def file_sync_plan(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The copy plan, written under ``out`` together with its counts, which are also logged."""
    out, counts = out or new_work_dir(spark, "file_sync"), Observation("file_sync")
    plan = persist_table(build_file_sync_plan(read_table(spark, root, "landing_files"), counts), f"{out}/plan")
    log.info("file sync: %(copy)s to copy, %(skip)s to skip, %(size_mismatch)s of another size", counts.get)
    write_snapshot(spark.createDataFrame([counts.get], "copy long, skip long, size_mismatch long"), f"{out}/counts", new_run_id())
    return plan
