"""Acquirer settlement files: fixed-width text, one record per line.

Two entry points give the same ``(source_file, line_no, line)`` shape:

* :func:`scan_settlement_files` reads a landing folder of raw ``.txt`` files
  (extension in any case) split across tasks like any text, and numbers the
  lines exactly with :func:`number_lines`, so no file has to fit in a task.
* a stored table of lines with the same three columns.

:func:`settlement_records` then keeps record types 1 and 5 and slices the
fields in one ``select`` of ``substring`` calls; Catalyst prunes the fields a
job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.amounts import parse_cents
from cardledger.functions.codes import decode_brand, decode_method
from cardledger.functions.dates import hhmmss, parse_compact
from cardledger.functions.text import digits_int
from cardledger.operators.joins import join_measured, materialize
from cardledger.schemas import RECORD_TYPES, SETTLEMENT_DETAIL_COLUMNS, SETTLEMENT_LAYOUT
from cardledger.session import new_work_dir
from cardledger.sinks.files import persist_table

TXT_GLOB = "*.[tT][xX][tT]"


def decoded_file_name(col="_metadata.file_name"):
    """The scan reports names URL-encoded but leaves ``+`` alone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def text_lines(reader_df: DataFrame) -> DataFrame:
    """Rows of a text scan with the columns a line numbering needs: the
    decoded file name, the start of the split the line was read from, and
    the line."""
    return reader_df.select(
        decoded_file_name().alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, store: bool = True) -> DataFrame:
    """Exact 1-based line numbers for a text scan split across tasks.

    A split is read by one task in order, so within it
    ``monotonically_increasing_id`` is consecutive; a small table with one
    row per split gives each split's first id and line count, and a running
    sum over a file's splits gives its offset.  A file of any size is thus
    numbered without passing through one task.

    The per-split table grows with the input (one row per split), so it is
    materialised, measured and broadcast only under a size limit: below it
    the lines are not shuffled at all; above it the join is an ordinary one.

    A batch scan may be split differently each time it runs, because the
    splits of a small input depend on the executors present.  The lines are
    therefore written once with their ids, and both sides of the join read
    that copy.  A stream's batch keeps its splits and needs no copy
    (``store=False``).  A line that finds no offset fails the job.
    """
    seq = lines.withColumn("_seq", F.monotonically_increasing_id())
    if store:
        seq = persist_table(seq, new_work_dir(lines.sparkSession, "numbered_lines"))
    splits = seq.groupBy("source_file", "_block").agg(F.min("_seq").alias("_first"),
                                                      F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    numbered = join_measured(seq, offsets, ["source_file", "_block"], "left")
    offset = F.coalesce("_offset", F.raise_error(F.lit("a line has no offset: the scan was split anew")).cast("bigint"))
    line_no = (offset + F.col("_seq") - F.col("_first") + 1).cast("int")
    return numbered.select("source_file", line_no.alias("line_no"), "line")


def scan_settlement_files(spark: SparkSession, path: str | list[str], glob: str = TXT_GLOB) -> DataFrame:
    """``(source_file, line_no, line)`` for every line of every settlement file
    (extension in any case) under ``path``, a folder or a list of files; files
    are split across tasks like any text."""
    raw = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True).text(path)
    return number_lines(text_lines(raw))


def slice_fields(line_col: str = "line", fields=None):
    """``substring`` expressions for the layout's fields (all by default)."""
    wanted = set(fields) if fields else None
    line = F.col(line_col)
    return [
        F.substring(line, start, width).alias(name)
        for name, start, width in SETTLEMENT_LAYOUT
        if wanted is None or name in wanted
    ]


def settlement_records(lines: DataFrame) -> DataFrame:
    """Lines whose first character is a record type, sliced into the layout.

    A short line gives empty fields; the line's own columns are kept.
    """
    keep = [c for c in lines.columns if c != "line"]
    return lines.filter(F.substring("line", 1, 1).isin(*RECORD_TYPES)).select(*keep, *slice_fields())


def canonical_txn_id(col) -> F.Column:
    """Trimmed id without leading zeros; blank and all-zero ids are null."""
    c = F.regexp_replace(F.trim(F.col(col) if isinstance(col, str) else col), r"^0+", "")
    return F.when(c != "", c)


def detail_fields() -> list[F.Column]:
    """The columns of :func:`settlement_detail_records`, read from sliced records."""
    return [
        F.col("source_file"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("record_type"),
        canonical_txn_id("txn_id").alias("txn_id"),
        F.trim("tax_id").alias("tax_id"),
        parse_compact("txn_date").alias("date"),
        hhmmss("txn_time").alias("time"),
        decode_method("method_code").alias("method"),
        decode_brand("brand_code").alias("brand"),
        parse_cents("gross").alias("gross"),
        parse_cents("admin_fee").alias("admin_fee"),
        parse_cents("net").alias("net"),
        digits_int("instalments").alias("instalments"),
        digits_int("instalment_no").alias("instalment_no"),
        parse_compact("posting_date").alias("posting_date"),
    ]


def settlement_detail_records(lines: DataFrame) -> DataFrame:
    """Every record with its time, fees, net amount, instalment number and
    posting date, decoded and typed; nothing is de-duplicated."""
    return settlement_records(lines).select(*detail_fields()).select(*SETTLEMENT_DETAIL_COLUMNS)


def settlement_transaction_records(lines: DataFrame) -> DataFrame:
    """Records in the canonical transaction shape, at the gross amount and
    with no name, plus ``source_file`` and ``line_no`` for ordering."""
    r = settlement_records(lines)
    return r.select(
        parse_compact("txn_date").alias("date"),
        decode_brand("brand_code").alias("brand"),
        parse_cents("gross").alias("amount"),
        F.trim("tax_id").alias("tax_id"),
        F.lit(None).cast("string").alias("name"),
        decode_method("method_code").alias("method"),
        digits_int("instalments").alias("instalments"),
        canonical_txn_id("txn_id").alias("txn_id"),
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
    )
