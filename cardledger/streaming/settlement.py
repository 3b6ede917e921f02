"""Structured Streaming over a landing folder of settlement files.

Each new file is processed once: the file source records every processed
file name in the query's checkpoint, so a rerun with no new file does
nothing and a file whose name was already seen is ignored even if its
content changed.  ``trigger(availableNow=True)`` processes what has landed
and stops, which is how a scheduled job runs it.

Files are read as text split across tasks and their lines are numbered
inside each micro-batch.  The de-duplicating streams keep their state in the
output tables, not in streaming state: which ids are stored is read from the table itself, so the
state does not grow inside the stream and no watermark is needed (an
old-dated record is always accepted).  Each micro-batch writes its own
output folder under ``batch_id=<n>``; a batch whose output is already
complete is skipped, so replaying a batch after a failure is harmless.

After some batches the stored rows are merged into a base, and later batches
are filed under it.  Reading takes the latest base and the few batches after
it, however many there have been.  The base of the unique transactions is kept
in buckets by id, so a batch looks up its ids in their buckets only.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.codes import rename_pix
from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.operators.dedupe import first_per_key, last_per_key
from cardledger.operators.history import union_tables
from cardledger.operators.joins import join_measured, materialize
from cardledger.operators.registry import enrich_merchants, registry_by_tax_id
from cardledger.schemas import LEDGER_COLUMNS, SETTLEMENT_DETAIL_COLUMNS, TRANSACTION_COLUMNS
from cardledger.sinks.files import SUCCESS, _fs
from cardledger.sources.settlement import (
    TXT_GLOB,
    number_lines,
    settlement_detail_records,
    settlement_transaction_records,
    text_lines,
)

BASE_BATCH = -1
# By default the file source ignores files a week older than the newest one,
# and forgets their names; settlement files may land late under an old date.
NO_AGE_LIMIT = "36500d"


def settlement_file_stream(spark: SparkSession, landing: str, glob: str = TXT_GLOB,
                           files_per_batch: int | None = None) -> DataFrame:
    """Lines of new settlement files, with the split they were read from.

    A file always arrives whole in one micro-batch; its lines are numbered
    inside the batch with :func:`number_lines`, so a large file is still read
    by many tasks.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", glob).option("maxFileAge", NO_AGE_LIMIT)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return text_lines(reader.load(landing))


DETAIL_DDL = (
    "source_file string, line_no int, record_type string, txn_id string, tax_id string, date date, "
    "time string, method string, brand string, gross decimal(18,2), admin_fee decimal(18,2), "
    "net decimal(18,2), instalments int, instalment_no int, posting_date date"
)


def _ingest_batch(spark: SparkSession, out: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, out, batch_id):
            return
        write_batch(settlement_detail_records(number_lines(batch, store=False)), out, batch_id)
    return handle


def run_settlement_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str) -> None:
    """Write every record of each new file.  A batch's output is complete on
    disk before the checkpoint marks the batch done, and a replayed batch
    whose output exists is skipped."""
    query = (settlement_file_stream(spark, landing).writeStream.foreachBatch(_ingest_batch(spark, out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_settlement_ingest(spark: SparkSession, out: str) -> DataFrame:
    """Every record the ingest stream committed."""
    return read_batches(spark, out, DETAIL_DDL).select(*SETTLEMENT_DETAIL_COLUMNS)  # this stream only appends and has no base


# Batch-keyed outputs.

# The base before the first merge, and how many batches are filed under a base before the next one.
NO_BASE = -2
BATCHES_PER_BASE = 20


def latest_base(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """The greatest batch that a completed base includes, and the base's folder."""
    fs, p = _fs(spark, out)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/base=*/attempt=*/{SUCCESS}")
    bases = [m.getPath().getParent() for m in fs.globStatus(pattern) or []]
    return max(((int(b.getParent().getName()[len("base="):]), b.toString()) for b in bases), default=(NO_BASE, None))


def _attempts(spark: SparkSession, out: str, base: int) -> dict[int, str]:
    """The completed output folder of each batch after ``base`` (the first one completed)."""
    fs, _ = _fs(spark, out)
    done: dict[int, str] = {}
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/after={base}/batch_id=*/attempt=*/{SUCCESS}")
    markers = sorted((m.getModificationTime(), m.getPath().getParent().toString(), m.getPath().getParent())
                     for m in fs.globStatus(pattern) or [])
    for _, name, path in markers:
        batch = int(path.getParent().getName()[len("batch_id="):])
        done.setdefault(batch, name)
    return done


def batch_done(spark: SparkSession, out: str, batch_id: int) -> bool:
    base, _ = latest_base(spark, out)
    return batch_id <= base or batch_id in _attempts(spark, out, base)


def write_batch(df: DataFrame, out: str, batch_id: int, folders: str | None = None) -> None:
    """Write one batch's rows to a fresh attempt folder of that batch, with a folder in it for each value of column ``folders``."""
    base, _ = latest_base(spark=df.sparkSession, out=out)
    writer = df.withColumn("folder", F.col(folders)).hint("rebalance", F.col("folder")).write.partitionBy("folder") if folders else df.write
    writer.mode("errorifexists").parquet(f"{out.rstrip('/')}/after={base}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_base(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows merged into the latest base; none before the first merge."""
    _, path = latest_base(spark, out)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows of every completed batch after the latest base, with the batch id.

    One scan over the chosen attempt folders and all folders in them;
    ``batch_id`` comes from their names, so the plan stays the same size as
    batches accumulate.
    """
    base, _ = latest_base(spark, out)
    attempts = _attempts(spark, out, base)
    if not attempts:
        return spark.createDataFrame([], schema + ", batch_id int")
    paths = [path for _, path in sorted(attempts.items())]
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    return df.select("*", F.regexp_extract("_metadata.file_path", r".*/batch_id=(-?[0-9]+)/", 1).cast("int").alias("batch_id"))


def merge_batches(spark: SparkSession, out: str, current: Callable[[], DataFrame], every: int, buckets: str | None = None) -> None:
    """Write ``current()``, the stored rows as of now, as the new base once ``every`` batches have come after the last one.

    A merge that stops midway is not seen, and the next batch tries again.
    Earlier bases and batches stay for readers that still use them.  With
    ``buckets``, the base has a folder for each value of that column.
    """
    base, _ = latest_base(spark, out)
    attempts = _attempts(spark, out, base)
    if len(attempts) < every:
        return
    rows = current()
    writer = (rows.repartition(buckets).write.partitionBy(buckets) if buckets else rows.write).mode("errorifexists")
    writer.parquet(f"{out.rstrip('/')}/base={max(attempts)}/attempt={uuid.uuid4().hex}")


# Unique transactions across runs.

TRANSACTION_DDL = (
    "date date, brand string, amount decimal(18,2), tax_id string, name string, method string, "
    "instalments int, txn_id string"
)


# Folders that the base's ids are spread over.
ID_BUCKETS = 256
BUCKETED_DDL = TRANSACTION_DDL + ", bucket int"


def id_bucket(txn_id: str = "txn_id") -> F.Column:
    return F.pmod(F.xxhash64(txn_id), F.lit(ID_BUCKETS)).cast("int")


def stored_ids(spark: SparkSession, out: str, ids: DataFrame) -> DataFrame:
    """Those of ``ids`` (column ``_id``) that are stored already.

    Of the base only the buckets of these ids are read: one number per bucket
    passes through the driver, so at most ``ID_BUCKETS``.
    """
    buckets = [r[0] for r in ids.select(id_bucket("_id")).distinct().collect()]
    base = read_base(spark, out, BUCKETED_DDL).filter(F.col("bucket").isin(buckets)).select("txn_id")
    stored = base.unionByName(read_batches(spark, out, TRANSACTION_DDL).select("txn_id"))
    return join_measured(stored, ids, stored["txn_id"].eqNullSafe(ids["_id"]), "left_semi")


def _unique_batch(spark: SparkSession, out: str, batches_per_base: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, out, batch_id):
            return
        merge_batches(spark, out, lambda: read_unique_transactions(spark, out).withColumn("bucket", id_bucket()), batches_per_base, "bucket")
        records = settlement_transaction_records(number_lines(batch, store=False))
        first = materialize(first_per_key(records, ["txn_id"], ["source_file", "line_no"])
                            .select(*TRANSACTION_COLUMNS))
        seen = stored_ids(spark, out, first.select(F.col("txn_id").alias("_id")))
        new = first.join(seen, first["txn_id"].eqNullSafe(seen["txn_id"]), "left_anti")
        write_batch(new, out, batch_id)
    return handle


def run_unique_transactions(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None, batches_per_base: int = BATCHES_PER_BASE) -> None:
    """Keep one canonical transaction per id across every run: an id already
    stored keeps its row; a new id enters with its first record."""
    lines = settlement_file_stream(spark, landing, files_per_batch=files_per_batch)
    query = (lines.writeStream.foreachBatch(_unique_batch(spark, out, batches_per_base))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_unique_transactions(spark: SparkSession, out: str) -> DataFrame:
    parts = read_base(spark, out, TRANSACTION_DDL), read_batches(spark, out, TRANSACTION_DDL)
    return union_tables([p.select(*TRANSACTION_COLUMNS) for p in parts])


# Ledger kept current by the stream.

LEDGER_DDL = (
    "tax_id string, amount decimal(18,2), date date, method string, instalments int, brand string, "
    "name string, state string, trade_name string, activity string, cep string, phone string, "
    "email string, city string, street string, merchant_status string, bank string, "
    "bank_branch string, account_dv string, account_type string, txn_id string"
)


def start_ledger(spark: SparkSession, typed_history: DataFrame, out: str) -> None:
    """Store the typed history as the ledger's base batch (once)."""
    if not batch_done(spark, out, BASE_BATCH):
        write_batch(typed_history.select(*LEDGER_COLUMNS), out, BASE_BATCH)


def _ledger_batch(spark: SparkSession, registry: DataFrame, out: str, batches_per_base: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_done(spark, out, batch_id):
            return
        merge_batches(spark, out, lambda: _current_rows(spark, out), batches_per_base)
        records = settlement_transaction_records(number_lines(batch, store=False))
        # Each file is reduced and stored by itself, however many arrive at once.
        first = first_per_key(records, ["source_file", "txn_id"], ["line_no"]).select(*TRANSACTION_COLUMNS, "source_file")
        normalized = materialize(first.withColumn("tax_id", normalize_tax_id("tax_id", drop_leading_zeros=True)))
        # Only the registry rows of the batch's merchants take part in the
        # enrichment join: the batch's ids (measured, broadcast while small)
        # select them while the registry is scanned, so the registry is not
        # shuffled on every batch.
        ids = normalized.select(F.col("tax_id").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
        needed = join_measured(registry, ids, registry["tax_id"] == ids["_id"], "left_semi")
        write_batch(enrich_merchants(normalized, needed).select(*LEDGER_COLUMNS, "source_file"), out, batch_id, "source_file")
    return handle


def run_ledger_stream(spark: SparkSession, landing: str, merchants: DataFrame, out: str,
                      checkpoint: str, files_per_batch: int | None = None, batches_per_base: int = BATCHES_PER_BASE) -> None:
    """Enrich each arriving file and store it as a delta of its own.

    All files that have landed are worked through together, so the time grows
    with their rows and not with their number; the greatest file name wins.
    The registry is reduced to one row per id once per run, not once per
    batch.
    """
    registry = materialize(registry_by_tax_id(merchants))
    lines = settlement_file_stream(spark, landing, files_per_batch=files_per_batch)
    query = (lines.writeStream.foreachBatch(_ledger_batch(spark, registry, out, batches_per_base))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _current_rows(spark: SparkSession, out: str) -> DataFrame:
    """Per id the row of the latest batch and its greatest file name, else that of the base.

    The base holds an id once, so only the batches after it are grouped, and
    its rows are kept unless one of those batches replaced them.
    """
    batches = read_batches(spark, out, LEDGER_DDL + ", source_file string")
    latest = last_per_key(batches, ["txn_id"], ["batch_id", "source_file"]).select(*LEDGER_COLUMNS)
    base = read_base(spark, out, LEDGER_DDL)
    ids = materialize(batches.select(F.col("txn_id").alias("_id")).distinct())
    return join_measured(base, ids, base["txn_id"].eqNullSafe(ids["_id"]), "left_anti").select(*LEDGER_COLUMNS).unionByName(latest)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """The current ledger: per id, the row of the latest batch (the stored
    history counts as the earliest), with ``Não se aplica`` shown as Pix."""
    return _current_rows(spark, out).withColumn("method", rename_pix("method"))
