"""Raw portal sales exports, scrape batches and folder listings.

Portal exports are ``;``-separated files with Portuguese headers and decimal
commas, named ``<tax id>_<trade name>_<dd-MM-yyyy>.csv``; the merchant
appears only in the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cardledger.operators.reshape import explode_parallel_arrays
from cardledger.schemas import PORTAL_COLUMNS, PORTAL_HEADERS, TERMINAL_FIELDS
from cardledger.sources.settlement import decoded_file_name

PORTAL_SCHEMA = StructType([StructField(h, StringType()) for h in PORTAL_HEADERS])
# Largest export, in bytes, that is read in one piece.
SMALL_EXPORT_BYTES = 1024 * 1024


def with_file_fields(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add the merchant's tax id and name taken from ``<id>_<name>_<date>.csv``."""
    parts = F.split(F.col(file_col), "_", 3)
    return df.withColumn("file_tax_id", parts.getItem(0)).withColumn("file_name", parts.getItem(1))


def _small_exports(files: DataFrame) -> DataFrame:
    """The rows of exports given as ``binaryFile`` rows, each file in one piece."""
    spark = files.sparkSession
    text = F.regexp_replace(F.col("content").cast("string"), "^\ufeff", "")
    filled = F.filter(F.split(text, "\r\n|\r|\n"), lambda line: line.rlike(r"[^\x00-\x20]"))
    lines = files.select(decoded_file_name().alias("source_file"), F.posexplode(filled).alias("no", "line"))
    # A header may differ in case only.  One field more than declared shows that it is too long.
    fields = ", ".join(f"_{i} string" for i in range(len(PORTAL_HEADERS) + 1))
    found, declared = [F.from_csv(F.lower(h), fields, {"sep": ";"}) for h in (F.col("line"), F.lit(";".join(PORTAL_HEADERS)))]
    fault = F.raise_error(F.concat(F.lit("not the header of a portal export: "), F.col("source_file"))).cast("boolean")
    # A scan has a task for every few small files; few tasks read them all.
    lines = lines.coalesce(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism))
    rows = lines.filter(F.when(F.col("no") > 0, True).when(found.eqNullSafe(declared), False).otherwise(fault))
    row = F.from_csv("line", ", ".join(f"{c} string" for c in PORTAL_COLUMNS), {"sep": ";"})
    return rows.select("source_file", row.alias("row")).select("source_file", "row.*")


def scan_portal_exports(spark: SparkSession, path: str, prefix: str | None = None) -> DataFrame:
    """All portal exports of a folder (optionally only names starting with
    ``prefix``) as text columns with English names plus ``source_file``.

    The header is checked against the declared one (``enforceSchema`` off),
    so a file with reordered columns fails instead of binding by position.

    Folders hold exports by the hundred thousand, most with a few rows, and
    Spark's CSV reader takes longer to begin a file than to read it.  It
    therefore reads only the large files, split across tasks; the small ones are
    read in one piece each, with the same rows.
    """
    glob = f"{prefix}*.csv" if prefix else "*.csv"
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    is_large = F.col("_metadata.file_size") > SMALL_EXPORT_BYTES
    rows = _small_exports(files.filter(~is_large))
    if not files.filter(is_large).select("path").isEmpty():  # decided by the listing; no file is read
        raw = (spark.read.options(sep=";", header="true", encoding="UTF-8", enforceSchema="false",
                                  pathGlobFilter=glob)
               .schema(PORTAL_SCHEMA).csv(path).filter(is_large))
        rows = rows.unionByName(raw.select(decoded_file_name().alias("source_file"),
                                           *[F.col(f"`{h}`").alias(c) for h, c in zip(PORTAL_HEADERS, PORTAL_COLUMNS)]))
    return with_file_fields(rows)


def scan_array_batches(spark: SparkSession, path: str, id_col: str = "batch_id") -> DataFrame:
    """Scrape batches saved as JSON objects of parallel arrays, one row per
    terminal; empty objects give no row."""
    schema = StructType([StructField(id_col, LongType())] +
                        [StructField(f, ArrayType(StringType())) for f in TERMINAL_FIELDS])
    batches = spark.read.schema(schema).option("multiLine", "true").json(path)
    return explode_parallel_arrays(batches, id_col, TERMINAL_FIELDS)


def folder_manifest(spark: SparkSession, path: str, suffix: str = ".txt", exclude_prefix: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """Files of a folder (key, name, size, modified time), newest first.

    ``binaryFile`` lists the files; the content column is never selected, so
    no file is read.  The suffix is matched in any case.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    out = files.select(F.col("path").alias("key"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("filename"),
                       F.col("length").alias("size"), F.col("modificationTime").cast("timestamp_ntz").alias("modified"))
    out = out.filter(F.lower("filename").endswith(suffix.lower()))
    if exclude_prefix:
        out = out.filter(~F.col("filename").startswith(exclude_prefix))
    return out.orderBy(F.desc("modified"), F.asc("key"))
