"""Reading the stored Parquet tables of a data folder.

A folder holds one ``<name>.parquet`` per table.  Where the order of the
stored rows carries meaning (the registry's first row per merchant, for
example) the reader exposes it as ``_file`` and ``_row``, taken from the
scan's own metadata, so no shuffle or sort is needed to recover it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COLUMNS = ("_file", "_row")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, stored_order: bool = False) -> DataFrame:
    """One table of the folder; with ``stored_order`` also its row position."""
    df = spark.read.parquet(table_path(root, name))
    if stored_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
    return df
