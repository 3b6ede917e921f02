"""Writers for the job outputs, on plain files (Parquet or CSV).

Nothing here deletes or overwrites: a replaced table is a new snapshot under
``run_id=<id>``, and readers take the greatest run id whose write completed
(its ``_SUCCESS`` marker exists).  A reader therefore never sees a half
written table, a table being read is never overwritten, and earlier
snapshots stay available.  Per-key outputs follow the same rule per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"
# Folder, beside the outputs, of the table that says which run wrote which keys.
KEYS = "_keys"

CSV_OPTIONS = {"header": "true", "encoding": "UTF-8", "nullValue": "", "emptyValue": ""}


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    return w.options(**opts)


def _reader(spark: SparkSession, fmt: str, schema, options: dict | None):
    r = spark.read.format(fmt)
    opts = dict(CSV_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    r = r.options(**opts)
    return r.schema(schema) if schema is not None else r


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_snapshot(df: DataFrame, path: str, run_id: str, fmt: str = "parquet",
                   options: dict | None = None, partition_by: Sequence[str] = ()) -> str:
    """Write a new copy of a table under ``run_id=<run_id>``; earlier copies stay."""
    target = f"{path.rstrip('/')}/run_id={run_id}"
    w = _writer(df, fmt, options).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(target)
    return target


def write_bucketed_snapshot(df: DataFrame, path: str, run_id: str, key: str, buckets: int) -> DataFrame:
    """Write a snapshot whose files are bucketed by ``key`` and return it.

    Spark knows the buckets of the returned table, so a join on ``key`` with rows
    in as many partitions by ``key`` does not shuffle it again.  Any other reader
    finds an ordinary snapshot.
    """
    spark, table = df.sparkSession, f"snapshot_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", f"{path.rstrip('/')}/run_id={run_id}").saveAsTable(table)
    written = spark.table(table)
    # The name was only needed to declare the buckets; the files of a table with a path of its own stay.
    spark.sql(f"DROP TABLE {table}")
    return written


def completed_runs(spark: SparkSession, path: str) -> list[str]:
    """Run ids under ``path`` whose write completed, in ascending order."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run_id="):
            marker = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)
            if fs.exists(marker):
                runs.append(name[len("run_id="):])
    return sorted(runs)


def read_latest_snapshot(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                         options: dict | None = None, with_run_id: bool = False) -> DataFrame:
    """The snapshot with the greatest completed run id."""
    runs = completed_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no completed snapshot under {path}")
    df = _reader(spark, fmt, schema, options).load(f"{path.rstrip('/')}/run_id={runs[-1]}")
    if with_run_id:
        from pyspark.sql import functions as F

        df = df.select(F.lit(runs[-1]).alias("run_id"), "*")
    return df


def replace_table(df: DataFrame, path: str, run_id: str, fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Make ``df`` the current version of the table at ``path``."""
    return write_snapshot(df, path, run_id, fmt, options)


read_current = read_latest_snapshot


def append_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows, creating the table if it is absent; no de-duplication."""
    _writer(df, fmt, options).mode("append").save(path)


def write_by_key(df: DataFrame, path: str, key: str, run_id: str, fmt: str = "parquet",
                 options: dict | None = None, cluster: bool = False, spread: Sequence[str] = ()) -> None:
    """One output per value of ``key``, versioned by ``run_id``.

    Writing a key again makes the new version current for that key only; a
    key with no rows writes nothing.  Each task writes one file per key it
    holds, so when a key's rows are already together in the input (the
    lines of one settlement file) no shuffle is needed.  With ``cluster``
    the rows are first range-partitioned on the key (and ``spread``
    columns), for keys whose rows are scattered: each output then comes from
    few tasks, while a key holding many rows is still split over several.

    The run's keys go into a table of their own once all outputs are there.
    That table says which version of a key is current.
    """
    from pyspark.sql import functions as F

    spark, target = df.sparkSession, f"{path.rstrip('/')}/version={run_id}"
    staged = df
    if cluster:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in spread])
    _writer(staged, fmt, options).partitionBy(key).mode("errorifexists").save(target)
    # Reads the folders' names only.  The type is given: a key of digits must stay text.
    keys = spark.read.format(fmt).options(**(options or {})).schema(df.schema).load(target).select(key).distinct()
    write_snapshot(keys.withColumn("version", F.lit(run_id)), f"{path.rstrip('/')}/{KEYS}", run_id)


def current_keys(spark: SparkSession, path: str) -> DataFrame | None:
    """Each key under ``path`` with its latest version whose run completed; None before the first run."""
    from pyspark.sql import functions as F

    runs = completed_runs(spark, f"{path.rstrip('/')}/{KEYS}")
    if not runs:
        return None
    written = spark.read.parquet(*[f"{path.rstrip('/')}/{KEYS}/run_id={r}" for r in runs])
    return written.groupBy(written.columns[0]).agg(F.max("version").alias("version"))


def read_by_key(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
                options: dict | None = None) -> DataFrame:
    """The current output of every key, with the key and version columns.

    The current versions are found by a join, so no list of keys passes
    through the driver; a filter on the key reads the folders of those keys only.
    """
    from cardledger.operators.joins import join_measured

    keys = current_keys(spark, path)
    if keys is None:
        if schema is None:
            raise FileNotFoundError(f"no output under {path}")
        return spark.createDataFrame([], schema)
    rows = _reader(spark, fmt, schema, options).load(path)
    own = keys.toDF("_key", "_version")
    return join_measured(rows, own, (rows["version"] == own["_version"]) & rows[keys.columns[0]].eqNullSafe(own["_key"]), "left_semi")


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and continue from the written copy.

    Used where a result feeds several outputs, so it is computed once, and to
    cut a long lineage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
