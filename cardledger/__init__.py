"""cardledger: card-payment back-office analytics on Apache Spark.

The package turns acquirer settlement files, portal sales exports, a merchant
registry, saved portal pages and stored sheets into clean DataFrames: a
de-duplicated transaction ledger, merchant-by-day volume matrices, sales
reports, terminal reconciliations and data-quality profiles.

Layout:

* ``functions``  column expressions (tax ids, amounts, dates, codes, text).
* ``sources``    readers for the raw inputs and the stored tables.
* ``sinks``      writers: replaced tables, appends, snapshots, per-key outputs.
* ``operators``  DataFrame-to-DataFrame building blocks (dedupe, joins,
  aggregates, windows, reshaping, merges into history).
* ``plans``      end-to-end jobs, each also runnable as ``job(spark, root)``
  over a folder of Parquet tables.
* ``streaming``  Structured Streaming versions of the settlement ingest.
"""

__version__ = "0.1.0"
