"""Portal sales export jobs: canonical transactions, de-duplicated unions,
weekday and method reports, per-merchant exports, download periods, volume
breakdowns and the daily volume calendar.

The input is a table of export rows as exported (all text), with the export
file name in ``source_file`` (``<tax id>_<trade name>_<dd-MM-yyyy>.csv``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.amounts import parse_brazilian
from cardledger.functions.codes import ACCEPTED_BRANDS, classify_method
from cardledger.functions.dates import parse_day_first
from cardledger.functions.formatting import plain_number
from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.functions.text import key_part, whole_number
from cardledger.operators import filters
from cardledger.operators.dedupe import distinct_rows, first_per_key
from cardledger.operators.joins import materialize
from cardledger.operators.registry import registry_by_tax_id
from cardledger.schemas import PORTAL_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from cardledger.session import new_run_id, new_work_dir
from cardledger.sinks import append_table
from cardledger.sinks.named_files import read_files_by_key, write_files_by_key
from cardledger.sources.tables import read_table

REPORT_CUTOFF = "2025-06-30"
CALENDAR = ("2025-01-01", "2025-06-30")
PERIOD_ORIGIN = "2025-01-01"
PERIOD_DAYS = 30

# Weekday names in Portuguese, Sunday first (``dayofweek`` gives 1 for Sunday).
WEEKDAYS_PT = (
    "domingo", "segunda-feira", "terça-feira", "quarta-feira", "quinta-feira", "sexta-feira", "sábado",
)


def file_tax_id(col: str = "source_file") -> F.Column:
    return F.split(F.col(col), "_").getItem(0)


def file_name_part(col: str = "source_file") -> F.Column:
    return F.split(F.col(col), "_").getItem(1)


def canonical_portal(sales: DataFrame, approved_only: bool = True, classify: bool = True) -> DataFrame:
    """Export rows in the canonical transaction shape.

    With ``approved_only`` only status ``Aprovada`` is kept (repeated sales
    stay); with ``classify`` the method becomes Crédito, Débito or Não se
    aplica, else the raw text is kept together with the status.
    """
    if approved_only:
        sales = filters.approved_only(sales)
    inst = F.col("instalments_text")
    out = sales.select(
        parse_day_first("date_time").alias("date"),
        F.col("brand"),
        parse_brazilian("amount_text").alias("amount"),
        file_tax_id().alias("tax_id"),
        file_name_part().alias("name"),
        (classify_method("method_text") if classify else F.col("method_text")).alias("method"),
        F.when(inst.isNull() | (F.trim(inst) == ""), F.lit(0)).otherwise(whole_number(inst)).alias("instalments"),
        F.col("sale_id").alias("txn_id"),
        F.col("status"),
    )
    return out.select(*TRANSACTION_COLUMNS) if classify else out


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Overlapping exports unioned, each sale kept once: one row per
    distinct normalised merchant id and the 14 export columns."""
    return distinct_rows(sales.select(
        normalize_tax_id(file_tax_id()).alias("merchant_tax_id"), *PORTAL_COLUMNS
    ))


def report_rows(sales: DataFrame, cutoff: str = REPORT_CUTOFF,
                key=("date_time", "method_text", "amount_text")) -> DataFrame:
    """Sales as the reports count them: repeated sales removed first (the
    first row by file, then sale id as a number), then approved sales with a
    date up to ``cutoff``.  Merchant and status are not in the key, so a
    declined row can hide an approved one."""
    ordered = sales.select(
        *key, F.col("source_file").alias("_o1"), F.col("sale_id").try_cast("decimal(38,0)").alias("_o2"),
        F.col("sale_id").alias("_o3"),
        *[c for c in ("status",) if c not in key],
    )
    kept = first_per_key(ordered, list(key), ["_o1", "_o2", "_o3"])
    kept = filters.approved_only(kept.select(*key, "status"))
    dated = kept.select(
        "*", parse_day_first("date_time").alias("date"), parse_brazilian("amount_text").alias("amount")
    )
    return dated.filter(F.col("date").isNotNull() & (F.col("date") <= F.lit(cutoff).cast("date")))


def weekday_label(col: str = "date") -> F.Column:
    labels = F.array(*[F.lit(x) for x in WEEKDAYS_PT])
    return F.element_at(labels, F.dayofweek(F.col(col)))


def build_weekday_report(sales: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    rows = report_rows(sales, cutoff)
    out = rows.groupBy("date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
        F.count(F.lit(1)).alias("sales"),
    )
    return out.select("date", weekday_label().alias("weekday"), "amount", "sales")


def build_method_mix(sales: DataFrame, cutoff: str = REPORT_CUTOFF) -> DataFrame:
    rows = report_rows(sales, cutoff)
    out = rows.groupBy(F.col("method_text").alias("method")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )
    return out.select(
        "method", "sales", "amount",
        F.concat(F.col("method"), F.lit(" ("), F.col("sales").cast("string"), F.lit(")")).alias("count_label"),
        F.concat(F.col("method"), F.lit(" (R$ "), plain_number("amount"), F.lit(")")).alias("amount_label"),
    )


def period_start(date_col: str = "date", origin: str = PERIOD_ORIGIN, days: int = PERIOD_DAYS) -> F.Column:
    o = F.lit(origin).cast("date")
    k = F.floor(F.datediff(F.col(date_col), o) / F.lit(days)).cast("int")
    return F.date_add(o, k * F.lit(days))


def export_rows(txns: DataFrame) -> DataFrame:
    """Transactions with their export key ``<id>_<name>_<dd-MM-yyyy>``."""
    key = F.concat(
        F.coalesce(key_part(normalize_tax_id("tax_id")), F.lit("")), F.lit("_"),
        F.coalesce(key_part("name"), F.lit("")), F.lit("_"),
        F.date_format(period_start(), "dd-MM-yyyy"),
    )
    return txns.filter(F.col("date").isNotNull()).withColumn("export_key", key)


def build_split_periods(sales: DataFrame, days: int = PERIOD_DAYS, overlap: bool = True) -> DataFrame:
    """Each merchant's sale date range cut into ``days``-day periods.

    With ``overlap`` (the portal's convention) a period ends on the day the
    next one starts; otherwise periods are disjoint.  A range with equal
    bounds gives no period.  Periods come from ``sequence`` per merchant, not
    from a join.
    """
    dated = sales.select(normalize_tax_id(file_tax_id()).alias("tax_id"),
                         parse_day_first("date_time").alias("date"))
    ranges = dated.filter(F.col("date").isNotNull()).groupBy("tax_id").agg(
        F.min("date").alias("lo"), F.max("date").alias("hi"))
    span = F.datediff("hi", "lo")
    n = F.ceil(span / F.lit(days)).cast("int")
    cut = ranges.filter(span > 0).select(
        "tax_id", "lo", "hi", F.posexplode(F.sequence(F.lit(0), n - 1)).alias("pos", "k"))
    start = F.date_add(F.col("lo"), F.col("k") * days)
    end = F.least(F.date_add(F.col("lo"), (F.col("k") + 1) * days - (0 if overlap else 1)), F.col("hi"))
    return cut.select("tax_id", (F.col("k") + 1).alias("period_no"), start.alias("start_date"),
                      end.alias("end_date"))


def build_merchants_without_sales(merchants: DataFrame, sales: DataFrame) -> DataFrame:
    roster = registry_by_tax_id(merchants).select("tax_id", "name")
    seen = sales.select(normalize_tax_id(file_tax_id()).alias("tax_id")).filter(F.col("tax_id").isNotNull()).distinct()
    return roster.join(seen, "tax_id", "left_anti")


def invalid_reasons() -> F.Column:
    """Why an export row cannot be grouped: missing method, brand or
    instalments, or a brand outside the accepted ones (exact text)."""
    brand = F.col("brand")
    inst = F.col("instalments_text")
    return F.array_compact(F.array(
        F.when(F.col("method_text").isNull(), F.lit("method")),
        F.when(brand.isNull(), F.lit("brand")),
        F.when(inst.isNull() | (inst == ""), F.lit("instalments")),
        F.when(brand.isNotNull() & ~brand.isin(*ACCEPTED_BRANDS), F.lit("brand_unknown")),
    ))


def flag_sales(sales: DataFrame) -> DataFrame:
    """Approved export rows with a ``reasons`` array (empty when valid)."""
    return filters.approved_only(sales).withColumn("reasons", invalid_reasons())


def build_flag_invalid_sales(sales: DataFrame) -> DataFrame:
    flagged = flag_sales(sales)
    return flagged.filter(F.size("reasons") > 0).select("source_file", "sale_id", "reasons")


def build_volume_breakdown(sales: DataFrame, keep_null_keys: bool = False) -> DataFrame:
    """Approved amount per merchant, day, method, brand and instalment count.

    Sales are flagged before grouping; the count of flagged rows is published
    as the ``invalid_sales`` observed metric of the job that groups them.  By
    default rows with a null key are dropped; ``keep_null_keys`` groups them
    under null.

    The sales are summed once per group and export name (a hash aggregate
    with a partial step) into a stored table; the group sums and the
    merchant's name (the least export name) both come from it, so the sales
    are read once and a merchant with many groups never has to sit in one
    window partition.
    """
    flagged = flag_sales(sales).observe(
        "invalid_sales", F.count_if(F.size("reasons") > 0).alias("flagged"))
    rows = flagged.select(
        normalize_tax_id(file_tax_id()).alias("tax_id"),
        file_name_part().alias("name"),
        parse_day_first("date_time").alias("date"),
        F.col("method_text").alias("method"),
        "brand",
        whole_number("instalments_text").alias("instalments"),
        parse_brazilian("amount_text").alias("amount"),
    )
    keys = ["tax_id", "date", "method", "brand", "instalments"]
    if not keep_null_keys:
        rows = rows.dropna(subset=["date", "method", "brand", "instalments"])
    per_name = materialize(rows.groupBy(*keys, "name").agg(F.sum("amount").alias("amount")))
    grouped = per_name.groupBy(*keys).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    names = per_name.select("tax_id", "name").distinct().groupBy("tax_id").agg(F.min("name").alias("name"))
    out = grouped.join(names, grouped["tax_id"].eqNullSafe(names["tax_id"]), "left").drop(names["tax_id"])
    return out.select("tax_id", "name", "date", "method", "brand", "instalments", "amount")


def daily_name_sales(sales: DataFrame) -> DataFrame:
    """Approved amount per normalised merchant id, day and export name.

    A hash aggregate with a partial step; both the merchant's daily volume
    and its name are derived from this merchant-day table, so the sales are
    read once.
    """
    txns = canonical_portal(sales).select(normalize_tax_id("tax_id").alias("tax_id"), "date", "name", "amount")
    return txns.groupBy("tax_id", "date", "name").agg(F.sum("amount").alias("amount"))


def daily_sales(per_name: DataFrame) -> DataFrame:
    """Approved amount per merchant and day (no calendar), from
    :func:`daily_name_sales`."""
    return per_name.groupBy("tax_id", "date").agg(F.sum("amount").alias("amount"))


def merchant_names(per_name: DataFrame, merchants: DataFrame) -> DataFrame:
    """One name per merchant: the least export name, else for a merchant with
    no export the name of its first registry row."""
    from_sales = per_name.select("tax_id", F.lit(0).alias("_p"), "name").distinct()
    roster = registry_by_tax_id(merchants).select("tax_id", F.lit(1).alias("_p"), "name")
    both = from_sales.unionByName(roster).filter(F.col("tax_id").isNotNull())
    # Sales names win over registry names; among sales names the least.
    picked = both.groupBy("tax_id").agg(F.min(F.struct("_p", "name")).alias("_n"))
    return picked.select("tax_id", F.col("_n.name").alias("name"))


def fill_calendar(daily: DataFrame, merchants: DataFrame, start: str, end: str) -> DataFrame:
    """Add a zero row for every merchant and calendar day without sales.

    ``merchants`` (one row per id) gets its days from ``sequence``, so no
    join is needed: the grid and the sales are unioned and summed once.
    Sales outside the calendar are kept; reversed bounds add no days.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))
    grid = merchants.select("tax_id", F.explode(days).alias("date"),
                            F.lit(0).cast("decimal(18,2)").alias("amount"))
    # One shuffle on the merchant serves the per-day sum and later per-merchant
    # joins; rows are at merchant-day grain, so no merchant is a hot partition.
    both = daily.select("tax_id", "date", "amount").unionByName(grid).repartition("tax_id")
    return both.groupBy("tax_id", "date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def build_portal_daily_volume(sales: DataFrame, merchants: DataFrame, start: str = CALENDAR[0],
                              end: str = CALENDAR[1]) -> DataFrame:
    # Merchant-day and merchant grain tables, each used twice, are computed
    # once: the sales and the registry are each read a single time.
    per_name = materialize(daily_name_sales(sales))
    names = materialize(merchant_names(per_name, merchants))
    daily = daily_sales(per_name.filter(F.col("tax_id").isNotNull() & F.col("date").isNotNull()))
    filled = fill_calendar(daily, names, start, end)
    return filled.join(names, "tax_id", "left").select("tax_id", "name", "date", "amount")


# Runnable jobs over a folder of tables.

def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portal_sales")


def portal_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Approved export rows appended to the transactions table at ``out``
    (created if absent, not de-duplicated), read back."""
    out = out or new_work_dir(spark, "portal_transactions")
    append_table(canonical_portal(_sales(spark, root)), out)
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(out)


def portal_transactions_all_statuses(spark: SparkSession, root: str) -> DataFrame:
    return canonical_portal(_sales(spark, root), approved_only=False, classify=False)


def portal_sales_distinct(spark: SparkSession, root: str) -> DataFrame:
    return distinct_sales(_sales(spark, root))


def weekday_report(spark: SparkSession, root: str) -> DataFrame:
    return build_weekday_report(_sales(spark, root))


def method_mix(spark: SparkSession, root: str) -> DataFrame:
    return build_method_mix(_sales(spark, root))


def sales_export_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Write approved sales as one ``;``-separated export per merchant and
    30-day period, then report each written export's rows and amount."""
    out = new_work_dir(spark, "sales_exports")
    rows = export_rows(canonical_portal(_sales(spark, root)))
    opts = {"sep": ";"}
    write_files_by_key(rows, out, "export_key", new_run_id(), opts, spread=["txn_id"])
    written = read_files_by_key(spark, out, "export_key", TRANSACTION_SCHEMA, opts)
    return written.groupBy("export_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def split_periods(spark: SparkSession, root: str) -> DataFrame:
    return build_split_periods(_sales(spark, root))


def merchants_without_sales(spark: SparkSession, root: str) -> DataFrame:
    return build_merchants_without_sales(read_table(spark, root, "merchants", stored_order=True),
                                         _sales(spark, root))


def flag_invalid_sales(spark: SparkSession, root: str) -> DataFrame:
    return build_flag_invalid_sales(_sales(spark, root))


def volume_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return build_volume_breakdown(_sales(spark, root))


def volume_breakdown_all_keys(spark: SparkSession, root: str) -> DataFrame:
    return build_volume_breakdown(_sales(spark, root), keep_null_keys=True)


def portal_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return build_portal_daily_volume(_sales(spark, root), read_table(spark, root, "merchants", stored_order=True))
