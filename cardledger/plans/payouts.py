"""What merchants are paid: monthly statements, fees charged, receivables
against advances, and checks of settled sales against the portal's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.amounts import parse_brazilian, parse_cents
from cardledger.functions.dates import parse_compact, parse_day_first
from cardledger.functions.tax_ids import normalize_tax_id
from cardledger.functions.text import digits_int
from cardledger.operators.dedupe import first_per_key, last_per_key
from cardledger.operators.filters import approved_only
from cardledger.plans.pages import build_fee_schedule, fee_inputs
from cardledger.plans.portal import distinct_sales
from cardledger.plans.settlement import lines_table, normalized_batch
from cardledger.plans.terminals import build_terminal_rows
from cardledger.session import new_work_dir
from cardledger.sinks.files import persist_table
from cardledger.sources.settlement import canonical_txn_id, settlement_detail_records, settlement_records
from cardledger.sources.tables import read_table

AS_OF = "2025-06-30"
MONEY = "decimal(28,2)"
# Start of each instalment amount in a record, ten digits in cents.
INSTALMENT_AMOUNTS = {"gross": 95, "admin_fee": 105, "net": 125}
# Fee table brand of each card brand.
FEE_BRANDS = {
    "VISA": "visa", "VISA ELECTRON": "visa", "MASTERCARD": "mastercard", "MAESTRO": "mastercard",
    "ELO CRÉDITO": "elo", "ELO DÉBITO": "elo", "AMERICAN EXPRESS": "americanexpress",
    "HIPERCARD": "hipercard", "HIPER": "hipercard",
}


def feed_tax_id(col: str) -> F.Column:
    return normalize_tax_id(col, drop_leading_zeros=True)


def first_of_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The first row per key by file and line; rows lacking a key value all stay."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    kept = first_per_key(rows.filter(complete), keys, ["source_file", "line_no"], keep_order=True)
    return kept.unionByName(rows.filter(~complete))


def instalment_records(lines: DataFrame) -> DataFrame:
    """Each record's own instalment amounts; ``usable`` needs a real posting
    date and three amounts of ten digits."""
    raw = settlement_records(lines.withColumn("raw", F.col("line")))
    amounts = {name: F.substring("raw", at, 10) for name, at in INSTALMENT_AMOUNTS.items()}
    posted = parse_compact("posting_date")
    usable = posted.isNotNull()
    for text in amounts.values():
        usable = usable & text.rlike("^[0-9]{10}$")
    return raw.select(
        "source_file", "line_no", canonical_txn_id("txn_id").alias("txn_id"), digits_int("instalment_no").alias("instalment_no"),
        digits_int("instalments").alias("instalments"), feed_tax_id("tax_id").alias("tax_id"), posted.alias("posting_date"),
        *[F.when(usable, parse_cents(text)).alias(name) for name, text in amounts.items()], usable.alias("usable"))


def payable_instalments(lines: DataFrame) -> DataFrame:
    """Usable instalment records, re-sent ones counted once."""
    return first_of_each(instalment_records(lines).filter("usable"), ["txn_id", "instalment_no"])


def build_monthly_statement(lines: DataFrame) -> DataFrame:
    """Sums of the instalments posted per merchant and month."""
    month = F.trunc("posting_date", "month").alias("month")
    return payable_instalments(lines).groupBy("tax_id", month).agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in INSTALMENT_AMOUNTS], F.count(F.lit(1)).alias("records"))


def build_advance_coverage(limits: DataFrame, lines: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Each customer's limit beside what is still to be paid out to that tax id."""
    due = payable_instalments(lines).filter(F.col("posting_date") > F.lit(as_of).cast("date")).groupBy("tax_id").agg(
        F.sum("net").cast(MONEY).alias("_due"), F.max("posting_date").alias("last_posting"))
    rows = limits.select("customer_id", feed_tax_id("tax_id").alias("tax_id"), F.col("limit_amount").cast("decimal(18,2)").alias("limit_amount"))
    due_amount = F.coalesce("_due", F.lit(0)).cast(MONEY)
    left = F.when(F.col("limit_amount").isNotNull(), F.greatest(F.col("limit_amount") - due_amount, F.lit(0)))
    return rows.join(due, "tax_id", "left").select(
        "customer_id", "tax_id", "limit_amount", due_amount.alias("receivables"), "last_posting", left.cast(MONEY).alias("uncovered"))


def build_largest_daily_sales(txns: DataFrame) -> DataFrame:
    """The largest sale per merchant and day beside the day's total.

    ``txns`` has normalised tax ids.  A null amount loses to any other; ties go
    to the least id, a null id last.
    """
    first = F.struct(F.col("amount").isNull(), -F.col("amount"), F.col("txn_id").isNull(), "txn_id")
    sale = F.struct("txn_id", "amount", "method", "brand", "instalments")
    return txns.groupBy("tax_id", "date").agg(
        F.min_by(sale, first).alias("s"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("day_amount"),
        F.count(F.lit(1)).alias("sales")).select("tax_id", "date", "s.*", "day_amount", "sales")


def build_sales_reconciliation(portal_sales: DataFrame, txns: DataFrame) -> DataFrame:
    """Portal and settled volume per merchant and day; both sides are summed
    in one grouping, so a null id or date needs no join."""
    portal = approved_only(distinct_sales(portal_sales)).select(
        feed_tax_id("merchant_tax_id").alias("tax_id"), parse_day_first("date_time").alias("date"), parse_brazilian("amount_text").alias("portal"), F.lit(None).cast(MONEY).alias("settled"), F.lit(1).alias("of_portal"))
    settled = txns.select("tax_id", "date", F.lit(None).cast(MONEY).alias("portal"), F.col("amount").alias("settled"), F.lit(0).alias("of_portal"))

    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)

    sums = portal.unionByName(settled).groupBy("tax_id", "date").agg(
        total("portal").alias("portal_amount"), total("settled").alias("settled_amount"),
        F.sum("of_portal").alias("portal_count"), F.sum(1 - F.col("of_portal")).alias("settled_count"))
    return sums.select("tax_id", "date", "portal_amount", "settled_amount",
                       (F.col("portal_amount") - F.col("settled_amount")).cast(MONEY).alias("difference"), "portal_count", "settled_count")


def fee_name() -> F.Column:
    """The fee column that prices a sale, from its method, instalments and brand."""
    brand = F.create_map(*[F.lit(x) for pair in FEE_BRANDS.items() for x in pair])[F.col("brand")]
    count = F.col("instalments")
    product = F.when(F.col("method") == "Débito", "debito").when(
        F.col("method") == "Crédito", F.when(count.between(0, 1), "credito").when(
            count.between(2, 6), "credito2a6").when(count.between(7, 12), "credito7a12"))
    name = F.concat(F.lit("taxa"), product, brand)
    return F.when(name.isin([n.lower() for n in fee_inputs()]), name)


def build_fee_audit(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """The admin fee of each sale beside the fee its merchant's schedule gives."""
    detail = settlement_detail_records(lines).filter("gross is not null and admin_fee is not null")
    sales = first_of_each(detail, ["txn_id"]).withColumns({"tax_id": feed_tax_id("tax_id"), "fee": fee_name()})
    names = [n.lower() for n in fee_inputs()]
    schedule = build_fee_schedule(pages).withColumn("tax_id", feed_tax_id("tax_id")).filter("tax_id is not null")
    rates = last_per_key(schedule, ["tax_id"], ["page_id"]).unpivot("tax_id", names, "fee", "rate")
    expected = F.round(F.col("gross") * F.col("rate"), 2).cast("decimal(18,2)")
    return sales.join(rates, ["tax_id", "fee"], "left").select(
        "source_file", "line_no", "txn_id", "tax_id", "fee", "gross", "admin_fee", "rate", expected.alias("expected_fee"),
        (F.col("admin_fee") - expected).cast("decimal(18,2)").alias("difference"))


def _number(col: str) -> F.Column:
    """A trimmed number without leading zeros; null if nothing is left of an empty text."""
    text = F.trim(F.col(col))
    return F.when(text != "", F.regexp_replace(text, "^0+(?=.)", ""))


def build_terminal_activity(stock: DataFrame, batches: DataFrame, lines: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Days since the last settled sale of each stock-list terminal."""
    terminals = stock.select(F.trim("terminal_id").alias("terminal_id")).filter("terminal_id != ''").distinct()
    links = build_terminal_rows(batches).select(
        feed_tax_id("cpf_cnpj").alias("tax_id"), _number("pdv").alias("pos"), F.trim("equipment_id").alias("terminal_id")).filter(
        "tax_id is not null and pos is not null and terminal_id != ''").distinct()
    sold = settlement_records(lines).select(feed_tax_id("tax_id").alias("tax_id"), _number("pos").alias("pos"), parse_compact("txn_date").alias("date"))
    last = sold.filter((F.col("date") <= F.lit(as_of).cast("date")) & F.col("tax_id").isNotNull() & F.col("pos").isNotNull()).groupBy(
        "tax_id", "pos").agg(F.max("date").alias("date"))
    used = links.join(last, ["tax_id", "pos"], "left").groupBy("terminal_id").agg(F.max("date").alias("last_sale"), F.lit(True).alias("linked"))
    return terminals.join(used, "terminal_id", "left").select(
        "terminal_id", F.coalesce("linked", F.lit(False)).alias("linked"), "last_sale",
        F.date_diff(F.lit(as_of).cast("date"), "last_sale").alias("days_idle"))


# Runnable jobs over a folder of tables.

def ledger_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """The statement; records that cannot be used are listed by file and line
    in a table of their own, so that payouts can be reconciled."""
    lines = lines_table(spark, root)
    persist_table(instalment_records(lines).filter("not usable").select("source_file", "line_no"), new_work_dir(spark, "unusable_instalments"))
    return build_monthly_statement(lines)


def advance_coverage(spark: SparkSession, root: str) -> DataFrame:
    return build_advance_coverage(read_table(spark, root, "credit_limits"), lines_table(spark, root))


def largest_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return build_largest_daily_sales(normalized_batch(lines_table(spark, root)))


def sales_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return build_sales_reconciliation(read_table(spark, root, "portal_sales"), normalized_batch(lines_table(spark, root)))


def fee_audit(spark: SparkSession, root: str) -> DataFrame:
    return build_fee_audit(lines_table(spark, root), read_table(spark, root, "portal_pages"))


def terminal_activity(spark: SparkSession, root: str) -> DataFrame:
    return build_terminal_activity(read_table(spark, root, "stock_list"), read_table(spark, root, "terminal_batches"), lines_table(spark, root))
