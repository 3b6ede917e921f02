"""Repeated ledger updates, the portal ledger and the merchant master list."""

from __future__ import annotations

from pyspark.sql import functions as F
from cardledger.plans.ledger_runs import (
    build_portal_ledger, ledger_monthly_runs, month_of, run_months, stored_once,
)
from cardledger.plans.merchants import build_merchant_master
from cardledger.plans.settlement import build_settlement_transactions, lines_table
from cardledger.schemas import LEDGER_COLUMNS, PORTAL_COLUMNS
from cardledger.sinks import  write_snapshot
from cardledger.sinks.files import completed_runs
from cardledger.sources.tables import read_table
from tests.conftest import data_dir


def rows_of(spark, columns, rows, order=False):
    """Text rows; with ``order`` their position is kept as stored order."""
    names = [*columns, *(["_file", "_row"] if order else [])]
    data = [tuple(r.get(c) for c in columns) + (("f", i) if order else ()) for i, r in enumerate(rows)]
    types = ", ".join(f"{c} {'long' if c == '_row' else 'string'}" for c in names)
    return spark.createDataFrame(data, types)


def test_month_comes_from_the_end_of_the_file_name(spark):
    names = ["A_20250131.txt", "A_20250131.b.txt", "A_9920250131.txt", "20250131", "A_2025013.txt", None]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(month_of("n")).collect()
    assert [r[0] for r in got] == ["202501", "", "202501", "", "", None]


def test_monthly_runs_equal_a_replay_on_sets_of_ids(spark):
    root = data_dir("sf0.001")
    lines = lines_table(spark, root)
    ledger = {r["txn_id"] for r in read_table(spark, root, "ledger_history").select("txn_id").collect()}
    months = sorted({r[0] for r in lines.select(month_of("source_file")).distinct().collect()})
    want = []
    for month in months:
        batch = build_settlement_transactions(lines.filter(month_of("source_file") == month)).select("txn_id", "amount").collect()
        new = {r["txn_id"] for r in batch} - ledger
        ledger |= new
        if batch:
            want.append((month, len(batch), sum(r["amount"] or 0 for r in batch), len(new), len(batch) - len(new), len(ledger)))
    assert [tuple(r) for r in ledger_monthly_runs(spark, root).orderBy("month").collect()] == want


def test_repeating_a_run_changes_nothing_and_keeps_snapshots(spark, tmp_dir):
    root = data_dir("sf0.001")
    write_snapshot(stored_once(read_table(spark, root, "ledger_history", stored_order=True)), tmp_dir, "0")
    lines = lines_table(spark, root)
    last = lines.agg(F.max(month_of("source_file"))).first()[0]
    lines = lines.filter(month_of("source_file") == last)
    merchants = read_table(spark, root, "merchants", stored_order=True)
    first, second = [run_months(spark, tmp_dir, lines, merchants).first() for _ in range(2)]
    runs = completed_runs(spark, tmp_dir)
    assert len(runs) == 3 and second["added"] == 0 and second["ledger_rows"] == first["ledger_rows"]
    before, after = [spark.read.parquet(f"{tmp_dir}/run_id={r}") for r in runs[1:]]
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_portal_ledger_keeps_stored_rows_and_fills_names(spark):
    sale = {"date_time": "02/01/2025 10:00", "method_text": "Pix", "amount_text": "1,50", "status": "Aprovada"}
    exports = rows_of(spark, ["source_file", *PORTAL_COLUMNS], [
        {**sale, "source_file": "2_Loja B_01-01-2025.csv", "sale_id": "s1"},
        {**sale, "source_file": "1_Loja A_01-01-2025.csv", "sale_id": "s1"},
        {**sale, "source_file": "1_Loja A_01-01-2025.csv", "sale_id": "old"},
        {**sale, "source_file": "1_Loja A_01-01-2025.csv", "sale_id": "refused", "status": "Negada"},
        {**sale, "source_file": "3__01-01-2025.csv", "sale_id": "s3"}])
    merchant_columns = read_table(spark, data_dir("sf0.001"), "merchants").columns
    merchants = rows_of(spark, merchant_columns, [{"tax_id": "3", "name": "First"}, {"tax_id": "03", "name": "Second"}], order=True)
    history = rows_of(spark, LEDGER_COLUMNS, [
        {"txn_id": "old", "tax_id": "3", "name": "", "amount": "1.234,50"}, {"txn_id": "old", "tax_id": "9", "name": "Later"},
        {"txn_id": None, "tax_id": "8", "name": ""}, {"txn_id": None, "tax_id": "7"}], order=True)
    got = {r["txn_id"]: (r["tax_id"], r["name"], str(r["amount"])) for r in build_portal_ledger(exports, merchants, history).collect()}
    assert got == {
        "s1": ("000.000.000-01", "Loja A", "1.50"), "s3": ("000.000.000-03", "First", "1.50"),
        "old": ("000.000.000-03", "First", "1234.50"), None: ("000.000.000-08", "", "None")}


def test_merchant_master_fills_each_value_from_the_first_list_that_has_it(spark):
    registry = rows_of(spark, ["tax_id", "name", "trade_name", "city", "state"], [
        {"tax_id": "1", "name": " "}, {"tax_id": "01", "name": " Zeta "}, {"tax_id": "1", "name": "Alfa"}, {"tax_id": "none"}], order=True)
    terminals = rows_of(spark, ["cpf_cnpj", "name", "fantasy_name", "city_name", "state_name"], [
        {"cpf_cnpj": "1", "name": "T", "city_name": "Rio"}, {"cpf_cnpj": "001", "city_name": "Bahia"}])
    acquirer = rows_of(spark, ["merchant_tax_id", "legal_name", "trade_name"], [{"merchant_tax_id": "2", "trade_name": "Shop"}] * 2)
    stock = rows_of(spark, ["tax_id", "merchant_name"], [{"tax_id": "2", "merchant_name": "Stock"}, {"tax_id": None, "merchant_name": "x"}])
    got = sorted(tuple(r) for r in build_merchant_master(registry, terminals, acquirer, stock).collect())
    assert got == [
        ("000.000.000-01", "Zeta", None, "Bahia", None, True, True, False, False),
        ("000.000.000-02", "Stock", "Shop", None, None, False, False, True, True)]
