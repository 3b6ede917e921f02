"""Misspelt client names, monthly volume and file-sync counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from cardledger.plans import clients, files, monthly
from cardledger.sources.tables import read_table
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[j - 1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_clients_get_the_nearest_merchant(spark):
    rng = random.Random(6)
    merchants = [("".join(rng.choice("ab ") for _ in range(rng.randint(1, 12))), f"{rng.randint(1, 30):011}") for _ in range(60)]
    report = [("".join(rng.choice("ab ") for _ in range(rng.randint(1, 12))), Decimal(i)) for i in range(60)]
    report += [(None, Decimal(5)), ("123", Decimal(5)), ("Ab", None), ("unlike anything else", Decimal(1)), ("MÁRIO e Joao Ltda", Decimal(3))]
    merchants += [(None, "1"), ("mario joao ltda", "12345678901"), ("mario joao ltda", None), ("...", "2")]
    norm = lambda s: " ".join("".join(c for c in s.lower().replace("á", "a") if c.isalpha() or c == " ").split())
    ids = defaultdict(set)
    for name, tax_id in merchants:
        if name and norm(name):
            ids[norm(name)] |= {tax_id} - {None}
    amounts = defaultdict(Decimal)
    for name, amount in report:
        if name and norm(name):
            amounts[norm(name)] += amount or 0
    want = {}
    for c, amount in amounts.items():
        distance, name = min((edits(c, m), m) for m in ids)
        want[c] = (name, distance, len(ids[name]), amount) if distance <= 2 else (None, None, 0, amount)
    got = clients.identify_clients(spark.createDataFrame(report, "client string, amount decimal(18,2)"), spark.createDataFrame(merchants, "name string, tax_id string"))
    rows = got.collect()
    assert {r.client: (r.merchant_name, r.distance, r.amount) for r in rows} == {c: (n, d, a) for c, (n, d, _, a) in want.items()}
    assert all((r.tax_id is not None) == (want[r.client][2] == 1) for r in rows)


def test_shortened_names_are_never_broadcast(spark):
    names = spark.sql("select * from values ('padaria kaka'), ('padaria kata') as t(client)")
    near = clients.nearest_names(names, names.toDF("merchant_name"))
    joins = [line for line in near._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [_key" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_monthly_volume_fills_months_and_names(spark):
    sales = read_table(spark, data_dir("sf0.01"), "portal_sales").limit(0)
    report = read_table(spark, data_dir("sf0.01"), "acquirer_report").limit(0)

    def acquirer(tax_id, name, day, amount):
        own = dict(merchant_tax_id=tax_id, legal_name=name, metric_date=day, amount_text=amount)
        return tuple(own.get(c) for c in report.columns)

    rows = [acquirer("11122233344", None, "5/1/2025", "R$ 10,00"), acquirer("11122233344", "B", "6/3/2025", "R$ 4,00"), acquirer("11122233344", "A", "7/4/2025", "x"),
            acquirer("55566677788", "C", "1/5/2025", "R$ 1,00"), acquirer(None, "D", "1/6/2025", "R$ 1,00"), acquirer("55566677788", "C", None, "R$ 1,00")]
    sale = dict(source_file="11122233344_X_01-02-2025.csv", sale_id="1", status="Aprovada", date_time="03/02/2025 10:00:00", amount_text="1.000,00", method_text="Pix")
    sales = spark.createDataFrame([tuple(sale.get(c) for c in sales.columns)], ", ".join(f"`{c}` string" for c in sales.columns))
    got = monthly.build_monthly_volume(sales, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in report.columns)))
    first = [(r.month.month, r.legal_name, int(r.total), r.active_days, r.change if r.change is None else int(r.change)) for r in got.orderBy("tax_id", "month").collect()]
    assert first == [(1, "B", 10, 1, None), (2, "B", 1000, 1, 990), (3, "B", 4, 1, -996), (4, "A", 0, 0, -4), (5, "B", 0, 0, 0), (5, "C", 1, 1, None)]
    assert monthly.build_monthly_volume(sales.limit(0), report).count() == 0


def test_file_sync_reports_its_counts(spark, tmp_path):
    at = [dt.datetime(2025, 1, d) for d in (1, 2)]
    listing = [("source", "in/a", 5, at[0], "a"), ("source", "in/b", 5, at[1], "b"), ("source", "in/c", 5, at[0], "c"), ("target", "out/b", 5, at[0], "b"), ("target", "out/c", 6, at[1], "c")]
    spark.createDataFrame(listing, "side string, key string, size long, modified timestamp_ntz, filename string").write.parquet(f"{tmp_path}/landing_files.parquet")
    assert files.file_sync_plan(spark, str(tmp_path), f"{tmp_path}/out").filter(F.col("action") == "copy").count() == 2
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/counts").select("copy", "skip", "size_mismatch").collect()] == [(2, 1, 1)]
