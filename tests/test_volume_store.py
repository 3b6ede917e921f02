"""Volume kept by day: what a run writes, and its results against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cardledger.plans import volume_store

CELLS = "tax_id string, date date, amount decimal(18,2)"


def day(n):
    return dt.date(2025, 1, n)


def cells(spark, *rows):
    return spark.createDataFrame([(m, day(d), a if a is None else Decimal(a)) for m, d, a in rows], CELLS)


def content(spark, store):
    return {(r.tax_id, r.date.day): r.amount for r in volume_store.current_volume(spark, store).collect()}


def test_a_second_run_writes_only_its_days(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    volume_store.start_store(spark, store, cells(spark, ("a", 1, 5), ("b", 1, 7), ("a", 2, 3), ("b", 3, None)))
    before = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(store) for f in files}
    batch = cells(spark, ("a", 2, 4), ("c", 2, 1), ("c", 4, 2))
    volume_store.replace_days(spark, store, batch, "second")
    assert content(spark, store) == {("a", 1): 5, ("b", 1): 7, ("b", 3): None, ("a", 2): 4, ("c", 2): 1, ("c", 4): 2}
    after = {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(store) for f in files}
    assert before.items() <= after.items()
    new = {part for f in after.keys() - before.keys() for part in f.split("/") if part.startswith("date=")}
    assert new == {"date=2025-01-02", "date=2025-01-04"}
    totals = {r.tax_id: (r.total, r.active_days) for r in volume_store.merchant_volume(spark, store).collect()}
    assert totals == {"a": (9, 2), "b": (7, 1), "c": (3, 2)}
    volume_store.replace_days(spark, store, batch, "again")
    last = [r for r in volume_store.replaced_days(spark, store).collect() if r.run == "again"]
    assert len(last) == 2 and all(r.old_amount == r.new_amount and r.old_merchants == r.new_merchants for r in last)


def test_an_interrupted_run_changes_nothing(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    volume_store.start_store(spark, store, cells(spark, ("a", 1, 5)))
    # As left by a run that stopped before its days were complete.
    spark.createDataFrame([("a", Decimal(9), 1)], "tax_id string, total decimal(28,2), active_days long").write.parquet(f"{store}/{volume_store.CHANGES}/run_id=9")
    cells(spark, ("a", 1, 99)).write.partitionBy("date").parquet(f"{store}/version=9")
    assert content(spark, store) == {("a", 1): 5}
    assert [tuple(r) for r in volume_store.merchant_volume(spark, store).collect()] == [("a", 5, 1)]
