"""Streams over a landing folder of small settlement files written here, and
the snapshot and per-key sinks."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.plans.settlement import build_settlement_detail, build_settlement_transactions
from cardledger.sinks import read_by_key, read_latest_snapshot, write_by_key, write_snapshot
from cardledger.sources.settlement import scan_settlement_files
from cardledger.streaming import settlement as streams
from tests.test_operators import record


def write_file(folder, name, lines, crlf=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(("\r\n" if crlf else "\n").join(lines) + "\n")


def test_scan_reads_any_extension_case_with_crlf(spark, tmp_dir):
    write_file(tmp_dir, "A.Txt", ["0HEAD", "", record("1"), "5" + record("2")[1:], "9TRAIL"], crlf=True)
    write_file(tmp_dir, "b.pdf", [record("3")])
    lines = scan_settlement_files(spark, tmp_dir)
    detail = build_settlement_detail(lines).collect()
    assert sorted((r.source_file, r.line_no, r.txn_id) for r in detail) == [("A.Txt", 3, "1"), ("A.Txt", 4, "2")]


def test_ingest_stream_processes_each_file_once(spark, tmp_dir):
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    write_file(landing, "a.txt", [record("1"), record("2")])
    streams.run_settlement_ingest(spark, landing, out, ckpt)
    write_file(landing, "b.TXT", [record("3")])
    streams.run_settlement_ingest(spark, landing, out, ckpt)
    streams.run_settlement_ingest(spark, landing, out, ckpt)
    # A processed name is ignored even when its content changes.
    write_file(landing, "a.txt", [record("9")])
    streams.run_settlement_ingest(spark, landing, out, ckpt)
    got = sorted((r.source_file, r.txn_id) for r in streams.read_settlement_ingest(spark, out).collect())
    assert got == [("a.txt", "1"), ("a.txt", "2"), ("b.TXT", "3")]


def test_unique_stream_equals_batch_and_replays_harmlessly(spark, tmp_dir):
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    a = [record("1", gross="0000000100"), record("2", gross="0000000200")]
    # An old-dated record of a new id arrives later and is accepted.
    b = [record("2", gross="0000000999"), record("3", gross="0000000300", date="20200101")]
    write_file(landing, "a.txt", a)
    streams.run_unique_transactions(spark, landing, out, ckpt)
    write_file(landing, "b.txt", b)
    streams.run_unique_transactions(spark, landing, out, ckpt)
    streams.run_unique_transactions(spark, landing, out, ckpt)
    got = {r.txn_id: r.amount for r in streams.read_unique_transactions(spark, out).collect()}
    assert got == {"1": Decimal("1.00"), "2": Decimal("2.00"), "3": Decimal("3.00")}
    lines = spark.createDataFrame(
        [("a.txt", i + 1, l) for i, l in enumerate(a)] + [("b.txt", i + 1, l) for i, l in enumerate(b)],
        "source_file string, line_no int, line string")
    batch = {r.txn_id: r.amount for r in build_settlement_transactions(lines).collect()}
    assert got == batch


def test_ledger_stream_newest_file_wins(spark, tmp_dir):
    from cardledger.schemas import LEDGER_COLUMNS

    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    cols = ", ".join(f"{c} {'decimal(18,2)' if c == 'amount' else 'date' if c == 'date' else 'int' if c == 'instalments' else 'string'}"
                     for c in LEDGER_COLUMNS)
    base = spark.createDataFrame([tuple(None for _ in LEDGER_COLUMNS[:-1]) + ("1",)], cols)
    reg_cols = ["tax_id", "name", "phone", "email", "trade_name", "activity", "cep", "street", "address_number",
                "address_complement", "neighborhood", "city", "state", "status", "bank", "bank_branch",
                "account_number", "account_dv", "account_type"]
    values = {"tax_id": "12345678901", "name": "LOJA", "state": "SP"}
    merchants = spark.createDataFrame([tuple(values.get(c) for c in reg_cols) + (0, 0)],
                                      ", ".join(f"{c} string" for c in reg_cols) + ", _file long, _row long")
    streams.start_ledger(spark, base, out)
    write_file(landing, "a.txt", [record("1", gross="0000000100")])
    write_file(landing, "b.txt", [record("1", gross="0000000500"), record("2")])
    os.utime(os.path.join(landing, "a.txt"), (1, 1))
    os.utime(os.path.join(landing, "b.txt"), (2, 2))
    streams.run_ledger_stream(spark, landing, merchants, out, ckpt)
    rows = streams.read_ledger(spark, out).collect()
    assert {r.txn_id: r.amount for r in rows} == {"1": Decimal("5.00"), "2": Decimal("10.00")}
    assert {r.state for r in rows} == {"SP"}
    # Both files arrive in one batch, and each is stored by itself.
    assert list(streams._attempts(spark, out, streams.NO_BASE)) == [streams.BASE_BATCH, 0]
    assert {r.source_file: r.n for r in streams.read_batches(spark, out, "source_file string").filter("batch_id = 0").groupBy("source_file").agg(F.count("*").alias("n")).collect()} == {"a.txt": 1, "b.txt": 2}


@pytest.mark.parametrize("per_base", [1, 2, 100])
def test_merging_batches_into_a_base_changes_no_result(spark, tmp_dir, per_base):
    landing, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    files = {f"f{i}.txt": [record(str(j), gross=f"{100 * i + j:010}") for j in range(1 + 3 * i, 8 + 3 * i)] for i in range(1, 6)}
    for i, (name, lines) in enumerate(files.items()):
        write_file(landing, name, lines)
        os.utime(os.path.join(landing, name), (i + 1, i + 1))
        if i in (1, 4):
            streams.run_unique_transactions(spark, landing, out, ckpt, files_per_batch=1, batches_per_base=per_base)
    lines = spark.createDataFrame([(n, i + 1, x) for n, own in files.items() for i, x in enumerate(own)], "source_file string, line_no int, line string")
    want = sorted((r.txn_id, r.amount) for r in build_settlement_transactions(lines).collect())
    assert sorted((r.txn_id, r.amount) for r in streams.read_unique_transactions(spark, out).collect()) == want
    base, folder = streams.latest_base(spark, out)
    assert len(streams._attempts(spark, out, base)) == {1: 1, 2: 1, 100: 5}[per_base]
    assert (folder is None) == (per_base == 100)
    ids = spark.createDataFrame([("5",), ("77",), (None,)], "_id string")
    assert [r.txn_id for r in streams.stored_ids(spark, out, ids).collect()] == ["5"]


def test_ledger_keeps_the_newest_row_over_several_bases(spark, tmp_dir):
    from cardledger.schemas import LEDGER_COLUMNS

    def rows(**amounts):
        fields = {"amount": "decimal(18,2)", "date": "date", "instalments": "int"}
        return spark.createDataFrame([tuple(Decimal(v) if c == "amount" else (k if k != "none" else None) if c == "txn_id" else None for c in LEDGER_COLUMNS)
                                      for k, v in amounts.items()], ", ".join(f"{c} {fields.get(c, 'string')}" for c in LEDGER_COLUMNS))

    streams.start_ledger(spark, rows(a=1, b=2, none=3), tmp_dir)
    for batch, own in enumerate([rows(a=10, c=4), rows(c=5), rows(none=6, a=11), rows(d=7)]):
        streams.merge_batches(spark, tmp_dir, lambda: streams._current_rows(spark, tmp_dir), every=2)
        streams.write_batch(own, tmp_dir, batch)
    assert streams.latest_base(spark, tmp_dir)[0] == 2
    assert {r.txn_id: r.amount for r in streams.read_ledger(spark, tmp_dir).collect()} == {"a": 11, "b": 2, "c": 5, "d": 7, None: 6}
    assert streams.batch_done(spark, tmp_dir, 1) and streams.batch_done(spark, tmp_dir, 3) and not streams.batch_done(spark, tmp_dir, 4)


def test_latest_completed_snapshot_wins(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    write_snapshot(spark.createDataFrame([(1,)], "x int"), path, "r1")
    write_snapshot(spark.createDataFrame([(2,)], "x int"), path, "r2")
    write_snapshot(spark.createDataFrame([(3,)], "x int"), path, "r3",
                   options={"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    assert [r.x for r in read_latest_snapshot(spark, path).collect()] == [2]


def test_rewriting_a_key_replaces_only_that_output(spark, tmp_dir):
    path = f"{tmp_dir}/k"
    write_by_key(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path, "k", "r1")
    write_by_key(spark.createDataFrame([("a", 5)], "k string, v int"), path, "k", "r2")
    got = sorted((r.k, r.v) for r in read_by_key(spark, path, schema="v int, k string, version string").collect())
    assert got == [("a", 5), ("b", 2)]


def test_an_unfinished_write_leaves_the_earlier_version_of_a_key_current(spark, tmp_dir):
    path = f"{tmp_dir}/k"
    write_by_key(spark.createDataFrame([("a", 1)], "k string, v int"), path, "k", "r1")
    # As left by a run that stopped while its files were being moved into place.
    spark.createDataFrame([(7,)], "v int").write.parquet(f"{path}/version=r2/k=a")
    assert [r.v for r in read_by_key(spark, path, schema="v int, k string, version string").collect()] == [1]


@pytest.mark.parametrize("broadcast", [True, False])
def test_line_numbers_exact_when_a_file_spans_many_splits(spark, tmp_dir, monkeypatch, broadcast):
    from cardledger.operators import joins

    lines = [record(str(i)) if i % 3 else "" for i in range(1, 200)]
    write_file(tmp_dir, "BIG.txt", lines)
    write_file(tmp_dir, "small.txt", [record("7")])
    conf = {"spark.sql.files.maxPartitionBytes": "4096"}
    if not broadcast:
        # The per-split offsets go over the limit: an ordinary shuffled join.
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        conf.update({"spark.sql.autoBroadcastJoinThreshold": "-1",
                     "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        assert spark.read.text(tmp_dir).rdd.getNumPartitions() > 10
        scanned = scan_settlement_files(spark, tmp_dir)
        plan = scanned._jdf.queryExecution().executedPlan().toString()
        assert ("BroadcastHashJoin" in plan) == broadcast
        got = {(r.source_file, r.line_no): r.line for r in scanned.collect()}
    finally:
        for k in conf:
            spark.conf.unset(k)
    want = {("BIG.txt", i + 1): line for i, line in enumerate(lines)}
    want[("small.txt", 1)] = record("7")
    assert got == want


def test_batch_outputs_read_once_each_first_completed_attempt_wins(spark, tmp_dir):
    import time

    out = f"{tmp_dir}/batches"
    streams.write_batch(spark.createDataFrame([("base",)], "txn_id string"), out, -1)
    streams.write_batch(spark.createDataFrame([("a",), ("b",)], "txn_id string"), out, 0)
    time.sleep(1.1)
    # A replay of batch 0 that also completed, later: it must not be read.
    streams.write_batch(spark.createDataFrame([("late",)], "txn_id string"), out, 0)
    # An interrupted attempt (files written, no completion marker) is ignored.
    spark.createDataFrame([("c",)], "txn_id string").write \
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") \
        .parquet(f"{out}/after={streams.NO_BASE}/batch_id=2/attempt=interrupted")
    got = sorted((r.txn_id, r.batch_id) for r in streams.read_batches(spark, out, "txn_id string").collect())
    assert got == [("a", 0), ("b", 0), ("base", -1)]
    assert streams.batch_done(spark, out, 0) and not streams.batch_done(spark, out, 2)
