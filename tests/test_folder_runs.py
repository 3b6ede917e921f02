"""Repeated runs over a folder of settlement files."""

from __future__ import annotations

from cardledger.plans import folder_runs
from cardledger.plans.settlement import build_settlement_transactions
from cardledger.sources.settlement import scan_settlement_files
from tests.test_operators import record
from tests.test_streaming_and_sinks import write_file


def run(spark, folder, store):
    return {(r.action, r.source_file): (r.files, r.records, r.added) for r in folder_runs.run_folder(spark, folder, store).collect()}


def test_each_file_is_processed_once(spark, tmp_dir):
    landing, store = f"{tmp_dir}/in", f"{tmp_dir}/store"
    write_file(landing, "b.txt", ["0HEAD", record("1"), record("2"), record("000"), "9TRAIL"])
    write_file(landing, "c.TXT", [record("2"), record("3"), record("000")])
    write_file(landing, "none.txt", ["0HEAD", "9TRAIL"])
    write_file(landing, "notes.pdf", [record("9")])
    assert run(spark, landing, store) == {
        ("processed", "b.txt"): (1, 3, 3), ("processed", "c.TXT"): (1, 3, 1), ("empty", "none.txt"): (1, 0, 0),
        ("processed", None): (2, 6, 4), ("empty", None): (1, 0, 0)}
    # A file with a smaller name comes later; its old ids are not new.
    write_file(landing, "a b+c.txt", [record("1"), record("4")])
    assert run(spark, landing, store) == {
        ("skipped", "b.txt"): (1, 0, 0), ("skipped", "c.TXT"): (1, 0, 0), ("empty", "none.txt"): (1, 0, 0), ("processed", "a b+c.txt"): (1, 2, 1),
        ("processed", None): (1, 2, 1), ("skipped", None): (2, 0, 0), ("empty", None): (1, 0, 0)}
    want = build_settlement_transactions(scan_settlement_files(spark, landing))
    got = folder_runs.merged_transactions(spark, store)
    assert got.count() == 5 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
