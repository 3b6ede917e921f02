"""Rejected settlement records and the tracking of instalments."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from cardledger.plans import instalments, rejects
from cardledger.plans.payouts import payable_instalments
from cardledger.plans.settlement import lines_table
from tests.conftest import data_dir
from tests.test_operators import record

LINES = "source_file string, line_no int, line string"


def changed(line, at, text):
    return line[:at - 1] + text + line[at - 1 + len(text):]


def test_each_fault_is_named(spark, tmp_dir):
    good = changed(changed(changed(record("7"), 61, "0000000010"), 81, "0000000990"), 135, "20250301")
    cases = {
        1: (good, None), 2: (good.rstrip(), None), 3: (changed(good, 34, "20250231"), ["date"]), 4: (changed(good, 51, "12x4567890"), ["gross"]),
        5: (changed(good, 8, "0" * 14), ["tax_id"]), 6: (changed(good, 48, "7"), ["method"]), 7: (changed(good, 49, "99"), ["brand"]), 8: (changed(good, 49, "00"), None),
        9: (changed(good, 22, "0" * 12), ["txn_id"]), 10: (good[:60], ["admin_fee", "net", "posting_date"]), 11: ("1", [*rejects.READABLE, "tax_id", "method", "brand"]),
        12: ("0HEADER", None), 13: ("", None)}
    frame = spark.createDataFrame([("f.txt", n, line) for n, (line, _) in cases.items()], LINES)
    got = rejects.check_settlement(spark, frame, f"{tmp_dir}/out").collect()
    assert {r.line_no: r.reasons for r in got} == {n: why for n, (_, why) in cases.items() if why}
    assert all(r.line == cases[r.line_no][0] for r in got)
    assert spark.read.parquet(f"{tmp_dir}/out/accepted=true").count() == 3
    assert [(r.accepted, r.rejected) for r in spark.read.parquet(f"{tmp_dir}/out_counts").collect()] == [(3, len(got))]


def test_instalments_equal_following_each_sale_in_python(spark):
    lines = lines_table(spark, data_dir("sf0.01"))
    sales = defaultdict(list)
    for r in payable_instalments(lines).collect():
        if r.txn_id is not None and r.instalment_no is not None and (r.instalments or 0) >= 2:
            sales[r.txn_id].append(r)
    want = {}
    for txn, rows in sales.items():
        n = max(r.instalments for r in rows)
        own = [r for r in rows if 1 <= r.instalment_no <= n]
        paid, due = [r for r in own if str(r.posting_date) <= "2025-06-30"], [r for r in own if str(r.posting_date) > "2025-06-30"]
        want[txn] = (min((r.tax_id for r in own if r.tax_id), default=None), n, len(paid), sum((r.net for r in paid), Decimal(0)), len(due),
                     sum((r.net for r in due), Decimal(0)), min((r.posting_date for r in due), default=None), sorted(set(range(1, n + 1)) - {r.instalment_no for r in own}))
    got = {r[0]: tuple(r)[1:] for r in instalments.build_instalment_tracking(lines).collect()}
    assert got == want and len(want) > 100
    assert all(r[2] + r[4] + len(r[7]) == r[1] for r in want.values())
