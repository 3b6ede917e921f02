"""Bad values, late files and changing core counts do not lose or stop anything.

File contents and payloads here are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cardledger.functions.text import unescape_html
from cardledger.plans import payouts
from cardledger.plans.audit import with_event_fields
from cardledger.streaming.settlement import read_settlement_ingest, run_settlement_ingest


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t")).alias("v")).first()["v"]


def test_stream_reads_old_files_once(spark, tmp_path):
    landing, out, seen = (str(tmp_path / d) for d in ("landing", "out", "seen"))
    os.mkdir(landing)

    def land(name, age_days):
        path = os.path.join(landing, name)
        with open(path, "w") as f:
            f.write("1" + "0" * 400 + "\n")
        os.utime(path, (1_750_000_000 - age_days * 86400,) * 2)

    counts = []
    for name, age in (("new.txt", 0), ("old.txt", 30), ("old.txt", 20)):
        land(name, age)
        run_settlement_ingest(spark, landing, out, seen)
        counts.append(read_settlement_ingest(spark, out).count())
    assert counts == [1, 2, 2]


def test_entities_are_decoded_once(spark):
    assert one(spark, "A&ccedil;a&#237; &#x1F600; &amp;lt; &nope; a & b&apos;", unescape_html) == "Açaí 😀 &lt; &nope; a & b'"


def test_only_whole_payloads_with_text_fields_count(spark):
    payloads = ['{"sourceIPAddress": "1.1.1.1", "userAgent": "cli"}', '{"sourceIPAddress": 5, "userAgent": "cli"} and more',
                '{"sourceIPAddress": 5, "userAgent": "cli"}', '{"userAgent": "c', "", None]
    got = with_event_fields(spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [("1.1.1.1", "cli"), ("N/A", "N/A"), ("N/A", "cli"), *[("N/A", "N/A")] * 3]


def test_payout_jobs_keep_their_totals(spark):
    from tests.conftest import data_dir

    root = data_dir("sf0.001")
    txns = payouts.normalized_batch(payouts.lines_table(spark, root))
    both = payouts.sales_reconciliation(spark, root).agg(F.sum("settled_amount"), F.sum("settled_count")).first()
    assert tuple(both) == tuple(txns.agg(F.sum("amount"), F.count(F.lit(1))).first())
    days = payouts.largest_daily_sales(spark, root)
    assert days.agg(F.sum("sales")).first()[0] == txns.count() and days.filter("amount > day_amount").count() == 0
    lines = payouts.lines_table(spark, root)
    again = lines.union(lines.select(F.lit("zz.txt"), "line_no", "line"))
    with_ids = payouts.instalment_records(lines).filter("txn_id is null or instalment_no is null").filter("usable").count()
    assert payouts.build_monthly_statement(again).agg(F.sum("records")).first()[0] == \
        payouts.build_monthly_statement(lines).agg(F.sum("records")).first()[0] + with_ids
    fees = payouts.fee_audit(spark, root)
    assert fees.filter("rate is not null").count() > 0 and fees.select("source_file", "line_no").distinct().count() == fees.count()
    idle = payouts.terminal_activity(spark, root)
    assert idle.count() == idle.select("terminal_id").distinct().count() and idle.filter("days_idle < 0").count() == 0
    assert payouts.advance_coverage(spark, root).count() == spark.read.parquet(f"{root}/credit_limits.parquet").count()
