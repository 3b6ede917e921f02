"""Operators on small rows built here: survivors, merges, matching, calendars,
periods, numbering, and plan shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardledger.operators.dedupe import first_per_key, last_per_key
from cardledger.plans.advances import quote_advances_for
from cardledger.plans.portal import build_split_periods, fill_calendar
from cardledger.plans.settlement import build_settlement_transactions
from cardledger.plans.terminals import match_names


def test_first_and_last_per_key_with_null_keys(spark):
    df = spark.createDataFrame(
        [("a", 2, "x"), ("a", 1, "y"), (None, 5, "p"), (None, 3, "q")], "k string, o int, v string")
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()}
    last = {r.k: r.v for r in last_per_key(df, ["k"], ["o"]).collect()}
    assert first == {"a": "y", None: "q"}
    assert last == {"a": "x", None: "p"}


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def record(txn_id: str, gross: str = "0000001000", date: str = "20250305") -> str:
    """A made-up settlement record of type 1."""
    line = "1" + "000001" + "00012345678901" + txn_id.rjust(12, "0") + date + "101010" + "1" + "01" + gross
    return line.ljust(489)


def test_settlement_parse_skips_headers_blanks_and_trailers(spark):
    lines = _lines(spark, [
        ("F.txt", 1, "0HEADER".ljust(489)), ("F.txt", 2, ""), ("F.txt", 3, record("7")),
        ("F.txt", 4, "5" + record("8")[1:]), ("F.txt", 5, "9TRAILER"),
    ])
    got = build_settlement_transactions(lines).collect()
    assert sorted(r.txn_id for r in got) == ["7", "8"]


def test_settlement_cut_line_keeps_gross(spark):
    lines = _lines(spark, [("F.txt", 1, record("9")[:60])])
    row = build_settlement_transactions(lines).collect()[0]
    assert row.amount == Decimal("10.00") and row.instalments is None


def test_settlement_first_record_wins_and_zero_ids_collapse(spark):
    lines = _lines(spark, [
        ("B.txt", 1, record("5", gross="0000000200")),
        ("A.txt", 9, record("5", gross="0000000100")),
        ("A.txt", 1, record("0", gross="0000000300")),
        ("A.txt", 2, record("", gross="0000000400")),
    ])
    got = {r.txn_id: r.amount for r in build_settlement_transactions(lines).collect()}
    assert got == {"5": Decimal("1.00"), None: Decimal("3.00")}


def test_match_names_ties_and_one_word(spark):
    left = spark.createDataFrame([("alfa beta gama",), ("alfa beta",), ("alfa",)], "left_name string")
    cands = spark.createDataFrame(
        [("alfa beta",), ("alfa gama beta",), ("zeta beta gama",), ("alfa beta gama",), ("alfa",)], "candidate string")
    got = {r.left_name: (r.match, r.score) for r in match_names(left, cands).collect()}
    assert got["alfa beta gama"] == ("alfa beta gama", 2)
    assert got["alfa beta"] == ("alfa beta", 1)
    assert got["alfa"] == ("N/A:alfa", 0)


def test_match_counts_repeated_words(spark):
    left = spark.createDataFrame([("casa da da praia",)], "left_name string")
    cands = spark.createDataFrame([("casa da praia",), ("casa praia mar",)], "candidate string")
    got = match_names(left, cands).collect()[0]
    assert (got.match, got.score) == ("casa da praia", 3)


def test_match_plan_has_no_cartesian_product(spark):
    left = spark.createDataFrame([("alfa beta",)], "left_name string")
    cands = spark.createDataFrame([("alfa beta",)], "candidate string")
    plan = match_names(left, cands)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_fill_calendar_adds_zero_days_and_keeps_totals(spark):
    daily = spark.createDataFrame([("A", dt.date(2025, 3, 1), Decimal("1210.50")),
                                   ("A", dt.date(2025, 3, 3), Decimal("5.00")),
                                   ("A", dt.date(2025, 4, 1), Decimal("2.00"))],
                                  "tax_id string, date date, amount decimal(18,2)")
    merchants = spark.createDataFrame([("A",), ("B",)], "tax_id string")
    out = fill_calendar(daily, merchants, "2025-03-01", "2025-03-03")
    rows = {(r.tax_id, r.date): r.amount for r in out.collect()}
    assert rows[("A", dt.date(2025, 3, 2))] == Decimal("0")
    assert rows[("B", dt.date(2025, 3, 1))] == Decimal("0")
    assert rows[("A", dt.date(2025, 4, 1))] == Decimal("2.00")
    assert sum(rows.values()) == Decimal("1217.50")
    assert fill_calendar(daily, merchants, "2025-03-03", "2025-03-01").count() == 3


def test_split_periods_share_boundary_days(spark):
    sales = spark.createDataFrame([("123_N_01-01-2025.csv", "01/01/2025 10:00:00"),
                                   ("123_N_01-01-2025.csv", "10/02/2025 10:00:00"),
                                   ("456_M_01-01-2025.csv", "05/01/2025 10:00:00")],
                                  "source_file string, date_time string")
    got = [(r.period_no, r.start_date, r.end_date) for r in build_split_periods(sales).orderBy("tax_id", "period_no").collect()]
    assert got == [(1, dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (2, dt.date(2025, 1, 31), dt.date(2025, 2, 10))]


def test_quote_example(spark):
    limits = spark.createDataFrame([("c1", Decimal("1000.00")), ("c2", Decimal("0")), ("c3", None)],
                                   "customer_id string, limit_amount decimal(18,2)")
    got = {r.instalments: (r.advance, r.instalment_value) for r in quote_advances_for(limits).collect()}
    assert set(got) == {1, 3, 10, 18}
    assert got[1] == (Decimal("813.01"), Decimal("813.01"))
    assert got[3] == (Decimal("644.75"), Decimal("214.92"))


def test_no_python_evaluation_in_batch_plans(spark):
    lines = _lines(spark, [("F.txt", 1, record("7"))])
    plan = build_settlement_transactions(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measured_join_broadcasts_only_under_its_limit(spark):
    from cardledger.operators.joins import join_measured, materialize, measured_bytes

    big = spark.range(0, 1000).select((F.col("id") % 7).cast("int").alias("k"), F.col("id"))
    small = materialize(spark.createDataFrame([(i, f"name-{i}") for i in range(7)] + [(9, None)],
                                              "k int, label string"))
    # 8 rows: 16 bytes overhead and 8 for k each, plus the label texts.
    assert measured_bytes(small) == 8 * 24 + sum(len(f"name-{i}") for i in range(7))
    expected = sorted((r.id, f"name-{r.id % 7}") for r in big.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        under = join_measured(big, small, "k")
        over = join_measured(big, small, "k", limit=10)
        assert sorted((r.id, r.label) for r in under.collect()) == expected
        assert sorted((r.id, r.label) for r in over.collect()) == expected
        assert "BroadcastHashJoin" in _physical_plan(under)
        assert "BroadcastHashJoin" not in _physical_plan(over)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_flagship_sums_sales_before_joining_the_registry(spark):
    from cardledger.plans.settlement import build_merchant_daily_method_state

    # Made-up registry rows for the test: one merchant with a state.
    merchants = spark.createDataFrame([("00000000000007", "SP", "f", 0)],
                                      "tax_id string, state string, _file string, _row long")
    lines = _lines(spark, [("F.txt", 1, record("7")), ("F.txt", 2, record("8"))])
    df = build_merchant_daily_method_state(lines, merchants)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The join sits above the per-merchant/day/method aggregate, never below it.
    assert plan.index("Join") < plan.index("Aggregate")
    assert df.count() >= 1
