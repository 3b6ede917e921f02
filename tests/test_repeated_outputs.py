"""Jobs run twice on one output folder: replaced, appended and refreshed tables."""

from __future__ import annotations

from cardledger.plans import  portal, registry_refresh
from tests.conftest import data_dir


def test_a_second_append_adds_its_rows_again(spark, tmp_dir):
    root = data_dir("sf0.001")
    first = portal.portal_transactions(spark, root, f"{tmp_dir}/t").count()
    assert portal.portal_transactions(spark, root, f"{tmp_dir}/t").count() == 2 * first > 0


def test_a_missing_page_value_keeps_the_stored_one(spark):
    columns = ["tax_id", *registry_refresh.ATTRIBUTES, "email"]
    ddl = ", ".join(f"{c} string" for c in columns)
    registry = spark.createDataFrame([tuple({"tax_id": "1", "name": " A ", "bank": "X", "email": "e"}.get(c) for c in columns)], ddl)
    found = spark.createDataFrame([tuple({"tax_id": t, "name": "A", "cep": "9"}.get(c) for c in columns) for t in "12"], ddl).drop("email")
    merchants = registry_refresh.refreshed(registry, found)
    assert {tuple(r) for r in registry_refresh.changed_attributes(merchants).collect()} == {
        ("1", "cep", None, "9", False), ("2", "name", None, "A", True), ("2", "cep", None, "9", True)}
    assert {(r.tax_id, r.new.name, r.new.bank, r.new.email) for r in merchants.collect()} == {("1", " A ", "X", "e"), ("2", "A", None, None)}
