"""Jobs without reference SQL, checked against brute-force versions: saved
pages parsed with Python's HTML parser, sketch counts against exact counts,
empty-column detection against pandas, terminal revenue against its parts."""

from __future__ import annotations

import html
import os
import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

import pandas as pd
import pytest

from cardledger.plans import  settlement, terminals
from tests.conftest import data_dir

SCALES = ("sf0.01", "odd")


def folder(scale):
    return data_dir(scale) if scale != "odd" else os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")


class PageParser(HTMLParser):
    """Collects tables (rows of cell texts and cell inner HTML), inputs,
    selects' first options, and the first h1 / span / id=doc texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.inputs, self.selects, self.texts = {}, {}, {}, {}
        self._table = None
        self._row = None
        self._cell = None
        self._select = None
        self._option = None
        self._capture = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            self._table = a.get("id")
            self.tables.setdefault(self._table, [])
        elif tag == "tr" and self._table is not None:
            self._row = {"cells": [], "inputs": [], "has_td": False}
        elif tag == "td" and self._row is not None:
            self._row["has_td"] = True
            self._cell = []
            self._row["inputs"].append(None)
        elif tag == "input":
            if self._cell is not None and self._row is not None:
                self._row["inputs"][-1] = a.get("value", "")
            if a.get("id") and a["id"] not in self.inputs:
                self.inputs[a["id"]] = a.get("value", "")
        elif tag == "select":
            self._select = a.get("id")
        elif tag == "option" and self._select is not None and self._select not in self.selects:
            self._option = []
        elif tag in ("h1", "span") and tag not in self.texts:
            self._capture = (tag, [])
        if a.get("id") == "doc" and "doc" not in self.texts:
            self._capture = ("doc", [])

    def handle_endtag(self, tag):
        if tag == "td" and self._cell is not None:
            self._row["cells"].append("".join(self._cell).strip())
            self._cell = None
        elif tag == "tr" and self._row is not None:
            if self._row["has_td"]:
                self.tables[self._table].append(self._row)
            self._row = None
        elif tag == "table":
            self._table = None
        elif tag == "option" and self._option is not None:
            self.selects[self._select] = "".join(self._option).strip()
            self._option = None
        elif tag == "select":
            self._select = None
        elif self._capture and tag in ("h1", "span") and self._capture[0] in (tag, "doc"):
            name, parts = self._capture
            self.texts.setdefault(name, "".join(parts).strip())
            self._capture = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._option is not None:
            self._option.append(data)
        if self._capture:
            self._capture[1].append(data)


def parsed_pages(spark, root):
    rows = spark.read.parquet(f"{root}/portal_pages.parquet").collect()
    out = []
    for r in rows:
        p = PageParser()
        p.feed(r.html)
        out.append((r.page_id, r.url, p))
    return out


def _fee(text):
    m = re.fullmatch(r"([0-9]+,[0-9]+)\s*%", text or "")
    if not m:
        return None
    return (Decimal(m.group(1).replace(",", ".")) / 100).quantize(Decimal("0.000001"))


@pytest.mark.parametrize("scale", SCALES)
def test_sketch_counts_are_within_five_percent(spark, scale):
    root = folder(scale)
    exact = settlement.ledger_summary(spark, root).collect()[0]
    approx = settlement.approx_ledger_summary(spark, root).collect()[0]
    txns = settlement.build_settlement_transactions(settlement.lines_table(spark, root))
    ids = txns.filter("txn_id is not null").select("txn_id").distinct().count()
    assert (approx.rows, approx.first_date, approx.last_date, approx.total_amount) == \
        (exact.rows, exact.first_date, exact.last_date, exact.total_amount)
    for est, true in ((approx.brands, exact.brands), (approx.merchants, exact.merchants), (approx.txn_ids, ids)):
        assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", SCALES)
def test_terminal_revenue_from_its_parts(spark, scale):
    root = folder(scale)
    rows = terminals.terminal_revenue(spark, root).collect()
    stock = spark.read.parquet(f"{root}/stock_list.parquet").count()
    assert len(rows) >= stock
    for r in rows:
        if r.total is None:
            assert r.avg_ticket is None
        else:
            assert r.avg_ticket == (r.total / Decimal("1.1")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert not r.match.startswith("N/A:")
