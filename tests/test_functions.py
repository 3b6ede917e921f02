"""Edge cases of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions import (
    classify_method,
    decode_brand,
    decode_method,
    mask_tax_id,
    normalize_name,
    normalize_tax_id,
    parse_brazilian,
    parse_cents,
    parse_dates,
    parse_day_first,
    tax_id_kind,
    whole_number,
)
from cardledger.functions.text import key_part, unescape_html


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mask_keeps_other_lengths_bare(spark):
    assert one_col(spark, ["123.456.789.00", "12-3"], mask_tax_id) == ["123.456.789-00", "123"]


def test_normalize_pads_to_cpf_or_cnpj(spark):
    got = one_col(spark, ["1234567800", "1222333000100", "4294"], normalize_tax_id)
    assert got == ["012.345.678-00", "01.222.333/0001-00", "000.000.042-94"]


def test_normalize_numeric_source_drops_leading_zeros(spark):
    plain = one_col(spark, ["00001234567800"], normalize_tax_id)
    numeric = one_col(spark, ["00001234567800"], lambda c: normalize_tax_id(c, drop_leading_zeros=True))
    assert plain == ["00.001.234/5678-00"]
    assert numeric == ["012.345.678-00"]


def test_normalize_never_truncates_and_nulls_without_digits(spark):
    assert one_col(spark, ["123456789012345", "abc", None], normalize_tax_id) == ["123456789012345", None, None]


def test_kind(spark):
    assert one_col(spark, ["1", "1222333000100", "123456789012345", "x"], tax_id_kind) == ["CPF", "CNPJ", "other", None]


def test_brazilian_amounts(spark):
    got = one_col(spark, ["R$ 1.234.567,89", "8,00", "x", None, "1.234"], parse_brazilian)
    assert got == [Decimal("1234567.89"), Decimal("8.00"), None, None, Decimal("1234.00")]


def test_cents_need_all_digits(spark):
    got = one_col(spark, ["0000012345", "-000012345", "", "00000123"], parse_cents)
    assert got == [Decimal("123.45"), None, None, None]


def test_sheet_dates_each_format(spark):
    got = one_col(spark, ["5/3/2025", "05/03/2025 10:00:00", "2025-03-05", "45717", "31/02/2025", "00000000", "nan"],
                  parse_dates)
    assert got == [dt.date(2025, 3, 5)] * 3 + [dt.date(2025, 3, 1), None, None, None]


def test_day_first_rejects_three_digit_day(spark):
    assert one_col(spark, ["005/03/2025", "5/3/2025"], parse_day_first) == [None, dt.date(2025, 3, 5)]


def test_codes(spark):
    assert one_col(spark, ["01", "1", "00", "99"], decode_brand) == ["VISA", "VISA", "00", "99"]
    assert one_col(spark, ["0", "1", "2", "7"], decode_method) == ["Não se aplica", "Crédito", "Débito", "7"]


def test_classify_methods(spark):
    got = one_col(spark, ["Credito parcelado", "Debito", "Voucher", "Débito"], classify_method)
    assert got == ["Crédito", "Débito", "Não se aplica", "Não se aplica"]


def test_normalize_name(spark):
    assert one_col(spark, ["12.345 AÇAÍ  d'Exemplo", "  "], normalize_name) == ["acai dexemplo", ""]


def test_whole_number(spark):
    assert one_col(spark, ["12", "2.0", "nan", "", None, " 3 "], whole_number) == [12, 2, None, None, None, 3]


def test_export_key_part_keeps_accents(spark):
    assert one_col(spark, ["Açaí & Cia. / Loja-1_ "], key_part) == ["Açaí  Cia  Loja-1_"]


def test_html_entities(spark):
    assert one_col(spark, ["A &amp; B &lt;x&gt;"], unescape_html) == ["A & B <x>"]
