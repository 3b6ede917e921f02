"""Code tables of the settlement layout and the payment-method rules.

The tables are literal maps inside the plan, so decoding needs no join and
Catalyst folds them into the generated code.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.common import as_col

# Settlement method codes, in code order.
METHOD_CODES = {
    "0": "Não se aplica",
    "1": "Crédito",
    "2": "Débito",
}

# Settlement card-brand codes, in code order.
BRAND_CODES = {
    "01": "VISA",
    "02": "MASTERCARD",
    "03": "VISA ELECTRON",
    "04": "MAESTRO",
    "12": "ELO CRÉDITO",
    "13": "ELO DÉBITO",
    "16": "AMERICAN EXPRESS",
    "19": "HIPERCARD",
    "20": "HIPER",
    "55": "TICKET RESTAURANTE",
    "56": "TICKET ALIMENTACAO",
    "57": "TICKET CULTURA",
    "58": "TICKET",
    "65": "VR AUTO",
    "66": "VR ALIMENTACAO",
    "67": "VR REFEICAO",
    "68": "VR CULTURA",
    "84": "SODEXO ALIMENTAC",
    "85": "SODEXO REFEICAO",
    "86": "SODEXO COMBUSTIVEL",
    "87": "SODEXO CULTURA",
    "88": "SODEXO GIFT",
    "89": "SODEXO PREMIUM",
}

# Brands accepted by the sales checks, exactly as exported.
ACCEPTED_BRANDS = ("MASTERCARD", "VISA", "ELO", "AMEX")

# Method names used by the ledger.
CREDIT = "Crédito"
DEBIT = "Débito"
NOT_APPLICABLE = "Não se aplica"
PIX = "Pix"


def _literal_map(table: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(table.items())])


def decode(col, table: dict, pad: int | None = None) -> Column:
    """Look a code up in ``table``; unknown codes pass through unchanged.

    With ``pad`` a shorter all-digit code is zero-padded for the lookup only.
    """
    c = as_col(col)
    key = c
    if pad:
        key = F.when(c.rlike(r"^[0-9]+$") & (F.length(c) < pad), F.lpad(c, pad, "0")).otherwise(c)
    return F.coalesce(F.try_element_at(_literal_map(table), key), c)


def decode_method(col) -> Column:
    return decode(col, METHOD_CODES)


def decode_brand(col) -> Column:
    return decode(col, BRAND_CODES, pad=2)


def classify_method(col) -> Column:
    """Portal method text: ``Debito`` → Débito, ``Credito`` → Crédito, else
    Não se aplica.  Case-sensitive, on the raw portal text."""
    c = as_col(col)
    return (
        F.when(c.contains("Debito"), F.lit(DEBIT))
        .when(c.contains("Credito"), F.lit(CREDIT))
        .otherwise(F.lit(NOT_APPLICABLE))
    )


def rename_pix(col) -> Column:
    """The ledger shows ``Não se aplica`` as ``Pix``."""
    c = as_col(col)
    return F.when(c == NOT_APPLICABLE, F.lit(PIX)).otherwise(c)
