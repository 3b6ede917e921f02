"""Brazilian tax ids (CPF, 11 digits; CNPJ, 14 digits) as column expressions.

Raw ids arrive masked, as bare digits, with lost leading zeros, padded with
blanks or mis-punctuated.  Everything here is a built-in Spark expression, so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.common import as_col


def digits_only(col) -> Column:
    """The text with every non-digit removed; null when no digit is left."""
    return F.nullif(F.regexp_replace(as_col(col), r"[^0-9]", ""), F.lit(""))


# Masks as capture-group rewrites; each matches only an all-digit text of its
# length, so applying both in turn masks either kind and leaves others bare.
_CNPJ = (r"^([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})$", "$1.$2.$3/$4-$5")
_CPF = (r"^([0-9]{3})([0-9]{3})([0-9]{3})([0-9]{2})$", "$1.$2.$3-$4")


def mask_digits(digits) -> Column:
    """Mask 11 digits as ``ddd.ddd.ddd-dd`` and 14 as ``dd.ddd.ddd/dddd-dd``.

    Other texts are returned unchanged.  Check digits are not verified.  The
    input is referenced once, which keeps generated code small when the
    input is itself a long expression.
    """
    return F.regexp_replace(F.regexp_replace(as_col(digits), *_CNPJ), *_CPF)


def mask_tax_id(col) -> Column:
    """Strip non-digits, then mask an 11- or 14-digit id; other lengths stay bare."""
    return mask_digits(digits_only(col))


# Target width by digit count: 1-11 digits pad to 11, 12-14 to 14.
_PAD_WIDTH = [11] * 11 + [14] * 3


def padded_digits(col, drop_leading_zeros: bool = False) -> Column:
    """Digits padded to a CPF (1-11 digits) or a CNPJ (12-14 digits).

    Longer ids are never truncated.  With ``drop_leading_zeros`` (ids that were
    stored as numbers, such as the settlement feed) leading zeros are removed
    first, so a CNPJ that starts with ``000`` is then read as a CPF.
    """
    d = digits_only(col)
    if drop_leading_zeros:
        d = F.nullif(F.regexp_replace(d, r"^0+", ""), F.lit(""))
    n = F.length(d)
    width = F.coalesce(F.try_element_at(F.array(*[F.lit(w) for w in _PAD_WIDTH]), n), n)
    return F.lpad(d, width, "0")


def normalize_tax_id(col, drop_leading_zeros: bool = False) -> Column:
    """One masked form for any raw tax id text; null when it holds no digit."""
    return mask_digits(padded_digits(col, drop_leading_zeros))


def tax_id_kind(col) -> Column:
    """``CPF`` for 11 padded digits, ``CNPJ`` for 14, ``other`` otherwise;
    null when the text holds no digit."""
    labels = F.create_map(F.lit(11), F.lit("CPF"), F.lit(14), F.lit("CNPJ"))
    n = F.length(padded_digits(col))
    return F.when(n.isNotNull(), F.coalesce(F.try_element_at(labels, n), F.lit("other")))
