"""Column expressions for cleaning card-payment data.

All of them are compositions of built-in Spark functions: no Python runs per
row, so whole-stage code generation covers them.
"""

from cardledger.functions.amounts import (
    parse_amount,
    parse_brazilian,
    parse_cents,
    parse_dot_decimal,
    parse_sheet_amount,
)
from cardledger.functions.codes import (
    ACCEPTED_BRANDS,
    BRAND_CODES,
    METHOD_CODES,
    classify_method,
    decode,
    decode_brand,
    decode_method,
    rename_pix,
)
from cardledger.functions.dates import (
    hhmmss,
    is_blank_marker,
    parse_compact,
    parse_dates,
    parse_day_first,
    parse_iso,
    parse_serial,
)
from cardledger.functions.tax_ids import (
    digits_only,
    mask_digits,
    mask_tax_id,
    normalize_tax_id,
    padded_digits,
    tax_id_kind,
)
from cardledger.functions.text import (
    digits_int,
    fold_accents,
    key_part,
    name_tokens,
    normalize_name,
    unescape_html,
    whole_number,
)

__all__ = [
    "ACCEPTED_BRANDS", "BRAND_CODES", "METHOD_CODES",
    "classify_method", "decode", "decode_brand", "decode_method",
    "digits_int", "digits_only", "fold_accents", "hhmmss", "is_blank_marker",
    "key_part", "mask_digits", "mask_tax_id", "name_tokens", "normalize_name", "normalize_tax_id",
    "padded_digits", "parse_amount", "parse_brazilian", "parse_cents", "parse_compact", "parse_dates",
    "parse_day_first", "parse_dot_decimal", "parse_iso", "parse_serial", "parse_sheet_amount",
    "rename_pix", "tax_id_kind", "unescape_html", "whole_number",
]
