"""Money parsing.  Every style yields ``decimal(18,2)``; text that is not a
number yields null instead of failing the job (ANSI mode is on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.common import as_col

MONEY = "decimal(18,2)"

_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def _checked(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast(MONEY))


def _strip_currency(col) -> Column:
    return F.trim(F.regexp_replace(as_col(col), r"^\s*R\$\s*", ""))


def parse_brazilian(col) -> Column:
    """``R$ 1.234,56`` or ``1.234,56``: an optional ``R$`` prefix, every dot a
    thousands separator, the comma the decimal point."""
    t = F.regexp_replace(F.regexp_replace(_strip_currency(col), r"\.", ""), ",", ".")
    return _checked(t)


def parse_dot_decimal(col) -> Column:
    """``1234.56`` with an optional ``R$`` prefix."""
    return _checked(_strip_currency(col))


def parse_sheet_amount(col) -> Column:
    """Stored sheet amounts: a comma means the Brazilian style, else dot-decimal."""
    c = as_col(col)
    return F.when(c.contains(","), parse_brazilian(c)).otherwise(parse_dot_decimal(c))


def parse_cents(col, width: int = 10) -> Column:
    """A fixed-width field of cents: all ``width`` characters must be digits."""
    c = as_col(col)
    return F.when(
        c.rlike(rf"^[0-9]{{{width}}}$"),
        (c.try_cast(f"decimal({width + 2},0)") / F.lit(100)).cast(MONEY),
    )


def parse_amount(col, style: str) -> Column:
    """Dispatch on the style name: ``brazilian``, ``dot``, ``sheet`` or ``cents``."""
    styles = {
        "brazilian": parse_brazilian,
        "dot": parse_dot_decimal,
        "sheet": parse_sheet_amount,
        "cents": parse_cents,
    }
    return styles[style](col)
