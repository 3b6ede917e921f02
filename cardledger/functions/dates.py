"""Date parsing.  Each format is tried on the original text, and a text that
is not a real date gives null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.common import as_col

# Spreadsheet serial days count from this date; 2958465 is 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_MAX = 2958465

# Texts that spreadsheets and dataframe libraries write for a missing value.
BLANK_MARKERS = ("nan", "NaT", "None")


def parse_compact(col) -> Column:
    """``yyyyMMdd``; ``00000000`` and ``20250231`` give null."""
    c = as_col(col)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_day_first(col) -> Column:
    """``d/M/yyyy`` with one- or two-digit day and month; a time part after a
    blank is ignored."""
    c = as_col(col)
    day = F.regexp_extract(c, r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})( |$)", 1)
    return F.when(day != "", F.try_to_date(day, "d/M/yyyy"))


def parse_iso(col) -> Column:
    """``yyyy-MM-dd``, optionally followed by a blank and a time."""
    c = as_col(col)
    day = F.regexp_extract(c, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( |T|$)", 1)
    return F.when(day != "", F.try_to_date(day, "yyyy-MM-dd"))


def parse_serial(col) -> Column:
    """Spreadsheet serial days since 1899-12-30."""
    c = as_col(col)
    n = F.when(c.rlike(r"^[0-9]{1,7}$"), c.try_cast("int"))
    return F.when(n <= SERIAL_MAX, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), n))


_PARSERS = {
    "compact": parse_compact,
    "day_first": parse_day_first,
    "iso": parse_iso,
    "serial": parse_serial,
}

SHEET_FORMATS = ("iso", "day_first", "serial")


def parse_dates(col, formats=SHEET_FORMATS) -> Column:
    """The first format, in the given order, that reads the text as a date."""
    return F.coalesce(*[_PARSERS[f](col) for f in formats])


def is_blank_marker(col) -> Column:
    """Null, empty after trimming, or one of the missing-value markers."""
    c = as_col(col)
    return c.isNull() | (F.trim(c) == "") | c.isin(*BLANK_MARKERS)


def hhmmss(col) -> Column:
    """Six digits ``HHmmss`` as ``HH:mm:ss`` text; null otherwise."""
    c = as_col(col)
    return F.when(
        c.rlike(r"^[0-9]{6}$"),
        F.concat(F.substring(c, 1, 2), F.lit(":"), F.substring(c, 3, 2), F.lit(":"), F.substring(c, 5, 2)),
    )
