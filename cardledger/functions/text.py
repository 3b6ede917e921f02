"""Text cleaning: names for fuzzy matching, export keys, HTML entities,
whole-number parsing."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.common import as_col

# Accented letters and the plain letters they fold to, position by position.
ACCENTED = "ÁÀÂÃÄÅáàâãäåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñÝýÿ"
FOLDED = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNnYyy"

# The named HTML entities as ``name:code point``; a no-break space becomes a blank.
ENTITIES = ",".join(f"{name}:{code}" for name, code in sorted({**name2codepoint, "apos": 39, "nbsp": 32}.items()))


def fold_accents(col) -> Column:
    return F.translate(as_col(col), ACCENTED, FOLDED)


def normalize_name(col) -> Column:
    """Accents folded, lower case, only letters and spaces, spaces squeezed
    and trimmed: ``12.345 AÇAÍ  d'Exemplo`` gives ``acai dexemplo``."""
    t = F.lower(fold_accents(col))
    t = F.regexp_replace(t, r"[^a-z ]", "")
    return F.trim(F.regexp_replace(t, r" +", " "))


def name_tokens(col) -> Column:
    """Words of a normalised name; an empty name has no words."""
    c = as_col(col)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def key_part(col) -> Column:
    """Keep letters (accented too), digits, blank, ``_`` and ``-``; trim right."""
    return F.rtrim(F.regexp_replace(as_col(col), r"[^\p{L}\p{N} _-]", ""))


def unescape_html(col) -> Column:
    """Named and numeric entities decoded once, so ``&amp;lt;`` gives ``&lt;``;
    unknown ones stay as they are."""
    c = as_col(col)

    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z0-9]+);", 1)
        code = F.when(name.rlike("^#[xX]"), F.conv(F.substring(name, 3, 6), 16, 10)).when(
            name.startswith("#"), F.substring(name, 2, 7)).otherwise(F.try_element_at(F.str_to_map(F.lit(ENTITIES)), name))
        code = code.cast("int")
        char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return F.when(known, F.concat(char, F.substring(part, F.length(name) + 3, F.length(part)))).otherwise(part)

    parts = F.transform(F.split(c, "(?=&)"), decoded)
    return F.when(c.contains("&"), F.array_join(parts, "")).otherwise(c)


def whole_number(col) -> Column:
    """A numeric text truncated to an integer (``2.0`` gives 2); else null."""
    c = F.trim(as_col(col))
    return F.when(c.rlike(r"^-?[0-9]+(\.[0-9]*)?$"), c.try_cast("decimal(20,4)").try_cast("int"))


def digits_int(col) -> Column:
    """An all-digit text as an integer; null unless every character is a digit."""
    c = as_col(col)
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))
