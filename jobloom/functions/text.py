"""String rules used by the extraction and normalization jobs.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so the rules stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persian (U+06F0..U+06F9) and Arabic-Indic (U+0660..U+0669) digits, each
# followed by the ASCII digits they stand for.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"

# Unicode white space at either end.  Java's Unicode-aware \s covers
# U+00A0 and the other space separators but not U+200C (zero-width
# non-joiner), which is a letter-joining control in Persian text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed one time however often ``use`` names it.

    Inside an array function Spark computes an expression again wherever it stands.
    """
    return F.get(F.transform(F.array(value), use), 0)


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (NULL stays NULL)."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def strip_array(c: Column | str) -> Column:
    """Strip every element of a string array; an empty array becomes NULL."""
    arr = F.transform(col_of(c), lambda x: strip_unicode(x))
    return F.when(F.size(arr) > 0, arr)


def ascii_digits(c: Column | str) -> Column:
    """Translate Persian and Arabic-Indic digits to ASCII digits."""
    return F.translate(col_of(c), PERSIAN_DIGITS + ARABIC_INDIC_DIGITS, ASCII_DIGITS + ASCII_DIGITS)


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string, otherwise the value itself."""
    c = col_of(c)
    return F.when(c != "", c)


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


def skill_key(c: Column | str) -> Column:
    """Skill matching key: trimmed, lower case, white-space runs collapsed.

    Punctuation is kept, so ``Node.js`` and ``NodeJS`` stay different.
    """
    return F.regexp_replace(F.lower(strip_unicode(c)), r"(?U)\s+", " ")


def percent_encode(c: Column | str) -> Column:
    """Percent-encode UTF-8 bytes, keeping only ``A-Z a-z 0-9 - _ . ~``.

    ``url_encode`` follows HTML form encoding (space as ``+``, ``*`` kept,
    ``~`` encoded); three replacements turn it into strict RFC 3986
    encoding.  A literal ``+`` in the input is encoded as ``%2B`` first, so
    every ``+`` left in the output stands for a space.
    """
    encoded = F.url_encode(col_of(c))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
