"""Typed values parsed from raw text: salaries, dates, years, URLs and ids."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import ascii_digits, col_of, once, strip_unicode
from jobloom.functions.vocab import JALALI_YEAR_OFFSET

MONEY = "decimal(14,2)"
SALARY_UNIT = 1_000_000  # salaries are quoted in millions of toman

_UNSIGNED_DECIMAL = r"([0-9]+(?:\.[0-9]+)?)"


def salary_bounds(raw: Column | str) -> tuple[Column, Column]:
    """(min, max) in toman from salary text such as ``45 - 60 million``.

    All unsigned decimals are found in text order after digit normalization.
    None gives NULLs, one gives min = max, otherwise the first two.  Each is
    multiplied by one million.  A value too large for decimal(14,2) is NULL.
    """
    numbers = F.regexp_extract_all(ascii_digits(raw), F.lit(_UNSIGNED_DECIMAL), 1)
    first = F.get(numbers, 0)
    second = F.coalesce(F.get(numbers, 1), first)

    def money(text: Column) -> Column:
        value = F.try_multiply(text.try_cast("decimal(38,10)"), F.lit(SALARY_UNIT).cast("decimal(7,0)"))
        return value.try_cast(MONEY)

    return money(first), money(second)


# ISO 8601 as accepted by Python's datetime.fromisoformat: an extended or
# basic date, optionally a separator and a time, optionally an offset.
_ISO_DATETIME = (
    r"^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))"
    r"(?:.(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,]\d+)?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:\.\d{1,6})?)?)?)?)?$"
)


def iso_date(raw: Column | str) -> Column:
    """The calendar date of an ISO date-time exactly as written.

    Offsets are ignored (``2026-06-22T01:00+03:30`` is 2026-06-22) and
    anything unparseable, including impossible dates and times, is NULL.
    """
    text = col_of(raw)
    ok = text.rlike(_ISO_DATETIME)

    def grp(i: int) -> Column:
        return F.regexp_extract(text, _ISO_DATETIME, i)

    year = F.when(grp(1) != "", grp(1)).otherwise(grp(4))
    month = F.when(grp(2) != "", grp(2)).otherwise(grp(5))
    day = F.when(grp(3) != "", grp(3)).otherwise(grp(6))
    hour, minute, second = grp(7), grp(8), grp(9)
    time_ok = (
        ((hour == "") | (hour.try_cast("int") < 24))
        & ((minute == "") | (minute.try_cast("int") < 60))
        & ((second == "") | (second.try_cast("int") < 60))
    )
    date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    return F.when(ok & time_ok & (year != "0000"), date)


def jalali_to_gregorian_year(raw: Column | str) -> Column:
    """Jalali year text plus 621; text that is not an integer gives NULL."""
    text = strip_unicode(ascii_digits(col_of(raw)))
    year = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    return F.try_add(year, F.lit(JALALI_YEAR_OFFSET))


def website(raw: Column | str) -> Column:
    """Absolute website URL: empty gives NULL, bare hosts get ``https://``."""
    text = col_of(raw)
    absolute = text.startswith("http://") | text.startswith("https://")
    fixed = F.when(absolute, text).otherwise(F.concat(F.lit("https://"), text))
    return F.when(text.isNotNull() & (text != ""), strip_unicode(fixed))


def job_id_from_url(url: Column | str) -> Column:
    """The job id a URL names: its last all-digit segment, else its last
    non-empty segment, else the URL itself."""
    u = col_of(url)
    segments = F.filter(F.split(F.regexp_replace(u, "/+$", ""), "/"), lambda s: s != "")
    numeric = F.filter(segments, lambda s: s.rlike(r"(?U)^\d+$"))
    return F.coalesce(F.try_element_at(numeric, F.lit(-1)), F.try_element_at(segments, F.lit(-1)), u)


def strip_query(url: Column | str) -> Column:
    """Drop the query string and fragment of a URL."""
    return F.regexp_replace(col_of(url), r"[?#].*$", "")


def resolve_href(href: Column | str, base_url: Column | str) -> Column:
    """Resolve an href against a site's base URL (scheme and host).

    Absolute URLs are kept, ``//host/..`` takes the base scheme, ``/path``
    takes the base origin, other relative paths are joined to the base
    path.  ``.`` and ``..`` segments are resolved.
    """
    h = col_of(href)
    b = col_of(base_url)
    origin = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.-]*):", 1)
    base_path = F.regexp_extract(b, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_dir = F.regexp_replace(base_path, r"[^/]*$", "")
    joined = (
        F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), h)
        .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .when(h.startswith("?") | h.startswith("#"), F.concat(b, h))
        .otherwise(F.concat(origin, F.when(base_dir == "", F.lit("/")).otherwise(base_dir), h))
    )
    return remove_dot_segments(joined)


def remove_dot_segments(url: Column | str) -> Column:
    """Resolve the ``.`` and ``..`` segments of the path, at any depth."""
    u = col_of(url)
    parts = r"^((?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?)([^?#]*)(.*)$"

    def step(kept: Column, segment: Column) -> Column:
        parent = F.when(F.size(kept) > 1, F.slice(kept, 1, F.size(kept) - 1)).otherwise(kept)
        return F.when(segment == ".", kept).when(segment == "..", parent).otherwise(F.array_append(kept, segment))

    path = F.aggregate(F.split(F.regexp_extract(u, parts, 2), "/"), F.array().cast("array<string>"), step)
    resolved = F.concat(F.regexp_extract(u, parts, 1), F.array_join(path, "/"), F.regexp_extract(u, parts, 3))
    return F.when(u.contains("/."), resolved).otherwise(u)


#: Characters by the names they have in HTML, as JSON.
_NAMED = json.dumps({name: char for name, char in html5.items() if name.endswith(";")})


def _decoded(part: Column) -> Column:
    """Text with the character that its leading reference (``&amp;``, ``&#47;``, ``&#x2F;``) stands for."""
    reference = F.regexp_extract(part, r"^&(#[0-9]{1,7};|#[xX][0-9a-fA-F]{1,6};|[0-9A-Za-z]+;)", 1)
    digits = F.regexp_extract(reference, "([0-9a-fA-F]+);", 1)
    code = F.when(reference.rlike("^#[xX]"), digits).otherwise(F.hex(digits.try_cast("bigint")))
    numeric = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
    named = F.try_element_at(F.from_json(F.lit(_NAMED), "map<string,string>"), reference)
    char = F.when(reference.startswith("#"), numeric).when(reference != "", named)
    return F.coalesce(F.concat(char, F.substring(part, F.length(reference) + 2, F.length(part))), part)


def decode_entities(c: Column | str) -> Column:
    """Decode each character reference once: all numeric ones, and all names that HTML knows."""
    def decoded(text: Column) -> Column:
        parts = F.transform(F.split(text, "(?=&)"), _decoded)
        return F.when(text.contains("&"), F.array_join(parts, "")).otherwise(text)

    return once(col_of(c), decoded)
