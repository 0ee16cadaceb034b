"""Vocabularies that map the site's Persian display text to standard codes.

The values are site data: raw text exactly as the site shows it, paired with
the standard code it stands for.  Lookups are exact on the untrimmed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import ascii_digits, col_of

# Employment type: raw text -> code.  "Project based" appears both with a
# plain space and with a zero-width non-joiner (U+200C).
EMPLOYMENT_TYPES = {
    "تمام وقت": "FULL_TIME",
    "پاره وقت": "PART_TIME",
    "پروژه ای": "PROJECT_BASED",
    "پروژه‌ای": "PROJECT_BASED",
    "کارآموزی": "INTERNSHIP",
    "فریلنسری": "FREELANCE",
    "قراردادی": "CONTRACT",
}

# Work mode: remote and on-site.
WORK_MODES = {
    "دورکاری": "REMOTE",
    "حضوری": "ON_SITE",
}

# Seniority: raw text -> experience level.
EXPERIENCE_LEVELS = {
    "کارآموز": "INTERNSHIP",
    "تازه کار": "JUNIOR",
    "کارشناس": "MID",
    "کارشناس ارشد": "SENIOR",
    "سرپرست": "SENIOR",
    "مدیر": "LEAD",
}

# Degree: raw text -> education level.
EDUCATION_LEVELS = {
    "دیپلم": "DIPLOMA",
    "کاردانی": "ASSOCIATE",
    "کارشناسی": "BACHELOR",
    "کارشناسی ارشد": "MASTER",
    "دکترا": "PHD",
    "دکتری": "PHD",
}

# Military service: required -> COMPLETED, not required -> NOT_REQUIRED.
MILITARY_STATUSES = {
    "الزامی": "COMPLETED",
    "غیرالزامی": "NOT_REQUIRED",
}

# Posting status: active and expired.
JOB_STATUSES = {
    "فعال": "ACTIVE",
    "منقضی": "EXPIRED",
}

# Gender tokens searched as substrings: female ("woman", "lady") and male
# ("man", "gentleman").
FEMALE_TOKENS = ("خانم", "زن")
MALE_TOKENS = ("آقا", "مرد")

# Company size bands, tried in this order as substrings of the
# digit-normalized text; the first one found wins.
COMPANY_SIZES = (
    ("1 تا 10", "SIZE_1_10"),
    ("11 تا 50", "SIZE_11_50"),
    ("51 تا 200", "SIZE_51_200"),
    ("201 تا 500", "SIZE_201_500"),
    ("500", "SIZE_500_PLUS"),
)

# Raw text the extraction jobs synthesize from JSON booleans.
REMOTE_TEXT = "دورکاری"
ON_SITE_TEXT = "حضوری"
EXPIRED_TEXT = "منقضی"
ACTIVE_TEXT = "فعال"
MILITARY_REQUIRED_TEXT = "الزامی"
MILITARY_NOT_REQUIRED_TEXT = "غیرالزامی"

# Offset from a Jalali (solar Hijri) year to the Gregorian year.
JALALI_YEAR_OFFSET = 621

# Standard code domains of the stored enum columns.
WORK_MODE_CODES = ("ON_SITE", "REMOTE", "HYBRID", "UNKNOWN")
JOB_STATUS_CODES = ("ACTIVE", "EXPIRED", "FILLED", "UNKNOWN")
COMPANY_SIZE_CODES = ("SIZE_1_10", "SIZE_11_50", "SIZE_51_200", "SIZE_201_500", "SIZE_500_PLUS", "UNKNOWN")


def lookup(mapping: dict[str, str], c: Column | str, default: str | None = "UNKNOWN") -> Column:
    """Exact lookup of a raw value in a vocabulary; a miss gives ``default``."""
    table = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(table, F.coalesce(col_of(c), F.lit("")))
    return F.coalesce(found, F.lit(default)) if default is not None else found


def gender(c: Column | str) -> Column:
    """ANY when both female and male tokens occur, else the one found, else UNKNOWN."""
    raw = col_of(c)
    female = F.lit(False)
    for token in FEMALE_TOKENS:
        female = female | raw.contains(token)
    male = F.lit(False)
    for token in MALE_TOKENS:
        male = male | raw.contains(token)
    return (
        F.when(raw.isNull() | (raw == ""), F.lit("UNKNOWN"))
        .when(female & male, F.lit("ANY"))
        .when(female, F.lit("FEMALE"))
        .when(male, F.lit("MALE"))
        .otherwise(F.lit("UNKNOWN"))
    )


def company_size(c: Column | str, bands=COMPANY_SIZES) -> Column:
    """First size band whose text occurs in the digit-normalized value."""
    raw = ascii_digits(c)
    expr = None
    for text, code in bands:
        cond = raw.contains(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return F.when(raw.isNull() | (raw == ""), F.lit("UNKNOWN")).otherwise(expr.otherwise(F.lit("UNKNOWN")))
