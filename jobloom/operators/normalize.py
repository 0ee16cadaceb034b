"""Normalization jobs: raw records to typed, standardized records.

Every string is stripped of Unicode white space at both ends (arrays
element-wise, an empty array becoming NULL).  Vocabulary lookups use the raw,
untrimmed text.  Each job is a single ``select`` of built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions import vocab
from jobloom.functions.text import empty_if_null, strip_array, strip_unicode
from jobloom.functions.values import MONEY, iso_date, jalali_to_gregorian_year, salary_bounds, website

CURRENCY = "IRT"


def _optional(name: str) -> F.Column:
    return F.col(name)


def normalize_jobs(raw: DataFrame) -> DataFrame:
    """Typed jobs from raw job records (detail pages or summaries).

    Columns missing from ``raw`` (summaries carry fewer fields) are read as
    NULL.
    """
    optional = ("raw_education", "raw_military_status", "raw_description", "raw_technologies",
                "raw_languages", "raw_skills", "raw_benefits", "raw_expires_at", "raw_experience_level",
                "raw_gender", "raw_category", "raw_employment_type", "raw_salary", "raw_province",
                "raw_city", "raw_company_url", "record_source")
    for name in optional:
        if name not in raw.columns:
            kind = "array<string>" if name in ("raw_technologies", "raw_languages", "raw_skills", "raw_benefits") else "string"
            raw = raw.withColumn(name, F.lit(None).cast(kind))
    salary_min, salary_max = salary_bounds("raw_salary")
    passthrough = [c for c in ("fetched_at", "landed_at", "html_digest", "pos", "phase", "seq", "error")
                   if c in raw.columns]
    return raw.select(
        "source_code", "run_id", "url",
        strip_unicode(empty_if_null("website_job_id")).alias("website_job_id"),
        strip_unicode(empty_if_null("raw_title")).alias("title"),
        strip_unicode("raw_company_name").alias("company_name"),
        strip_unicode("raw_category").alias("category_name"),
        F.lit(None).cast("string").alias("sub_category_name"),
        vocab.lookup(vocab.EMPLOYMENT_TYPES, "raw_employment_type", default=None).alias("employment_type_code"),
        vocab.lookup(vocab.WORK_MODES, "raw_work_mode").alias("work_mode"),
        vocab.lookup(vocab.EXPERIENCE_LEVELS, "raw_experience_level").alias("experience_level"),
        vocab.lookup(vocab.EDUCATION_LEVELS, "raw_education").alias("education"),
        vocab.gender("raw_gender").alias("gender"),
        vocab.lookup(vocab.MILITARY_STATUSES, "raw_military_status").alias("military_status"),
        salary_min.alias("salary_min"),
        salary_max.alias("salary_max"),
        F.lit(CURRENCY).alias("currency"),
        strip_unicode("raw_province").alias("province"),
        strip_unicode("raw_city").alias("city"),
        strip_unicode("raw_description").alias("description"),
        strip_array("raw_benefits").alias("benefits"),
        strip_array("raw_technologies").alias("technologies"),
        strip_array("raw_skills").alias("skills"),
        strip_array("raw_languages").alias("languages"),
        iso_date("raw_published_at").alias("published_at"),
        iso_date("raw_expires_at").alias("expires_at"),
        vocab.lookup(vocab.JOB_STATUSES, "raw_status").alias("status"),
        F.col("raw_company_url"),
        F.coalesce(F.col("record_source"), F.lit("detail")).alias("record_source"),
        *passthrough,
    )


NORMALIZED_JOB_COLUMNS = (
    "source_code", "run_id", "url", "website_job_id", "title", "employment_type_code", "work_mode",
    "experience_level", "gender", "salary_min", "salary_max", "published_at", "status",
)


def normalize_companies(raw: DataFrame) -> DataFrame:
    """Typed company profiles from raw company records."""
    passthrough = [c for c in ("fetched_at", "landed_at") if c in raw.columns]
    return raw.select(
        "source_code", "run_id", "url",
        strip_unicode("website_company_id").alias("website_company_id"),
        strip_unicode(empty_if_null("raw_name")).alias("name"),
        strip_unicode("raw_industry").alias("industry"),
        vocab.company_size("raw_company_size").alias("company_size"),
        jalali_to_gregorian_year("raw_founded_year").alias("founded_year"),
        website("raw_website").alias("website"),
        strip_unicode("raw_province").alias("province"),
        strip_unicode("raw_city").alias("city"),
        strip_unicode("raw_description").alias("description"),
        strip_array("raw_benefits").alias("benefits"),
        F.lit(None).cast("string").alias("email"),
        *passthrough,
    )


NORMALIZED_COMPANY_COLUMNS = (
    "source_code", "run_id", "url", "website_company_id", "name", "industry", "company_size", "founded_year",
    "website", "province", "city",
)

__all__ = ["normalize_jobs", "normalize_companies", "MONEY"]
