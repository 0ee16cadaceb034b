"""Validation and quarantine: split records into valid and rejected.

Validation has two tiers.  Tier 1 holds the record-level range rules; the
first failing one is the only reason reported.  Tier 2 holds the business
rules; every failing one is reported, in rule order.  A comparison with a
NULL operand passes.  Rejected records become error rows while the rest of
the batch continues.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rule names, in evaluation order.
JOB_TIER1 = ("salary_min <= salary_max", "expires_at >= published_at")
JOB_TIER2 = (
    "title length >= 2",
    "source_url starts with http",
    "website_job_id not empty",
    "salary_min >= 0",
    "salary_max >= 0",
    "published_at <= as_of + 2 days",
)
COMPANY_TIER1 = ("founded_year between 1900 and 2100",)
COMPANY_TIER2 = (
    "name length >= 2",
    "source_url starts with http",
    "email shape",
    "website starts with http",
)
FOUNDED_YEAR_RANGE = (1900, 2100)
PUBLISH_SLACK_DAYS = 2
EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"

# Error stages and types written to the error log.
STAGE_PARSE, TYPE_PARSE = "PARSE", "ParsingError"
STAGE_PERSIST, TYPE_RANGE = "PERSIST", "ValidationError"
STAGE_VALIDATE, TYPE_RULES = "VALIDATE", "ValidationFailedError"
STAGE_CRAWL, TYPE_CRAWL = "CRAWL", "CrawlError"
TYPE_AMBIGUOUS = "MultipleResultsFound"
# Error type of a page that did not load, by its final fetch outcome.
CRAWL_TYPES = {"permanent": "PermanentCrawlError", "rate_limited": "RateLimitedError", "transient": "TransientCrawlError"}


def _fails(cond: Column) -> Column:
    """True only when the rule is definitely broken (NULL passes)."""
    return F.coalesce(cond, F.lit(False))


def _tiered(tier1: list[tuple[str, Column]], tier2: list[tuple[str, Column]]) -> tuple[Column, Column]:
    first = None
    for name, broken in reversed(tier1):
        first = F.when(_fails(broken), F.lit(name)) if first is None else F.when(_fails(broken), F.lit(name)).otherwise(first)
    all_tier2 = F.filter(F.array(*[F.when(_fails(b), F.lit(n)) for n, b in tier2]), lambda x: x.isNotNull())
    reasons = F.when(first.isNotNull(), F.array(first)).otherwise(all_tier2)
    tier = F.when(first.isNotNull(), F.lit(1)).when(F.size(all_tier2) > 0, F.lit(2))
    return reasons, tier


def job_checks(source_url: Column, as_of: dt.date) -> tuple[Column, Column]:
    latest = F.date_add(F.lit(as_of), PUBLISH_SLACK_DAYS)
    return _tiered(
        [
            (JOB_TIER1[0], F.col("salary_min") > F.col("salary_max")),
            (JOB_TIER1[1], F.col("expires_at") < F.col("published_at")),
        ],
        [
            (JOB_TIER2[0], F.length(F.col("title")) < 2),
            (JOB_TIER2[1], ~source_url.startswith("http")),
            (JOB_TIER2[2], F.col("website_job_id") == ""),
            (JOB_TIER2[3], F.col("salary_min") < 0),
            (JOB_TIER2[4], F.col("salary_max") < 0),
            (JOB_TIER2[5], F.col("published_at") > latest),
        ],
    )


def validate_jobs(norm_jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``valid``, ``tier`` and ``reasons`` (empty when valid) to normalized jobs.

    ``as_of`` replaces the clock: publication may be at most two days after it.
    """
    reasons, tier = job_checks(F.col("url"), as_of)
    return (norm_jobs.withColumn("reasons", reasons).withColumn("tier", tier)
            .withColumn("valid", F.size("reasons") == 0))


def validate_companies(norm_companies: DataFrame) -> DataFrame:
    """Add ``valid``, ``tier`` and ``reasons`` to normalized company profiles."""
    low, high = FOUNDED_YEAR_RANGE
    reasons, tier = _tiered(
        [(COMPANY_TIER1[0], ~F.col("founded_year").between(low, high))],
        [
            (COMPANY_TIER2[0], F.length(F.col("name")) < 2),
            (COMPANY_TIER2[1], ~F.col("url").startswith("http")),
            (COMPANY_TIER2[2], ~F.col("email").rlike(EMAIL_SHAPE)),
            (COMPANY_TIER2[3], ~F.col("website").startswith("http")),
        ],
    )
    return (norm_companies.withColumn("reasons", reasons).withColumn("tier", tier)
            .withColumn("valid", F.size("reasons") == 0))


def job_page_errors(payloads: DataFrame, validated: DataFrame, known_sites: DataFrame) -> DataFrame:
    """One error row per job page that failed extraction or validation.

    ``payloads`` are job pages with their payload error; ``validated`` the
    validated records of the same pages; ``known_sites`` the site codes.
    Pages of unknown sites give a CRAWL row instead.
    """
    codes = F.broadcast(known_sites.select(F.col("code").alias("_code")).distinct())
    pages = payloads.join(codes, payloads["source_code"] == codes["_code"], "left")
    unknown = pages.where(F.col("_code").isNull()).select(
        "source_code", "run_id", "url", F.lit(STAGE_CRAWL).alias("stage"), F.lit(TYPE_CRAWL).alias("error_type"),
        F.lit("UNKNOWN_SITE").alias("rule"))
    parse = pages.where(F.col("_code").isNotNull() & F.col("error").isNotNull()).select(
        "source_code", "run_id", "url", F.lit(STAGE_PARSE).alias("stage"), F.lit(TYPE_PARSE).alias("error_type"),
        F.col("error").alias("rule"))
    bad = validated.join(codes, validated["source_code"] == codes["_code"], "left_semi").where(~F.col("valid"))
    invalid = bad.select(
        "source_code", "run_id", "url",
        F.when(F.col("tier") == 1, F.lit(STAGE_PERSIST)).otherwise(F.lit(STAGE_VALIDATE)).alias("stage"),
        F.when(F.col("tier") == 1, F.lit(TYPE_RANGE)).otherwise(F.lit(TYPE_RULES)).alias("error_type"),
        F.array_join("reasons", "; ").alias("rule"))
    return unknown.unionByName(parse).unionByName(invalid).withColumn("resolved", F.lit(False))


def page_failures(failed: DataFrame) -> DataFrame:
    """Stage, error type and message of pages that a run could not use, one row per worklist position.

    ``failed`` tells whether the page was ``lost``, its ``final_outcome``, and
    the ``tier`` and ``reasons`` of its record (NULL without a record).
    """
    lost, tier = F.col("lost"), F.col("tier")
    crawl_type = F.lit(TYPE_CRAWL)
    for outcome, name in CRAWL_TYPES.items():
        crawl_type = F.when(F.col("final_outcome") == outcome, F.lit(name)).otherwise(crawl_type)
    stage = (F.when(lost, F.lit(STAGE_CRAWL)).when(tier.isNull(), F.lit(STAGE_PARSE))
             .when(tier == 1, F.lit(STAGE_PERSIST)).otherwise(F.lit(STAGE_VALIDATE)))
    error_type = (F.when(lost, crawl_type).when(tier.isNull(), F.lit(TYPE_PARSE))
                  .when(tier == 1, F.lit(TYPE_RANGE)).otherwise(F.lit(TYPE_RULES)))
    message = (F.when(lost, F.lit("page not loaded")).when(tier.isNull(), F.lit("no payload"))
               .otherwise(F.array_join("reasons", "; ")))
    return failed.select("source_code", "run_id", "position", "phase", "job_url", "url", stage.alias("stage"), error_type.alias("error_type"),
                         message.alias("message"))
