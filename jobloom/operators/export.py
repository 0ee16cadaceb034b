"""Export views: stored jobs and companies of one site, denormalized.

The site table (a fixed handful of rows) is broadcast explicitly.  Every
other table is joined without a hint: Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE checks
again at run time) and falls back to a shuffle join beyond it, so a
dimension that grows with the data never overflows executor memory.  Skill names are collected per job before the join, so a job's
list is bounded by its own links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOB_EXPORT_COLUMNS = (
    "id", "source", "website_job_id", "source_url", "title", "company_name", "category_name", "sub_category_name",
    "employment_type", "work_mode", "experience_level", "education", "salary_min", "salary_max", "currency",
    "province", "city", "gender", "military_status", "description", "responsibilities", "requirements",
    "benefits", "technologies", "skills", "languages", "published_at", "expires_at", "status", "scraped_at",
    "updated_at",
)

COMPANY_EXPORT_COLUMNS = (
    "id", "source", "website_company_id", "source_url", "name", "industry", "description", "company_size",
    "founded_year", "website", "phone", "email", "address", "province", "city", "linkedin_url", "instagram_url",
    "twitter_url", "benefits", "scraped_at", "updated_at",
)


def site_rows(sites: DataFrame, site_code: str | None) -> DataFrame:
    """(source_id, source) of one site, or of all sites when no code is given."""
    chosen = sites if site_code is None else sites.where(F.col("code") == site_code)
    return F.broadcast(chosen.select(F.col("id").alias("source_id"), F.col("code").alias("source")))


def of_site(table: DataFrame, sites: DataFrame, site_code: str | None) -> DataFrame:
    """Rows of ``table`` whose ``source_id`` belongs to the site (with its code)."""
    return table.join(site_rows(sites, site_code), "source_id")


def skill_names(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Per job, the names of its linked skills, sorted in binary order."""
    names = skills.select(F.col("id").alias("skill_id"), F.col("name").alias("_skill"))
    return (links.select("job_id", "skill_id").join(names, "skill_id")
            .groupBy("job_id").agg(F.sort_array(F.collect_list("_skill")).alias("skills")))


def job_export_view(jobs: DataFrame, sites: DataFrame, companies: DataFrame, categories: DataFrame,
                    employment_types: DataFrame, places: DataFrame, links: DataFrame, skills: DataFrame,
                    site_code: str | None) -> DataFrame:
    """Each stored job of a site with its company, category, sub-category,
    employment type, place and skill names; dangling references give NULL."""
    cat = categories.select("id", "name")
    company = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    category = cat.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    sub_category = cat.select(F.col("id").alias("sub_category_id"), F.col("name").alias("sub_category_name"))
    employment = employment_types.select(F.col("id").alias("employment_type_id"),
                                         F.col("code").alias("employment_type"))
    place = places.select(F.col("id").alias("location_id"), "province", "city")
    job_rows = of_site(jobs, sites, site_code)
    out = (job_rows.join(company, "company_id", "left")
           .join(category, "category_id", "left")
           .join(sub_category, "sub_category_id", "left")
           .join(employment, "employment_type_id", "left")
           .join(place, "location_id", "left")
           .join(skill_names(links, skills).withColumnRenamed("job_id", "id"), "id", "left"))
    return out.select(*JOB_EXPORT_COLUMNS)


def company_export_view(companies: DataFrame, sites: DataFrame, places: DataFrame, site_code: str | None) -> DataFrame:
    """Each stored company of a site with its site code and place."""
    place = places.select(F.col("id").alias("location_id"), "province", "city")
    return of_site(companies, sites, site_code).join(place, "location_id", "left").select(*COMPANY_EXPORT_COLUMNS)


def export_manifest(sites: DataFrame, jobs: DataFrame, companies: DataFrame, exported_at) -> DataFrame:
    """Row counts per site: the export header."""
    job_counts = jobs.groupBy("source_id").agg(F.count(F.lit(1)).alias("job_count"))
    company_counts = companies.groupBy("source_id").agg(F.count(F.lit(1)).alias("company_count"))
    s = sites.select(F.col("id").alias("source_id"), F.col("code").alias("source"))
    return (s.join(job_counts, "source_id", "left").join(company_counts, "source_id", "left").select(
        "source", F.lit(exported_at).cast("timestamp").alias("exported_at"),
        F.coalesce("job_count", F.lit(0)).cast("bigint").alias("job_count"),
        F.coalesce("company_count", F.lit(0)).cast("bigint").alias("company_count")))


def flatten_arrays(df: DataFrame, separator: str = " | ") -> DataFrame:
    """Join every array column's elements with ``separator``; empty gives ''."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "array":
            cols.append(F.array_join(F.col(field.name), separator).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
