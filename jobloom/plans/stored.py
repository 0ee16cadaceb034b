"""Jobs over the stored tables: scans, lookups, export views and files,
history queries and maintenance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import export, maintenance
from jobloom.operators.ranking import global_rank, top_rows
from jobloom.plans.common import DEFAULT_SITE, Data, raw_jobs
from jobloom.session import materialize
from jobloom.sources import sinks
from jobloom.sources import tables as T

# Export time of a reproducible export (the folder name and header use it).
DEFAULT_EXPORTED_AT = dt.datetime(2027, 1, 1, 0, 0, 0)
DEFAULT_PUBLISH_RUN = "publish-20270101"
# Company chosen by its site id in the deletion example job.
DEFAULT_DELETE_COMPANY_SITE_ID = "1000"
PUBLISHED_TABLES = (T.JOBS, T.COMPANIES, T.JOB_SKILLS, T.PLACES, T.CATEGORIES, T.EMPLOYMENT_TYPES, T.SKILLS, T.SITES)


def _job_export(data: Data, site_code: str | None) -> DataFrame:
    return export.job_export_view(
        data.table(T.JOBS), data.sites, data.table(T.COMPANIES), data.table(T.CATEGORIES),
        data.table(T.EMPLOYMENT_TYPES), data.table(T.PLACES), data.table(T.JOB_SKILLS), data.table(T.SKILLS),
        site_code)


def _company_export(data: Data, site_code: str | None) -> DataFrame:
    return export.company_export_view(data.table(T.COMPANIES), data.sites, data.table(T.PLACES), site_code)


def source_scan(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE) -> DataFrame:
    """All stored jobs of one site, columns as stored."""
    data = Data(spark, root)
    return export.of_site(data.table(T.JOBS), data.sites, site_code).select(
        "id", "website_job_id", "source_url", "title", "company_id", "status", "published_at", "salary_min",
        "salary_max", "updated_at")


def lookup_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Stored jobs looked up by (site, site job id) for every parsed job page."""
    data = Data(spark, root)
    keys = raw_jobs(data).select("source_code", "website_job_id").distinct()
    codes = F.broadcast(data.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
    stored = data.table(T.JOBS).join(codes, "source_id").select(
        "source_code", "website_job_id", F.col("id").alias("job_id"), "title", "status")
    return keys.join(stored, ["source_code", "website_job_id"], "left").select(
        "source_code", "website_job_id", F.col("job_id").isNotNull().alias("found"), "job_id", "title", "status")


JOB_VIEW_COLUMNS = (
    "id", "source", "website_job_id", "title", "company_name", "category_name", "sub_category_name",
    "employment_type", "province", "city", "salary_min", "salary_max", "status", "skills", "scraped_at", "updated_at")


def job_export_view(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE) -> DataFrame:
    """Denormalized export rows of one site's stored jobs."""
    return _job_export(Data(spark, root), site_code).select(*JOB_VIEW_COLUMNS)


def company_export_view(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE) -> DataFrame:
    """Denormalized export rows of one site's stored companies."""
    return _company_export(Data(spark, root), site_code).select(
        "id", "source", "website_company_id", "name", "industry", "company_size", "founded_year", "website",
        "province", "city", "benefits", "scraped_at")


def recent_first(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE) -> DataFrame:
    """One site's stored jobs ranked newest first (ties by id)."""
    data = Data(spark, root)
    jobs = export.of_site(data.table(T.JOBS), data.sites, site_code).select("id", "scraped_at")
    return global_rank(jobs, F.col("scraped_at").desc(), F.col("id").asc()).select("rank", "id", "scraped_at")


def list_page(spark: SparkSession, root: str, limit: int = 100, offset: int = 200) -> DataFrame:
    """One page of stored jobs ordered by id: ``limit`` rows after ``offset``."""
    jobs = Data(spark, root).table(T.JOBS).select("id", "website_job_id")
    page = top_rows(jobs, limit, F.col("id").asc(), skip=offset, name="position")
    return page.select("position", "id", "website_job_id")


def unresolved_errors(spark: SparkSession, root: str, limit: int = 100) -> DataFrame:
    """The newest unresolved errors over all sites."""
    errors = Data(spark, root).table(T.ERRORS).where(~F.col("resolved"))
    top = top_rows(errors.select("id", "stage", "error_type", "created_at"), limit,
                   F.col("created_at").desc(), F.col("id").asc())
    return top.select("rank", "id", "stage", "error_type", "created_at")


def last_successful_run(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the successful run that finished last."""
    history = Data(spark, root).table(T.RUNS)
    return maintenance.last_successful_runs(history).select(
        "source_id", F.col("id").alias("run_id"), "finished_at", "jobs_found")


def export_manifest(spark: SparkSession, root: str, exported_at: dt.datetime = DEFAULT_EXPORTED_AT) -> DataFrame:
    """Export header per site: job and company row counts."""
    data = Data(spark, root)
    return export.export_manifest(data.sites, data.table(T.JOBS), data.table(T.COMPANIES), exported_at)


def resolve_errors(spark: SparkSession, root: str, stage: str = "CRAWL") -> DataFrame:
    """Stored errors after marking those of one stage as resolved."""
    errors = Data(spark, root).table(T.ERRORS)
    chosen = errors.where(F.col("stage") == stage)
    return maintenance.resolve_errors(errors, chosen).select("id", "stage", "resolved")


def delete_entities(spark: SparkSession, root: str,
                    website_company_id: str = DEFAULT_DELETE_COMPANY_SITE_ID) -> DataFrame:
    """Jobs after deleting the companies with a given site id (SET NULL on
    their jobs), with the number of companies removed."""
    data = Data(spark, root)
    companies = data.table(T.COMPANIES)
    chosen = companies.where(F.col("website_company_id") == website_company_id)
    after = maintenance.delete_companies(companies, data.table(T.JOBS), data.table(T.JOB_SKILLS), chosen)
    removed = after["deleted"].agg(F.count(F.lit(1))).scalar()
    return after["job_posts"].select(F.col("id").alias("job_id"), "company_id",
                                     removed.cast("bigint").alias("deleted_companies"))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that break a declared length, enum, unique or reference rule."""
    data = Data(spark, root)
    return maintenance.check_constraints(
        data.table(T.JOBS), data.table(T.COMPANIES), data.table(T.JOB_SKILLS), data.sites, data.table(T.PLACES),
        data.table(T.CATEGORIES), data.table(T.EMPLOYMENT_TYPES), data.table(T.SKILLS))


# --- file exports ---------------------------------------------------------------

def _export_folder(out_root: str, site_code: str, exported_at: dt.datetime) -> str:
    return f"{out_root.rstrip('/')}/{sinks.export_folder_name(site_code, exported_at)}"


def _export_header(data: Data, site_code: str, exported_at: dt.datetime) -> DataFrame:
    return export.export_manifest(data.sites.where(F.col("code") == site_code), data.table(T.JOBS),
                                  data.table(T.COMPANIES), exported_at)


def write_json_export(jobs: DataFrame, companies: DataFrame, header: DataFrame, folder: str) -> dict[str, str]:
    """Jobs and companies as JSON lines, and the header, under ``folder``."""
    paths = {"jobs_json": f"{folder}/jobs.jsonl", "companies_json": f"{folder}/companies.jsonl",
             "header": f"{folder}/header.json"}
    sinks.write_json_lines(jobs, paths["jobs_json"])
    sinks.write_json_lines(companies, paths["companies_json"])
    sinks.write_json_lines(header, paths["header"])
    return paths


def write_flat_export(jobs: DataFrame, companies: DataFrame, folder: str) -> dict[str, str]:
    """Jobs and companies as CSV files with header rows, arrays flattened."""
    paths = {"jobs_csv": f"{folder}/jobs.csv", "companies_csv": f"{folder}/companies.csv"}
    sinks.write_csv(export.flatten_arrays(jobs), paths["jobs_csv"])
    sinks.write_csv(export.flatten_arrays(companies), paths["companies_csv"])
    return paths


def export_site(data: Data, out_root: str, site_code: str, exported_at: dt.datetime) -> dict[str, str]:
    """Write one site's jobs and companies as JSON lines and flat CSV tables,
    plus the header, under ``<out_root>/<site>_<yyyyMMdd_HHmmss>/``.

    Both formats are written from one materialized copy of each export
    view, so the star joins behind the views run once.
    """
    folder = _export_folder(out_root, site_code, exported_at)
    jobs = materialize(_job_export(data, site_code))
    companies = materialize(_company_export(data, site_code))
    paths = write_json_export(jobs, companies, _export_header(data, site_code, exported_at), folder)
    paths.update(write_flat_export(jobs, companies, folder))
    return paths


def json_export(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE,
                exported_at: dt.datetime = DEFAULT_EXPORTED_AT, out_root: str | None = None) -> DataFrame:
    """Write a site's export as JSON lines (with its header) and read the job
    file back: each job's id, ``salary_min`` as written and the number of
    keys in its object."""
    data = Data(spark, root)
    folder = _export_folder(out_root or sinks.work_root(spark, "exports"), site_code, exported_at)
    paths = write_json_export(_job_export(data, site_code).select(*JOB_VIEW_COLUMNS), _company_export(data, site_code),
                              _export_header(data, site_code, exported_at), folder)
    text = spark.read.text(paths["jobs_json"])
    return text.select(F.get_json_object("value", "$.id").alias("id"),
                       F.get_json_object("value", "$.salary_min").alias("salary_min"),
                       F.size(F.json_object_keys("value")).cast("int").alias("key_count"))


def flat_export(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE,
                exported_at: dt.datetime = DEFAULT_EXPORTED_AT, out_root: str | None = None) -> DataFrame:
    """Write a site's flat (spreadsheet-ready) files and read the job file back."""
    data = Data(spark, root)
    folder = _export_folder(out_root or sinks.work_root(spark, "exports"), site_code, exported_at)
    jobs = _job_export(data, site_code)
    paths = write_flat_export(jobs, _company_export(data, site_code), folder)
    back = sinks.read_csv(spark, paths["jobs_csv"], export.flatten_arrays(jobs).schema)
    return back.select("id", "benefits", "technologies", "languages", "skills")


def export_source(spark: SparkSession, root: str, site_code: str = DEFAULT_SITE,
                  exported_at: dt.datetime = DEFAULT_EXPORTED_AT, out_root: str | None = None) -> DataFrame:
    """Export all stored jobs and companies of a site (nested JSON, flat CSV
    and header) and report the rows each written file holds."""
    data = Data(spark, root)
    out_root = out_root or sinks.work_root(spark, "exports")
    paths = export_site(data, out_root, site_code, exported_at)
    parts = []
    for name, path in paths.items():
        if name.endswith("_csv"):
            df = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
        else:
            df = spark.read.text(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_tables(spark: SparkSession, root: str, run_id: str = DEFAULT_PUBLISH_RUN,
                   out_root: str | None = None, finished_at: dt.datetime = DEFAULT_EXPORTED_AT) -> DataFrame:
    """Publish the stored tables as one run folder, marker last, and report
    each table's row count read back from the latest finished run."""
    data = Data(spark, root)
    out_root = out_root or sinks.work_root(spark, "published")
    sinks.publish_tables({name: data.table(name) for name in PUBLISHED_TABLES}, out_root, run_id, finished_at, spark)
    latest = sinks.latest_published_run(spark, out_root)
    parts = [sinks.read_published(spark, out_root, name, latest).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in PUBLISHED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- DuckDB statements of the expected results (used by the tests) -------------------

SOURCE_SCAN_SQL = """
SELECT j.id, j.website_job_id, j.source_url, j.title, j.company_id, j.status, j.published_at, j.salary_min,
       j.salary_max, j.updated_at
FROM job_posts j JOIN job_sites s ON j.source_id = s.id
WHERE s.code = 'karyab'
"""

JOB_EXPORT_VIEW_SQL = """
WITH sk AS (
  SELECT l.job_id, list_sort(list(t.name)) AS skills
  FROM job_skill_links l JOIN skill_terms t ON l.skill_id = t.id
  GROUP BY l.job_id)
SELECT j.id, s.code AS source, j.website_job_id, j.title, e.name AS company_name, c.name AS category_name,
       sc.name AS sub_category_name, w.code AS employment_type, p.province, p.city, j.salary_min, j.salary_max,
       j.status, sk.skills, j.scraped_at, j.updated_at
FROM job_posts j
JOIN job_sites s ON j.source_id = s.id
LEFT JOIN employers e ON j.company_id = e.id
LEFT JOIN job_categories c ON j.category_id = c.id
LEFT JOIN job_categories sc ON j.sub_category_id = sc.id
LEFT JOIN work_types w ON j.employment_type_id = w.id
LEFT JOIN places p ON j.location_id = p.id
LEFT JOIN sk ON sk.job_id = j.id
WHERE s.code = 'karyab'
"""

COMPANY_EXPORT_VIEW_SQL = """
SELECT e.id, s.code AS source, e.website_company_id, e.name, e.industry, e.company_size, e.founded_year, e.website,
       p.province, p.city, e.benefits, e.scraped_at
FROM employers e
JOIN job_sites s ON e.source_id = s.id
LEFT JOIN places p ON e.location_id = p.id
WHERE s.code = 'karyab'
"""

RECENT_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY j.scraped_at DESC, j.id ASC) AS rank, j.id, j.scraped_at
FROM job_posts j JOIN job_sites s ON j.source_id = s.id
WHERE s.code = 'karyab'
"""

LIST_PAGE_SQL = """
SELECT position, id, website_job_id
FROM (SELECT row_number() OVER (ORDER BY id) AS position, id, website_job_id FROM job_posts) t
WHERE position BETWEEN 201 AND 300
"""

UNRESOLVED_ERRORS_SQL = """
SELECT rank, id, stage, error_type, created_at
FROM (SELECT row_number() OVER (ORDER BY created_at DESC, id ASC) AS rank, id, stage, error_type, created_at
      FROM error_log WHERE NOT resolved) t
WHERE rank <= 100
"""

LAST_SUCCESSFUL_RUN_SQL = """
SELECT source_id, id AS run_id, finished_at, jobs_found
FROM (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY finished_at DESC, id DESC) AS rn
      FROM run_history WHERE status = 'SUCCESS' AND finished_at IS NOT NULL) t
WHERE rn = 1
"""

EXPORT_MANIFEST_SQL = """
SELECT s.code AS source, TIMESTAMP '2027-01-01 00:00:00' AS exported_at,
       (SELECT count(*) FROM job_posts j WHERE j.source_id = s.id) AS job_count,
       (SELECT count(*) FROM employers e WHERE e.source_id = s.id) AS company_count
FROM job_sites s
"""

RESOLVE_ERRORS_SQL = """
SELECT id, stage, CASE WHEN stage = 'CRAWL' THEN true ELSE resolved END AS resolved
FROM error_log
"""

DELETE_ENTITIES_SQL = """
WITH gone AS (SELECT id FROM employers WHERE website_company_id = '1000')
SELECT j.id AS job_id,
       CASE WHEN j.company_id IN (SELECT id FROM gone) THEN NULL ELSE j.company_id END AS company_id,
       (SELECT count(*) FROM gone) AS deleted_companies
FROM job_posts j
"""

CHECK_CONSTRAINTS_SQL = """
WITH v AS (
  SELECT 'job_posts' AS table_name, id AS row_id, 'length' AS rule, 'title' AS column_name FROM job_posts WHERE length(title) > 300
  UNION ALL SELECT 'job_posts', id, 'length', 'source_url' FROM job_posts WHERE length(source_url) > 1000
  UNION ALL SELECT 'job_posts', id, 'length', 'website_job_id' FROM job_posts WHERE length(website_job_id) > 150
  UNION ALL SELECT 'employers', id, 'length', 'name' FROM employers WHERE length(name) > 255
  UNION ALL SELECT 'employers', id, 'length', 'source_url' FROM employers WHERE length(source_url) > 1000
  UNION ALL SELECT 'job_posts', id, 'enum', 'status' FROM job_posts
            WHERE status NOT IN ('ACTIVE', 'EXPIRED', 'FILLED', 'UNKNOWN')
  UNION ALL SELECT 'job_posts', id, 'enum', 'work_mode' FROM job_posts
            WHERE work_mode NOT IN ('ON_SITE', 'REMOTE', 'HYBRID', 'UNKNOWN')
  UNION ALL SELECT 'employers', id, 'enum', 'company_size' FROM employers
            WHERE company_size NOT IN ('SIZE_1_10', 'SIZE_11_50', 'SIZE_51_200', 'SIZE_201_500', 'SIZE_500_PLUS', 'UNKNOWN')
  UNION ALL SELECT 'job_posts', id, 'unique', 'website_job_id' FROM job_posts j
            WHERE (SELECT count(*) FROM job_posts k WHERE k.source_id = j.source_id AND k.website_job_id = j.website_job_id) > 1
  UNION ALL SELECT 'job_skill_links', id, 'unique', 'skill_id' FROM job_skill_links l
            WHERE (SELECT count(*) FROM job_skill_links m WHERE m.job_id = l.job_id AND m.skill_id = l.skill_id) > 1
  UNION ALL SELECT 'job_posts', id, 'orphan', 'source_id' FROM job_posts
            WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM job_sites)
  UNION ALL SELECT 'job_posts', id, 'orphan', 'company_id' FROM job_posts
            WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT id FROM employers)
  UNION ALL SELECT 'job_posts', id, 'orphan', 'category_id' FROM job_posts
            WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT id FROM job_categories)
  UNION ALL SELECT 'job_posts', id, 'orphan', 'employment_type_id' FROM job_posts
            WHERE employment_type_id IS NOT NULL AND employment_type_id NOT IN (SELECT id FROM work_types)
  UNION ALL SELECT 'job_posts', id, 'orphan', 'location_id' FROM job_posts
            WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM places)
  UNION ALL SELECT 'employers', id, 'orphan', 'source_id' FROM employers
            WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT id FROM job_sites)
  UNION ALL SELECT 'employers', id, 'orphan', 'location_id' FROM employers
            WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM places)
  UNION ALL SELECT 'job_skill_links', id, 'orphan', 'job_id' FROM job_skill_links
            WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job_posts)
  UNION ALL SELECT 'job_skill_links', id, 'orphan', 'skill_id' FROM job_skill_links
            WHERE skill_id IS NOT NULL AND skill_id NOT IN (SELECT id FROM skill_terms))
SELECT DISTINCT * FROM v
"""
