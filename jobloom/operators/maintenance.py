"""Table maintenance: constraint checks, deletes with their declared
actions, error resolution and history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.vocab import COMPANY_SIZE_CODES, JOB_STATUS_CODES, WORK_MODE_CODES

# Declared maximum lengths (in characters) of stored string columns.
LENGTH_LIMITS = {
    "job_posts": {"title": 300, "source_url": 1000, "website_job_id": 150},
    "employers": {"name": 255, "source_url": 1000},
}
# Declared enum domains of stored columns.
ENUM_DOMAINS = {
    "job_posts": {"status": JOB_STATUS_CODES, "work_mode": WORK_MODE_CODES},
    "employers": {"company_size": COMPANY_SIZE_CODES},
}
VIOLATION_COLUMNS = ("table_name", "row_id", "rule", "column_name")


def _violation(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"))


def _broken_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows that break a length or enum rule of their table, from one pass over it."""
    broken = [("length", column, F.length(column) > limit) for column, limit in LENGTH_LIMITS.get(table, {}).items()]
    broken += [("enum", column, ~F.col(column).isin(*domain)) for column, domain in ENUM_DOMAINS.get(table, {}).items()]
    found = F.array(*(F.when(rule, F.struct(F.lit(name).alias("rule"), F.lit(column).alias("column_name")))
                      for name, column, rule in broken))
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                     F.inline(F.filter(found, lambda one: one.isNotNull())))


def _orphans(child: DataFrame, table: str, fk: str, parent: DataFrame, small_parent: bool) -> DataFrame:
    """Child rows whose foreign key names no parent.  ``small_parent`` marks
    the fixed site table, broadcast explicitly; other parents are left to
    Spark's size-checked join choice."""
    parent_ids = parent.select(F.col("id").alias(fk)).distinct()
    if small_parent:
        parent_ids = F.broadcast(parent_ids)
    missing = child.where(F.col(fk).isNotNull()).join(parent_ids, fk, "left_anti")
    return _violation(missing, table, "orphan", fk)


def _duplicates(df: DataFrame, table: str, key: list[str], column: str) -> DataFrame:
    """Every row whose key occurs more than once.

    Keys are counted with map-side partial aggregation; only repeated keys
    are joined back, so a heavily repeated key never lands whole in one
    window partition.
    """
    repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    return _violation(df.join(repeated, key, "left_semi"), table, "unique", column)


def check_constraints(jobs: DataFrame, companies: DataFrame, links: DataFrame, sites: DataFrame, places: DataFrame,
                      categories: DataFrame, employment_types: DataFrame, skills: DataFrame) -> DataFrame:
    """Stored rows that break a declared length, enum, uniqueness or
    reference rule; one row per (table, row, rule, column)."""
    parts = [_broken_rows(jobs, "job_posts"), _broken_rows(companies, "employers")]
    parts.append(_duplicates(jobs, "job_posts", ["source_id", "website_job_id"], "website_job_id"))
    parts.append(_duplicates(links, "job_skill_links", ["job_id", "skill_id"], "skill_id"))
    parts += [
        _orphans(jobs, "job_posts", "source_id", sites, True),
        _orphans(jobs, "job_posts", "company_id", companies, False),
        _orphans(jobs, "job_posts", "category_id", categories, False),
        _orphans(jobs, "job_posts", "employment_type_id", employment_types, False),
        _orphans(jobs, "job_posts", "location_id", places, False),
        _orphans(companies, "employers", "source_id", sites, True),
        _orphans(companies, "employers", "location_id", places, False),
        _orphans(links, "job_skill_links", "job_id", jobs, False),
        _orphans(links, "job_skill_links", "skill_id", skills, False),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def delete_companies(companies: DataFrame, jobs: DataFrame, links: DataFrame, chosen: DataFrame) -> dict[str, DataFrame]:
    """Delete the chosen companies and apply the schema's actions.

    Jobs referencing a deleted company keep existing with ``company_id``
    set to NULL (SET NULL); skill links are untouched.  Returns the new
    tables and ``deleted``, the removed company rows.
    """
    doomed = chosen.select(F.col("id").alias("_gone")).distinct()
    kept_companies = companies.join(doomed, companies["id"] == doomed["_gone"], "left_anti")
    jobs_after = (jobs.join(doomed, jobs["company_id"] == doomed["_gone"], "left")
                  .withColumn("company_id", F.when(F.col("_gone").isNull(), F.col("company_id"))).drop("_gone"))
    deleted = companies.join(doomed, companies["id"] == doomed["_gone"], "left_semi")
    return {"employers": kept_companies, "job_posts": jobs_after, "job_skill_links": links, "deleted": deleted}


def delete_jobs(jobs: DataFrame, links: DataFrame, chosen: DataFrame) -> dict[str, DataFrame]:
    """Delete the chosen jobs; their skill links go with them (CASCADE)."""
    doomed = chosen.select(F.col("id").alias("_gone")).distinct()
    return {
        "job_posts": jobs.join(doomed, jobs["id"] == doomed["_gone"], "left_anti"),
        "job_skill_links": links.join(doomed, links["job_id"] == doomed["_gone"], "left_anti"),
    }


def delete_sites(sites: DataFrame, jobs: DataFrame, companies: DataFrame, chosen: DataFrame) -> DataFrame:
    """Sites that may be deleted: a site with jobs or companies is protected
    (RESTRICT), so only unreferenced chosen sites are removed."""
    referenced = jobs.select("source_id").unionByName(companies.select("source_id")).distinct()
    deletable = chosen.join(referenced, chosen["id"] == referenced["source_id"], "left_anti")
    return sites.join(deletable.select(F.col("id").alias("_gone")), sites["id"] == F.col("_gone"), "left_anti")


def retire_site(tables: dict[str, DataFrame], code: str, with_content: bool) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the site ``code``, with its jobs and companies when ``with_content``.

    Skill links go with their jobs and history rows with their site; jobs
    and errors that referred to a deleted row stay without the reference.
    A site that a job or company still refers to is kept.  Returns the
    tables afterwards and one row per row concerned: table_name, row_id and
    action (deleted, detached or refused).
    """
    def rows(df: DataFrame, table: str, action: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(action).alias("action"))

    tables = dict(tables)
    site = tables["job_sites"].where(F.col("code") == code).select("id")
    of_site = site.select(F.col("id").alias("source_id")).distinct()
    actions = []
    if with_content:
        jobs = tables["job_posts"].join(of_site, "source_id", "left_semi")
        companies = tables["employers"].join(of_site, "source_id", "left_semi")
        gone_jobs = jobs.select(F.col("id").alias("job_id")).distinct()
        actions += [rows(jobs, "job_posts", "deleted"), rows(companies, "employers", "deleted"),
                    rows(tables["job_skill_links"].join(gone_jobs, "job_id", "left_semi"), "job_skill_links", "deleted")]
        tables |= delete_jobs(tables["job_posts"], tables["job_skill_links"], jobs)
        gone_companies = companies.select(F.col("id").alias("company_id")).distinct()
        actions.append(rows(tables["job_posts"].join(gone_companies, "company_id", "left_semi"), "job_posts", "detached"))
        tables |= delete_companies(tables["employers"], tables["job_posts"], tables["job_skill_links"], companies)
        tables.pop("deleted")
    left = delete_sites(tables["job_sites"], tables["job_posts"], tables["employers"], site)
    refused = site.join(left.select("id"), "id", "left_semi")
    removed = site.join(left.select("id"), "id", "left_anti")
    gone = removed.select(F.col("id").alias("source_id")).distinct()
    history, errors = tables["run_history"], tables["error_log"]
    actions += [rows(refused, "job_sites", "refused"), rows(removed, "job_sites", "deleted"),
                rows(history.join(gone, "source_id", "left_semi"), "run_history", "deleted"),
                rows(errors.join(gone, "source_id", "left_semi"), "error_log", "detached")]
    marked = errors.join(gone.withColumnRenamed("source_id", "_gone"), F.col("source_id") == F.col("_gone"), "left")
    tables |= {"job_sites": left, "run_history": history.join(gone, "source_id", "left_anti").select(history.columns),
               "error_log": marked.withColumn("source_id", F.when(F.col("_gone").isNull(), F.col("source_id"))).drop("_gone")}
    out = actions[0]
    for part in actions[1:]:
        out = out.unionByName(part)
    return tables, out


def resolve_errors(errors: DataFrame, chosen: DataFrame) -> DataFrame:
    """Mark chosen errors resolved; everything else is unchanged (idempotent)."""
    picked = chosen.select(F.col("id").alias("_pick")).distinct().withColumn("_hit", F.lit(True))
    return (errors.join(picked, errors["id"] == picked["_pick"], "left")
            .withColumn("resolved", F.when(F.col("_hit").isNotNull(), F.lit(True)).otherwise(F.col("resolved")))
            .drop("_pick", "_hit"))


def last_successful_runs(history: DataFrame) -> DataFrame:
    """Per site, the SUCCESS run that finished last (ties: greater id)."""
    done = history.where((F.col("status") == "SUCCESS") & F.col("finished_at").isNotNull())
    w = Window.partitionBy("source_id").orderBy(F.col("finished_at").desc(), F.col("id").desc())
    return done.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
