"""Ingestion: apply a batch of parsed records to the stored tables.

``Batch`` takes valid normalized job records (and the company pages of the
same runs) and derives every next table: places, categories, employment
types, skills, companies, jobs and skill links, plus error rows.  The merge
jobs below expose one table each; ``ingest_run`` and
``historical_discovery_run`` apply whole crawl runs; ``rebuild_from_archive``
replays every archived run in start order.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.keys import stable_id
from jobloom.functions.text import blank_to_null
from jobloom.operators import companies, extract, merge, normalize, quality
from jobloom.operators.discovery import PHASE_LISTED
from jobloom.operators.merge import latest_records
from jobloom.plans.common import DEFAULT_AS_OF, Data, norm_jobs, valid_jobs
from jobloom.plans.crawl import RUN_KEY, Run, run_history_rows, run_status
from jobloom.session import materialize, scratch_path
from jobloom.sources import tables as T

# Timestamp stamped on rows a reproducible run writes.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0)
AMBIGUOUS_COMPANY = "company name matches several rows"


class Batch:
    """The next stored tables after applying ``records`` (valid normalized
    job records of known sites) to the tables of ``data``.

    With ``company_checks`` (whole runs), a record whose company cannot be
    resolved (its profile's founding year is out of range, or its name
    matches several stored companies) is rejected as an error row and
    writes nothing.  Without it, such a record is still upserted, with the
    company its name resolves to.
    """

    def __init__(self, data: Data, records: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS,
                 tables: dict[str, DataFrame] | None = None, run_starts: DataFrame | None = None,
                 company_checks: bool = True):
        self.data = data
        self._input = records
        self.run_ts = run_ts
        self.tables = tables or {}
        self.run_starts = run_starts
        self.company_checks = company_checks

    def in_replay_order(self, df: DataFrame) -> DataFrame:
        """Attach ``run_started_at`` when runs are replayed in start order,
        so a later-starting run's record is the one applied last."""
        if self.run_starts is None:
            return df
        return df.join(self.run_starts.select(*RUN_KEY, "run_started_at"), RUN_KEY, "left")

    @cached_property
    def records(self) -> DataFrame:
        return materialize(self.in_replay_order(self._input))

    def stored(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else self.data.table(name)

    @cached_property
    def sites(self) -> DataFrame:
        return self.stored(T.SITES)

    def with_source_id(self, df: DataFrame) -> DataFrame:
        ids = F.broadcast(self.sites.select(F.col("code").alias("source_code"), F.col("id").alias("source_id"),
                                            "base_url"))
        return df.join(ids, "source_code")

    # --- company profiles of the batch's runs -----------------------------------

    @cached_property
    def profiles(self) -> DataFrame:
        """Normalized, validated company pages referenced by a batch record."""
        checked = quality.validate_companies(normalize.normalize_companies(extract.raw_companies(self.data.captures("company"))))
        wanted = self.records.select(*RUN_KEY, F.col("raw_company_url").alias("url")).distinct()
        return materialize(self.in_replay_order(checked.join(wanted, [*RUN_KEY, "url"], "left_semi")))

    @cached_property
    def good_profiles(self) -> DataFrame:
        return self.with_source_id(self.profiles.where(F.col("valid")))

    # --- dimensions --------------------------------------------------------------

    @cached_property
    def places(self) -> DataFrame:
        pairs = merge.location_pairs(self.records).unionByName(merge.location_pairs(self.profiles.where(F.col("valid"))))
        return materialize(merge.merge_locations(self.stored(T.PLACES), pairs.distinct(), self.run_ts))

    @cached_property
    def categories(self) -> DataFrame:
        names = self.records.select(F.col("category_name").alias("name")).where(F.col("name").isNotNull())
        return materialize(merge.merge_categories(self.stored(T.CATEGORIES), names, self.run_ts))

    @cached_property
    def employment_types(self) -> DataFrame:
        codes = self.records.select(F.col("employment_type_code").alias("code"))
        return materialize(merge.merge_employment_types(self.stored(T.EMPLOYMENT_TYPES), codes, self.run_ts))

    @cached_property
    def mentions(self) -> DataFrame:
        return materialize(merge.job_skill_mentions(self.records.where(F.col("skills").isNotNull())))

    @cached_property
    def skills(self) -> DataFrame:
        return materialize(merge.merge_skills(self.stored(T.SKILLS), self.mentions, self.run_ts))

    # --- keys ----------------------------------------------------------------------

    def with_dimension_keys(self, records: DataFrame) -> DataFrame:
        """Replace place, category and employment-type names with ids."""
        place = merge.place_ids(self.places.drop("is_new"))
        cat = merge.root_category_ids(self.categories.drop("is_new", "parent_name"))
        emp = merge.employment_type_ids(self.employment_types.drop("is_new"))
        keyed = records.withColumn("_province", F.coalesce("province", F.lit(""))).withColumn(
            "_city", F.coalesce("city", F.lit("")))
        keyed = keyed.join(place, (keyed["_province"] == place["province"]) & (keyed["_city"] == place["city"]) &
                           ((keyed["_province"] != "") | (keyed["_city"] != "")), "left").drop(
            place["province"]).drop(place["city"]).drop("_province", "_city")
        keyed = keyed.join(cat, "category_name", "left").join(emp, "employment_type_code", "left")
        return keyed.withColumn("sub_category_id", F.lit(None).cast("string"))

    # --- companies -----------------------------------------------------------------

    @cached_property
    def company_targets(self) -> DataFrame:
        """Every valid profile with the company row that it updates."""
        return materialize(merge.company_targets(self.stored(T.COMPANIES), self.good_profiles, self.run_ts))

    @cached_property
    def company_upsert(self) -> DataFrame:
        """Companies after upserting the valid profiles (with ``created``)."""
        place = merge.place_ids(self.places.drop("is_new"))
        prof = self.company_targets.withColumn("_province", F.coalesce("province", F.lit(""))).withColumn(
            "_city", F.coalesce("city", F.lit("")))
        prof = prof.join(place, (prof["_province"] == place["province"]) &
                         (prof["_city"] == place["city"]), "left").drop(place["province"]).drop(place["city"])
        return materialize(merge.upsert_companies(self.stored(T.COMPANIES), prof, self.run_ts))

    def named_companies(self, records: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The company of each name that ``records`` without a profile have, and
        ``companies`` with a row for each new name."""
        names = records.where(F.col("target_id").isNull()).withColumn("name", F.col("company_name"))
        base_urls = self.sites.select(F.col("id").alias("source_id"), "base_url")
        if self.run_starts is None:
            return merge.name_only_companies(companies, names, base_urls, self.run_ts)
        return merge.replayed_companies(self.stored(T.COMPANIES), self.company_targets, companies, names, base_urls, self.run_ts)

    @cached_property
    def resolved(self) -> DataFrame:
        """Each record with its ``company_id`` (or a rejection reason).

        Its valid profile's target row first; a profile whose founding year is
        out of range rejects the job; otherwise the stored company of the
        same name; otherwise a new name-only company; NULL without a name.
        """
        recs = self.with_source_id(self.records)
        prof = self.with_source_id(self.profiles).select(
            *RUN_KEY, F.col("url").alias("raw_company_url"), F.col("valid").alias("_prof_valid"),
            F.col("tier").alias("_prof_tier"), "source_id", "website_company_id", "name")
        targets = self.company_targets.select(
            *RUN_KEY, F.col("url").alias("raw_company_url"), "target_id", "ambiguous")
        recs = (recs.join(prof.drop("source_id", "website_company_id", "name"), [*RUN_KEY, "raw_company_url"], "left")
                .join(targets, [*RUN_KEY, "raw_company_url"], "left"))
        mapping, _ = self.named_companies(recs, self.company_upsert.drop("created"))
        mapping = mapping.withColumnRenamed("name", "company_name").withColumnRenamed("ambiguous", "_name_ambiguous")
        recs = recs.join(mapping, [name for name in mapping.columns if name in recs.columns], "left")
        use_profile = F.col("target_id").isNotNull() & ~F.coalesce(F.col("ambiguous"), F.lit(False))
        company_id = F.when(use_profile, F.col("target_id")).when(
            ~F.coalesce(F.col("_name_ambiguous"), F.lit(False)), F.col("company_id"))
        reject = (F.when(F.col("_prof_tier") == 1, F.lit("company founded_year between 1900 and 2100"))
                  .when(F.coalesce(F.col("ambiguous"), F.lit(False)) | F.coalesce(F.col("_name_ambiguous"), F.lit(False)),
                        F.lit(AMBIGUOUS_COMPANY)))
        return materialize((recs.withColumn("_cid", company_id).drop("company_id").withColumnRenamed("_cid", "company_id")
                .withColumn("company_error", reject)))

    @cached_property
    def companies(self) -> DataFrame:
        """Companies after profile upserts and new name-only rows."""
        recs = self.resolved
        if self.company_checks:
            recs = recs.where(F.col("company_error").isNull())
        return self.named_companies(recs, self.company_upsert)[1]

    # --- jobs and skills -------------------------------------------------------------

    @cached_property
    def accepted(self) -> DataFrame:
        """Records to upsert (those that pass company resolution, when it is
        checked), one (the latest) per job key."""
        resolved = self.resolved
        if self.company_checks:
            resolved = resolved.where(F.col("company_error").isNull())
        recs = self.with_dimension_keys(resolved)
        return materialize(latest_records(recs, ["source_id", "website_job_id"]))

    @cached_property
    def jobs(self) -> DataFrame:
        return materialize(merge.upsert_jobs(self.stored(T.JOBS), self.accepted, self.run_ts))

    @cached_property
    def job_skills(self) -> DataFrame:
        """Skill links after syncing every accepted record that names skills.

        When runs are replayed, a job keeps the skills of the last run that named some."""
        accepted = self.accepted
        if self.run_starts is not None:
            key = ["source_id", "website_job_id"]
            named = latest_records(self.resolved, [*RUN_KEY, *key]).where(F.col("skills").isNotNull())
            accepted = latest_records(named, key)
        winners = accepted.where(F.col("skills").isNotNull()).select(
            *RUN_KEY, "url", "source_code", "source_id", "website_job_id")
        mentions = self.mentions.join(winners, ["source_code", "run_id", "url", "website_job_id"])
        skill_ids = self.skills.select(F.col("id").alias("skill_id"), "normalized_name")
        job_ids = self.jobs.select(F.col("id").alias("job_id"), "source_id", "website_job_id")
        desired = mentions.join(skill_ids, "normalized_name").join(job_ids, ["source_id", "website_job_id"])
        return merge.sync_job_skills(self.stored(T.JOB_SKILLS), desired.select("job_id", "skill_id"), self.run_ts)

    def next_tables(self) -> dict[str, DataFrame]:
        return {
            T.PLACES: self.places.drop("is_new"),
            T.CATEGORIES: self.categories.drop("is_new", "parent_name"),
            T.EMPLOYMENT_TYPES: self.employment_types.drop("is_new"),
            T.SKILLS: self.skills.drop("is_new", "job_count"),
            T.COMPANIES: self.companies.drop("created"),
            T.JOBS: self.jobs.drop("created"),
            T.JOB_SKILLS: self.job_skills,
        }


# --- merge jobs over all valid records of the archive ------------------------------

def _batch(spark: SparkSession, root: str, company_checks: bool = True) -> Batch:
    data = Data(spark, root)
    return Batch(data, valid_jobs(data, DEFAULT_AS_OF), company_checks=company_checks)


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Site rows after inserting site codes seen in the archive."""
    data = Data(spark, root)
    codes = data.table(T.PAGES).select("source_code")
    return merge.merge_sources(data.sites, codes, DEFAULT_RUN_TS).select(
        "code", "name", "base_url", "is_active", "respects_robots_txt", "is_new")


def merge_locations(spark: SparkSession, root: str) -> DataFrame:
    """Stored places plus unseen (province, city) pairs of valid jobs."""
    b = _batch(spark, root)
    return merge.merge_locations(b.stored(T.PLACES), merge.location_pairs(b.records), b.run_ts).select(
        "province", "city", "is_new")


def merge_categories(spark: SparkSession, root: str) -> DataFrame:
    """Stored categories plus unseen root names of valid jobs."""
    return _batch(spark, root).categories.select("name", "parent_name", "is_new")


def merge_employment_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored employment types plus unseen codes of valid jobs."""
    return _batch(spark, root).employment_types.select("code", "label_fa", "label_en", "is_new")


def merge_skills(spark: SparkSession, root: str) -> DataFrame:
    """One skill per normalized name across stored skills and valid jobs."""
    return _batch(spark, root).skills.select("normalized_name", "name", "is_new", "job_count")


def resolve_dimension_keys(spark: SparkSession, root: str) -> DataFrame:
    """Normalized jobs with place, root-category and employment-type ids from
    the stored tables (NULL where a name is absent)."""
    data = Data(spark, root)
    b = Batch(data, norm_jobs(data))
    place = merge.place_ids(data.table(T.PLACES))
    cat = merge.root_category_ids(data.table(T.CATEGORIES))
    emp = merge.employment_type_ids(data.table(T.EMPLOYMENT_TYPES))
    recs = b.records.withColumn("_province", F.coalesce("province", F.lit(""))).withColumn(
        "_city", F.coalesce("city", F.lit("")))
    recs = recs.join(place, (recs["_province"] == place["province"]) & (recs["_city"] == place["city"]) &
                     ((recs["_province"] != "") | (recs["_city"] != "")), "left").drop(place["province"]).drop(
        place["city"])
    recs = recs.join(cat, "category_name", "left").join(emp, "employment_type_code", "left")
    return recs.select(*RUN_KEY, "url", "location_id", "category_id", "employment_type_id")


def upsert_jobs(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stored jobs after the type-1 upsert of every valid parsed job; the
    merged table is written and read back."""
    b = _batch(spark, root, company_checks=False)
    merged = b.jobs
    path = f"{out_root or scratch_path(spark, 'merged')}/{T.JOBS}"
    merged.write.mode("errorifexists").parquet(path)
    back = spark.read.parquet(path)
    codes = F.broadcast(b.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
    return back.join(codes, "source_id", "left").select(
        "source_code", "website_job_id", "title", "status", "salary_min", "salary_max", "published_at", "created")


def sync_job_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skill links after syncing each job to the skills of its latest valid record."""
    b = _batch(spark, root, company_checks=False)
    links = b.job_skills
    jobs = b.jobs.select(F.col("id").alias("job_id"), "source_id", "website_job_id")
    codes = F.broadcast(b.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
    skills = b.skills.select(F.col("id").alias("skill_id"), "normalized_name")
    out = links.join(jobs, "job_id").join(codes, "source_id").join(skills, "skill_id")
    return out.select("source_code", "website_job_id", "normalized_name", "is_required", "mention_count").dropDuplicates(
        ["source_code", "website_job_id", "normalized_name"])


def upsert_companies(spark: SparkSession, root: str) -> DataFrame:
    """Stored companies after upserting the valid company profiles of the
    archive's job pages (site id match, then name match)."""
    b = _batch(spark, root)
    codes = F.broadcast(b.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
    return b.company_upsert.join(codes, "source_id", "left").select(
        "id", "source_code", "website_company_id", "name", "company_size", "founded_year", "website", "created")


def resolve_companies(spark: SparkSession, root: str) -> DataFrame:
    """Each valid job's company: profile row, else stored name, else a new
    name-only company; rejected jobs carry the reason."""
    b = _batch(spark, root)
    return b.resolved.select(*RUN_KEY, "url", "website_job_id", blank_to_null("company_name").alias("company_name"),
                             "company_id", "company_error")


# --- whole runs ------------------------------------------------------------------------

def run_records(run: Run, include_extra: bool) -> DataFrame:
    """Valid normalized records of the runs' worklists (listed jobs, and extra jobs when discovery is
    on), without those that their run rejected for their company."""
    codes = F.broadcast(run.sites.select(F.col("code").alias("source_code")))
    part = F.when(F.col("phase") == PHASE_LISTED, F.lit("listed")).otherwise(F.lit("extra"))
    rejected = run.placed(include_extra).where(F.col("company_error").isNotNull()).select(
        *RUN_KEY, part.alias("part"), F.col("record_id").alias("website_job_id"), "url")
    return (run.checked(include_extra).where(F.col("valid")).join(codes, "source_code", "left_semi")
            .join(rejected, [*RUN_KEY, "part", "website_job_id", "url"], "left_anti").drop("part"))


def run_start_times(data: Data) -> DataFrame:
    """Start time of each archived run of a known site: its first fetch."""
    codes = F.broadcast(data.sites.select(F.col("code").alias("source_code")))
    return (data.table(T.PAGES).join(codes, "source_code", "left_semi").groupBy(*RUN_KEY)
            .agg(F.min("fetched_at").alias("run_started_at")))


def error_log_after(run: Run, failures: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The stored errors, plus one unresolved row per failure.  Ids come from the run, job, page and
    stage, so logging a run again adds nothing."""
    stored = run.data.table(T.ERRORS)
    codes = F.broadcast(run.sites.select(F.col("code").alias("source_code"), F.col("id").alias("source_id")))
    stamp = F.lit(run_ts).cast("timestamp")
    rows = failures.join(codes, "source_code", "left").select(
        stable_id("error", *RUN_KEY, "phase", "job_url", "url", "stage").alias("id"), "source_id", "stage", "error_type",
        "message", "url", F.lit(False).alias("resolved"), stamp.alias("created_at"), stamp.alias("updated_at"))
    new = rows.dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(new, allowMissingColumns=True)


def run_history_after(run: Run, summary: DataFrame, include_extra: bool, run_ts: dt.datetime) -> DataFrame:
    """The stored history with one row per archived run.

    A job rejected for its company counts as an error, so created, updated and failed jobs add up to
    the jobs found.  Each run is judged alone, so a company counts as created in every run that names
    it before it is stored.
    """
    stored = run.data.table(T.RUNS)
    placed = run.placed(include_extra)
    known = run.known.select("source_code", F.col("website_job_id").alias("record_id"), F.lit(True).alias("_known"))
    lost = placed.where(F.col("company_error").isNotNull()).join(known, ["source_code", "record_id"], "left")
    kept = placed.where(F.col("company_error").isNull()).select(*RUN_KEY, "record_id").distinct().withColumn("_kept", F.lit(True))
    fewer = lost.join(kept, [*RUN_KEY, "record_id"], "left").groupBy(*RUN_KEY).agg(F.count_distinct(
        F.when(F.col("_known").isNull() & F.col("_kept").isNull(), F.col("record_id"))).alias("_rejected_new"))
    codes = F.broadcast(run.sites.select(F.col("code").alias("source_code"), F.col("id").alias("source_id")))
    rows = (run_history_rows(run, summary).join(companies.company_counters(placed), RUN_KEY, "left").join(fewer, RUN_KEY, "left")
            .join(codes, "source_code").fillna(0, ["jobs_rejected", "_rejected_new", "companies_created", "companies_updated"]))
    found, errors = F.col("jobs_found"), F.col("jobs_error") + F.col("jobs_rejected")
    created = F.col("jobs_created") - F.col("_rejected_new")
    stamp = F.lit(run_ts).cast("timestamp")
    before = stored.select("id", F.col("created_at").alias("_created_at"))
    new = rows.withColumnRenamed("run_id", "id").join(before, "id", "left").select(
        "id", "source_id", run_status(found, errors).alias("status"), "started_at", "finished_at", "pages_crawled",
        "jobs_found", created.cast("int").alias("jobs_created"), (found - errors - created).cast("int").alias("jobs_updated"),
        F.lit(0).alias("jobs_skipped_duplicate"), "companies_created", "companies_updated", "retry_count",
        errors.cast("int").alias("error_count"), F.coalesce("_created_at", stamp).alias("created_at"),
        stamp.alias("updated_at"))
    return stored.join(new.select("id"), "id", "left_anti").unionByName(new)


def written(df: DataFrame, out_root: str, name: str) -> DataFrame:
    """``df`` written once as the table ``name`` under ``out_root`` and read back."""
    df.write.mode("errorifexists").parquet(f"{out_root}/{name}")
    return df.sparkSession.read.parquet(f"{out_root}/{name}")


def record_run_errors(spark: SparkSession, root: str, out_root: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Append the failures of every archived run to the stored error log, which is written under
    ``out_root``, and return them: jobs that did not load, parse or validate or were rejected for their
    company, and the failed company pages of valid jobs."""
    run = Run(Data(spark, root), keep=True)
    failures = materialize(run.failures())
    written(error_log_after(run, failures, run_ts), out_root or scratch_path(spark, "errors"), T.ERRORS)
    return failures.select(*RUN_KEY, "position", "url", "stage", "error_type")


def run_company_counters(spark: SparkSession, root: str, out_root: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """How many companies the jobs of each archived run created and how often they updated one.

    The counters are kept in the run's row of the history, which is written under ``out_root``."""
    run = Run(Data(spark, root), keep=True)
    summary = materialize(run.summary())
    written(run_history_after(run, summary, True, run_ts), out_root or scratch_path(spark, "history"), T.RUNS)
    counters = companies.company_counters(run.placed())
    names = [name for name in counters.columns if name not in RUN_KEY]
    return summary.select(*RUN_KEY).join(counters, RUN_KEY, "left").fillna(0, names)


def apply_runs(data: Data, include_extra: bool, run_ts: dt.datetime, out_root: str,
               replay: bool = False) -> dict[str, DataFrame]:
    """Apply the archived runs' worklists as one batch and write the next
    tables, errors and history under ``out_root``; returns them read back.

    With ``replay`` the runs count as applied one after another in start
    order: where two runs carry a record for the same row, the later-starting
    run's record wins, a job keeps the skills of the last run that named some,
    and a company's name leads to the company that had it at that time.
    """
    run = Run(data, keep=True)
    starts = materialize(run_start_times(data)) if replay else None
    batch = Batch(data, run_records(run, include_extra), run_ts, run_starts=starts, company_checks=False)
    out = {name: written(df, out_root, name) for name, df in batch.next_tables().items()}
    out["run_summaries"] = written(run.summary(include_extra), out_root, "run_summaries")
    out[T.ERRORS] = written(error_log_after(run, run.failures(include_extra), run_ts), out_root, T.ERRORS)
    out[T.RUNS] = written(run_history_after(run, out["run_summaries"], include_extra, run_ts), out_root, T.RUNS)
    return out


def _report(out: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in out.items()]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def ingest_run(spark: SparkSession, root: str, out_root: str | None = None,
               run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Ingest the archived crawl runs (listed jobs only) into the stored
    tables; writes the next tables and reports their row counts."""
    data = Data(spark, root)
    out_root = out_root or scratch_path(spark, "ingest")
    return _report(apply_runs(data, False, run_ts, out_root))


def historical_discovery_run(spark: SparkSession, root: str, out_root: str | None = None,
                             run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Like ``ingest_run`` but also ingests jobs found only in company-page
    summaries, active and expired."""
    data = Data(spark, root)
    out_root = out_root or scratch_path(spark, "ingest")
    return _report(apply_runs(data, True, run_ts, out_root))


def rebuild_from_archive(spark: SparkSession, root: str, out_root: str | None = None,
                         run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Replay every archived run in start order against the stored tables
    and write the rebuilt tables; reports their row counts.

    Runs are not looped over: the replay is one batch in which a
    later-starting run's record wins (see ``apply_runs``).
    """
    data = Data(spark, root)
    out_root = out_root or scratch_path(spark, "rebuild")
    return _report(apply_runs(data, False, run_ts, out_root, replay=True))
