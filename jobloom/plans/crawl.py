"""Jobs over a crawl run: seeds, links, the frontier, fetch outcomes,
discovery and the per-run summary and history."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import companies, discovery, extract, fetchlog, frontier, normalize, quality
from jobloom.plans.common import DEFAULT_AS_OF, DEFAULT_MAX_PAGES, Data, raw_jobs
from jobloom.session import materialize, scratch_path
from jobloom.sources import tables as T
from jobloom.sources.sinks import append_once

RUN_KEY = ["source_code", "run_id"]


def run_status(found: Column, errors: Column) -> Column:
    """Final status of a run with so many jobs and errors."""
    return (F.when((errors > 0) & (found == 0), F.lit("FAILED"))
            .when(errors > 0, F.lit("PARTIAL_SUCCESS")).otherwise(F.lit("SUCCESS")))


class Run:
    """The intermediate results of crawl runs over one data folder.

    Each property builds a lazy plan; nothing is computed until an action.
    """

    def __init__(self, data: Data, max_pages: int = DEFAULT_MAX_PAGES, as_of: dt.date = DEFAULT_AS_OF,
                 keep: bool = False):
        self.data = data
        self.max_pages = max_pages
        self.as_of = as_of
        self.keep = keep
        self._checked: dict[bool, DataFrame] = {}
        self._outcomes: dict[bool, DataFrame] = {}
        self._placed: dict[bool, DataFrame] = {}

    def _kept(self, df: DataFrame) -> DataFrame:
        """Materialize a stage that several later stages read (when
        ``keep``): parsed pages are parsed once, and the window stages of
        the frontier are not recomputed by every consumer."""
        return materialize(df) if self.keep else df

    @cached_property
    def sites(self) -> DataFrame:
        return self.data.sites

    @cached_property
    def links(self) -> DataFrame:
        return extract.listing_links(self.data.captures("listing"), self.sites)

    @cached_property
    def known(self) -> DataFrame:
        return frontier.known_ids(self.data.table(T.JOBS), self.sites)

    @cached_property
    def flagged(self) -> DataFrame:
        job_links = self.links.where(F.col("link_type") == "job")
        return self._kept(frontier.mark_known(job_links, self.known))

    @cached_property
    def sites_with_jobs(self) -> DataFrame:
        return self.known.select("source_code").distinct()

    @cached_property
    def cutoff(self) -> DataFrame:
        return self._kept(frontier.incremental_cutoff(self.data.page_index("listing"), self.flagged, self.sites,
                                                      self.sites_with_jobs, self.max_pages))

    @cached_property
    def frontier(self) -> DataFrame:
        return self._kept(frontier.dedupe_frontier(self.flagged, self.cutoff, self.sites))

    @cached_property
    def url_summary(self) -> DataFrame:
        return self._kept(fetchlog.fetch_summary(self.data.table(T.FETCHES)))

    @cached_property
    def attached(self) -> DataFrame:
        return frontier.attach_pages(self.frontier, self.data.page_index("job"), self.url_summary)

    @cached_property
    def raw_jobs(self) -> DataFrame:
        return self._kept(raw_jobs(self.data))

    @cached_property
    def summaries(self) -> DataFrame:
        return extract.job_summaries(self.data.captures("company"), self.sites)

    @cached_property
    def extra(self) -> DataFrame:
        return self._kept(discovery.discover_extra_jobs(self.summaries, self.raw_jobs))

    @cached_property
    def extra_records(self) -> DataFrame:
        return self._kept(discovery.prefer_detail(self.extra, self.raw_jobs))

    @cached_property
    def worklist(self) -> DataFrame:
        return discovery.run_worklist(self.frontier, self.extra)

    def checked(self, include_extra: bool = True) -> DataFrame:
        """Normalized, validated records of the worklist: the listed jobs
        whose page loaded and parsed (``part`` 'listed') and, with
        discovery, the chosen record of each extra job (``part`` 'extra').
        Computed once per plan; the run summary and ingestion both read it."""
        if include_extra not in self._checked:
            listed = (self.attached.where(F.col("fetched")).select(*RUN_KEY, "url")
                      .join(self.raw_jobs, [*RUN_KEY, "url"]))
            records = normalize.normalize_jobs(listed).withColumn("part", F.lit("listed"))
            if include_extra:
                extra = self.extra_records.withColumnRenamed("job_url", "url").drop(
                    "company_page", "expired", "chosen", "phase")
                records = records.unionByName(
                    normalize.normalize_jobs(extra).withColumn("part", F.lit("extra")), allowMissingColumns=True)
            self._checked[include_extra] = self._kept(quality.validate_jobs(records, self.as_of))
        return self._checked[include_extra]

    def outcomes(self, include_extra: bool = True) -> DataFrame:
        """One row per worklist job: its record's job id and whether it is valid.

        Listed jobs need a fetched page with a payload; extra jobs always
        have a record (detail or summary).
        """
        if include_extra not in self._outcomes:
            self._outcomes[include_extra] = self._kept(self._judged(include_extra))
        return self._outcomes[include_extra]

    def _judged(self, include_extra: bool) -> DataFrame:
        verdict = ["valid", "tier", "reasons", "raw_company_url", "company_name"]
        checked = self.checked(include_extra)
        listed_checked = checked.where(F.col("part") == "listed").select(
            *RUN_KEY, "url", F.col("website_job_id").alias("record_id"), *verdict)
        work = discovery.run_worklist(self.frontier, self.extra if include_extra else None)
        phase0 = work.where(F.col("phase") == discovery.PHASE_LISTED).join(listed_checked, [*RUN_KEY, "url"], "left")
        parts = phase0
        if include_extra:
            extra_checked = checked.where(F.col("part") == "extra").select(
                *RUN_KEY, F.col("website_job_id").alias("_wid"), F.col("website_job_id").alias("record_id"), *verdict)
            phase12 = work.where(F.col("phase") != discovery.PHASE_LISTED).join(
                extra_checked, (work["source_code"] == extra_checked["source_code"]) &
                (work["run_id"] == extra_checked["run_id"]) & (work["website_job_id"] == extra_checked["_wid"]),
                "left").select(work["*"], "record_id", *verdict)
            parts = phase0.unionByName(phase12)
        return parts.withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)))

    @cached_property
    def company_pages(self) -> DataFrame:
        """What became of each company page of a run: the failed outcome of its last fetch (``lost``),
        its payload's ``error``, or the profile with its verdict."""
        captures = self.data.captures("company")
        read = extract.page_payloads(captures).select(*RUN_KEY, "url", "error")
        profiles = quality.validate_companies(normalize.normalize_companies(extract.raw_companies(captures))).select(
            *RUN_KEY, "url", "website_company_id", "name", "valid", "tier", "reasons")
        lost = self.url_summary.where(~F.col("loaded")).select(*RUN_KEY, "url", F.col("final_outcome").alias("lost"))
        return self._kept(read.join(profiles, [*RUN_KEY, "url"], "left").join(lost, [*RUN_KEY, "url"], "full"))

    def placed(self, include_extra: bool = True) -> DataFrame:
        """Every valid worklist job with its company, or the reason that rejects it."""
        if include_extra not in self._placed:
            codes = F.broadcast(self.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
            stored = self.data.table(T.COMPANIES).join(codes, "source_id").select("id", "source_code", "website_company_id", "name")
            profiles = self.company_pages.where(F.col("lost").isNull() & F.col("valid").isNotNull())
            jobs = self.outcomes(include_extra).where(F.col("valid")).drop("valid", "tier", "reasons")
            self._placed[include_extra] = self._kept(companies.place_jobs(jobs, profiles, stored))
        return self._placed[include_extra]

    def failures(self, include_extra: bool = True) -> DataFrame:
        """One row per failure of a worklist job: its page did not load, holds no payload, its record
        breaks a rule, its company rejects it, or the company page of a valid job failed."""
        lost = self.attached.where(~F.col("fetched")).select(
            *RUN_KEY, "url", F.lit(discovery.PHASE_LISTED).alias("phase"), F.lit(True).alias("_lost"))
        outcomes = self.url_summary.select(*RUN_KEY, "url", "final_outcome")
        jobs = (self.outcomes(include_extra).where(~F.col("valid")).withColumn("job_url", F.col("url"))
                .join(lost, [*RUN_KEY, "url", "phase"], "left").join(outcomes, [*RUN_KEY, "url"], "left")
                .withColumn("lost", F.col("_lost").isNotNull()))
        placed = self.placed(include_extra).withColumnRenamed("url", "job_url")
        rejected = placed.where(F.col("company_error").isNotNull()).select(
            *RUN_KEY, "position", "phase", "job_url", F.col("job_url").alias("url"), F.lit(quality.STAGE_PERSIST).alias("stage"),
            F.col("company_error").alias("error_type"), F.lit("company can't be stored or told apart").alias("message"))
        broken = self.company_pages.where(F.col("lost").isNotNull() | F.col("error").isNotNull() | (F.col("tier") == 2))
        pages = (placed.withColumnRenamed("raw_company_url", "url").join(broken, [*RUN_KEY, "url"])
                 .withColumn("final_outcome", F.col("lost")).withColumn("lost", F.col("lost").isNotNull()))
        return quality.page_failures(jobs).unionByName(rejected).unionByName(quality.page_failures(pages))

    def summary(self, include_extra: bool = True) -> DataFrame:
        """Per run counters and final status."""
        data = self.data
        codes = F.broadcast(self.sites.select(F.col("code").alias("source_code")))
        runs = data.table(T.PAGES).select(*RUN_KEY).distinct().join(codes, "source_code", "left_semi")
        pages = self.cutoff.groupBy(*RUN_KEY).agg(F.sum("pages_counted").alias("pages_crawled"))
        outcomes = self.outcomes(include_extra)
        known = self.known.withColumn("_known", F.lit(True)).withColumnRenamed("website_job_id", "record_id")
        outcomes = outcomes.join(known, ["source_code", "record_id"], "left")
        counts = outcomes.groupBy(*RUN_KEY).agg(
            F.count(F.lit(1)).alias("jobs_found"),
            F.count_if(~F.col("valid")).alias("jobs_error"),
            F.count_if(F.col("valid")).alias("_valid"),
            F.count_distinct(F.when(F.col("valid") & F.col("_known").isNull(), F.col("record_id"))).alias("jobs_created"),
        )
        retries = self.url_summary.groupBy(*RUN_KEY).agg(F.max("run_retries").alias("retry_count"))
        out = (runs.join(pages, RUN_KEY, "left").join(counts, RUN_KEY, "left").join(retries, RUN_KEY, "left"))
        def z(c: str):
            return F.coalesce(F.col(c), F.lit(0))

        found, errors = z("jobs_found"), z("jobs_error")
        return out.select(
            *RUN_KEY, z("pages_crawled").cast("int").alias("pages_crawled"), found.cast("int").alias("jobs_found"),
            z("jobs_created").cast("int").alias("jobs_created"),
            (z("_valid") - z("jobs_created")).cast("int").alias("jobs_updated"),
            errors.cast("int").alias("jobs_error"), z("retry_count").cast("int").alias("retry_count"),
            run_status(found, errors).alias("status"))


def _run(spark: SparkSession, root: str, keep: bool = False) -> Run:
    """The run plan of a data folder.  ``keep`` materializes the stages
    that the asked-for result reads more than once (listing links feed both
    the cutoff and the frontier; parsed job pages feed both discovery and
    the detail-or-summary choice), so no page is parsed twice."""
    return Run(Data(spark, root), keep=keep)


def listing_seeds(spark: SparkSession, root: str, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Listing URLs to crawl for every keyword of every active site."""
    return frontier.listing_seeds(Data(spark, root).sites, max_pages)


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Ordered job and company links found on listing pages."""
    return _run(spark, root).links


def known_job_ids(spark: SparkSession, root: str) -> DataFrame:
    """The distinct site job ids already stored for each site."""
    return _run(spark, root).known


def mark_known_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Each listed job link flagged as new or stored, with per-page counts."""
    return _run(spark, root).flagged.select("source_code", "run_id", "page_url", "link_pos", "website_job_id",
                                            "is_new", "page_new", "page_links")


def incremental_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword and run, the listing pages kept and why crawling stopped."""
    return _run(spark, root).cutoff


def dedupe_frontier(spark: SparkSession, root: str) -> DataFrame:
    """The first listed URL of each job id in a run, in crawl order."""
    return _run(spark, root, keep=True).frontier.select(
        "source_code", "run_id", "website_job_id", "url", "keyword", "page_no", "seq_no")


def attach_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each frontier URL paired with its captured page, or a crawl error."""
    return _run(spark, root, keep=True).attached.select("source_code", "run_id", "url", "fetched", "error", "fetched_at")


def company_frontier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company page URLs named by the jobs parsed in each run."""
    jobs = _run(spark, root).raw_jobs
    return (jobs.where(F.col("raw_company_url").isNotNull())
            .select("source_code", "run_id", F.col("raw_company_url").alias("company_url")).distinct())


def discover_extra_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs seen only in company-page summaries of a run, active or expired."""
    return _run(spark, root).extra.select("source_code", "run_id", "website_job_id", "job_url", "company_page",
                                          "expired")


def prefer_detail_over_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each extra job's chosen record: its own detail page, else its summary."""
    return _run(spark, root, keep=True).extra_records.select(
        "source_code", "run_id", "website_job_id", F.col("job_url").alias("source_url"), "chosen",
        F.col("raw_title").alias("title"))


def run_worklist(spark: SparkSession, root: str) -> DataFrame:
    """The ordered jobs a run processes: listed, then active, then expired extras."""
    return _run(spark, root, keep=True).worklist


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per run: pages, jobs found, created, updated, errors, retries and status."""
    return _run(spark, root, keep=True).summary()


def classify_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch attempt labelled success, transient, rate-limited or permanent."""
    return fetchlog.classify_fetches(Data(spark, root).table(T.FETCHES))


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final fetch outcome per URL and retry totals per run."""
    return fetchlog.fetch_summary(Data(spark, root).table(T.FETCHES))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    """Per run: URLs loaded, failed permanently or exhausted, and retries."""
    return fetchlog.fetch_health(Data(spark, root).table(T.FETCHES))


def crawl_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run of a registered site: how many of the site's keywords have
    listing captures, how many current pages of each kind were captured,
    and how many fetched URLs finally loaded.

    Shows runs that crawled only part of their keyword list or lost many
    pages to fetch failures.  Pages are read without their HTML.
    """
    data = Data(spark, root)
    sites = data.sites
    known = F.broadcast(sites.select(F.col("code").alias("source_code")))
    pages = data.page_index().join(known, "source_code", "left_semi")
    counts = pages.groupBy(*RUN_KEY).agg(
        F.count_if(F.col("kind") == "listing").alias("listing_pages"),
        F.count_if(F.col("kind") == "job").alias("job_pages"),
        F.count_if(F.col("kind") == "company").alias("company_pages"))
    keywords = F.broadcast(frontier.keyword_positions(sites).where(F.col("keyword").isNotNull())
                           .select("source_code", "keyword"))
    seen = (pages.where(F.col("kind") == "listing").join(keywords, ["source_code", "keyword"], "left_semi")
            .groupBy(*RUN_KEY).agg(F.count_distinct("keyword").alias("keywords_seen")))
    total = F.broadcast(sites.select(
        F.col("code").alias("source_code"),
        F.coalesce(F.size(F.array_distinct(F.filter("keywords", lambda k: k.isNotNull()))), F.lit(0))
        .alias("keywords_total")))
    fetched = fetchlog.fetch_health(data.table(T.FETCHES)).select(*RUN_KEY, "urls", "loaded")
    out = counts.join(total, "source_code").join(seen, RUN_KEY, "left").join(fetched, RUN_KEY, "left")
    return out.select(
        *RUN_KEY, F.col("keywords_total").cast("int"),
        F.coalesce("keywords_seen", F.lit(0)).cast("int").alias("keywords_seen"),
        F.col("listing_pages").cast("bigint"), F.col("job_pages").cast("bigint"), F.col("company_pages").cast("bigint"),
        F.coalesce("urls", F.lit(0)).cast("bigint").alias("urls_attempted"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("urls_loaded"))


def retry_queue(spark: SparkSession, root: str, base_seconds: int = fetchlog.DEFAULT_BASE_SECONDS,
                max_retries: int = fetchlog.DEFAULT_MAX_RETRIES) -> DataFrame:
    """URLs that may still be retried, with the time each is due."""
    return fetchlog.retry_queue(Data(spark, root).table(T.FETCHES), base_seconds, max_retries)


def run_history_rows(run: Run, summary: DataFrame) -> DataFrame:
    """History rows of the archived runs: counters from the run summary and
    start and finish times from the run's page captures."""
    times = run.data.table(T.PAGES).groupBy(*RUN_KEY).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("finished_at"))
    return summary.join(times, RUN_KEY, "left")


def record_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run history after appending (or updating) one row per archived run."""
    run = _run(spark, root, keep=True)
    new = run_history_rows(run, run.summary()).select(
        "run_id", "status", "jobs_found", "jobs_created", "jobs_updated",
        F.col("jobs_error").alias("error_count"), "started_at", "finished_at")
    stored = run.data.table(T.RUNS).select(
        F.col("id").alias("run_id"), "status", "jobs_found", "jobs_created", "jobs_updated", "error_count",
        "started_at", "finished_at")
    untouched = stored.join(new.select("run_id"), "run_id", "left_anti")
    return untouched.unionByName(new)


def append_run_events(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append the lifecycle events of each run, started and then finished with its status, to the
    event log at ``log_path``, and return the log.  A run that is logged already adds nothing."""
    summary = _run(spark, root, keep=True).summary()
    started = summary.select(
        *RUN_KEY, F.lit("run_started").alias("message"), F.lit("INFO").alias("level"),
        F.to_json(F.struct("source_code", "run_id")).alias("context"))
    finished = summary.select(
        *RUN_KEY, F.lit("run_finished").alias("message"),
        F.when(F.col("status") == "SUCCESS", F.lit("INFO")).otherwise(F.lit("WARNING")).alias("level"),
        F.to_json(F.struct("source_code", "run_id", "status", "jobs_found")).alias("context"))
    events = started.unionByName(finished).withColumn("component", F.lit("ingest")).select(
        *RUN_KEY, "message", "level", "component", "context")
    return append_once(events, log_path or scratch_path(spark, "events"), [*RUN_KEY, "message"])


STAGES = (quality.STAGE_CRAWL, quality.STAGE_PARSE, quality.STAGE_VALIDATE, quality.STAGE_PERSIST)


def log_run_stages(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Append to the event log at ``log_path`` how many jobs each stage of every archived run took in,
    lost and passed on, and return these counts.  A run that is logged already adds nothing."""
    run = _run(spark, root, keep=True)
    lost = run.failures().where(F.col("url").eqNullSafe(F.col("job_url"))).groupBy(*RUN_KEY).agg(
        *(F.count_if(F.col("stage") == stage).alias(stage) for stage in STAGES))
    counts = run.summary().select(*RUN_KEY, "jobs_found").join(lost, RUN_KEY, "left").fillna(0, list(STAGES))
    before, events = F.col("jobs_found").cast("bigint"), []
    for stage in STAGES:
        events.append(F.struct(F.lit(stage).alias("stage"), before.alias("jobs_in"), F.col(stage).alias("jobs_failed"),
                               (before - F.col(stage)).alias("jobs_passed")))
        before = before - F.col(stage)
    rows = counts.select(*RUN_KEY, F.inline(F.array(*events)))
    level = F.when(F.col("jobs_failed") == 0, F.lit("INFO")).otherwise(F.lit("WARNING"))
    rows = materialize(rows.select(*RUN_KEY, "stage", level.alias("level"), "jobs_in", "jobs_failed", "jobs_passed"))
    log = rows.select(*RUN_KEY, F.concat(F.lit("stage_"), F.lower("stage")).alias("message"), "level", F.lit("ingest").alias("component"),
                      F.to_json(F.struct("stage", "jobs_in", "jobs_failed", "jobs_passed")).alias("context"))
    append_once(log, log_path or scratch_path(spark, "events"), [*RUN_KEY, "message"])
    return rows


# --- DuckDB statements of the expected results (used by the tests) -------------------

_OUTCOME_SQL = """CASE WHEN failure IN ('timeout', 'network', 'no_response') OR http_status >= 500 THEN 'transient'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status BETWEEN 400 AND 499 THEN 'permanent'
            WHEN http_status < 400 THEN 'success'
            ELSE 'transient' END"""

CLASSIFY_FETCHES_SQL = f"""
SELECT source_code, run_id, url, attempt, http_status, failure, outcome,
       outcome IN ('transient', 'rate_limited') AS retryable
FROM (SELECT *, {_OUTCOME_SQL} AS outcome FROM fetch_attempts) t
"""

_LAST_ATTEMPT_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM fetch_attempts),
classified AS (SELECT *, {_OUTCOME_SQL} AS outcome FROM rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_code, run_id, url
                               ORDER BY attempt DESC, attempted_at DESC, outcome DESC) AS rn,
         count(DISTINCT attempt) OVER (PARTITION BY source_code, run_id, url) AS n_attempts
  FROM classified)
"""

FETCH_SUMMARY_SQL = _LAST_ATTEMPT_SQL + """
SELECT source_code, run_id, url, CAST(n_attempts AS INTEGER) AS attempts,
       CAST(n_attempts - 1 AS INTEGER) AS retries, outcome AS final_outcome, outcome = 'success' AS loaded,
       CAST(sum(n_attempts - 1) OVER (PARTITION BY source_code, run_id) AS BIGINT) AS run_retries
FROM ranked WHERE rn = 1
"""

FETCH_HEALTH_SQL = _LAST_ATTEMPT_SQL + """
SELECT source_code, run_id, count(*) AS urls,
       count(*) FILTER (WHERE outcome = 'success') AS loaded,
       count(*) FILTER (WHERE outcome = 'permanent') AS permanent,
       count(*) FILTER (WHERE outcome IN ('transient', 'rate_limited')) AS exhausted,
       CAST(sum(n_attempts - 1) AS BIGINT) AS retries
FROM ranked WHERE rn = 1 GROUP BY source_code, run_id
"""

RETRY_QUEUE_SQL = _LAST_ATTEMPT_SQL + """
, queued AS (
  SELECT *, CAST(CASE WHEN outcome = 'rate_limited' THEN least(20 * pow(2, attempt - 1), 120)
                      ELSE least(5 * pow(2, attempt - 1), 60) END AS INTEGER) AS wait_seconds
  FROM ranked WHERE rn = 1 AND outcome IN ('transient', 'rate_limited') AND attempt <= 3)
SELECT source_code, run_id, url, attempt, outcome, wait_seconds,
       attempted_at + to_seconds(wait_seconds) AS due_at
FROM queued
"""

KNOWN_JOB_IDS_SQL = """
SELECT DISTINCT s.code AS source_code, j.website_job_id
FROM job_posts j JOIN job_sites s ON j.source_id = s.id
"""

CRAWL_COVERAGE_SQL = _LAST_ATTEMPT_SQL + """
, fetched AS (
  SELECT source_code, run_id, count(*) AS urls, count(*) FILTER (WHERE outcome = 'success') AS loaded
  FROM ranked WHERE rn = 1 GROUP BY source_code, run_id),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (
           PARTITION BY source_code, run_id, url
           ORDER BY fetched_at DESC, landed_at DESC, kind DESC NULLS LAST, keyword DESC NULLS LAST,
                    page_no DESC NULLS LAST) AS pick
         FROM crawl_pages) t
  WHERE pick = 1 AND source_code IN (SELECT code FROM job_sites)),
kw AS (SELECT DISTINCT code AS source_code, k AS keyword FROM job_sites, unnest(keywords) AS u(k) WHERE k IS NOT NULL),
seen AS (
  SELECT c.source_code, c.run_id, count(DISTINCT c.keyword) AS keywords_seen
  FROM cur c JOIN kw ON c.source_code = kw.source_code AND c.keyword = kw.keyword
  WHERE c.kind = 'listing' GROUP BY c.source_code, c.run_id),
counts AS (
  SELECT source_code, run_id,
         count(*) FILTER (WHERE kind = 'listing') AS listing_pages,
         count(*) FILTER (WHERE kind = 'job') AS job_pages,
         count(*) FILTER (WHERE kind = 'company') AS company_pages
  FROM cur GROUP BY source_code, run_id)
SELECT c.source_code, c.run_id, CAST(coalesce(len(list_distinct(s.keywords)), 0) AS INTEGER) AS keywords_total,
       CAST(coalesce(seen.keywords_seen, 0) AS INTEGER) AS keywords_seen,
       c.listing_pages, c.job_pages, c.company_pages,
       coalesce(f.urls, 0) AS urls_attempted, coalesce(f.loaded, 0) AS urls_loaded
FROM counts c JOIN job_sites s ON s.code = c.source_code
LEFT JOIN seen ON seen.source_code = c.source_code AND seen.run_id = c.run_id
LEFT JOIN fetched f ON f.source_code = c.source_code AND f.run_id = c.run_id
"""
