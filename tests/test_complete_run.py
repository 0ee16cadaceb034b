"""A small made-up archive with a captured first listing page, taken through
whole runs; the expected rows are written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobloom.plans import crawl, ingest
from jobloom.sources import tables as T

BASE = "https://www.site.test"
START = dt.datetime(2026, 3, 1, 8, 0, 0)
JOB_KEY, COMPANY_KEY = "https://api/JobPost/Detail?id=1", "https://api/Company/Details?id=1"


def page(run, kind, path, body, minute, keyword=None, page_no=None):
    at = START + dt.timedelta(days=int(run[-1]), minutes=minute)
    return ("site", run, BASE + path, kind, keyword, page_no, f"<html><body>{body}</body></html>", at, at)


def state(key, value):
    return f'<script id="ng-state" type="application/json">{json.dumps({key: value})}</script>'


def job(title, company, link=None, skills=()):
    return state(JOB_KEY, {"title": title, "company": {"name": {"titleFa": company}, "companyLink": link},
                           "skills": list(skills)})


def company(number, name, year):
    return state(COMPANY_KEY, {"company": {"id": number, "titleFa": name}, "establishmentYear": year})


def listing(*numbers):
    return "".join(f'<a class="desktop-job-card" href="/jobs/{n}/x">job</a>' for n in numbers)


@pytest.fixture(scope="module")
def archive(spark, data_root, tmp_path_factory):
    """Two runs.  In the first, of six listed jobs two are good, one page is
    missing, one has no payload, one title is too short, and one names a
    company founded in the year 3000.  Founding years are Jalali.  The second changes one good job."""
    root = str(tmp_path_factory.mktemp("archive"))
    pages = [
        page("run-1", "listing", "/jobs/keyword/a?page=1", listing(1, 2, 3, 4, 5, 6), 0, "a", 1),
        page("run-1", "job", "/jobs/1/x", job("Engineer", "Acme", "/companies/9/acme", ["SQL"]), 1),
        page("run-1", "job", "/jobs/2/x", job("Driver", "Beta"), 2),
        page("run-1", "job", "/jobs/4/x", "<p>empty</p>", 3),
        page("run-1", "job", "/jobs/5/x", job("x", "Beta"), 4),
        page("run-1", "job", "/jobs/6/x", job("Cook", "Late", "/companies/8/late"), 5),
        page("run-1", "company", "/companies/9/acme", company(9, "Acme", "1380"), 6),
        page("run-1", "company", "/companies/8/late", company(8, "Late", "3000"), 7),
        page("run-2", "listing", "/jobs/keyword/a?page=1", listing(1), 0, "a", 1),
        page("run-2", "job", "/jobs/1/x", job("Senior engineer", "Acme", "/companies/9/acme", ["SQL", "Java"]), 1),
        page("run-2", "company", "/companies/9/acme", company(9, "Acme", "1380"), 2),
    ]
    write_archive(spark, f"{data_root}/sf0.01", root, pages)
    return root


def write_archive(spark, source, root, pages):
    """All tables under ``root``, typed like those of ``source``: the pages, one site, and no other rows."""
    for name in (T.PAGES, T.FETCHES, *T.STORED_TABLES):
        schema = spark.read.parquet(T.table_path(source, name)).schema
        rows = pages if name == T.PAGES else []
        if name == T.SITES:
            rows = [("s1", "site", "Site", BASE, True, True, ["a"], START, START)]
        spark.createDataFrame(rows, schema).write.parquet(T.table_path(root, name))


@pytest.fixture(scope="module")
def ingested(spark, archive, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("complete-run"))
    ingest.ingest_run(spark, archive, out_root=out).collect()
    return lambda name: spark.read.parquet(f"{out}/{name}")


def test_good_jobs_are_stored(ingested):
    jobs = {r.website_job_id: r.title for r in ingested(T.JOBS).collect()}
    assert jobs == {"1": "Senior engineer", "2": "Driver"}
    assert {r.name for r in ingested(T.COMPANIES).collect()} >= {"Acme", "Beta"}
    assert ingested(T.JOB_SKILLS).count() == 2


def test_each_failed_job_has_an_error_row(ingested):
    rows = {(r.url.removeprefix(BASE), r.stage, r.error_type, r.resolved) for r in ingested(T.ERRORS).collect()}
    assert rows == {
        ("/jobs/3/x", "CRAWL", "CrawlError", False),
        ("/jobs/4/x", "PARSE", "ParsingError", False),
        ("/jobs/5/x", "VALIDATE", "ValidationFailedError", False),
        ("/jobs/6/x", "PERSIST", "ValidationError", False),
    }


def test_history_counters_add_up(ingested):
    columns = ("status", "jobs_found", "jobs_created", "jobs_updated", "error_count", "companies_created", "companies_updated")
    rows = {r.id: tuple(r[c] for c in columns) for r in ingested(T.RUNS).collect()}
    assert rows == {"run-1": ("PARTIAL_SUCCESS", 6, 2, 0, 4, 2, 0), "run-2": ("SUCCESS", 1, 1, 0, 0, 1, 0)}


def test_ingesting_again_adds_no_rows(spark, archive, ingested, tmp_path_factory):
    root, out = str(tmp_path_factory.mktemp("again-input")), str(tmp_path_factory.mktemp("again"))
    for name in (T.PAGES, T.FETCHES, T.SITES):
        spark.read.parquet(T.table_path(archive, name)).write.parquet(T.table_path(root, name))
    merged = [name for name in T.STORED_TABLES if name != T.SITES]
    for name in merged:
        ingested(name).write.parquet(T.table_path(root, name))
    ingest.ingest_run(spark, root, out_root=out).collect()
    for name in merged:
        assert spark.read.parquet(f"{out}/{name}").count() == ingested(name).count(), name
    runs = spark.read.parquet(f"{out}/{T.RUNS}")
    assert runs.agg(F.sum("jobs_created"), F.sum("companies_created")).first() == (0, 0)


def test_worklist_history_and_events(spark, archive):
    work = crawl.run_worklist(spark, archive).where("run_id = 'run-1'").orderBy("position").collect()
    assert [(r.position, r.website_job_id) for r in work] == [(n, str(n)) for n in range(1, 7)]
    history = {r.run_id: (r.status, r.jobs_found, r.jobs_created, r.error_count) for r in crawl.record_runs(spark, archive).collect()}
    assert history == {"run-1": ("PARTIAL_SUCCESS", 6, 3, 3), "run-2": ("SUCCESS", 1, 1, 0)}
    events = {(r.run_id, r.message, r.level) for r in crawl.append_run_events(spark, archive).collect()}
    assert events == {("run-1", "run_started", "INFO"), ("run-1", "run_finished", "WARNING"),
                      ("run-2", "run_started", "INFO"), ("run-2", "run_finished", "INFO")}


def test_logging_a_run_again_adds_nothing(spark, archive, tmp_path_factory):
    log = str(tmp_path_factory.mktemp("log")) + "/events"
    rows = {(r.run_id, r.stage): (r.level, r.jobs_in, r.jobs_failed, r.jobs_passed) for r in crawl.log_run_stages(spark, archive, log).collect()}
    assert rows == {
        ("run-1", "CRAWL"): ("WARNING", 6, 1, 5), ("run-1", "PARSE"): ("WARNING", 5, 1, 4),
        ("run-1", "VALIDATE"): ("WARNING", 4, 1, 3), ("run-1", "PERSIST"): ("WARNING", 3, 1, 2),
        **{("run-2", stage): ("INFO", 1, 0, 1) for stage in ("CRAWL", "PARSE", "VALIDATE", "PERSIST")}}
    crawl.log_run_stages(spark, archive, log)
    assert spark.read.parquet(log).count() == 8
    assert crawl.append_run_events(spark, archive, log).count() == 12


def test_errors_and_company_counters_are_stored(spark, archive, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("stored"))
    errors = {(r.run_id, r.position, r.url.removeprefix(BASE), r.stage, r.error_type) for r in ingest.record_run_errors(spark, archive, out).collect()}
    assert errors == {
        ("run-1", 3, "/jobs/3/x", "CRAWL", "CrawlError"), ("run-1", 4, "/jobs/4/x", "PARSE", "ParsingError"),
        ("run-1", 5, "/jobs/5/x", "VALIDATE", "ValidationFailedError"), ("run-1", 6, "/jobs/6/x", "PERSIST", "ValidationError")}
    assert spark.read.parquet(f"{out}/{T.ERRORS}").where("NOT resolved").count() == 4
    counters = {tuple(r)[1:] for r in ingest.run_company_counters(spark, archive, out).collect()}
    assert counters == {("run-1", 2, 0, 0, 1), ("run-2", 1, 0, 0, 0)}
    assert {(r.id, r.companies_created) for r in spark.read.parquet(f"{out}/{T.RUNS}").collect()} == {("run-1", 2), ("run-2", 1)}


def test_companies_of_jobs(spark, archive):
    stored = {r.name: (r.website_company_id, r.founded_year, r.created) for r in ingest.upsert_companies(spark, archive).collect()}
    assert stored == {"Acme": ("9", 2001, True)}
    rows = {(r.run_id, r.website_job_id): (r.company_name, r.company_id is not None, r.company_error is not None)
            for r in ingest.resolve_companies(spark, archive).collect()}
    assert rows[("run-1", "1")] == ("Acme", True, False)
    assert rows[("run-1", "2")] == ("Beta", True, False)
    assert rows[("run-1", "6")][2]


def test_replay_finds_companies_by_the_names_they_had(spark, data_root, tmp_path_factory):
    """Company 9 is called Acme in the first run and Apex from the second on.  Jobs 2 and 4 give only
    the name Acme: job 2 while company 9 has it, job 4 when it has not.  Job 3 names Beta before company 7 is described."""
    root, out = str(tmp_path_factory.mktemp("renamed")), str(tmp_path_factory.mktemp("replayed"))
    write_archive(spark, f"{data_root}/sf0.01", root, [
        page("run-1", "listing", "/jobs/keyword/a?page=1", listing(1, 2, 3), 0, "a", 1),
        page("run-1", "job", "/jobs/1/x", job("Engineer", "Acme", "/companies/9/acme"), 1),
        page("run-1", "job", "/jobs/2/x", job("Driver", "Acme"), 2),
        page("run-1", "job", "/jobs/3/x", job("Cook", "Beta"), 3),
        page("run-1", "company", "/companies/9/acme", company(9, "Acme", "1380"), 4),
        page("run-2", "listing", "/jobs/keyword/a?page=1", listing(1, 4, 5), 0, "a", 1),
        page("run-2", "job", "/jobs/1/x", job("Engineer", "Apex", "/companies/9/acme"), 1),
        page("run-2", "job", "/jobs/4/x", job("Painter", "Acme"), 2),
        page("run-2", "job", "/jobs/5/x", job("Baker", "Beta", "/companies/7/beta"), 3),
        page("run-2", "company", "/companies/9/acme", company(9, "Apex", "1380"), 4),
        page("run-2", "company", "/companies/7/beta", company(7, "Beta", "1390"), 5),
    ])
    ingest.rebuild_from_archive(spark, root, out_root=out).collect()
    companies = {r.id: (r.name, r.website_company_id) for r in spark.read.parquet(f"{out}/{T.COMPANIES}").collect()}
    assert sorted(companies.values(), key=repr) == [("Acme", None), ("Apex", "9"), ("Beta", "7")]
    found = {r.website_job_id: companies[r.company_id] for r in spark.read.parquet(f"{out}/{T.JOBS}").collect()}
    assert found == {"1": ("Apex", "9"), "2": ("Apex", "9"), "3": ("Beta", "7"), "4": ("Acme", None), "5": ("Beta", "7")}
