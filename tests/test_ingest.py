"""Whole-run ingestion: properties of the merged tables, and a second run
over its own output that must create nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobloom.plans import ingest
from jobloom.plans.common import Data
from jobloom.plans.crawl import RUN_KEY, Run
from jobloom.sources import tables as T
from tests.helpers import spark_rows

FOLDER = "sf0.01"
MERGED = (T.PLACES, T.CATEGORIES, T.EMPLOYMENT_TYPES, T.SKILLS, T.COMPANIES, T.JOBS, T.JOB_SKILLS)
INPUTS = (T.PAGES, T.FETCHES, T.SITES, T.RUNS, T.ERRORS)


@pytest.fixture(scope="module")
def first_run(spark, data_root, tmp_path_factory):
    root = f"{data_root}/{FOLDER}"
    out = str(tmp_path_factory.mktemp("ingest-first"))
    counts = {r.table_name: r.row_count for r in ingest.ingest_run(spark, root, out_root=out).collect()}
    return root, out, counts


def read(spark, out, name):
    return spark.read.parquet(f"{out}/{name}")


def unique(df, *cols):
    return df.groupBy(*cols).count().where("count > 1").count() == 0


def test_keys_are_unique_and_nothing_is_orphaned(spark, first_run):
    _, out, _ = first_run
    jobs, companies = read(spark, out, T.JOBS), read(spark, out, T.COMPANIES)
    links, skills = read(spark, out, T.JOB_SKILLS), read(spark, out, T.SKILLS)
    assert unique(jobs, "id") and unique(jobs, "source_id", "website_job_id")
    assert unique(companies, "id") and unique(skills, "normalized_name")
    assert unique(links, "job_id", "skill_id")
    assert unique(read(spark, out, T.PLACES), "province", "city")
    assert jobs.where(F.col("company_id").isNotNull()).join(
        companies.select(F.col("id").alias("company_id")), "company_id", "left_anti").count() == 0
    assert links.join(jobs.select(F.col("id").alias("job_id")), "job_id", "left_anti").count() == 0
    assert links.join(skills.select(F.col("id").alias("skill_id")), "skill_id", "left_anti").count() == 0


def test_nothing_stored_is_lost(spark, first_run):
    root, out, _ = first_run
    for name in MERGED:
        before = spark.read.parquet(f"{root}/{name}.parquet").select("id")
        assert before.join(read(spark, out, name).select("id"), "id", "left_anti").count() == 0, name


def test_run_summaries_add_up(spark, first_run):
    _, out, _ = first_run
    for r in read(spark, out, "run_summaries").collect():
        assert r.jobs_created + r.jobs_updated + r.jobs_error == r.jobs_found


def test_second_run_creates_nothing(spark, first_run, tmp_path_factory):
    root, out, counts = first_run
    folder = str(tmp_path_factory.mktemp("ingest-second-input"))
    for name in INPUTS:
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in MERGED:
        read(spark, out, name).write.parquet(f"{folder}/{name}.parquet")
    again_out = str(tmp_path_factory.mktemp("ingest-second"))
    again = {r.table_name: r.row_count for r in ingest.ingest_run(spark, folder, out_root=again_out).collect()}
    for name in MERGED:
        assert again[name] == counts[name], name
    created = read(spark, again_out, "run_summaries").agg(F.sum("jobs_created")).first()[0]
    assert created == 0


def test_rebuild_equals_applying_runs_one_by_one(spark, data_root, tmp_path_factory):
    root = f"{data_root}/{FOLDER}"
    data = Data(spark, root)
    out = str(tmp_path_factory.mktemp("rebuild"))
    ingest.rebuild_from_archive(spark, root, out_root=out).collect()
    rebuilt = {name: read(spark, out, name) for name in MERGED}

    # The replay done the slow way: each run alone, in start order, applied
    # to the tables the previous run left.
    fold = str(tmp_path_factory.mktemp("fold"))
    records = ingest.run_records(Run(data, keep=True), include_extra=False)
    tables = {}
    for step, r in enumerate(ingest.run_start_times(data).orderBy("run_started_at", *RUN_KEY).collect()):
        batch = ingest.Batch(data, records.where((F.col("source_code") == r.source_code) &
                                                 (F.col("run_id") == r.run_id)), tables=tables,
                             company_checks=False)
        written = {}
        for name, df in batch.next_tables().items():
            df.write.parquet(f"{fold}/{step}/{name}")
            written[name] = spark.read.parquet(f"{fold}/{step}/{name}")
        tables = written

    def jobs_view(t):
        companies = t[T.COMPANIES].select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
        return spark_rows(t[T.JOBS].join(companies, "company_id", "left").select(
            "source_id", "website_job_id", "source_url", "title", "status", "salary_min", "salary_max",
            "published_at", "location_id", "category_id", "employment_type_id", "company_name"))

    assert jobs_view(rebuilt) == jobs_view(tables)
    compared = {T.PLACES: ("province", "city"), T.SKILLS: ("normalized_name", "name"),
                T.CATEGORIES: ("name", "parent_id"), T.COMPANIES: ("source_id", "name", "website_company_id")}
    for name, cols in compared.items():
        assert spark_rows(rebuilt[name].select(*cols)) == spark_rows(tables[name].select(*cols)), name


def test_discovery_run_adds_the_discovered_jobs(spark, first_run, tmp_path_factory):
    root, out, _ = first_run
    data = Data(spark, root)
    with_extra = str(tmp_path_factory.mktemp("discovery"))
    ingest.historical_discovery_run(spark, root, out_root=with_extra).collect()
    keys = ["source_id", "website_job_id"]
    listed = read(spark, out, T.JOBS).select(*keys)
    both = read(spark, with_extra, T.JOBS).select(*keys)
    assert listed.join(both, keys, "left_anti").count() == 0
    codes = data.sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code"))
    records = ingest.run_records(Run(data, keep=True), include_extra=True)
    missing = records.join(codes, "source_code").join(both, keys, "left_anti")
    # Only records whose company could not be resolved are left out.
    rejected = ingest.Batch(data, records).resolved.where(F.col("company_error").isNotNull()).select(*keys)
    assert missing.select(*keys).join(rejected, keys, "left_anti").count() == 0
    assert both.count() > listed.count()
    summaries = read(spark, with_extra, "run_summaries").collect()
    assert all(r.jobs_created + r.jobs_updated + r.jobs_error == r.jobs_found for r in summaries)
