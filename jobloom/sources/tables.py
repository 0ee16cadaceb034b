"""Readers for the input and stored tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select only the columns a job needs so that Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs: the page archive and the fetch log.
PAGES = "crawl_pages"
FETCHES = "fetch_attempts"
# Stored state left by earlier runs.
SITES = "job_sites"
COMPANIES = "employers"
JOBS = "job_posts"
JOB_SKILLS = "job_skill_links"
SKILLS = "skill_terms"
PLACES = "places"
CATEGORIES = "job_categories"
EMPLOYMENT_TYPES = "work_types"
RUNS = "run_history"
ERRORS = "error_log"

STORED_TABLES = (SITES, COMPANIES, JOBS, JOB_SKILLS, SKILLS, PLACES, CATEGORIES, EMPLOYMENT_TYPES, RUNS, ERRORS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
