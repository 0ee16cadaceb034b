"""Shared building blocks of the jobs: reading a data folder and the
records every downstream job starts from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.operators import extract, normalize, quality
from jobloom.session import apply_required_conf
from jobloom.sources import tables as T
from jobloom.sources.archive import current_pages, page_index

# Reference date for validation ("now" of a reproducible run).
DEFAULT_AS_OF = dt.date(2027, 1, 1)
# Site whose data the export jobs write when no site is given.
DEFAULT_SITE = "karyab"
# Listing pages crawled per keyword.
DEFAULT_MAX_PAGES = 5


class Data:
    """The tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        apply_required_conf(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return T.read_table(self.spark, self.root, name)

    @property
    def sites(self) -> DataFrame:
        return self.table(T.SITES)

    def pages(self, *kinds: str) -> DataFrame:
        """Current pages (latest capture per site, run and URL) of the given
        kinds, HTML included."""
        return current_pages(self.table(T.PAGES), kinds or None)

    def captures(self, *kinds: str) -> DataFrame:
        """Every capture of the given page kinds (extraction keeps the
        latest one per page after parsing)."""
        pages = self.table(T.PAGES)
        return pages.where(F.col("kind").isin(*kinds)) if kinds else pages

    def page_index(self, *kinds: str) -> DataFrame:
        """Current pages of the given kinds without their HTML."""
        return page_index(self.table(T.PAGES), kinds or None)


def raw_jobs(data: Data) -> DataFrame:
    return extract.raw_jobs(data.captures("job"), data.sites)


def norm_jobs(data: Data) -> DataFrame:
    return normalize.normalize_jobs(raw_jobs(data))


def validated_jobs(data: Data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return quality.validate_jobs(norm_jobs(data), as_of)


def valid_jobs(data: Data, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid normalized jobs of known sites."""
    v = validated_jobs(data, as_of).where(F.col("valid"))
    return known_sites_only(v, data.sites)


def raw_companies(data: Data) -> DataFrame:
    return extract.raw_companies(data.captures("company"))


def validated_companies(data: Data) -> DataFrame:
    return quality.validate_companies(normalize.normalize_companies(raw_companies(data)))


def known_sites_only(df: DataFrame, sites: DataFrame) -> DataFrame:
    codes = F.broadcast(sites.select(F.col("code").alias("source_code")).distinct())
    return df.join(codes, "source_code", "left_semi")


def latest_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """Keep the first row per key by ``order`` (a list of sort columns).

    ``row_number() == 1`` lets Spark apply a per-partition group limit before
    the shuffle, so only one candidate per key and map task is exchanged.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
