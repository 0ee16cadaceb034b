"""The page archive: one current HTML document per site, run and URL.

Crawls capture the same URL more than once (retries, re-landed files,
repeated rows).  The latest capture of each (source_code, run_id, url) is
the page's current document.

Two ways to get there:

* ``current_pages`` ranks the raw captures, HTML included.  Used where the
  HTML itself is the output.
* ``latest_capture`` ranks rows already derived from each capture (parsed
  payload fields, link lists).  Extraction jobs parse every capture where it
  was read and only then keep the latest one, so the HTML never crosses a
  shuffle, and the ranking window stops Catalyst from substituting the
  parse expressions into later filters (a filter on five parsed fields
  would otherwise parse the page five more times per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ("source_code", "run_id", "url")
PAGE_COLUMNS = ("source_code", "run_id", "url", "kind", "keyword", "page_no", "html", "fetched_at", "landed_at")


def current_pages(pages: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Latest capture per (source_code, run_id, url).

    The winner has the greatest ``fetched_at``, then ``landed_at``, then the
    greatest ``html`` in binary order, so the choice is deterministic and
    identical repeated rows collapse to one.  Adding an older capture never
    changes the result.

    ``kinds`` restricts the page kinds before deduplication; a URL names one
    kind of page, and the filter reaches the Parquet scan.

    Plan: ``row_number() == 1`` over the key becomes a per-partition
    group limit before the shuffle, so repeated captures are dropped
    map-side and each HTML document crosses the shuffle once.
    """
    if kinds is not None:
        pages = pages.where(F.col("kind").isin(*kinds))
    ranked = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("fetched_at").desc(), F.col("landed_at").desc(), F.col("html").desc()
    )
    return (
        pages.select(*PAGE_COLUMNS)
        .withColumn("_rank", F.row_number().over(ranked))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


CAPTURE_ORDER = ("fetched_at", "landed_at", "html_digest")


def html_digest(html: str = "html"):
    """A 64-bit digest of a capture's HTML, the last tie-breaker between
    captures with equal fetch and landing times (identical repeated rows
    tie completely and collapse to one)."""
    return F.xxhash64(F.col(html))


def latest_capture(rows: DataFrame, key: tuple[str, ...] = PAGE_KEY) -> DataFrame:
    """Keep one row per page: the latest capture's.

    ``rows`` hold one row per capture with ``fetched_at``, ``landed_at`` and
    ``html_digest``; the greatest of those, in that order, wins.
    ``row_number() == 1`` becomes a per-partition group limit before the
    shuffle, so repeated captures are dropped map-side.
    """
    order = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in CAPTURE_ORDER])
    return rows.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def page_index(captures: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Latest capture per page without its HTML: key, kind, listing
    coordinates and times.

    The HTML column is never read (Parquet prunes it), so this is cheap even
    over the whole archive.  Captures tied on both times are told apart by
    their listing coordinates only; the HTML would not change any column
    this returns.
    """
    if kinds is not None:
        captures = captures.where(F.col("kind").isin(*kinds))
    meta = [c for c in PAGE_COLUMNS if c != "html"]
    order = Window.partitionBy(*PAGE_KEY).orderBy(
        F.col("fetched_at").desc(), F.col("landed_at").desc(), F.col("kind").desc(),
        F.col("keyword").desc(), F.col("page_no").desc())
    return (captures.select(*meta).withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))


def page_archive_scan(pages: DataFrame) -> DataFrame:
    """One current HTML document per site, run and URL, with its kind."""
    return current_pages(pages).select(
        "source_code", "run_id", "url", "kind", "keyword", "page_no", "html", "fetched_at"
    )
