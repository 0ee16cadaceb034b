"""The crawl frontier of each run (listing cutoff, first URL per job id,
page attachment) compared with a plain-Python walk over the listing pages.

The smaller data folders have no run whose first listing page was
captured, so this runs on the largest folder."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from jobloom.operators import frontier
from jobloom.plans import crawl
from tests.helpers import norm

MAX_PAGES = 5


def id_after_jobs(url):
    """The listed links of the data all read .../jobs/<id>/<slug>."""
    return re.search(r"/jobs/([^/]+)", url)[1]


def rows(items):
    return sorted((tuple(norm(v) for v in row) for row in items), key=repr)


# --- stop rules on small made-up listings ------------------------------------------

SITES_SCHEMA = "id string, code string, base_url string, keywords array<string>, is_active boolean"
PAGES_SCHEMA = ("source_code string, run_id string, url string, keyword string, page_no int, "
                "fetched_at timestamp, landed_at timestamp")
LINKS_SCHEMA = "source_code string, run_id string, page_url string, website_job_id string"


def test_stop_rules(spark):
    t = datetime(2026, 1, 1)
    sites = spark.createDataFrame([("s1", "a", "https://a.test", ["full", "empty", "stale", "gap"], True),
                                   ("s2", "b", "https://b.test", ["stale"], True)], SITES_SCHEMA)
    pages, links = [], []

    def listing(site, keyword, page_no, ids):
        url = f"https://{site}.test/{keyword}/{page_no}"
        pages.append((site, "r1", url, keyword, page_no, t, t))
        links.extend((site, "r1", url, i) for i in ids)

    for n in range(1, 6):                       # five pages, all with new ids
        listing("a", "full", n, [f"f{n}"])
    listing("a", "empty", 1, ["e1"])            # page 2 has no job links
    listing("a", "empty", 2, [])
    listing("a", "empty", 3, ["e3"])
    for n in range(1, 5):                       # pages 2 and 3 hold only stored ids
        listing("a", "stale", n, ["old"] if n in (2, 3) else [f"s{n}"])
    listing("a", "gap", 1, ["g1"])              # page 2 was never captured
    listing("a", "gap", 3, ["g3"])
    for n in range(1, 4):                       # site b has no stored jobs: no streak rule
        listing("b", "stale", n, ["x"])
    known = spark.createDataFrame([("a", "old")], "source_code string, website_job_id string")
    job_links = spark.createDataFrame(links, LINKS_SCHEMA).withColumn("link_pos", F.lit(0))
    flagged = frontier.mark_known(job_links, known)
    got = {(r.source_code, r.keyword): (r.pages_counted, r.last_kept_page, r.stop_reason)
           for r in frontier.incremental_cutoff(spark.createDataFrame(pages, PAGES_SCHEMA), flagged, sites,
                                                known.select("source_code"), MAX_PAGES).collect()}
    assert got == {
        ("a", "full"): (5, 5, "max_pages"),
        ("a", "empty"): (2, 1, "empty"),
        ("a", "stale"): (3, 3, "no_new"),
        ("a", "gap"): (1, 1, "failed"),
        ("b", "stale"): (3, 3, "failed"),
    }
