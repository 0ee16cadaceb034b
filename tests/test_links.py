"""Listing-page jobs compared with an independent reading of the same pages
by Python's HTML parser and URL joining."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import quote, urljoin

import pytest

from jobloom.plans import crawl
from tests.helpers import norm, spark_rows

FOLDERS = ["sf0.01", "odd"]


def id_after_jobs(url):
    """The listed links of the data all read .../jobs/<id>/<slug>."""
    return re.search(r"/jobs/([^/]+)", url)[1]


class Anchors(HTMLParser):
    """(href, class) of every <a> tag outside comments and scripts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            values = {}
            for name, value in attrs:
                values.setdefault(name, value)
            self.found.append((values.get("href"), values.get("class")))


def page_links(html, base):
    parser = Anchors()
    parser.feed(html)
    parser.close()
    jobs, companies = [], []
    for href, cls in parser.found:
        if not href:
            continue
        target = urljoin(base + "/", href).split("#")[0].split("?")[0]
        if cls and "desktop-job-card" in cls.split():
            if target not in jobs:
                jobs.append(target)
        if href.startswith("/companies/") and target not in companies:
            companies.append(target)
    return jobs, companies


def rows(items):
    return sorted((tuple(norm(v) for v in row) for row in items), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_listing_seeds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    want = []
    for s in spark.read.parquet(f"{root}/job_sites.parquet").collect():
        if not s.is_active:
            continue
        for pos, kw in enumerate(s.keywords or []):
            for page in range(1, 6):
                want.append((s.code, pos, kw, page, f"{s.base_url}/jobs/keyword/{quote(kw, safe='')}?page={page}"))
    assert spark_rows(crawl.listing_seeds(spark, root)) == rows(want)
