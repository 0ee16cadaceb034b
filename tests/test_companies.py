"""Companies of a run's jobs, compared with a plain search; all names are made up."""

from __future__ import annotations

import datetime as dt
import random
from jobloom.operators import companies, components

JOBS = "source_code string, run_id string, position long, raw_company_url string, company_name string"
PAGES = "source_code string, run_id string, url string, website_company_id string, name string, valid boolean, tier int"
STORED = "id string, source_code string, website_company_id string, name string"


def expected(jobs, pages, stored):
    """Companies created and updated, jobs without one and jobs rejected, in one run."""
    pages = {page[2]: page for page in pages}
    used = [pages[url] for url in {job[3] for job in jobs} if url in pages and pages[url][5]]
    own, new = {}, []
    for page in used:
        by_id = [row[0] for row in stored if page[3] and row[2] == page[3]]
        by_name = [row[0] for row in stored if row[3] == page[4]]
        own[page[2]] = min(by_id) if by_id else by_name[0] if len(by_name) == 1 else "?" if by_name else None
        if own[page[2]] is None:
            new.append(page)
    group = {page[2]: {page[2]} for page in new}
    for a in new:
        for b in new:
            if a[4] == b[4] or (a[3] and a[3] == b[3]):
                both = group[a[2]] | group[b[2]]
                for url in both:
                    group[url] = both
    own.update({url: "new " + min(members) for url, members in group.items()})
    found, without, rejected = [], 0, 0
    for *_, url, name in jobs:
        page = pages.get(url)
        if page and page[6] == 1:
            rejected += 1
            continue
        if url in own:
            fits = {own[url]}
        elif not name:
            without += 1
            continue
        else:
            fits = {row[0] for row in stored if row[3] == name} | {own[p[2]] for p in used if p[4] == name and own[p[2]] != "?"}
            fits = fits or {"new name " + name}
        if len(fits) > 1 or "?" in fits:
            rejected += 1
        else:
            found += fits
    created = len({company for company in found if company.startswith("new ")})
    return created, len(found) - created, without, rejected


def test_every_run_is_judged_like_a_plain_search(spark):
    rng = random.Random(3)
    jobs, pages, stored, want = [], [], [], {}
    for k in range(60):
        site, names, ids = f"site{k}", [f"N{n}" for n in range(6)], [None, "", *(str(n) for n in range(5))]
        own_stored = [(f"{k}-{n}", site, rng.choice(ids), rng.choice(names)) for n in range(rng.randint(0, 4))]
        own_pages = []
        for n in range(rng.randint(0, 8)):
            tier = rng.choice([None, None, None, 1, 2])
            own_pages.append((site, "run", f"u{n}", rng.choice(ids), rng.choice(names), tier is None, tier))
        own_jobs = [(site, "run", n, rng.choice([None, *(f"u{m}" for m in range(9))]), rng.choice([None, "", *names, "other"])) for n in range(rng.randint(1, 12))]
        jobs += own_jobs
        pages += own_pages
        stored += own_stored
        want[site] = expected(own_jobs, own_pages, own_stored)
    placed = companies.place_jobs(spark.createDataFrame(jobs, JOBS), spark.createDataFrame(pages, PAGES), spark.createDataFrame(stored, STORED))
    columns = ("companies_created", "companies_updated", "jobs_without_company", "jobs_rejected")
    assert {r.source_code: tuple(r[c] for c in columns) for r in companies.company_counters(placed).collect()} == want


def test_components_of_text_ids(spark):
    links = spark.createDataFrame([("d", "c"), ("b", "c"), ("a", "b"), ("x", "y")], "a string, b string")
    assert {r.id: r.component for r in components.connected(links).collect()} == {"b": "a", "c": "a", "d": "a", "y": "x"}
    assert {tuple(r) for r in components.branching(links).collect()} == {("d", "c"), ("b", "c")}
