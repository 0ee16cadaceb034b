"""Per-site rules and the routing of a mixed page archive to them.

Every site keeps its data in its pages in its own way: the API keys of the
embedded state, the class of its job cards, the path prefix of its company
pages, whether company pages list job summaries at all.  ``SiteRules``
holds those choices; ``route`` applies each site's rules to that site's
pages only and unions the results in one schema.  Sites that share rules
share one plan, so the number of plans grows with the number of distinct
rule sets, not with the number of sites.  Pages of a site without a
registered row are never routed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators import extract


@dataclass(frozen=True)
class SiteRules:
    """Where one site keeps its records."""

    job_detail_key: str = extract.JOB_DETAIL_KEY
    company_detail_key: str = extract.COMPANY_DETAIL_KEY
    # None: the site's company pages list no job summaries.
    company_jobs_key: str | None = extract.COMPANY_JOBS_KEY
    job_card_class: str = "desktop-job-card"
    company_prefix: str = "/companies/"


# The rules of the sites built in so far (all share one page layout).
BUILT_IN = SiteRules()


def route(pages: DataFrame, site_codes: list[str], build: Callable[[DataFrame, SiteRules], DataFrame | None],
          rules: Mapping[str, SiteRules] | None = None, default: SiteRules = BUILT_IN) -> DataFrame | None:
    """Apply ``build(site_pages, site_rules)`` to the pages of each
    registered site and union the results by column name.

    ``site_codes`` are the registered site codes; ``rules`` maps some of
    them to their own rules, the rest use ``default``.  ``build`` may return
    None for rules that produce nothing.  Returns None when nothing is
    produced.  The site filter reaches the page scan.
    """
    rules = dict(rules or {})
    groups: dict[SiteRules, list[str]] = {}
    for code in site_codes:
        groups.setdefault(rules.get(code, default), []).append(code)
    built = (build(pages.where(F.col("source_code").isin(*codes)), r) for r, codes in groups.items())
    parts = [part for part in built if part is not None]
    if not parts:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def job_records(captures: DataFrame, sites: DataFrame, site_codes: list[str],
                rules: Mapping[str, SiteRules] | None = None) -> DataFrame | None:
    """Raw jobs of every registered site's current job pages, each site
    read with its own keys."""
    return route(captures, site_codes, lambda p, r: extract.raw_jobs(p, sites, r.job_detail_key), rules)


def company_records(captures: DataFrame, site_codes: list[str],
                    rules: Mapping[str, SiteRules] | None = None) -> DataFrame | None:
    """Raw company profiles of every registered site's current company pages."""
    return route(captures, site_codes, lambda p, r: extract.raw_companies(p, r.company_detail_key), rules)


def summary_records(captures: DataFrame, sites: DataFrame, site_codes: list[str],
                    rules: Mapping[str, SiteRules] | None = None) -> DataFrame | None:
    """Job summaries of company pages, only for sites whose company pages
    list them."""
    def build(p: DataFrame, r: SiteRules) -> DataFrame | None:
        return extract.job_summaries(p, sites, r.company_jobs_key) if r.company_jobs_key else None
    return route(captures, site_codes, build, rules)


def link_records(captures: DataFrame, sites: DataFrame, site_codes: list[str],
                 rules: Mapping[str, SiteRules] | None = None) -> DataFrame | None:
    """Job and company links of every registered site's listing pages."""
    return route(captures, site_codes,
                 lambda p, r: extract.listing_links(p, sites, r.job_card_class, r.company_prefix), rules)
