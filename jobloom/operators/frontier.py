"""Crawl-frontier jobs: listing seeds, known-job flags, the incremental
cutoff per keyword, and the deduplicated, ordered list of job URLs.

The crawl order of a run is carried as data: a keyword's position in the
site's keyword list, the listing page number, and a link's position on its
page.  Ranks over a whole run are computed from per-page offsets so that no
task has to sort a whole run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.text import percent_encode

RUN_KEY = ["source_code", "run_id"]
STREAK_PAGES = 2


def site_codes(sites: DataFrame) -> DataFrame:
    """(source_id, source_code, base_url) of every site; one row per site."""
    return F.broadcast(sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code"),
                                    "base_url", "keywords", "is_active"))


def listing_seeds(sites: DataFrame, max_pages: int) -> DataFrame:
    """Listing URLs for every keyword of every active site and pages 1..max_pages."""
    active = sites.where(F.col("is_active")).select(
        F.col("code").alias("source_code"), "base_url", F.posexplode("keywords").alias("keyword_pos", "keyword"))
    pages = active.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.lit(max_pages))))
    url = F.concat(F.col("base_url"), F.lit("/jobs/keyword/"), percent_encode(F.col("keyword")),
                   F.lit("?page="), F.col("page_no").cast("string"))
    return pages.select("source_code", F.col("keyword_pos").cast("int"), "keyword",
                        F.col("page_no").cast("int"), url.alias("url"))


def known_ids(jobs: DataFrame, sites: DataFrame) -> DataFrame:
    """Distinct (source_code, website_job_id) of the stored jobs."""
    codes = F.broadcast(sites.select(F.col("id").alias("source_id"), F.col("code").alias("source_code")))
    return jobs.select("source_id", "website_job_id").join(codes, "source_id").select(
        "source_code", "website_job_id").distinct()


def mark_known(job_links: DataFrame, known: DataFrame) -> DataFrame:
    """Flag each job link as new or already stored; count new links per page."""
    k = known.withColumn("_known", F.lit(True))
    flagged = job_links.join(k, ["source_code", "website_job_id"], "left").withColumn(
        "is_new", F.col("_known").isNull()).drop("_known")
    page = Window.partitionBy("source_code", "run_id", "page_url")
    return (flagged.withColumn("page_new", F.count_if(F.col("is_new")).over(page).cast("int"))
            .withColumn("page_links", F.count(F.lit(1)).over(page).cast("int")))


def keyword_positions(sites: DataFrame) -> DataFrame:
    """First position of each keyword in its site's keyword list."""
    return sites.select(F.col("code").alias("source_code"),
                        F.posexplode("keywords").alias("keyword_pos", "keyword")).groupBy(
        "source_code", "keyword").agg(F.min("keyword_pos").cast("int").alias("keyword_pos"))


def incremental_cutoff(listing_pages: DataFrame, flagged_links: DataFrame, sites: DataFrame,
                       stored_sites: DataFrame, max_pages: int, streak: int = STREAK_PAGES) -> DataFrame:
    """Per (site, run, keyword): pages counted, last page whose links are kept,
    and why crawling stopped.

    ``listing_pages`` are current listing captures; ``flagged_links`` the
    output of ``mark_known``; ``stored_sites`` the codes of sites that have
    stored jobs (the no-new-ids streak rule applies only to them).

    Pages 1..max_pages of each keyword form a small fixed grid; walking it
    in order, the first terminal page decides: a missing page (not
    counted, reason ``failed``), a page without job links (``empty``), or the
    ``streak``-th consecutive page without new ids (``no_new``); otherwise
    ``max_pages``.
    """
    kw = keyword_positions(sites)
    captured = (listing_pages.select("source_code", "run_id", "keyword", "page_no", F.col("url").alias("page_url"),
                                     "fetched_at", "landed_at")
                .join(F.broadcast(kw), ["source_code", "keyword"]))
    one_per_page = Window.partitionBy("source_code", "run_id", "keyword", "page_no").orderBy(
        F.col("fetched_at").desc(), F.col("landed_at").desc(), F.col("page_url").desc())
    captured = captured.withColumn("_r", F.row_number().over(one_per_page)).where("_r = 1").drop("_r")
    counts = flagged_links.groupBy("source_code", "run_id", "page_url").agg(
        F.count(F.lit(1)).alias("links"), F.count_if(F.col("is_new")).alias("new_ids"))
    stats = captured.join(counts, ["source_code", "run_id", "page_url"], "left").select(
        "source_code", "run_id", "keyword", "page_no", F.lit(True).alias("exists"),
        F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("new_ids", F.lit(0)).alias("new_ids"))
    groups = captured.select("source_code", "run_id", "keyword").distinct()
    grid = groups.withColumn("page_no", F.explode(F.sequence(F.lit(1), F.lit(max_pages))))
    pages = grid.join(stats, ["source_code", "run_id", "keyword", "page_no"], "left")
    has_stored = F.broadcast(stored_sites.select("source_code").distinct().withColumn("_stored", F.lit(True)))
    pages = pages.join(has_stored, "source_code", "left")
    in_order = Window.partitionBy("source_code", "run_id", "keyword").orderBy("page_no")
    zero_new = F.col("exists").isNotNull() & (F.col("links") > 0) & (F.col("new_ids") == 0)
    pages = pages.withColumn("_zero", zero_new)
    run_of_zero = F.lit(True)
    for back in range(1, streak):
        run_of_zero = run_of_zero & F.coalesce(F.lag("_zero", back).over(in_order), F.lit(False))
    reason = (
        F.when(F.col("exists").isNull(), F.lit("failed"))
        .when(F.col("links") == 0, F.lit("empty"))
        .when(F.col("_stored").isNotNull() & F.col("_zero") & run_of_zero, F.lit("no_new"))
    )
    pages = pages.withColumn("_reason", reason)
    first_stop = pages.where(F.col("_reason").isNotNull()).groupBy("source_code", "run_id", "keyword").agg(
        F.min(F.struct("page_no", "_reason")).alias("_stop"))
    out = groups.join(first_stop, ["source_code", "run_id", "keyword"], "left")
    stop_page = F.col("_stop.page_no")
    why = F.coalesce(F.col("_stop._reason"), F.lit("max_pages"))
    counted = F.when(stop_page.isNull(), F.lit(max_pages)).when(why == "failed", stop_page - 1).otherwise(stop_page)
    kept = F.when(stop_page.isNull(), F.lit(max_pages)).when(why == "no_new", stop_page).otherwise(stop_page - 1)
    return out.select("source_code", "run_id", "keyword", counted.cast("int").alias("pages_counted"),
                      kept.cast("int").alias("last_kept_page"), why.alias("stop_reason"))


def dedupe_frontier(flagged_links: DataFrame, cutoff: DataFrame, sites: DataFrame) -> DataFrame:
    """The first link of each job id per run, across keywords and pages, in
    crawl order (keyword position, page, link position), with its 1-based
    ``seq_no`` among the run's kept links.

    ``seq_no`` = links kept on earlier pages of the run (a running sum over
    the run's pages, one row per page) + the link's rank on its own page.
    """
    kw = F.broadcast(keyword_positions(sites))
    kept_pages = cutoff.select("source_code", "run_id", "keyword", "last_kept_page")
    links = (flagged_links.join(kw, ["source_code", "keyword"])
             .join(kept_pages, ["source_code", "run_id", "keyword"])
             .where(F.col("page_no") <= F.col("last_kept_page")))
    first = Window.partitionBy("source_code", "run_id", "website_job_id").orderBy("keyword_pos", "page_no", "link_pos")
    firsts = links.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")
    on_page = Window.partitionBy("source_code", "run_id", "keyword_pos", "page_no").orderBy("link_pos")
    firsts = firsts.withColumn("_in_page", F.row_number().over(on_page))
    per_page = firsts.groupBy("source_code", "run_id", "keyword_pos", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("source_code", "run_id").orderBy("keyword_pos", "page_no").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_page.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = firsts.join(offsets, ["source_code", "run_id", "keyword_pos", "page_no"])
    return out.select("source_code", "run_id", "website_job_id", F.col("link_url").alias("url"), "keyword",
                      F.col("page_no").cast("int"), (F.col("_offset") + F.col("_in_page")).cast("bigint").alias("seq_no"),
                      "keyword_pos", "link_pos")


def attach_pages(frontier: DataFrame, job_pages: DataFrame, url_summary: DataFrame) -> DataFrame:
    """Pair each frontier URL with its current job page, or mark a CRAWL error.

    A URL is fetched when a capture exists and its final fetch outcome is a
    success or unknown.
    """
    pages = job_pages.select("source_code", "run_id", "url", "fetched_at", F.lit(True).alias("_captured"))
    outcomes = url_summary.select("source_code", "run_id", "url", "final_outcome")
    joined = (frontier.join(pages, ["source_code", "run_id", "url"], "left")
              .join(outcomes, ["source_code", "run_id", "url"], "left"))
    fetched = F.col("_captured").isNotNull() & (F.col("final_outcome").isNull() | (F.col("final_outcome") == "success"))
    return joined.withColumn("fetched", fetched).withColumn(
        "error", F.when(~F.col("fetched"), F.lit("CRAWL"))).drop("_captured", "final_outcome")
