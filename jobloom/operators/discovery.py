"""Historical discovery: jobs found only in company-page summaries.

Company pages list that company's recent postings, active and expired.  A
run discovers the listed ids it did not parse itself, prefers each active
one's own detail page when it was captured and parsed, and falls back to
the summary otherwise; expired ones always use the summary.  The run's
worklist is the listed frontier followed by active, then expired extras.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.vocab import EXPIRED_TEXT
from jobloom.operators.ranking import global_rank

RUN_KEY = ["source_code", "run_id"]

PHASE_LISTED = 0
PHASE_ACTIVE_EXTRA = 1
PHASE_EXPIRED_EXTRA = 2


def discover_extra_jobs(summaries: DataFrame, parsed_jobs: DataFrame) -> DataFrame:
    """Summaries whose id the run did not parse, the last one per id.

    "Last" is by company page URL, then position in the list.  The anti-join
    runs on (site, run, id); the per-id choice is a top-1 window.
    """
    parsed = parsed_jobs.select("source_code", "run_id", "website_job_id").distinct()
    extra = summaries.join(parsed, ["source_code", "run_id", "website_job_id"], "left_anti")
    last = Window.partitionBy("source_code", "run_id", "website_job_id").orderBy(
        F.col("url").desc(), F.col("pos").desc())
    extra = extra.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r")
    return extra.withColumn("company_page", F.col("url")).withColumn(
        "expired", F.coalesce(F.col("raw_status") == EXPIRED_TEXT, F.lit(False)))


def prefer_detail(extra: DataFrame, detail_jobs: DataFrame) -> DataFrame:
    """Choose each extra job's record: its own detail page if captured and
    parsed in the same run (active jobs only), else its summary.

    The choice is per record; the record's URL becomes the job URL.
    ``detail_jobs`` are raw job records of job pages (``url`` = page URL).
    Returns raw job records with ``chosen`` and ``phase`` columns.
    """
    details = detail_jobs.withColumnRenamed("url", "job_url").withColumn("_has_detail", F.lit(True))
    detail_cols = [c for c in details.columns if c.startswith("raw_")]
    cand = extra.join(details.select("source_code", "run_id", "job_url", "_has_detail",
                                     *[F.col(c).alias("_d_" + c) for c in detail_cols]),
                      ["source_code", "run_id", "job_url"], "left")
    use_detail = F.col("_has_detail").isNotNull() & ~F.col("expired")
    out = cand.withColumn("chosen", F.when(use_detail, F.lit("detail")).otherwise(F.lit("summary")))
    summary_cols = set(extra.columns)
    for c in detail_cols:
        from_detail = F.col("_d_" + c)
        from_summary = F.col(c) if c in summary_cols else F.lit(None).cast(details.schema[c].dataType)
        out = out.withColumn(c, F.when(use_detail, from_detail).otherwise(from_summary))
    out = out.withColumn("phase", F.when(F.col("expired"), F.lit(PHASE_EXPIRED_EXTRA)).otherwise(F.lit(PHASE_ACTIVE_EXTRA)))
    keep = ["source_code", "run_id", "website_job_id", "job_url", "company_page", "expired", "chosen", "phase",
            "fetched_at", "landed_at", *detail_cols]
    return out.select(*keep)


def run_worklist(frontier: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Listed jobs, then active extras, then expired extras, without
    deduplication, with a 1-based ``position`` within the run.

    Listed jobs keep their frontier ``seq_no``; extras are ranked by id as a
    number, then as text, after all rows of the earlier phases (offsets come
    from per-run, per-phase counts).

    One run can hold a large share of all extra jobs, so extras are not
    ranked with a window per run: one range-partitioned sort over all runs
    numbers them (``global_rank``), and each row's rank in its (run, phase)
    is its number minus the group's first number.
    """
    listed = frontier.select(*RUN_KEY, F.lit(PHASE_LISTED).alias("phase"), "website_job_id", "url",
                             F.col("seq_no").alias("_rank"))
    if extra is None:
        return listed.select(*RUN_KEY, F.col("_rank").cast("bigint").alias("position"), F.col("phase").cast("int"),
                             "website_job_id", "url")
    phase = F.when(F.col("expired"), F.lit(PHASE_EXPIRED_EXTRA)).otherwise(F.lit(PHASE_ACTIVE_EXTRA))
    extras = extra.select(*RUN_KEY, phase.alias("phase"), "website_job_id", F.col("job_url").alias("url"),
                          F.col("website_job_id").try_cast("bigint").alias("_num"))
    numbered = global_rank(extras, F.col("source_code"), F.col("run_id"), F.col("phase"),
                           F.col("_num").asc_nulls_last(), F.col("website_job_id"), name="_g")
    firsts = numbered.groupBy(*RUN_KEY, "phase").agg(F.min("_g").alias("_first"))
    extras = numbered.join(firsts, [*RUN_KEY, "phase"]).select(
        *RUN_KEY, "phase", "website_job_id", "url", (F.col("_g") - F.col("_first") + 1).alias("_rank"))
    rows = listed.unionByName(extras)
    counts = rows.groupBy(*RUN_KEY, "phase").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*RUN_KEY).orderBy("phase").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return rows.join(offsets, [*RUN_KEY, "phase"]).select(
        *RUN_KEY, (F.col("_offset") + F.col("_rank")).cast("bigint").alias("position"),
        F.col("phase").cast("int"), "website_job_id", "url")
