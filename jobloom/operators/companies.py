"""Finding the company of each job that a crawl run brings in.

Every run is judged by itself against the stored companies.  A job's company is the
one its company page describes, or else the one of its company's name.  New companies
that share a site id or a name, directly or through others, are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.components import branching, connected
from jobloom.operators.discovery import RUN_KEY
from jobloom.operators.quality import TYPE_AMBIGUOUS, TYPE_RANGE
from jobloom.session import materialize


def _node(kind: str, column: str):
    """A site id or name within its run, as a node of the graph of new companies."""
    return F.to_json(F.struct(*RUN_KEY, F.lit(kind).alias("kind"), F.col(column).alias("value")))


def profile_companies(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """The company of each valid profile: ``company`` and whether its name is ``ambiguous``.

    ``profiles`` has source_code, run_id, url, website_company_id and name; ``stored`` has id,
    source_code, website_company_id and name.  The stored company with the profile's site id comes
    first, then the one with its name; a name of several stored companies is ambiguous.
    """
    by_id = stored.where(F.col("website_company_id") != "").groupBy("source_code", "website_company_id").agg(F.min("id").alias("_by_id"))
    by_name = stored.groupBy("source_code", "name").agg(F.min("id").alias("_by_name"), F.count(F.lit(1)).alias("_fits"))
    found = (profiles.join(by_id, ["source_code", "website_company_id"], "left").join(by_name, ["source_code", "name"], "left")
             .withColumn("ambiguous", F.col("_by_id").isNull() & (F.coalesce("_fits", F.lit(0)) > 1))
             .withColumn("_stored", F.coalesce("_by_id", F.when(F.col("_fits") == 1, F.col("_by_name"))))
             .withColumn("_node", _node("name", "name")))
    new = found.where(F.col("_stored").isNull() & ~F.col("ambiguous") & (F.col("website_company_id") != ""))
    groups = connected(branching(new.select(_node("id", "website_company_id").alias("a"), F.col("_node").alias("b"))))
    company = F.when(F.col("_stored").isNotNull(), F.concat(F.lit("stored "), "_stored")).when(
        ~F.col("ambiguous"), F.concat(F.lit("new "), F.coalesce("component", "_node")))
    return found.join(groups, F.col("_node") == F.col("id"), "left").select(*RUN_KEY, "url", "name", company.alias("company"), "ambiguous")


def place_jobs(jobs: DataFrame, pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Each job with its ``company`` (NULL without one) or the ``company_error`` that rejects it.

    ``jobs`` has source_code, run_id, position, raw_company_url and company_name.  ``pages`` are the
    run's validated company profiles whose page finally loaded.  A profile outside the range rules
    rejects its jobs.  Jobs without a valid profile go by name: to the one company that has it, stored
    or described in the run, else to a new one.  A name that several have rejects the job.  New
    companies begin with ``new``, stored ones with ``stored``.
    """
    used = jobs.select(*RUN_KEY, F.col("raw_company_url").alias("url")).distinct()
    profiles = pages.join(used, [*RUN_KEY, "url"], "left_semi")
    described = materialize(profile_companies(profiles.where(F.col("valid")), stored))
    tiers = profiles.select(*RUN_KEY, F.col("url").alias("raw_company_url"), F.col("tier").alias("_tier"))
    own = described.select(*RUN_KEY, F.col("url").alias("raw_company_url"), F.col("company").alias("_own"), F.col("ambiguous").alias("_own_ambiguous"))
    jobs = jobs.join(tiers, [*RUN_KEY, "raw_company_url"], "left").join(own, [*RUN_KEY, "raw_company_url"], "left")
    jobs = jobs.withColumn("_name", F.when(F.col("_own_ambiguous").isNull() & (F.col("company_name") != ""), F.col("company_name")))

    names = jobs.where(F.col("_name").isNotNull()).select(*RUN_KEY, F.col("_name").alias("name")).distinct()
    in_store = names.join(stored.select("source_code", "name", F.concat(F.lit("stored "), "id").alias("company")), ["source_code", "name"])
    in_run = described.where(F.col("company").isNotNull()).select(*RUN_KEY, "name", "company")
    fits = in_store.select(*in_run.columns).unionByName(in_run).distinct().groupBy(*RUN_KEY, F.col("name").alias("_name")).agg(
        F.min("company").alias("_named"), F.count(F.lit(1)).alias("_fits"))
    jobs = jobs.join(fits, [*RUN_KEY, "_name"], "left")
    named = F.when(F.col("_name").isNotNull(), F.coalesce("_named", F.concat(F.lit("new "), _node("name", "_name"))))
    error = F.when(F.col("_tier") == 1, F.lit(TYPE_RANGE)).when(
        F.coalesce("_own_ambiguous", F.lit(False)) | (F.coalesce("_fits", F.lit(0)) > 1), F.lit(TYPE_AMBIGUOUS))
    return jobs.withColumn("company_error", error).withColumn(
        "company", F.when(F.col("company_error").isNull(), F.coalesce("_own", named))).drop(
        "_tier", "_own", "_own_ambiguous", "_name", "_named", "_fits")


def company_counters(placed: DataFrame) -> DataFrame:
    """Per run: companies created and updated, jobs without a company and jobs rejected for theirs."""
    created = F.count_distinct(F.when(F.col("company").startswith("new "), F.col("company")))
    return placed.groupBy(*RUN_KEY).agg(
        created.cast("int").alias("companies_created"), (F.count("company") - created).cast("int").alias("companies_updated"),
        F.count_if(F.col("company").isNull() & F.col("company_error").isNull()).cast("int").alias("jobs_without_company"),
        F.count("company_error").cast("int").alias("jobs_rejected"))
