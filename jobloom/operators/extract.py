"""Extraction jobs: embedded page state to raw job and company records.

Job and company pages carry the site's server-side state as one JSON object
inside ``<script id="ng-state" type="application/json">``; it maps API URLs
to their payloads.  The jobs below find the first such block, read it as an
ordered ``map<string,string>`` (document order is kept), pick the first
entry whose key contains a substring and parse that payload with an
explicit schema.  Everything runs as built-in expressions per row; no
Python runs per page.

The jobs take raw captures (the archive may hold several per page).  Each
capture is parsed where it was read; then the latest capture of each page
is kept (``latest_capture``), so only parsed fields are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import blank_to_null, col_of, once
from jobloom.functions.values import decode_entities, job_id_from_url, resolve_href, strip_query
from jobloom.functions.vocab import (
    ACTIVE_TEXT,
    EXPIRED_TEXT,
    MILITARY_NOT_REQUIRED_TEXT,
    MILITARY_REQUIRED_TEXT,
    ON_SITE_TEXT,
    REMOTE_TEXT,
)
from jobloom.sources.archive import html_digest, latest_capture

STATE_OPEN = '<script id="ng-state" type="application/json">'
STATE_CLOSE = "</script>"
_STATE_BLOCK = r"(?s)<script id=\"ng-state\" type=\"application/json\">.*?</script>"

JOB_DETAIL_KEY = "JobPost/Detail"
COMPANY_DETAIL_KEY = "Company/Details"
COMPANY_JOBS_KEY = "JobPost/GetListOfCompanyJobPosts"

# Error codes of a page without a usable payload.
NO_STATE = "NO_STATE"
BAD_JSON = "BAD_JSON"
NO_KEY = "NO_KEY"

_LABEL = "struct<titleFa:string,title:string>"

JOB_DETAIL_SCHEMA = (
    "struct<id:string,title:string,description:string,isRemote:boolean,isExpired:boolean,"
    "shouldDoneMilitaryService:boolean,"
    f"company:struct<brand:{_LABEL},name:{_LABEL},companyLink:string>,"
    f"location:struct<province:{_LABEL},city:{_LABEL}>,"
    f"workType:{_LABEL},seniorityLevel:{_LABEL},gender:{_LABEL},salary:{_LABEL},"
    f"jobCategories:array<{_LABEL}>,benefits:array<{_LABEL}>,"
    f"academicRequirements:array<struct<degreeLevel:{_LABEL}>>,"
    f"softwareRequirements:array<struct<software:{_LABEL}>>,"
    f"languageRequirements:array<struct<language:{_LABEL},skill:{_LABEL}>>,"
    "skills:array<variant>,"
    "activationTime:struct<date:string>,expireTime:struct<date:string,isExpired:boolean>>"
)

COMPANY_DETAIL_SCHEMA = (
    "struct<company:struct<id:string,titleFa:string,title:string>,brandsFa:string,descriptionFa:string,"
    f"industries:array<{_LABEL}>,companySize:{_LABEL},establishmentYear:string,websiteAddress:string,"
    f"provinceFa:string,cityFa:string,benefits:array<{_LABEL}>>"
)

COMPANY_JOB_SCHEMA = (
    "struct<id:string,title:string,company:struct<nameFa:string,nameEn:string,pageUrl:string>,"
    f"location:struct<province:{_LABEL},city:{_LABEL}>,workType:{_LABEL},seniorityLevel:{_LABEL},"
    f"gender:{_LABEL},salary:{_LABEL},jobCategories:array<{_LABEL}>,benefits:array<{_LABEL}>,"
    "properties:struct<isRemote:boolean>,activationTime:struct<date:string>,"
    "expireTime:struct<date:string,isExpired:boolean>>"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


# --- labels -----------------------------------------------------------------

def label(obj: Column) -> Column:
    """Display label of a ``{titleFa, title}`` object: ``titleFa`` unless it
    is empty, else ``title``; NULL when the object is absent."""
    return F.coalesce(blank_to_null(obj.getField("titleFa")), obj.getField("title"))


def label_or(*labels: Column) -> Column:
    """The first non-empty label, as Python's ``a or b`` would pick it."""
    out = labels[-1]
    for lab in reversed(labels[:-1]):
        out = F.when(F.coalesce(lab, F.lit("")) != "", lab).otherwise(out)
    return out


def non_empty_titles(items: Column) -> Column:
    """Non-empty ``titleFa`` values of an array of labels; NULL if none."""
    titles = F.transform(F.filter(items, lambda b: F.coalesce(b.getField("titleFa"), F.lit("")) != ""),
                         lambda b: b.getField("titleFa"))
    return F.when(F.size(titles) > 0, titles)


def skill_labels(items: Column) -> Column:
    """Skill labels from a mixed JSON array: strings as they are, objects by
    their label; numbers, blanks and other items are dropped.  NULL if none."""
    def one(x: Column) -> Column:
        kind = F.schema_of_variant(x)
        return (F.when(kind == "STRING", F.try_variant_get(x, "$", "string"))
                .when(kind.startswith("OBJECT"),
                      F.coalesce(blank_to_null(F.try_variant_get(x, "$.titleFa", "string")),
                                 F.try_variant_get(x, "$.title", "string"))))
    labels = F.filter(F.transform(items, one), lambda s: F.coalesce(s, F.lit("")) != "")
    return F.when(F.size(labels) > 0, labels)


def nth(arr: Column, i: int) -> Column:
    return F.get(arr, i)


# --- page state ---------------------------------------------------------------

def with_payload(pages: DataFrame, key_substring: Column | str, json_text: bool = False) -> DataFrame:
    """Add ``payload_key``, ``payload`` and ``error`` to pages.

    An object or array payload is JSON text; a string is given without its quotes and ``null`` as
    NULL, unless ``json_text`` asks for these as JSON text too.

    ``key_substring`` may be a literal or a column (e.g. chosen by page kind).
    ``error`` is NO_STATE without a state block, BAD_JSON when the block is
    not a strict JSON object, NO_KEY when no key contains the substring.
    """
    sub = F.lit(key_substring) if isinstance(key_substring, str) else key_substring
    block = F.regexp_extract(F.col("html"), _STATE_BLOCK, 0)
    found = F.col("_block")
    body = found.substr(F.lit(len(STATE_OPEN) + 1), F.length(found) - len(STATE_OPEN) - len(STATE_CLOSE))
    # read as the only item of an array, so that text after the object makes it invalid
    kind = "variant" if json_text else "string"
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<map<string,{kind}>>", _STRICT_JSON)
    state = once(items, lambda found: F.when(F.size(found) == 1, F.get(found, 0)))
    first = F.get(F.filter(F.map_entries(F.col("_state")), lambda e: F.instr(e.getField("key"), sub) > 0), 0)
    out = (
        pages.withColumn("_block", block)
        .withColumn("_state", F.when(F.col("_block") != "", state))
        .withColumn("_hit", first)
        .withColumn(
            "error",
            F.when(F.col("_block") == "", F.lit(NO_STATE))
            .when(F.col("_state").isNull(), F.lit(BAD_JSON))
            .when(F.col("_hit").isNull(), F.lit(NO_KEY)),
        )
        .withColumn("payload_key", F.col("_hit.key"))
        .withColumn("payload", F.to_json("_hit.value") if json_text else F.col("_hit.value"))
        .drop("_block", "_state", "_hit")
    )
    return out


def _parsed_captures(captures: DataFrame, kinds: tuple[str, ...], key_substring: Column | str,
                     json_text: bool = False) -> DataFrame:
    """Per capture of the given page kinds: its payload (or error) and the
    fields that rank captures; the HTML is dropped."""
    pages = captures.where(F.col("kind").isin(*kinds)).withColumn("html_digest", html_digest())
    return with_payload(pages, key_substring, json_text).drop("html")


def page_payloads(captures: DataFrame) -> DataFrame:
    """Payload of each current job and company page, or why it is missing."""
    sub = F.when(F.col("kind") == "job", F.lit(JOB_DETAIL_KEY)).otherwise(F.lit(COMPANY_DETAIL_KEY))
    parsed = _parsed_captures(captures, ("job", "company"), sub, json_text=True).select(
        "source_code", "run_id", "url", "kind", "payload_key", "payload", "error",
        "fetched_at", "landed_at", "html_digest")
    return latest_capture(parsed).drop("html_digest")


# --- jobs ---------------------------------------------------------------------

def raw_jobs(captures: DataFrame, sites: DataFrame, detail_key: str = JOB_DETAIL_KEY) -> DataFrame:
    """One raw job per current job page with a job-detail payload.

    ``sites`` supplies ``base_url`` by ``source_code`` (pages of unknown
    sites keep a NULL base URL).  Lineage columns ``fetched_at`` and
    ``landed_at`` are kept for later "latest record" choices.
    """
    records = latest_capture(job_records(captures, sites, detail_key))
    return records.where(F.col("error").isNull()).drop("error", "html_digest")


def job_records(captures: DataFrame, sites: DataFrame, detail_key: str = JOB_DETAIL_KEY) -> DataFrame:
    """Per capture of a job page: the raw job fields and ``error`` (the
    payload problem, NULL when the job-detail payload was found).

    Row-wise only, so it also runs on a stream of captures.
    """
    pages = _parsed_captures(captures, ("job",), detail_key)
    p = F.col("_p")
    link = p.getField("company").getField("companyLink")
    company = p.getField("company")
    location = p.getField("location")
    languages = F.transform(
        p.getField("languageRequirements"),
        lambda r: F.when(
            F.coalesce(label(r.getField("language")), F.lit("")) != "",
            F.when(F.coalesce(label(r.getField("skill")), F.lit("")) != "",
                   F.concat(label(r.getField("language")), F.lit("-"), label(r.getField("skill"))))
            .otherwise(label(r.getField("language"))),
        ),
    )
    languages = F.filter(languages, lambda x: x.isNotNull())
    technologies = F.filter(F.transform(p.getField("softwareRequirements"), lambda r: label(r.getField("software"))),
                            lambda x: x.isNotNull())
    df = with_base_url(pages, sites).withColumn("_p", F.from_json("payload", JOB_DETAIL_SCHEMA, _STRICT_JSON))
    return df.select(
        "source_code", "run_id", "url",
        F.coalesce(p.getField("id"), job_id_from_url(F.col("url"))).alias("website_job_id"),
        p.getField("title").alias("raw_title"),
        label_or(label(company.getField("brand")), label(company.getField("name"))).alias("raw_company_name"),
        F.when(F.coalesce(link, F.lit("")) != "", F.concat(F.col("base_url"), link)).alias("raw_company_url"),
        label(nth(p.getField("jobCategories"), 0)).alias("raw_category"),
        label(p.getField("workType")).alias("raw_employment_type"),
        label(p.getField("salary")).alias("raw_salary"),
        label(location.getField("province")).alias("raw_province"),
        label(location.getField("city")).alias("raw_city"),
        F.when(p.getField("isRemote"), F.lit(REMOTE_TEXT)).otherwise(F.lit(ON_SITE_TEXT)).alias("raw_work_mode"),
        F.when(p.getField("isExpired"), F.lit(EXPIRED_TEXT)).otherwise(F.lit(ACTIVE_TEXT)).alias("raw_status"),
        p.getField("activationTime").getField("date").alias("raw_published_at"),
        skill_labels(p.getField("skills")).alias("raw_skills"),
        label(p.getField("seniorityLevel")).alias("raw_experience_level"),
        label(p.getField("gender")).alias("raw_gender"),
        label(nth(p.getField("academicRequirements"), 0).getField("degreeLevel")).alias("raw_education"),
        F.when(p.getField("shouldDoneMilitaryService"), F.lit(MILITARY_REQUIRED_TEXT))
        .otherwise(F.lit(MILITARY_NOT_REQUIRED_TEXT)).alias("raw_military_status"),
        p.getField("description").alias("raw_description"),
        non_empty_titles(p.getField("benefits")).alias("raw_benefits"),
        F.when(F.size(technologies) > 0, technologies).alias("raw_technologies"),
        F.when(F.size(languages) > 0, languages).alias("raw_languages"),
        p.getField("expireTime").getField("date").alias("raw_expires_at"),
        F.lit("detail").alias("record_source"),
        "fetched_at", "landed_at", "html_digest", "error",
    )


RAW_JOB_COLUMNS = (
    "source_code", "run_id", "url", "website_job_id", "raw_title", "raw_company_name", "raw_company_url",
    "raw_category", "raw_employment_type", "raw_salary", "raw_province", "raw_city", "raw_work_mode",
    "raw_status", "raw_published_at", "raw_skills",
)


def with_base_url(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach each site's ``base_url`` (and id) by ``source_code``.

    ``job_sites`` has one row per site, a fixed handful, so it is broadcast.
    """
    site_cols = F.broadcast(sites.select(
        F.col("code").alias("_site_code"), F.col("base_url"), F.col("id").alias("source_id")))
    return df.join(site_cols, df["source_code"] == site_cols["_site_code"], "left").drop("_site_code")


# --- companies ----------------------------------------------------------------

def raw_companies(captures: DataFrame, detail_key: str = COMPANY_DETAIL_KEY) -> DataFrame:
    """One raw company profile per current company page with a
    company-detail payload."""
    pages = _parsed_captures(captures, ("company",), detail_key)
    pages = latest_capture(pages).where(F.col("error").isNull())
    p = F.col("_p")
    ref = p.getField("company")
    ref_label = F.when(ref.isNotNull(), label(ref))
    df = pages.withColumn("_p", F.from_json("payload", COMPANY_DETAIL_SCHEMA, _STRICT_JSON))
    return df.select(
        "source_code", "run_id", "url",
        ref.getField("id").alias("website_company_id"),
        label_or(p.getField("brandsFa"), ref_label).alias("raw_name"),
        label(nth(p.getField("industries"), 0)).alias("raw_industry"),
        label(p.getField("companySize")).alias("raw_company_size"),
        p.getField("establishmentYear").alias("raw_founded_year"),
        p.getField("websiteAddress").alias("raw_website"),
        p.getField("provinceFa").alias("raw_province"),
        p.getField("cityFa").alias("raw_city"),
        non_empty_titles(p.getField("benefits")).alias("raw_benefits"),
        p.getField("descriptionFa").alias("raw_description"),
        "fetched_at", "landed_at",
    )


RAW_COMPANY_COLUMNS = (
    "source_code", "run_id", "url", "website_company_id", "raw_name", "raw_industry", "raw_company_size",
    "raw_founded_year", "raw_website", "raw_province", "raw_city", "raw_benefits",
)


# --- summaries on company pages --------------------------------------------------

def job_summaries(captures: DataFrame, sites: DataFrame, list_key: str = COMPANY_JOBS_KEY) -> DataFrame:
    """Partial job records listed on current company pages, one per item
    with an id.

    ``pos`` is the item's 0-based index in the payload array.  A page without
    the list, or whose list is not a JSON array, gives no rows.
    """
    pages = latest_capture(_parsed_captures(captures, ("company",), list_key).select(
        "source_code", "run_id", "url", "payload", "error", "fetched_at", "landed_at", "html_digest"))
    pages = pages.where(F.col("error").isNull() & F.ltrim(F.col("payload")).startswith("["))
    items = F.from_json("payload", "array<string>", _STRICT_JSON)  # each item by itself: others may be no objects
    df = with_base_url(pages, sites).select(
        "source_code", "run_id", "url", "base_url", "fetched_at", "landed_at",
        F.posexplode(items).alias("pos", "_item"),
    ).withColumn("_j", F.from_json("_item", COMPANY_JOB_SCHEMA, _STRICT_JSON)).where(F.col("_j.id").isNotNull())
    j = F.col("_j")
    company = j.getField("company")
    page_url = company.getField("pageUrl")
    expired = F.coalesce(j.getField("expireTime").getField("isExpired"), F.lit(False))
    return df.select(
        "source_code", "run_id", "url", "pos",
        j.getField("id").alias("website_job_id"),
        F.concat(F.col("base_url"), F.lit("/jobs/"), j.getField("id")).alias("job_url"),
        j.getField("title").alias("raw_title"),
        label_or(company.getField("nameFa"), company.getField("nameEn")).alias("raw_company_name"),
        F.when(F.coalesce(page_url, F.lit("")) != "", F.concat(F.col("base_url"), page_url)).alias("raw_company_url"),
        F.when(expired, F.lit(EXPIRED_TEXT)).otherwise(F.lit(ACTIVE_TEXT)).alias("raw_status"),
        j.getField("activationTime").getField("date").alias("raw_published_at"),
        label(nth(j.getField("jobCategories"), 0)).alias("raw_category"),
        label(j.getField("workType")).alias("raw_employment_type"),
        label(j.getField("salary")).alias("raw_salary"),
        label(j.getField("location").getField("province")).alias("raw_province"),
        label(j.getField("location").getField("city")).alias("raw_city"),
        F.when(j.getField("properties").getField("isRemote"), F.lit(REMOTE_TEXT))
        .otherwise(F.lit(ON_SITE_TEXT)).alias("raw_work_mode"),
        label(j.getField("seniorityLevel")).alias("raw_experience_level"),
        label(j.getField("gender")).alias("raw_gender"),
        non_empty_titles(j.getField("benefits")).alias("raw_benefits"),
        j.getField("expireTime").getField("date").alias("raw_expires_at"),
        "fetched_at", "landed_at",
    )


SUMMARY_COLUMNS = (
    "source_code", "run_id", "url", "pos", "website_job_id", "job_url", "raw_title", "raw_company_name",
    "raw_company_url", "raw_status", "raw_published_at",
)


# --- links on listing pages ----------------------------------------------------

#: Comments and scripts, whichever begins first: a script may hold the signs of a comment.
_HIDDEN = r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)"
#: A whole ``<a>`` tag.  Its runs never give characters back, so a tag of any length needs no stack.
_ANCHOR = r"(?i)<a\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>"
_VALUE = r"\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+"


def _attr(tag: Column, name: str) -> Column:
    """The value of an attribute, read from the start of the tag past all others."""
    other = rf"[\s/]++(?!{name}[\s=/>])[^\s=>/]++(?:\s*+=\s*+(?:{_VALUE}))?+"
    value = F.regexp_extract(tag, rf"(?i)^<a(?:{other})*+[\s/]++{name}\s*+=\s*+({_VALUE})", 1)

    def unquoted(value: Column) -> Column:
        quoted = value.startswith('"') | value.startswith("'")
        return F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).when(value != "", value)

    return once(value, unquoted)


def listing_links(captures: DataFrame, sites: DataFrame, job_card_class: str = "desktop-job-card",
                  company_prefix: str = "/companies/") -> DataFrame:
    """Ordered job and company links of listing pages.

    Comments and script blocks are removed, then every ``<a>`` tag is read
    regardless of attribute order or quoting.  A job link is the href of an
    anchor whose class list has the whole token ``job_card_class``; a company
    link is an href starting with ``company_prefix``.  Hrefs are
    entity-decoded, resolved against the site's base URL and stripped of
    query and fragment; the first occurrence of each URL per page and type
    is kept, ``link_pos`` counting kept links from 0.  Only the latest
    capture of each listing page counts.
    """
    pages = captures.where(F.col("kind") == "listing")
    clean = F.regexp_replace(F.col("html"), _HIDDEN, "")
    df = with_base_url(pages, sites).select(
        "source_code", "run_id", "url", "keyword", "page_no", "base_url", "fetched_at", "landed_at",
        html_digest().alias("html_digest"),
        F.regexp_extract_all(clean, F.lit(_ANCHOR), 0).alias("_tags"),
    )
    token = rf"(^|\s){job_card_class}(\s|$)"

    def anchor(tag: Column) -> Column:
        return once(F.struct(decode_entities(_attr(tag, "href")).alias("href"), _attr(tag, "class").alias("class")), links)

    def links(attributes: Column) -> Column:
        href, cls = attributes.getField("href"), attributes.getField("class")
        target = strip_query(resolve_href(href, F.col("base_url")))
        has_href = F.coalesce(href, F.lit("")) != ""
        return F.struct(
            F.when(has_href & F.coalesce(cls.rlike(token), F.lit(False)), target).alias("job"),
            F.when(has_href & href.startswith(company_prefix), target).alias("company"),
        )

    df = df.withColumn("_anchors", F.transform("_tags", anchor)).drop("_tags")
    df = latest_capture(df).withColumnRenamed("url", "page_url")
    jobs = F.array_distinct(F.filter(F.transform("_anchors", lambda a: a.getField("job")), lambda x: x.isNotNull()))
    companies = F.array_distinct(
        F.filter(F.transform("_anchors", lambda a: a.getField("company")), lambda x: x.isNotNull()))
    both = F.array(
        F.struct(F.lit("job").alias("t"), jobs.alias("urls")),
        F.struct(F.lit("company").alias("t"), companies.alias("urls")),
    )
    df = df.select("source_code", "run_id", "page_url", "keyword", "page_no", F.explode(both).alias("_g"))
    df = df.select("source_code", "run_id", "page_url", "keyword", "page_no", F.col("_g.t").alias("link_type"),
                   F.posexplode("_g.urls").alias("link_pos", "link_url"))
    return df.withColumn(
        "website_job_id", F.when(F.col("link_type") == "job", job_id_from_url(F.col("link_url")))
    )
