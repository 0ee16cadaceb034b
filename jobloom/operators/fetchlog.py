"""Fetch-log jobs: classify attempts, summarize each URL, and plan retries.

A fetch attempt is transient (timeout, network error, no response, or a 5xx
status), rate limited (429), permanent (any other 4xx) or a success (below
400).  Transient and rate-limited attempts are retryable.  Retries back off
exponentially, four times as cautiously after a 429.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRANSIENT = "transient"
RATE_LIMITED = "rate_limited"
PERMANENT = "permanent"
SUCCESS = "success"
NETWORK_FAILURES = ("timeout", "network", "no_response")

URL_KEY = ["source_code", "run_id", "url"]
RUN_KEY = ["source_code", "run_id"]

# Retry policy: base wait, number of retries, and the caps of each kind.
DEFAULT_BASE_SECONDS = 5
DEFAULT_MAX_RETRIES = 3
WAIT_CAP_SECONDS = 60
RATE_LIMITED_FACTOR = 4
RATE_LIMITED_CAP_SECONDS = 120


def outcome(status: Column, failure: Column) -> Column:
    """Outcome of one attempt from its HTTP status and failure kind."""
    return (
        F.when(failure.isin(*NETWORK_FAILURES) | (status >= 500), F.lit(TRANSIENT))
        .when(status == 429, F.lit(RATE_LIMITED))
        .when((status >= 400) & (status < 500), F.lit(PERMANENT))
        .when(status < 400, F.lit(SUCCESS))
        .otherwise(F.lit(TRANSIENT))
    )


def retryable(outcome_col: Column) -> Column:
    return outcome_col.isin(TRANSIENT, RATE_LIMITED)


def classify_fetches(attempts: DataFrame) -> DataFrame:
    """Every attempt with its ``outcome`` and ``retryable`` flag."""
    o = outcome(F.col("http_status"), F.col("failure"))
    return attempts.select(
        "source_code", "run_id", "url", "attempt", "http_status", "failure",
        o.alias("outcome"), retryable(o).alias("retryable"))


def _last_attempt(attempts: DataFrame) -> DataFrame:
    """Per URL: distinct attempt numbers and the last attempt's details.

    The last attempt has the greatest number, then the latest time.  One
    aggregation with map-side partial aggregation; repeated rows cannot
    change it.
    """
    o = outcome(F.col("http_status"), F.col("failure"))
    order = F.struct(F.col("attempt"), F.col("attempted_at"), o)
    last = F.struct(F.col("attempt").alias("n"), F.col("attempted_at").alias("at"), o.alias("outcome"),
                    F.col("http_status").alias("status"))
    return attempts.groupBy(*URL_KEY).agg(
        F.count_distinct("attempt").cast("int").alias("attempts"),
        F.max_by(last, order).alias("last"),
    )


def fetch_summary(attempts: DataFrame) -> DataFrame:
    """Final outcome per URL, with the run's total retries on each row.

    Run totals are a separate per-run aggregate joined back; the join key is
    the run, whose aggregate has one row per run.
    """
    per_url = _last_attempt(attempts).select(
        *URL_KEY, "attempts", (F.col("attempts") - 1).alias("retries"),
        F.col("last.outcome").alias("final_outcome"))
    per_run = per_url.groupBy(*RUN_KEY).agg(F.sum("retries").cast("bigint").alias("run_retries"))
    return per_url.join(per_run, RUN_KEY).select(
        *URL_KEY, "attempts", "retries", "final_outcome",
        (F.col("final_outcome") == SUCCESS).alias("loaded"), "run_retries")


def fetch_health(attempts: DataFrame) -> DataFrame:
    """Per run: URLs loaded, failed permanently or exhausted, and retries."""
    per_url = _last_attempt(attempts).select(*RUN_KEY, "attempts", F.col("last.outcome").alias("o"))
    return per_url.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("o") == SUCCESS).alias("loaded"),
        F.count_if(F.col("o") == PERMANENT).alias("permanent"),
        F.count_if(retryable(F.col("o"))).alias("exhausted"),
        F.sum(F.col("attempts") - 1).cast("bigint").alias("retries"),
    )


def retry_wait_seconds(attempt: Column, outcome_col: Column, base: int) -> Column:
    """Back-off before the next try after attempt ``attempt`` failed."""
    grow = F.pow(F.lit(2.0), attempt - 1)
    plain = F.least(F.lit(float(base)) * grow, F.lit(float(WAIT_CAP_SECONDS)))
    limited = F.least(F.lit(float(RATE_LIMITED_FACTOR * base)) * grow, F.lit(float(RATE_LIMITED_CAP_SECONDS)))
    return F.when(outcome_col == RATE_LIMITED, limited).otherwise(plain).cast("int")


def retry_queue(attempts: DataFrame, base_seconds: int = DEFAULT_BASE_SECONDS,
                max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """URLs whose last attempt failed retryably and may be tried again, with
    the time each is due."""
    last = _last_attempt(attempts).select(*URL_KEY, F.col("last.n").alias("attempt"),
                                          F.col("last.outcome").alias("outcome"), F.col("last.at").alias("at"))
    queued = last.where(retryable(F.col("outcome")) & (F.col("attempt") <= max_retries))
    wait = retry_wait_seconds(F.col("attempt"), F.col("outcome"), base_seconds)
    return queued.select(
        *URL_KEY, "attempt", "outcome", wait.alias("wait_seconds"),
        F.timestamp_add("SECOND", wait, F.col("at")).alias("due_at"))
