"""Choosing documents that read like a target, by importance resampling.

Two bags of hashed words and word pairs are counted: one over target documents, one
over all.  The ratio of a document's probabilities under the two models is its
weight.  Adding Gumbel noise to the logarithm of the weights and taking the largest
sums draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.llm.words import mixed, text_slices, word_hashes
from jobloom.session import materialize

BUCKETS = 1 << 16
#: Labelled documents, chosen by hash, that the target model is counted on at most.
TARGET_ROWS = 20_000
#: Quantiles that part the keys when the last one drawn is looked for.
PROBES = 100
#: Added to every count, as a share of the mean count of a bucket.
SMOOTHING = 0.01


def features(text: str | None) -> np.ndarray:
    """The buckets of a text's words (ASCII letters in lower case) and word pairs."""
    hashes = word_hashes(text.encode("utf-8", "replace").lower().split()) if text else np.zeros(0, np.uint64)
    return np.concatenate([mixed(hashes), mixed(hashes[1:] * np.uint64(3) + hashes[:-1])]) % np.uint64(BUCKETS)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often the texts have each bucket; every task sends one row for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            total += np.bincount(np.concatenate([features(text) for text in batch.column("text").to_pylist()]).astype(np.int64), minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counts = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS)
    total[counts["bucket"]] = counts["n"]
    return total


def log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """For each bucket, the logarithm of its probability in the target over that in the raw texts."""
    shares = []
    for counts in (bucket_counts(target), bucket_counts(raw)):
        counts = counts + SMOOTHING * max(counts.mean(), 1.0)
        shares.append(np.log(counts / counts.sum()))
    return shares[0] - shares[1]


def gumbel(key: Column, seed: int) -> Column:
    """Gumbel noise that depends on the key and the seed only, so a repeated task draws it again."""
    uniform = (F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def nth_largest(rows: DataFrame, key: str, count: int) -> tuple[float, int]:
    """The ``count``-th largest key, and how many of the rows that have it are among the ``count`` largest.

    Rows are counted at and between quantiles, again and again in the interval that holds the place
    wanted, until that is one key.  ``count`` is from 1 to the number of rows.
    """
    while True:
        probes = sorted(set(rows.agg(F.percentile_approx(key, [k / PROBES for k in range(PROBES + 1)], 100 * PROBES)).first()[0]))
        ordered = F.array(*map(F.lit, probes))
        # odd numbers are the probes themselves, even ones the keys between them
        place = F.size(F.filter(ordered, lambda probe: probe <= F.col(key))) + F.size(F.filter(ordered, lambda probe: probe < F.col(key)))
        for found in rows.groupBy(place.alias("place")).count().orderBy(F.desc("place")).collect():
            if count <= found["count"]:
                break
            count -= found["count"]
        below, at_probe = divmod(found["place"], 2)
        if at_probe:
            return probes[below], count
        if below:
            rows = rows.filter(F.col(key) > probes[below - 1])
        if below < len(probes):
            rows = rows.filter(F.col(key) < probes[below])


def resampled(docs: DataFrame, target: DataFrame, share: float, seed: int = 5) -> DataFrame:
    """Every document with its log weight and whether it is drawn: doc_id, log_weight, sample_key, kept.

    ``target`` has the texts to resemble.  ``share`` of all documents are drawn.  A text without words
    (or null) weighs as much under both models, so its log weight is 0, and it is never drawn.
    Rows that repeat an id (or have none) share their noise.  Where equal keys meet the last places,
    as many rows are drawn as there are places.
    """
    ratios = log_ratios(target, docs)

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[own].sum()) if len(own := features(text).astype(np.int64)) else None for text in texts], dtype="float64")

    weighed = docs.select("doc_id", log_weight("text").alias("log_weight"))
    keyed = materialize(weighed.withColumn("sample_key", F.col("log_weight") + gumbel(F.col("doc_id"), seed)).withColumn("row", F.monotonically_increasing_id()))
    total, with_words = keyed.agg(F.count("*"), F.count("sample_key")).first()
    wanted = min(round(share * total), with_words)
    kept = F.lit(False)
    if wanted > 0:
        least, places = nth_largest(keyed.filter("sample_key IS NOT NULL"), "sample_key", wanted)
        last, _ = nth_largest(keyed.filter(F.col("sample_key") == least), "row", places)
        kept = F.coalesce((F.col("sample_key") > least) | ((F.col("sample_key") == least) & (F.col("row") >= last)), F.lit(False))
    return keyed.select("doc_id", F.coalesce("log_weight", F.lit(0.0)).alias("log_weight"), "sample_key", kept.alias("kept"))


def quality_resampling(spark: SparkSession, root: str, target_rows: int = TARGET_ROWS) -> DataFrame:
    """Draw documents that read like those labelled good and not toxic, as many as the labels' share of such."""
    docs, labels = read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "labels")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.filter("quality IS NOT NULL AND toxic IS NOT NULL").agg(F.avg(good.cast("double"))).first()[0]
    chosen = labels.filter(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    target = docs.join(F.broadcast(chosen), "doc_id", "left_semi")  # at most target_rows ids
    return resampled(docs, target, 1.0 if share is None else share)
