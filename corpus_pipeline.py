"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns documents with
the same columns; the last one returns the pieces of the packed sequences.  What a
stage returns is written as Parquet before the next one reads it, so a stage that
loses an executor repeats only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import compression, packing, repeats, secrets, similar
from jobloom.llm.tables import read
from jobloom.session import materialize


def with_size(docs: DataFrame) -> DataFrame:
    """``docs`` whose ``n_chars`` fits the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are too short, repetitive or incompressible."""
    return compression.keep_compressible(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return similar.one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return with_size(repeats.cleaned(docs))


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return with_size(secrets.redact(docs, secrets.fit(docs)))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of one size."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("secrets", secret_removal),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
