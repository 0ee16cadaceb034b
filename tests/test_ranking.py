"""Positions over a whole table whose sort spans many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from jobloom.operators.ranking import global_rank


def test_every_position_is_given_once(spark):
    rows = spark.range(2_000_000, numPartitions=16).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 40).alias("wide"))
    ranked = global_rank(rows, F.col("key"))
    got = ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(got) == (2_000_000, 2_000_000, 1, 2_000_000)
    assert ranked.orderBy("rank").limit(3).select("key").collect() == rows.orderBy("key").limit(3).select("key").collect()
