"""Ranks over a whole table without funnelling it through one task.

``Window.orderBy`` without a partition moves every row to a single task.
``global_rank`` instead sorts with range partitioning, writes the rows down with
their place in their partition, and adds the row counts of all earlier partitions
(one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in its low 33 bits


def global_rank(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Add a 1-based, gap-free ``name`` column following ``order``.

    ``order`` must be a total order (end it with a unique column) so that
    the sort, and therefore the ranks, are deterministic on recomputation.
    Counts and ranks come from one written copy of the sorted rows: a second
    sort could cut them into other partitions.
    """
    mid = F.monotonically_increasing_id()
    numbered = df.orderBy(*order).withColumn("_mid", mid)
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _ROW_BITS)).withColumn(
        "_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
    numbered = materialize(numbered)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = numbered.join(offsets, "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("bigint")).drop(
        "_mid", "_part", "_row", "_offset")


def top_rows(df: DataFrame, count: int, *order: Column, skip: int = 0, name: str = "rank") -> DataFrame:
    """Rows ``skip+1 .. skip+count`` in ``order`` with their 1-based position.

    Uses a top-k (each task keeps its best ``skip+count`` rows), so only a
    bounded number of rows is ever ranked in one place.
    """
    best = df.orderBy(*order).limit(skip + count)
    ranked = best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(name) > skip)
