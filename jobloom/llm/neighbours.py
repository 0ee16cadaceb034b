"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are kept in lists around centres.  A query probes the lists nearest to
it.  Within a list, vectors are rotated at random, so any few coordinates stand
for the whole: distances are summed over one block of columns after another, and
a test on the partial distance abandons a candidate as soon as it is unlikely to
be among the nearest.  What remains is measured exactly on the original vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.llm.tables import read

NEAREST = 10
#: Vectors, chosen by hash, that the centres are fitted on, and how many of them each list has; every vector is indexed.
SAMPLE_ROWS, LIST_SAMPLE = 20_000, 64
#: Vectors compared with all centres at once.
COMPARED = 1024
#: A query probes as many lists as hold this share of the nearest vectors within the sample.
RECALL = 0.98
#: Columns summed between two tests, and how sure a test must be to abandon a candidate (in standard errors).
COLUMNS, CONFIDENCE = 16, 2.1
#: Most candidates and queries that one task compares at once; larger lists are split.
TILE_ROWS, TILE_QUERIES = 16_384, 1024

RESULT = "query_id long, vec_id long, score double"


class Lists(NamedTuple):
    """Centres of the lists and the rotation of the vectors."""

    centres: np.ndarray
    rotation: np.ndarray
    probes: int = 1

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the centres, up to a constant for each vector."""
        return (self.centres**2).sum(1) - 2 * vectors @ self.centres.T

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest list of each vector."""
        return np.concatenate([self.nearest(vectors[k : k + COMPARED]).argmin(1) for k in range(0, len(vectors), COMPARED)])


def usable(vector: str) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def probes_needed(lists: Lists, x: np.ndarray, nearest: int, recall: float = RECALL, queries: int = 256) -> int:
    """How many of the lists nearest to a vector hold ``recall`` of its true neighbours, from exact searches in the sample."""
    held, places = lists.own(x), []
    for k in range(min(queries, len(x))):
        distance = (x**2).sum(1) - 2 * x @ x[k]
        distance[k] = np.inf
        places.append(lists.nearest(x[k]).argsort().argsort()[held[distance.argsort()[:nearest]]])
    return int(np.quantile(np.concatenate(places), recall)) + 1


def fit_lists(vectors: DataFrame, nearest: int, sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> Lists:
    """Centres by k-means on a sample of at most ``sample_rows`` vectors; the table has at least one."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"]
    x, rng = np.stack(sample.to_numpy()).astype(float), np.random.default_rng(seed)
    count = max(1, len(x) // LIST_SAMPLE)
    lists = Lists(x[rng.choice(len(x), count, replace=False)], np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0])
    for _ in range(12):
        own = lists.own(x)
        order, sizes = np.argsort(own, kind="stable"), np.bincount(own, minlength=count)
        used = sizes > 0
        centres = lists.centres.copy()
        centres[used] = np.add.reduceat(x[order], (np.cumsum(sizes) - sizes)[used]) / sizes[used, None]
        lists = lists._replace(centres=centres)
    return lists._replace(probes=probes_needed(lists, x, nearest))


def scan(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotation: np.ndarray, nearest: int) -> pd.DataFrame:
    """The nearest rows of each query among these, by partial distances."""
    turned, turned_queries = rows @ rotation, queries @ rotation
    dimensions, first = rows.shape[1], min(COLUMNS, rows.shape[1])
    a, b = turned_queries[:, :first], turned[:, :first]
    part = np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)
    part[query_ids[:, None] == ids] = np.inf
    few = min(len(ids), 4 * nearest)
    likely = np.argpartition(part, few - 1, axis=1)[:, :few]
    full = ((turned[likely] - turned_queries[:, None]) ** 2).sum(2)
    full[np.isinf(np.take_along_axis(part, likely, 1))] = np.inf
    # a distance that at least ``nearest`` candidates keep: farther ones are of no use
    limit = np.sort(full, axis=1)[:, nearest - 1] * (1 + 1e-9) + 1e-12 if few >= nearest else np.full(len(queries), np.inf)

    def alive(partial: np.ndarray, limits: np.ndarray, seen: int) -> np.ndarray:
        slack = (1 + CONFIDENCE / np.sqrt(seen)) ** 2 if seen < dimensions else 1.0
        return np.isfinite(partial) & (partial * dimensions / seen <= limits * slack)

    at_query, at_row = np.nonzero(alive(part, limit[:, None], first))
    partial = part[at_query, at_row]
    for start in range(first, dimensions, COLUMNS):
        end = min(start + COLUMNS, dimensions)
        partial = partial + ((turned[at_row, start:end] - turned_queries[at_query, start:end]) ** 2).sum(1)
        keep = alive(partial, limit[at_query], end)
        at_query, at_row, partial = at_query[keep], at_row[keep], partial[keep]
    score = np.sqrt(((rows[at_row] - queries[at_query]) ** 2).sum(1))
    found = pd.DataFrame({"query_id": query_ids[at_query], "vec_id": ids[at_row], "score": score})
    return found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(nearest)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The nearest vectors of each query: query_id, rank (from 1), vec_id, score (Euclidean distance).

    Both tables need ``vec_id`` (unique) and ``embedding``.  A query's own row is no candidate.
    Vectors that are null, zero or hold null or non-finite components take no part, nor do those of
    another length than most.  Equal distances go to the smaller id.  A query probes more lists when those nearest to it
    hold too few vectors.  Large lists are split by rows and by queries, so a vector that a third of
    the rows repeat is compared in many tasks.
    """
    usable_rows = lambda table: table.filter(usable("embedding")).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    vectors, queries = usable_rows(vectors), usable_rows(queries)
    usual = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    vectors, queries = (table.filter(F.size("vector") == usual["length"]) for table in (vectors, queries))
    lists = fit_lists(vectors, nearest)

    @F.pandas_udf("int")
    def own_list(column: pd.Series) -> pd.Series:
        return pd.Series(lists.own(np.stack(column.to_numpy()))) if len(column) else pd.Series(dtype="int32")

    indexed = vectors.withColumn("list", own_list("vector"))
    sizes = np.zeros(len(lists.centres), np.int64)
    for row in indexed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    @F.pandas_udf("array<int>")
    def probed(column: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series(dtype=object)
        found, vectors = [], np.stack(column.to_numpy())
        for k in range(0, len(vectors), COMPARED):
            order = lists.nearest(vectors[k : k + COMPARED]).argsort(1)
            enough = (np.cumsum(sizes[order], axis=1) <= nearest).sum(1) + 1
            found += [own[: max(lists.probes, n)].astype("int32") for own, n in zip(order, enough.tolist())]
        return pd.Series(found)

    asked = queries.select("vec_id", "vector", F.explode(probed("vector")).alias("list"))
    asked_sizes = np.zeros(len(sizes), np.int64)
    for row in asked.groupBy("list").count().collect():
        asked_sizes[row["list"]] = row["count"]
    by_list = lambda counts, most: F.get(F.split(F.lit(",".join(str(-(-n // most) or 1) for n in counts.tolist())), ",").cast("array<int>"), F.col("list"))
    spread = lambda table, own, own_parts, other, other_parts: table.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_parts).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), other_parts - 1))
    )
    row_parts, query_parts = by_list(sizes, TILE_ROWS), by_list(asked_sizes, TILE_QUERIES)
    tile = ["list", "row_part", "query_part"]
    rows = spread(indexed, "row_part", row_parts, "query_part", query_parts)
    asked = spread(asked, "query_part", query_parts, "row_part", row_parts)

    def compare(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(wanted):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        parts = [wanted.iloc[k : k + 256] for k in range(0, len(wanted), 256)]
        ids, matrix = own["vec_id"].to_numpy(), np.stack(own["vector"].to_numpy())
        return pd.concat([scan(ids, matrix, part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()), lists.rotation, nearest) for part in parts])

    found = rows.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInPandas(compare, RESULT)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def neighbour_search(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors of every hundredth embedding among all others."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
