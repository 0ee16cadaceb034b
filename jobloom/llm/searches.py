"""Ranking all documents for many queries at once.

Queries share terms, and often the same groups of terms.  Terms that the same queries
hold form one set, whose part of the score is added up once for each document.  Sets
that stand together in several queries are joined to larger ones.  What results is a
graph: from terms over ever larger sets to whole queries, in which each sum is
computed once, however many queries use it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.llm.words import text_slices
from jobloom.session import materialize

BEST = 10
#: Queries are ranked together as long as their texts have about this many bytes; others follow in further passes.
QUERY_BYTES = 4 << 20
#: Most partial sums that a task holds at once.
SUMS = 4_000_000

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z become lower case.
_KEPT = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_KEPT).split() if text else []


@dataclass
class Plan:
    """How the scores of several queries are added up.

    The first sums are over sets of terms: ``term_of`` and ``set_of`` say which terms belong to which.
    Each of ``joined`` then adds two earlier sums, and a query is the sum of those in ``parts``.
    """

    vocabulary: dict[bytes, int]
    term_of: np.ndarray
    set_of: np.ndarray
    n_sets: int
    joined: list[tuple[int, int]]
    parts: list[list[int]]


def shared_sums(queries: list[list[bytes]]) -> Plan:
    """Find the term sets that queries share.

    A term that a query repeats counts as that many terms.  Sums that stand side by side in two or more
    queries, the most shared ones first, are joined until no pair is left.
    """
    holders = defaultdict(list)
    for query, own in enumerate(queries):
        for term, count in Counter(own).items():
            for repeat in range(count):
                holders[term, repeat].append(query)
    vocabulary = {term: k for k, term in enumerate(sorted({term for term, _ in holders}))}
    sets = defaultdict(list)
    for (term, _), own in holders.items():
        sets[tuple(own)].append(vocabulary[term])
    order = sorted(sets, key=lambda own: (-len(own), own))
    parts: list[list[int]] = [[] for _ in queries]
    for k, own in enumerate(order):
        for query in own:
            parts[query].append(k)
    joined = []
    while True:
        counts = Counter(pair for own in parts for pair in set(zip(own, own[1:])))
        number, used = {}, set()
        for pair, count in counts.most_common():
            if count > 1 and used.isdisjoint(pair):
                number[pair] = len(order) + len(joined)
                joined.append(pair)
                used.update(pair)
        if not number:
            break
        for query, own in enumerate(parts):
            merged = []
            while own:
                pair = tuple(own[:2])
                merged.append(number.get(pair, own[0]))
                own = own[2 if pair in number else 1 :]
            parts[query] = merged
    set_of = np.repeat(np.arange(len(order)), [len(sets[own]) for own in order])
    return Plan(vocabulary, np.array([term for own in order for term in sets[own]], np.int64), set_of, len(order), joined, parts)


def counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document, its number of terms, and the query terms in it with how often each occurs (32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, found, times = [], [], []
            for text in batch.column("text").to_pylist():
                own = terms(text)
                count = Counter(map(vocabulary.get, own))
                count.pop(None, None)
                sizes.append(len(own))
                found.append(np.fromiter(count.keys(), "<i4", len(count)).tobytes())
                times.append(np.fromiter(count.values(), "<i4", len(count)).tobytes())
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(times, pa.binary())], names=["doc_id", "n", "found", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, found binary, times binary")


def document_counts(rows: DataFrame, size: int) -> np.ndarray:
    """In how many documents each query term stands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], names=["term", "docs"])

    out = np.zeros(size, np.int64)
    for row in rows.select("found").mapInArrow(run, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def best_of(query: np.ndarray, score: np.ndarray, doc: np.ndarray, best: int) -> np.ndarray:
    """Where each query's best entries are."""
    order = np.lexsort((doc, -score, query))
    first = np.flatnonzero(np.diff(query[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(first, np.diff(np.r_[first, len(order)]))
    return order[place < best]


def scored(rows: DataFrame, plan: Plan, weights: np.ndarray, n_docs: int, n_terms: int, best: int) -> DataFrame:
    """The best documents of each task for every query: query (its number), doc_id, score."""
    n_sums = plan.n_sets + len(plan.joined)
    step = max(1, SUMS // max(1, n_sums))
    by_term = np.argsort(plan.term_of, kind="stable")
    sets, ends = plan.set_of[by_term], np.cumsum(np.bincount(plan.term_of, minlength=len(weights)))
    starts = np.r_[0, ends[:-1]]

    def sums(sizes: list[int], found: list[bytes], times: list[bytes]) -> np.ndarray:
        """All partial sums of some documents, one row for each sum."""
        own, tf = np.frombuffer(b"".join(found), "<i4"), np.frombuffer(b"".join(times), "<i4").astype(np.int64)
        doc = np.repeat(np.arange(len(sizes)), [len(part) // 4 for part in found])
        length = np.array([25 + 75 * n * n_docs // n_terms for n in sizes], np.int64)
        value = weights[own] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
        uses = ends[own] - starts[own]
        entry = np.repeat(np.arange(len(own)), uses)
        used = np.arange(len(entry)) - np.repeat(np.cumsum(uses) - uses, uses) + starts[own][entry]
        cell = sets[used] * len(sizes) + doc[entry]
        # sums stay far below 2**53, so the floating-point numbers are exact
        total = np.zeros((n_sums, len(sizes)), np.int64)
        total[: plan.n_sets] = np.bincount(cell, value[entry], minlength=plan.n_sets * len(sizes)).reshape(plan.n_sets, -1)
        for k, (a, b) in enumerate(plan.joined, plan.n_sets):
            np.add(total[a], total[b], out=total[k])
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, doc, score = (np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(plan.parts), np.int64)
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                total = sums(*(batch.column(name).to_pylist() for name in ("n", "found", "times")))
                scores = np.array([total[own].sum(0) if own else np.zeros(batch.num_rows, np.int64) for own in plan.parts])
                new, column = np.nonzero(scores >= least[:, None])
                query, score, doc = np.r_[query, new], np.r_[score, scores[new, column]], np.r_[doc, batch.column("doc_id").to_numpy()[column]]
                kept = best_of(query, score, doc, best)
                query, score, doc = query[kept], score[kept], doc[kept]
                full = np.flatnonzero(np.bincount(query, minlength=len(least)) == best)
                last = np.searchsorted(query, full, "right") - 1
                least[full] = score[last]
        yield pa.record_batch([query, doc, score], names=["query", "doc_id", "score"])

    return rows.filter("doc_id IS NOT NULL").mapInArrow(run, "query long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item's text: item_id, rank, doc_id, score.

    A document's score adds up, for each term of the item with repeats, the term's weight (rare terms
    weigh more) times how often the document has it, damped, and more so in a long document.  Equal scores
    are ranked by ``doc_id``; documents that share no weighted term with an item are left out.  A null or
    empty text has no terms.  Item rows that share an id are one item with all their terms.  Documents
    that repeat an id are ranked by themselves; those without an id count for the weights only.
    """
    spark = docs.sparkSession
    texts = items.filter("text IS NOT NULL").groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // QUERY_BYTES)
    item_type, out = items.schema["item_id"].dataType.simpleString(), None
    for block in range(blocks):
        own = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        plan = shared_sums([terms(row.text) for row in own])
        rows = materialize(counted(docs, plan.vocabulary))
        n_docs, n_terms = rows.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in document_counts(rows, len(plan.vocabulary)).tolist()], np.int64)
        found = scored(rows, plan, weights, n_docs, n_terms, best)
        ids = spark.createDataFrame([(k, row.item_id) for k, row in enumerate(own)], f"query long, item_id {item_type}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).join(F.broadcast(ids), "query")
        top = top.select("item_id", "rank", "doc_id", "score")
        out = top if out is None else out.unionByName(top)
    return out if out is not None else spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that each benchmark item resembles most."""
    return ranked(read(spark, root, "documents"), read(spark, root, "benchmark"))
