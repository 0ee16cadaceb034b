"""Ranking of documents for many queries, compared with a plain sum over terms."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from jobloom.llm import searches

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, best):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counts = [(doc_id, own, own.total()) for doc_id, own in counts if own]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    held = Counter(term for _, own, _ in counts for term in own)
    out = set()
    for item_id, text in items:
        scores = []
        for doc_id, own, n in counts:
            score = 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * (25 + 75 * n * n_docs // n_terms)))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        out |= {(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:best], 1)}
    return out


def made(seed):
    rng = random.Random(seed)
    words = ["Ab", "ab", "é", "É", "x1", "the", "the", "THE", *(f"w{k}" for k in range(40))]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "-", "_", ", "]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 60))) for k in range(120)]
    docs += [(200, None), (201, ""), (202, "?! ."), (203, text(20_000)), (None, text(30)), *((300 + k, docs[5][1]) for k in range(15))]
    common = text(12)
    items = [(k, common + text(rng.randint(0, 15))) for k in range(12)] + [(50, None), (51, "..."), (52, "nowhere"), (53, docs[5][1])]
    return docs, items


def test_best_documents_equal_a_plain_sum(spark):
    docs, items = made(1)
    table = spark.createDataFrame([(*row, "a", 1) for row in docs], "doc_id long, text string, n string, found int").repartition(4)
    queries = spark.createDataFrame([(*row, 2) for row in items], "item_id long, text string, query int")
    got = {tuple(row) for row in searches.ranked(table, queries, 7).select("item_id", "rank", "doc_id", "score").collect()}
    assert got == expected(docs, items, 7)
    assert searches.ranked(table.limit(0), queries).count() == searches.ranked(table, queries.limit(0)).count() == 0


def test_queries_in_several_passes_give_the_same(spark, monkeypatch):
    docs, items = made(2)
    table, queries = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(searches, "QUERY_BYTES", 600)
    assert {tuple(row) for row in searches.ranked(table, queries).collect()} == expected(docs, items, 10)


def test_each_query_is_the_sum_of_its_terms():
    rng = random.Random(3)
    shared = [f"s{k}".encode() for k in range(30)]
    queries = [shared[: rng.randint(0, 30)] + [rng.choice(shared) for _ in range(5)] + [b"own%d" % k] for k in range(20)]
    plan = searches.shared_sums(queries)
    names = {number: term for term, number in plan.vocabulary.items()}
    sums = [Counter() for _ in range(plan.n_sets)]
    for term, own in zip(plan.term_of.tolist(), plan.set_of.tolist()):
        sums[own][names[term]] += 1
    for a, b in plan.joined:
        sums.append(sums[a] + sums[b])
    assert [sum((sums[k] for k in own), Counter()) for own in plan.parts] == [Counter(own) for own in queries]
    assert sum(map(len, plan.parts)) + len(plan.joined) < sum(map(len, queries)) / 2
