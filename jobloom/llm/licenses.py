"""Finding license notices in texts by an exact set-similarity join.

Texts are cut into overlapping blocks of words, longer ones for longer notices.  A
block matches a notice when it holds at least 80 % of the notice's distinct words.
Words are ordered by how often the whole corpus has them, rarest first, and three
filters leave out the pairs that can't reach that share:

- prefix: a matching block has one of the notice's first ``size - needed + 1`` words;
- length: it has at least ``needed`` words that occur in notices;
- position: from the first shared word on, both sides have enough words left.

The words of the remaining pairs are compared, so no match is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.notices import NOTICES
from jobloom.llm.tables import read

#: Phrases that name a license.
PHRASES = (("apache", "apache license"), ("gpl", "general public license"), ("mit", "mit license"))

CONTAINMENT = 0.8
#: Fewest words between the starts of two blocks.
STEP = 32

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: str = "text") -> Column:
    """The text's words in lower case: runs of ASCII letters, digits and everything beyond ASCII (null: none)."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), LETTERS, LETTERS.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def document_key() -> Column:
    """What tells documents apart: the id and a hash of the text, so that rows without an id count too."""
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key")


def phrase_places(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """Every place where a phrase's words stand one after another: key, label, place (in words, from 0).

    ``docs`` needs ``doc_id`` and ``text``.  A repeated row gives the same places once more.
    """
    longest = {max(phrase.split(), key=len) for _, phrase in phrases}
    texts = docs.filter(F.col("text").rlike(f"(?i){'|'.join(sorted(longest))}")).select(document_key(), words().alias("words"))
    names = F.array(*(F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, phrase.split())).alias("words")) for label, phrase in phrases))
    places = texts.select("key", "words", F.posexplode("words").alias("place", "word")).filter(F.col("word").isin([phrase.split()[0] for _, phrase in phrases]))
    named = places.select("key", "words", "place", F.inline(names).alias("label", "phrase"))
    return named.filter(F.slice("words", F.col("place") + 1, F.size("phrase")) == F.col("phrase")).select("key", "label", "place")


def rare_first(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """Ranks of the notices' words by how often the corpus has them, rarest first.

    ``texts`` has the array column ``words``.  Only the counts of the given words leave the executors.
    """
    found = texts.select(F.explode("words").alias("word")).filter(F.col("word").isin(list(vocabulary)))
    counts = {row["word"]: row["count"] for row in found.groupBy("word").count().collect()}
    return {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda word: (counts.get(word, 0), word)))}


def step_for(notice: str) -> int:
    """How far apart blocks for a notice begin.  A block is twice as long, so the notice lies whole in one."""
    return max(STEP, 1 << (len(notice.split()) - 1).bit_length())


def notice_matches(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Every block of a text that holds a notice: key, step, start (in words), label, score.

    ``docs`` needs ``doc_id`` and ``text``; ``notices`` are pairs of a label and a text of any length.
    ``score`` is the share of the notice's distinct words in the block.  Repeated rows match once.
    """
    plain = ["".join(c if c.isalnum() else " " for c in notice.lower()) for _, notice in notices]
    sets = [set(notice.split()) for notice in plain]
    texts = docs.select(document_key(), words().alias("words"))
    rank = rare_first(texts, sorted(set().union(*sets)))
    entries, first_words = [], {}
    for number, ((label, _), notice, own) in enumerate(zip(notices, plain, sets)):
        order, step = sorted(own, key=rank.__getitem__), step_for(notice)
        needed = math.ceil(containment * len(own) - 1e-9)
        ranks = F.array(*(F.lit(rank[word]) for word in order))
        for position, word in enumerate(order[: len(own) - needed + 1]):
            first_words.setdefault(step, set()).add(word)
            entry = {"notice": F.lit(number), "label": F.lit(label), "step": F.lit(step), "rank": F.lit(rank[word]), "at": F.lit(position), "needed": F.lit(needed), "notice_ranks": ranks}
            entries.append(F.struct(*(column.alias(name) for name, column in entry.items())))
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))

    # blocks that hold one of the first words, each once
    rare = sorted(set().union(*first_words.values()))
    near = texts.filter(F.arrays_overlap("words", F.array(*map(F.lit, rare))))
    marked = F.transform("words", lambda word, place: F.when(word.isin(rare), F.struct(word.alias("word"), place.alias("place"))))
    hits = near.select("key", "words", F.filter(marked, lambda hit: hit.isNotNull()).alias("hits"))

    def block_starts(step: int) -> Column:
        own = F.transform(F.filter("hits", lambda hit: hit["word"].isin(sorted(first_words[step]))), lambda hit: F.floor(hit["place"] / step).cast("int") * step)
        starts = F.filter(F.array_union(own, F.transform(own, lambda start: start - step)), lambda start: start >= 0)
        return F.transform(starts, lambda start: F.struct(F.lit(step).alias("step"), start.alias("start")))

    blocks = hits.select("key", "words", F.inline(F.flatten(F.array(*map(block_starts, sorted(first_words))))))
    ordered = F.array(*map(F.lit, sorted(rank, key=rank.__getitem__)))
    known = F.array_intersect(F.slice("words", F.col("start") + 1, 2 * F.col("step")), ordered)
    ranks = F.array_sort(F.transform(known, lambda word: F.array_position(ordered, word).cast("int") - 1))
    probes = blocks.select("key", "step", "start", ranks.alias("ranks")).select("key", "step", "start", "ranks", F.posexplode("ranks").alias("block_at", "rank"))
    left = F.least(F.size("notice_ranks") - F.col("at"), F.size("ranks") - F.col("block_at"))
    pairs = probes.join(index, ["step", "rank"]).filter((F.size("ranks") >= F.col("needed")) & (left >= F.col("needed")))
    shared = F.size(F.array_intersect("ranks", "notice_ranks"))
    return (
        pairs.filter(shared >= F.col("needed"))
        .groupBy("key", "step", "start", "notice", "label")
        .agg(F.max(shared / F.size("notice_ranks")).alias("score"))
        .drop("notice")
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licenses every document names or carries a notice of, and where it names them.

    Repeated rows get the same result each; a null text has no words.
    """
    docs = read(spark, root, "documents").select("doc_id", "text")
    places = phrase_places(docs).distinct().select("key", "label", "place", F.lit(None).cast("double").alias("score"))
    notices = notice_matches(docs).select("key", "label", F.lit(None).cast("int").alias("place"), "score")
    named = F.when(F.col("place").isNotNull(), F.col("label"))
    found = places.unionByName(notices).groupBy("key").agg(
        F.count("place").alias("n_base"),
        F.min("place").cast("long").alias("first_word"),
        F.max("place").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"),
    )
    sizes = docs.select(document_key(), F.size(words()).cast("long").alias("n_words"))
    return sizes.join(found, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
