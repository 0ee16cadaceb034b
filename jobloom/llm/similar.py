"""Finding groups of near-copies with a token-group matrix.

A document is the set of its 5-word shingles, and two documents link when they
share at least 80 % of the shingles that either has.  Such sets also share some of their
smallest hashes: at least m of the first n - ceil(0.8 n) + m (the prefix of n shingles).

As linked documents share m prefix shingles, each can do without some of its most
frequent ones: the rarest that they share remain.  That leaves out passages found in
many documents.  Documents are partitioned by the most frequent shingle that remains,
so near-copies mostly fall into the same group.  The token-group matrix says which
groups hold each shingle, in documents of which sizes.  Linked documents still have
some of the remaining shingles in common, so the shingles that a document shares with
a group's union bound what it shares with any member.  It opens only its own group and
those behind it where these are enough, and is compared exactly there: of two linked
documents, one opens the group of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.exchange import PACKED, for_each, group_starts, matched, packed_rows, part_count, part_of, part_of_document
from jobloom.llm.tables import read
from jobloom.llm.words import mixed, text_slices, window_hashes, word_hashes
from jobloom.operators.components import connected
from jobloom.session import materialize

SHINGLE = 5
#: Documents link when 100 * shared >= PERCENT * (shingles of either).
PERCENT = 80
#: Shingles that linked documents have in common after the frequent ones are left out.  Smaller sets link with equal ones only.
OVERLAP = 4
#: Most documents of a group that one task compares with as many others, and about as many shingles as they may have.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 1_000_000
#: Bits that tell which texts are sent on to be compared: 4 MB, for any number of documents.
SLOTS = 1 << 25
#: Where the numbers of rows without an id begin, beyond all ids.
UNNAMED = 1 << 62


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text, as ordered 64-bit hashes.  ASCII letters count
    in lower case; a text with fewer words is one shingle, one without words none."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    return np.unique(window_hashes(word_hashes(words), min(size, len(words)))) if words else np.zeros(0, np.uint64)


def needed(size: int, percent: int = PERCENT) -> int:
    """The fewest shingles that a set of this size shares with a linked one."""
    return -(-percent * size // 100)


def least_shared(size: int) -> int:
    """How many prefix shingles a set of this size shares with any linked one that is not smaller."""
    return OVERLAP + size // 10


def document_key() -> Column:
    """The id of a document, or a number from 2**62 on made from the text of a row without one."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(UNNAMED) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def summaries(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles and a 128-bit digest of the set."""

    @F.pandas_udf("n_shingles long, a long, b long")
    def summary(texts: pd.Series) -> pd.DataFrame:
        digest = lambda own, salt: mixed(own ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)
        rows = ((len(own), digest(own, 0x9E3779B97F4A7C15), digest(own, 0xC2B2AE3D27D4EB4F)) for own in map(shingles, texts))
        return pd.DataFrame(rows, columns=["n_shingles", "a", "b"], dtype="int64")

    return docs.select("doc_id", "known", summary("text").alias("s")).select("doc_id", "known", "s.*")


def distinct_tokens(docs: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with its distinct shingles."""
    order = np.lexsort((found, docs))
    docs, found = docs[order], found[order]
    first = group_starts(docs, found)
    docs, found = docs[first], found[first]
    starts = group_starts(docs)
    tokens = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(docs)], pa.int32()), pa.array(found.view("<i8"), pa.int64()))
    return pa.record_batch([pa.array(docs[starts], pa.int64()), tokens], names=["doc_id", "tokens"])


def shared_prefixes(docs: DataFrame) -> DataFrame:
    """For each document, the prefix shingles that another document's prefix has too."""
    count = part_count(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            sets = [own[: len(own) - needed(len(own)) + least_shared(len(own))] for own in sets]
            own, ids = np.concatenate(sets), np.repeat(batch.column("doc_id").to_numpy(), [len(own) for own in sets])
            if not len(own):
                continue
            order = np.argsort(own, kind="stable")
            own, ids = own[order], ids[order]
            first = group_starts(own)
            shared = np.diff(np.r_[first, len(own)]) > 1
            yield packed_rows(part_of(own[first], count), ids[first], own[first])
            if shared.any():
                here = for_each(first, shared, len(own))
                yield packed_rows(part_of_document(ids[here], count), ids[here], own[here], settled=True)

    def match(_: np.ndarray, ids: np.ndarray, packed: bytes, __: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.frombuffer(packed, "<u8")
        order = np.argsort(own, kind="stable")
        first = group_starts(own[order])
        shared = for_each(first, np.diff(np.r_[first, len(own)]) > 1, len(own))
        return ids[order][shared], own[order][shared]

    packed = docs.select("doc_id", "text").mapInArrow(run, PACKED)
    return matched(packed, count, "<u8", lambda hashes, _: np.frombuffer(hashes, "<u8"), match, distinct_tokens, "doc_id long, tokens array<long>")


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each document to the smallest one it is connected with here.

    Documents are reached one after another from the smallest id; each is compared with all that are
    not reached yet.  Near-copies of one text are soon reached, so few comparisons remain.
    """
    order = np.argsort(ids)
    sizes = np.array([len(sets[k]) for k in order])
    tokens, flat = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    present = np.zeros(len(tokens), bool)
    left, root = np.arange(len(order)), np.full(len(order), -1)
    open_flat, open_starts = flat, ends - sizes
    for start in range(len(order)):
        if root[start] >= 0:
            continue
        root[start], reached = start, [start]
        left = left[left != start]
        while reached and len(left):
            own = reached.pop()
            if len(left) * 2 < len(open_starts) or len(left) < 2:  # compare with what is left only
                open_flat = np.concatenate([flat[ends[k] - sizes[k] : ends[k]] for k in left])
                open_rows, open_starts = left, np.r_[0, np.cumsum(sizes[left])[:-1]]
            elif len(open_starts) == len(order):
                open_rows = np.arange(len(order))
            mine = flat[ends[own] - sizes[own] : ends[own]]
            present[mine] = True
            shared = np.add.reduceat(present[open_flat], open_starts, dtype=np.int64)
            present[mine] = False
            near = open_rows[100 * shared >= percent * (sizes[own] + sizes[open_rows] - shared)]
            near = near[root[near] < 0]
            root[near] = start
            reached += near.tolist()
            left = left[root[left] < 0]
    linked = root != np.arange(len(order))
    return ids[order][linked], ids[order][root[linked]]


def among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of those whose id is not in ``wanted``, so that few texts are exchanged to join the two.

    Ids share bits: a document of another id may stay, one that is wanted always does.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    present = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket").filter(present).select(docs.columns)


def near_copies(docs: DataFrame) -> DataFrame:
    """Each document's group of near-copies: doc_id, n_shingles, component_id.

    ``docs`` needs ``doc_id`` and ``text``; every row gives one row.  Rows that repeat an id count as one
    document.  A row without an id takes part under a number made from its text and keeps its null
    ``doc_id``.  ``component_id`` is the smallest id that links lead
    to, the document's own if there is none.  A null text or one without words has no shingles and no
    links.  Documents with equal sets are compared once.  A large group is compared in blocks
    of at most about 4096 documents and a million shingles, two at a time.
    """
    docs = docs.select(document_key().alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text")
    sizes = materialize(summaries(docs))
    classes = sizes.filter("n_shingles > 0").groupBy("n_shingles", "a", "b").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"), "n_shingles")

    shared = materialize(shared_prefixes(docs).join(firsts, "doc_id").select("doc_id", "n_shingles", F.explode("tokens").alias("token")))
    frequent = shared.groupBy("token").count().filter("count > 1")
    ordered = shared.join(frequent, "token").groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("count", "token")), asc=False).alias("tokens"))
    # the smallest linked set shares OVERLAP prefix shingles more than are left out here
    spare = F.floor(F.ceil(F.col("n_shingles") * PERCENT / 100) / 10).cast("int")
    rare = ordered.select("doc_id", "n_shingles", F.slice("tokens.token", spare + 1, F.size("tokens")).alias("tokens")).filter(F.size("tokens") >= OVERLAP)
    tokens = materialize(rare.select("doc_id", "n_shingles", F.get("tokens", F.lit(0)).alias("group"), F.explode("tokens").alias("token")))
    matrix = tokens.groupBy("token", "group").agg(F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias("largest"))
    fits = (F.col("largest") * 100 >= F.col("n_shingles") * PERCENT) & (F.col("smallest") * PERCENT <= F.col("n_shingles") * 100)
    # of two linked documents, the one whose group comes first opens the other's
    behind = F.col("group") >= F.col("home")
    overlaps = tokens.withColumnRenamed("group", "home").join(matrix, "token").filter(fits & behind).groupBy("doc_id", "n_shingles", "group").agg(F.count("*").alias("overlap"))
    opened = materialize(overlaps.filter(F.col("overlap") >= OVERLAP).drop("overlap"))

    enough = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = opened.groupBy("group").agg(enough.alias("blocks"), F.count("*").alias("rows")).filter("rows > 1")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    tiles = opened.join(blocks, "group").select("doc_id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tiles = tiles.select("doc_id", F.struct("group", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")).alias("tile"))
    wanted = tiles.groupBy("doc_id").agg(F.collect_list("tile").alias("tiles"))

    @F.pandas_udf("binary")
    def packed_set(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).tobytes() for text in texts], dtype=object)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = tile_links(rows["doc_id"].to_numpy(), [np.frombuffer(own, np.uint64) for own in rows["shingles"]])
        return pd.DataFrame({"a": a, "b": b})

    wanted = materialize(wanted)
    sets = among(docs, wanted).join(wanted, "doc_id").select("doc_id", "tiles", packed_set.asNondeterministic()("text").alias("shingles"))
    links = sets.select("doc_id", "shingles", F.explode("tiles").alias("tile")).groupBy("tile").applyInPandas(compare, "a long, b long")
    groups = connected(links)

    component = classes.join(groups, F.col("first") == F.col("id"), "left").select("n_shingles", "a", "b", F.coalesce("component", "first").alias("component"))
    return sizes.join(component, ["n_shingles", "a", "b"], "left").select(F.when(F.col("known"), F.col("doc_id")).alias("doc_id"), "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id from each group of near-copies, columns unchanged.

    Of rows that repeat an id, the one with the longest text stays.  Rows without an id are grouped by their texts.
    """
    rows = docs.select(document_key().alias("key"), F.struct(*docs.columns).alias("row"))
    kept = near_copies(docs.select(document_key().alias("doc_id"), "text")).filter("doc_id = component_id").select(F.col("doc_id").alias("key"))
    longest = F.max_by("row", F.struct(F.length("row.text"), F.xxhash64("row.text")))
    return rows.join(kept, "key", "left_semi").groupBy("key").agg(longest.alias("row")).select("row.*")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return near_copies(read(spark, root, "documents"))
