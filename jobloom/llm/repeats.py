"""Removing passages that earlier documents already hold.

A passage is a window of 13 words.  Every document is indexed by its
non-overlapping blocks of 7 words, and every rolling window of 7 words probes the
index.  Any 13 words of a document hold one of its blocks whole, so each repeated
passage makes a hit.  Around the hits, passages are compared by 80-bit
fingerprints, and repeated passages that overlap join to maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.exchange import PACKED, for_each, group_starts, matched, packed_rows, part_count, part_of, part_of_document
from jobloom.llm.tables import read
from jobloom.llm.words import covered, text_slices, window_hashes, word_hashes

WINDOW = 13
#: Text whose words are held as objects at a time; they take some ten times its bytes.
SPLIT_BYTES = 256 << 10
SPACE = re.compile(r"([\x20\x09-\x0D]+)")


def hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word of a batch: its hash, its row, and its place in the text."""
    hashes, sizes = [], []
    for piece in text_slices(iter([batch]), limit=SPLIT_BYTES):
        split = [text.encode("utf-8", "replace").split() if text else [] for text in piece.column("text").to_pylist()]
        hashes.append(word_hashes([word for own in split for word in own]))
        sizes += map(len, split)
    sizes = np.array(sizes, np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    return np.concatenate(hashes), row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def whole_windows(row: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` words that lie in one text."""
    return np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :]) if len(row) >= size else np.zeros(0, np.int64)


def keys(hashes: np.ndarray) -> np.ndarray:
    """31 bits of each hash, with room for one more below."""
    return (hashes.astype(np.uint32) >> np.uint32(1)) << np.uint32(1)


def anchors(docs: DataFrame, count: int, window: int = WINDOW) -> DataFrame:
    """For each document, the keys of its blocks and windows that make a hit with another document."""
    block = (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, row, place = hashed(batch)
            at = whole_windows(row, block)
            if not len(at):
                continue
            own = window_hashes(hashes, block)[at]
            order = np.argsort(own, kind="stable")
            own, at = own[order], at[order]
            ids = batch.column("doc_id").to_numpy()[row[at]]
            first = group_starts(own)
            shared = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
            indexed = np.logical_or.reduceat(place[at] % block == 0, first) | shared
            yield packed_rows(part_of(own[first], count), ids[first], keys(own[first]) | indexed.astype(np.uint32))
            if shared.any():
                here = for_each(first, shared, len(own))
                yield packed_rows(part_of_document(ids[here], count), ids[here], keys(own[here]), settled=True)

    def match(part: np.ndarray, ids: np.ndarray, packed: bytes, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.frombuffer(packed, "<u4")
        whole = part << np.uint64(32) | keys(own)
        order = np.argsort(whole, kind="stable")
        ids, own = ids[order], own[order]
        first = group_starts(whole[order])
        hit = (np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)) & np.logical_or.reduceat(own & np.uint32(1) == 1, first)
        hit = for_each(first, hit, len(own))
        return ids[hit], keys(own[hit])

    packed = docs.select("doc_id", "text").mapInArrow(run, PACKED)
    return matched(packed, count, "<u4", lambda hashes, _: np.frombuffer(hashes, "<u4"), match)


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, the starts (in words, 32-bit) of the windows that a document with a smaller id holds."""
    count, block = part_count(docs), (window + 1) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, row, place = hashed(batch)
            found = [np.frombuffer(own, "<u4") for own in batch.column("_found").to_pylist()]
            wanted = np.concatenate(found) | np.repeat(np.arange(len(found), dtype=np.uint64), [len(own) for own in found]) << np.uint64(32)
            blocks = whole_windows(row, block)
            anchor = np.zeros(len(row) + block + 1, np.int64)
            anchor[blocks + 1] = np.isin(row[blocks].astype(np.uint64) << np.uint64(32) | keys(window_hashes(hashes, block)[blocks]), wanted)
            before = np.cumsum(anchor)
            at = whole_windows(row, window)
            at = at[before[at + window - block + 1] > before[at]]
            if not len(at):
                continue
            a, b = window_hashes(hashes, window, 0)[at], window_hashes(hashes, window, 1)[at]
            ids = batch.column("doc_id").to_numpy()[row[at]]
            order = np.lexsort((b, a))
            a, b, ids, place = a[order], b[order], ids[order], place[at[order]].astype("<u4")
            first = group_starts(a, b)
            later = ids > for_each(first, np.minimum.reduceat(ids, first), len(a))
            part = part_of(a, count)
            yield packed_rows(part[~later], ids[~later], np.column_stack([a.view("<u2").reshape(-1, 4), (b >> np.uint64(48)).astype("<u2")])[~later], place[~later])
            if later.any():
                yield packed_rows(part_of_document(ids[later], count), ids[later], np.zeros((later.sum(), 0)), place[later], settled=True)

    def match(_: np.ndarray, ids: np.ndarray, packed: bytes, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.frombuffer(packed, "<u2").reshape(-1, 5)
        a, b = np.ascontiguousarray(own[:, :4]).view("<u8")[:, 0], own[:, 4]
        order = np.lexsort((b, a))
        ids, place, first = ids[order], places[order], group_starts(a[order], b[order])
        later = ids > for_each(first, np.minimum.reduceat(ids, first), len(ids))
        return ids[later], place[later]

    # with all columns, so that Spark exchanges the texts once for this join and for a later one
    near = docs.join(anchors(docs, count, window), "doc_id")
    return matched(near.mapInArrow(run, PACKED), count, "<u4", lambda _, places: places, match)


def cleaned(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, all other columns unchanged.

    Each word goes that lies in a window of 13 words which also starts in a document with a smaller
    ``doc_id``.  Windows are judged on the texts as they come in.  A text without such words stays as
    it is, a null text stays null and has no words.  Rows that repeat an id count as one document;
    rows without an id stay whole.
    """
    return without_repeats(docs, window).select("row.*")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Like :func:`cleaned`, with each document as the struct ``row`` beside ``n_words`` and ``n_removed``."""

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, found):
            n_words = len(text.encode("utf-8", "replace").split()) if text else 0
            if places is None or not n_words:
                out.append((text, n_words, 0))
                continue
            gone = covered(np.unique(np.frombuffer(places, "<u4")).astype(np.int64), window, n_words)
            pieces = SPACE.split(text)
            lead, pieces = (pieces[1], pieces[2:]) if not pieces[0] else ("", pieces)
            spaces = [*pieces[1::2], ""]
            kept = "".join([lead, *(word + space for word, space, drop in zip(pieces[::2], spaces, gone.tolist()) if not drop)])
            out.append((kept, n_words, int(gone.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    # other columns travel under numbers, so that none has the name of one that is added here
    names = {name: name if name in ("doc_id", "text") else str(k) for k, name in enumerate(docs.columns)}
    # without an alias where the name stays, or Spark takes the texts of the two joins for different ones and exchanges both
    docs = docs.select(*(F.col(f"`{name}`") if name == own else F.col(f"`{name}`").alias(own) for name, own in names.items()))
    known, unknown = docs.filter("doc_id IS NOT NULL"), docs.filter("doc_id IS NULL").withColumn("_found", F.lit(None).cast("binary"))
    found = repeated_windows(known, window)
    joined = known.join(found, "doc_id", "left").select(*docs.columns, "_found").unionByName(unknown)
    done = joined.withColumn("cut", cut.asNondeterministic()("text", "_found"))
    row = F.struct(*(F.col("cut.text" if own == "text" else own).alias(name) for name, own in names.items()))
    return done.select(row.alias("row"), "cut.n_words", "cut.n_removed")


def passage_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document are kept, with a digest of them."""
    done = without_repeats(read(spark, root, "documents").select("doc_id", "text"))
    kept = F.array_join(F.array_remove(F.split(F.coalesce("row.text", F.lit("")), r"[\x20\x09-\x0D]+"), ""), " ")
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
