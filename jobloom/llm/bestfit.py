"""Packing whole documents into as few training sequences as possible.

A sequence has room for a number of tokens, may hold a number of documents, and
may cost so much attention (the sum of its documents' squared lengths).  Documents
are placed from the longest to the shortest.  Each goes into the open sequence in
which it fits by all three measures and leaves the least behind, which is the
weighted norm of what remains.  Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.bytepairs import SPLIT, BytePairs, read_ranks
from jobloom.llm.tables import read
from jobloom.llm.words import text_slices

RANK_FILE = "byte_bpe_50k.tiktoken"
CAPACITY = 2048
END_ID = 0
#: Documents are packed together in windows of about this many tokens.
WINDOW_TOKENS = 8_000_000
#: How much what remains of tokens, documents and attention cost counts, each as a share of its capacity.
WEIGHTS = (1.0, 0.01, 0.01)

PIECES = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
PIECES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class Encoder:
    """Token ids of whole texts, as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.library = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        try:
            return self.library.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:  # white space of a million characters is more than the library can split
            return BytePairs(self.ranks).encode([text])[0]


_LOADED: dict[str, Encoder] = {}


def longest_piece(capacity: int, most_cost: int) -> int:
    """The longest piece that a sequence has room for by tokens and by attention cost."""
    return min(capacity, isqrt(most_cost))


def pack(lengths: np.ndarray, capacity: int = CAPACITY, most_documents: int | None = None, most_cost: int | None = None, weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece of these lengths.

    Without limits of their own, documents and attention cost are limited by what ``capacity`` tokens
    can reach, so they only decide between sequences.  No piece may be longer than :func:`longest_piece`.
    """
    room = np.array([capacity, most_documents or capacity, most_cost or capacity * capacity], np.int64)
    scale = np.array(weights) / room.astype(float) ** 2
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = np.empty((3, len(lengths)), np.int64)
    number = np.empty(len(lengths), np.int64)  # of the open sequences, those that a shorter piece may still fit into
    count = opened = 0
    shortest = int(lengths.min()) if len(lengths) else 0
    least = np.array([shortest, 1, shortest**2])
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        need = np.array([length, 1, length * length])
        after = left[:, :count] - need[:, None]
        fits = (after >= 0).all(0)
        if fits.any():
            own = int(np.argmin(np.where(fits, scale @ (after * after), np.inf)))
        else:
            own, count = count, count + 1
            left[:, own], number[own] = room, opened
            opened += 1
        sequence[at], offset[at] = number[own], capacity - left[0, own]
        left[:, own] -= need
        if (left[:, own] < least).any():  # full: the last open one takes its place
            count -= 1
            left[:, own], number[own] = left[:, count], number[count]
    return sequence, offset


def packed(docs: DataFrame, rank_file: str, capacity: int = CAPACITY, most_documents: int | None = None, most_cost: int | None = None, end_id: int = END_ID, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of tokenized documents with their place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Every document ends with
    ``end_id``, so a null or empty text is that one token.  A document longer than a sequence is cut so
    that only its first piece may be shorter than one.  ``most_documents`` and ``most_cost`` limit the
    pieces of a sequence and the sum of their squared lengths.  Each task packs its own documents, in
    windows of ``window_tokens``, so nothing is shuffled and memory does not grow with the table.
    Repeated rows are packed as often as they occur, also those without an id.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    name, end = os.path.basename(rank_file), np.array([end_id], "<u4").tobytes()
    longest = longest_piece(capacity, most_cost or capacity * capacity)

    def place(window: list[tuple[int | None, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(ids) // 4 for _, ids in window])
        pieces = -(-sizes // longest)
        document = np.repeat(np.arange(len(window)), pieces)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        stop = sizes[document] - (pieces[document] - 1 - piece) * longest
        start = np.maximum(stop - longest, 0)
        sequence, offset = pack(stop - start, capacity, most_documents, most_cost)
        order = np.lexsort((offset, sequence))
        cuts = zip(document[order].tolist(), start[order].tolist(), stop[order].tolist())
        ids = pa.array([window[own][1][4 * a : 4 * b] for own, a, b in cuts], pa.binary())
        doc_ids = pa.array([window[own][0] for own in document[order].tolist()], pa.int64())
        columns = [doc_ids, piece[order].astype(np.int32), start[order], (stop - start)[order], ids, first + sequence[order], offset[order]]
        return pa.record_batch([pa.array(own) for own in columns], schema=PIECES_SCHEMA), first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _LOADED.get(name) or _LOADED.setdefault(name, Encoder(SparkFiles.get(name)))
        window, tokens, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "")
                window.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
                if tokens >= window_tokens:
                    out, sequence = place(window, sequence)
                    yield out
                    window, tokens = [], 0
        if window:
            yield place(window, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def whole_documents_packed(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the fewest sequences found, with a checksum of its ids."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    pieces = packed(read(spark, root, "documents"), rank_file)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
