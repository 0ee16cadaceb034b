"""Packing tokenized documents into training sequences of one size.

Attention inside a document costs time in proportion to the square of its
length, the rest of a model in proportion to the length.  Sequences with equal
token counts can therefore differ in cost.  Documents are placed from the most
to the least costly, each into the sequence of lowest cost that still has room.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.llm.words import text_slices

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_ID = 1
#: Documents are packed together in windows of about this many tokens.
WINDOW_TOKENS = 1_000_000
#: Cost of a token by itself, and of each pair of tokens in one document.
LINEAR, QUADRATIC = 1.0, 1.0 / CAPACITY
#: Text encoded at a time; its chunks, as strings, take some ten times its bytes.
ENCODED_BYTES = 1 << 20
#: Encoded chunks of text a Python worker remembers before it starts anew.
REMEMBERED = 2_000_000

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class ChunkEncoder:
    """Encodes texts with a tokenizer that drops white space, so each chunk
    between spaces has the same ids wherever it stands and is encoded once."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as little-endian 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set(filterfalse(self.known.__contains__, set().union(*split)))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*split)
        # plain letters only need lower case before they are merged; a mark after them is a token by itself
        merged, marks = self.tokenizer.model.tokenize, {"": b"", **{mark: self.whole(mark) for mark in ".,"}}
        chunks = []
        for chunk in new:
            mark = chunk[-1:] if chunk[-1:] in marks else ""
            letters = chunk[: len(chunk) - len(mark)]
            if letters.isascii() and letters.isalpha():
                self.known[chunk] = array("I", [token.id for token in merged(letters.lower())]).tobytes() + marks[mark]
            else:
                chunks.append(chunk)
        for chunk, own in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)):
            self.known[chunk] = array("I", own.ids).tobytes()
        known = self.known.__getitem__
        return [b"".join(map(known, chunks)) for chunks in split]


def pack(lengths: list[int], capacity: int = CAPACITY, linear: float = LINEAR, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths: (document, start, length, sequence, offset) per piece.

    A document longer than a sequence first fills whole sequences.  There are no
    more sequences than the tokens need, so at the end a document may find room
    only in parts; it is then cut over the sequences with the most room.
    """
    placed, rest = [], []
    whole = 0
    for document, length in enumerate(lengths):
        full = length // capacity
        placed += [(document, k * capacity, capacity, whole + k, 0) for k in range(full)]
        whole += full
        if length % capacity:
            rest.append((length % capacity, document, full * capacity))
    count = -(-sum(length for length, _, _ in rest) // capacity)
    used, cost = np.zeros(count, np.int64), np.zeros(count)
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    for length, document, start in rest:
        while length:
            room = used + length <= capacity
            at = int(np.argmin(np.where(room, cost, np.inf))) if room.any() else int(np.argmin(used))
            part = min(length, capacity - int(used[at]))
            placed.append((document, start, part, whole + at, int(used[at])))
            used[at] += part
            cost[at] += linear * part + quadratic * part * part
            start, length = start + part, length - part
    return placed


def packed(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Pieces of tokenized documents with their place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Every
    document ends with ``end_id``, so a null or empty text is that one token.
    Each task packs its own documents, in windows of ``window_tokens``: nothing
    is shuffled, and only the last sequence of a window may be short.  Repeated
    rows are packed as often as they occur.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(window: list[tuple[int, bytes]], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = pack([len(ids) // 4 for _, ids in window], capacity)
        pieces.sort(key=lambda piece: (piece[3], piece[4]))
        columns = [
            [window[document][0] for document, *_ in pieces],
            [start for _, start, *_ in pieces],
            [length for _, _, length, *_ in pieces],
            [window[document][1][4 * start : 4 * (start + length)] for document, start, length, *_ in pieces],
            [len(window[document][1]) // 4 for document, *_ in pieces],
            [first + sequence for *_, sequence, _ in pieces],
            [offset for *_, offset in pieces],
        ]
        return pa.record_batch(columns, schema=schema), first + max(piece[3] for piece in pieces) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(SparkFiles.get(name))
        window, tokens, sequence = [], 0, TaskContext.get().partitionId() << 40
        for batch in text_slices(batches, limit=ENCODED_BYTES):
            encoded = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                window.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
                if tokens >= window_tokens:
                    out, sequence = place(window, sequence)
                    yield out
                    window, tokens = [], 0
        if window:
            yield place(window, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packed(read(spark, root, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
