"""Matching hashes over all documents with few bytes for each.

A corpus has about as many word windows as words.  A row for each would cost far
more than the hash in it, so hashes travel in packed rows: one for each slice of
texts and part of the hash range.  What documents of one slice share is settled
there and sent on once, so a passage in a third of all documents makes few entries;
what is settled travels by its document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.words import mixed

PACKED = "part int, settled boolean, docs binary, hashes binary, places binary"
PACKED_SCHEMA = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("docs", pa.binary()), ("hashes", pa.binary()), ("places", pa.binary())])


#: Text whose hashes one part takes, so that a task, which unpacks one part, needs some 100 MB at any size of the table.
PART_BYTES = 8 << 20


def part_count(docs: DataFrame) -> int:
    """How many parts the hash range has, from the bytes of all texts."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))


def part_of(hashes: np.ndarray, count: int) -> np.ndarray:
    """The part of each 64-bit hash, from its upper half."""
    return ((hashes >> np.uint64(32)) % np.uint64(count)).astype(np.int32)


def part_of_document(ids: np.ndarray, count: int) -> np.ndarray:
    """The part that what was found for each document goes to."""
    return part_of(mixed(ids.astype(np.uint64)), count)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new group of equal values begins, in columns that are ordered by them."""
    if not len(columns[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, np.any([own[1:] != own[:-1] for own in columns], axis=0)])


def for_each(starts: np.ndarray, of_group: np.ndarray, total: int) -> np.ndarray:
    """A value of each group, repeated for each of its entries."""
    return np.repeat(of_group, np.diff(np.r_[starts, total]))


def differences(column: np.ndarray) -> bytes:
    """Integers as steps from one to the next, which compress well where they are in order."""
    return np.diff(column, prepend=column.dtype.type(0)).tobytes()


def packed_rows(part: np.ndarray, docs: np.ndarray, hashes: np.ndarray, places: np.ndarray | None = None, settled: bool = False) -> pa.RecordBatch:
    """One row for each part that has entries, in the order of documents and places."""
    places = np.zeros(len(docs), "<u4") if places is None else places.astype("<u4")
    order = np.lexsort((places, docs, part))
    part, docs, hashes, places = part[order], docs[order].astype("<i8", copy=False), hashes[order], places[order]
    starts = group_starts(part)
    cuts = list(zip(starts.tolist(), np.r_[starts[1:], len(order)].tolist()))
    columns = [
        pa.array(part[starts], pa.int32()),
        pa.array([settled] * len(starts), pa.bool_()),
        pa.array([differences(docs[a:b]) for a, b in cuts], pa.binary()),
        pa.array([hashes[a:b].tobytes() for a, b in cuts], pa.binary()),
        pa.array([differences(places[a:b]) if places[a:b].any() else b"" for a, b in cuts], pa.binary()),
    ]
    return pa.record_batch(columns, schema=PACKED_SCHEMA)


def by_document(docs: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """One row for each document, with the bytes of its entries."""
    order = np.argsort(docs, kind="stable")
    own, starts = np.unique(docs[order], return_index=True)
    offsets = pa.py_buffer((np.r_[starts, len(order)] * found.itemsize).astype("<i4").tobytes())
    packed = pa.Array.from_buffers(pa.binary(), len(own), [None, offsets, pa.py_buffer(found[order].tobytes())])
    return pa.record_batch([pa.array(own, pa.int64()), packed], names=["doc_id", "_found"])


def matched(
    packed: DataFrame,
    count: int,
    kind: str,
    settled: Callable[[np.ndarray, np.ndarray], np.ndarray],
    match: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
    rows: Callable[[np.ndarray, np.ndarray], pa.RecordBatch] = by_document,
    schema: str = "doc_id long, _found binary",
) -> DataFrame:
    """Bring the entries of each of ``count`` parts together and return what was found for each document.

    ``match(part, docs, hashes, places)`` gets all entries of a task and returns the documents and values
    (of type ``kind``) of those that match; ``settled(hashes, places)`` gives the values of entries settled
    before.  Hashes come as bytes.  What was found travels back in packed rows too, and ``rows(docs, values)``
    makes one row of ``schema`` for each document: by default ``doc_id`` and ``_found``, its values as bytes.
    Another form is made here and not by a function on ``_found``, which would keep a second Python worker
    busy in every task.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for part, done, docs, hashes, places in zip(*(column.to_pylist() for column in batch.columns)):
                docs = np.cumsum(np.frombuffer(docs, "<i8"))
                places = np.cumsum(np.frombuffer(places, "<u4"), dtype="<u4") if places else np.zeros(len(docs), "<u4")
                yield part, done, docs, hashes, places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, found = [], []
        for part, done, docs, hashes, places in unpacked(batches):
            if done:
                found.append((docs, settled(hashes, places)))
            else:
                open_.append((np.full(len(docs), part, np.uint64), docs, hashes, places))
        if open_:
            part, docs, hashes, places = zip(*open_)
            found.append(match(np.concatenate(part), np.concatenate(docs), b"".join(hashes), np.concatenate(places)))
        if found:
            docs, values = map(np.concatenate, zip(*found))
            yield packed_rows(part_of_document(docs, count), docs, values.astype(kind))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(docs, np.frombuffer(values, kind)) for _, _, docs, values, _ in unpacked(batches)]
        if found:
            yield rows(*map(np.concatenate, zip(*found)))

    back = packed.repartitionById(count, "part").mapInArrow(run, PACKED)
    return back.repartitionById(count, "part").mapInArrow(collect, schema)
