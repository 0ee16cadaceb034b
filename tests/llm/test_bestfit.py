"""Packing of whole documents, compared with the tokenizer library and with the rules of packing."""

from __future__ import annotations

import collections
import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from jobloom.llm import bestfit


def test_sequences_keep_every_limit_and_are_few():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1000, 4000)
    sequence, offset = bestfit.pack(lengths)
    assert sequence.max() + 1 <= -(-lengths.sum() // bestfit.CAPACITY) * 1.002 + 1
    order = np.lexsort((offset, sequence))
    same = np.diff(sequence[order]) == 0
    assert (np.diff(offset[order])[same] == lengths[order][:-1][same]).all() and (offset[order][1:][~same] == 0).all()
    assert np.bincount(sequence, lengths).max() <= bestfit.CAPACITY
    sequence, _ = bestfit.pack(lengths, most_documents=3, most_cost=1_000_000)
    assert np.bincount(sequence).max() <= 3 and np.bincount(sequence, lengths**2).max() <= 1_000_000


def test_pieces_hold_the_ids_of_the_library(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 8)))
    texts = [None, "", " ", "  two  spaces\n\n and more \t ", "<|endoftext|>", "aaaa" * 3000, " " * 3_000_000 + "x", " ".join(word() for _ in range(5000)), "same", "same"]
    texts += [" ".join(word() for _ in range(rng.randint(1, 300))) for _ in range(80)]
    rows = [(None if k == 11 else k, text, "extra", 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, piece int").repartition(3)
    folder = os.environ["TOKENIZER_DIR"]
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in bestfit.packed(docs, f"{folder}/{bestfit.RANK_FILE}").collect():
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    assert len(pieces) == len(texts)
    for doc_id, text, *_ in rows:
        own = sorted(pieces[doc_id], key=lambda row: row.piece)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, bestfit.END_ID]
        assert [row.piece for row in own] == list(range(len(own))) and all(row.length == bestfit.CAPACITY for row in own[1:])
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own[:-1])]).tolist()
    for own in sequences.values():
        own.sort()
        assert [offset for offset, _ in own] == np.cumsum([0, *(length for _, length in own[:-1])]).tolist()
        assert sum(length for _, length in own) <= bestfit.CAPACITY
    assert bestfit.packed(docs.limit(0), f"{folder}/{bestfit.RANK_FILE}").count() == 0


def test_checksums_of_a_data_folder(spark, scratch):
    texts = ["one two", None, "word " * 3000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in bestfit.whole_documents_packed(spark, scratch).collect()}
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 2048 or 2048, len(ids) + 1, 2048)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            assert got.pop((doc_id, piece)) == (start, end - start, zlib.crc32(ids[start:end].tobytes()))
    assert not got
