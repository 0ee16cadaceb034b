"""Byte-level BPE encoding and decoding with a queue of merge ranks.

Encoding merges the pair of neighbouring tokens with the lowest rank until no
pair has one.  Here the distinct pre-tokens of many texts are merged at once:
each rank has a bucket of positions where its pair stands, a bitmap with two
summary levels finds the lowest rank with a bucket, and all positions of that
bucket merge in one numpy step.  Tokens form a linked list, so a merge costs the
same in a pre-token of any length.  An entry whose pair has changed since it was
queued is skipped.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read

#: How a text is cut before merging: English endings, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pre-tokens are merged together for about this many characters of text.
BLOCK_CHARS = 5_000_000
#: Encoded pre-tokens a Python worker remembers before it starts anew.
REMEMBERED = 1_000_000


class RankQueue:
    """Ranks that have entries, as a bitmap with summaries; gives the lowest first."""

    def __init__(self, size: int) -> None:
        self.levels = [[0] * (size + 1)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) + 63) // 64))
        self.levels = self.levels[1:]
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)

    def put(self, rank: int, positions: np.ndarray) -> None:
        bucket = self.buckets[rank]
        bucket.append(positions)
        if len(bucket) == 1:
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def put_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(np.diff(ranks)) + 1
        for rank, own in zip(ranks[np.r_[0, cuts]].tolist() if len(ranks) else [], np.split(positions, cuts)):
            self.put(rank, own)

    def take(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions in order."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            rank = rank * 64 + (level[rank] & -level[rank]).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        found = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(found) if len(found) > 1 else found[0])


class BytePairs:
    """An encoder and decoder for one table of ranks (token bytes to rank)."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT) -> None:
        self.size = max(ranks.values()) + 1
        self.tokens = dict(zip(ranks.values(), ranks))
        self.split = regex.compile(split)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            ranks[token[:k]] * self.size + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.keys.tolist()], np.int32)
        #: Tokens that take part in a merge of a lower rank than their own: such a merge goes before
        #: further merges into the same token, which then happen one by one in each pre-token.
        self.early = {part for key, rank in pairs.items() for part in divmod(key, self.size) if part > rank}
        self.known: dict[str, bytes] = {}

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 where it can't merge."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each pre-token, as little-endian 32-bit integers."""
        sizes = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1], before[ends - sizes] = -1, -1
        alive = np.ones(n, bool)
        rank_at = np.full(n, -1, np.int32)
        queue = RankQueue(self.size)

        def look(positions: np.ndarray) -> None:
            new = self.ranks_of(ids[positions], ids[after[positions]])
            rank_at[positions] = new
            queue.put_all(new[new >= 0], positions[new >= 0])

        look(np.flatnonzero(after >= 0))
        while taken := queue.take():
            rank, left = taken
            left = left[rank_at[left] == rank]
            if not len(left):
                continue
            if rank in self.early:
                first = np.r_[True, word[left[1:]] != word[left[:-1]]]
                if not first.all():
                    queue.put(rank, left[~first])
                    left = left[first]
            elif len(left) > 1:  # of pairs that overlap (aaaa), every second one merges
                chained = np.r_[False, after[left[:-1]] == left[1:]]
                if chained.any():
                    at = np.arange(len(left))
                    left = left[(at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0]
            right = after[left]
            beyond = after[right]
            ids[left] = rank
            alive[right] = False
            rank_at[right] = -1
            rank_at[left] = -1
            after[left] = beyond
            before[beyond[beyond >= 0]] = left[beyond >= 0]
            changed = np.concatenate([left[beyond >= 0], before[left][before[left] >= 0]])
            if len(changed):
                look(np.unique(changed))
        cuts = np.r_[0, np.cumsum(np.bincount(word[alive], minlength=len(words)))] * 4
        out = ids[alive].astype("<u4").tobytes()
        return [out[start:end] for start, end in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids, as little-endian 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        new = set().union(*split) - self.known.keys()
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known.clear()
                new = set().union(*split)
            words = list(new)
            self.known.update(zip(words, self.merge([word.encode("utf-8", "replace") for word in words])))
        known = self.known.__getitem__
        return [b"".join(map(known, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one line per token: its bytes in base64, and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_LOADED: dict[str, BytePairs] = {}


def blocks(texts: pd.Series, limit: int = BLOCK_CHARS):
    """The texts (null: empty) in lists of about ``limit`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def coded(spark: SparkSession, rank_file: str):
    """A column function from a text to its token ids (``ids``, little-endian 32-bit)
    and the bytes that these decode to (``bytes``).

    The rank file is sent to every executor.  A null text counts as an empty one.
    """
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    @F.pandas_udf("ids binary, bytes binary")
    def code(texts: pd.Series) -> pd.DataFrame:
        pairs = _LOADED.get(name) or _LOADED.setdefault(name, BytePairs(read_ranks(SparkFiles.get(name))))
        ids = [own for block in blocks(texts) for own in pairs.encode(block)]
        return pd.DataFrame({"ids": ids, "bytes": [pairs.decode(own) for own in ids]}, dtype=object)

    return code.asNondeterministic()


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the decoded bytes."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read(spark, root, "documents")
    return docs.select("doc_id", coded(spark, rank_file)("text").alias("coded")).select(
        "doc_id",
        (F.length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )
