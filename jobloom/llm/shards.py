"""Cutting a corpus into shards of equal size by a histogram sort.

Documents are ordered by a checksum of their text and then by id, so equal texts
lie side by side.  The keys that part the shards are found without sorting:
bytes are counted between candidate keys over all partitions, and each interval
that holds a wanted boundary is divided further until the boundary is near enough
or one document wide.  Each shard is divided further in the same way, into as many
ranges as there are tasks, and the rows are exchanged once, into these ranges.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.session import materialize

SHARDS = 8
#: How far a boundary may be from its exact place, as a share of a shard.
TOLERANCE = 0.0005
#: Candidate keys tried in each open interval at a time.
PROBES = 12


def not_beyond(key: Column, ordered: list[int]) -> Column:
    """How many of the ``ordered`` numbers are not larger than ``key``, found in two steps of about their square root."""
    width = max(1, math.isqrt(len(ordered)))
    numbers = lambda own: F.split(F.lit(",".join(map(str, own))), ",").cast("array<decimal(38,0)>")
    up_to = lambda own: F.size(F.filter(own, lambda number: number <= key))
    groups = up_to(numbers(ordered[::width]))
    before = F.greatest(groups - 1, F.lit(0)) * width
    return before + up_to(F.slice(numbers(ordered), before + 1, width))


def boundaries(sizes: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of each shard but the first, in order.

    ``sizes`` has ``key`` (a whole decimal number) and ``size``.  Each pass returns one row for
    each interval between probes.  Every pass narrows each interval to the keys that it really
    holds, so the number of passes grows with the logarithm of the number of rows only.
    """
    measure = [F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")]
    whole = sizes.agg(*measure).first()
    if not whole["rows"]:
        return [0] * (shards - 1)
    total = int(whole["bytes"])
    near = tolerance * total / shards
    open_, found = {j: (int(whole["low"]), int(whole["high"])) for j in range(1, shards)}, {}
    while open_:
        probes = sorted({low + (high + 1 - low) * k // PROBES for low, high in open_.values() for k in range(PROBES + 1)})
        before, spans = 0, []
        for row in sizes.groupBy(not_beyond(F.col("key"), probes).alias("interval")).agg(*measure).orderBy("interval").collect():
            spans.append((before, before + int(row["bytes"]), row["rows"], int(row["low"]), int(row["high"])))
            before += int(row["bytes"])
        for j in list(open_):
            wanted = total * j / shards
            start, end, rows, low, high = next(span for span in spans if wanted <= span[1])
            if min(wanted - start, end - wanted) <= near or low == high:
                found[j] = low if wanted - start < end - wanted else high + 1
                del open_[j]
            else:
                open_[j] = (low, high)
    return sorted(found.values())


def sharded(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the place in it (from 0, without gaps).

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept, except that columns named
    like the results are replaced.  A text counts with its UTF-8 bytes and one more (null: one).
    Repeated rows stay and share a key, so they are never parted.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    place = F.coalesce(F.col("doc_id").cast("decimal(20,0)"), F.lit(Decimal(0))) + F.lit(Decimal(2**63))
    key = (checksum.cast("decimal(10,0)") * F.lit(Decimal(2**64)) + place).cast("decimal(38,0)")
    sizes = docs.select(key.alias("key"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    ranges = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    firsts = boundaries(materialize(sizes), shards * ranges, tolerance * ranges)

    keep = [F.col(name) for name in docs.columns if name not in ("shard", "slot")]
    # ranges of one shard follow each other, so every shard begins with one of the keys found
    own = docs.select(F.struct(*keep).alias("row"), key.alias("key")).withColumn("range", not_beyond(F.col("key"), firsts) if firsts else F.lit(0))
    # the order within each range is written down once, so that counts and places agree
    placed = materialize(
        own.repartitionById(shards * ranges, F.col("range")).sortWithinPartitions("key")
        .select("row", F.floor(F.col("range") / ranges).cast("int").alias("shard"), "range", F.monotonically_increasing_id().alias("at"))
    )
    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"), F.min("at").alias("first")).collect()
    offsets, seen = [], dict.fromkeys(range(shards), 0)
    for row in sorted(counts, key=lambda own: (own["shard"], own["range"])):
        offsets.append((row["shard"], row["range"], seen[row["shard"]] - row["first"]))
        seen[row["shard"]] += row["rows"]
    if not offsets:
        offsets = [(0, 0, 0)]
    values = ", ".join(f"({own}, {part}, {offset}L)" for own, part, offset in offsets)
    table = docs.sparkSession.sql(f"SELECT * FROM VALUES {values} AS offsets(shard, range, offset)")
    return placed.join(table, ["shard", "range"]).select("row.*", "shard", (F.col("at") + F.col("offset")).alias("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, with its size and a checksum of its text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return sharded(docs).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
