"""Quality rules from how well a text compresses.

Repeated text compresses far better than prose and random text (encoded data,
keys) hardly at all.  Both show in the ratio of a text's UTF-8 size to its
zstandard size.  The ratio of ordinary prose rises with the length of the text,
so each band of lengths has limits of its own.

The lowest ratios lie above what base64 reaches at that length, above base32 from
1 KB, and above hexadecimal digits from 3 KB; shorter prose compresses no better
than such digits.  Encoded data is ASCII.  Scripts with three bytes a character
compress less than Latin prose, so texts that are mostly not ASCII have lower limits.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.llm.words import covered, window_hashes, word_hashes


class Band(NamedTuple):
    """Ratios allowed for texts (or chunks) of fewer than ``below`` bytes.

    ``lowest_wide`` replaces ``lowest`` where most bytes are not ASCII."""

    below: float
    lowest: float
    highest: float
    lowest_wide: float

    def allows(self, data: bytes, ratio: float) -> bool:
        wide = not data.isascii() and 2 * len(data.translate(None, ASCII)) > len(data)
        return (self.lowest_wide if wide else self.lowest) <= ratio <= self.highest


ASCII = bytes(range(128))
TEXT_BANDS = (
    Band(128, 0.0, 2.5, 0.0),
    Band(256, 1.09, 3.0, 1.05),
    Band(512, 1.25, 3.0, 1.05),
    Band(1024, 1.35, 4.0, 1.2),
    Band(2048, 1.58, 4.0, 1.2),
    Band(3072, 1.7, 5.0, 1.35),
    Band(8192, 1.93, 5.0, 1.35),
    Band(float("inf"), 2.05, 6.0, 1.45),
)
CHUNK_BYTES = 4096
CHUNK_BAND = Band(float("inf"), 1.93, 5.0, 1.35)
#: A text with more than this share of its chunks outside the band is rejected.
CHUNK_SHARE = 0.25
LEVEL = 3

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunk_share double, base_failed boolean, kept boolean"
)


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside a window of ``size`` words that the text holds more than once."""
    windows = window_hashes(word_hashes(words), size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return int(covered(np.flatnonzero(twice), size, len(words)).sum())


def repeated_lines(data: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression_measures(bands: Sequence[Band] = TEXT_BANDS, chunk_band: Band = CHUNK_BAND, chunk_bytes: int = CHUNK_BYTES, chunk_share: float = CHUNK_SHARE, level: int = LEVEL):
    """A column function from a text to its measures and the verdict ``kept``.

    A null text counts as one without words.  A text fails with fewer than 20
    words, with more than 30 % of its words in repeated 8-word windows, when its
    ratio leaves the band of its length, or when too many chunks leave theirs.  The
    last chunk is the end of the text, so chunks cover every byte of a text that holds one.
    """

    def measure(text: str | None, compress) -> tuple:
        text = text or ""
        data = text.encode("utf-8", "surrogatepass")
        words = data.split()
        n_repeat = repeated_words(words)
        spaces = len(data) - len(data.translate(None, SPACES))
        ratio = len(data) / len(compress(data)) if data else 0.0
        limits = next(band for band in bands if len(data) < band.below)
        whole = [*range(0, len(data) - chunk_bytes + 1, chunk_bytes)]
        if whole and len(data) % chunk_bytes:
            whole.append(len(data) - chunk_bytes)  # overlaps the one before, so that the end is judged too
        bad = sum(not chunk_band.allows(chunk, len(chunk) / len(compress(chunk))) for chunk in (data[k : k + chunk_bytes] for k in whole))
        bad_share = bad / len(whole) if whole else 0.0
        failed = len(words) < MIN_WORDS or 100 * n_repeat > MAX_REPEAT_PERCENT * len(words)
        kept = not failed and limits.allows(data, ratio) and bad_share <= chunk_share
        return len(words), len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data), n_repeat, ratio, bad_share, failed, kept

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        compress = zstandard.ZstdCompressor(level=level).compress
        names = [field.split()[0] for field in MEASURES.split(", ")]
        return pd.DataFrame([measure(text, compress) for text in texts], columns=names)

    return measures.asNondeterministic()  # else a filter on the verdict runs the function a second time


def measured(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """``docs`` with the struct ``quality`` of measures (replacing a column of that name)."""
    return docs.withColumn("quality", compression_measures()(F.col(text) if isinstance(text, str) else text))


def keep_compressible(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    verdict = compression_measures()(F.col("text"))
    return docs.select(F.struct(*docs.columns).alias("doc"), verdict.alias("verdict")).filter("verdict.kept").select("doc.*")


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether it is kept."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return measured(docs).select("doc_id", "quality.*")
