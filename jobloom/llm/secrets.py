"""Finding credentials in texts, with rules and a small character network.

Rules find assignments (``password=...``), access keys and long hexadecimal
strings.  A convolutional network over characters scores every other token that
mixes kinds of characters or stands after a colon or equals sign, with the text
around it.  It is trained on made-up examples and on what the rules found, with the
surrounding text hidden in half of them so that it learns what credentials look like.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm.tables import read
from jobloom.llm.words import word_hashes
from jobloom.session import materialize

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
MIN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")

TOKEN = re.compile(r"[A-Za-z0-9+/_.\-!@#$%^&*~?\\]{6,}={0,2}")
DIGIT, LETTER, SYMBOL = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]"), re.compile(r"[+!@#$%^&*~?\\]")
#: Tokens of this length need only a digit.
LONG = 16

#: Characters the network sees: before the candidate, of it, and after it.
BEFORE, WITHIN, AFTER = 24, 48, 8
WIDTH, FILTERS = 5, 24
#: Candidates scored at once.
SCORED = 8192
#: Most labelled findings of each class the network is trained on.
SAMPLE_ROWS = 2000
RECALL = 0.98
#: Tokens that no rule finds count as harmless in training below this probability.
DOUBTFUL = 0.99

SPANS = "array<struct<start:long,end:long,kind:string,score:double>>"


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """What the rules find: (start, end, kind), by start and then kind."""
    found = []
    lowered = text.encode("utf-8", "replace").lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(*match.span(), "assign") for match in ASSIGN.finditer(text) if len(match[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(*match.span(), "access") for match in ACCESS.finditer(text)]
    found += [(*match.span(), "hex") for match in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Tokens that mix letters with digits, symbols or inner capitals, long ones with a digit, and all after ``:`` or ``=``."""
    found = []
    for match in TOKEN.finditer(text):
        start, own = match.start(), match[0].rstrip(".?!")
        mixed = own[1:] != own[1:].lower() and own != own.upper()
        if not mixed and not own.isalpha():
            digit = DIGIT.search(own)
            mixed = bool(digit and len(own) >= LONG or (digit or SYMBOL.search(own)) and LETTER.search(own))
        if mixed or text[max(0, start - 4) : start].rstrip(" \t\n\"'`").endswith((":", "=")):
            found.append(match.span())
    return found


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """A candidate in overlapping parts that the network sees whole."""
    return [(k, k + WITHIN) for k in range(start, end - WITHIN, WITHIN // 2)] + [(max(start, end - WITHIN), end)]


def codes(text: str, start: int, end: int) -> bytes:
    """The characters the network sees, as one byte each: 0 for none, 1-127 around
    the candidate and 128-255 within it (all beyond ASCII count as one)."""
    around = lambda part: bytes(min(max(ord(c), 1), 127) for c in part)
    own = bytes(128 + min(ord(c), 127) for c in text[start:end][:WITHIN]).ljust(WITHIN, b"\0")
    return around(text[max(0, start - BEFORE) : start]).rjust(BEFORE, b"\0") + own + around(text[end : end + AFTER]).ljust(AFTER, b"\0")


def examples(count: int = 1500, seed: int = 11) -> tuple[list[bytes], list[int], list[bool]]:
    """Made-up credentials and harmless tokens: codes, labels, and whether only the text around tells."""
    rng = random.Random(seed)
    some = lambda chars, low, high: "".join(rng.choices(chars, k=rng.randint(low, high)))
    word = lambda: "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") + rng.choice(["", "", "n", "r", "s"]) for _ in range(rng.randint(3, 4)))
    path = lambda: "/".join(word() for _ in range(8)) + "/"
    credentials = [
        lambda: some(string.ascii_letters + string.digits, 10, 48),
        lambda: some("0123456789abcdef", 12, 48),
        lambda: some(string.ascii_letters, 12, 40),
        lambda: word().capitalize().translate(str.maketrans("aeios", "43105")) + some(string.digits, 1, 4) + rng.choice(["", "!", "#", "$"]),
        lambda: f"{path()[-rng.randint(4, 20):]}{some(string.ascii_letters + string.digits, 18, 30)}/{path()}"[:WITHIN],
    ]
    harmless = [
        word, lambda: path()[rng.randint(0, 8) :][:WITHIN], lambda: f"/{word()}/" + f"{word()}/" * 8, lambda: word().capitalize(), lambda: word() + word().capitalize(), lambda: f"{word()}-{word()}", lambda: f"{word()}/{word()}/{word()}.html",
        lambda: f"{word()}{rng.randint(1, 99)}", lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"{word()}@{word()}.com",
        lambda: f"www.{word()}.org", lambda: some(string.digits, 6, 16), lambda: "-".join(some(string.digits, 4, 4) for _ in range(4)), lambda: f"v{rng.randint(1, 9)}.{rng.randint(10, 99)}.{rng.randint(1, 9)}",
    ]
    keywords = ["pwd: ", "pwd=", "pass: ", "pass=", "passphrase: ", "login: ", "credential: ", "auth=", "private key: "]
    others = ["", "", "see ", "name: ", "title=", "note: ", "date: ", "from: ", "id="]
    out = []
    for k in range(count):
        label, plain = k % 2, k % 10 == 1
        own = word() if plain else rng.choice(credentials if label else harmless)()
        before = f"{word()} {word()} {rng.choice(keywords if plain or label and rng.random() < 0.5 else others)}"
        out.append((codes(f"{before}{own} {word()}", len(before), len(before) + len(own)), label, plain))
    return tuple(map(list, zip(*out)))


class Network(NamedTuple):
    """One convolution over characters, the maximum of each filter, and a
    logistic output; ``scale`` and ``shift`` calibrate it to a probability."""

    filters: np.ndarray  # width x 256 x filters
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = x.shape[1] - WIDTH + 1
        hidden = self.bias + sum(self.filters[k][x[:, k : k + steps]] for k in range(WIDTH))
        at = hidden.argmax(axis=1)
        return np.maximum(np.take_along_axis(hidden, at[:, None], axis=1)[:, 0], 0), at

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.concatenate([self.pooled(x[k : k + 1024])[0] @ self.weights + self.offset for k in range(0, len(x), 1024)] or [np.zeros(0)])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x) + self.shift, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 7, recall: float = RECALL, plain: np.ndarray | None = None) -> Network:
    """Fit on three quarters of the findings; on the rest, calibrate the
    probability and take the highest threshold that still finds ``recall`` of the
    credentials without the text around them.  That text always shows where ``plain``
    says that nothing else tells."""
    plain = np.zeros(len(x), bool) if plain is None else plain
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    held, fit = order[::4], np.setdiff1d(order, order[::4])
    params = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    classes = [fit[y[fit] == label] for label in (0, 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(own, 48) for own in classes])
        batch = x[rows].copy()
        hidden = (rng.random(len(rows)) < 0.5) & ~plain[rows]
        batch[hidden, :BEFORE] = 0
        batch[hidden, -AFTER:] = 0
        net = Network(params[0], params[1], params[2], params[3][0])
        pooled, at = net.pooled(batch)
        error = (1 / (1 + np.exp(-np.clip(pooled @ net.weights + net.offset, -30, 30))) - y[rows]) / len(rows)
        back = error[:, None] * net.weights * (pooled > 0)
        slopes = [np.zeros_like(params[0]), back.sum(0), pooled.T @ error, error.sum(keepdims=True)]
        for k in range(WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(batch, at + k, axis=1), np.arange(FILTERS)[None]), back)
        for p, slope, m, v in zip(params, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    net = Network(params[0].astype("f4"), params[1].astype("f4"), params[2].astype("f4"), float(params[3][0]))
    scores, truth = net.logits(x[held]), y[held]
    scale, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(scale * scores + shift, -30, 30))) - truth
        scale, shift = scale - 0.1 * float((error * scores).mean() + 0.01 * (scale - 1)), shift - 0.1 * float(error.mean())
    net = net._replace(scale=scale, shift=shift)
    alone = x[held][(truth == 1) & ~plain[held]].copy()
    alone[:, :BEFORE] = 0
    alone[:, -AFTER:] = 0
    found = np.sort(net.probabilities(alone))
    return net._replace(threshold=float(found[int((1 - recall) * len(found))])) if len(found) else net


class Reach:
    """Finds the rules' spans at a place, by which of those that begin before it ends last."""

    def __init__(self, rules: list[tuple[int, int, str]]):
        self.starts, self.ends = [start for start, *_ in rules], [end for _, end, _ in rules]
        self.last = list(accumulate(range(len(rules)), lambda a, b: a if self.ends[a] >= self.ends[b] else b))

    def touches(self, start: int, end: int) -> bool:
        """Whether a rule found a part of the span."""
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[self.last[before - 1]] > start

    def around(self, start: int, end: int) -> int | None:
        """The number of a rule's span that covers this one whole."""
        before = bisect_right(self.starts, start)
        return self.last[before - 1] if before and self.ends[self.last[before - 1]] >= end else None


def findings(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Candidates as the network sees them, labelled 1 where a rule finds them: of each
    batch of texts the ``sample_rows`` of each label with the smallest hashes."""

    @F.pandas_udf("array<struct<codes:binary,label:int,pick:long>>")
    def labelled(texts: pd.Series) -> pd.Series:
        best = [{}, {}]
        smallest = lambda own: dict(sorted(own.items(), key=lambda item: item[1])[:sample_rows])
        for text in texts:
            text = text or ""
            rules = Reach(rule_spans(text))
            seen = [[], []]
            for span in (part for whole in candidates(text) for part in windows(*whole)):
                seen[rules.touches(*span)].append(codes(text, *span))
            for label in (0, 1):
                best[label].update(zip(seen[label], (word_hashes(seen[label]) >> np.uint64(1)).tolist()))
                if len(best[label]) > 4 * sample_rows:
                    best[label] = smallest(best[label])
        rows = [{"codes": own, "label": label, "pick": pick} for label in (0, 1) for own, pick in smallest(best[label]).items()]
        return pd.Series([rows, *([[]] * (len(texts) - 1))][: len(texts)], dtype=object)

    return docs.select(F.explode(labelled.asNondeterministic()("text")).alias("f")).select("f.*")


def fit(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Train on the made-up examples and on at most ``sample_rows`` distinct findings of
    each class, chosen by hash.  Only this sample reaches the driver."""
    chosen = materialize(findings(docs, sample_rows).groupBy("label", "pick").agg(F.min("codes").alias("codes")))
    parts = [chosen.filter(F.col("label") == label).orderBy("pick").limit(sample_rows) for label in (0, 1)]
    sample = parts[0].unionByName(parts[1]).toPandas().sort_values(["label", "pick"])
    own, labels, plain = examples()
    x = np.frombuffer(b"".join([*own, *map(bytes, sample["codes"])]), np.uint8).reshape(len(own) + len(sample), -1)
    y, plain = np.array([*labels, *sample["label"]], np.int64), np.array([*plain, *[False] * len(sample)])
    # what no rule finds may be a credential all the same: leave out what already looks like one
    known = (np.arange(len(x)) < len(own)) | (y == 1)
    sure = known | (train(x[known], y[known], plain=plain[known]).probabilities(x) < DOUBTFUL)
    return train(x[sure], y[sure], plain=plain[sure])


def span_finder(network: Network | None) -> Callable[[pd.Series], pd.Series]:
    """A function from texts to all their spans (code points, end exclusive).

    A null text has none.  The network scores every candidate.  It adds those that no rule covers
    whole; a rule's span has the highest score of the candidates in it, or 1 if there are none.
    """

    def scan(texts: pd.Series) -> pd.Series:
        out, seen = [], []

        def score() -> None:
            x = np.frombuffer(b"".join(own for *_, own in seen), np.uint8).reshape(len(seen), -1)
            best = {}
            for (row, span, rule, _), value in zip(seen, network.probabilities(x).tolist()):
                place = (row, span if rule is None else rule)
                best[place] = max(value, best.get(place, 0.0))
            for (row, place), value in best.items():
                if isinstance(place, int):
                    out[row][place]["score"] = value
                elif value >= network.threshold:
                    out[row].append({"start": place[0], "end": place[1], "kind": "model", "score": value})
            seen.clear()

        for row, text in enumerate(texts):
            text = text or ""
            rules = rule_spans(text)
            out.append([{"start": s, "end": e, "kind": kind, "score": 1.0} for s, e, kind in rules])
            if network:
                reach = Reach(rules)
                seen += [(row, span, reach.around(*span), codes(text, *part)) for span in candidates(text) for part in windows(*span)]
                if len(seen) >= SCORED:
                    score()
        if seen:
            score()
        return pd.Series([sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in out], dtype=object)

    return scan


def secret_spans(network: Network | None):
    """A column function from a text to the spans that :func:`span_finder` finds."""
    find = span_finder(network)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return find(texts)

    return spans.asNondeterministic()


def redact(docs: DataFrame, network: Network | None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by ``mark`` (a null text stays null).

    One function finds and replaces the spans, so each task needs one Python worker.
    """
    find = span_finder(network)

    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, find(texts)):
            at, parts = 0, []
            for span in own if text is not None else []:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mark]
                at = max(at, span["end"])
            out.append(text if not parts else "".join(parts) + text[at:])
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", without.asNondeterministic()("text"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials of each kind every document holds, and where."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(fit(docs))("text").alias("spans"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "model")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
