"""Secrets in texts: fixed patterns, and random-looking strings found by Markov models.

Three patterns find assigned credentials, access keys and long hexadecimal strings. Two
first-order Markov models over characters then tell other random strings from ordinary
identifiers by their log-likelihood ratio. The models learn from labelled samples taken
from the documents: what the patterns catch is random, every other string of
``LEAST_SAMPLE`` characters or more is ordinary. Tasks count character pairs and the
counts are added up, so the models (two square tables over the alphabet) have a fixed size.

NULL and empty texts hold no secrets. Spans count code points, ends exclusive, ordered by
start; where nothing was caught to learn from, random strings count as uniform. Repeated rows
are separate documents, each with its spans; an empty table gives an empty result.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import Texts, fold_texts, nested, table_of, text_function

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

ALPHABET = (string.ascii_letters + string.digits + "+/_=-").encode()
SYMBOL = np.zeros(256, dtype=np.int64)
SYMBOL[list(ALPHABET)] = np.arange(1, len(ALPHABET) + 1)
SIZE = len(ALPHABET) + 1
HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
DIGIT = np.isin(np.arange(256), list(string.digits.encode()))
LEAST_SAMPLE = 12
# Evidence, as log-likelihood ratio, that makes a string random: in all, and per pair of characters.
LEAST_EVIDENCE = 19.0
LEAST_RATIO = 1.0
UNIFORM_SHARE = 0.5


def patterned(texts: Texts) -> np.ndarray:
    """Rows ``(text, kind, start, end)`` of the pattern matches, in bytes of the slice."""
    found = []
    marks = texts.sums((texts.data == ord(":")) | (texts.data == ord("=")))
    for i in np.flatnonzero(marks):
        begin = texts.offsets[i]
        found += [(i, 0, begin + m.start(), begin + m.end()) for m in ASSIGNED.finditer(texts.bytes(i))
                  if len(m[2]) >= LEAST_ASSIGNED]
    if b"AKIA" in texts.data.tobytes():
        for i in range(len(texts)):
            begin = texts.offsets[i]
            found += [(i, 1, begin + m.start(), begin + m.end()) for m in ACCESS_KEY.finditer(texts.bytes(i))
                      if len(m[0]) >= LEAST_ACCESS]
    start, end, text = runs(texts, HEX, LEAST_HEX)
    found += [(t, 2, a, b) for t, a, b in zip(text, start, end)]
    return np.array(found, dtype=np.int64).reshape(-1, 4)


def runs(texts: Texts, alphabet: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the maximal runs of ``least`` or more bytes of an alphabet."""
    start, end = texts.runs(alphabet)
    long = end - start >= least
    return start[long], end[long], np.searchsorted(texts.offsets, start[long], side="right") - 1


def covered(spans: np.ndarray, size: int) -> np.ndarray:
    """For each byte, whether a span covers it."""
    change = np.zeros(size + 1, dtype=np.int32)
    np.add.at(change, spans[:, 2], 1)
    np.add.at(change, spans[:, 3], -1)
    return np.cumsum(change[:-1]) > 0


def pairs(data: np.ndarray) -> np.ndarray:
    """Index of each character and its successor in a table of pairs."""
    symbols = SYMBOL[data]
    return symbols[:-1] * SIZE + symbols[1:]


class PairCounts:
    """Successive characters in random (1) and ordinary (0) strings of one task."""

    def __init__(self):
        self.counts = np.zeros((2, SIZE * SIZE), dtype=np.int64)

    def __call__(self, texts: Texts, rows) -> None:
        start, end, _ = runs(texts, SYMBOL > 0, LEAST_SAMPLE)
        inside = covered(np.stack([start, start, start, end - 1], axis=1), len(texts.data))[:-1]
        random = covered(patterned(texts), len(texts.data))[:-1]
        pair = pairs(texts.data)
        for label, chosen in enumerate((inside & ~random, inside & random)):
            self.counts[label] += np.bincount(pair[chosen], minlength=SIZE * SIZE)

    def result(self) -> dict:
        label, pair = np.nonzero(self.counts)
        return {"random": label, "pair": pair, "n": self.counts[label, pair]}


def learn(documents: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each pair of successive characters."""
    counts = (fold_texts(documents.select("text"), "text", PairCounts, "random bigint, pair bigint, n bigint")
              .groupBy("random", "pair").agg(F.sum("n").alias("n")).toPandas())
    table = np.zeros((2, SIZE * SIZE))
    table[counts["random"], counts["pair"]] = counts["n"]
    table = table.reshape(2, SIZE, SIZE) + 0.5
    ordinary, random = table / table.sum(axis=2, keepdims=True)
    random = UNIFORM_SHARE / (SIZE - 1) + (1 - UNIFORM_SHARE) * random
    return np.log(random / ordinary).reshape(-1)


def random_strings(texts: Texts, ratios: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Spans of strings with letters and digits that the random model explains better.

    Strings of every length are scored; a short one needs more evidence in each pair."""
    start, end, text = runs(texts, SYMBOL > 0, 2)
    if not len(start):
        return known[:0]
    totals = np.concatenate([[0], np.cumsum(ratios[pairs(texts.data)])])
    digits = np.concatenate([[0], np.cumsum(DIGIT[texts.data])])
    taken = np.concatenate([[0], np.cumsum(covered(known, len(texts.data)))])
    n_digits = digits[end] - digits[start]
    evidence = np.maximum(LEAST_RATIO * (end - start - 1), LEAST_EVIDENCE)
    chosen = ((totals[end - 1] - totals[start] >= evidence) & (n_digits > 0)
              & (n_digits < end - start) & (taken[end] == taken[start]))
    return np.stack([text, np.full(len(text), 3), start, end], axis=1)[chosen]


def all_spans(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    known = patterned(texts)
    found = np.concatenate([known, random_strings(texts, ratios, known)])
    return found[np.lexsort((found[:, 1], found[:, 2], found[:, 0]))]


def secret_spans(spark: SparkSession, ratios: np.ndarray):
    """Column function from a text to ``struct<spans>``, an array of kind, start and end."""
    shared = spark.sparkContext.broadcast(ratios)

    def find(texts: Texts) -> dict:
        found = all_spans(texts, shared.value)
        later = np.concatenate([[0], np.cumsum((texts.data & 0xC0) == 0x80)])
        begin = texts.offsets[found[:, 0]]
        place = lambda at: pa.array(at - begin - (later[at] - later[begin]))
        spans = pa.StructArray.from_arrays(
            [pa.array([KINDS[k] for k in found[:, 1]], pa.string()), place(found[:, 2]), place(found[:, 3])],
            ["kind", "start", "end"])
        return {"spans": nested(spans, np.bincount(found[:, 0], minlength=len(texts)), spans.type)}

    return text_function(find, "spans array<struct<kind:string,start:bigint,end:bigint>>")


def redaction(spark: SparkSession, ratios: np.ndarray, mark: str = "[secret]"):
    """Column function from a text to the text with ``mark`` in place of its secrets."""
    shared = spark.sparkContext.broadcast(ratios)

    def redact(texts: Texts) -> dict:
        out = [texts.bytes(i) for i in range(len(texts))]
        found = all_spans(texts, shared.value)
        for i in np.unique(found[:, 0]):
            pieces, at, whole = [], 0, out[i]
            for start, end in found[found[:, 0] == i][:, 2:] - texts.offsets[i]:
                if start >= at:
                    pieces += [whole[at:start], mark.encode()]
                at = max(at, end)
            out[i] = b"".join([*pieces, whole[at:]])
        return {"text": pa.array(out, pa.binary())}

    function = text_function(redact, "text string")
    return lambda text: F.when(F.col(text).isNotNull(), function(text)["text"])


def redacted(documents: DataFrame) -> DataFrame:
    """The documents with their secrets replaced; ``n_chars``, where there is one, follows the text."""
    redact = redaction(documents.sparkSession, learn(documents))
    done = documents.select(F.struct("*").alias("row"), redact("text").alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: matches per pattern, their digest, and all spans."""
    documents = table_of(spark, tables_dir, "documents")
    found = documents.select("doc_id", secret_spans(spark, learn(documents))("text")["spans"].alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
