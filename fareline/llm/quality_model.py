"""Quality scores from a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of transformed statistics (length, word length, shares of
symbols, capitals, digits, repeated words and lines). Each class of labelled texts gets a
mean and a covariance shrunk towards the pooled one and its diagonal; the score is the
logistic of the difference of the two log-densities, whose Mahalanobis distances use
Cholesky factors kept with the model. Tasks gather moments and the sums are added up, so
learning covers all labelled rows and its result has a fixed size.

NULL and empty texts have the statistics of an empty text and are scored like any other.
With one class or none to learn from, every score is that class's share (or a half).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.quality_rules import SYMBOLS
from fareline.llm.texts import Texts, id_share, nested, stored, table_of, text_function

SHRINK_TO_POOLED = 0.2
SHRINK_TO_DIAGONAL = 0.1
LEAST_VARIANCE = 1e-4
CHOSEN = 0.7
CAPITALS = np.isin(np.arange(256), np.arange(0x41, 0x5B))
DIGITS = np.isin(np.arange(256), np.arange(0x30, 0x3A))
STOPS = np.isin(np.arange(256), list(b".,;:"))
MARKS = np.isin(np.arange(256), list(b"!?"))


def statistics(texts: Texts) -> np.ndarray:
    """One row of transformed statistics per text."""
    words = texts.words()
    start, end, line_text = texts.lines()
    size, n_words = np.maximum(texts.lengths, 1), np.maximum(words.counts, 1)
    share = lambda alphabet, of: np.sqrt(texts.sums(alphabet[texts.data]) / of)

    def near(gap: int) -> np.ndarray:
        same = (words.code[gap:] == words.code[:-gap]) & (words.text[gap:] == words.text[:-gap])
        return np.sqrt(np.bincount(words.text[gap:][same], minlength=len(texts)) / n_words)

    lines = texts.hashes(start, end) ^ (line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, once = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_text, minlength=len(texts))
    letters = np.bincount(words.text, words.end - words.start, len(texts)) / n_words
    spread = np.bincount(words.text, (words.end - words.start) ** 2, len(texts)) / n_words - letters ** 2
    return np.stack([
        np.log1p(words.counts), np.log1p(letters), np.sqrt(np.maximum(spread, 0)),
        share(SYMBOLS, n_words), share(CAPITALS, size), share(DIGITS, size), share(STOPS, n_words),
        share(MARKS, n_words), near(1), near(2),
        np.sqrt(1 - np.bincount(line_text[once], minlength=len(texts)) / n_lines),
    ], axis=1)


def _listed(texts: Texts) -> dict:
    rows = statistics(texts)
    return {"values": nested(rows.reshape(-1), np.full(len(rows), rows.shape[1]), pa.float64())}


text_statistics = text_function(_listed, "values array<double>")


class Discriminant:
    """Class means, Cholesky factors of the class covariances and the log-odds of the classes."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray):
        self.share = (counts[1] + 0.5) / (counts.sum() + 1)
        self.known = counts.min() > 0
        if not self.known:
            return
        self.means = sums / counts[:, None]
        own = squares / counts[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
        pooled = np.einsum("c,cij->ij", counts / counts.sum(), own)
        shrunk = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
        diagonal = np.einsum("cii->ci", shrunk)[:, :, None] * np.eye(own.shape[1])
        shrunk = (1 - SHRINK_TO_DIAGONAL) * shrunk + SHRINK_TO_DIAGONAL * diagonal
        self.factors = np.linalg.cholesky(shrunk + LEAST_VARIANCE * np.eye(own.shape[1]))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not self.known:
            return np.full(len(rows), self.share)
        density = []
        for mean, factor in zip(self.means, self.factors):
            distance = np.linalg.solve(factor, (rows - mean).T)
            density.append(-0.5 * (distance ** 2).sum(axis=0) - np.log(np.diag(factor)).sum())
        odds = density[1] - density[0] + np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def learn(examples: DataFrame) -> Discriminant:
    """The model of all rows of ``examples``: ``values`` (statistics) and ``label`` (0 or 1)."""
    moments = F.concat(F.array(F.lit(1.0)), "values", F.flatten(F.transform(
        "values", lambda a: F.transform("values", lambda b: a * b))))
    sums = (examples.where("label IN (0, 1)").select("label", F.posexplode(moments).alias("at", "value"))
            .groupBy("label", "at").agg(F.sum("value").alias("total")).toPandas())
    size = int((np.sqrt(1 + 4 * (sums["at"].max() if len(sums) else 2)) - 1) / 2)
    table = np.zeros((2, 1 + size + size * size))
    table[sums["label"].astype(int), sums["at"]] = sums["total"]
    return Discriminant(table[:, 0], table[:, 1:size + 1], table[:, size + 1:].reshape(2, size, size))


def scorer(spark: SparkSession, model: Discriminant):
    """Column function from statistics to the probability of class 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(values: pa.Array) -> pa.Array:
        rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
        return pa.array(shared.value.scores(rows))

    return score


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the labels of three quarters of them are learnt from."""
    texts = stored(table_of(spark, tables_dir, "documents").select("doc_id", text_statistics("text")["values"].alias("values")),
                   "text-statistics")
    labels = table_of(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    held_out = id_share("doc_id", 4) == 2
    model = learn(texts.join(labels, "doc_id").where(~held_out))
    return (texts.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         scorer(spark, model)("values").alias("score"))
            .withColumn("predicted", (F.col("score") >= CHOSEN).cast("int")))
