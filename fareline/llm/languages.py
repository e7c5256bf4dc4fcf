"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as characters, letters in lower case and everything else as a blank, and
each n-gram is hashed into one of ``BINS`` bins. Learning counts the n-grams per language
in every task and adds the counts up; the model is one row of log-probabilities per
language (``BINS`` numbers each), small enough to broadcast whatever the corpus. A text's
score for a language is the sum of the rows' entries over its n-grams plus the language's
log-prior.

The score only compares the learnt languages with each other. ``distance`` tells whether the
text is in any of them: how far its mean log-probability per n-gram lies below the mean of
all the predicted language's examples, in standard deviations of their n-grams. Short texts
vary more, so three standard errors of a text's mean are taken off.

NULL or letterless texts get the language ``und`` with score 0, as does every text when
nothing was learnt. Rows whose text or language is NULL teach nothing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import Texts, fold_texts, id_share, table_of, text_function

BINS = 1 << 14
LENGTHS = (2, 3)
SMOOTHING = 0.1
UNKNOWN = "und"
MOST_DISTANCE = 1.5


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point: its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Letters (0: none) of the slice, and the position at which each text begins."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum(texts.sums((texts.data & 0xC0) != 0x80))])
    return letters()[codes], begins


def gram_bins(chars: np.ndarray, begins: np.ndarray, length: int) -> np.ndarray:
    """Bin of the n-gram that starts at each character; 0 for blanks and beyond a text's end."""
    n = len(chars)
    code = np.zeros(n, dtype=np.uint32)
    for i in range(length):
        code[:n - i] = (code[:n - i] + chars[i:]) * np.uint32(0x9E3779B1)
    bins = ((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BINS.bit_length() + 1)
    for i in range(1, length):
        late = begins[1:] - i
        bins[late[late >= begins[:-1]]] = 0
    return bins


class LanguageCounts:
    """N-gram counts per language over one task; bin -1 counts the texts."""

    def __init__(self):
        self.grams: dict[str, np.ndarray] = {}

    def __call__(self, texts: Texts, rows) -> None:
        languages = np.array(rows.column("lang").to_pylist(), dtype=object)
        chars, begins = characters(texts)
        sizes = np.diff(begins)
        bins = [gram_bins(chars, begins, n) for n in LENGTHS]
        for language in set(languages):
            own = languages == language
            total = self.grams.setdefault(language, np.zeros(BINS + 1, dtype=np.int64))
            total[-1] += own.sum()
            inside = np.repeat(own, sizes)
            for b in bins:
                total[:-1] += np.bincount(b[inside], minlength=BINS)

    def result(self) -> dict:
        found = {k: np.flatnonzero(v) for k, v in self.grams.items()}
        return {"lang": [k for k, at in found.items() for _ in range(len(at))],
                "bin": np.concatenate([np.zeros(0, dtype=np.int64), *found.values()]),
                "n": np.concatenate([np.zeros(0, dtype=np.int64), *(self.grams[k][at] for k, at in found.items())])}


class LanguageModel:
    """Languages with their log-probabilities per bin and log-priors, and the mean and standard
    deviation of the log-probability over the n-grams of their examples."""

    def __init__(self, names: list[str], grams: np.ndarray, priors: np.ndarray, mean: np.ndarray, spread: np.ndarray):
        self.names, self.grams, self.priors, self.mean, self.spread = names, grams, priors, mean, spread


def learn(examples: DataFrame) -> LanguageModel:
    """The model of all ``examples`` (columns ``text`` and ``lang``)."""
    known = examples.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    counts = (fold_texts(known, "text", LanguageCounts, "lang string, bin bigint, n bigint")
              .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counts["lang"].unique())
    table = np.zeros((len(names), BINS + 1))
    table[np.searchsorted(names, counts["lang"]) if names else [], counts["bin"]] = counts["n"]
    grams = table[:, :-1] + SMOOTHING
    grams = np.log(grams / grams.sum(axis=1, keepdims=True))
    grams[:, 0] = 0
    priors = np.log(table[:, -1] / max(1, table[:, -1].sum()))
    share = table[:, 1:-1] / np.maximum(1, table[:, 1:-1].sum(axis=1, keepdims=True))
    mean = (share * grams[:, 1:]).sum(axis=1)
    spread = np.sqrt((share * (grams[:, 1:] - mean[:, None]) ** 2).sum(axis=1))
    return LanguageModel(names, grams.astype(np.float32), priors, mean, spread)


def classifier(spark: SparkSession, model: LanguageModel):
    """Column function from a text to ``struct<lang_pred, score, distance>``."""
    shared = spark.sparkContext.broadcast(model)

    def classify(texts: Texts) -> dict:
        model = shared.value
        if not model.names:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)),
                    "distance": np.zeros(len(texts))}
        chars, begins = characters(texts)
        totals = np.repeat(model.priors[:, None], len(texts), axis=1)
        n_grams = np.zeros(len(texts))
        for length in LENGTHS:
            bins = gram_bins(chars, begins, length)
            filled = np.concatenate([[0], np.cumsum(bins > 0)])
            n_grams += filled[begins[1:]] - filled[begins[:-1]]
            for i, row in enumerate(model.grams):
                sums = np.concatenate([[0], np.cumsum(row[bins], dtype=np.float64)])
                totals[i] += sums[begins[1:]] - sums[begins[:-1]]
        best = totals.argmax(axis=0)
        score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        n_grams = np.maximum(n_grams, 1)
        likelihood = (totals[best, np.arange(len(texts))] - model.priors[best]) / n_grams
        distance = (model.mean[best] - likelihood) / np.maximum(model.spread[best], 1e-3) - 3 / np.sqrt(n_grams)
        letters_before = np.concatenate([[0], np.cumsum(chars > 0)])
        lettered = letters_before[begins[1:]] > letters_before[begins[:-1]]
        return {"lang_pred": np.where(lettered, np.array(model.names, dtype=object)[best], UNKNOWN),
                "score": np.where(lettered, np.minimum(score, 1.0), 0.0),
                "distance": np.where(lettered, distance, 0.0)}

    return text_function(classify, "lang_pred string, score double, distance double")


def in_known_language(documents: DataFrame, least_score: float = 0.5,
                      most_distance: float = MOST_DISTANCE) -> DataFrame:
    """The documents whose language is recognised with at least this score and whose text is
    no further than ``most_distance`` from that language, with all their columns. The model
    learns from the documents' own ``lang``. Where none has one there is no language to be far
    from, and all texts with letters stay."""
    model = learn(documents)
    if not model.names:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    classify = classifier(documents.sparkSession, model)
    return (documents.select(F.struct("*").alias("row"), classify("text").alias("found"))
            .where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= least_score)
                   & (F.col("found.distance") <= most_distance)).select("row.*"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them; ``held_out`` marks the rest."""
    documents = table_of(spark, tables_dir, "documents")
    held_out = id_share("doc_id", 3) == 1
    model = learn(documents.where(~held_out))
    return (documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             classifier(spark, model)("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
