"""Quality rules: text measures, and lines that many documents of a host share.

A line is boilerplate of its host (the ``source`` column) when more than
``SHARE_PER_LINE`` of the host's distinct texts hold it, and more than
``DOCUMENTS_PER_LINE`` of them, so hosts of every size are treated alike; lines count as equal when their
letters and digits are, whatever their case, blanks and punctuation. Whole copies of a
text count once, so copying a page does not turn its lines into boilerplate. Boilerplate
lines are removed, and a document is rejected when they held more than
``MOST_REMOVED`` of its words, or when it fails the base rules: too short, or mostly
repeated three-word windows.

NULL and empty texts have no words and are rejected. A NULL source is a host of its own.
Rows that agree in id and text are judged alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import (ALPHANUMERIC, Texts, Words, nested, stored, table_of, text_function)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAST_WORDS = 50
MOST_REPEATED = 0.5
DOCUMENTS_PER_LINE = 3
SHARE_PER_LINE = 0.01
MOST_REMOVED = 0.7


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text, the words inside windows of ``size`` words that the text holds more than once."""
    at = words.windows(size)
    code = words.grams(size, at) ^ (words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(code)
    equal = code[order][1:] == code[order][:-1]
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[at[again]] += 1
    change[at[again] + size] -= 1
    return np.bincount(words.text[np.cumsum(change[:-1]) > 0], minlength=len(words.counts))


def line_codes(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A code per line from its letters and digits in lower case; 0 for lines without any."""
    words = texts.words(ALPHANUMERIC, lower=True)
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    codes = np.zeros(len(start), dtype=np.uint64)
    full = last > first
    codes[full] = words.grams((last - first)[full], first[full]) | np.uint64(1)
    return codes


def measured(texts: Texts) -> dict:
    """Word, symbol and repetition measures of each text, and its lines."""
    words = texts.words()
    whole = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    start, end, text = texts.lines()
    line_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
    worded = line_words > 0
    exact = texts.hashes(start, end)[worded] ^ (text[worded].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    n_lines = np.bincount(text[worded], minlength=len(texts))
    _, once = np.unique(exact, return_index=True)
    return {
        "n_words": words.counts,
        "word_chars": np.bincount(words.text, whole[words.end] - whole[words.start], len(texts)).astype(np.int64),
        "n_symbols": texts.sums(SYMBOLS[texts.data]),
        "n_dup_lines": n_lines - np.bincount(text[worded][once], minlength=len(texts)),
        "n_repeat_words": repeated_words(words),
        "lines": nested(line_codes(texts, start, end), np.bincount(text, minlength=len(texts))),
        "line_words": nested(line_words, np.bincount(text, minlength=len(texts))),
    }


measure = text_function(measured, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
                                  "n_repeat_words bigint, lines array<bigint>, line_words array<bigint>")


def line_verdicts(documents: DataFrame, documents_per_line: int = DOCUMENTS_PER_LINE,
                  most_removed: float = MOST_REMOVED, share_per_line: float = SHARE_PER_LINE) -> DataFrame:
    """Measures and verdict of each document, and the numbers (from 0) of its removed lines.

    ``key`` identifies a document by its id and text.
    """
    texts = stored(documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_code"), F.xxhash64("doc_id", "text").alias("key"),
        measure("text").alias("m")).select("doc_id", "source", "text_code", "key", "m.*"), "line-measures")
    hosts = (texts.where("n_words > 0").select(F.coalesce("source", F.lit("")).alias("host"), "text_code").distinct()
             .groupBy("host").agg(F.count("*").alias("n_texts")))
    frequent = (texts.select("source", "text_code", "lines").dropDuplicates(["source", "text_code"])
                .select(F.coalesce("source", F.lit("")).alias("host"), F.explode(F.array_distinct("lines")).alias("line"))
                .where("line != 0").groupBy("host", "line").agg(F.count("*").alias("n_documents"))
                .where(F.col("n_documents") > documents_per_line)
                .join(hosts, "host").where(F.col("n_documents") > share_per_line * F.col("n_texts")).drop("n_texts"))
    removed = (texts.dropDuplicates(["key"])
               .select("key", F.coalesce("source", F.lit("")).alias("host"),
                       F.posexplode(F.arrays_zip("lines", "line_words")).alias("number", "at"))
               .select("key", "host", "number", "at.*").withColumnRenamed("lines", "line").where("line != 0")
               .join(frequent, ["host", "line"])
               .groupBy("key").agg(F.sum("line_words").alias("n_removed"),
                                   F.sort_array(F.collect_list("number")).alias("removed_lines")))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))
    n_removed = F.coalesce("n_removed", F.lit(0))
    return (texts.drop("lines", "line_words", "text_code").join(removed, "key", "left")
            .withColumn("base_failed", failed)
            .withColumn("n_removed", n_removed)
            .withColumn("kept", ~failed & (F.col("n_removed") <= most_removed * F.col("n_words"))))


def _without_lines(texts: Texts, numbers) -> dict:
    out = []
    for i, gone in enumerate(numbers.to_pylist()):
        whole = texts.bytes(i)
        if gone:
            gone = set(gone)
            whole = b"\n".join(line for k, line in enumerate(whole.split(b"\n")) if k not in gone)
        out.append(whole.decode())
    return {"text": out}


without_lines = text_function(_without_lines, "text string")


def cleaned(documents: DataFrame, documents_per_line: int = DOCUMENTS_PER_LINE) -> DataFrame:
    """The documents that pass, without their boilerplate lines; all columns stay."""
    verdicts = (line_verdicts(documents, documents_per_line).where("kept")
                .select(F.col("key").alias("_key"), "removed_lines").dropDuplicates(["_key"]))
    rows = documents.select(F.struct("*").alias("_row"), F.xxhash64("doc_id", "text").alias("_key"))
    text = without_lines(F.col("_row.text"), F.col("removed_lines"))["text"]
    return (rows.join(verdicts, "_key").withColumn("_text", text)
            .select(*(F.col("_text").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in documents.columns)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the rules."""
    return line_verdicts(table_of(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_removed")
