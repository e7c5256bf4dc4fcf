"""From raw documents to a training mix, in stages that each write a Parquet table.

Stages take ``(spark, docs, tables_dir)``: the documents that the stage before left, and
the folder with the other input tables. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.llm import decontamination, languages, mixing, near_duplicates, secrets
from fareline.llm.texts import stored, table_of


def _prepared(spark: SparkSession, tables_dir: str) -> None:
    """Session settings, also for callers that run a stage alone."""
    table_of(spark, tables_dir, "documents")


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without a recognisable language."""
    _prepared(spark, tables_dir)
    return languages.in_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    _prepared(spark, tables_dir)
    return near_duplicates.without_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.without_leaks(docs, table_of(spark, tables_dir, "benchmark"))


def secrets_redacted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    _prepared(spark, tables_dir)
    return secrets.redacted(docs)


def sources_mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that sources reach their target weights, in mixed order."""
    _prepared(spark, tables_dir)
    return mixing.mix(docs)


STAGES = [
    ("language", recognised_languages),
    ("near_duplicates", one_of_each),
    ("benchmark", benchmark_free),
    ("secrets", secrets_redacted),
    ("mix", sources_mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table_of(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
