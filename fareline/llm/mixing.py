"""Mixing sources to target weights by Poisson replication.

Every document of a source is repeated a random number of times whose mean is the rate
that brings the source to its target share of all characters. The number comes from
inverting the Poisson distribution at a number hashed from the seed and the document, so
a recomputed task repeats the same documents. Copies are then dealt over the output and
ordered within it by another hash, which mixes all sources everywhere.

A NULL source is a source of its own; a NULL text has no characters, and a source without
any characters keeps the rate 1. Equal rows get the same number of copies. An empty table gives
an empty mix, and columns of any other name are passed on.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.llm.texts import stored, table_of

FLATTENING = 0.7
BROADCAST_SOURCES = 10_000
# Largest mean that is drawn at once; larger ones are drawn as sums of equal, smaller ones, which
# have the same distribution, so the values of the distribution function stay few.
MEAN_AT_ONCE = 64.0


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rate: pa.Array) -> pa.Array:
    """Values of the Poisson distribution function at 0, 1, 2 ... until it reaches 1."""
    out = []
    for mean in rate.to_pylist():
        k = np.arange(0, math.ceil(mean + 12 * math.sqrt(mean) + 20))
        factorials = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        out.append(np.cumsum(np.exp(k * math.log(mean) - mean - factorials)) if mean > 0 else [1.0])
    return pa.array(out, type=pa.list_(pa.float64()))


def repetition_rates(documents: DataFrame, weights: dict[str, float] | None = None,
                     flattening: float = FLATTENING) -> DataFrame:
    """``(source, chars, rate)``: mean copies per document that reach the target shares.

    ``weights`` gives the target weight of each source (0 where it is missing). Without it
    a source's weight is its number of characters to the power ``flattening``, which lifts
    small sources and lowers large ones. The mix has as many characters as the input.
    """
    sizes = stored(documents.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("chars")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("chars").cast("double"), F.lit(flattening)))
    else:
        given = sizes.sparkSession.createDataFrame(
            [(str(k), float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = (sizes.join(given, F.col("source") == F.col("name"), "left").drop("name")
                    .withColumn("weight", F.coalesce("weight", F.lit(0.0))))
    total = weighted.where("chars > 0").agg(F.sum("chars").alias("c"), F.sum("weight").alias("w")).first()
    share = F.col("weight") / F.lit(total["w"] or 1.0) * F.lit(float(total["c"] or 0))
    return weighted.select("source", "chars", F.when(F.col("chars") > 0, share / F.col("chars"))
                           .otherwise(F.lit(1.0)).alias("rate"))


def mix(documents: DataFrame, weights: dict[str, float] | None = None, seed: int = 17,
        flattening: float = FLATTENING) -> DataFrame:
    """The documents repeated to the target weights, in mixed order.

    Returns the columns of ``documents``; which copy a row is can't be told from it.
    """
    draws = F.greatest(F.ceil(F.col("rate") / MEAN_AT_ONCE), F.lit(1)).cast("int")
    rates = repetition_rates(documents, weights, flattening).select(
        F.col("source").alias("_source"), draws.alias("_draws"), poisson_steps(F.col("rate") / draws).alias("_steps"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    whole = documents.select(F.struct("*").alias("_row"), "source",
                             F.xxhash64(F.lit(seed), "doc_id", "text").alias("_code"))
    uniform = (F.shiftrightunsigned("_code", 11) + F.lit(0.5)) * F.lit(2.0 ** -53)
    again = F.when(F.col("_draw") == 1, F.col("_code")).otherwise(F.xxhash64(F.lit("draw"), "_code", "_draw"))
    copies = (whole.join(rates, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_draw", F.explode(F.sequence(F.lit(1), "_draws"))).withColumn("_code", again)
              .withColumn("_u", uniform)
              .withColumn("_n", F.size(F.filter("_steps", lambda step: step < F.col("_u"))))
              .where("_n > 0")
              .select("_row", F.explode(F.sequence(F.lit(1), "_n")).alias("_copy"), "_code")
              .select("_row", F.xxhash64("_code", "_copy").alias("_place")))
    return copies.repartition("_place").sortWithinPartitions("_place").select("_row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, mixed so that large sources weigh less than their size."""
    return mix(table_of(spark, tables_dir, "documents"))
