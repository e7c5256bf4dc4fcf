"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts labelled by its own
id, takes the smallest label among itself and its neighbours, then jumps to its
label's label. Each round is a join and a grouped minimum; the labels are cut from
their lineage every round (in the shared checkpoint folder) so the plan stays flat.
The loop stops when no label changes; jumping keeps the rounds far below the diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _flat(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder: drops the lineage."""
    return df.checkpoint(eager=True)


def undirected_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct ``(a, b)`` edges in both directions from the non-NULL pairs."""
    e = pairs.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.col(src).alias("a"), F.col(dst).alias("b")).distinct()
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: the component is the smallest vertex id it is connected to."""
    edges = _flat(edges)
    labels = _flat(edges.select(F.col("a").alias("vertex")).distinct()
                         .withColumn("label", F.col("vertex")))
    while True:
        neighbour = (edges.join(labels.withColumnRenamed("vertex", "b"), "b")
                     .select(F.col("a").alias("vertex"), "label"))
        spread = labels.unionByName(neighbour).groupBy("vertex").agg(F.min("label").alias("label"))
        parent = spread.select(F.col("vertex").alias("_p"), F.col("label").alias("_pl"))
        jumped = (spread.join(parent, spread["label"] == parent["_p"], "left")
                  .select("vertex", F.least("label", F.coalesce("_pl", "label")).alias("label")))
        new = _flat(jumped)
        changed = (new.join(labels.withColumnRenamed("label", "_old"), "vertex")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if not changed:
            return labels.withColumnRenamed("label", "component")
