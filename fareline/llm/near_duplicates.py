"""Near-duplicate detection with ProbMinHash signatures, banding and exact verification.

A text's elements are its sequences of five words, weighted by how often they occur. Each
element sends arrivals of a Poisson process whose rate is its weight to random places of
the signature; a place keeps the element that arrives first. An element stops as soon as
its next arrival comes later than the last first arrival of all places. Two signatures
agree in each place with the probability Jaccard similarity of the texts. As a phrase that one
of two near copies repeats often would keep them apart, texts that repeat a sequence have
a second signature in which each weighs the same.

Places are read in bands. Texts that agree in a band, or in two neighbouring bands, fall
into a bucket. In a few turns, one text of each bucket is compared with the bucket's
members from other groups, and linked groups merge; so a turn costs one comparison per
member, not one per pair. The texts of buckets that then still span several groups are
searched for all remaining links by :func:`remaining_links`. Comparisons take the exact
Jaccard similarity of the sets of word sequences, and ``SIMILARITY`` or more is a link.
Whole copies are grouped first and enter once.

Texts of fewer than five words have their whole word sequence as the one element. NULL
texts and texts without words are never duplicates of anything. Words are letters, digits
and all characters beyond ASCII, A-Z in lower case.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import ALPHANUMERIC, Texts, Words, mix, nested, stored, table_of, text_function
from fareline.operators.graph import connected_components, undirected_edges

SHINGLE = 5
SIMILARITY = 0.8
PLACES = 64
ROWS_PER_BAND = 4
TURNS = 3
PAIRED = 100
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word sequences of each text: code, text and number of occurrences."""
    at = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    code = np.concatenate([words.grams(SHINGLE, at), words.grams(words.counts[short], words.first[short])])
    text = np.concatenate([words.text[at], short]).astype(np.int64)
    _, first, count = np.unique(code ^ mix(text.astype(np.uint64) * GOLDEN), return_index=True, return_counts=True)
    return code[first], text[first], count


def signatures(code: np.ndarray, text: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash signature (``PLACES`` element codes) of each text; 0 for texts without elements."""
    arrival = np.full(n_texts * PLACES, np.inf)
    winner = np.zeros(n_texts * PLACES, dtype=np.uint64)
    time, draw = np.zeros(len(code)), code
    while len(code):
        draw = mix(draw + GOLDEN)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weight
        place = text * PLACES + (mix(draw) % np.uint64(PLACES)).astype(np.int64)
        np.minimum.at(arrival, place, time)
        won = arrival[place] == time
        winner[place[won]] = code[won]
        alive = time < arrival.reshape(n_texts, PLACES).max(axis=1)[text]
        code, text, weight, time, draw = (a[alive] for a in (code, text, weight, time, draw))
    return winner.reshape(n_texts, PLACES)


def bucket_codes(signature: np.ndarray) -> np.ndarray:
    """Codes of a text's bands and of its pairs of neighbouring bands."""
    bands = np.zeros((len(signature), PLACES // ROWS_PER_BAND), dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        bands = mix(bands * GOLDEN + signature[:, row::ROWS_PER_BAND])
    bands = mix(bands + np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * GOLDEN)
    return np.concatenate([bands, mix(bands * GOLDEN + np.roll(bands, 1, axis=1))], axis=1)


def _buckets(texts: Texts) -> dict:
    code, text, weight = shingles(texts.words(ALPHANUMERIC, lower=True))
    weighted = bucket_codes(signatures(code, text, weight, len(texts)))
    filled = np.flatnonzero(np.bincount(text, minlength=len(texts)))
    repeating = np.unique(text[weight > 1])
    chosen = np.isin(text, repeating)
    alike = bucket_codes(signatures(code[chosen], np.searchsorted(repeating, text[chosen]), np.ones(chosen.sum()), len(repeating)))
    owner = np.concatenate([filled, repeating])
    codes = np.concatenate([weighted[filled], alike])[np.argsort(owner, kind="stable")]
    return {"buckets": nested(codes.reshape(-1), np.bincount(owner, minlength=len(texts)) * codes.shape[1])}


def _shingle_sets(texts: Texts) -> dict:
    code, text, _ = shingles(texts.words(ALPHANUMERIC, lower=True))
    order = np.argsort(text, kind="stable")
    return {"shingles": nested((code[order] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                               np.bincount(text, minlength=len(texts)), pa.int32())}


buckets = text_function(_buckets, "buckets array<bigint>")
shingle_sets = text_function(_shingle_sets, "shingles array<int>")


def rival_pairs(members: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """``(a, b, group_a, group_b)``: in every bucket that still spans several groups, one text
    ``a`` with each text ``b`` of another group.

    ``members`` holds ``bucket``, ``text_code`` and ``doc_id``, ``groups`` the group of each
    text. In turn 0 ``a`` is the text with the smallest id, later one picked by a hash.
    """
    order = F.col("doc_id") if turn == 0 else F.xxhash64(F.lit(turn), "text_code")
    rows = members.join(groups, "text_code").withColumn("order", order)
    first = (rows.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.min(F.struct("order", "text_code", "group")).alias("first"))
             .where("low != high")
             .select("bucket", F.col("first.text_code").alias("a"), F.col("first.group").alias("group_a")))
    return (rows.join(first, "bucket").where("group != group_a")
            .select("a", F.col("text_code").alias("b"), "group_a", F.col("group").alias("group_b")).distinct())


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets have at least this Jaccard similarity."""
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
            .where(common >= similarity * (F.size("sa") + F.size("sb") - common)).drop("sa", "sb"))


def cells_by_rare_elements(cells: DataFrame, similarity: float) -> DataFrame:
    """Splits cells so that similar texts of a cell meet in at least one of the new ones.

    ``cells`` holds ``cell``, ``text_code``, ``group``, ``size`` and ``apart``, the elements in
    which the text differs from the cell's pivot. With s = (1 - similarity) / (1 + similarity),
    two texts are similar when they differ in at most s (|x| + |y|) elements, so when half
    the sum of their ``excess`` (|apart| - s |x|) or more of their ``apart`` are shared. The
    elements are taken in one order, rarest first: when the first shared one has n elements
    of a text from it on, the other text's excess is at most the ``room`` 2 n - excess. The
    new cells keep the texts with room for some other; the text with the smaller excess of
    a similar pair has room for its own (``early``).
    """
    slack = (1 - similarity) / (1 + similarity)
    rows = cells.select("cell", "text_code", F.explode("apart").alias("element"))
    common = rows.groupBy("cell", "element").agg(F.count("*").alias("n")).where("n > 1")
    ordered = (rows.join(common, ["cell", "element"]).groupBy("cell", "text_code")
               .agg(F.sort_array(F.collect_list(F.struct("n", "element"))).alias("common")))
    placed = (cells.select("cell", "text_code", "group", "size", F.size("apart").alias("n_apart"))
              .join(ordered, ["cell", "text_code"])
              .select("cell", "text_code", "group", "size", (F.col("n_apart") - slack * F.col("size")).alias("excess"),
                      F.size("common").alias("n_common"), F.posexplode("common").alias("place", "at"))
              .where(F.col("n_common") - F.col("place") >= F.col("excess") - slack / similarity * F.col("size") - 1e-6)
              .select(F.xxhash64("cell", "at.element").alias("cell"), "text_code", "group", "size", "excess",
                      (2 * (F.col("n_common") - F.col("place")) - F.col("excess") + 1e-6).alias("room"))
              .withColumn("early", F.col("room") >= F.col("excess")))
    placed = stored(placed, "placed-texts")
    least = placed.groupBy("cell").agg(F.min("excess").alias("least"), F.count("*").alias("n")).where("n > 1")
    roomy = placed.join(least.drop("n"), "cell").where("room >= least").drop("least")
    spans = (roomy.groupBy("cell").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                       F.count_if("early").alias("n_early"))
             .where("low != high AND n_early > 0").select("cell", "n_early"))
    return roomy.join(spans, "cell")


def remaining_links(groups: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(group_a, group_b)`` of all similar texts of different groups, whatever their number.

    Texts meet in cells by their rarest elements. A cell with few early texts has these
    compared with all others. In a larger one, such as texts on one template, the largest
    text is the pivot: all are compared with it, and the cell is split again by what sets
    its texts apart from the pivot. Similar texts that are not both similar to the largest
    text always share such an element, so no link is lost.
    """
    slack = (1 - similarity) / (1 + similarity)
    cells = groups.join(sets, "text_code").select(
        F.lit(0).cast("long").alias("cell"), "text_code", "group", F.size("shingles").alias("size"),
        F.col("shingles").alias("apart"))
    links = []
    while True:
        parts = stored(cells_by_rare_elements(cells, similarity), "cells")
        few = parts.where(F.col("n_early") <= PAIRED)
        pairs = (few.where("early").select("cell", F.col("text_code").alias("a"), F.col("group").alias("group_a"),
                                           F.col("excess").alias("excess_a"), F.col("room").alias("room_a"))
                 .join(few.select("cell", F.col("text_code").alias("b"), F.col("group").alias("group_b"), "excess", "room"), "cell")
                 .where("group_a != group_b AND excess <= room_a AND excess_a <= room")
                 .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                         F.when(F.col("a") < F.col("b"), F.col("group_a")).otherwise(F.col("group_b")).alias("group_a"),
                         F.when(F.col("a") < F.col("b"), F.col("group_b")).otherwise(F.col("group_a")).alias("group_b"))
                 .distinct())
        links.append(stored(similar_pairs(pairs, sets, similarity).select("group_a", "group_b").distinct(), "similar-pairs"))
        many = parts.where(F.col("n_early") > PAIRED)
        if many.isEmpty():
            break
        pivots = (many.groupBy("cell").agg(F.max(F.struct("size", "text_code", "group")).alias("pivot"))
                  .join(sets.select(F.col("text_code").alias("p"), F.col("shingles").alias("sp")),
                        F.col("pivot.text_code") == F.col("p")))
        cells = stored(many.join(pivots, "cell").where("text_code != p").join(sets, "text_code").select(
            "cell", "text_code", "group", "size", F.col("pivot.group").alias("pivot_group"), F.size("sp").alias("pivot_size"),
            F.concat(F.array_except("shingles", "sp"), F.array_except("sp", "shingles")).alias("apart")), "differences")
        links.append(cells.where((F.size("apart") <= slack * (F.col("size") + F.col("pivot_size")) + 1e-6)
                                 & (F.col("group") != F.col("pivot_group")))
                     .select(F.col("group").alias("group_a"), F.col("pivot_group").alias("group_b")).distinct())
    return reduce(DataFrame.unionByName, links)


def merged_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    merged = connected_components(undirected_edges(links, "group_a", "group_b")).toDF("group", "merged")
    return stored(groups.join(merged, "group", "left").select(
        "text_code", F.coalesce("merged", "group").alias("group")), "duplicate-groups")


def similar_groups(texts: DataFrame, distinct: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(text_code, group)`` of all texts that share a bucket with another text.

    ``TURNS`` turns link most texts at one comparison per member of a bucket; what they leave
    in different groups of a bucket is searched in full. ``distinct`` holds one row per text
    with its ``buckets``.
    """
    rows = distinct.select("text_code", "doc_id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(rows.join(shared, "bucket"), "shared-buckets")
    groups = members.select("text_code").distinct().withColumn("group", F.col("text_code"))
    sets = stored(texts.join(groups, "text_code", "left_semi").dropDuplicates(["text_code"])
                  .select("text_code", shingle_sets("text")["shingles"].alias("shingles")), "shingle-sets")
    for turn in range(TURNS):
        links = stored(similar_pairs(rival_pairs(members, groups, turn), sets, similarity)
                       .select("group_a", "group_b").distinct(), "similar-pairs")
        if links.isEmpty():
            break
        groups = merged_groups(groups, links)
    grouped = members.join(groups, "text_code")
    open_buckets = (grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                    .where("low != high").select("bucket"))
    left = stored(grouped.join(open_buckets, "bucket", "left_semi").select("text_code", "group").distinct(), "open-texts")
    return merged_groups(groups, remaining_links(left, sets, similarity))


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, key, class_id, class_size, first)`` of each document. ``key`` identifies it
    by id and text, ``class_id`` is the smallest id of its class, and ``first`` marks the
    document that has it (the one to keep; repeated rows share the mark)."""
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_code"), "text")
    known = stored(documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text").alias("text_code"),
                                    buckets("text")["buckets"].alias("buckets")), "signatures")
    distinct = known.where(F.size("buckets") > 0).groupBy("text_code").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets"))
    groups = similar_groups(texts, distinct, similarity)
    grouped = known.join(groups, "text_code", "left").select(
        "doc_id", "key", F.when(F.size("buckets") == 0, F.col("key")).otherwise(F.coalesce("group", "text_code")).alias("group"))
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "key")
    classes = grouped.groupBy("group").agg(F.min(rank).alias("least"), F.count("*").alias("class_size"))
    return grouped.join(classes, "group").select("doc_id", "key", F.col("least.doc_id").alias("class_id"), "class_size",
                                                 (F.col("key") == F.col("least.key")).alias("first"))


def without_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The first document of each class, with all its columns."""
    first = duplicate_classes(documents, similarity).where("first").select("key").distinct()
    return (documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
            .join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to; a class of one is unique."""
    return duplicate_classes(table_of(spark, tables_dir, "documents")).select("doc_id", "class_id", "class_size")
