"""Near copies among embeddings, found by NN-descent over a neighbour graph.

Vectors are compared if their labels are equal, and linked if their cosine is ``COSINE`` or
more. The search runs in four steps.

1. Dense groups shrink to one point each. Vectors are sorted by the signs of their random
   projections, so like ones come to lie together; those within half the linking angle of
   their mean are all linked with each other, and the mean stands for them. This
   repeats over the means in other orders, so a group of any size ends as few points.
2. Each point gets its ``NEIGHBOURS`` nearest ones in some such orders as its first list.
3. The lists are refined: the neighbours of a point's neighbours, and the points that list
   it, are offered to it. Lists are not capped where they are saturated: points near enough
   to be linked all stay. It ends when a round finds hardly any more of these.
4. Exact cosines decide. A pair of groups is linked as a whole if even its farthest members
   must be; if the radii leave that open, the members are compared in blocks.

Links of ``AUDITED`` vectors, picked by hash, are counted by comparison with all vectors. If
the search found less than ``RECALL`` of them, it goes on with more orders.

NULL labels, and vectors that are NULL, empty, zero or hold NULL or non-finite values, link
with nothing; nor do vectors of different lengths. Repeated rows are linked copies. A
component's id is its smallest ``vec_id``. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import acos, cos, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from fareline.llm.texts import arrow_schema, nested, stored, table_of
from fareline.operators.graph import connected_components, undirected_edges

COSINE = 0.93
NEIGHBOURS = 10
DENSE = 8
LEAF = 512
BITS = 256
ORDERS = 4
BLOCK = 256
LEAST_GROWTH = 0.001
AUDITED = 1000
RECALL = 0.99
ROUNDING = 1e-6
LONGS = T.ArrayType(T.LongType())


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@F.arrow_udf(returnType=LONGS)
def signature(vectors: pa.Array) -> pa.Array:
    """Signs of ``BITS`` random projections; the share that differs follows the angle."""
    lengths = vectors.value_lengths().to_numpy()
    signs = np.zeros((len(vectors), BITS), dtype=bool)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        planes = np.random.default_rng(n).standard_normal((n, BITS))
        signs[rows] = matrix(vectors.take(pa.array(rows))) @ planes > 0
    codes = np.packbits(signs, axis=1).view(np.int64)
    return nested(codes.reshape(-1), np.full(len(codes), codes.shape[1]))


@F.arrow_udf(returnType=T.DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    start = np.concatenate([[0], np.cumsum(a.value_lengths().to_numpy())])[:-1]
    x, y = (v.flatten().to_numpy(zero_copy_only=False).astype(np.float64) for v in (a, b))
    x, y = (v / np.repeat(np.maximum.reduceat(np.abs(v), start), a.value_lengths()) for v in (x, y))
    dot = lambda p, q: np.add.reduceat(p * q, start)
    return pa.array(dot(x, y) / np.sqrt(dot(x, x) * dot(y, y)))


def in_leaves(points: DataFrame, order: int, function, schema: str) -> DataFrame:
    """``function`` over runs of up to ``LEAF`` points of one space that follow each other when
    sorted by their signatures, read from another bit on for each ``order``."""
    bit = 16 * order % BITS + 5 * (16 * order // BITS)
    code, after = (F.col("signature")[i % (BITS // 64)] for i in (bit // 64, bit // 64 + 1))
    key = F.shiftleft(code, bit % 64).bitwiseOR(F.shiftrightunsigned(after, 64 - bit % 64)) if bit % 64 else code
    kind = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space = batch.column("space").to_numpy()
            edges = [0, *(np.flatnonzero(space[1:] != space[:-1]) + 1), len(space)]
            for begin, end in zip(edges, edges[1:]):
                for at in range(begin, end, LEAF):
                    out = function(batch.slice(at, min(LEAF, end - at)))
                    yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in kind], schema=kind)

    ordered = points.withColumn("key", key)
    return (ordered.repartitionByRange("space", "key", "id").sortWithinPartitions("space", "key", "id")
            .drop("key").mapInArrow(run, schema))


def dense_groups(angle: float):
    """Function of a leaf: a group's points get its first one as ``parent``, and that one the
    group's mean vector, size and radius."""
    half = angle / 2 - ROUNDING

    def group(leaf: pa.RecordBatch) -> dict:
        ids, n, radius = (leaf.column(c).to_numpy().copy() for c in ("id", "n", "radius"))
        least, parent, vectors = leaf.column("least").to_pylist(), ids.copy(), leaf.column("vector").to_pylist()
        units = matrix(leaf.column("vector"))
        near = units @ units.T >= cos(half)
        free = np.ones(len(ids), dtype=bool)
        weight = near @ n
        for i in np.argsort(-weight, kind="stable")[:np.count_nonzero(weight >= DENSE)]:
            member = near[i] & free
            if not free[i] or member.sum() < 2:
                continue
            mean = (n[member] @ units[member]).astype(np.float32)
            away = np.arccos(np.clip(units @ (mean / np.linalg.norm(mean.astype(np.float64))), -1, 1)) + radius
            member = np.flatnonzero(free & (away <= half))
            if len(member) < 2 or n[member].sum() < DENSE:
                continue
            free[member] = False
            first = member[0]
            parent[member] = ids[first]
            n[first], radius[first], vectors[first] = n[member].sum(), away[member].max(), mean.tolist()
            least[first] = min((least[m] for m in member if least[m] is not None), default=None)
        return {"id": ids, "space": leaf.column("space"), "parent": parent, "least": least, "n": n, "radius": radius,
                "vector": vectors}

    return group


def shrunk(points: DataFrame, angle: float) -> tuple[DataFrame, DataFrame]:
    """The points that are left, with the means of dense groups, and ``(id, point)`` of the
    vectors in such groups."""
    schema = "id bigint, space bigint, parent bigint, least bigint, n bigint, radius double, vector array<double>"
    moved = points.select("id", F.col("id").alias("point")).limit(0)
    for order in range(BITS):
        level = stored(in_leaves(points, order, dense_groups(angle), schema), "dense-groups")
        moves = level.where("id != parent").select(F.col("id").alias("point"), "parent")
        if moves.isEmpty():
            break
        moved = stored(moved.join(moves, "point", "left").select("id", F.coalesce("parent", "point").alias("point"))
                       .unionByName(moves.select(F.col("point").alias("id"), F.col("parent").alias("point"))), "group-members")
        points = level.where("id = parent").drop("parent").withColumn("signature", signature("vector"))
    return points, moved


def may_link(angle: float) -> Column:
    """Whether an edge's points, at ``d`` different signs, can hold vectors within ``angle``."""
    share = F.least((angle + F.col("a.radius") + F.col("b.radius")) / pi, F.lit(0.5))
    return F.col("d") <= BITS * share + 4 * F.sqrt(BITS * share * (1 - share))


def nearest_in_leaf(leaf: pa.RecordBatch) -> dict:
    codes = leaf.column("signature").flatten().to_numpy().reshape(len(leaf), -1)
    signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    differ = ((BITS - signs @ signs.T) / 2).astype(np.int32)
    np.fill_diagonal(differ, BITS + 1)
    k = min(NEIGHBOURS, len(leaf) - 1)
    near = np.argpartition(differ, k - 1, axis=1)[:, :k] if k else np.zeros((len(leaf), 0), dtype=np.int64)
    a, b = np.repeat(np.arange(len(leaf)), k), near.reshape(-1)
    node = pa.StructArray.from_arrays([leaf.column("id"), leaf.column("radius"), leaf.column("signature")],
                                      ["id", "radius", "signature"])
    return {"a": node.take(pa.array(a)), "b": node.take(pa.array(b)), "d": differ[a, b]}


def shortest(edges: DataFrame, angle: float) -> DataFrame:
    """Each point's list: all that it may be linked with, and the nearest others."""
    order = Window.partitionBy("a.id").orderBy("d", "b.id")
    others = edges.where(~may_link(angle)).withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= NEIGHBOURS)
    return edges.where(may_link(angle)).unionByName(others.drop("place")).distinct()


def refined(edges: DataFrame, angle: float) -> DataFrame:
    """NN-descent from these first lists on."""
    turned = lambda rows: rows.select(F.col("b").alias("a"), F.col("a").alias("b"), "d")
    edges = stored(shortest(edges.unionByName(turned(edges)), angle), "neighbour-lists")
    known = edges.where(may_link(angle)).count()
    while True:
        first = edges.select("a", F.col("b.id").alias("via"))
        second = edges.select(F.col("a.id").alias("via"), "b")
        differing = reduce(Column.__add__, (F.bit_count(F.col("a.signature")[i].bitwiseXOR(F.col("b.signature")[i]))
                                            for i in range(BITS // 64)))
        offered = first.join(second, "via").where("a.id != b.id").select("a", "b", differing.alias("d"))
        edges = stored(shortest(edges.unionByName(turned(edges)).unionByName(offered), angle), "neighbour-lists")
        now = edges.where(may_link(angle)).count()
        if now - known <= LEAST_GROWTH * known:
            return edges
        known = now


@F.arrow_udf(returnType=T.StructType([T.StructField("a", LONGS), T.StructField("b", LONGS)]))
def links_in_blocks(a: pa.Array, b: pa.Array, least: pa.Array) -> pa.Array:
    """How many vectors of the other block each vector of two blocks is linked with."""
    out = []
    for x, y, limit in zip(a, b, least.to_pylist()):
        near = matrix(x.values.field("vector")) @ matrix(y.values.field("vector")).T >= limit
        out.append({"a": near @ y.values.field("n").to_numpy(), "b": near.T @ x.values.field("n").to_numpy()})
    return pa.array(out, type=pa.struct([("a", pa.list_(pa.int64())), ("b", pa.list_(pa.int64()))]))


def decided(edges: DataFrame, points: DataFrame, members: DataFrame, least: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Exact links: ``(a, b)`` of linked points, ``(point, n_links)`` of points linked as a
    whole, and ``(id, n_links)`` of vectors whose groups had to be compared by member."""
    angle = acos(least)
    side = lambda name: points.select(F.col("id").alias(name), F.col("vector").alias(f"v{name}"), F.col("radius").alias(f"r{name}"),
                                      F.col("n").alias(f"n{name}"))
    pairs = (edges.where(may_link(angle)).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
             .join(side("a"), "a").join(side("b"), "b").withColumn("cosine", cosine("va", "vb")).drop("va", "vb"))
    apart, radii = F.acos(F.least("cosine", F.lit(1.0))), F.col("ra") + F.col("rb")
    state = (F.when(radii == 0, F.when(F.col("cosine") >= least, "linked"))
             .when(apart + radii <= angle - ROUNDING, "linked").when(apart - radii <= angle + ROUNDING, "open"))
    pairs = stored(pairs.withColumn("state", state).where("state IS NOT NULL"), "vector-pairs")
    linked, unsure = pairs.where("state = 'linked'"), pairs.where("state = 'open'")
    whole = linked.select(F.col("a").alias("point"), F.col("nb").alias("n_links")).unionByName(
        linked.select(F.col("b").alias("point"), F.col("na").alias("n_links"))).groupBy("point").agg(F.sum("n_links").alias("n_links"))

    # Groups of any size are compared in blocks, so no task holds more than two of these.
    wanted = unsure.select(F.col("a").alias("point"), F.col("na").alias("size")).unionByName(
        unsure.select(F.col("b").alias("point"), F.col("nb").alias("size"))).distinct()
    blocks = (members.join(wanted, "point").groupBy("point", F.pmod("id", F.ceil(F.col("size") / BLOCK)).alias("block"))
              .agg(F.collect_list(F.struct("id", "n", "vector")).alias("rows")))
    compared = stored(unsure.join(blocks.select(F.col("point").alias("a"), F.col("rows").alias("x")), "a")
                      .join(blocks.select(F.col("point").alias("b"), F.col("rows").alias("y")), "b")
                      .withColumn("n_links", links_in_blocks("x", "y", F.lit(least)))
                      .select("a", "b", F.explode(F.concat(F.arrays_zip(F.col("x.id").alias("id"), F.col("n_links.a").alias("n_links")),
                                                           F.arrays_zip(F.col("y.id").alias("id"), F.col("n_links.b").alias("n_links")))).alias("m"))
                      .where("m.n_links > 0").select("a", "b", "m.*"), "member-links")
    return (linked.select("a", "b").unionByName(compared.select("a", "b")).distinct(), whole,
            compared.groupBy("id").agg(F.sum("n_links").alias("n_links")))


def true_links(vectors: DataFrame, least: float) -> DataFrame:
    """``(id, true)``: how many others the ``AUDITED`` first vectors by hash are linked with."""
    asked = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "space", "vector").toArrow().combine_chunks()
    asked = {s.as_py(): asked.filter(pc.equal(asked["space"], s)) for s in asked["space"].unique()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for space in batch.column("space").unique():
                if (queries := asked.get(space.as_py())) is not None:
                    rows = batch.filter(pc.equal(batch.column("space"), space))
                    near = matrix(queries["vector"].combine_chunks()) @ matrix(rows.column("vector")).T >= least
                    yield pa.RecordBatch.from_arrays([queries["id"].combine_chunks(), pa.array(near @ rows.column("n").to_numpy())],
                                                     names=["id", "n"])

    return (vectors.select("id", "space", "n", "vector").mapInArrow(run, "id bigint, n bigint")
            .groupBy("id").agg((F.sum("n") - 1).alias("true")))


def vector_links(embeddings: DataFrame, least: float = COSINE) -> DataFrame:
    """Each vector's ``vec_id``, ``n_links`` to others, and ``component_id``."""
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.coalesce(F.expr("label IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) "
                               "AND exists(vector, x -> x != 0)"), F.lit(False))
    vectors = stored(rows.where(usable).groupBy(F.xxhash64("vec_id", "label", "vector").alias("id")).agg(
        F.first("vec_id").alias("vec_id"), F.xxhash64(F.first("label"), F.first(F.size("vector"))).alias("space"),
        F.count("*").alias("n"), F.first("vector").alias("vector")), "vectors")
    angle = acos(least)
    points, moved = shrunk(vectors.select("id", "space", F.col("vec_id").alias("least"), "n", F.lit(0.0).alias("radius"), "vector",
                                          signature("vector").alias("signature")), angle)
    points = stored(points, "points")
    members = stored(vectors.join(moved, "id", "left").withColumn("point", F.coalesce("point", "id")), "point-members")
    truth = stored(true_links(vectors, least), "true-links")
    node = "struct<id:bigint,radius:double,signature:array<bigint>>"
    edges, order, before = None, 0, -1
    while True:
        nodes = points.select("id", "space", "radius", "signature")
        first = [in_leaves(nodes, order + i, nearest_in_leaf, f"a {node}, b {node}, d int") for i in range(ORDERS)]
        edges = refined(reduce(DataFrame.unionByName, first + ([edges] if edges else [])), angle)
        links, whole, single = decided(edges, points, members, least)
        counted = stored(members.join(points.select(F.col("id").alias("point"), F.col("n").alias("size")), "point")
                         .join(whole.withColumnRenamed("n_links", "whole"), "point", "left").join(single, "id", "left")
                         .select("id", "vec_id", "point", "n", (F.col("size") - 1 + F.coalesce("whole", F.lit(0))
                                                                + F.coalesce("n_links", F.lit(0))).alias("n_links")), "vector-links")
        found, true = counted.join(truth, "id").agg(F.coalesce(F.sum("n_links"), F.lit(0)), F.coalesce(F.sum("true"), F.lit(0))).first()
        if found >= RECALL * true or found == before:
            break
        order, before = order + ORDERS, found
    groups = connected_components(undirected_edges(links, "a", "b")).toDF("point", "group")
    named = points.select(F.col("id").alias("point"), "least").join(groups, "point", "left").withColumn("group", F.coalesce("group", "point"))
    components = named.join(named.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("point", "component_id")
    linked = (counted.join(components, "point").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
              .select("vec_id", "n_links", "component_id"))
    return linked.unionByName(rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                         F.col("vec_id").alias("component_id")))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings; the first vector of each component is kept."""
    return vector_links(table_of(spark, tables_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
