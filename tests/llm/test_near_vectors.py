"""Links between vectors against comparing all of them."""

import numpy as np

from fareline.llm.near_vectors import vector_links

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def by_comparing(rows: list, least: float) -> dict:
    """``(n_links, component_id)`` of each vector; repeated ids are not expected here."""
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    linked = {r[0]: [] for r in rows}
    for label, size in {(r[2], len(r[1])) for r in usable}:
        group = [r for r in usable if (r[2], len(r[1])) == (label, size)]
        units = np.array([r[1] for r in group], dtype=np.float32).astype(float)
        units /= np.linalg.norm(units, axis=1)[:, None]
        for i, j in zip(*np.nonzero(units @ units.T >= least)):
            if i != j:
                linked[group[i][0]].append(group[j][0])
    component = {}
    for start in sorted(linked):
        todo = [start]
        while todo:
            if (v := todo.pop()) not in component:
                component[v] = start
                todo += linked[v]
    return {v: (len(others), component[v]) for v, others in linked.items()}


def result(df) -> dict:
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in df.collect()}


def test_links_against_comparing_all(spark):
    # Made-up vectors: a dense group, looser ones whose members are only partly linked, and lone ones.
    rng = np.random.default_rng(5)
    around = lambda n, spread: rng.standard_normal(24) + spread * rng.standard_normal((n, 24))
    vectors = np.concatenate([around(400, 0.1), around(150, 0.24), around(150, 0.3), rng.standard_normal((300, 24))])
    rows = [(i, v.tolist(), int(i % 7 == 0)) for i, v in enumerate(vectors)]
    want, got = by_comparing(rows, 0.93), result(vector_links(spark.createDataFrame(rows, SCHEMA)))
    found, true = sum(n for n, _ in got.values()), sum(n for n, _ in want.values())
    assert true > 50_000 and 0.99 * true <= found <= true
    assert all(got[v][0] <= n for v, (n, _) in want.items())


def test_links_of_given_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label")
    assert result(vector_links(rows, 0.6)) == by_comparing([tuple(r) for r in rows.collect()], 0.6)


def test_unusable_vectors_link_with_nothing(spark):
    # Made-up rows: NULLs, zeros, other lengths and labels, and values that are no numbers.
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.1], 0), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], None), (5, None, 0), (6, [0.0, 0.0], 0),
            (7, [1.0, None], 0), (8, [nan, 1.0], 0), (9, [inf, 1.0], 0), (10, [], 0), (11, [1.0, 0.0, 0.0], 0)]
    embeddings = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "vec_id AS id", "'x' AS vector")
    assert result(vector_links(embeddings)) == {i: (1, 1) if i < 3 else (0, i) for i in range(1, 12)}
    assert vector_links(embeddings.limit(0)).count() == 0


def test_repeated_rows_are_linked_copies(spark):
    rows = [(1, [1.0, 0.5], 0), (1, [1.0, 0.5], 0), (2, [1.0, 0.5], 0)]
    got = vector_links(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
