"""Effects of filter orders against running every order over the documents."""

import re
from collections import Counter
from itertools import permutations

from fareline.llm.filter_order import failure_counts, order_effects, removal_intervals


def failed(text: str, copied: bool) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search(r"[#$%&*|]", text)),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": copied}
    return {name for name, fails in rules.items() if fails}


def by_running(documents: list, labels: dict) -> dict:
    first = {}
    for r in documents:
        first[r["text"] or ""] = min(first.get(r["text"] or "", 1 << 62), r["doc_id"])
    sources = {}
    for r in documents:
        sources.setdefault(r["source"] or "", []).append(
            (failed(r["text"] or "", first[r["text"] or ""] < r["doc_id"]), *labels.get(r["doc_id"], (False, False))))
    effects, total = {}, Counter()
    for part, rows in sources.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                out, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                total[part, name] += len(out)
                effects[part, "".join(order), step] = (
                    len(left), len(out), sum(name in r[0] for r in rows) - len(out), sum(r[0] == {name} for r in rows),
                    sum(r[1] for r in out), sum(r[2] for r in out))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in effects.items()}


def test_every_order_against_running_it(spark, odd):
    documents, labels = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "labels"))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in order_effects(failure_counts(documents, labels)).collect()}
    known = {r["doc_id"]: (r["quality"] == 1, r["toxic"] == 1) for r in labels.collect()}
    assert got == by_running(documents.collect(), known)


def test_an_order_removes_a_document_once():
    intervals = removal_intervals(4)
    for subset in range(1, 16):
        ranks = [rank for failed_, _, begin, end in intervals if failed_ == subset for rank in range(begin, end)]
        assert sorted(ranks) == list(range(24))


def test_repeated_rows_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (1, None, None)], "doc_id bigint, quality int, toxic int")
    kept = lambda df: (order_effects(failure_counts(df, labels)).where("filter_order = 'ABCDE' AND step = 1")
                       .agg({"kept": "sum", "removed": "sum"}).first())
    assert tuple(kept(odd_documents.union(odd_documents))) == tuple(2 * n for n in kept(odd_documents))
    assert order_effects(failure_counts(no_documents, labels)).count() == 0
