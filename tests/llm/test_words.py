"""Words, lines and passages found with numpy against plain Python."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from fareline.llm import decontamination, quality_rules, repeated_passages
from fareline.llm.texts import ALPHANUMERIC, slices

# Made-up texts over a small alphabet, so that everything repeats.
random.seed(3)
TEXTS = ["".join(random.choice("aB1 é\n\t.!") for _ in range(random.randrange(60))) for _ in range(400)] + ["", None]


def test_words_and_lines():
    seen = 0
    for part in slices(pa.array(TEXTS), limit=500):
        words, lines = part.words(ALPHANUMERIC, lower=True), part.lines()
        for i, text in enumerate(TEXTS[part.rows]):
            found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
            own = slice(words.first[i], words.first[i + 1])
            assert [part.data[a:b].tobytes().decode() for a, b in zip(words.start[own], words.end[own])] == found
            assert len(set(words.code[own].tolist())) == len({w.lower() for w in found})
            at = lines[2] == i
            assert [part.data[a:b].tobytes().decode() for a, b in zip(lines[0][at], lines[1][at])] == (text or "").split("\n")
            seen += 1
    assert seen == len(TEXTS)


def _passage_documents():
    """Made-up documents that share passages of 49, 50 and 80 words, and whole copies."""
    fresh = lambda n: [f"w{random.randrange(10 ** 9)}" for _ in range(n)]
    short, exact, long = fresh(49), fresh(50), fresh(80)
    texts = [fresh(30) + short + fresh(9), short + fresh(70), exact + fresh(5), fresh(60) + exact, exact,
             long + fresh(20), fresh(7) + long, long[10:70] + fresh(3), fresh(55), ["again"] * 120, ["again"] * 90]
    return [(i, " ".join(t)) for i, t in enumerate(texts)] + [(20, " ".join(exact)), (21, " ".join(texts[8])), (22, None)]


def test_repeated_passages(spark):
    rows = _passage_documents()
    got = {r["doc_id"]: r for r in repeated_passages.without_repeats(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    seen = set()
    for doc_id, text in rows:
        words = (text or "").split()
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {k for i, w in enumerate(windows) if w in seen for k in range(i, i + 50)}
        seen.update(windows)
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"], got[doc_id]["text"]) == (len(words), len(gone), left)


def test_repeats_in_odd_rows(odd_documents, no_documents):
    got = repeated_passages.without_repeats(odd_documents)
    assert got.count() == odd_documents.count() and got.where("n_removed > 0").count() == 0
    assert repeated_passages.without_repeats(no_documents).count() == 0


def test_decontamination_in_blocks(spark):
    item = [f"q{i}" for i in range(14)]
    benchmark = spark.createDataFrame([("long", " ".join(item)), ("short", "Only four words here"), ("none", "!"),
                                       ("null", None)], "item_id string, text string")
    rows = [(1, " ".join(["x", *item[2:12], "y"])), (2, " ".join(item[:9])), (3, "see ONLY four, words here!"),
            (4, " ".join(item) + " only four words here"), (5, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    want = {1: (12, 10, ["long"]), 2: (9, 0, []), 3: (5, 4, ["short"]), 4: (18, 18, ["long", "short"]), 5: (0, 0, [])}
    for block in (decontamination.BLOCK_CHARS, 20):
        found = decontamination.leaked_passages(documents, benchmark, block)
        got = found.select("doc_id", "n_words", decontamination.span_words(F.col("spans")).alias("n"), "items").collect()
        assert {r["doc_id"]: (r["n_words"], r["n"], r["items"]) for r in got} == want
        assert sorted(r["doc_id"] for r in decontamination.without_leaks(documents, benchmark, block).collect()) == [2, 5]


def test_decontamination_of_odd_rows(spark, odd_documents, no_documents):
    benchmark = spark.createDataFrame([(1, None)], "item_id bigint, text string")
    assert decontamination.without_leaks(odd_documents, benchmark).collect() == odd_documents.collect()
    assert decontamination.leaked_passages(no_documents, benchmark).count() == 0


def test_boilerplate_lines_go(spark):
    # Made-up pages of one host: a shared footer in different spellings, and one page of footer only.
    body = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    rows = [(i, f"{body(i)}\nAll rights -- RESERVED {'!' * (i % 3)}", "host", 5) for i in range(8)]
    rows += [(9, "All rights reserved\n" * 20, "host", 5), (10, None, None, 5)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, key int")
    got = {r["doc_id"]: r for r in quality_rules.line_verdicts(documents, documents_per_line=5).collect()}
    assert [got[i]["kept"] for i in range(8)] == [True] * 8 and {got[i]["n_removed"] for i in range(8)} <= {3, 4, 5}
    assert not got[9]["kept"] and not got[10]["kept"]
    left = quality_rules.cleaned(documents, documents_per_line=5)
    assert left.columns == documents.columns and {r["text"] for r in left.collect()} == {body(i) for i in range(8)}


def test_rules_on_odd_rows(odd_documents, no_documents):
    assert quality_rules.line_verdicts(odd_documents).count() == odd_documents.count()
    assert quality_rules.cleaned(no_documents).count() == 0


def test_boilerplate_of_small_and_large_hosts(spark):
    # Made-up pages: all pages of a small host share a line; in a large one, 5 of 1000 share another.
    page = lambda i, line: f"{line}\n" + " ".join(f"w{i}x{k}" for k in range(60))
    rows = [(i, page(i, "home news contact"), "small") for i in range(20)]
    rows += [(i, page(i, "see you soon" if i < 105 else f"only {i}"), "large") for i in range(100, 1100)]
    got = quality_rules.line_verdicts(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {r["doc_id"] for r in got.where("n_removed = 3").collect()} == set(range(20))
    assert got.where("n_removed > 0").count() == 20
