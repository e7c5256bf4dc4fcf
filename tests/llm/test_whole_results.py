"""Results over whole tables against plain Python over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from fareline.llm import decontamination, language_model, quality_rules, secrets
from fareline.tables import read_table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPLIT = r"[^\x20\x09-\x0D]+"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(spark, folder) -> dict:
    return {r["doc_id"]: r["text"] or "" for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()}


def results(df, *columns: str) -> dict:
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_leaks(spark, folder, texts):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = {}
    for item, text in read_table(spark, folder, "benchmark").select("item_id", "text").collect():
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i:i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    want = {}
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want[doc_id] = len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)
    assert results(decontamination.document_leaks(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_rules(spark, folder, texts):
    want = {}
    for doc_id, text in texts.items():
        words, seen, repeated, covered = re.findall(SPLIT, text), set(), 0, set()
        for line in text.split("\n"):
            if re.search(SPLIT, line):
                repeated += line in seen
                seen.add(line)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(triples)
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                covered.update(range(i, i + 3))
        want[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered),
                        len(words) < 50 or 100 * len(covered) > 50 * len(words))
    got = quality_rules.document_rules(spark, folder)
    assert results(got, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert got.where("base_failed AND kept").count() == 0


def test_word_scores(spark, folder, texts):
    tokens = {d: re.findall(SPLIT, text.translate(LOWER)) + [""] for d, text in texts.items()}
    held_out = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in texts}
    counts = Counter(t for d, own in tokens.items() if not held_out[d] for t in own)
    total = sum(counts.values())
    got = results(language_model.document_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert got.keys() == texts.keys()
    for d, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert got[d][:4] == (held_out[d], len(own), sum(t in counts for t in own), total)
        assert got[d][4] == pytest.approx(base) and -math.inf < got[d][5] < 0


def test_patterned_secrets(spark, folder, texts):
    want = {}
    for doc_id, text in texts.items():
        assigned = re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.ASCII)
        spans = [[m.span() for m in assigned if len(m[2]) >= 6],
                 [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
                 [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]]
        ordered = sorted((start, kind, end) for kind, own in enumerate(spans) for start, end in own)
        want[doc_id] = (*map(len, spans), digest(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in ordered)))
    assert results(secrets.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == want
