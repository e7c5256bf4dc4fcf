"""Collocations against counting every phrase in a dictionary."""

import re
from collections import Counter

import numpy as np
import pytest

from fareline.llm import collocations as module
from fareline.llm.collocations import Trie, collocations


def by_counting(rows: list, least: int, ranks: int, longest: int) -> set:
    counts, totals = {}, Counter()
    for r in rows:
        lang = r["lang"] or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), r["text"] or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = set()
    for lang, seen in counts.items():
        found = {p: n for p, n in seen.items() if len(p) > 1 and n >= least}
        held = Counter()
        for p, n in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i:i + size]] = max(held[p[i:i + size]], n)
        best = []
        for p, a in found.items():
            if not held[p] or 100 * held[p] < 50 * a:
                score, cut = min((1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), seen[p[:cut]], seen[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:ranks], 1)}
    return out


@pytest.mark.parametrize("longest, trie_phrases", [(3, 1_000_000), (3, 300), (4, 1_000_000)])
def test_phrases_against_counting_them(spark, odd, longest, trie_phrases):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    got = collocations(documents, longest=longest, ranks=500, trie_phrases=trie_phrases)
    assert {tuple(r) for r in got.collect()} == by_counting(documents.collect(), 10, 500, longest)


def test_texts_are_read_once_per_length(spark, odd, monkeypatch):
    passes = []
    fold = module.fold_texts
    monkeypatch.setattr(module, "fold_texts", lambda *args: passes.append(args) or fold(*args))
    collocations(spark.read.parquet(f"{odd}/documents.parquet"), trie_phrases=50)
    assert len(passes) == 4  # phrases of one, two and three words, and the spellings


def test_phrases_stop_at_punctuation(spark, no_documents):
    # Made-up lines with ties, repeated rows, other blanks and a word that is no ASCII.
    texts = ["New  York\tcafé, new york", "new york\nnew", None, "", "café. New York"] * 3
    documents = spark.createDataFrame([(t, None, 1) for t in texts], "text string, lang string, n int")
    assert {tuple(r) for r in collocations(documents, least=2).collect()} == by_counting(documents.collect(), 2, 2000, 3)
    assert collocations(no_documents).count() == 0


def test_trie_finds_its_phrases_only():
    rng = np.random.default_rng(3)
    phrases = np.unique(rng.integers(1, 60, (500, 2)).astype(np.uint64), axis=0)
    trie = Trie(phrases, np.zeros(len(phrases), dtype=np.int64))

    class Line:
        code = rng.integers(1, 70, 5000).astype(np.uint64)
        left = np.arange(5000, 0, -1)

    known = {tuple(p): i for i, p in enumerate(phrases.tolist())}
    pairs = list(zip(Line.code.tolist(), Line.code[1:].tolist()))
    at, phrase = trie.find(Line)
    assert dict(zip(at.tolist(), phrase.tolist())) == {i: known[p] for i, p in enumerate(pairs) if p in known}
