"""Collocations: phrases whose words stand together more often than apart.

Phrases grow a word at a time, in one pass over the texts for each length. Those seen ``LEAST``
times or more are put in a double-array trie that every task receives; a phrase that is rarer
can begin no frequent longer one. The tasks advance the states of all text positions at once,
a word per level, and gather what follows each phrase: the candidates of the next length,
which are then counted in ranges of their codes. The trie holds the most frequent phrases,
at most ``TRIE_PHRASES``; the tasks know the others by a bitmap of fixed size. So neither the
number of passes nor what a task holds grows with the number of phrases.

A candidate is cut in two at its weakest place, and scores its count squared over the
counts of both parts. It is dropped if a longer one accounts for half of it or more.

Everything is counted per language; a NULL one is ``und``. A-Z are read in lower case.
Phrases do not cross lines or any of ``. , ; : ! ?``. NULL and empty texts hold no phrases,
copies and repeated rows count each time, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fareline.llm.texts import Texts, arrow_schema, as_arrow, fold_texts, mix, stored, table_of

LONGEST = 3
LEAST = 10
HELD_BY_LONGER = 50
RANKS = 2000
TRIE_PHRASES = 1_000_000
FILTER_BITS = 27
STRETCH = 2_000_000
SPELLINGS = 500_000
DIGIT = 4
SEPARATES = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
WORD = ~SEPARATES & ~np.isin(np.arange(256), [0x20, 0x09])


class Tokens:
    """Words of a slice: their codes, which differ between languages, and how many words
    their piece still has from each on."""

    def __init__(self, texts: Texts, lang: pa.Array):
        self.words = texts.words(WORD, lower=True)
        self.lang = lang.to_numpy(zero_copy_only=False).view(np.uint64)[self.words.text]
        self.code = mix(self.words.code ^ self.lang)
        piece = np.cumsum(SEPARATES[texts.data])[self.words.start] if len(self.code) else self.words.start
        ends = np.flatnonzero(np.append((piece[1:] != piece[:-1]) | (self.words.text[1:] != self.words.text[:-1]), True))
        at = np.arange(len(self.code))
        self.left = ends[np.searchsorted(ends, at)] - at + 1 if len(at) else at


class Trie:
    """A double array over phrases of equal length, given as rows of word codes.

    Words are numbered, and a number is read in digits of ``DIGIT`` bits. The child of state
    ``s`` by digit ``d`` is ``base[s] + d``, if its ``check`` says ``s``. ``phrase`` numbers the
    accepting states, and ``codes`` has a code for each phrase.
    """

    def __init__(self, phrases: np.ndarray, codes: np.ndarray):
        self.codes, self.length = codes, phrases.shape[1]
        self.symbols, number = np.unique(phrases, return_inverse=True)
        self.digits = max(1, -(-(len(self.symbols) - 1).bit_length() // DIGIT))
        room = 1 << DIGIT
        base, check = np.zeros(room, dtype=np.int64), np.full(room, -1)
        state = np.zeros(len(phrases), dtype=np.int64)
        for word in number.reshape(phrases.shape).T:
            for place in self.places():
                child, which = np.unique(state << DIGIT | word >> place & room - 1, return_inverse=True)
                parent, start, count = np.unique(child >> DIGIT, return_index=True, return_counts=True)
                digit = child & room - 1
                # A state's children lie in a row from its lowest digit to its highest.
                width = digit[start + count - 1] - digit[start] + 1
                base[parent] = len(base) + np.cumsum(width) - width - digit[start]
                slot = np.repeat(base[parent], count) + digit
                base, check = np.append(base, np.zeros(width.sum(), np.int64)), np.append(check, np.full(width.sum(), -1))
                check[slot] = np.repeat(parent, count)
                state = slot[which]
        self.base, self.check = base.astype(np.int32), np.append(check, np.full(room, -1)).astype(np.int32)
        self.phrase = np.full(len(base), -1, dtype=np.int32)
        self.phrase[state] = np.arange(len(phrases))

    def places(self) -> range:
        """By how many bits each digit of a word's number is shifted, the highest first."""
        return range(DIGIT * (self.digits - 1), -1, -DIGIT)

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase begins, and its number."""
        number = np.minimum(np.searchsorted(self.symbols, tokens.code), len(self.symbols) - 1)
        known = self.symbols[number] == tokens.code
        at = np.flatnonzero(known & (tokens.left >= self.length))
        state = np.zeros(len(at), dtype=np.int32)
        for level in range(self.length):
            there = known[at + level]
            at, state = at[there], state[there]
            for place in self.places():
                child = self.base[state] + (number[at + level] >> place & (1 << DIGIT) - 1)
                there = self.check[child] == state
                at, state = at[there], child[there]
        return at, self.phrase[state]


class WordCounts:
    """Occurrences of each word, put out in stretches that bound what a task holds."""

    def __init__(self):
        self.code, self.lang, self.held = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)], 0

    def __call__(self, texts: Texts, rows: pa.RecordBatch) -> dict | None:
        tokens = Tokens(texts, rows.column("lang"))
        self.code.append(tokens.code)
        self.lang.append(tokens.lang)
        self.held += len(tokens.code)
        return self.result() if self.held >= STRETCH else None

    def result(self) -> dict:
        code, first, n = np.unique(np.concatenate(self.code), return_index=True, return_counts=True)
        lang = np.concatenate(self.lang)[first]
        self.__init__()
        return {"lang": lang, "word": code, "n": n}


class CodeFilter:
    """A column ``code`` as a bitmap of fixed size, which holds all its codes and may hold a few others."""

    def __init__(self, codes: DataFrame):
        bit = F.col("code").bitwiseAND((1 << FILTER_BITS) - 1)
        rows = (codes.groupBy(F.shiftright(bit, 15).alias("row")).agg(F.bitmap_construct_agg(bit.bitwiseAND((1 << 15) - 1)).alias("bits"))
                .toArrow())
        self.bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), dtype=np.uint8)
        for row, bits in zip(rows.column("row").to_pylist(), rows.column("bits").to_pylist()):
            self.bits[row] = np.frombuffer(bits, dtype=np.uint8)

    def holds(self, codes: np.ndarray) -> np.ndarray:
        bit = codes & np.uint64((1 << FILTER_BITS) - 1)
        return self.bits.reshape(-1)[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0


class Followers:
    """Occurrences of each frequent phrase with the word that follows it.

    They are put out in stretches: a row for each of ``parts`` ranges of the longer phrases'
    codes, with the phrases, the words and their counts as packed numbers."""

    def __init__(self, length: int, trie: Trie | None, rest: CodeFilter | None, parts: int):
        self.length, self.trie, self.rest, self.parts = length, trie, rest, parts
        self._clear()

    def _clear(self) -> None:
        self.phrase, self.word, self.held = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)], 0

    def _add(self, tokens: Tokens, at: np.ndarray, phrase: np.ndarray) -> None:
        self.phrase.append(phrase)
        self.word.append(tokens.code[at + self.length])
        self.held += len(at)

    def __call__(self, texts: Texts, rows: pa.RecordBatch) -> dict | None:
        tokens = Tokens(texts, rows.column("lang"))
        others = tokens.left > self.length
        if self.trie is not None:
            at, phrase = self.trie.find(tokens)
            followed = others[at]
            self._add(tokens, at[followed], self.trie.codes[phrase[followed]])
            others[at] = False
        if self.rest is not None:
            at = np.flatnonzero(others)
            phrase = tokens.code[at]
            for i in range(1, self.length):
                phrase = extended(phrase, tokens.code[at + i])
            there = self.rest.holds(phrase)
            self._add(tokens, at[there], phrase[there])
        return self.result() if self.held >= STRETCH else None

    def result(self) -> dict:
        phrase, word, n, code = summed(np.concatenate(self.phrase), np.concatenate(self.word))
        self._clear()
        part = (code >> np.uint64(32)) * np.uint64(self.parts) >> np.uint64(32)
        edges = np.searchsorted(part, np.arange(self.parts + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(edges))
        packed = lambda values: [values[edges[i]:edges[i + 1]].tobytes() for i in used]
        return {"part": used, "phrase": packed(phrase), "word": packed(word), "n": packed(n.astype(np.uint32))}


def extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Codes of phrases with one more word."""
    return mix(phrase + mix(word))


def summed(phrase: np.ndarray, word: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Different pairs of a phrase and the next word, by ascending code: phrase, word, count, code."""
    code = extended(phrase, word)
    order = np.argsort(code)
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
    n = np.diff(np.append(first, len(code))) if n is None else np.add.reduceat(n[order], first) if len(first) else n
    return phrase[order[first]], word[order[first]], n, code[first]


def longer_phrases(texts: DataFrame, make: Callable[[], Followers], parts: int, least: int) -> DataFrame:
    """``(phrase, word, code, n)`` of the phrases with a next word that occur ``least`` times or more."""
    schema = "phrase bigint, word bigint, code bigint, n bigint"
    kind = arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            phrase, word, n = (b"".join(batch.column(c).to_pylist()) for c in ("phrase", "word", "n"))
            held.append((np.frombuffer(phrase, np.uint64), np.frombuffer(word, np.uint64), np.frombuffer(n, np.uint32).astype(np.int64)))
        phrase, word, n, code = summed(*(np.concatenate(column) for column in zip(*held)))
        often = n >= least
        yield pa.RecordBatch.from_arrays([as_arrow(c[often], pa.int64()) for c in (phrase, word, code, n)], schema=kind)

    packed = fold_texts(texts, "text", make, "part int, phrase binary, word binary, n binary")
    return packed.repartitionById(parts, "part").mapInArrow(count, schema)


class Spellings:
    """The text of each of some words, as first met."""

    def __init__(self, wanted: CodeFilter):
        self.wanted, self.texts = wanted, {}

    def __call__(self, texts: Texts, rows: pa.RecordBatch) -> dict | None:
        tokens = Tokens(texts, rows.column("lang"))
        codes, first = np.unique(tokens.code, return_index=True)
        wanted = self.wanted.holds(codes)
        for code, at in zip(codes[wanted].tolist(), first[wanted]):
            if code not in self.texts:
                self.texts[code] = texts.data[tokens.words.start[at]:tokens.words.end[at]].tobytes().lower().decode()
        return self.result() if len(self.texts) >= SPELLINGS else None

    def result(self) -> dict:
        out = {"word": np.array(list(self.texts), dtype=np.uint64), "spelling": list(self.texts.values())}
        self.texts = {}
        return out


def known_phrases(phrases: DataFrame, most: int) -> tuple[Trie | None, CodeFilter | None]:
    """The most frequent phrases, at most ``most``, as a trie, and the others as a bitmap. That may
    also hold rarer phrases, but they can begin no frequent one."""
    sizes = phrases.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    within = np.cumsum(sizes.column("count").to_numpy()) <= most
    in_trie = F.col("n") >= int(sizes.column("n").to_numpy()[within][-1]) if within.any() else F.lit(False)
    top = phrases.where(in_trie).select("words", "code").toArrow().combine_chunks()
    trie = None
    if len(top):
        words = pa.concat_arrays([c.flatten() for c in top.column("words").chunks]).to_numpy().view(np.uint64)
        trie = Trie(words.reshape(len(top), -1), top.column("code").to_numpy().view(np.uint64))
    return trie, None if within.all() else CodeFilter(phrases.where(~in_trie))


def phrase_counts(texts: DataFrame, longest: int = LONGEST, least: int = LEAST,
                  trie_phrases: int = TRIE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``(lang, words, n)`` of all phrases of up to ``longest`` words that occur ``least`` times
    or more, ``words`` being their codes; and ``(lang, total)``, the words of each language.
    ``texts`` has ``text`` and ``lang``, the code of its language."""
    context = texts.sparkSession.sparkContext
    words = stored(fold_texts(texts, "text", WordCounts, "lang bigint, word bigint, n bigint")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    parts = max(context.defaultParallelism, -(-(words.agg(F.sum("n")).first()[0] or 0) // STRETCH))
    phrases = words.where(F.col("n") >= least).select("lang", F.array("word").alias("words"), F.col("word").alias("code"), "n")
    found = [phrases]
    for length in range(1, longest):
        trie, rest = known_phrases(phrases, trie_phrases)
        if trie is None and rest is None:
            break
        known = context.broadcast((trie, rest))
        longer = longer_phrases(texts, lambda: Followers(length, *known.value, parts), parts, least)
        begun = phrases.select("lang", "words", F.col("code").alias("phrase"))
        phrases = stored(longer.join(begun, "phrase").select("lang", F.concat("words", F.array("word")).alias("words"), "code", "n"),
                         "phrase-counts")
        known.unpersist()
        found.append(phrases)
    return reduce(DataFrame.unionByName, found).drop("code"), words.groupBy("lang").agg(F.sum("n").alias("total"))


def weakest_cuts(counts: DataFrame) -> DataFrame:
    """``(lang, words, n, l, r, score)`` of phrases of two words or more: the counts of both
    parts at the cut with the lowest score, the first such."""
    cuts = (counts.where(F.size("words") > 1).select("lang", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .withColumns({"first": F.slice("words", 1, F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
            .join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    exact = cuts.withColumns({"over": whole("n") * whole("n") * F.lit(1_000_000), "under": whole("l") * whole("r")})
    return (exact.withColumn("score", F.expr("over div under")).groupBy("lang", "words", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
            .select("lang", "words", "n", "least.l", "least.r", "least.score"))


def standing_alone(phrases: DataFrame) -> DataFrame:
    """The phrases of which no longer one holds ``HELD_BY_LONGER`` percent or more."""
    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> "
                   "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    held = (phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), F.col("n").alias("longer"))
            .groupBy("words").agg(F.max("longer").alias("longer")))
    return (phrases.join(held, "words", "left")
            .where(F.coalesce(100 * F.col("longer") < HELD_BY_LONGER * F.col("n"), F.lit(True))).drop("longer"))


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST, ranks: int = RANKS,
                 trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``ranks`` best phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``,
    those of its parts, ``l`` and ``r``, the language's words ``n``, and ``score``."""
    named = documents.select("text", F.coalesce("lang", F.lit("und")).alias("name")).withColumn("lang", F.xxhash64("name"))
    texts = named.select("text", "lang")
    counts, totals = phrase_counts(texts, longest, least, trie_phrases)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"))
    top = stored(standing_alone(weakest_cuts(counts)).withColumn("place", F.rank().over(best))
                 .where(F.col("place") <= ranks).drop("place"), "best-phrases")
    wanted = texts.sparkSession.sparkContext.broadcast(CodeFilter(top.select(F.explode("words").alias("code"))))
    spellings = fold_texts(texts, "text", lambda: Spellings(wanted.value), "word bigint, spelling string").dropDuplicates(["word"])
    phrases = (top.select("*", F.posexplode("words").alias("at", "word")).join(spellings, "word")
               .groupBy("lang", "words", F.col("n").alias("a"), "l", "r", "score")
               .agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "spelling")))["spelling"], " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= ranks)
            .join(totals, "lang").join(named.select("lang", "name").distinct(), "lang")
            .select(F.col("name").alias("lang"), "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language of the documents."""
    return collocations(table_of(spark, tables_dir, "documents"))
