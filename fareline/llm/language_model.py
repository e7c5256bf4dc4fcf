"""Language-model scores of texts: a Katz backoff model over words.

All words and all pairs of neighbouring words of the corpus are counted. Counts up to
``RELIABLE`` get Good-Turing discounts. What the discounts free after a word goes to the
words never seen there, in proportion to their own probabilities, and what they free
among single words goes to unknown ones; probabilities after each word sum to exactly one.

The model is two stored tables that grow with the corpus: words with their probability
and backoff weight, and pairs with their ``gain``, the log-probability beyond backing off.
Pairs move twice to be learnt: grouped by their second word, which gives its count, and by
their first, which gives its backoff weight. They move as few large rows, each with many pairs
as binary columns, since single rows would cost more than the counting. A text's score is the backed-off score of its
words plus the gains of its pairs. Words and pairs above a ``SHARE`` of all tokens go to every
task: there can be at most one by the share of them, whatever the corpus, and no key left for
the look-ups is frequent. Pairs are learnt and looked up in ``SLICES`` by their codes, so only
a part of them is on its way at a time.

A text is its words (separated by ASCII blanks, A-Z in lower case) and one end. NULL and
empty texts are an end alone. Without any text to learn from every token is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.texts import (Texts, Words, arrow_schema, as_arrow, fold_texts, id_share, nested, stored, table_of,
                                text_function)
from fareline.tables import staged_copy

RELIABLE = 5
SHARE = 1e-6
SLICES = 4
ROWS_AT_ONCE = 2_000_000
STRETCH = 4_000_000
BATCH_BYTES = 8 << 20
BOUNDARY = np.uint64(0x5851F42D4C957F2D)
ADDED = 0.1


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text and its end, what stands before each, and where each text begins."""
    token = np.insert(words.code, words.first[1:], BOUNDARY)
    before = np.concatenate([[BOUNDARY], token[:-1]]).astype(np.uint64)
    return token, before, words.first + np.arange(len(words.first))


def pair_codes(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One code per pair."""
    return (before << np.uint64(1)) ^ token


def dealt(by: np.ndarray, parts: int, **columns: np.ndarray) -> dict:
    """Values dealt to ``parts`` by the codes in ``by``: one row per part, with all its values of a
    column, in their order, as the bytes of one binary value. Spark so moves few large rows."""
    part = (by.view(np.uint64) % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))])
    filled = np.flatnonzero(np.diff(ends))
    ends = np.append(ends[filled], len(by))
    return {"part": filled} | {name: as_binary(values[order], ends) for name, values in columns.items()}


def as_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary values that hold the 8-byte numbers between neighbouring ``ends``."""
    offsets = pa.py_buffer((8 * ends).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values)])


def numbers(column: pa.Array) -> np.ndarray:
    """The numbers in all values of a binary column; NULL holds none."""
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, dtype=np.int32)[[column.offset, column.offset + len(column)]] if len(column) else (0, 0)
    return np.frombuffer(data, dtype=np.int64, count=(end - start) // 8, offset=start) if end > start else np.zeros(0, dtype=np.int64)


def groups(key: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    return np.flatnonzero(new)


def distinct_pairs(before: np.ndarray, token: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once with its summed count, ordered by second word."""
    code = pair_codes(before.view(np.uint64), token.view(np.uint64))
    order = np.argsort(code)
    at = groups(code[order])
    n, pair = np.add.reduceat(n[order], at), order[at]
    by_word = np.argsort(token[pair])
    pair = pair[by_word]
    return before[pair], token[pair], n[by_word]


class PairCounts:
    """Counts of all pairs in stretches of text, which bounds what a task holds."""

    def __init__(self, parts: int):
        self.parts, self.token, self.before = parts, [], []

    def __call__(self, texts: Texts, rows) -> dict | None:
        token, before, _ = tokens(texts.words(lower=True))
        self.token.append(token)
        self.before.append(before)
        return self.result() if sum(map(len, self.token)) >= STRETCH else None

    def result(self) -> dict:
        none = np.zeros(0, dtype=np.uint64)
        token, before = np.concatenate([none, *self.token]), np.concatenate([none, *self.before])
        self.token, self.before = [], []
        before, token, n = distinct_pairs(before, token, np.ones(len(token), dtype=np.int64))
        return dealt(token, self.parts, before=before, token=token, n=n)


def found(known: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sorted ``known`` ones, or -1."""
    if not len(known):
        return np.full(len(codes), -1)
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    return np.where(known[place] == codes, place, -1)


def discounts(of_counts: list[int]) -> list[float]:
    """Good-Turing factor of each count from 1 to ``RELIABLE``, and 1 for all above, given how
    many items have each count from 0 on. Factors out of order, as in tiny corpora, give way
    to a half off each count."""
    n, r = np.array(of_counts, dtype=float), np.arange(1, RELIABLE + 1)
    with np.errstate(all="ignore"):
        rest = (RELIABLE + 1) * n[-1] / n[1]
        factor = ((r + 1) * n[2:] / (r * n[1:-1]) - rest) / (1 - rest)
    if not np.all((factor > 0) & (factor < 1)):
        factor = 1 - 0.5 / r
    return [*factor.tolist(), 1.0]


def count_totals(counts: DataFrame) -> tuple[int, int, list[int]]:
    """Sum of ``n``, number of rows, and how many rows have each count up to ``RELIABLE`` + 1."""
    rare = [F.count(F.when(F.col("n") == r, 1)) for r in range(RELIABLE + 2)]
    total, kinds, *of_counts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *rare).first()
    return total, kinds, of_counts


def discounted(n: np.ndarray, factors: list[float]) -> np.ndarray:
    """Counts after their discount."""
    return n * np.array([0.0, *factors])[np.minimum(n, RELIABLE + 1)]


def batches_of(out: dict, kind: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The columns of ``out`` in batches of bounded size; those it lacks are NULL."""
    n = len(next(iter(out.values())))
    rows = pa.RecordBatch.from_arrays([as_arrow(out[f.name], f.type) if f.name in out else pa.nulls(n, f.type) for f in kind], schema=kind)
    step = max(1, n * BATCH_BYTES // max(1, rows.nbytes))
    return (rows.slice(at, step) for at in range(0, n, step))


def by_part(rows: DataFrame, parts: int, function: Callable, schema: str) -> DataFrame:
    """``function`` of the numbers in all binary columns of each part; it gives dicts of columns."""
    kind = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if gathered := [[numbers(c) for c in batch.columns if c.type == pa.binary()] for batch in batches]:
            for out in function(*map(np.concatenate, zip(*gathered))):
                yield from batches_of(out, kind)

    return rows.repartitionById(parts, F.col("part")).mapInArrow(run, schema)


def each_batch(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``function`` of the numbers in each batch of binary columns; it gives a dict of columns."""
    kind = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from batches_of(function(*map(numbers, batch.columns)), kind)

    return rows.mapInArrow(run, schema)


def parts_for(spark: SparkSession, n_rows: int) -> int:
    """Parts of about ``ROWS_AT_ONCE`` rows at most, and three or more for each core."""
    return max(3 * spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_AT_ONCE))


def pairs_by_word(parts: int) -> Callable:
    """Function of pairs with equal second words: their whole counts with those of the second
    words, dealt by first word; then the words and how many pairs have each low count."""
    def of(before: np.ndarray, token: np.ndarray, n: np.ndarray) -> Iterator[dict]:
        before, token, n = distinct_pairs(before, token, n)
        at = groups(token)
        word_n = np.add.reduceat(n, at)
        yield dealt(before, parts, before=before, token=token, n=n, word_n=np.repeat(word_n, np.diff(np.append(at, len(token)))))
        whole = np.array([0, len(at)])
        low = np.bincount(n[n <= RELIABLE + 1], minlength=RELIABLE + 2)
        yield {"word": as_binary(token[at], whole), "n": as_binary(word_n, whole), "of_counts": nested(low, [len(low)])}

    return of


def gains(pair_factors: list[float], word_factors: list[float], scale: float) -> Callable:
    """Function of pairs with equal first words: their gains, dealt to ``SLICES`` by code; then
    the first words with their backoff weights."""
    def of(before: np.ndarray, token: np.ndarray, n: np.ndarray, word_n: np.ndarray) -> Iterator[dict]:
        order = np.argsort(before)
        before, token, n, word_n = before[order], token[order], n[order], word_n[order]
        at = groups(before)
        single, held = discounted(word_n, word_factors) / scale, discounted(n, pair_factors)
        # One more where all successors are frequent keeps a share for words never seen there.
        size = np.add.reduceat(n, at) + (np.minimum.reduceat(n, at) > RELIABLE)
        backoff = np.log10((1 - np.add.reduceat(held, at) / size) / (1 - np.add.reduceat(single, at)))
        code = pair_codes(before.view(np.uint64), token.view(np.uint64))
        gain = np.log10(held / single) - np.repeat(np.log10(size) + backoff, np.diff(np.append(at, len(before))))
        yield dealt(code, SLICES, code=code, n=n, gain=gain)
        whole = np.array([0, len(at)])
        yield {"word": as_binary(before[at], whole), "backoff": as_binary(backoff, whole)}

    return of


@dataclass
class KatzModel:
    """``words``: token, n, single, backoff; ``dealt_pairs``: code, n and gain of many pairs a row.
    ``unknown`` is the probability of all unknown words together."""
    words: DataFrame
    dealt_pairs: DataFrame
    total: int
    kinds: int
    unknown: float
    share: float

    @property
    def pairs(self) -> DataFrame:
        """Rows of code, n and gain."""
        return self.pairs_from(0)

    def pairs_from(self, least: float) -> DataFrame:
        """The pairs that occur ``least`` times or more."""
        def frequent(code: np.ndarray, n: np.ndarray, gain: np.ndarray) -> dict:
            often = n >= least
            return {"code": code[often], "n": n[often], "gain": gain.view(np.float64)[often]}

        return each_batch(self.dealt_pairs.select("code", "n", "gain"), frequent, "code bigint, n bigint, gain double")

    def often(self) -> float:
        """The count from which on words and pairs go to every task."""
        return max(1.0, self.share * self.total)

    def base(self, count: Column) -> Column:
        return F.log10((count + F.lit(ADDED)) / F.lit(self.total + ADDED * (self.kinds + 1)))


def learn(texts: DataFrame, share: float = SHARE) -> KatzModel:
    """The model of all ``texts``."""
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, in_slice = (parts_for(texts.sparkSession, size // 5 // slices) for slices in (1, SLICES))
    counted = fold_texts(texts.select("text"), "text", lambda: PairCounts(parts), "part int, before binary, token binary, n binary")
    by_word = by_part(counted, parts, pairs_by_word(SLICES * in_slice),
                      "part int, before binary, token binary, n binary, word_n binary, word binary, of_counts array<bigint>")
    with staged_copy(by_word, "pair-counts") as counts:
        words = stored(each_batch(counts.where("word IS NOT NULL").select("word", "n"), lambda word, n: {"token": word, "n": n},
                                  "token bigint, n bigint"), "word-counts")
        total, kinds, of_counts = count_totals(words)
        factors = discounts(of_counts)
        freed = sum(n * r * (1 - factors[r - 1]) for r, n in enumerate(of_counts[1:-1], 1))
        # One more token keeps a share for unknown words even where no word is rare.
        scale = float(total + (0 if freed else 1))
        of_pairs = counts.agg(*(F.coalesce(F.sum(F.col("of_counts")[r]), F.lit(0)) for r in range(RELIABLE + 2))).first()
        learnt = [stored(by_part(counts.where(F.col("part") % SLICES == i).select(
            F.expr(f"CAST(part DIV {SLICES} AS int)").alias("part"), "before", "token", "n", "word_n"), in_slice,
            gains(discounts(list(of_pairs)), factors, scale), "part int, code binary, n binary, gain binary, word binary, backoff binary"),
            "pairs") for i in range(SLICES)]
    pairs = reduce(DataFrame.unionByName, learnt)
    backoffs = each_batch(pairs.where("word IS NOT NULL").select("word", "backoff"),
                          lambda word, backoff: {"token": word, "backoff": backoff.view(np.float64)}, "token bigint, backoff double")
    held = F.element_at(F.array(*map(F.lit, factors)), F.least("n", F.lit(RELIABLE + 1)).cast("int")) * F.col("n")
    words = words.join(backoffs, "token")
    return KatzModel(stored(words.withColumn("single", F.log10(held / F.lit(scale))), "words"),
                     pairs.where("part IS NOT NULL").select("part", "code", "n", "gain"), total, kinds, (freed or 1) / scale, share)


class Frequent:
    """The frequent words and pairs of a model, as sorted codes with their values."""

    def __init__(self, model: KatzModel):
        words = model.words.where(F.col("n") >= model.often()).select(
            "token", model.base(F.col("n")).alias("base"), (F.col("single") + F.col("backoff")).alias("alone")).toPandas()
        pairs = model.pairs_from(model.often()).select("code", "gain").toPandas()
        code = lambda column: column.to_numpy(dtype=np.int64).view(np.uint64)
        self.words, self.base, self.alone = self._sorted(code(words["token"]), words["base"], words["alone"])
        self.pairs, self.gain = self._sorted(code(pairs["code"]), pairs["gain"])

    @staticmethod
    def _sorted(codes: np.ndarray, *values) -> list[np.ndarray]:
        # A last value of 0 answers for what is not found, at place -1.
        order = np.argsort(codes)
        return [codes[order], *(np.append(v.to_numpy(dtype=float)[order], 0.0) for v in values)]


def text_scores(shared: Broadcast) -> Callable:
    """Column function of a text: its token counts and the scores of what is frequent, with the
    codes of the ``rare`` words and the number of rare pairs."""

    def score(texts: Texts) -> dict:
        often = shared.value
        token, before, first = tokens(texts.words(lower=True))
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        word, pair = found(often.words, token), found(often.pairs, pair_codes(before, token))
        gathered = lambda values: np.bincount(text, values, len(texts))
        return {"n_tokens": np.diff(first), "n_known": gathered(word >= 0).astype(np.int64),
                "base_score": gathered(often.base[word]), "score": gathered(often.alone[word] + often.gain[pair]),
                "rare_pairs": gathered(pair < 0).astype(np.int64),
                "rare": nested(token[word < 0], np.bincount(text[word < 0], minlength=len(texts)))}

    return text_function(score, "n_tokens bigint, n_known bigint, base_score double, score double, "
                                "rare_pairs bigint, rare array<bigint>")


class RarePairs:
    """Codes of one slice of the texts' pairs, without the frequent ones, with the texts' keys."""

    def __init__(self, often: Frequent, piece: int, parts: int):
        self.often, self.piece, self.parts = often, np.uint64(piece), parts
        self.code, self.key = [], []

    def __call__(self, texts: Texts, rows: pa.RecordBatch) -> dict | None:
        token, before, first = tokens(texts.words(lower=True))
        code = pair_codes(before, token)
        chosen = np.flatnonzero(code % np.uint64(SLICES) == self.piece)
        chosen = chosen[found(self.often.pairs, code[chosen]) < 0]
        self.code.append(code[chosen])
        self.key.append(rows.column("key").to_numpy()[np.searchsorted(first, chosen, side="right") - 1])
        return self.result() if sum(map(len, self.code)) >= STRETCH else None

    def result(self) -> dict:
        code = np.concatenate([np.zeros(0, dtype=np.uint64), *self.code])
        key = np.concatenate([np.zeros(0, dtype=np.int64), *self.key])
        self.code, self.key = [], []
        return dealt(code // np.uint64(SLICES), self.parts, text_code=code, key=key)


def gains_by_text(parts: int) -> Callable:
    """Function of known pairs and of texts' pairs: sums of the gains of each text's, dealt by text."""
    def of(code: np.ndarray, gain: np.ndarray, text_code: np.ndarray, key: np.ndarray) -> Iterator[dict]:
        order = np.argsort(code)
        place = found(code[order], text_code)
        # The pairs of a text stand together.
        at = groups(key)
        sums = np.add.reduceat(np.append(gain.view(np.float64)[order], 0.0)[place], at)
        yield dealt(key[at], parts, key=key[at], gain=sums, n=np.diff(np.append(at, len(key))))

    return of


def text_sums(key: np.ndarray, gain: np.ndarray, n: np.ndarray) -> Iterator[dict]:
    keys, text = np.unique(key, return_inverse=True)
    yield {"key": keys, "gain": np.bincount(text, gain.view(np.float64), len(keys)), "n": np.bincount(text, n, len(keys)).astype(np.int64)}


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """The documents' ``doc_id`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(Frequent(model))
    scores = text_scores(shared)
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    scored = stored(keyed.select("doc_id", "key", scores("text").alias("m")).select("doc_id", "key", "m.*"), "text-scores")
    alone = F.coalesce(F.col("single") + F.col("backoff"), F.lit(float(np.log10(model.unknown))))
    words = (scored.dropDuplicates(["key"]).select("key", F.explode("rare").alias("token"))
             .join(model.words, "token", "left").groupBy("key")
             .agg(F.count("n").alias("known"), F.sum(model.base(F.coalesce("n", F.lit(0)))).alias("base"), F.sum(alone).alias("alone")))
    n_rows = scored.agg(F.coalesce(F.sum("rare_pairs"), F.lit(0))).first()[0] + model.total
    parts = parts_for(documents.sparkSession, n_rows // SLICES)

    def known(code: np.ndarray, gain: np.ndarray) -> dict:
        return dealt(code.view(np.uint64) // np.uint64(SLICES), parts, code=code, gain=gain)

    sums = []
    for piece in range(SLICES):
        rare = fold_texts(keyed.select("key", "text"), "text", lambda: RarePairs(shared.value, piece, parts),
                          "part int, text_code binary, key binary")
        pairs = each_batch(model.dealt_pairs.where(F.col("part") == piece).select("code", "gain"), known, "part int, code binary, gain binary")
        by_text = by_part(pairs.unionByName(rare, allowMissingColumns=True), parts, gains_by_text(parts), "part int, key binary, gain binary, n binary")
        sums.append(stored(by_part(by_text, parts, text_sums, "key bigint, gain double, n bigint"), "pair-gains"))
    # Repeated rows share a key, so the mean over its pairs counts, not their sum.
    pairs = reduce(DataFrame.unionByName, sums).groupBy("key").agg((F.sum("gain") / F.sum("n")).alias("gain"))
    or_none = lambda column: F.coalesce(column, F.lit(0))
    return scored.join(words, "key", "left").join(pairs, "key", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + or_none("known")).alias("n_known"),
        (F.col("base_score") + or_none("base")).alias("base_score"),
        (F.col("score") + or_none("alone") + F.col("rare_pairs") * or_none("gain")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under the model of nine tenths of them."""
    documents = table_of(spark, tables_dir, "documents")
    held_out = id_share("doc_id", 10) == 0
    model = learn(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
