"""Vectorised reading of text columns inside Spark tasks.

Operators hand a function to :func:`text_function` (a value per text) or :func:`fold_texts`
(a result per task). It receives slices of about a megabyte of text as :class:`Texts` and
finds words, lines and word sequences with numpy, without a Python loop over words.
Memory follows the slice (or the longest single text), never the partition. Words and
sequences are identified by 64-bit hashes.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.session import prepare
from fareline.tables import remove_own_folder, scratch_path

SLICE_BYTES = 1 << 20
SESSION_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(16 << 20),
    # Stages end in stored tables, so a query's shuffle files are of no use after it.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Bytes that separate words: ASCII blanks, from tab to carriage return and the space.
BLANKS = bytes([*range(0x09, 0x0E), 0x20])
NOT_BLANK = np.isin(np.arange(256), list(BLANKS), invert=True)
# Words of letters and digits: 0-9, a-z and everything beyond ASCII, after lower-casing.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B),
                                        *range(0x80, 0x100)])


def mix(codes: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every bit of a 64-bit code over the whole word."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


@lru_cache(maxsize=4)
def byte_codes(lower: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``lower``, A-Z share the codes of a-z."""
    source = np.arange(1, 257, dtype=np.uint64)
    if lower:
        source[0x41:0x5B] = source[0x61:0x7B]
    return mix(source * np.uint64(0x9E3779B97F4A7C15))


_POWERS: dict[int, np.ndarray] = {}
STEP = 0xD6E8FEB86659FD93
STEP_BACK = pow(STEP, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 4 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:n]


class Words:
    """Words of a slice in order: their code, the text they are in and their byte range."""

    def __init__(self, code: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.code, self.first, self.start, self.end = code, first, start, end
        self.counts = np.diff(first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.code)

    def windows(self, size: int) -> np.ndarray:
        """Positions at which ``size`` consecutive words of one text start."""
        if len(self) < size:
            return np.zeros(0, dtype=np.int64)
        return np.flatnonzero(self.text[:len(self) - size + 1] == self.text[size - 1:])

    def grams(self, size: int | np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Codes of the ``size`` consecutive words at each start, or at the starts ``at``."""
        if self._sums is None:
            self._sums = np.concatenate([np.zeros(1, dtype=np.uint64),
                                         np.cumsum(self.code * powers(STEP, len(self)), dtype=np.uint64)])
        back = powers(STEP_BACK, len(self))
        if at is None:
            n = max(0, len(self) - size + 1)
            return mix((self._sums[size:size + n] - self._sums[:n]) * back[:n])
        return mix((self._sums[at + size] - self._sums[at]) * back[at])


class Texts:
    """Consecutive texts of a column: their bytes and where each begins."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, rows: slice):
        self.data, self.offsets, self.rows = data, offsets, rows
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    def bytes(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a value per byte over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def words(self, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False) -> Words:
        """Maximal runs of ``word_bytes`` within each text."""
        start, end = self.runs(word_bytes)
        return Words(self.hashes(start, end, word_bytes[self.data], lower), np.searchsorted(start, self.offsets),
                     start, end)

    def runs(self, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the maximal runs of an alphabet's bytes, none across two texts."""
        inside = alphabet[self.data]
        edge = self.offsets[1:][self.lengths > 0]
        before = np.empty_like(inside)
        before[:1] = False
        before[1:] = inside[:-1]
        before[edge[edge < len(inside)]] = False
        after = np.empty_like(inside)
        after[-1:] = False
        after[:-1] = inside[1:]
        after[edge - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def hashes(self, start: np.ndarray, end: np.ndarray, inside: np.ndarray | None = None,
               lower: bool = False) -> np.ndarray:
        """Codes of the byte ranges; ranges are ascending and do not overlap."""
        value = byte_codes(lower)[self.data] * powers(STEP, len(self.data))
        if inside is not None and len(start):
            value *= inside
            return mix(np.add.reduceat(value, start) * powers(STEP_BACK, len(self.data))[start])
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(value, dtype=np.uint64)])
        back = np.append(powers(STEP_BACK, len(self.data)), np.uint64(0))
        return mix((total[end] - total[start]) * back[start])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; lines are separated by ``\\n`` alone."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        end = np.sort(np.concatenate([self.offsets[1:], breaks]))
        text = np.repeat(np.arange(len(self)),
                         1 + np.searchsorted(breaks, self.offsets[1:]) - np.searchsorted(breaks, self.offsets[:-1]))
        return start, end, text


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column in slices of at most ``limit`` bytes, or of one longer text; NULL is empty."""
    column = column.cast(pa.string()).fill_null("") if column.null_count else column.cast(pa.string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], slice(at, to))
        at = to


def text_function(function: Callable, schema: str) -> Callable[..., Column]:
    """A column function of a text column: ``function(texts)`` for every slice.

    ``function`` returns the fields of ``schema`` (a struct) by name, one value per text.
    A second column may be given; its values then come as a second argument.
    """
    def apply(text: Column | str, *other: Column | str) -> Column:
        kind = arrow_schema(schema)

        def assemble(text: pa.Array, other: pa.Array | None) -> pa.Array:
            parts: list[list[pa.Array]] = [[pa.array([], type=f.type)] for f in kind]
            for part in slices(text):
                out = function(part) if other is None else function(part, other[part.rows])
                for column, f in zip(parts, kind):
                    column.append(as_arrow(out[f.name], f.type))
            return pa.StructArray.from_arrays([pa.concat_arrays(p) for p in parts], fields=list(kind))

        def one(text: pa.Array) -> pa.Array:
            return assemble(text, None)

        def two(text: pa.Array, other: pa.Array) -> pa.Array:
            return assemble(text, other)

        return F.arrow_udf(two if other else one, f"struct<{schema}>").asNondeterministic()(text, *other)

    return apply


def fold_texts(df: DataFrame, text: str, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Gathers over whole tasks: ``make()`` gives an object called with every slice and its
    rows; its ``result()`` gives the columns of the task's output. A call that returns
    columns has them put out at once, which keeps what a long task gathers bounded."""
    kind = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = make()
        rows = lambda out: pa.RecordBatch.from_arrays([as_arrow(out[f.name], f.type) for f in kind], schema=kind)
        for batch in batches:
            for part in slices(batch.column(text)):
                out = gathered(part, batch.slice(part.rows.start, len(part)))
                if out is not None:
                    yield rows(out)
        yield rows(gathered.result())

    return df.mapInArrow(run, schema)


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, (pa.Array, pa.ChunkedArray)):
        return values.cast(kind)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, type=kind)


def nested(values: np.ndarray, counts: np.ndarray, kind: pa.DataType = pa.int64()) -> pa.Array:
    """A list column whose i-th list takes the next ``counts[i]`` values."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), as_arrow(values, kind))


def arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(T._parse_datatype_string(schema))


def id_share(column: str, parts: int):
    """Remainder of the checksum of an id's text: a stable split of rows into ``parts``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder and read back.

    What follows neither repeats the work nor depends on one executor's disk. The folder
    goes when the process that made it ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    atexit.register(_forget, spark, path)
    return spark.read.parquet(path)


def _forget(spark: SparkSession, path: str) -> None:
    if spark.sparkContext._jsc is not None:
        remove_own_folder(spark, path)


@lru_cache(maxsize=None)
def _archive(application: str) -> str:
    package = Path(__file__).resolve().parents[1]
    return shutil.make_archive(f"{tempfile.mkdtemp(prefix='fareline-package-')}/{package.name}", "zip",
                               package.parent, package.name)


def ship_library(sc: SparkContext) -> None:
    """Sends this package to the executors once, so it needs no installation there."""
    if not any(f.endswith("fareline.zip") for f in sc.listFiles):
        sc.addPyFile(_archive(sc.applicationId))


def table_of(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table of the folder, read in a session that has the settings the jobs need."""
    prepare(spark)
    ship_library(spark.sparkContext)
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
