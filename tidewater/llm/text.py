"""Shared text handling: words and their 64-bit names, straight from Arrow buffers.

A word is a run of characters other than the space and the control characters
9 to 13.  Words and lines are named by polynomial hashes of their UTF-8 bytes,
computed over a whole block of documents with array arithmetic, so no Python
object is made per word.  Two different words share a name with a chance of
about 2**-62 per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewater.session import fresh_work_dir

# Documents are handled in blocks of about this many bytes, which bounds a
# task's memory; a longer document is a block of its own.
BLOCK_BYTES = 1 << 18
# Texts are long, so a session that has no setting of its own hands them to
# Python in smaller batches than Spark's default.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_space = np.zeros(256, bool)
_space[[32, *range(9, 14)]] = True
_lower = np.arange(256)
_lower[65:91] += 32
_tables = [np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
           for seed in (20, 21)]
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 2), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if n <= 4 * BLOCK_BYTES:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_names(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A name for each span of ``values``; equal spans have equal names anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    shift = powers(INVERSE, len(values) + 1)[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64) * BASE)


@dataclass
class Block:
    """Some rows, their text bytes and where each row's text starts and ends."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def text(self, row: int) -> str:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes().decode("utf-8", "replace")


@dataclass
class Words:
    """Byte bounds and names of a block's words; row r has words first[r] to first[r + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    names: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Block]:
    """Cut Arrow batches into blocks; a null text is empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        if not len(texts):
            continue
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = int(np.searchsorted(bounds, bounds[at] + BLOCK_BYTES, "right")) - 1
            to = min(max(to, at + 1), len(texts))
            yield Block(batch.slice(at, to - at), data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
            at = to


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross rows: starts, ends, first run of each row."""
    n = len(inside)
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < n)])
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def words_of(block: Block, lower: bool = False, table: int = 0, split: np.ndarray = _space) -> Words:
    """The words of a block; ``lower`` ignores the case of A to Z, ``split`` tells which bytes lie between words."""
    starts, ends, first = spans(~split[block.data], block.offsets)
    letters = _tables[table][_lower] if lower else _tables[table]
    return Words(starts, ends, first, span_names(letters[block.data], starts, ends))


def per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def runs_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every run of ``size`` words within one row."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.names))
    at = np.flatnonzero(left >= size)
    return at, span_names(words.names, at, at + size)


def map_blocks(docs: DataFrame, columns: list[str], schema: str | StructType,
               function: Callable[..., dict | None], state: Callable[[], object] | None = None) -> DataFrame:
    """Apply ``function`` to blocks of the chosen columns; it returns output columns by name.

    ``state`` makes something that a task's calls share, as their second argument;
    it is let go when the task ends.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def run(batches):
        shared = () if state is None else (state(),)
        for block in text_blocks(batches):
            out = function(block, *shared)
            if out is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], f.type) if not isinstance(out[f.name], pa.Array)
                     else out[f.name].cast(f.type) for f in arrow], schema=arrow)

    return docs.select(*columns).mapInArrow(run, schema)


# Shuffle files are removed as soon as the query that wrote them ends.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The table cuts the lineage, so a lost executor repeats one step at most,
    and its known size lets the planner choose joins by bytes.  The shuffle files
    behind it are not needed any more and leave the disk at once.
    """
    path = fresh_work_dir(df.sparkSession, name)
    if _lists:
        _lists[-1].append(path)
    settings = df.sparkSession.conf
    before = settings.get(CLEANUP_SETTING)
    settings.set(CLEANUP_SETTING, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        settings.set(CLEANUP_SETTING, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_lists: list[list[str]] = []


@contextmanager
def listing_tables(paths: list[str]) -> Iterator[None]:
    """Meanwhile, ``stored`` adds the tables that it writes to ``paths``."""
    _lists.append(paths)
    try:
        yield
    finally:
        _lists.pop()


def remove_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove tables that ``listing_tables`` has listed, and empty the list.

    Results that still read them must have been written elsewhere.
    """
    jvm = spark.sparkContext._jvm
    while paths:
        path = jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended while a column is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


# Words of a bitmap that goes to every task: 8 MB.
FILTER_WORDS = 1 << 20


def bitmap_of(chosen: DataFrame, name: Column) -> np.ndarray:
    """A bitmap of fixed size of 64-bit names with well-spread bits."""
    words = (chosen.select(name.alias("h")).groupBy(F.shiftrightunsigned("h", 44).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(h & 63 as int))")).alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_WORDS, np.uint64)
    bitmap[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Which names may be in the bitmap; one that is not there was surely not chosen."""
    return ((bitmap[names >> np.uint64(44)] >> (names & np.uint64(63))) & np.uint64(1)).astype(bool)


def likely(docs: DataFrame, column: str, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may match ``chosen`` on ``column``, to be joined afterwards.

    A bitmap holds the hashes of the chosen values; rows that miss it surely have
    no match, and so need not be shuffled.  However many values are chosen, no
    match is lost.
    """
    key = F.xxhash64(column)
    bitmap = bitmap_of(chosen, key)
    name = free_name(docs, "hash")
    keyed = docs.withColumn(name, key)

    def run(batches):
        for batch in batches:
            hit = in_bitmap(bitmap, batch.column(name).to_numpy(zero_copy_only=False).view(np.uint64))
            yield batch.filter(pa.array(hit))

    return keyed.mapInArrow(run, keyed.schema).drop(name)
