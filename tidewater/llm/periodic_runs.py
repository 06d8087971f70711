"""Find stretches of text that repeat one short passage over and over.

A run is a stretch of words with a smallest period q (words q apart are the
same) of at least ``REPEATS`` periods and ``LEAST`` words, which no neighbouring
word extends.  Such loops come from broken page scrapes and from models that
got stuck; one round of each is enough to keep.

Runs are found on diagonals: a run of period q is a pair of overlapping stretches
that lie q words apart.

1. Periods are handled in scales.  All runs of a scale overlap themselves by at
   least k words, where k is no smaller than any period of the scale, so each
   holds a pair of equal k-grams exactly one period apart, with no equal k-gram
   between them.
2. The k-grams of each text are indexed, and every pair of successive
   occurrences is a seed on the diagonal of its distance.  There is at most one
   seed a word and scale, however often a word repeats.
3. Seeds are visited by diagonal and position.  A seed within what its diagonal
   covers already only pushes the covered end; any other one begins a new
   stretch.  A stretch as long as a run has to be is one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text import Block, Words, map_blocks, span_names, words_of

# A run has so many words and repeats its period so often, at least.
LEAST = 6
REPEATS = 4


def least_length(period):
    """The length from which a stretch of this period is a run."""
    return np.maximum(LEAST, REPEATS * period)


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (counted over the block), length and period of every run, in order of both."""
    row, counts = words.row, words.counts
    left = np.repeat(words.first[1:], counts) - np.arange(len(row))
    found, shortest = [], 1
    while True:
        # What the run of the shortest period overlaps itself by, at least.
        overlap = int(least_length(shortest)) - shortest
        at = np.flatnonzero((left >= overlap) & (counts[row] >= least_length(shortest)))
        if not len(at):
            break
        grams = span_names(words.names, at, at + overlap) + row[at].astype(np.uint64) * np.uint64(0xA24BAED4963EE407)
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        seed, lag = at[order[again]], at[order[again + 1]] - at[order[again]]
        wanted = (lag >= shortest) & (lag <= overlap)
        seed, lag = seed[wanted], lag[wanted]
        order = np.lexsort((seed, lag))
        seed, lag = seed[order], lag[order]
        covered = seed + overlap
        begins = np.ones(len(seed), bool)
        begins[1:] = (lag[1:] != lag[:-1]) | (covered[1:] > covered[:-1] + 1)
        first = np.flatnonzero(begins)
        start, period = seed[first], lag[first]
        length = covered[np.append(first, len(seed))[1:] - 1] + period - start if len(first) else start
        long = length >= least_length(period)
        found.append((start[long], length[long], period[long]))
        shortest = overlap + 1
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def kept_words(block: Block, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    held = np.flatnonzero(keep)
    row = words.row[held]
    followed = held[:-1][row[1:] == row[:-1]]
    edge = np.zeros(len(block.data) + 1, np.int8)
    edge[words.starts[held]] = 1
    np.subtract.at(edge, words.ends[held], 1)
    taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    taken[words.ends[followed]] = True
    data = block.data.copy()
    data[words.ends[followed]] = 32
    bounds = np.append(0, np.cumsum(taken))[block.offsets]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(data[taken]))


def periodic_runs(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, n_words, runs, collapsed)`` for every row; ``key`` is a long column.

    ``runs`` lists (start, length, period) in words, by start and period.
    ``collapsed`` is the text without what its runs repeat: a word stays unless
    some run holds it beyond that run's first period.  Kept words are joined by
    one space.  A null or empty text has no words, no runs and an empty
    ``collapsed``; rows that share a key each give their own row.
    """
    def run(block: Block) -> dict:
        words = words_of(block)
        start, length, period = find_runs(words)
        edge = np.zeros(len(words.names) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        row = words.row[start]
        values = pa.StructArray.from_arrays(
            [pa.array(start - words.first[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        bounds = np.searchsorted(row, np.arange(len(block.rows) + 1))
        return {key: block.rows.column(key), "n_words": words.counts,
                "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                "collapsed": kept_words(block, words, np.cumsum(edge[:-1]) == 0)}

    return map_blocks(docs, [key, "text"],
                      f"{key} long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                      "collapsed string", run)


def run_report(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """For every row: how many runs its text has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one of the shorter period.
    ``exponent_milli`` is the run's length in thousandths of its period.  The
    columns of the longest run are null if there is none.
    """
    longest = F.expr("try_element_at(array_sort(runs, (a, b) -> case when a.length != b.length then "
                     "cast(sign(b.length - a.length) as int) when a.start != b.start then "
                     "cast(sign(a.start - b.start) as int) else cast(sign(a.period - b.period) as int) end), 1)")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return periodic_runs(docs, key).withColumn("longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")
