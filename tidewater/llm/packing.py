"""Pack tokenised documents into training sequences of a fixed length.

Documents become pieces of at most ``LENGTH`` tokens; only longer documents are
cut.  Pieces are packed by bounded-space online best fit: a fixed number of
sequences is open at a time, a piece goes to the open sequence that it fills
best, and when none has room and all places are taken, the fullest one closes.
The open sequences are kept in a bitset by their free space, so both choices
are one bit operation.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import (Block, Words, _lower, _space, _tables, documents, map_blocks, span_names, spans, stored)

LENGTH = 2048
END = 0
OPEN = 1024
# Tokens packed by one task: some 30,000 sequences, so the few that are still
# open at a task's end hardly count.
TASK_TOKENS = 1 << 26
# A worker keeps the ids of so many different words.
KEPT_WORDS = 500_000
BATCH = 2000


_letter = np.zeros(256, bool)
_letter[[*range(65, 91), *range(97, 123)]] = True
# Digits and signs that never share a token with a letter: not the apostrophe, nor the bar of special tokens.
_sign = ~_letter & ~_space & (np.arange(256) < 128)
_sign[[39, 124]] = False
# Parts with one of these are told apart by case.
_cased = np.arange(256) >= 128
_cased[124] = True


def _count(chosen: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many bytes are ``chosen`` in each span."""
    sums = np.append(0, np.cumsum(chosen))
    return sums[ends] - sums[starts]


def parts_of(block: Block) -> tuple[Words, np.ndarray]:
    """The words of a block, cut between letters and signs, and which parts are letters alone."""
    letter, sign = _letter[block.data], _sign[block.data]
    # Accented letters up to U+00FF are two bytes; the signs for times and division are among them.
    lead = np.flatnonzero(block.data[:-1] == 0xC3)
    lead = lead[(block.data[lead + 1] | 0x20) != 0xB7]
    letter[lead] = letter[lead + 1] = True
    starts, ends, _ = spans(~_space[block.data], block.offsets)
    cut = (letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])
    cut[block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))] - 1] = False
    cuts = np.flatnonzero(cut) + 1
    starts, ends = (np.sort(np.append(x, cuts), kind="stable") for x in (starts, ends))
    names = span_names(_tables[0][_lower][block.data], starts, ends)
    cased = np.flatnonzero(_count(_cased[block.data], starts, ends))
    names[cased] = span_names(_tables[0][block.data], starts[cased], ends[cased])
    return Words(starts, ends, np.searchsorted(starts, block.offsets), names), _count(letter, starts, ends) == ends - starts


class WordTokens:
    """Token ids of words, by word name.

    The tokenizer drops white space, ignores case and never joins letters with digits
    or signs, so a text's ids are those of its words' parts in order, and every different
    part is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.names, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def encode(self, texts: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` and how many each has; texts of ``letters`` alone are encoded as one."""
        if letters and texts:
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(texts))
            if len(sizes) == len(texts) and sizes.all():
                return np.array(found.ids, np.uint32), sizes
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum()), sizes

    def __call__(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words of a block, and where each text's ids begin."""
        words, letters = parts_of(block)
        names, example, which = np.unique(words.names, return_index=True, return_inverse=True)
        if len(self.names) > KEPT_WORDS:
            self.clear()
        at = np.searchsorted(self.names, names)
        new = np.ones(len(names), bool)
        inside = at < len(self.names)
        new[inside] = self.names[at[inside]] != names[inside]
        if new.any():
            first, sizes = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
            for kind in (True, False):
                chosen = np.flatnonzero(new & (letters[example] == kind))
                for i in range(0, len(chosen), BATCH):
                    some = chosen[i:i + BATCH]
                    ids, sizes[some] = self.encode([
                        block.data[a:b].tobytes().decode("utf-8", "replace")
                        for a, b in zip(words.starts[example[some]], words.ends[example[some]])], kind)
                    first[some] = len(self.ids) + np.cumsum(sizes[some]) - sizes[some]
                    self.ids = np.concatenate([self.ids, ids])
            self.names = np.insert(self.names, at[new], names[new])
            self.first = np.insert(self.first, at[new], first[new])
            self.sizes = np.insert(self.sizes, at[new], sizes[new])
            at = np.searchsorted(self.names, names)
        sizes, first = self.sizes[at][which], self.first[at][which]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(sizes.sum())], np.append(0, ends)[words.first]


@cache
def word_tokens(path: str) -> WordTokens:
    """The words that a worker knows; it keeps them for its next task."""
    return WordTokens(path)


def document_tokens(block: Block, tokens: WordTokens) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each document, closed by the end id, and their bounds."""
    ids, bounds = tokens(block)
    return np.insert(ids, bounds[1:], END), bounds + np.arange(len(bounds))


def pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """Every document's pieces: key, piece, start, length, ids_crc32 and, if asked for, the ids.

    A null or empty text is one piece that holds the end id alone.
    """
    schema = f"{key} long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(block: Block, tokens: WordTokens) -> dict:
        ids, bounds = document_tokens(block, tokens)
        counts = -(-np.diff(bounds) // LENGTH)
        row = np.repeat(np.arange(len(counts)), counts)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = piece * LENGTH
        first = bounds[:-1][row] + start
        last = np.minimum(first + LENGTH, bounds[1:][row])
        out = {key: block.rows.column(key).take(pa.array(row)), "piece": piece, "start": start, "length": last - first,
               "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(first, last)]}
        if with_ids:
            out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(first, len(ids)), pa.int32()),
                                                  pa.array(ids.astype(np.int32)))
        return out

    return map_blocks(docs, [key, "text"], schema, run, state=lambda: word_tokens(tokenizer))


def best_fit(lengths: Iterable[int], places: int = OPEN, capacity: int = LENGTH) -> Iterator[tuple[int, int]]:
    """The sequence and offset of each piece, in order of arrival."""
    free = 0
    open_by_free: dict[int, list[int]] = {}
    is_open = made = 0
    for length in lengths:
        fits = free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
        elif is_open == places:
            room = (free & -free).bit_length() - 1
        else:
            room = -1
        if room >= 0:
            sequence = open_by_free[room].pop()
            is_open -= 1
            if not open_by_free[room]:
                free ^= 1 << room
        if not fits:
            sequence, room, made = made, capacity, made + 1
        yield sequence, capacity - room
        if room > length:
            free |= 1 << (room - length)
            open_by_free.setdefault(room - length, []).append(sequence)
            is_open += 1


def pack(parts: DataFrame) -> DataFrame:
    """``parts``, pieces with a length, and each one's sequence_id and offset.

    Only numbers and lengths go to the packing tasks.
    """
    parts = stored(parts.withColumn("number", F.monotonically_increasing_id()), "pieces")
    tokens = parts.agg(F.sum("length")).first()[0] or 0
    order = F.xxhash64("number")
    dealt = (parts.select("number", "length").repartition(max(1, -(-tokens // TASK_TOKENS)), order)
             .sortWithinPartitions(order, "number")
             .withColumn("task", F.shiftleft(F.spark_partition_id().cast("long"), 40)))

    def run(batches):
        waiting = []

        def arrivals():
            for batch in batches:
                waiting.append(batch)
                yield from batch.column("length").to_pylist()

        placed = best_fit(arrivals())
        for sequence, offset in placed:
            batch = waiting.pop()
            got = [(sequence, offset)] + [next(placed) for _ in range(len(batch) - 1)]
            sequence_id, at = np.array(got, np.int64).T
            yield pa.RecordBatch.from_pydict({
                "number": batch.column("number"), "sequence_id": sequence_id + batch.column("task").to_numpy(),
                "offset": at})

    places = stored(dealt.mapInArrow(run, "number long, sequence_id long, offset long"), "places")
    return parts.join(places, "number").drop("number")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies; a null or empty text is its end id alone."""
    return pack(pieces(documents(spark, folder), default_tokenizer()))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with their ids and places."""
    return pack(pieces(docs, default_tokenizer(), with_ids=True))
