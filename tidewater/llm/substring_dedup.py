"""Remove long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words.  Every word covered by a window that
also occurs in a document with a smaller id is removed; windows are judged on
the input, not on what is left.

Comparing all windows would shuffle one row a word, so recompression picks a
few of them.  Rounds of run and pair naming replace neighbouring symbols by a
new one (at first a symbol is a word).  The name of a run or pair is a hash of
its parts, so every task gives it the same name without a shuffle, and equal
passages get equal symbols except within ``MARGIN`` words of their ends.  Each
window is represented by its longest inner symbol.  Spark gathers the symbols
globally; only windows whose symbol is shared by another document are then
compared, by 128-bit names of their words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import (Block, Words, documents, free_name, likely, map_blocks, mix, span_names,
                                stored, words_of)

WINDOW = 50
# Longest symbols, in words, after each naming step.  A step can change symbols
# of its input length (pairs) or output length (runs) at the ends of a passage:
# 1 + 2 + 2 + 4 + 4 words in all.
STEPS = (("pair", 2), ("run", 2), ("pair", 4), ("run", 4), ("pair", 8))
MARGIN, LONGEST = 13, 8


def symbols_of(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length in words and name of every symbol after the naming steps."""
    at, name, row = np.arange(len(words.names)), words.names, words.row
    size = np.ones(len(at), np.int64)
    for step, (kind, longest) in enumerate(STEPS):
        salt = np.uint64(0xA24BAED4963EE407 * (step + 1) % (1 << 64))
        if not len(at):
            break
        if kind == "pair":
            left = mix(name ^ salt) >> np.uint64(63) == 1
            joined = np.flatnonzero(left[:-1] & ~left[1:] & (row[:-1] == row[1:])
                                    & (size[:-1] + size[1:] <= longest))
            keep = np.ones(len(at), bool)
            keep[joined + 1] = False
            name, size = name.copy(), size.copy()
            name[joined] = mix(name[joined] * np.uint64(3) + mix(name[joined + 1] + salt))
            size[joined] += size[joined + 1]
        else:
            keep = np.ones(len(at), bool)
            keep[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(keep)
            times = np.diff(np.append(first, len(at)))
            short = (times > 1) & (times * size[first] <= longest)
            keep = np.repeat(~short, times)
            keep[first] = True
            name, size = name.copy(), size.copy()
            name[first[short]] = mix(name[first[short]] * np.uint64(5) + times[short].astype(np.uint64) + salt)
            size[first[short]] *= times[short]
        at, name, row, size = at[keep], name[keep], row[keep], size[keep]
    return at, size, name


def window_symbols(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the name of the symbol that represents it."""
    n = len(words.names)
    left = np.repeat(words.first[1:], words.counts) - np.arange(n)
    starts = np.flatnonzero(left >= WINDOW)
    at, size, name = symbols_of(words)
    best = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    best[at] = ((LONGEST - size).astype(np.uint64) << np.uint64(60)) | (name >> np.uint64(4))
    reach, width = WINDOW - 2 * MARGIN - LONGEST + 1, 1
    while width < reach:
        step = min(width, reach - width)
        best[:n - step] = np.minimum(best[:n - step], best[step:])
        width += step
    return starts, best[starts + MARGIN].view(np.int64)


def distinct_by_row(row: np.ndarray, value: np.ndarray, n_rows: int) -> pa.Array:
    """The distinct values of each row, as lists."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    ends = np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=n_rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value[new]))


def _joined_words(block: Block, row: int) -> bytes:
    return b" ".join(block.data[block.offsets[row]:block.offsets[row + 1]].tobytes().split())


def _summaries(docs: DataFrame, key: str) -> DataFrame:
    def run(block: Block) -> dict:
        words = words_of(block)
        starts, symbol = window_symbols(words)
        return {key: block.rows.column(key), "n_words": words.counts,
                "sha256": [hashlib.sha256(_joined_words(block, r)).hexdigest() for r in range(len(words.counts))],
                "symbols": distinct_by_row(words.row[starts], symbol, len(words.counts))}

    return map_blocks(docs, [key, "text"], f"{key} long, n_words long, sha256 string, symbols array<long>", run)


def _windows(texts: DataFrame, key: str) -> DataFrame:
    """The windows of each text whose symbol is in ``shared``: names and first word."""
    def run(block: Block) -> dict:
        words, again = words_of(block), words_of(block, table=1)
        starts, symbol = window_symbols(words)
        row, shared = words.row[starts], block.rows.column("shared")
        lists = shared.flatten().to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(shared)), shared.value_lengths().to_numpy(zero_copy_only=False))
        tag = np.uint64(0x9E3779B97F4A7C15)
        pairs = lists.view(np.uint64) + owner.astype(np.uint64) * tag
        hit = np.isin(symbol.view(np.uint64) + row.astype(np.uint64) * tag, pairs)
        starts, row = starts[hit], row[hit]
        ids = block.rows.column(key).to_numpy(zero_copy_only=False)
        return {"a": span_names(words.names, starts, starts + WINDOW).view(np.int64),
                "b": span_names(again.names, starts, starts + WINDOW).view(np.int64),
                key: ids[row], "at": (starts - words.first[row])}

    return map_blocks(texts, [key, "text", "shared"], f"a long, b long, {key} long, at int", run)


def repeated_words(docs: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """What to remove from each document.

    Returns the summaries (key, n_words, sha256 of the words joined by one
    space, whether the whole text repeats an earlier one) and, for the other
    documents that lose words, the first words of their repeated windows.
    Documents without an id are never removed from, nor do they remove from
    others.  Rows that share an id count as one document.
    """
    rows = stored(_summaries(docs, key), "passages")
    whole = rows.where(f"n_words >= {WINDOW}").groupBy("sha256").agg(F.min(key).alias("owner"))
    rows = stored(rows.join(stored(whole, "owners"), "sha256", "left")
                  .withColumn("whole", F.coalesce(F.col(key) > F.col("owner"), F.lit(False))).drop("owner"), "rows")
    held = rows.where(~F.col("whole") & F.col(key).isNotNull()).select(key, F.explode("symbols").alias("symbol"))
    shared = stored(held.groupBy("symbol").agg(F.min(key).alias("low"), F.max(key).alias("high"))
                    .where("low < high").select("symbol"), "shared-symbols")
    lists = held.join(shared, "symbol").groupBy(key).agg(F.collect_set("symbol").alias("shared"))
    lists = stored(lists, "shared-by-document")
    windows = stored(_windows(likely(docs.select(key, "text"), key, lists).join(lists, key), key), "windows")
    first = windows.groupBy("a", "b").agg(F.min(key).alias("low"), F.max(key).alias("high")).where("low < high")
    repeats = (windows.join(first.select("a", "b", "low"), ["a", "b"]).where(F.col(key) > F.col("low"))
               .groupBy(key).agg(F.collect_set("at").alias("windows")))
    return rows.drop("symbols"), stored(repeats, "repeated-windows")


def _cut(block: Block) -> tuple[list[str], np.ndarray]:
    """Each text without the words that its windows cover, and how many those are."""
    words = words_of(block)
    texts, removed = [], []
    for r, windows in enumerate(block.rows.column("windows")):
        first, n = words.first[r], words.first[r + 1] - words.first[r]
        edge = np.zeros(n + 1, np.int64)
        at = np.asarray(windows.as_py() or [], np.int64)
        at = at[at + WINDOW <= n]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + WINDOW, -1)
        gone = np.cumsum(edge[:-1]) > 0
        text = block.data[block.offsets[r]:block.offsets[r + 1]]
        begin = words.starts[first:first + n] - block.offsets[r]
        keep = np.repeat(~gone, np.diff(np.append(begin, len(text))))
        keep = np.concatenate([np.ones(len(text) - len(keep), bool), keep])
        texts.append(text[keep].tobytes().decode("utf-8", "replace"))
        removed.append(int(gone.sum()))
    return texts, np.array(removed, np.int64)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and the digest of the kept words of every document.

    A null or empty text has no words and loses none.
    """
    docs = documents(spark, folder)
    rows, repeats = repeated_words(docs)

    def run(block: Block) -> dict:
        texts, removed = _cut(block)
        return {"doc_id": block.rows.column("doc_id"), "n_cut": removed,
                "sha256": [hashlib.sha256(_joined_words(block, r)).hexdigest() for r in range(len(texts))],
                "cut_sha256": [hashlib.sha256(b" ".join(t.encode().split())).hexdigest() for t in texts]}

    cut = map_blocks(likely(docs.select("doc_id", "text"), "doc_id", repeats).join(repeats, "doc_id"), ["doc_id", "text", "windows"],
                     "doc_id long, n_cut long, sha256 string, cut_sha256 string", run)
    return rows.join(cut.dropDuplicates(["doc_id", "sha256"]), ["doc_id", "sha256"], "left").select(
        "doc_id", "n_words", F.when(F.col("whole"), F.col("n_words")).otherwise(F.coalesce("n_cut", F.lit(0)))
        .alias("n_removed"),
        F.when(F.col("whole"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("cut_sha256", "sha256"))
        .alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out; a document that had nothing else is dropped.

    Other columns stay, but for ``n_chars``, which follows the new text.
    """
    key, windows = free_name(docs, "row"), free_name(docs, "windows")
    cut_row, cut_text = free_name(docs, "cut_row"), free_name(docs, "cut_text")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "rows")
    summaries, repeats = repeated_words(rows.select(key, "text"), key)
    what = summaries.select(key, "whole").join(repeats.withColumnRenamed("windows", windows), key, "left")
    what = stored(what.where(F.col("whole") | F.col(windows).isNotNull()), "cuts")
    partly = what.where(~F.col("whole"))
    changed = likely(rows.select(key, "text"), key, partly).join(partly, key).select(key, "text", F.col(windows).alias("windows"))
    cut = map_blocks(changed, [key, "text", "windows"], f"{key} long, new_text string",
                     lambda block: {key: block.rows.column(key), "new_text": _cut(block)[0]})
    cut = cut.select(F.col(key).alias(cut_row), F.col("new_text").alias(cut_text))
    new = rows.join(what.where("whole").select(key), key, "left_anti").join(
        cut, F.col(key) == F.col(cut_row), "left")
    text = F.when(F.col(cut_row).isNull(), F.col("text")).otherwise(F.col(cut_text))
    new = new.withColumn("text", text).where(F.col(cut_row).isNull() | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col(cut_row).isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return new.select(*[F.col(f"`{c}`") for c in docs.columns])
