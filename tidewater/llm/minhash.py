"""Near-duplicate groups by min-max hashing.

Two documents link when their sets of distinct word n-grams (A to Z in lower
case) have a Jaccard index of at least ``percent`` / 100.  A group is a connected
component of links.

1. Each of ``PERMUTATIONS`` hash functions permutes the 64-bit names of n-grams.
   A set's signature keeps both the smallest and the largest value under each
   one.  Two sets agree on either with a probability equal to their Jaccard
   index, so one evaluation gives two independent tries.
2. ``ROWS`` signature values make a band.  Sets that agree on a whole band are
   candidates; candidates of candidates make a cluster.  Linked sets of an index
   of 0.8 miss each other in all bands with a chance of 3 in a million, and even
   then meet if another copy joins them.
3. Within a cluster, links are confirmed on the full sets of n-grams.

Rows of equal n-gram sets are one set throughout, so exact copies cost no more
than one text, and hot bands are reduced to stars before they are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.ngram_join import components_of, grams_of, group_rows, linked_sets, set_names, with_text_names
from tidewater.llm.text import Block, documents, map_blocks, mix, stored, words_of

SIZE = 4
PERCENT = 80
PERMUTATIONS = 80
ROWS = 5

_random = np.random.default_rng(11)
_factors = _random.integers(1, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_masks = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)


def signatures(bounds: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The least and greatest value of each set under every permutation: one row a value, one column a set.

    Set i is ``grams[bounds[i]:bounds[i + 1]]`` and must not be empty.
    """
    out = np.empty((2 * PERMUTATIONS, len(bounds) - 1), np.uint64)
    for i, (factor, mask) in enumerate(zip(_factors, _masks)):
        values = (grams ^ mask) * factor
        out[i] = np.minimum.reduceat(values, bounds[:-1])
        out[PERMUTATIONS + i] = np.maximum.reduceat(values, bounds[:-1])
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """One key for each band of the signatures: one row a set, one column a band."""
    parts = values.reshape(-1, ROWS, values.shape[1])
    keys = np.arange(1, len(parts) + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(ROWS):
        keys = mix(keys + parts[:, i]) * np.uint64(3)
    return keys.T


def _signed(docs: DataFrame, key: str, size: int) -> DataFrame:
    """Every row's n-gram set: its size, its name and its band keys."""
    def run(block: Block) -> dict:
        row, grams = grams_of(words_of(block, lower=True), size)
        bounds, names = set_names(row, grams, len(block.rows))
        sizes = np.diff(bounds)
        held = sizes > 0
        keys = bands(signatures(np.append(bounds[:-1][held], len(grams)), grams)) if held.any() else np.zeros((0, 1))
        ends = np.append(0, np.cumsum(held * keys.shape[1]))
        return {key: block.rows.column(key), "text_name": block.rows.column("text_name"), "n_shingles": sizes,
                "set_name": pa.array(names, mask=~held),
                "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel().view(np.int64)))}

    return map_blocks(with_text_names(docs, key), [key, "text", "text_name"],
                      f"{key} long, text_name long, n_shingles long, set_name long, bands array<long>", run)


def duplicate_groups(docs: DataFrame, key: str = "doc_id", size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row; ``key`` is a long column.

    ``n_shingles`` counts the text's distinct n-grams of ``size`` words; a text of
    fewer words is one n-gram.  ``component_id`` is the smallest key of the row's
    group.  Null and empty texts have no n-grams and link with nothing.  Rows that
    share a key keep a row each.
    """
    rows = stored(_signed(docs, key, size), "signatures")
    sets = stored(rows.where("set_name is not null").groupBy("set_name").agg(
        F.min(F.struct(key, "text_name")).alias("holder"), F.first("n_shingles").alias("n"),
        F.first("bands").alias("bands")), "sets")
    held = sets.select("set_name", F.explode("bands").alias("band"))
    shared = stored(held.groupBy("band").agg(F.min("set_name").alias("v"), F.max("set_name").alias("last"))
                    .where("v < last").select("band", "v"), "shared-bands")
    candidates = held.join(shared, "band").select(F.col("set_name").alias("u"), "v")
    clusters = stored(components_of(candidates).withColumnRenamed("component", "cluster"), "candidates")
    return group_rows(rows, key, sets, linked_sets(docs, key, sets.drop("bands"), clusters, size, percent))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep: the smallest id."""
    groups = duplicate_groups(documents(spark, folder), size=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
