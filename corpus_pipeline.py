"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps; its result
is written as Parquet and read back as the next stage's documents, so a stopped
run loses one stage at most.  All stages but the last return the columns of the
documents table.

A stage begins by removing the work tables of the stage before, whose result has
been written by then; tables of other jobs stay.  A session runs one pipeline at
a time.

Null and empty texts are judged like texts without words: the quality rules
reject them, and later stages, if run on their own, pass them through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import ngram_join, packing, quality_rules, secrets, substring_dedup
from tidewater.llm.text import documents, listing_tables, remove_tables
from tidewater.session import fresh_work_dir

# Work tables of the stage that ran last.
_tables: list[str] = []


@contextmanager
def fresh_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the last stage's work tables, then list those of this one."""
    remove_tables(spark, _tables)
    with listing_tables(_tables):
        yield


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules for their host."""
    with fresh_tables(spark):
        return quality_rules.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: four fifths of their five-word n-grams are the same."""
    with fresh_tables(spark):
        return ngram_join.one_of_each_group(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    with fresh_tables(spark):
        return substring_dedup.without_repeats(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    with fresh_tables(spark):
        return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    with fresh_tables(spark):
        return packing.packed_sequences(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
