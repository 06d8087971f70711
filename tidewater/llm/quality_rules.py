"""Host-level quality rules.

Every document is measured against a few text rules.  Failures are summed by
host, each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts themselves, and the host's verdict is joined
back to its documents.  A document that breaks a firm rule is rejected
anywhere; on a host with a bad record, breaking one of the strict rules is
enough.  A clean document is kept wherever it comes from.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.text import (Block, documents, free_name, map_blocks, per_row, runs_of, span_names, spans,
                                stored, words_of, _space, _tables)

SYMBOLS = b"#*$%&|<>"
# A host whose shrunk failure rate is above this is held to the strict rules.
BAD_HOST_RATE = 0.25
# So many repeated lines are chance in a text of any length.
FEW_LINES = 3
MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

_symbol = np.zeros(256, bool)
_symbol[list(SYMBOLS)] = True


def measure_block(block: Block) -> dict:
    """Words, characters in words, symbols, lines that are not blank, repeated ones and repeated words of each text."""
    data, offsets = block.data, block.offsets
    words = words_of(block)
    characters = ~_space[data] & ((data & 0xC0) != 0x80)
    starts, ends, first = spans(data != 10, offsets)
    lines = span_names(_tables[0][data], starts, ends)
    inside = np.zeros(len(data) + 1, np.int64)
    np.cumsum(~_space[data], out=inside[1:])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    full = inside[ends] > inside[starts]
    distinct = np.unique(np.stack([row[full].astype(np.uint64), lines[full]]), axis=1)[0] if full.any() else []
    n_lines = np.bincount(row[full], minlength=len(offsets) - 1)
    repeated = n_lines - np.bincount(np.asarray(distinct, np.int64), minlength=len(offsets) - 1)

    covered = np.zeros(len(words.names) + 2, bool)
    at, names = runs_of(words, 3)
    _, which, times = np.unique(names + words.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                return_inverse=True, return_counts=True)
    at = at[times[which] > 1]
    for step in range(3):
        covered[at + step] = True
    return {"n_words": words.counts, "word_chars": per_row(characters, offsets),
            "n_symbols": per_row(_symbol[data], offsets), "n_lines": n_lines, "n_dup_lines": repeated,
            "n_repeat_words": per_row(covered[:len(words.names)], words.first)}


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the measures of each text; a null text has no words."""
    fields = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(MEASURES).fields])
    columns = keep if "text" in keep else [*keep, "text"]

    def run(block: Block) -> dict:
        return {c: block.rows.column(c) for c in keep} | measure_block(block)

    return map_blocks(docs, columns, fields, run)


def breaks_base_rule() -> Column:
    """Too short, or more than half of its words in repeated runs."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def breaks_rule(symbols: float, lines: float, shortest: float, longest: float) -> Column:
    """Too many symbols a word, too large a share of repeated lines, or odd mean word length."""
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    repeats = F.col("n_dup_lines") > F.greatest(lines * F.col("n_lines"), F.lit(float(FEW_LINES)))
    return ((F.col("n_symbols") > symbols * F.col("n_words")) | repeats
            | (length < shortest) | (length > longest))


def firm_rule() -> Column:
    return breaks_rule(0.1, 0.3, 2.0, 20.0)


def strict_rule() -> Column:
    return breaks_rule(0.05, 0.1, 2.5, 15.0)


def host_verdicts(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is bad.

    The prior is a beta distribution with the mean and variance of the hosts'
    own rates (method of moments); with fewer than two hosts, or rates that do
    not differ, it weighs as much as one document.
    """
    failed = (breaks_base_rule() | strict_rule()).cast("long")
    hosts = measured.groupBy(host).agg(F.count(F.lit(1)).alias("host_docs"), F.sum(failed).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"))
    weight = F.greatest(F.coalesce(F.col("mean") * (1 - F.col("mean")) / F.nullif("spread", F.lit(0.0)) - 1,
                                   F.lit(1.0)), F.lit(1.0))
    mean, weight = prior.select("mean", weight.alias("weight")).first()
    mean = 0.0 if mean is None else mean
    shrunk = (F.col("host_failed") + mean * weight) / (F.col("host_docs") + weight)
    return hosts.withColumns({"host_rate": shrunk, "bad_host": shrunk > BAD_HOST_RATE})


def judge(measured: DataFrame, host: str) -> DataFrame:
    """``measured`` (a stored table) with its host's record, ``base_failed`` and ``kept``.

    Documents without a host count as one host.
    """
    hosts = stored(host_verdicts(measured, host), "hosts").withColumnRenamed(host, "judged_host")
    return (measured.join(hosts, F.col(host).eqNullSafe(F.col("judged_host")), "left").drop("judged_host")
            .withColumn("base_failed", breaks_base_rule())
            .withColumn("kept", ~F.col("base_failed") & ~firm_rule() & ~(F.col("bad_host") & strict_rule())))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, host record and verdict of every document.

    A null or empty text has no words, so it fails the base rule.
    """
    measured = stored(measure(documents(spark, folder), ["doc_id", "source"]), "measures")
    return judge(measured, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "source", "host_rate", "bad_host")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; tables may hold any other columns.

    A null or empty text has no words and does not pass.
    """
    row, host = free_name(docs, "row"), free_name(docs, "host")
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    whole = docs.select(others.alias(row), "text", F.col("source").alias(host))
    kept = judge(stored(measure(whole, [row, "text", host]), "measured-documents"), host).where("kept")
    return kept.select(*["text" if c == "text" else F.col(f"{row}.`{c}`") for c in docs.columns])
