"""Ranked search: the documents that score highest for each query text.

A term is a run of letters, digits and non-ASCII characters, A to Z in lower
case.  A query's score for a document adds up, over the query's terms with
repeats, the term's weight (rarer terms weigh more) times its impact, which grows
with its count in the document and falls with the document's length.  Weights
and impacts are whole numbers, so scores are exact and ties are real ties.

Length enters an impact only through a small whole number, the normaliser.  Each
task therefore indexes its documents by strata of equal normaliser, with the
count of each query term in each document:

1. Within a stratum the impact depends on the count alone and is computed once
   for every count that occurs.
2. The highest count of each term bounds what any document of the stratum can
   score.  Strata are visited from the highest bound down, and queries that
   already have better documents than a stratum can offer leave it out.
3. Each task returns its best documents by query, Spark merges them.

Queries are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import Block, documents, map_blocks, text_blocks, words_of

TOP = 20
# Characters of the queries that are looked up in one pass over the documents.
QUERY_CHARS = 100_000
# Postings of a task's index, and cells of the impact table of one visit.
INDEX_POSTINGS = 2_000_000
VISIT_CELLS = 4_000_000

_between = np.ones(256, bool)
_between[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def normaliser(n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """How much a document's length damps its counts: 100 at the mean length, 75 at least."""
    return 75 + 25 * n_terms * n_docs // max(all_terms, 1)


def impacts(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """The impact of a term that occurs ``times`` times under a normaliser."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def weights(held_by: np.ndarray, n_docs: int) -> np.ndarray:
    """The weight of terms that so many of all documents hold."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1)))


class Queries:
    """A block of queries: their terms in order of name, and each one's counts (term by query)."""

    def __init__(self, table: pa.Table):
        names, query = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        done = 0
        for block in text_blocks(iter(table.combine_chunks().to_batches())):
            words = words_of(block, lower=True, split=_between)
            names.append(words.names)
            query.append(words.row + done)
            done += len(block.rows)
        self.terms, term = np.unique(np.concatenate(names), return_inverse=True)
        self.counts = np.zeros((len(self.terms), len(table)))
        np.add.at(self.counts, (term, np.concatenate(query)), 1)

    def postings(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The terms of each text in number, and row, term and count where a text holds a query term."""
        words = words_of(block, lower=True, split=_between)
        at = np.minimum(np.searchsorted(self.terms, words.names), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words.names)
        cell, times = np.unique(words.row[hit] * len(self.terms) + at[hit], return_counts=True)
        return words.counts, cell // len(self.terms), cell % len(self.terms), times


def statistics(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms with repeats, and how many documents hold each query term."""
    def run(block: Block) -> dict:
        n_terms, _, term, _ = queries.postings(block)
        held, times = np.unique(term, return_counts=True)
        return {"term": np.append(held, -1), "documents": np.append(times, (n_terms > 0).sum()),
                "terms": np.append(np.zeros_like(held), n_terms.sum())}

    sums = map_blocks(docs, ["text"], "term long, documents long, terms long", run).groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).toArrow()
    term, held, terms = (sums.column(c).to_numpy() for c in ("term", "documents", "terms"))
    held_by = np.zeros(len(queries.terms), np.int64)
    held_by[term[term >= 0]] = held[term >= 0]
    return int(held[term < 0].sum()), int(terms[term < 0].sum()), held_by


class Best:
    """The best documents of each query so far."""

    def __init__(self, n_queries: int, top: int):
        self.top, self.least = top, np.ones(n_queries)
        self.query, self.doc, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, query: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        query, doc, score = (np.concatenate(x) for x in (
            (self.query, query), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, query))
        query, doc, score = query[order], doc[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.top - 1
        self.least[query[last]] = score[last]
        kept = place < self.top
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]


def visit_strata(best: Best, weighted: np.ndarray, docs: np.ndarray, norm: np.ndarray, row: np.ndarray,
                 term: np.ndarray, times: np.ndarray) -> None:
    """Score an index: ``docs`` with their normalisers, and postings (row, term, times)."""
    strata, stratum = np.unique(norm, return_inverse=True)
    highest = np.zeros((len(strata), len(weighted)), np.int64)
    np.maximum.at(highest, (stratum[row], term), times)
    bounds = impacts(highest, strata[:, None]).astype(weighted.dtype) @ weighted
    visits = np.argsort(-bounds.max(axis=1, initial=0), kind="stable")
    # Documents and postings in the order of the visits.
    place = np.empty(len(strata), np.int64)
    place[visits] = np.arange(len(strata))
    order = np.argsort(place[stratum], kind="stable")
    turn = np.empty(len(docs), np.int64)
    turn[order] = np.arange(len(docs))
    docs, stratum = docs[order], stratum[order]
    by_turn = np.argsort(turn[row], kind="stable")
    row, term, times = turn[row][by_turn], term[by_turn], times[by_turn]
    # One impact for each stratum and count.
    kind, which = np.unique(np.stack([stratum[row], times]), axis=1, return_inverse=True)
    impact = impacts(kind[1], strata[kind[0]])[which.ravel()]
    step = max(1, VISIT_CELLS // len(weighted))
    for first in range(0, len(docs), step):
        last = min(first + step, len(docs))
        open_queries = np.flatnonzero((bounds[np.unique(stratum[first:last])] >= best.least).any(axis=0))
        if not len(open_queries):
            continue
        a, b = np.searchsorted(row, (first, last))
        table = np.zeros((last - first, len(weighted)), weighted.dtype)
        table[row[a:b] - first, term[a:b]] = impact[a:b]
        scores = table @ weighted[:, open_queries]
        doc, query = np.nonzero(scores >= best.least[open_queries])
        best.add(open_queries[query], docs[first + doc], scores[doc, query])


def _search(docs: DataFrame, key: str, queries: Queries, top: int) -> DataFrame:
    """``(query, doc, score)``: the best documents of every task."""
    n_docs, all_terms, held_by = statistics(docs, queries)
    weighted = queries.counts * weights(held_by, n_docs)[:, None]
    if weighted.sum(axis=0).max(initial=0) * 1_000_000 >= 1 << 53:
        weighted = weighted.astype(np.int64)  # sums that doubles would round

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(weighted.shape[1], top)
        index: list[tuple] = []
        size = rows = 0

        def visit() -> None:
            ids, n_terms, row, term, times = (np.concatenate(x) for x in zip(*index))
            visit_strata(best, weighted, ids, normaliser(n_terms, n_docs, all_terms), row, term, times)

        for block in text_blocks(batches):
            n_terms, row, term, times = queries.postings(block)
            index.append((block.rows.column(key).to_numpy(), n_terms, row + rows, term, times))
            size, rows = size + len(row), rows + len(n_terms)
            if size + rows >= INDEX_POSTINGS:
                visit()
                index, size, rows = [], 0, 0
        if index:
            visit()
        yield pa.RecordBatch.from_pydict({"query": best.query, "doc": best.doc, "score": best.score.astype(np.int64)})

    return docs.where(F.col(key).isNotNull()).select(key, "text").mapInArrow(run, "query long, doc long, score long")


def _ranked(found: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", query_key: str = "item_id",
                   top: int = TOP) -> DataFrame:
    """``(query_key, rank, key, score)``: the ``top`` highest-scoring documents of each query.

    Both tables have a ``text``; keys are long columns.  Only scores above 0
    count, equal scores are ranked by ascending key.  Null and empty texts have
    no terms.  Documents without a key count in the weights but are not
    returned.  Every row of ``queries`` is a query of its own, also where rows share
    a key.
    """
    spark = docs.sparkSession
    chars = queries.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // QUERY_CHARS)
    out = spark.createDataFrame([], f"{query_key} long, rank int, {key} long, score long")
    for n in range(passes):
        part = queries.select(query_key, "text").where(F.pmod(F.xxhash64(query_key, "text"), F.lit(passes)) == n).toArrow()
        block = Queries(part)
        if not len(block.terms):
            continue
        found = _search(docs, key, block, top).withColumn("share", F.pmod("doc", F.lit(256)))
        ranked = _ranked(_ranked(found, ["query", "share"], top), ["query"], top)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(part)), query_key: part.column(query_key)}))
        out = out.union(ranked.join(names, "query").select(query_key, "rank", F.col("doc").alias(key), "score"))
    return out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest to each benchmark item."""
    return best_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
