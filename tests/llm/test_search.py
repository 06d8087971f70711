"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(docs, queries, top):
    counts = [(d, terms(t)) for d, t in docs]
    n_docs, all_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for d, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // max(all_terms, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm)) for t, times in terms(text).items() if c[t])
            if d is not None and score > 0:
                scores.append((-score, d))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts over few words: many ties, repeats and lengths."""
    rng = random.Random(3)
    words = [w + x for w in ("tide", "Tide", "quay", "é", "4", "mast", "İ", "rope") for x in ("", "s", "é", "2")]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "-", "\n", "_", "  "]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 3, 3, 40, 400]))) for i in range(300)]
    docs += [(300 + i, docs[i][1]) for i in range(40)] + [(900, None), (901, "--"), (None, "tide quay")]
    queries = [(i, text(rng.choice([1, 2, 5, 30]))) for i in range(25)] + [(25, None), (26, ""), (27, "unheard")]
    return (docs, queries, spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(queries, "item_id long, text string"))


@pytest.mark.parametrize("top", [3, 20, 1000])
def test_matches_scoring_all_documents(tables, top):
    docs, queries, spark_docs, spark_queries = tables
    got = search.best_documents(spark_docs, spark_queries, top=top)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked(docs, queries, top)


def test_small_index_segments_and_query_blocks(tables, monkeypatch):
    docs, queries, spark_docs, spark_queries = tables
    monkeypatch.setattr(search, "QUERY_CHARS", 300)
    got = search.best_documents(spark_docs, spark_queries, top=4)
    assert sorted(map(tuple, got.collect())) == ranked(docs, queries, 4)


def test_strata_that_cannot_win_are_left_out(monkeypatch):
    """One short document holds the rare term often; the long ones hold it once."""
    monkeypatch.setattr(search, "VISIT_CELLS", 1)
    visited = []
    add = search.Best.add
    monkeypatch.setattr(search.Best, "add", lambda self, q, d, s: (visited.extend(d), add(self, q, d, s)))
    best = search.Best(1, 1)
    search.visit_strata(best, np.array([[10.0]]), np.array([5, 6, 7]), np.array([80, 900, 700]),
                        np.array([0, 1, 2]), np.array([0, 0, 0]), np.array([9, 1, 1]))
    assert visited == [5] and list(best.doc) == [5]


def test_empty_tables(tables):
    _, _, docs, queries = tables
    assert search.best_documents(docs.limit(0), queries).count() == 0
    assert search.best_documents(docs, queries.limit(0)).count() == 0
