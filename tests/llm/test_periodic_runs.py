"""Periodic runs against a search of every period."""

import hashlib
import random

import pytest

from tidewater.llm.periodic_runs import periodic_runs, run_report


def runs_by_period(words):
    """All runs, found by comparing the text with itself at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i:j + q]
            if j > i and len(stretch) >= max(6, 4 * q) and not any(
                    stretch[r:] == stretch[:-r] for r in range(1, q)):
                found.append((i, len(stretch), q))
            i = max(j, i) + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def loops(spark):
    """Made-up texts over few words, full of loops within loops."""
    rng = random.Random(7)
    texts = [[], ["so"] * 5, ["so"] * 6, ["so"] * 3000, ["so", "on"] * 4, list("abab" * 2 + "cabab" * 5), ["x"] * 7 + ["y"] * 7]
    for _ in range(400):
        words = []
        while len(words) < rng.choice([5, 40, 150]):
            kind = rng.random()
            if kind < 0.5:
                words += [rng.choice("ab") for _ in range(rng.randint(1, 6))] * rng.randint(1, 9)
            elif kind < 0.8 and words:
                words += words[-rng.randint(1, 30):] * rng.randint(1, 5)
            else:
                words.append(rng.choice("abcé"))
        texts.append(words)
    rows = [(i, " \t".join(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string"), texts


def test_runs_and_collapsed_texts(loops):
    docs, texts = loops
    got = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert sum(len(r.runs) for r in got.values()) > 300
    for i, words in enumerate(texts):
        runs = runs_by_period(words)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].n_words == len(words)
        assert got[i].collapsed == collapsed(words, runs)


def test_report(loops):
    docs, texts = loops
    for r in run_report(docs).collect():
        runs = runs_by_period(texts[r.doc_id])
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join("%d,%d,%d\n" % x for x in runs)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed(texts[r.doc_id], runs).encode()).hexdigest()


def test_odd_rows(odd_docs):
    rows = periodic_runs(odd_docs).collect()
    assert len(rows) == 11
    by_key = {r.doc_id: r for r in rows}
    assert [tuple(r) for r in by_key[5].runs] == [(0, 60_000, 1)] and by_key[5].collapsed == "word"
    for empty in (2, 3, 4):
        assert (by_key[empty].n_words, by_key[empty].runs, by_key[empty].collapsed) == (0, [], "")
    assert periodic_runs(odd_docs.limit(0)).count() == 0
