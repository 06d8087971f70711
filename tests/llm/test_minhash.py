"""Min-max hashing: signatures against their expectation, groups against all pairs."""

import random

import numpy as np
import pytest

from tidewater.llm import minhash, ngram_join


def groups_of(texts, size, percent):
    """Set sizes and groups from comparing every pair."""
    sets = [{tuple(t[i:i + size]) for i in range(max(len(t) - size + 1, 1))} if t else set() for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def copies(spark):
    """Made-up texts with many edited copies around a similarity of 0.8, some of them copies of copies."""
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(2000)]
    texts = [[rng.choice(words) for _ in range(rng.choice([2, 4, 12, 60, 300]))] for _ in range(60)]
    for _ in range(300):
        text = list(rng.choice(texts[:20] if rng.random() < 0.7 else texts))
        for _ in range(rng.randint(0, 1 + len(text) // 25)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(text)
    texts += [[], ["so"] * 50, ["so"] * 90]
    return spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), texts


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_groups_match_all_pairs(copies):
    docs, texts = copies
    want = groups_of(texts, 4, 80)
    assert 60 < len({g for _, g in want.values()}) < 250
    assert found(minhash.duplicate_groups(docs)) == want


def test_clusters_of_many_parts_match_all_pairs(copies, monkeypatch):
    monkeypatch.setattr(ngram_join, "PART_GRAMS", 2_000)
    docs, texts = copies
    assert found(minhash.duplicate_groups(docs)) == groups_of(texts, 4, 80)
    assert found(ngram_join.near_copy_groups(docs)) == groups_of(texts, 4, 85)


def test_agreement_of_signatures_is_the_jaccard_index():
    rng = np.random.default_rng(5)
    shares = []
    for _ in range(40):
        grams = rng.integers(0, 1 << 63, 500, dtype=np.uint64)
        both = np.concatenate([grams[:400], grams[100:]])  # 300 of 500 n-grams are shared
        values = minhash.signatures(np.array([0, 400, 800]), both)
        shares.append((values[:, 0] == values[:, 1]).mean())
    assert abs(np.mean(shares) - 0.6) < 0.02


def test_odd_rows(odd_docs):
    rows = [(r.doc_id, r.n_shingles, r.component_id) for r in minhash.duplicate_groups(odd_docs).collect()]
    assert len(rows) == 11
    assert {(2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 1, 5), (7, 1, 7)} <= set(rows)
    assert {c for d, _, c in rows if d in (1, 8, None)} == {1}
    assert minhash.duplicate_groups(odd_docs.limit(0)).count() == 0
