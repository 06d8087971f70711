"""Boosted trees: the distributed search against a plain single-machine one, and laws of stored models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.ml import boosting
from tidewater.ml.metrics import ranking_auc

SETTINGS = boosting.Settings(rounds=3, depth=4, rate=0.3, penalty=1.0, least_gain=1.0, base=0.5)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows with missing values, repeated values and a useless feature."""
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 12, 900) / 4, rng.normal(size=900).round(1)
    y = np.where(a > 1.5, 8.0, 2.0) + np.where(np.isnan(b), 0, b > 0.3) * 3 + rng.integers(0, 4, 900) / 2
    a[rng.random(900) < 0.1] = np.nan
    return np.stack([a, b, np.ones(900)], axis=1), y


@pytest.fixture(scope="module")
def table(spark, rows):
    x, y = rows
    return spark.createDataFrame([(i, *[None if np.isnan(v) else float(v) for v in r], float(t))
                                  for i, (r, t) in enumerate(zip(x, y))], "id long, a double, b double, c double, y double")


def plain_trees(x, y, s):
    """The same trees by trying every value of every feature on every node's own rows."""
    def quality(part):
        return part.sum() ** 2 / (len(part) + s.penalty)

    found, prediction = {}, np.full(len(y), s.base)
    for tree in range(1, s.rounds + 1):
        lack, change, waiting = y - prediction, np.zeros(len(y)), [(1, np.arange(len(y)))]
        while waiting:
            node, at = waiting.pop()
            best = (s.least_gain, None)
            for f in range(x.shape[1]) if node < 1 << s.depth else ():
                for t in np.unique(x[:, f][~np.isnan(x[:, f])])[:-1]:
                    for null_left in (False, True):
                        left = np.where(np.isnan(x[at, f]), null_left, x[at, f] <= t)
                        if left.any() and not left.all():
                            gain = quality(lack[at[left]]) + quality(lack[at[~left]]) - quality(lack[at])
                            if gain > best[0] + 1e-9:
                                best = (gain, (f, t, null_left), left)
            found[tree, node] = (len(at), round(lack[at].sum(), 6), best[1], round(best[0], 6) if best[1] else None)
            if best[1]:
                waiting += [(2 * node, at[best[2]]), (2 * node + 1, at[~best[2]])]
            else:
                change[at] = s.rate * lack[at].sum() / (len(at) + s.penalty)
        prediction += change
    return found, prediction


def listed(spark, model):
    return {(r.tree, r.node): (r["rows"], round(r.residual, 6), None if r.feature is None else (
        "abc".index(r.feature), r.threshold, r.null_left), None if r.gain is None else round(r.gain, 6))
        for r in model.nodes(spark).collect()}


def test_trees_match_a_single_machine_search(spark, table, rows):
    model = boosting.fit(table, ["a", "b", "c"], "y", F.col("id"), SETTINGS)
    want, prediction = plain_trees(*rows, SETTINGS)
    assert listed(spark, model) == want and len(want) > 30
    got = {r.id: r.scores[0] for r in model.score(table).collect()}
    assert np.allclose([got[i] for i in range(900)], prediction)


@pytest.mark.parametrize("local_rows,parts", [(0, 3), (150, 7), (10_000, 1)])
def test_partitioning_and_node_size_do_not_change_the_model(table, local_rows, parts):
    drawn = replace(SETTINGS, subsample=0.6)
    one = boosting.fit(table, ["a", "b", "c"], "y", F.col("id"), drawn)
    other = boosting.fit(table.repartition(parts), ["a", "b", "c"], "y", F.col("id"), replace(drawn, local_rows=local_rows))
    assert (one.trees == other.trees).all()
    assert 400 < one.trees["rows"][0, 0, 1] < 680


def test_rows_are_kept_in_blocks(table, monkeypatch):
    kept = {}
    materialized = boosting.materialized
    monkeypatch.setattr(boosting, "materialized", lambda df, name: kept.setdefault(name, materialized(df, name)))
    boosting.fit(table.coalesce(1), ["a", "b", "c"], "y", F.col("id"), replace(SETTINGS, rounds=1))
    assert kept["binned-rows"].count() == 1


def test_last_levels_may_be_split_by_histograms(table, monkeypatch):
    few = replace(SETTINGS, subsample=0.6, local_rows=300)
    one = boosting.fit(table, ["a", "b", "c"], "y", F.col("id"), few)
    monkeypatch.setattr(boosting, "MOST_HANDED_OVER", 0)
    other = boosting.fit(table, ["a", "b", "c"], "y", F.col("id"), few)
    assert (one.trees == other.trees).all()


def test_counted_cells_give_the_same_classes(spark, table):
    data = table.withColumn("k", F.when(F.col("y") > 9, 2).when(F.col("y") > 5, 1).otherwise(0))
    s = boosting.Settings("softmax", 3, rounds=12, depth=3)
    rows = boosting.fit(data, ["a", "b"], "k", F.col("id"), s)
    cells = boosting.fit(data, ["a", "b"], "k", F.col("id"), s, fold_cells=True)
    assert (rows.trees["rows"][:, :, 1] == 900).all() and np.allclose(rows.trees["value"], cells.trees["value"])
    scored = cells.score(data).collect()
    assert all(abs(sum(r.scores) - 1) < 1e-9 for r in scored)
    assert sum(int(np.argmax(r.scores)) == r.k for r in scored) > 700
    same = {}
    assert all(same.setdefault((r.a, r.b), r.scores) == r.scores for r in scored)


def test_each_fold_is_scored_by_a_model_that_left_it_out(table):
    data = table.withColumn("fold", (F.col("id") % 3).cast("int"))
    s = boosting.Settings("logistic", rounds=2, depth=3, folds=3)
    data = data.withColumn("late", (F.col("y") > 6).cast("int"))
    model = boosting.fit(data, ["a", "b"], "late", F.col("id"), s, fold=F.col("fold"))
    alone = boosting.fit(data, ["a", "b"], "late", F.col("id"), replace(s, folds=1),
                         fold=F.when(F.col("fold") == 1, 0).otherwise(-1))
    assert (model.trees["rows"][:, 1, 1] == 600).all()
    a = model.score(data.where("fold = 1"), "scores", F.col("fold")).collect()
    assert [r.scores for r in a] == [r.scores for r in alone.score(data.where("fold = 1")).collect()]


def test_stored_models_score_alike(spark, table, tmp_path):
    model = boosting.fit(table, ["a", "b"], "y", F.col("id"), SETTINGS)
    model.write(spark, str(tmp_path / "model"))
    again = boosting.BoostedTrees.read(spark, str(tmp_path / "model"))
    assert again.score(table).exceptAll(model.score(table)).count() == 0
    rounds = model.score_rounds(table.limit(5), "each").collect()
    assert all(len(r.each) == 3 for r in rounds)
    unseen = spark.createDataFrame([(1, None, float("nan")), (2, 1e9, -1e9)], "n int, a double, b double")
    assert model.score(unseen).count() == 2


def test_no_rows_give_an_empty_model(table):
    model = boosting.fit(table.limit(0), ["a", "b"], "y", F.col("id"), SETTINGS)
    assert [r.scores for r in model.score(table.limit(2)).collect()] == [[0.5], [0.5]]


def test_ranking_auc_matches_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g), float(s), bool(p)) for g, s, p in zip(
        rng.integers(0, 3, 600), rng.integers(0, 40, 600) / 8, rng.random(600) < 0.3)] + [(7, 1.0, True)]
    got = {r.g: r.auc for r in ranking_auc(
        spark.createDataFrame(rows, "g int, s double, p boolean").repartition(5), "s", F.col("p"), ["g"]).collect()}
    for g in range(3):
        pos, neg = ([s for k, s, p in rows if k == g and p == side] for side in (True, False))
        assert got[g] == pytest.approx(sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg)))
    assert got[7] is None
