"""Exact DBSCAN: SQL oracle, hand-worked case, brute force on random points,
and connected components."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.ml import dbscan as density
from tidewater.ml.components import connected_components
from tidewater.ml.dbscan import complete_points, dbscan
from tidewater.plans import clusters as C
from tidewater.rounds import RoundStore

ORACLE_CASES = [
    (C.point_neighbor_counts, C.POINT_NEIGHBOR_COUNTS_SQL),
    (C.point_density_clusters, C.POINT_DENSITY_CLUSTERS_SQL),
    (C.point_cluster_summary, C.POINT_CLUSTER_SUMMARY_SQL),
    (C.embedding_density_clusters, C.EMBEDDING_DENSITY_CLUSTERS_SQL),
]
IDS = [j.__name__ for j, _ in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle(spark, sf001, duck001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def _store(spark, name):
    return RoundStore(spark, name, uuid.uuid4().hex)


def _run(spark, rows, eps, min_samples, **kw):
    df = spark.createDataFrame(rows, "id long, v array<double>")
    pts = complete_points(df, "id", F.col("v"))
    dims = len(rows[0][1])
    res = dbscan(pts, eps, min_samples, _store(spark, "test-dbscan"), dims, **kw)
    return {r.id: (r.cluster, r.is_core) for r in res.labels.collect()}


def test_golden_line(spark):
    got = _run(spark, [(0, [0.0]), (1, [1.0]), (2, [2.0]), (3, [10.0])], 1.0, 3)
    assert got == {0: (1, False), 1: (1, True), 2: (1, False), 3: (-1, False)}


def brute_force(x: np.ndarray, ids: np.ndarray, eps: float, min_samples: int):
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_samples
    label = np.where(core, ids, -1)
    changed = True
    while changed:
        cand = np.where(near & core[None, :] & core[:, None], label[None, :], np.iinfo(np.int64).max)
        new = np.where(core, np.minimum(label, cand.min(axis=1)), -1)
        changed = not np.array_equal(new, label)
        label = new
    out = {}
    for i in range(len(ids)):
        if core[i]:
            out[int(ids[i])] = (int(label[i]), True)
        else:
            nb = label[near[i] & core]
            out[int(ids[i])] = (int(nb.min()) if len(nb) else -1, False)
    return out


@pytest.mark.parametrize("seed,min_samples,block", [(1, 4, 512), (2, 2, 512), (3, 5, 7)])
def test_random_points_match_brute_force(spark, seed, min_samples, block):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(-10, 10, size=(5, 3))
    x = np.concatenate([c + rng.normal(0, 0.6, size=(30, 3)) for c in centres]
                       + [rng.uniform(-12, 12, size=(40, 3))])
    x = np.concatenate([x, x[:5]])  # exact duplicates under new ids
    ids = rng.permutation(10_000)[: len(x)].astype(np.int64)
    rows = [(int(i), [float(v) for v in p]) for i, p in zip(ids, x)]
    got = _run(spark, rows, 1.0, min_samples, block_size=block)
    assert got == brute_force(x, ids, 1.0, min_samples)


def test_components_on_chain_and_isolated(spark):
    n = 40
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(100, 101)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in list(range(n)) + [100, 101, 200]], "node long")
    got = {r.node: r.component for r in
           connected_components(edges, nodes, _store(spark, "test-cc")).collect()}
    assert all(got[i] == 0 for i in range(n))
    assert (got[100], got[101], got[200]) == (100, 100, 200)


def test_components_resume_from_store(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "u long, v long")
    nodes = spark.createDataFrame([(i,) for i in range(21)], "node long")
    store = _store(spark, "test-cc-resume")
    first = connected_components(edges, nodes, store).collect()
    rounds = store.last_complete("state")
    again = connected_components(edges, nodes, store).collect()
    assert sorted(first) == sorted(again)
    assert store.last_complete("state") == rounds


def test_text_matrix_with_and_without_ids(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/cluster_points.parquet")
    table.write.option("header", True).csv(str(tmp_path / "with_ids"))
    with_ids = C.cluster_matrix_file(spark, str(tmp_path / "with_ids"), id_col="point_id")
    expected = C.point_density_clusters(spark, sf001)
    got = with_ids.labels.select(F.col("id").alias("point_id"), "cluster", "is_core")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    table.drop("point_id").write.option("header", True).csv(str(tmp_path / "no_ids"))
    no_ids = C.cluster_matrix_file(spark, str(tmp_path / "no_ids"), work_dir=str(tmp_path / "ids"))
    sizes = sorted(r["count"] for r in no_ids.labels.groupBy("cluster").count().collect())
    assert sizes == sorted(r["count"] for r in expected.groupBy("cluster").count().collect())


def test_device_classifier_from_text_inputs(spark, sf001, tmp_path):
    from tidewater.plans import device_models as DM
    from tidewater.sources import text
    log = spark.read.parquet(f"{sf001}/conn_log.parquet")
    text.write_csv(log, str(tmp_path / "conn"), sep="\t")
    labels = spark.read.parquet(f"{sf001}/device_labels.parquet")
    from_text = DM.classify_devices(text.read_by_header_rules(spark, str(tmp_path / "conn")),
                                    labels, rounds=2)
    from_tables = DM.train_device_model(spark, sf001, rounds=2)
    a, b = (m.predict(m.hours).drop("scores") for m in (from_text, from_tables))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_far_points_do_not_widen_cells(spark):
    near = np.random.default_rng(5).uniform(0, 300, (20_000, 2)).tolist()

    def largest_cell(vectors):
        points = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
        grid, width = density._grid(points, 1.0, 2, 2, 200)
        return points.groupBy(density._cell(grid, width)).count().agg({"count": "max"}).first()[0]

    alone = largest_cell(near)
    assert alone < 1000
    assert largest_cell(near + [[1e7, -1e7]]) <= alone


def test_distances_are_exact_far_from_the_origin():
    rng = np.random.default_rng(8)
    a = rng.integers(0, 4, (60, 5)) + 1e8
    a = np.concatenate([a, [[np.inf] * 5, [np.nan] * 5, [1e200] * 5]])
    with np.errstate(all="ignore"):
        expected = ((a[:, None] - a[None]) ** 2).sum(-1) <= 6.0
        assert (density._near_matrix(a, a, 6.0) == expected).all()
    assert expected[:60, :60].any() and not expected[:60, :60].all()


def _group(vectors):
    """One block of points, as a group that compares it with itself."""
    n = len(vectors)
    return pa.table({"chunk": np.zeros(n, np.int32), "is_a": np.ones(n, bool), "id": np.arange(n),
                     "v": pa.array(vectors.tolist(), pa.list_(pa.float64()))})


def test_connected_points_are_not_compared_again(monkeypatch):
    compared, near = [], density._near_matrix
    monkeypatch.setattr(density, "_near_matrix", lambda a, b, eps2: compared.append(len(a) * len(b)) or near(a, b, eps2))
    edges = density._edge_pass(4.0)(_group(np.random.default_rng(3).uniform(0, 1, (2000, 2))))
    assert edges.column("u").to_pylist() == list(range(1, 2000)) and set(edges.column("v").to_pylist()) == {0}
    assert sum(compared) < 2000 * 2000 / 2


@pytest.mark.parametrize("elements", [1, 900, 1 << 18])
def test_edges_connect_each_component_whatever_the_chunks(monkeypatch, elements):
    monkeypatch.setattr(density, "CHUNK_ELEMENTS", elements)
    x = np.random.default_rng(4).uniform(0, 20, (300, 2))
    edges = density._edge_pass(1.0)(_group(x))
    lowest = np.arange(300)
    lowest[edges.column("u").to_numpy()] = edges.column("v").to_numpy()
    expected = brute_force(x, np.arange(300), 1.0, 1)
    assert lowest.tolist() == [expected[i][0] for i in range(300)] and 10 < len(set(lowest.tolist())) < 290


def test_crowded_points_are_sent_to_a_bounded_number_of_groups(spark):
    rows = np.random.default_rng(6).uniform(0, 1, (4000, 2)).tolist()
    points = spark.createDataFrame(list(enumerate(rows)), "id long, v array<double>")
    _, pairs, counts = density.neighbor_counts(points, 2.0, _store(spark, "test-crowded"), 2, block_size=10)
    assert pairs.count() <= (2 * density.BLOCKS) ** 2
    assert counts.where("neighbors = 4000").count() == 4000
