"""Loan risk and device models keep the laws of their reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.plans import device_models, devices, fare_models, loan_risk, mortgage
from tidewater.sources.tables import read_table


def test_loans_of_the_test_side_are_never_learned_from(spark, sf001):
    row = loan_risk.mortgage_delinquency_model(spark, sf001).first()
    matrix = mortgage.mortgage_feature_matrix(spark, sf001)
    assert row.train_rows + row.test_rows == matrix.count()
    assert 0 < row.test_positive_share < 1 and 0.5 < row.auc <= 1


def test_new_loans_are_scored_with_the_codes_of_training(spark, sf0001):
    scores = loan_risk.new_loan_risk_scores(spark, sf0001)
    new = mortgage.mortgage_text_etl(spark, sf0001)
    columns = ["loan_id", "monthly_reporting_period", "delinquency_12"]
    assert scores.select(columns).exceptAll(new.select(columns)).count() == 0
    assert scores.count() == new.count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_every_unlabelled_device_gets_a_category(spark, sf001):
    rows = device_models.unlabelled_device_categories(spark, sf001, rounds=3).collect()
    log, labels = read_table(spark, sf001, "conn_log"), devices.device_labels(spark, sf001).collect()
    macs = {r[0] for side in ("orig", "resp") for r in log.select(f"{side}_l2_addr").distinct().collect()}
    assert {r.mac for r in rows} == macs - {r.mac for r in labels} - {"-"} and len(rows) == len({r.mac for r in rows})
    assert {r.category_id for r in rows} <= {r.category_id for r in labels}
    assert all(0 < r.share <= 1 and r.device_hours > 0 for r in rows)


def test_devices_are_dealt_evenly_and_scored_once(spark, sf001):
    hours = devices.device_hours(spark, sf001)
    folds = device_models.device_folds(hours, 1).join(hours.select("mac", "category_id").distinct(), "mac")
    sizes = {}
    for r in folds.groupBy("category_id", "fold").count().collect():
        sizes.setdefault(r.category_id, {})[r.fold] = r["count"]
    for by_fold in sizes.values():
        counts = [by_fold.get(f, 0) for f in range(device_models.FOLDS)]
        assert max(counts) - min(counts) <= 1
    rows = device_models.device_category_report(spark, sf001, rounds=3).collect()
    assert sum(r.device_hours for r in rows) == sum(r.predicted for r in rows) == hours.count()
    assert all(r.precision == (r.hits / r.predicted if r.predicted else None) for r in rows)


def test_fare_trees_add_up_and_explain_the_fares(spark, sf001):
    nodes = {(r.tree, r.node): r for r in fare_models.fare_model_trees(spark, sf001).collect()}
    assert max(t for t, _ in nodes) == 10
    for (tree, node), r in nodes.items():
        if r.feature is None:
            assert r.value == pytest.approx(0.3 * r.residual / (r["rows"] + 1)) and r.gain is None
            continue
        low, high = nodes[tree, 2 * node], nodes[tree, 2 * node + 1]
        assert low["rows"] + high["rows"] == r["rows"] and low.residual + high.residual == pytest.approx(r.residual)
        q = [x.residual ** 2 / (x["rows"] + 1) for x in (low, high, r)]
        assert r.gain == pytest.approx(q[0] + q[1] - q[2]) and r.gain >= 1 and r.value is None


def test_forest_does_not_depend_on_partitions(spark, sf001):
    from tidewater.ml import trees

    data = trees.assemble(fare_models.taxi_month_feature_file(spark, sf001), fare_models.FOREST_FEATURES)
    models = [trees.fit_forest(data.repartition(n), "fare_amount", "trip_id", num_trees=4) for n in (2, 9)]
    assert models[0].toDebugString.split("\n", 1)[1] == models[1].toDebugString.split("\n", 1)[1]
    assert models[0].transform(data).agg(F.avg("prediction")).first()[0] > 0
