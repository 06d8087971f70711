"""Model jobs checked by held-out laws rather than exact values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import trips as ops
from tidewater.plans import device_models as DM
from tidewater.plans import devices as D
from tidewater.plans import fare_models as FM
from tidewater.sources.tables import read_table


def test_forest_r2_and_split(spark, sf001, tmp_path):
    row = FM.taxi_forest_r2(spark, sf001, out_dir=str(tmp_path / "f")).collect()[0]
    total = ops.month_feature_file(read_table(spark, sf001, "trips")).count()
    assert row.train_rows + row.test_rows == total
    assert row.r2 > 0.6


def test_boosted_r2_and_side_table(spark, sf001):
    result = FM.boosted_fare_model(spark, sf001)
    row = result.report.collect()[0]
    valid = ops.valid_trips(FM.in_model_months(read_table(spark, sf001, "trips"))).count()
    assert row.train_rows + row.test_rows == valid
    assert row.r2 > 0.6
    hours = result.mean_fare_by_hour.collect()
    assert sum(r.trips for r in hours) == valid


def _mean_predictor_rmse(spark, root):
    data = FM.holdout_frame(spark, root)
    mean = data.where("is_train").agg(F.avg("fare_amount")).first()[0]
    return data.where("not is_train").agg(
        F.sqrt(F.avg(F.pow(F.col("fare_amount") - F.lit(mean), 2)))).first()[0]


def test_holdout_rmse_beats_mean(spark, sf001):
    row = FM.taxi_holdout_rmse(spark, sf001, rounds=20).collect()[0]
    data = FM.holdout_frame(spark, sf001)
    assert row.train_rows == data.where("is_train").count()
    assert row.test_rows == data.where("not is_train").count()
    assert row.rmse < _mean_predictor_rmse(spark, sf001)


def test_fare_curve_laws(spark, sf001):
    rows = FM.fare_boosting_curve(spark, sf001, rounds=20).collect()
    assert len(rows) == 40
    train = {r["round"]: r.rmse for r in rows if r.split == "train"}
    test = {r["round"]: r.rmse for r in rows if r.split == "test"}
    assert train[20] < train[1]
    assert test[20] < _mean_predictor_rmse(spark, sf001)


@pytest.fixture(scope="module")
def device_model(spark, sf001):
    return DM.train_device_model(spark, sf001)


def _majority_test_error(spark, sf001):
    split = D.device_hour_split(spark, sf001)
    train_major = (split.where("is_train").groupBy("category_id").count()
                   .orderBy(F.desc("count"), "category_id").first().category_id)
    return split.where("not is_train").agg(
        F.avg((F.col("category_id") != train_major).cast("double"))).first()[0]


def test_device_classifier_laws(spark, sf001, device_model):
    row = DM.device_hour_classifier(spark, sf001).collect()[0]
    assert row.num_class == 5
    assert row.train_rows + row.test_rows == D.device_hour_traffic(spark, sf001).count()
    assert row.error_rate < _majority_test_error(spark, sf001)


def test_device_predictions_are_known_classes(spark, sf001, device_model):
    preds = DM.device_softmax_boosting(spark, sf001)
    classes = {r.category_id for r in read_table(spark, sf001, "device_labels").collect()}
    assert {r.prediction for r in preds.select("prediction").distinct().collect()} <= classes
    assert preds.count() == D.device_hour_split(spark, sf001).where("not is_train").count()


def test_device_curve_laws(spark, sf001, device_model):
    rows = DM.device_boosting_curve(spark, sf001).collect()
    assert len(rows) == 40
    train = {r["round"]: r.error for r in rows if r.split == "train"}
    assert train[20] <= train[1]


def test_models_keep_rows_with_missing_features(spark, odd, tmp_path):
    row = FM.taxi_forest_r2(spark, odd, num_trees=5, out_dir=str(tmp_path / "f")).collect()[0]
    total = ops.month_feature_file(read_table(spark, odd, "trips")).count()
    assert row.train_rows + row.test_rows == total
    boosted = FM.taxi_boosted_r2(spark, odd, rounds=3).collect()[0]
    valid = ops.valid_trips(FM.in_model_months(read_table(spark, odd, "trips"))).count()
    assert boosted.train_rows + boosted.test_rows == valid


def test_device_boosting_resumes_after_a_stop(spark, sf001):
    import uuid
    from tidewater.rounds import RoundStore
    log = read_table(spark, sf001, "conn_log")
    labels = read_table(spark, sf001, "device_labels")
    store = RoundStore(spark, "test-device-resume", uuid.uuid4().hex)
    first = DM.classify_devices(log, labels, rounds=2, store=store)
    assert store.last_complete("trees") == 2
    # A later run with more rounds starts from the stored round 2.
    resumed = DM.classify_devices(log, labels, rounds=3, store=store)
    assert store.last_complete("trees") == 3
    fresh = DM.classify_devices(log, labels, rounds=3,
                                store=RoundStore(spark, "test-device-resume", uuid.uuid4().hex))
    assert (resumed.trees.trees == fresh.trees.trees).all()
    assert (first.trees.trees == fresh.trees.trees[:2]).all()
