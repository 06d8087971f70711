"""Physical plan shapes that matter at scale: pushdown, pruning, no Python in
the feature jobs, no shuffle where none is needed, partitioned windows."""

from __future__ import annotations

import re

from tidewater.plans import devices, fare_models, mortgage, taxi
from tidewater.operators import trips as ops
from tidewater.sources.tables import read_table


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def _no_python(plan: str) -> bool:
    return not re.search(r"(ArrowEvalPython|BatchEvalPython|FlatMapGroupsIn|MapInPandas|MapInArrow)", plan)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(taxi.mean_fare_by_hour(spark, sf001))
    assert "GreaterThan(fare_amount,0.0)" in plan
    assert "LessThan(passenger_count,6)" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "total_amount" not in scan and "tip_amount" not in scan


def test_feature_jobs_stay_in_the_jvm(spark, sf001):
    assert _no_python(_plan(taxi.taxi_full_features(spark, sf001)))
    assert _no_python(_plan(mortgage.mortgage_feature_matrix(spark, sf001)))


def test_month_feature_file_has_no_shuffle(spark, sf001):
    plan = _plan(ops.month_feature_file(read_table(spark, sf001, "trips")))
    assert "Exchange" not in plan and _no_python(plan)


def test_full_features_have_no_shuffle(spark, sf001):
    assert "Exchange" not in _plan(taxi.taxi_full_features(spark, sf001))


def test_windows_are_partitioned_by_loan(spark, sf001):
    plan = _plan(mortgage.mortgage_feature_matrix(spark, sf001))
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window "))
               or " Window [" in line]
    assert windows
    for line in windows:
        assert "windowspecdefinition(loan_id" in line


def test_device_labels_are_broadcast_and_sums_combine_map_side(spark, sf001):
    plan = _plan(devices.device_hour_traffic(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_model_months_filter_is_pushed(spark, sf001):
    plan = _plan(fare_models.taxi_boosted_mean_fare_by_hour(spark, sf001))
    assert "GreaterThanOrEqual(pickup_datetime" in plan
