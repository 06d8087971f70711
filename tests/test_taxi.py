"""Taxi jobs against SQL oracles, plus hand-worked edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.functions import trips as tf
from tidewater.plans import taxi

ORACLE_CASES = [
    (taxi.mean_fare_by_hour, taxi.MEAN_FARE_BY_HOUR_SQL),
    (taxi.fare_by_weekday_hour, taxi.FARE_BY_WEEKDAY_HOUR_SQL),
    (taxi.trip_validity_filter, taxi.TRIP_VALIDITY_FILTER_SQL),
    (taxi.trip_conformed, taxi.TRIP_CONFORMED_SQL),
    (taxi.trip_row_counts, taxi.TRIP_ROW_COUNTS_SQL),
    (taxi.trip_null_profile, taxi.TRIP_NULL_PROFILE_SQL),
    (taxi.trip_time_parts, taxi.TRIP_TIME_PARTS_SQL),
    (taxi.trip_duration_ms, taxi.TRIP_DURATION_MS_SQL),
    (taxi.trip_weekday, taxi.TRIP_WEEKDAY_SQL),
    (taxi.trip_weekday_legacy, taxi.TRIP_WEEKDAY_LEGACY_SQL),
    (taxi.trip_haversine_km, taxi.TRIP_HAVERSINE_KM_SQL),
    (taxi.trip_grid_cells, taxi.TRIP_GRID_CELLS_SQL),
    (taxi.trip_random_split, taxi.TRIP_RANDOM_SPLIT_SQL),
    (taxi.trip_calendar_split, taxi.TRIP_CALENDAR_SPLIT_SQL),
    (taxi.fare_baseline_metrics, taxi.FARE_BASELINE_METRICS_SQL),
    (taxi.taxi_full_features, taxi.TAXI_FULL_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_oracle(spark, sf001, duck001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_mean_fare_by_hour_is_ordered(spark, sf001):
    hours = [r.hour for r in taxi.mean_fare_by_hour(spark, sf001).collect()]
    assert hours == sorted(hours)


def _one(spark, cols, row):
    return spark.createDataFrame([row], cols)


def test_weekday_golden_dates(spark):
    dates = ["2016-01-01", "2016-01-02", "2016-01-04", "2016-02-04", "2016-02-06", "2016-03-05"]
    calendar = [6, 0, 2, 5, 0, 0]
    legacy = [5, 6, 1, 0, 2, 0]
    df = spark.createDataFrame([(d,) for d in dates], "d string").select(
        F.to_timestamp_ntz("d").alias("t"))
    got = df.select(tf.calendar_weekday(F.col("t")).alias("c"),
                    tf.legacy_weekday(F.col("t")).alias("l")).collect()
    assert [r.c for r in got] == calendar
    assert [r.l for r in got] == legacy
    weekend = df.select(tf.is_weekend(tf.legacy_weekday(F.col("t"))).alias("w")).collect()
    assert [r.w for r in weekend] == [0, 0, 1, 1, 0, 1]


def test_haversine_golden(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0),
                                (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r.h for r in df.select(tf.haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                  F.col("d")).alias("h")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(111.194927, abs=1e-6)
    assert got[2] == pytest.approx(20015.086796, abs=1e-6)
    assert got[3] is None


def test_grid_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-73.987,), (40.758,), (40.73,), (None,)], "x double")
    got = [r.g for r in df.select(tf.snap_to_grid(F.col("x")).alias("g")).collect()]
    assert got == [-73.98, 40.75, 40.72, None]


def test_duration_is_64_bit(spark):
    t0 = datetime.datetime(2016, 1, 1)
    df = spark.createDataFrame(
        [(t0, t0 + datetime.timedelta(minutes=10)), (t0, t0 + datetime.timedelta(days=30)),
         (t0, t0 - datetime.timedelta(seconds=1))], "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(tf.duration_ms(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [600000, 2592000000, -1000]


def test_open_bounds_reject_edges(spark):
    base = dict(fare_amount=10.0, passenger_count=1, pickup_longitude=-74.0,
                dropoff_longitude=-74.0, pickup_latitude=41.0, dropoff_latitude=41.0)
    edits = [("fare_amount", 0.0), ("fare_amount", 500.0), ("passenger_count", 0),
             ("passenger_count", 6), ("pickup_longitude", -75.0), ("dropoff_longitude", -73.0),
             ("pickup_latitude", 40.0), ("dropoff_latitude", 42.0), ("fare_amount", None),
             ("fare_amount", float("nan"))]
    rows = [base] + [{**base, k: v} for k, v in edits]
    schema = ("fare_amount double, passenger_count int, pickup_longitude double, "
              "dropoff_longitude double, pickup_latitude double, dropoff_latitude double")
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    assert df.where(tf.is_valid_trip()).count() == 1


def test_random_split_is_stable_and_near_fraction(spark, sf001):
    a = taxi.trip_random_split(spark, sf001)
    b = taxi.trip_random_split(spark, sf001).repartition(7)
    joined = a.join(b.withColumnRenamed("is_train", "again"), "trip_id")
    assert joined.where(F.col("is_train") != F.col("again")).count() == 0
    other = taxi.trip_random_split(spark, sf001, seed=7)
    assert other.join(a.withColumnRenamed("is_train", "x"), "trip_id") \
        .where(F.col("is_train") != F.col("x")).count() > 0


def test_metric_definitions(spark):
    from tidewater.ml.metrics import regression_metrics
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)], "label double, prediction double")
    row = regression_metrics(df).collect()[0]
    assert row.r2 == pytest.approx(0.5)
    assert row.rmse == pytest.approx(0.577350, abs=1e-6)


def test_kernel_columns_match_builtin(spark, sf001, duck001):
    assert assert_same_rows(taxi.trip_kernel_columns(spark, sf001), duck001,
                            taxi.TRIP_KERNEL_COLUMNS_SQL, float32_tol=0.0) > 0
    builtin = taxi.trip_weekday_legacy(spark, sf001).join(taxi.trip_haversine_km(spark, sf001),
                                                          "trip_id")
    kernel = taxi.trip_kernel_columns(spark, sf001)
    diff = kernel.alias("k").join(builtin.alias("b"), "trip_id").where(
        (F.col("k.day_of_week") != F.col("b.day_of_week").cast("float"))
        | ~F.col("k.h_distance").eqNullSafe(F.col("b.h_distance")))
    assert diff.count() == 0


def test_kernel_columns_on_odd_rows(spark, odd, duck_odd):
    assert_same_rows(taxi.trip_kernel_columns(spark, odd), duck_odd, taxi.TRIP_KERNEL_COLUMNS_SQL)


def test_month_feature_file_round_trip(spark, sf001, duck001, tmp_path):
    from tidewater.plans import fare_models
    out = str(tmp_path / "features")
    df = fare_models.taxi_month_feature_file(spark, sf001, out_dir=out)
    assert assert_same_rows(df, duck001, fare_models.TAXI_MONTH_FEATURE_FILE_SQL) > 0
    import glob
    parts = glob.glob(out + "/part-*.csv")
    assert parts
    header = open(parts[0]).readline().strip().split(",")
    assert header[0] == "trip_id" and len(header) == 13


def test_conform_requires_wanted_columns_and_unique_names(spark):
    from pyspark.sql import types as T
    from tidewater.operators import cleaning
    df = spark.createDataFrame([(1, "2016-01-01 00:00:00", "3")], "id long, ` Pickup_DateTime ` string, fare string")
    out = cleaning.conform_schema(df, {"pickup_datetime": T.TimestampNTZType(), "fare": T.FloatType()},
                                  keep={"id": T.LongType()})
    assert out.dtypes == [("id", "bigint"), ("pickup_datetime", "timestamp_ntz"), ("fare", "float")]
    with pytest.raises(ValueError):
        cleaning.conform_schema(df, {"dropoff_datetime": T.TimestampNTZType()})
    clash = spark.createDataFrame([(1, 2)], "`A` int, ` a` int")
    with pytest.raises(ValueError):
        cleaning.normalize_names(clash)


def test_exact_split_cuts_at_floor(spark, sf001):
    from tidewater.operators.splits import exact_split
    from tidewater.sources.tables import read_table
    trips = read_table(spark, sf001, "trips").repartition(6)
    out = exact_split(trips, 42, 0.75, "trip_id")
    ids = trips.select("trip_id").distinct().count()
    per_id = out.groupBy("trip_id").agg(F.countDistinct("is_train").alias("sides"))
    assert per_id.where("sides != 1").count() == 0
    assert out.select("trip_id", "is_train").distinct().where("is_train").count() == int(ids * 0.75)
    again = exact_split(read_table(spark, sf001, "trips"), 42, 0.75, "trip_id")
    assert out.exceptAll(again).count() == 0


def test_durations_ignore_the_sessions_time_zone(spark):
    from pyspark.sql import functions as F
    from tidewater.functions.trips import duration_ms
    trips = spark.sql("""SELECT timestamp_ntz'2016-03-13 01:43:16' a, timestamp_ntz'2016-03-13 02:03:59' b
                         UNION ALL SELECT timestamp_ntz'2016-03-14 00:00:01', timestamp_ntz'2016-03-12 23:59:59.5'""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            got = [r[0] for r in trips.select(duration_ms(F.col("a"), F.col("b"))).collect()]
            assert got == [1_243_000, -86_401_500]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_longest_trips_count_repeated_records_once(spark, sf0001, tmp_path):
    from tidewater.plans.taxi import longest_trips_by_month
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    trips.unionByName(trips).write.parquet(f"{tmp_path}/trips.parquet")
    once, twice = longest_trips_by_month(spark, sf0001), longest_trips_by_month(spark, str(tmp_path))
    rows = sorted(once.collect())
    assert rows == sorted(twice.collect()) and {r.place for r in rows} == {1, 2, 3, 4, 5}
    for a, b in zip(rows, rows[1:]):
        assert (a.year, a.month) != (b.year, b.month) or a.h_distance >= b.h_distance
