"""Taxi trip jobs: cleaning, time and geographic features, profiles and splits.

All of these are narrow projections and filters over ``trips`` except the
per-hour and per-weekday aggregates (one partial + final aggregate) and the
per-trip split (one aggregate on trip_id to fold repeated rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.ml.metrics import regression_metrics
from tidewater.operators import cleaning, splits
from tidewater.operators import trips as ops
from tidewater.sources.tables import read_table

DEFAULT_SEED = 42


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def mean_fare_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare and trip count of valid trips per pickup hour, in hour order."""
    return mean_fare_by_hour_of(ops.valid_trips(_trips(spark, root)))


def mean_fare_by_hour_of(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare"))
            .orderBy("hour"))


MEAN_FARE_BY_HOUR_SQL = """
SELECT CAST(hour(pickup_datetime) AS INT) AS hour, count(*) AS trips,
       avg(fare_amount) AS mean_fare
FROM trips
WHERE fare_amount > 0 AND fare_amount < 500 AND passenger_count > 0 AND passenger_count < 6
  AND pickup_longitude > -75 AND pickup_longitude < -73
  AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_latitude > 40 AND dropoff_latitude < 42
GROUP BY 1 ORDER BY 1
"""

_VALID_WHERE = """fare_amount > 0 AND fare_amount < 500 AND passenger_count > 0 AND passenger_count < 6
  AND pickup_longitude > -75 AND pickup_longitude < -73
  AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_latitude > 40 AND dropoff_latitude < 42"""


def fare_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare and count of valid trips per calendar weekday and pickup hour."""
    valid = ops.valid_trips(_trips(spark, root))
    return (valid.groupBy(tf.calendar_weekday(F.col("pickup_datetime")).alias("day_of_week"),
                          F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("mean_fare")))


FARE_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST((dayofweek(pickup_datetime) + 1) % 7 AS INT) AS day_of_week,
       CAST(hour(pickup_datetime) AS INT) AS hour, count(*) AS trips,
       avg(fare_amount) AS mean_fare
FROM trips WHERE {_VALID_WHERE}
GROUP BY 1, 2
"""


def trip_validity_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose fare, passengers and coordinates lie inside the open bounds."""
    return ops.valid_trips(_trips(spark, root))


TRIP_VALIDITY_FILTER_SQL = f"SELECT * FROM trips WHERE {_VALID_WHERE}"


def trip_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Trips conformed to the ten wanted columns, 32-bit numbers, -1 for missing numbers."""
    return cleaning.conform_schema(_trips(spark, root), ops.CONFORMED_TRIP_COLUMNS,
                                   aliases=ops.TRIP_COLUMN_ALIASES, keep=ops.TRIP_KEY)


TRIP_CONFORMED_SQL = """
SELECT trip_id, pickup_datetime, dropoff_datetime,
       coalesce(CAST(passenger_count AS INT), -1) AS passenger_count,
       coalesce(CAST(trip_distance AS FLOAT), -1) AS trip_distance,
       coalesce(CAST(pickup_longitude AS FLOAT), -1) AS pickup_longitude,
       coalesce(CAST(pickup_latitude AS FLOAT), -1) AS pickup_latitude,
       coalesce(CAST(rate_code AS INT), -1) AS rate_code,
       coalesce(CAST(dropoff_longitude AS FLOAT), -1) AS dropoff_longitude,
       coalesce(CAST(dropoff_latitude AS FLOAT), -1) AS dropoff_latitude,
       coalesce(CAST(fare_amount AS FLOAT), -1) AS fare_amount
FROM trips
"""


def trip_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts before filtering, after it, and on each side of the calendar split."""
    valid = tf.is_valid_trip()
    day = F.dayofmonth("pickup_datetime")
    return cleaning.count_rows(_trips(spark, root), {
        "raw_rows": F.lit(True),
        "valid_rows": valid,
        "train_rows": valid & (day < 25),
        "test_rows": valid & (day >= 25),
    })


TRIP_ROW_COUNTS_SQL = f"""
SELECT count(*) AS raw_rows,
       count(*) FILTER (WHERE {_VALID_WHERE}) AS valid_rows,
       count(*) FILTER (WHERE ({_VALID_WHERE}) AND day(pickup_datetime) < 25) AS train_rows,
       count(*) FILTER (WHERE ({_VALID_WHERE}) AND day(pickup_datetime) >= 25) AS test_rows
FROM trips
"""


def trip_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count of every trip column."""
    return cleaning.null_profile(_trips(spark, root))


TRIP_COLUMNS = ["trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
                "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
                "store_and_fwd_flag", "dropoff_longitude", "dropoff_latitude", "payment_type",
                "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "surcharge",
                "total_amount"]

TRIP_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM trips"
    for c in TRIP_COLUMNS)


def trip_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Hour, year, month and day of month of each pickup."""
    return _trips(spark, root).select(
        "trip_id", *[v.alias(k) for k, v in ops.time_parts().items()])


TRIP_TIME_PARTS_SQL = """
SELECT trip_id, CAST(hour(pickup_datetime) AS INT) AS hour, CAST(year(pickup_datetime) AS INT) AS year,
       CAST(month(pickup_datetime) AS INT) AS month, CAST(day(pickup_datetime) AS INT) AS day
FROM trips
"""


def trip_duration_ms(spark: SparkSession, root: str) -> DataFrame:
    """Drop-off minus pickup in milliseconds, 64-bit, negatives kept."""
    return _trips(spark, root).select(
        "trip_id", tf.duration_ms(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("diff"))


TRIP_DURATION_MS_SQL = """
SELECT trip_id, epoch_ms(dropoff_datetime) - epoch_ms(pickup_datetime) AS diff FROM trips
"""


def trip_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Calendar weekday code (0 Saturday ... 6 Friday) and weekend flag of each pickup."""
    dow = tf.calendar_weekday(F.col("pickup_datetime"))
    return _trips(spark, root).select("trip_id", dow.alias("day_of_week"),
                                      tf.is_weekend(dow).alias("is_weekend"))


TRIP_WEEKDAY_SQL = """
SELECT trip_id, CAST((dayofweek(pickup_datetime) + 1) % 7 AS INT) AS day_of_week,
       CAST(((dayofweek(pickup_datetime) + 1) % 7) < 2 AS INT) AS is_weekend
FROM trips
"""


def trip_weekday_legacy(spark: SparkSession, root: str) -> DataFrame:
    """The original kernel's weekday code, shifted in January and February."""
    dow = tf.legacy_weekday(F.col("pickup_datetime"))
    return _trips(spark, root).select("trip_id", dow.alias("day_of_week"),
                                      tf.is_weekend(dow).alias("is_weekend"))


_LEGACY_DOW = """(((dayofweek(pickup_datetime) + 1) % 7
    + CASE month(pickup_datetime) WHEN 1 THEN 6 WHEN 2 THEN 2 ELSE 0 END) % 7)"""

TRIP_WEEKDAY_LEGACY_SQL = f"""
SELECT trip_id, CAST({_LEGACY_DOW} AS INT) AS day_of_week,
       CAST({_LEGACY_DOW} < 2 AS INT) AS is_weekend
FROM trips
"""


def trip_haversine_km(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle distance in km between pickup and drop-off."""
    return _trips(spark, root).select("trip_id", ops.haversine_column().alias("h_distance"))


def longest_trips_by_month(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` longest valid trips of each pickup month, repeated records counted once."""
    pickup = F.col("pickup_datetime")
    km = tf.haversine_km(*[F.col(c) for c in ("pickup_latitude", "pickup_longitude",
                                              "dropoff_latitude", "dropoff_longitude")])
    trips = ops.valid_trips(_trips(spark, root)).dropDuplicates(["trip_id"]).select(
        F.year(pickup).alias("year"), F.month(pickup).alias("month"), "trip_id", "pickup_datetime",
        km.alias("h_distance"), "trip_distance", "fare_amount")
    order = Window.partitionBy("year", "month").orderBy(F.desc("h_distance"), "trip_id")
    return trips.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select(
        "year", "month", "place", "trip_id", "pickup_datetime", "h_distance", "trip_distance", "fare_amount")


TRIP_HAVERSINE_KM_SQL = """
SELECT trip_id, CAST(2 * 6371e0 * asin(sqrt(least_a)) AS FLOAT) AS h_distance
FROM (SELECT trip_id,
             CASE WHEN a > 1 THEN 1e0 ELSE a END AS least_a
      FROM (SELECT trip_id,
                   pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
                   + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
                     * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS a
            FROM trips))
"""


def trip_grid_cells(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates snapped to a 0.01-degree grid, truncating toward zero."""
    return _trips(spark, root).select("trip_id", *[v.alias(k) for k, v in ops.grid_cells().items()])


TRIP_GRID_CELLS_SQL = "SELECT trip_id, " + ", ".join(
    f"trunc({c} / 1e-2) / 1e2 AS {c}_r" for c in ops.GRID_COLUMNS) + " FROM trips"


def trip_random_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                      fraction: float = 0.75) -> DataFrame:
    """Seeded 75/25 train assignment per distinct trip id, independent of partitioning."""
    ids = _trips(spark, root).select("trip_id").distinct()
    return ids.select("trip_id", splits.is_train(seed, fraction, F.col("trip_id")).alias("is_train"))


def random_split_sql(seed: int = DEFAULT_SEED, fraction: float = 0.75) -> str:
    return f"""
SELECT trip_id,
       CAST(('0x' || substr(md5('{seed}:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS UBIGINT)
           / 4294967296e0 < {fraction!r} AS is_train
FROM (SELECT DISTINCT trip_id FROM trips)
"""


TRIP_RANDOM_SPLIT_SQL = random_split_sql()


def trip_calendar_split(spark: SparkSession, root: str) -> DataFrame:
    """Valid trips split into days 1-24 (train) and 25 onward (test) of each month."""
    day = F.dayofmonth("pickup_datetime")
    return ops.valid_trips(_trips(spark, root)).select(
        "trip_id", day.alias("day"), splits.calendar_split(day).alias("split"))


TRIP_CALENDAR_SPLIT_SQL = f"""
SELECT trip_id, CAST(day(pickup_datetime) AS INT) AS day,
       CASE WHEN day(pickup_datetime) < 25 THEN 'train' ELSE 'test' END AS split
FROM trips WHERE {_VALID_WHERE}
"""


def fare_baseline_metrics(spark: SparkSession, root: str, base: float = 2.5,
                          per_mile: float = 2.5) -> DataFrame:
    """R-squared and RMSE of the fixed predictor ``base + per_mile * distance``."""
    valid = ops.valid_trips(_trips(spark, root)).where(F.col("trip_distance").isNotNull())
    scored = valid.select(F.col("fare_amount").alias("label"),
                          (F.lit(base) + F.lit(per_mile) * F.col("trip_distance")).alias("prediction"))
    return regression_metrics(scored)


FARE_BASELINE_METRICS_SQL = f"""
SELECT count(*) AS rows,
       1 - sum((fare_amount - p) * (fare_amount - p)) / (var_pop(fare_amount) * count(*)) AS r2,
       sqrt(avg((p - fare_amount) * (p - fare_amount))) AS rmse
FROM (SELECT fare_amount, 2.5e0 + 2.5e0 * trip_distance AS p
      FROM trips WHERE {_VALID_WHERE} AND trip_distance IS NOT NULL)
"""


def taxi_full_features(spark: SparkSession, root: str) -> DataFrame:
    """The fare and 19 features of every valid trip."""
    return ops.full_features(ops.valid_trips(_trips(spark, root)))


TAXI_FULL_FEATURES_SQL = f"""
SELECT trip_id, fare_amount, passenger_count, trip_distance, pickup_longitude, pickup_latitude,
       rate_code, dropoff_longitude, dropoff_latitude,
       CAST(hour(pickup_datetime) AS INT) AS hour, CAST(year(pickup_datetime) AS INT) AS year,
       CAST(month(pickup_datetime) AS INT) AS month, CAST(day(pickup_datetime) AS INT) AS day,
       epoch_ms(dropoff_datetime) - epoch_ms(pickup_datetime) AS diff,
       trunc(pickup_latitude / 1e-2) / 1e2 AS pickup_latitude_r,
       trunc(pickup_longitude / 1e-2) / 1e2 AS pickup_longitude_r,
       trunc(dropoff_latitude / 1e-2) / 1e2 AS dropoff_latitude_r,
       trunc(dropoff_longitude / 1e-2) / 1e2 AS dropoff_longitude_r,
       CAST(2 * 6371e0 * asin(sqrt(CASE WHEN a > 1 THEN 1e0 ELSE a END)) AS FLOAT) AS h_distance,
       CAST((dayofweek(pickup_datetime) + 1) % 7 AS INT) AS day_of_week,
       CAST((dayofweek(pickup_datetime) + 1) % 7 < 2 AS INT) AS is_weekend
FROM (SELECT *,
             pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
             + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
               * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS a
      FROM trips WHERE {_VALID_WHERE})
"""


def trip_kernel_columns(spark: SparkSession, root: str) -> DataFrame:
    """Weekday and great-circle kernels run as a user row function appending typed columns."""
    from pyspark.sql import types as T

    from tidewater.functions.udf import apply_rows, trip_kernels

    trips = _trips(spark, root).select(
        "trip_id", F.dayofmonth("pickup_datetime").alias("day"),
        F.month("pickup_datetime").alias("month"), F.year("pickup_datetime").alias("year"),
        *ops.GRID_COLUMNS)
    out = apply_rows(trips, trip_kernels,
                     ["day", "month", "year", *ops.GRID_COLUMNS],
                     {"day_of_week": T.FloatType(), "h_distance": T.FloatType()})
    return out.select("trip_id", "day_of_week", "h_distance")


TRIP_KERNEL_COLUMNS_SQL = f"""
SELECT trip_id, CAST({_LEGACY_DOW} AS FLOAT) AS day_of_week,
       CAST(2 * 6371e0 * asin(sqrt(CASE WHEN a > 1 THEN 1e0 ELSE a END)) AS FLOAT) AS h_distance
FROM (SELECT *,
             pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
             + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
               * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2) AS a
      FROM trips)
"""
