"""Fare models: a random forest on one month's feature file, and boosted trees
on four months with a random or a calendar split.

Every split is a seeded hash of trip_id or a day-of-month rule, so it does
not change with partitioning, and every report is one aggregate over the
scored rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.ml import boosting, trees
from tidewater.ml.metrics import split_regression_report
from tidewater.operators import cleaning, splits
from tidewater.operators import trips as ops
from tidewater.plans.taxi import DEFAULT_SEED, mean_fare_by_hour_of
from tidewater.session import fresh_work_dir
from tidewater.sources.tables import read_table
from tidewater.sources.text import read_float_matrix, write_csv

FIRST_MONTH = "2016-01"
MODEL_START, MODEL_END = "2016-01-01 00:00:00", "2016-05-01 00:00:00"

FOREST_FEATURES = [c for c in ops.MONTH_FEATURE_COLUMNS if c != "fare_amount"]
# Random-split model features: the full set without the weekend flag.
BOOSTED_FEATURES = [c for c in ops.FULL_FEATURE_COLUMNS if c != "is_weekend"]
HOLDOUT_FEATURES = list(ops.FULL_FEATURE_COLUMNS)


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


def in_model_months(df: DataFrame) -> DataFrame:
    start = F.to_timestamp_ntz(F.lit(MODEL_START))
    end = F.to_timestamp_ntz(F.lit(MODEL_END))
    return df.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))


# ---------------------------------------------------------------- feature file

def write_month_feature_file(spark: SparkSession, root: str, month: str | None = FIRST_MONTH,
                             out_dir: str | None = None) -> str:
    """Write the feature file of one month, or of all, as a headered CSV folder; returns its path."""
    path = out_dir or fresh_work_dir(spark, f"trip-features-{month or 'all'}")
    return write_csv(ops.month_feature_file(_trips(spark, root), month), path)


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """A feature file read back with every feature column as float (trip_id stays 64-bit)."""
    return read_float_matrix(spark, path, keys={"trip_id": T.LongType()})


def taxi_month_feature_file(spark: SparkSession, root: str, month: str = FIRST_MONTH,
                            out_dir: str | None = None) -> DataFrame:
    """One month of valid trips as the 12-column float feature file, written as CSV.

    Returns the rows as read back from the written folder.
    """
    return read_feature_file(spark, write_month_feature_file(spark, root, month, out_dir))


def trip_feature_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table of all months as CSV and read it back, features as float."""
    return read_feature_file(spark, write_month_feature_file(spark, root, None, out_dir))


# ---------------------------------------------------------------- forest

def taxi_forest_r2(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                   num_trees: int = 40, max_depth: int = 10, max_bins: int = 16,
                   month: str = FIRST_MONTH, out_dir: str | None = None) -> DataFrame:
    """40-tree random forest on one month's feature file; held-out R-squared."""
    feats = taxi_month_feature_file(spark, root, month, out_dir)
    data = trees.assemble(feats, FOREST_FEATURES).withColumn(
        "is_train", splits.is_train(seed, 0.75, F.col("trip_id")))
    model = trees.fit_forest(data.where("is_train"), "fare_amount", "trip_id", num_trees, max_depth,
                             max_bins, seed)
    return split_regression_report(model.transform(data), label="fare_amount") \
        .select("train_rows", "test_rows", "r2")


# ---------------------------------------------------------------- boosted, random split

@dataclass
class BoostedFareResult:
    report: DataFrame          # train_rows, test_rows, r2
    mean_fare_by_hour: DataFrame


# Features that already hold the fare; a model may use them to explain fares, not to foresee them.
FARE_PARTS = ["extra", "tip_amount", "total_amount"]


def fit_fares(train: DataFrame, features: list[str], rounds: int, seed: int = DEFAULT_SEED, least_gain: float = 0.0,
              penalty: float = 1.0) -> boosting.BoostedTrees:
    """Boosted regression trees for ``fare_amount``: rate 0.3, depth 8, 60% of the trips a tree."""
    settings = boosting.Settings(rounds=rounds, depth=8, rate=0.3, subsample=0.6, base=0.5, seed=seed,
                                 least_gain=least_gain, penalty=penalty)
    return boosting.fit(train, features, "fare_amount", F.col("trip_id"), settings)


def predicted_fares(model: boosting.BoostedTrees, trips: DataFrame) -> DataFrame:
    return model.score(trips, "prediction").withColumn("prediction", F.col("prediction")[0])


def boosted_fare_model(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                       rounds: int = 10, features: list[str] | None = None) -> BoostedFareResult:
    """Four months of valid trips, seeded 75/25 split by trip, boosted trees, R-squared.

    ``features`` may name any of the full features and ``FARE_PARTS``.
    """
    valid = ops.valid_trips(in_model_months(_trips(spark, root)))
    data = ops.full_features(valid, FARE_PARTS).withColumn("is_train", splits.is_train(seed, 0.75, F.col("trip_id")))
    model = fit_fares(data.where("is_train"), features or BOOSTED_FEATURES, rounds, seed)
    report = split_regression_report(predicted_fares(model, data), label="fare_amount") \
        .select("train_rows", "test_rows", "r2")
    return BoostedFareResult(report=report, mean_fare_by_hour=mean_fare_by_hour_of(valid))


def taxi_boosted_r2(spark: SparkSession, root: str, seed: int = DEFAULT_SEED,
                    rounds: int = 10) -> DataFrame:
    """Held-out R-squared of boosted trees over January-April with a random split."""
    return boosted_fare_model(spark, root, seed, rounds).report


def fare_model_trees(spark: SparkSession, root: str) -> DataFrame:
    """Every node of the regularised fare model: its split or value, its rows and what they still lack."""
    data = ops.full_features(ops.valid_trips(in_model_months(_trips(spark, root))), FARE_PARTS)
    return fit_fares(data, BOOSTED_FEATURES + FARE_PARTS, rounds=10, least_gain=1.0).nodes(spark)


# ---------------------------------------------------------------- boosted, calendar split

def holdout_frame(spark: SparkSession, root: str) -> DataFrame:
    """Conformed, valid January-April trips with the full features and a calendar split."""
    conformed = cleaning.conform_schema(in_model_months(_trips(spark, root)),
                                        ops.CONFORMED_TRIP_COLUMNS,
                                        aliases=ops.TRIP_COLUMN_ALIASES, keep=ops.TRIP_KEY)
    return ops.full_features(ops.valid_trips(conformed)).withColumn(
        "is_train", splits.calendar_split(F.col("day")) == "train")


def taxi_holdout_rmse(spark: SparkSession, root: str, rounds: int = 100,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Boosted trees trained on days 1-24 of each month; RMSE on days 25 onward."""
    data = holdout_frame(spark, root)
    model = fit_fares(data.where("is_train"), HOLDOUT_FEATURES, rounds, seed)
    return split_regression_report(predicted_fares(model, data), label="fare_amount") \
        .select("train_rows", "test_rows", "rmse")


def fare_boosting_curve(spark: SparkSession, root: str, rounds: int = 20,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Train and test RMSE after each boosting round, calendar split."""
    data = holdout_frame(spark, root)
    model = fit_fares(data.where("is_train"), HOLDOUT_FEATURES, rounds, seed)
    each = model.score_rounds(data, "rounds").select("is_train", "fare_amount", F.posexplode("rounds").alias("n", "fare"))
    side = F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    return each.groupBy((F.col("n") + 1).alias("round"), side.alias("split")).agg(
        F.sqrt(F.avg(F.pow(F.col("fare")[0] - F.col("fare_amount"), 2))).alias("rmse"))


TRIP_FEATURES_SQL = """
SELECT trip_id, CAST(passenger_count AS FLOAT) AS passenger_count,
       CAST(trip_distance AS FLOAT) AS trip_distance, CAST(rate_code AS FLOAT) AS rate_code,
       CAST(fare_amount AS FLOAT) AS fare_amount, CAST(hour(pickup_datetime) AS FLOAT) AS hour,
       CAST(year(pickup_datetime) AS FLOAT) AS year, CAST(month(pickup_datetime) AS FLOAT) AS month,
       CAST(day(pickup_datetime) AS FLOAT) AS day,
       CAST(trunc(pickup_latitude / 1e-2) / 1e2 AS FLOAT) AS pickup_latitude_r,
       CAST(trunc(pickup_longitude / 1e-2) / 1e2 AS FLOAT) AS pickup_longitude_r,
       CAST(trunc(dropoff_latitude / 1e-2) / 1e2 AS FLOAT) AS dropoff_latitude_r,
       CAST(trunc(dropoff_longitude / 1e-2) / 1e2 AS FLOAT) AS dropoff_longitude_r
FROM trips
WHERE fare_amount > 0 AND fare_amount < 500 AND passenger_count > 0 AND passenger_count < 6
  AND pickup_longitude > -75 AND pickup_longitude < -73
  AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_latitude > 40 AND dropoff_latitude < 42
"""

TAXI_MONTH_FEATURE_FILE_SQL = (
    TRIP_FEATURES_SQL + "  AND pickup_datetime >= TIMESTAMP '2016-01-01' AND pickup_datetime < TIMESTAMP '2016-02-01'")


def taxi_boosted_mean_fare_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean fare per pickup hour over the valid January-April trips of the boosted model."""
    return mean_fare_by_hour_of(ops.valid_trips(in_model_months(_trips(spark, root))))


TAXI_BOOSTED_MEAN_FARE_BY_HOUR_SQL = """
SELECT CAST(hour(pickup_datetime) AS INT) AS hour, count(*) AS trips, avg(fare_amount) AS mean_fare
FROM trips
WHERE pickup_datetime >= TIMESTAMP '2016-01-01' AND pickup_datetime < TIMESTAMP '2016-05-01'
  AND fare_amount > 0 AND fare_amount < 500 AND passenger_count > 0 AND passenger_count < 6
  AND pickup_longitude > -75 AND pickup_longitude < -73
  AND dropoff_longitude > -75 AND dropoff_longitude < -73
  AND pickup_latitude > 40 AND pickup_latitude < 42
  AND dropoff_latitude > 40 AND dropoff_latitude < 42
GROUP BY 1 ORDER BY 1
"""
