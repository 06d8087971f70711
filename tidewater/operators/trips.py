"""Trip feature operators: validity filter, full feature set, monthly feature file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import trips as tf

# Names, order and types a conformed trip table carries (the row key trip_id
# is carried in front).  Integer counts and codes are 32-bit, amounts and
# coordinates 32-bit floating point.
CONFORMED_TRIP_COLUMNS = {
    "pickup_datetime": T.TimestampNTZType(),
    "dropoff_datetime": T.TimestampNTZType(),
    "passenger_count": T.IntegerType(),
    "trip_distance": T.FloatType(),
    "pickup_longitude": T.FloatType(),
    "pickup_latitude": T.FloatType(),
    "rate_code": T.IntegerType(),
    "dropoff_longitude": T.FloatType(),
    "dropoff_latitude": T.FloatType(),
    "fare_amount": T.FloatType(),
}

# The row key carried through conforming.
TRIP_KEY = {"trip_id": T.LongType()}

# Header spellings used by different releases of the trip files, mapped to ours.
TRIP_COLUMN_ALIASES = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "ratecodeid": "rate_code",
}

GRID_COLUMNS = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]

# Columns of the monthly feature file, after the row key trip_id.
MONTH_FEATURE_COLUMNS = [
    "passenger_count", "trip_distance", "rate_code", "fare_amount", "hour", "year", "month",
    "day", "pickup_latitude_r", "pickup_longitude_r", "dropoff_latitude_r", "dropoff_longitude_r",
]

# Model features of the full feature set; the label is fare_amount.
FULL_FEATURE_COLUMNS = [
    "passenger_count", "trip_distance", "pickup_longitude", "pickup_latitude", "rate_code",
    "dropoff_longitude", "dropoff_latitude", "hour", "year", "month", "day", "diff",
    "pickup_latitude_r", "pickup_longitude_r", "dropoff_latitude_r", "dropoff_longitude_r",
    "h_distance", "day_of_week", "is_weekend",
]


def valid_trips(df: DataFrame) -> DataFrame:
    """Rows whose fare, passenger count and coordinates lie inside the open bounds."""
    return df.where(tf.is_valid_trip())


def time_parts(ts: str = "pickup_datetime") -> dict:
    t = F.col(ts)
    return {"hour": F.hour(t), "year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t)}


def grid_cells() -> dict:
    return {f"{c}_r": tf.snap_to_grid(F.col(c)) for c in GRID_COLUMNS}


def haversine_column():
    return tf.haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                           F.col("dropoff_latitude"), F.col("dropoff_longitude")).cast("float")


def full_features(df: DataFrame, others: Sequence[str] = ()) -> DataFrame:
    """The fare and 19 features of each row, in one projection with no timestamps.

    ``others`` names further columns to keep, such as tips and totals.
    """
    dow = tf.calendar_weekday(F.col("pickup_datetime"))
    parts = time_parts()
    cells = grid_cells()
    return df.select(
        "trip_id", "fare_amount", "passenger_count", "trip_distance", "pickup_longitude",
        "pickup_latitude", "rate_code", "dropoff_longitude", "dropoff_latitude",
        *[v.alias(k) for k, v in parts.items()],
        tf.duration_ms(F.col("pickup_datetime"), F.col("dropoff_datetime")).alias("diff"),
        *[v.alias(k) for k, v in cells.items()],
        haversine_column().alias("h_distance"),
        dow.alias("day_of_week"),
        tf.is_weekend(dow).alias("is_weekend"),
        *others,
    )


def in_month(ts: str, month: str):
    """Predicate: ``ts`` falls in calendar month ``month`` ('yyyy-MM'); a pushable range."""
    start = F.to_timestamp_ntz(F.lit(f"{month}-01 00:00:00"))
    return (F.col(ts) >= start) & (F.col(ts) < F.timestamp_add("MONTH", F.lit(1), start))


def month_feature_file(df: DataFrame, month: str | None = "2016-01") -> DataFrame:
    """Valid trips of one month, or of all, as the 12-column float feature file (plus trip_id)."""
    rows = valid_trips(df if month is None else df.where(in_month("pickup_datetime", month)))
    feats = {**time_parts(), **grid_cells()}
    return rows.select(
        "trip_id",
        *[(feats[c] if c in feats else F.col(c)).cast("float").alias(c)
          for c in MONTH_FEATURE_COLUMNS])
