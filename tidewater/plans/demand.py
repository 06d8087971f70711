"""Forecast taxi pickups by map cell and hour for the last week of a trip table."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.trips import snap_to_grid
from tidewater.operators import trips as ops
from tidewater.rounds import materialized
from tidewater.sources.tables import read_table

CELL = ["lat", "lon"]


def pickups(trips: DataFrame) -> DataFrame:
    """``(day, hour, lat, lon)`` of every valid trip; copies of a trip count once."""
    return ops.valid_trips(trips).select(
        "trip_id", F.to_date("pickup_datetime").alias("day"), F.hour("pickup_datetime").alias("hour"),
        snap_to_grid(F.col("pickup_latitude")).alias("lat"), snap_to_grid(F.col("pickup_longitude")).alias("lon"),
    ).dropDuplicates(["trip_id"]).drop("trip_id")


def _is_weekend(day: Column) -> Column:
    return F.weekday(day) >= 5


def forecast_demand(trips: DataFrame) -> DataFrame:
    """Expected and real pickups for every hour of the last week and every cell seen before it.

    A cell's forecast is its mean count at that hour over all earlier working days
    or weekend days, whichever kind the day is; days without a trip count as 0.
    Where the history holds no day of the kind, all its days count.
    """
    counts = materialized(pickups(trips).groupBy("day", "hour", *CELL).agg(F.count(F.lit(1)).alias("trips")), "pickups")
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    first, last = first or datetime.date(1970, 1, 1), last or datetime.date(1970, 1, 1)
    start = last - datetime.timedelta(days=6)
    days = [first + datetime.timedelta(days=i) for i in range((start - first).days)]
    weekends = sum(d.weekday() >= 5 for d in days)
    earlier = counts.where(F.col("day") < F.lit(start))
    by_kind = earlier.groupBy("hour", *CELL).agg(
        F.sum("trips").alias("any"), F.sum(F.when(_is_weekend(F.col("day")), F.col("trips")).otherwise(0)).alias("weekend"))
    past = F.coalesce(F.col("any"), F.lit(0)), F.coalesce(F.col("weekend"), F.lit(0))
    total = F.lit(max(len(days), 1))
    forecast = F.when(_is_weekend(F.col("day")), past[1] / weekends if weekends else past[0] / total).otherwise(
        (past[0] - past[1]) / (len(days) - weekends) if len(days) > weekends else past[0] / total)
    hours = earlier.select(*CELL).distinct().select(
        *CELL, F.explode(F.sequence(F.lit(start), F.lit(last))).alias("day")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (hours.join(counts, ["day", "hour", *CELL], "left").join(by_kind, ["hour", *CELL], "left").select(
        "day", "hour", F.col("lat").alias("pickup_latitude_r"), F.col("lon").alias("pickup_longitude_r"),
        F.coalesce("trips", F.lit(0)).alias("trips"), forecast.cast("double").alias("forecast")))


def taxi_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and real pickups per cell and hour of the last week."""
    return forecast_demand(read_table(spark, root, "trips"))
