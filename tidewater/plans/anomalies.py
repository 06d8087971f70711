"""What stands out: device-hours with unusual traffic, and map cells where pickups concentrate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.trips import snap_to_grid
from tidewater.operators import trips as ops
from tidewater.plans.devices import DEVICE_HOUR_TRAFFIC_SQL, device_hours
from tidewater.rounds import materialized
from tidewater.sources.tables import read_table

WEEK_HOURS = 168
LEAST_HOURS = 24


def _median(values: Column) -> Column:
    """The median of an array; of an even number of values, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def traffic_anomalies(hours: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """How far each device-hour's IP bytes lie from the median of the same device's past week.

    The distance is in units of the median distance of those hours.  With fewer
    than ``least_hours`` of them, or no spread, there is no score.
    """
    past = Window.partitionBy("mac").orderBy("hour_time_bin").rangeBetween(-WEEK_HOURS, -1)
    rows = hours.select("mac", "hour_time_bin", "ip_bytes", F.collect_list("ip_bytes").over(past).alias("past"))
    rows = rows.withColumn("usual", F.when(F.size("past") >= least_hours, _median(F.col("past"))))
    rows = rows.withColumn("spread", _median(F.transform("past", lambda x: F.abs(x - F.col("usual")))))
    return rows.select("mac", "hour_time_bin", "ip_bytes", F.size("past").cast("long").alias("past_hours"),
                       "usual", "spread", F.try_divide(F.col("ip_bytes") - F.col("usual"), F.col("spread")).alias("score"))


def device_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Unusual traffic of every labelled device-hour."""
    return traffic_anomalies(device_hours(spark, root))


DEVICE_TRAFFIC_ANOMALIES_SQL = f"""
WITH hours AS ({DEVICE_HOUR_TRAFFIC_SQL}),
past AS (
  SELECT mac, hour_time_bin, ip_bytes, coalesce(list(ip_bytes) OVER (
           PARTITION BY mac ORDER BY hour_time_bin RANGE BETWEEN 168 PRECEDING AND 1 PRECEDING), []) AS past
  FROM hours),
usual AS (SELECT *, CASE WHEN len(past) >= 24 THEN list_median(past) END AS usual FROM past),
spread AS (SELECT *, list_median([abs(x - usual) FOR x IN past]) AS spread FROM usual)
SELECT mac, hour_time_bin, ip_bytes, len(past) AS past_hours, usual, spread,
       (ip_bytes - usual) / nullif(spread, 0) AS score FROM spread
"""


def hotspots(trips: DataFrame) -> DataFrame:
    """Getis-Ord Gi* score of every day and hundredth-degree cell with pickups.

    The score compares the trips in a cell and its up to 26 neighbours in space
    and time with what the mean over the whole cube, empty cells included,
    would give.  Each cell hands its count to its neighbours, so no cells are
    compared in pairs.
    """
    day = F.to_date("pickup_datetime")
    cells = (ops.valid_trips(trips).select("trip_id", day.alias("day"), *[
        F.round(snap_to_grid(F.col(c)) * 100).cast("int").alias(n) for c, n in (
            ("pickup_latitude", "lat"), ("pickup_longitude", "lon"))])
        .dropDuplicates(["trip_id"]).groupBy(F.datediff("day", F.lit("1970-01-01")).alias("t"), "lat", "lon")
        .agg(F.count(F.lit(1)).alias("trips")))
    axes = ["t", "lat", "lon"]
    cells = materialized(cells, "trip-cells")
    cube = cells.agg(*[f(a).alias(f"{n}_{a}") for a in axes for n, f in (("low", F.min), ("high", F.max))],
                     F.sum("trips").cast("double").alias("total"),
                     F.sum(F.col("trips") * F.col("trips")).cast("double").alias("squares")).first().asDict()
    steps = F.sequence(F.lit(-1), F.lit(1))
    given = cells
    for a in axes:
        given = given.withColumn("step", F.explode(steps)).withColumn(a, F.col(a) + F.col("step")).drop("step")
    nearby = given.groupBy(*axes).agg(F.sum("trips").alias("nearby_trips"))
    if cube["total"] is None:
        cube = dict.fromkeys(cube, 0)
    n, w = 1.0, F.lit(1.0)
    for a in axes:
        low, high = cube[f"low_{a}"], cube[f"high_{a}"]
        n *= high - low + 1
        w = w * (F.least(F.col(a) + 1, F.lit(high)) - F.greatest(F.col(a) - 1, F.lit(low)) + 1)
    mean = cube["total"] / n
    spread = F.sqrt((cube["squares"] / n - mean * mean)
                    * F.try_divide(n * F.col("w") - F.col("w") * F.col("w"), F.lit(n - 1)))
    return (cells.join(nearby, axes).withColumn("w", w).select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("t")).alias("day"),
        (F.col("lat") / 100).alias("pickup_latitude_r"), (F.col("lon") / 100).alias("pickup_longitude_r"),
        "trips", "nearby_trips", F.try_divide(F.col("nearby_trips") - F.lit(mean) * F.col("w"), spread).alias("score")))


def taxi_hotspots(spark: SparkSession, root: str) -> DataFrame:
    """Where and when taxi pickups concentrate."""
    return hotspots(read_table(spark, root, "trips"))
