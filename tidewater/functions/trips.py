"""Column expressions for taxi trips: validity bounds, time parts, weekday,
duration, great-circle distance and grid snapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open (exclusive) bounds a trip must satisfy to be kept: column -> (low, high).
# Longitude and latitude bounds apply to both pickup and drop-off.
VALID_TRIP_BOUNDS = {
    "fare_amount": (0.0, 500.0),
    "passenger_count": (0, 6),
    "pickup_longitude": (-75.0, -73.0),
    "dropoff_longitude": (-75.0, -73.0),
    "pickup_latitude": (40.0, 42.0),
    "dropoff_latitude": (40.0, 42.0),
}

EARTH_RADIUS_KM = 6371.0


def open_range_predicate(bounds: dict[str, tuple[float, float]]) -> Column:
    """AND of ``low < c < high`` over ``bounds``.

    Plain comparisons, so the filter reaches the parquet reader.  A null
    fails (its comparison is null, which a filter drops and ``count_if``
    does not count), and so does NaN, which Spark orders above every number.
    """
    pred = None
    for name, (low, high) in bounds.items():
        c = F.col(name)
        term = (c > F.lit(low)) & (c < F.lit(high))
        pred = term if pred is None else pred & term
    return pred


def is_valid_trip() -> Column:
    return open_range_predicate(VALID_TRIP_BOUNDS)


def duration_ms(start: Column, end: Column) -> Column:
    """End minus start in milliseconds, 64-bit, negative when end precedes start.

    Days and the time of day are compared apart, so clock changes in the
    session's time zone have no part in it.
    """
    days = F.date_diff(end, start).cast("long")
    return days * 86_400_000 + _day_ms(end) - _day_ms(start)


def _day_ms(ts: Column) -> Column:
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.hour(ts) * 3_600_000 + F.minute(ts) * 60_000).cast("long") + F.floor(seconds * 1000)


def calendar_weekday(ts: Column) -> Column:
    """Weekday coded 0 Saturday, 1 Sunday, 2 Monday ... 6 Friday.

    Spark's ``dayofweek`` is 1 Sunday ... 7 Saturday, so the code is that
    value modulo 7.
    """
    return F.pmod(F.dayofweek(ts), F.lit(7)).cast("int")


def legacy_weekday(ts: Column) -> Column:
    """The weekday code of the original fare-model kernel.

    That kernel applied Zeller's rule without moving January and February to
    the previous year's months 13 and 14, which shifts its result by -1 in
    January and +2 in February (mod 7) relative to :func:`calendar_weekday`.
    Exact for dates from 1900-03 to 2100-02.
    """
    month = F.month(ts)
    offset = F.when(month == 1, F.lit(-1)).when(month == 2, F.lit(2)).otherwise(F.lit(0))
    return F.pmod(calendar_weekday(ts) + offset, F.lit(7)).cast("int")


def is_weekend(day_of_week: Column) -> Column:
    """1 when the weekday code is Saturday (0) or Sunday (1), else 0; null stays null."""
    return F.when(day_of_week.isNull(), F.lit(None)).otherwise((day_of_week < 2).cast("int"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km, computed in double precision.

    The inner term is capped at 1 so that rounding never feeds ``asin`` a
    value above 1; the cap keeps nulls null.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def snap_to_grid(x: Column, cell: float = 0.01) -> Column:
    """Coordinate cut to a grid of ``cell`` degrees, truncating toward zero.

    The quotient is taken in double precision, so 40.73 lands in cell 4072
    (the quotient is 4072.999...), matching the original feature files.
    """
    cells = (x / F.lit(cell)).try_cast("long")
    return cells / F.lit(float(round(1 / cell)))
