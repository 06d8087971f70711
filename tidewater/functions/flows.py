"""Column expressions for flow logs and packets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_bin(epoch_seconds: Column) -> Column:
    """Tumbling one-hour bucket number: floor(seconds / 3600) as a 64-bit integer.

    3599.9 -> 0, 3600 -> 1, -0.5 -> -1; null stays null.
    """
    return F.floor(epoch_seconds / F.lit(3600.0)).cast("long")


def hour_bin_from_micros(epoch_micros: Column) -> Column:
    """One-hour bucket number of a microsecond epoch timestamp."""
    return F.floor(epoch_micros / F.lit(3.6e9)).cast("long")
