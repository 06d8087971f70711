"""Extension points for user code that no built-in expression can state.

* :func:`apply_rows` - a kernel over several input columns appending typed
  output columns (an Arrow-batched pandas UDF returning a struct)
* :func:`map_column` - a vectorised function applied to one column
* :func:`map_batches` - a frame-to-frame function over each Arrow batch

The package's own kernels (weekday, great-circle distance, hour buckets) are
native expressions; these are for logic users bring.  Functions given to
:func:`map_batches` see arbitrary batches of a partition, so they must treat
rows independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_rows(df: DataFrame, kernel: Callable[[pd.DataFrame], pd.DataFrame],
               incols: Sequence[str], outcols: Mapping[str, T.DataType]) -> DataFrame:
    """Append ``outcols`` computed by ``kernel`` from ``incols``, a batch at a time.

    ``kernel`` receives a pandas frame with the input columns and returns a
    frame with the output columns, row for row.
    """
    schema = T.StructType([T.StructField(n, t, True) for n, t in outcols.items()])
    names = list(outcols)

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        out = kernel(batch)
        return out[names]

    udf = F.pandas_udf(run, returnType=schema)
    packed = udf(F.struct(*[F.col(c) for c in incols]))
    return df.withColumn("__out", packed).select(
        *[c for c in df.columns], *[F.col(f"__out.{n}").alias(n) for n in names])


def map_column(fn: Callable[[pd.Series], pd.Series], dtype: T.DataType) -> Callable[[Column], Column]:
    """Wrap a vectorised Series -> Series function as a column function."""
    def run(s: pd.Series) -> pd.Series:
        return fn(s)
    return F.pandas_udf(run, returnType=dtype)


def map_batches(df: DataFrame, fn: Callable[..., pd.DataFrame], schema: T.StructType | str,
                *args, **kwargs) -> DataFrame:
    """Apply ``fn(batch, *args, **kwargs)`` to every Arrow batch of every partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch, *args, **kwargs)
    return df.mapInPandas(run, schema)


# ---------------------------------------------------------------- trip kernels

def _nullable(values: np.ndarray, missing: np.ndarray) -> pd.Series:
    arr = pd.array(values, dtype="Float32")
    arr[missing] = pd.NA
    return pd.Series(arr)


def legacy_weekday_kernel(batch: pd.DataFrame) -> pd.Series:
    """Weekday code of the original fare-model kernel from day, month and year columns.

    The calendar code (0 Saturday ... 6 Friday) shifted by -1 in January and
    +2 in February, modulo 7.
    """
    missing = batch[["day", "month", "year"]].isna().any(axis=1).to_numpy()
    parts = batch[["year", "month", "day"]].fillna(1).astype("int64")
    dates = pd.to_datetime(parts, errors="coerce")
    calendar = (dates.dt.dayofweek.to_numpy() + 2) % 7
    month = parts["month"].to_numpy()
    shift = np.where(month == 1, -1, np.where(month == 2, 2, 0))
    return _nullable(((calendar + shift) % 7).astype(np.float32), missing | dates.isna().to_numpy())


def haversine_kernel(batch: pd.DataFrame, radius_km: float = 6371.0) -> pd.Series:
    """Great-circle distance in km, double precision, returned as float32."""
    cols = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    missing = batch[cols].isna().any(axis=1).to_numpy()
    lat1, lon1, lat2, lon2 = (batch[c].astype("float64").to_numpy() for c in cols)
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dlat, dlon = np.radians(lat2 - lat1), np.radians(lon2 - lon1)
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlon / 2) ** 2
    a = np.where(a > 1, 1.0, a)
    return _nullable((2 * radius_km * np.arcsin(np.sqrt(a))).astype(np.float32), missing)


def trip_kernels(batch: pd.DataFrame) -> pd.DataFrame:
    """Both trip kernels over one batch: legacy weekday and great-circle distance."""
    return pd.DataFrame({"day_of_week": legacy_weekday_kernel(batch),
                         "h_distance": haversine_kernel(batch)})
