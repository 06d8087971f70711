"""Compare a Spark result with SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _norm(value):
    if isinstance(value, bytearray):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), round(v, 4) if isinstance(v, float) else
                  (v if v is not None else 0)) for v in row)


def assert_same_rows(df: DataFrame, con, sql: str, rel_tol: float = 1e-9,
                     float32_tol: float = 1e-6, ordered: bool = False) -> int:
    """Rows, column names and values equal (floats within tolerance, order-insensitive)."""
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    rel = con.execute(sql)
    duck_names = [d[0] for d in rel.description]
    duck_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    assert df.columns == duck_names, (df.columns, duck_names)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    tols = [float32_tol if isinstance(f.dataType, T.FloatType) else rel_tol
            for f in df.schema.fields]
    if not ordered:
        spark_rows.sort(key=_key)
        duck_rows.sort(key=_key)
    for a, b in zip(spark_rows, duck_rows):
        for x, y, tol, name in zip(a, b, tols, df.columns):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                assert math.isclose(x, float(y), rel_tol=tol, abs_tol=tol), (name, a, b)
            else:
                assert x == y, (name, a, b)
    return len(spark_rows)
