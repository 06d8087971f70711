"""Generic cleaning and profiling operators.

* :func:`normalize_names`, :func:`conform_schema` - tidy header names and types
* :func:`fill_nulls`, :func:`fill_numeric_nulls` - replace missing values
* :func:`fit_category_codes`, :func:`encode_categories` - text to sorted codes
* :func:`null_profile`, :func:`count_rows` - one-pass profiles
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.ordering import global_positions
from tidewater.session import fresh_work_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; raise when two names collide."""
    cleaned = [c.strip().lower() for c in df.columns]
    if len(set(cleaned)) != len(cleaned):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*cleaned)


def conform_schema(df: DataFrame, wanted: Mapping[str, T.DataType],
                   aliases: Mapping[str, str] | None = None,
                   fill_numeric: float | None = -1,
                   keep: Sequence[str] | Mapping[str, T.DataType] = ()) -> DataFrame:
    """Conform a table to ``wanted`` columns and types in one projection.

    Names are normalised, then renamed through ``aliases``; columns outside
    ``wanted`` (and ``keep``) are dropped; text is parsed with ``try_cast`` so a
    bad value becomes null rather than failing the job; numeric nulls become
    ``fill_numeric``.  ``keep`` names carried key columns (cast without
    filling when given with types).  A wanted column that is absent raises.
    """
    df = normalize_names(df)
    aliases = {k.strip().lower(): v for k, v in (aliases or {}).items()}
    present = {aliases.get(c, c): c for c in df.columns}
    missing = [c for c in list(keep) + list(wanted) if c not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    keep_types = dict(keep) if isinstance(keep, Mapping) else {c: None for c in keep}
    out: list[Column] = []
    for c, dtype in keep_types.items():
        col = F.col(present[c])
        if dtype is not None and df.schema[present[c]].dataType != dtype:
            col = col.try_cast(dtype)
        out.append(col.alias(c))
    for name, dtype in wanted.items():
        c = F.col(present[name])
        typed = c if df.schema[present[name]].dataType == dtype else c.try_cast(dtype)
        if fill_numeric is not None and isinstance(dtype, NUMERIC_TYPES):
            typed = F.coalesce(typed, F.lit(fill_numeric).cast(dtype))
        out.append(typed.alias(name))
    return df.select(*out)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with constants of the column's type."""
    types = dict(df.dtypes)
    return df.withColumns({
        name: F.coalesce(F.col(name), F.lit(value).cast(types[name]))
        for name, value in values.items()
    })


def fill_numeric_nulls(df: DataFrame, value: float = -1, fill_nan: bool = True) -> DataFrame:
    """Replace null (and NaN) in every integer and floating column with ``value``.

    Text, date and timestamp columns keep their nulls.
    """
    exprs = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, NUMERIC_TYPES):
            c = F.col(field.name)
            if fill_nan and isinstance(field.dataType, (T.FloatType, T.DoubleType)):
                c = F.nanvl(c, F.lit(None).cast(field.dataType))
            exprs[field.name] = F.coalesce(c, F.lit(value).cast(field.dataType))
    return df.withColumns(exprs) if exprs else df


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Dictionary ``(column_name, value, code)`` for the text columns of ``df``.

    ``code`` is the zero-based rank of the value among the column's distinct
    non-null values in byte order.  The map side removes repeats before the
    shuffle, and a distributed sort ranks them, so no column's values meet in
    one task.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])
    return dense_codes(df.select(F.inline(pairs)).where(F.col("value").isNotNull()).distinct())


def dense_codes(distinct: DataFrame) -> DataFrame:
    """Rank unique ``(column_name, value)`` rows within each column, from 0, at scale.

    Positions come from a distributed sort (:func:`global_positions`); a
    column's codes start at the position of its first value.
    """
    positioned = global_positions(distinct, ["column_name", "value"])
    starts = positioned.groupBy("column_name").agg(F.min("pos").alias("start"))
    return positioned.join(starts, "column_name").select(
        "column_name", "value", (F.col("pos") - F.col("start")).cast("int").alias("code"))


def encode_categories(df: DataFrame, codes: DataFrame, columns: Sequence[str],
                      missing_code: int = -1) -> DataFrame:
    """Replace each named text column by its code from ``codes``.

    Nulls and values absent from the dictionary get ``missing_code``.  The
    dictionary is written to the checkpoint folder once; its known size lets
    the planner broadcast it or join by shuffle.
    """
    folder = fresh_work_dir(codes.sparkSession, "category-codes")
    codes.select("column_name", "value", "code").write.partitionBy("column_name").parquet(folder)
    codes = codes.sparkSession.read.schema("value string, code int, column_name string").parquet(folder)
    for c in columns:
        v, k = f"__value_{c}", f"__code_{c}"
        d = codes.where(F.col("column_name") == c).select(F.col("value").alias(v), F.col("code").alias(k))
        df = (df.join(d, F.col(c).cast("string") == F.col(v), "left")
              .withColumn(c, F.coalesce(F.col(k), F.lit(missing_code)))
              .drop(v, k))
    return df


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 name_col: str = "column_name", count_col: str = "null_count") -> DataFrame:
    """Null count of every column, one output row per column, from a single scan.

    NaN, zero and empty strings are values, not nulls.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = F.array(*[F.struct(F.lit(c).alias(name_col), F.col(f"c{i}").alias(count_col))
                        for i, c in enumerate(columns)])
    return counts.select(F.inline(stacked))


def count_rows(df: DataFrame, predicates: Mapping[str, Column]) -> DataFrame:
    """One row of counts: each named predicate counted in the same scan."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()])
