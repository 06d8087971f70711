"""Train/test assignment that depends only on a seed and the row's key.

``randomSplit`` changes with partitioning and task retries; a hash of the
seed and the key does not, so reruns, repartitioning and repeated rows keep
their side.  The hash is the first 32 bits of ``md5("seed:key[:key...]")``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import global_positions


def uniform_from_key(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) fixed by the seed and the keys."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    top32 = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return top32 / F.lit(float(2 ** 32))


def is_train(seed: int, fraction: float, *keys: Column) -> Column:
    """True for roughly ``fraction`` of keys, chosen by ``uniform_from_key``."""
    return uniform_from_key(seed, *keys) < F.lit(fraction)


def exact_split(df: DataFrame, seed: int, fraction: float, *keys: str,
                name: str = "is_train") -> DataFrame:
    """Exactly ``floor(n * fraction)`` distinct keys train: keys are ordered by
    ``uniform_from_key`` (ties by key) and the order is cut at that count.
    Repeated rows share their key's side."""
    ids = df.select(*keys).distinct()
    u = uniform_from_key(seed, *[F.col(k) for k in keys])
    positioned = global_positions(ids.withColumn("__u", u), ["__u", *keys])
    n = ids.count()
    cut = int(n * fraction)
    sides = positioned.select(*keys, (F.col("pos") < F.lit(cut)).alias(name))
    return df.join(sides, list(keys), "left")


def calendar_split(day_of_month: Column, first_test_day: int = 25) -> Column:
    """'train' before ``first_test_day`` of each month, 'test' from it on."""
    return F.when(day_of_month < first_test_day, F.lit("train")) \
        .when(day_of_month.isNotNull(), F.lit("test"))
