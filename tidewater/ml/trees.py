"""Random forests for fare regression on MLlib.

The training set is assembled once and persisted for the duration of the
fit, because a forest reads it once per level of its trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(df: DataFrame, features: Sequence[str], output: str = "features",
             missing: float = -1.0) -> DataFrame:
    """Pack feature columns into one vector column.

    A missing (null or NaN) feature value becomes ``missing``, a sentinel the
    trees can split on, so no row is dropped from training or scoring.
    """
    temp = {f"__feature_{i}": F.coalesce(F.nanvl(F.col(c).cast("double"),
                                                 F.lit(None).cast("double")), F.lit(missing))
            for i, c in enumerate(features)}
    packed = VectorAssembler(inputCols=list(temp), outputCol=output).transform(df.withColumns(temp))
    return packed.drop(*temp)


def fit_forest(train: DataFrame, label: str, key: str, num_trees: int = 40, max_depth: int = 10,
               max_bins: int = 16, seed: int = 0, features: str = "features"):
    """Random forest regressor considering every feature at each split."""
    forest = RandomForestRegressor(featuresCol=features, labelCol=label, numTrees=num_trees,
                                   featureSubsetStrategy="all", maxDepth=max_depth,
                                   maxBins=max_bins, seed=seed)
    cached = dealt(train.select(key, features, label), key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest.fit(cached)
    finally:
        cached.unpersist()


def dealt(df: DataFrame, key: str) -> DataFrame:
    """``df`` in partitions that depend on its rows alone.

    A forest draws its rows by partition and position, so it would otherwise
    change with the number of cores or files.
    """
    rows = df.count()
    parts = max(1, min(8, rows // 1000), rows // 200_000)
    return df.repartition(parts, key).sortWithinPartitions(key, *[c for c in df.columns if c != key and c != "features"])
