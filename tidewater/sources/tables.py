"""Parquet table loading.

Each input table is a parquet file or folder named ``<name>.parquet`` under a
root folder.  Reading is lazy: later ``select`` and ``where`` calls prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
