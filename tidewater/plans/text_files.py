"""Jobs over tables of whole text files, one file a row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import read_table
from tidewater.sources.text import column_types

SEPARATORS = {"performance": "|", "acquisition": "|", "names": "|", "log": "\t", "labels": ","}


def text_column_types(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and missing values of the loan files, flow logs and device labels."""
    files = [read_table(spark, root, name).select("kind", "content") for name in ("loan_files", "flow_files")]
    return column_types(files[0].unionAll(files[1]), SEPARATORS)
