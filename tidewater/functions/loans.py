"""Column expressions for loan records: date text, month index and indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date text formats in the loan files.
DAY_FORMAT = "MM/dd/yyyy"
MONTH_FORMAT = "MM/yyyy"


def parse_date(text: Column, fmt: str) -> Column:
    """Date from text in ``fmt``; blank, malformed or null text gives null, never an error.

    ``MM/yyyy`` gives the first day of that month.
    """
    return F.try_to_date(F.trim(text), fmt)


def month_index(date: Column) -> Column:
    """Months since year 0: 12 * year + month."""
    return F.year(date) * 12 + F.month(date)


def indicator(predicate: Column, dtype: str = "int") -> Column:
    """A comparison as 0/1; indicators can be summed.  A null predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast(dtype)
