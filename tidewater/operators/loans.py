"""Mortgage operators: date parsing, delinquency summaries, forward labels and
the loan-month feature matrix.

Scale design
------------
Monthly histories are first folded to one row per (loan, month) with a
partial (map-side) aggregate, so repeated loan-months cost nothing in the
shuffle and every later per-loan window holds at most one row per calendar
month - a bound set by the reporting span, not by how the data is skewed.
The loan summary and the forward 12-month label are then windows over that
folded table that share one exchange on ``loan_id``, and the full history is
joined back to them once on (loan_id, period); adaptive execution splits a
hot key in that join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.loans import DAY_FORMAT, MONTH_FORMAT, indicator, month_index, parse_date
from tidewater.operators.cleaning import fill_numeric_nulls
from tidewater.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small

# Text formats of the date columns of the monthly performance file.
PERFORMANCE_DATE_FORMATS = {
    "monthly_reporting_period": DAY_FORMAT,
    "maturity_date": MONTH_FORMAT,
    "zero_balance_effective_date": MONTH_FORMAT,
    "last_paid_installment_date": DAY_FORMAT,
    "foreclosed_after": DAY_FORMAT,
    "disposition_date": DAY_FORMAT,
}

# Text formats of the date columns of the acquisition (origination) file.
ACQUISITION_DATE_FORMATS = {
    "orig_date": MONTH_FORMAT,
    "first_pay_date": MONTH_FORMAT,
}

# Text columns of each file that become category codes in the feature matrix.
PERFORMANCE_TEXT_COLUMNS = ["servicer", "mod_flag", "zero_balance_code",
                            "repurchase_make_whole_proceeds_flag", "servicing_activity_indicator"]
ACQUISITION_TEXT_COLUMNS = ["orig_channel", "first_home_buyer", "loan_purpose", "property_type",
                            "occupancy_status", "property_state", "product_type",
                            "relocation_mortgage_indicator"]

# Delinquency thresholds in months behind: 30, 90 and 180 days.
DELINQUENCY_THRESHOLDS = {"30": 1, "90": 3, "180": 6}

UNKNOWN_BALANCE = 999999999.0
UNKNOWN_STATUS = -1
NEVER = "1970-01-01"

STATUS = "current_loan_delinquency_status"
BALANCE = "current_actual_upb"
PERIOD = "monthly_reporting_period"


def parse_dates(df: DataFrame, formats: dict[str, str]) -> DataFrame:
    """Turn the named date-text columns into DATE in place, keeping column order."""
    return df.withColumns({c: parse_date(F.col(c), fmt) for c, fmt in formats.items()})


def loan_months(perf: DataFrame, horizon_status: str = STATUS,
                balance: str = BALANCE, period: str = PERIOD) -> DataFrame:
    """One row per (loan_id, reporting month) of a parsed history, month possibly null.

    ``max_status``: highest status with null as -1; ``min_balance``: lowest
    balance with null as 999999999.  Repeated rows fold away map-side.
    """
    return (perf.where(F.col("loan_id").isNotNull())
            .groupBy("loan_id", F.trunc(F.col(period), "month").alias("period"))
            .agg(F.max(F.coalesce(F.col(horizon_status), F.lit(UNKNOWN_STATUS))).alias("max_status"),
                 F.min(F.coalesce(F.col(balance), F.lit(UNKNOWN_BALANCE))).alias("min_balance")))


def ever_flag(max_status: Column, threshold: int) -> Column:
    """1 when the highest status reached ``threshold``, else 0 (also when unknown)."""
    return indicator(max_status >= threshold, "tinyint")


def first_crossing(status: Column, period: Column, threshold: int) -> Column:
    """Aggregate: earliest period whose status reaches ``threshold`` (null if none)."""
    return F.min(F.when(status >= threshold, period))


def loan_summary(months: DataFrame, fill_never: bool = True) -> DataFrame:
    """One row per loan: ever-delinquency flags and first-crossing months.

    Thresholds never reached give 1970-01-01 when ``fill_never``.
    """
    never = F.lit(NEVER).cast("date")
    status, period = F.col("max_status"), F.col("period")
    aggs = [ever_flag(F.max(status), t).alias(f"ever_{n}") for n, t in DELINQUENCY_THRESHOLDS.items()]
    for n, t in DELINQUENCY_THRESHOLDS.items():
        first = first_crossing(status, period, t)
        aggs.append((F.coalesce(first, never) if fill_never else first).alias(f"delinquency_{n}"))
    return months.groupBy("loan_id").agg(*aggs)


def delinquency_milestones(months: DataFrame) -> DataFrame:
    """First-crossing months for loans that ever reached status 1; others absent."""
    reached = months.where(F.col("max_status") >= DELINQUENCY_THRESHOLDS["30"])
    return loan_summary(reached).select("loan_id", *[f"delinquency_{n}" for n in DELINQUENCY_THRESHOLDS])


def forward_label_expr(max_status: Column, min_balance: Column, status_above: int = 3) -> Column:
    """0-2 label: (window max status > ``status_above``) + (window min balance = 0)."""
    return (indicator(max_status > status_above) + indicator(min_balance == 0)).cast("int")


def labelled_months(months: DataFrame, horizon: int = 12, status_above: int = 3) -> DataFrame:
    """Per observed (loan, month): the loan's summary and the forward label.

    The forward window is a *range* frame over the month index - this month and
    the next ``horizon - 1`` calendar months, gaps allowed, cut short at the
    end of the history - so missing months never shift it.  Whole-loan and
    range windows share one exchange on ``loan_id``.
    """
    never = F.lit(NEVER).cast("date")
    idx = month_index(F.col("period"))
    whole = Window.partitionBy("loan_id")
    ahead = Window.partitionBy("loan_id").orderBy(idx).rangeBetween(0, horizon - 1)
    status, period = F.col("max_status"), F.col("period")
    cols = {f"ever_{n}": ever_flag(F.max(status).over(whole), t)
            for n, t in DELINQUENCY_THRESHOLDS.items()}
    for n, t in DELINQUENCY_THRESHOLDS.items():
        cols[f"delinquency_{n}"] = F.coalesce(
            F.min(F.when(status >= t, period)).over(whole), never)
    cols["upb_12"] = F.min("min_balance").over(ahead)
    cols["max_status_12"] = F.max(status).over(ahead)
    out = months.withColumns(cols).where(F.col("period").isNotNull())
    return out.withColumn("delinquency_12", forward_label_expr(F.col("max_status_12"),
                                                              F.col("upb_12"), status_above)) \
        .drop("max_status_12")


def forward_labels(months: DataFrame, horizon: int = 12, status_above: int = 3) -> DataFrame:
    """Forward label per observed (loan, month) without the loan summary."""
    idx = month_index(F.col("period"))
    ahead = Window.partitionBy("loan_id").orderBy(idx).rangeBetween(0, horizon - 1)
    upb = F.min("min_balance").over(ahead)
    worst = F.max("max_status").over(ahead)
    return (months.where(F.col("period").isNotNull())
            .select("loan_id", "period", upb.alias("upb_12"), worst.alias("max_status_12"))
            .withColumn("delinquency_12", forward_label_expr(F.col("max_status_12"),
                                                            F.col("upb_12"), status_above))
            .drop("max_status_12"))


SUMMARY_COLUMNS = ["ever_30", "ever_90", "ever_180",
                   "delinquency_30", "delinquency_90", "delinquency_180"]


def attach_labels(perf: DataFrame, labels: DataFrame, period: str = PERIOD) -> DataFrame:
    """Join each history row with a parseable period to its (loan, month) labels.

    ``labels`` is unique on (loan_id, period), so rows are never multiplied.  They
    are about as many as the history's rows but come from small, well compressed
    files, by which Spark would send them whole to every task; hence the merge join.
    """
    rows = perf.where(F.col("loan_id").isNotNull() & F.col(period).isNotNull())
    lab = labels.withColumnsRenamed({"loan_id": "__loan_id", "period": "__period"}).hint("merge")
    cond = (F.col("loan_id") == F.col("__loan_id")) & \
        (F.trunc(F.col(period), "month") == F.col("__period"))
    return rows.join(lab, cond, "left").drop("__loan_id", "__period")


def canonicalize_sellers(acq: DataFrame, names: DataFrame,
                         max_broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Replace ``seller_name`` by its canonical ``new`` name; unmatched become null.

    Matching is exact (case, punctuation and blanks matter).  The raw text is
    kept as ``raw_seller_name``.  The lookup is broadcast after a size check;
    with ``max_broadcast_rows=None`` nothing runs eagerly and the planner's
    size statistics choose the join.
    """
    lookup = names.select(F.col("seller_name").alias("__raw"), F.col("new").alias("__canonical"))
    if max_broadcast_rows is not None:
        lookup = broadcast_if_small(lookup, max_broadcast_rows)
    joined = acq.join(lookup, acq["seller_name"] == lookup["__raw"], "left")
    return (joined.withColumn("raw_seller_name", F.col("seller_name"))
            .withColumn("seller_name", F.col("__canonical"))
            .drop("__raw", "__canonical"))


def fill_both_and_join(perf: DataFrame, acq: DataFrame) -> DataFrame:
    """Fill numeric nulls with -1 on both sides, then left-join origination data
    onto every monthly row by ``loan_id`` (unique on the acquisition side)."""
    return fill_numeric_nulls(perf).join(fill_numeric_nulls(acq), "loan_id", "left")


def float_matrix(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                 label: str) -> DataFrame:
    """Keys, features as FLOAT with null and NaN as -1, and the label."""
    feats = []
    for c in features:
        v = F.col(c).cast("float")
        feats.append(F.coalesce(F.nanvl(v, F.lit(None).cast("float")), F.lit(-1.0).cast("float"))
                     .alias(c))
    return df.select(*keys, *feats, label)
