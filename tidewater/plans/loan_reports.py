"""Reports on the loan history: losses on closed loans, and where loans are heading."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.loans import month_index
from tidewater.operators import loans as L
from tidewater.sources.tables import read_table

COSTS = ["foreclosure_costs", "prop_preservation_and_repair_costs", "asset_recovery_costs", "misc_holding_expenses",
         "holding_taxes"]
PROCEEDS = ["net_sale_proceeds", "credit_enhancement_proceeds", "repurchase_make_whole_proceeds",
            "other_foreclosure_proceeds"]
# Short sale and disposal.
LOSS_CODES = ["03", "09"]
STATES = ["0", "1", "2", "3", "4+", "prepaid", "closed"]


def readable_months(performance: DataFrame) -> DataFrame:
    """The history's rows with a loan and a readable period."""
    return L.parse_dates(performance, {L.PERIOD: L.PERFORMANCE_DATE_FORMATS[L.PERIOD]}).where(
        F.col("loan_id").isNotNull() & F.col(L.PERIOD).isNotNull())


def _known(name: str) -> Column:
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def net_losses(performance: DataFrame) -> DataFrame:
    """One row per loan that ended in a short sale or disposal: what was owed plus costs, less proceeds.

    The balance is the last one above 0 up to the closing row; costs and
    proceeds are the closing row's, nulls counting as 0.
    """
    months = readable_months(performance)
    total = {name: sum((F.coalesce(_known(c), F.lit(0.0)) for c in columns), F.lit(0.0))
             for name, columns in (("costs", COSTS), ("proceeds", PROCEEDS))}
    closing = months.where(F.col("zero_balance_code").isin(LOSS_CODES)).groupBy("loan_id").agg(
        F.max(F.struct(F.col(L.PERIOD).alias("closed"), *[v.alias(k) for k, v in total.items()])).alias("end"))
    owed = months.select("loan_id", L.PERIOD, _known("current_actual_upb").alias("balance")).where("balance > 0").join(
        closing.select("loan_id", "end.closed"), "loan_id").where(F.col(L.PERIOD) <= F.col("closed")).groupBy(
        "loan_id").agg(F.max_by("balance", L.PERIOD).alias("balance"))
    loss = F.col("balance") + F.col("end.costs") - F.col("end.proceeds")
    return closing.join(owed, "loan_id", "left").select(
        "loan_id", "end.closed", "balance", "end.costs", "end.proceeds", loss.alias("net_loss"),
        (loss / F.col("balance")).alias("loss_rate"))


def loan_net_losses(spark: SparkSession, root: str) -> DataFrame:
    """Net loss on every loan that ended in a short sale or disposal."""
    return net_losses(read_table(spark, root, "loan_performance"))


def _sum_sql(columns: list[str]) -> str:
    return " + ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END" for c in columns)


LOAN_NET_LOSSES_SQL = f"""
WITH months AS (
  SELECT *, CAST(try_strptime(monthly_reporting_period, '%m/%d/%Y') AS DATE) AS period FROM loan_performance),
closing AS (
  SELECT DISTINCT loan_id, period AS closed, {_sum_sql(COSTS)} AS costs, {_sum_sql(PROCEEDS)} AS proceeds
  FROM months WHERE zero_balance_code IN ('03', '09') AND period IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY period DESC) = 1),
owed AS (
  SELECT m.loan_id, arg_max(m.current_actual_upb, m.period) AS balance
  FROM months m JOIN closing c ON m.loan_id = c.loan_id AND m.period <= c.closed
  WHERE m.current_actual_upb > 0 AND NOT isnan(m.current_actual_upb) GROUP BY 1)
SELECT c.loan_id, closed, balance, costs, proceeds, balance + costs - proceeds AS net_loss,
       (balance + costs - proceeds) / balance AS loss_rate
FROM closing c LEFT JOIN owed o ON c.loan_id = o.loan_id
"""


def loan_states(performance: DataFrame) -> DataFrame:
    """``(loan_id, month, state)``: each loan's state by its latest report in every calendar month."""
    status, code = F.col("last.current_loan_delinquency_status"), F.col("last.zero_balance_code")
    state = (F.when(code == "01", "prepaid").when(code.isNotNull(), "closed")
             .when(status > 3, "4+").when(status >= 0, status.cast("int").cast("string")))
    return (readable_months(performance).groupBy("loan_id", month_index(F.col(L.PERIOD)).alias("month"))
            .agg(F.max_by(F.struct("current_loan_delinquency_status", "zero_balance_code"), L.PERIOD).alias("last"))
            .select("loan_id", "month", state.alias("state")).where("state is not null"))


def state_forecast(performance: DataFrame, months: int = 12) -> DataFrame:
    """``(months_ahead, state, loans)``: loans by state if they move on as they did on average.

    Only the counts of moves between the seven states leave Spark.
    """
    by_month = Window.partitionBy("loan_id").orderBy("month")
    following = F.when(F.lead("month").over(by_month) == F.col("month") + 1, F.lead("state").over(by_month))
    last = F.lead("month").over(by_month).isNull()
    counts = (loan_states(performance).select("state", following.alias("next"), last.alias("last"))
              .groupBy("state", "next", "last").count().collect())
    at = {s: i for i, s in enumerate(STATES)}
    moves, loans = np.zeros((len(STATES), len(STATES))), np.zeros(len(STATES))
    for r in counts:
        if r.next is not None and r.state not in ("prepaid", "closed"):
            moves[at[r.state], at[r.next]] += r["count"]
        if r.last:
            loans[at[r.state]] += r["count"]
    staying = moves.sum(axis=1) == 0
    moves[staying, staying.nonzero()[0]] = 1
    shares = moves / moves.sum(axis=1, keepdims=True)
    rows = []
    for ahead in range(months + 1):
        rows += [(ahead, s, float(n)) for s, n in zip(STATES, loans)]
        loans = loans @ shares
    return performance.sparkSession.createDataFrame(rows, "months_ahead int, state string, loans double")


def loan_state_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How many loans will be current, behind, prepaid or closed over the next 12 months."""
    return state_forecast(read_table(spark, root, "loan_performance"))
