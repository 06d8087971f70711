"""Delinquency models: who will fall behind within 12 months.

Boosted trees learn the 0/1 label of the mortgage feature matrix from its 45
features.  The split goes by loan, so no month of a tested loan is learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml import boosting
from tidewater.ml.metrics import ranking_auc
from tidewater.operators import splits
from tidewater.plans import mortgage
from tidewater.rounds import materialized

SEED = 7
LABEL = "delinquency_12"
SETTINGS = boosting.Settings("logistic", rounds=20, depth=5, rate=0.3, penalty=1.0, subsample=0.8, seed=SEED)


def fit_delinquency(matrix: DataFrame, settings: boosting.Settings = SETTINGS) -> boosting.BoostedTrees:
    """A model of the probability that a loan-month's label is 1."""
    key = F.concat_ws(":", "loan_id", "monthly_reporting_period")
    return boosting.fit(matrix, mortgage.MATRIX_FEATURES, LABEL, key, settings)


def mortgage_delinquency_model(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """How well a model ranks the months of loans it never saw: one row with sizes, label share and AUC."""
    matrix = materialized(mortgage.mortgage_feature_matrix(spark, root).withColumn(
        "is_train", splits.is_train(seed, 0.75, F.col("loan_id"))), "loan-matrix")
    model = fit_delinquency(matrix.where("is_train"))
    test = model.score(matrix.where("not is_train"), "scores").select(F.col("scores")[0].alias("score"), LABEL)
    late = F.col(LABEL) == 1
    sizes = matrix.agg(F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows"),
                       F.avg(F.when(~F.col("is_train"), late.cast("double"))).alias("test_positive_share"))
    auc = ranking_auc(test, "score", late).first()[0]
    return sizes.withColumn("auc", F.lit(auc).cast("double"))


def new_loan_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """The delinquency risk of every loan-month in newly delivered text files.

    The model and the category codes come from the loan tables; text that those
    never held counts as missing.
    """
    known = mortgage.table_features(spark, root)
    codes = materialized(known.codes, "category-codes")
    model = fit_delinquency(materialized(known.matrix, "loan-matrix"))
    matrix = mortgage.text_features(spark, root, codes).matrix
    return model.score(matrix, "scores").select(
        "loan_id", "monthly_reporting_period", LABEL, F.col("scores")[0].alias("score"))
