"""Mortgage jobs against SQL oracles, plus the hand-worked label cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tidewater.operators import cleaning
from tidewater.operators import loans as L
from tidewater.plans import mortgage as M

ORACLE_CASES = [
    (M.loan_performance_parsed, M.LOAN_PERFORMANCE_PARSED_SQL),
    (M.loan_acquisition_parsed, M.LOAN_ACQUISITION_PARSED_SQL),
    (M.loan_numeric_fill, M.LOAN_NUMERIC_FILL_SQL),
    (M.seller_canonical_names, M.SELLER_CANONICAL_NAMES_SQL),
    (M.seller_delinquency_rates, M.SELLER_DELINQUENCY_RATES_SQL),
    (M.loan_ever_flags, M.LOAN_EVER_FLAGS_SQL),
    (M.loan_delinquency_milestones, M.LOAN_DELINQUENCY_MILESTONES_SQL),
    (M.loan_summary, M.LOAN_SUMMARY_SQL),
    (M.loan_forward_label, M.LOAN_FORWARD_LABEL_SQL),
    (M.loan_month_panel, M.LOAN_MONTH_PANEL_SQL),
    (M.loan_history_labelled, M.LOAN_HISTORY_LABELLED_SQL),
    (M.loan_label_counts, M.LOAN_LABEL_COUNTS_SQL),
    (M.loan_monthly_label_rate, M.LOAN_MONTHLY_LABEL_RATE_SQL),
    (M.loan_month_acquisition, M.LOAN_MONTH_ACQUISITION_SQL),
    (M.loan_category_codes, M.LOAN_CATEGORY_CODES_SQL),
    (M.mortgage_feature_matrix, M.MORTGAGE_FEATURE_MATRIX_SQL),
    (M.mortgage_text_etl, M.MORTGAGE_TEXT_ETL_SQL),
]
IDS = [j.__name__ for j, _ in ORACLE_CASES]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle(spark, sf001, duck001, job, sql):
    assert assert_same_rows(job(spark, sf001), duck001, sql) > 0


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=IDS)
def test_matches_oracle_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def _history(spark, rows):
    return spark.createDataFrame(
        [(loan, period, status, upb) for loan, period, status, upb in rows],
        "loan_id bigint, monthly_reporting_period date, current_loan_delinquency_status int, "
        "current_actual_upb double")


GOLDEN = [
    (1, datetime.date(2000, 1, 1), 0, 100.0),
    (1, datetime.date(2000, 6, 1), 3, 90.0),
    (1, datetime.date(2000, 12, 1), 4, 80.0),
    (1, datetime.date(2001, 1, 1), 6, 0.0),
    (1, datetime.date(2002, 1, 1), None, None),
    (2, datetime.date(2000, 1, 1), 3, 50.0),
    (3, datetime.date(2000, 1, 1), 0, 50.0),
    (3, datetime.date(2001, 1, 1), 0, 0.0),
]


def test_forward_label_golden(spark):
    months = L.loan_months(_history(spark, GOLDEN))
    got = {(r.loan_id, r.period): (r.upb_12, r.delinquency_12)
           for r in L.forward_labels(months).collect()}
    expect = [(80.0, 1), (0.0, 2), (0.0, 2), (0.0, 2), (999999999.0, 0), (50.0, 0), (50.0, 0), (0.0, 1)]
    assert [got[(loan, p)] for loan, p, _, _ in GOLDEN] == expect


def test_summary_golden(spark):
    summary = {r.loan_id: r for r in L.loan_summary(L.loan_months(_history(spark, GOLDEN))).collect()}
    d = datetime.date
    assert (summary[1].ever_30, summary[1].ever_90, summary[1].ever_180) == (1, 1, 1)
    assert (summary[1].delinquency_30, summary[1].delinquency_90, summary[1].delinquency_180) == \
        (d(2000, 6, 1), d(2000, 6, 1), d(2001, 1, 1))
    assert (summary[2].ever_30, summary[2].ever_90, summary[2].ever_180) == (1, 1, 0)
    assert summary[2].delinquency_180 == d(1970, 1, 1)
    assert (summary[3].ever_30, summary[3].delinquency_30) == (0, d(1970, 1, 1))
    milestones = L.delinquency_milestones(L.loan_months(_history(spark, GOLDEN)))
    assert sorted(r.loan_id for r in milestones.collect()) == [1, 2]


def test_repeated_loan_months_are_not_multiplied(spark):
    rows = GOLDEN + [GOLDEN[0], GOLDEN[0]]
    hist = _history(spark, rows)
    labelled = L.attach_labels(hist, L.labelled_months(L.loan_months(hist)))
    assert labelled.count() == len(rows)


@pytest.mark.parametrize("job", [M.loan_history_labelled, M.loan_month_panel])
def test_labels_are_not_sent_whole_to_every_task(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_category_codes_sorted_and_null(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("a",)], "c string")
    codes = cleaning.fit_category_codes(df, ["c"])
    got = [r.c for r in cleaning.encode_categories(df, codes, ["c"]).collect()]
    assert sorted(got) == sorted([1, 0, -1, 0])


def test_matrix_has_no_nulls_and_46_columns(spark, sf001):
    m = M.mortgage_feature_matrix(spark, sf001)
    assert len(m.columns) == 48  # loan_id, period, 45 features, label
    features = [c for c in m.columns if c not in ("loan_id", "monthly_reporting_period")]
    nulls = m.agg(*[F.count_if(F.col(c).isNull() | F.isnan(F.col(c))).alias(c) for c in features]).collect()[0]
    assert sum(nulls) == 0


def test_codes_reusable_on_new_data(spark, sf001):
    from tidewater.sources.tables import read_table
    perf = read_table(spark, sf001, "loan_performance")
    acq = read_table(spark, sf001, "loan_acquisition")
    names = read_table(spark, sf001, "seller_names")
    first = M.build_mortgage_features(perf, acq, names)
    again = M.build_mortgage_features(perf, acq, names, codes=first.codes)
    assert first.matrix.exceptAll(again.matrix).count() == 0


def test_codes_equal_the_rank_of_each_value(spark, sf001):
    from tidewater.sources.tables import read_table
    perf = read_table(spark, sf001, "loan_performance").repartition(5)
    codes = cleaning.fit_category_codes(perf, L.PERFORMANCE_TEXT_COLUMNS)
    encoded = cleaning.encode_categories(perf, codes, L.PERFORMANCE_TEXT_COLUMNS)
    for c in L.PERFORMANCE_TEXT_COLUMNS:
        counts = {r[0]: r[1] for r in perf.groupBy(c).count().collect()}
        values = sorted((v for v in counts if v is not None), key=lambda v: v.encode())
        assert {r[0]: r[1] for r in encoded.groupBy(c).count().collect()} == {
            values.index(v) if v is not None else -1: n for v, n in counts.items()}


def test_rows_without_a_loan_id_are_left_out(spark, sf0001):
    from tidewater.sources.tables import read_table
    perf, acq, names = (read_table(spark, sf0001, t) for t in ("loan_performance", "loan_acquisition", "seller_names"))
    lost = perf.limit(3).withColumn("loan_id", F.lit(None).cast("long"))
    matrix = M.build_mortgage_features(perf.unionByName(lost), acq, names).matrix
    assert matrix.where("loan_id is null or loan_id = -1 or delinquency_12 is null").count() == 0
    assert matrix.count() == perf.where("loan_id is not null and monthly_reporting_period is not null").count()


def test_fill_nulls_uses_each_columns_type(spark):
    df = spark.createDataFrame([(None, None, None, None), (2, "x", datetime.date(2001, 1, 1), True)],
                               "n int, s string, d date, b boolean")
    out = cleaning.fill_nulls(df, {"n": -1, "s": "none", "d": "1970-01-01", "b": False})
    assert out.dtypes == df.dtypes
    rows = sorted(out.collect(), key=lambda r: r.n)
    assert tuple(rows[0]) == (-1, "none", datetime.date(1970, 1, 1), False)
    assert tuple(rows[1]) == (2, "x", datetime.date(2001, 1, 1), True)
