"""Forward 12-month label on random histories against a direct computation."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import loans as L

MONTHS = [datetime.date(2000 + m // 12, m % 12 + 1, 1) for m in range(30)]

row = st.tuples(st.integers(1, 3), st.sampled_from(MONTHS),
                st.one_of(st.none(), st.integers(0, 7)),
                st.one_of(st.none(), st.sampled_from([0.0, 10.0, 50.0, 120.0])))


def direct(rows):
    out = {}
    for loan, month, _, _ in rows:
        idx = month.year * 12 + month.month
        window = [(s, b) for l2, m2, s, b in rows
                  if l2 == loan and idx <= m2.year * 12 + m2.month <= idx + 11]
        worst = max(-1 if s is None else s for s, _ in window)
        low = min(999999999.0 if b is None else b for _, b in window)
        out[(loan, month)] = (low, int(worst > 3) + int(low == 0))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_forward_label_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "loan_id bigint, monthly_reporting_period date, "
                                     "current_loan_delinquency_status int, current_actual_upb double")
    got = {(r.loan_id, r.period): (r.upb_12, r.delinquency_12)
           for r in L.forward_labels(L.loan_months(df)).collect()}
    assert got == direct(rows)
