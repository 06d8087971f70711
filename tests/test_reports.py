"""Loan reports and anomaly scores against SQL or plain Python over the same rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_for
from tests.oracle import assert_same_rows
from tidewater.plans import anomalies, demand, loan_reports
from tidewater.plans.devices import device_hours
from tidewater.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_net_losses(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert assert_same_rows(loan_reports.loan_net_losses(spark, root), duck_for(root), loan_reports.LOAN_NET_LOSSES_SQL) > 0


def test_traffic_anomalies(spark, sf001, duck001):
    got = anomalies.device_traffic_anomalies(spark, sf001)
    assert assert_same_rows(got, duck001, anomalies.DEVICE_TRAFFIC_ANOMALIES_SQL) == device_hours(spark, sf001).count()


def test_traffic_anomalies_by_hand(spark):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 3, 4), ("a", 4, 9), ("a", 5, 12), ("b", 5, 7), ("a", 500, 3)]
    got = {(r.mac, r.hour_time_bin): tuple(r)[3:] for r in anomalies.traffic_anomalies(
        spark.createDataFrame(rows, "mac string, hour_time_bin long, ip_bytes long"), 4).collect()}
    assert got["a", 5] == (4, 3.0, 1.5, 6.0)
    assert got["b", 5] == got["a", 500] == (0, None, None, None)


def test_state_forecast(spark):
    # Made-up histories: a mid-month correction, a missing month, copies and unreadable rows.
    rows = [(1, "01/01/2000", 0, None), (1, "02/01/2000", 1, None), (1, "03/01/2000", 0, None), (1, "03/15/2000", 1, None),
            (2, "01/01/2000", 1, None), (2, "03/01/2000", 0, None), (2, "03/01/2000", 0, None),
            (3, "02/01/2000", 1, None), (3, "03/01/2000", 9, "01"), (4, "03/01/2000", None, None), (5, "?", 0, None)]
    table = spark.createDataFrame(rows, "loan_id long, monthly_reporting_period string, "
                                        "current_loan_delinquency_status int, zero_balance_code string")
    got = {(r.months_ahead, r.state): r.loans for r in loan_reports.state_forecast(table, 2).collect()}
    # Moves: 0 to 1 once, 1 to 1 once, 1 to prepaid once.
    assert [got[0, s] for s in ("0", "1", "prepaid")] == [1, 1, 1]
    assert [got[1, s] for s in ("0", "1", "prepaid")] == [0, 1.5, 1.5]
    assert [got[2, s] for s in ("0", "1", "prepaid")] == [0, 0.75, 2.25] and len(got) == 21


def test_state_forecast_keeps_the_number_of_loans(spark, sf001):
    totals = Counter()
    for r in loan_reports.loan_state_forecast(spark, sf001).collect():
        totals[r.months_ahead] += r.loans
    assert len(totals) == 13 and all(math.isclose(n, totals[0]) for n in totals.values()) and totals[0] > 50


def test_hotspots_match_a_search_of_the_whole_cube(spark, sf0001):
    rows = anomalies.taxi_hotspots(spark, sf0001).collect()
    x = {(r.day.toordinal(), round(r.pickup_latitude_r * 100), round(r.pickup_longitude_r * 100)): r for r in rows}
    spans = [(min(k[i] for k in x), max(k[i] for k in x)) for i in range(3)]
    n = math.prod(b - a + 1 for a, b in spans)
    mean = sum(r.trips for r in rows) / n
    spread = sum(r.trips ** 2 for r in rows) / n - mean ** 2
    for (t, a, o), r in x.items():
        near = [(t + i, a + j, o + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
        near = [c for c in near if all(low <= v <= high for v, (low, high) in zip(c, spans))]
        total, w = sum(x[c].trips for c in near if c in x), len(near)
        assert r.nearby_trips == total
        assert r.score == pytest.approx((total - mean * w) / math.sqrt(spread * (n * w - w * w) / (n - 1)))
    ids = {r[0] for r in anomalies.ops.valid_trips(read_table(spark, sf0001, "trips")).select("trip_id").collect()}
    assert sum(r.trips for r in rows) == len(ids)
    assert anomalies.hotspots(read_table(spark, sf0001, "trips").limit(0)).count() == 0


def test_demand_forecast(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    rows = {(r.day, r.hour, r.pickup_latitude_r, r.pickup_longitude_r): r for r in demand.forecast_demand(trips).collect()}
    last = max(k[0] for k in rows)
    assert len(rows) % (7 * 24) == 0 and len({k[0] for k in rows}) == 7 and all(r.forecast >= 0 for r in rows.values())
    before = Counter((r.day, r.hour, r.lat, r.lon) for r in demand.pickups(trips).collect())
    week = datetime.timedelta(days=7)
    errors = [(r.forecast - r.trips, before[k[0] - week, *k[1:]] - r.trips) for k, r in rows.items()]
    assert all(r.trips == before[k] for k, r in rows.items())
    assert sum(a * a for a, _ in errors) < sum(b * b for _, b in errors)
    # Fewer trips within the last week, but not on its last day, change no forecast.
    fewer = trips.where(~F.to_date("pickup_datetime").between(last - week + datetime.timedelta(1), last - datetime.timedelta(1)))
    again = {(r.day, r.hour, r.pickup_latitude_r, r.pickup_longitude_r): r.forecast for r in demand.forecast_demand(fewer).collect()}
    assert again == {k: r.forecast for k, r in rows.items()}
