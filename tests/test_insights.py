"""Truck moves per station and calendar-explained demand against reference SQL."""

from __future__ import annotations

import os

import pytest

from dockflow import jobs
from dockflow.operators import insights
from tests.compare import assert_same_rows, duck, with_hourly_delta

CASES = {
    "truck_moves_by_station": insights.TRUCK_MOVES_BY_STATION_SQL,
    "demand_variance_by_calendar": insights.DEMAND_VARIANCE_BY_CALENDAR_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_insights_match_reference_sql(spark, data_root, dataset, name):
    tables_dir = os.path.join(data_root, dataset)
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), with_hourly_delta(duck(tables_dir)), CASES[name])


def test_truck_moves_balance(spark, sf001):
    moves = jobs.truck_moves_by_station(spark, sf001)
    totals = moves.agg({"trucked_in": "sum", "trucked_out": "sum", "net_trucked": "sum"}).first()
    card = jobs.network_scorecard(spark, sf001).first()
    assert totals["sum(trucked_in)"] == totals["sum(trucked_out)"] == card.manual_truck_moves_detected
    assert totals["sum(net_trucked)"] == 0
