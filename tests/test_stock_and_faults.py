"""Stockouts, daily stock, rhythms, faults and stored duration summaries against plain counting."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow import jobs, schemas
from dockflow.operators import occupancy
from dockflow.plans import summaries
from dockflow.session import run_folder
from dockflow.sources.tables import TableSet
from tests.compare import normalized

DATASETS = ["sf0.001", "odd"]


def plain_stockouts(trips: list, capacity: dict) -> set:
    rides = collections.defaultdict(list)
    for t in trips:
        if t.bike_id is not None and t.start_time is not None:
            rides[t.bike_id].append((t.start_time, t.trip_id, t.end_station_id, t.end_time))
    changes = collections.defaultdict(lambda: collections.defaultdict(int))
    for own in rides.values():
        own.sort(key=lambda ride: ride[:2])
        for (_, _, station, since), after in zip(own, [*own[1:], None]):
            if station is None or since is None or (after and after[0] <= since):
                continue
            changes[station][since] += 1
            if after:
                changes[station][after[0]] -= 1
    found = set()
    for station, moves in changes.items():
        parked, state, began = 0, None, None
        for at in sorted(moves):
            parked += moves[at]
            docks = capacity.get(station) or 0
            now = "Stockout" if parked == 0 else "Overflow" if 0 < docks <= parked else None
            if now != state:
                if state:
                    found.add((station, state, began, at))
                state, began = now, at
        if state:
            found.add((station, state, began, None))
    return found


@pytest.mark.parametrize("dataset", DATASETS)
def test_stockouts_match_plain_counting(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    t = TableSet(spark, tables)
    expected = plain_stockouts(t.trips.collect(), {s.station_id: s.capacity for s in t.stations.collect()})
    assert expected and normalized(jobs.find_stockouts(spark, tables).collect()) == normalized(expected)


def test_stockouts_of_a_small_station(spark):
    def at(day: int, month: int = 1) -> dt.datetime:
        return dt.datetime(2025, month, day)

    trips = spark.createDataFrame(
        [(1, 600, 9, at(1), 1, at(2), 5, "", ""), (2, 600, 1, at(4), 1, at(5), 5, "", ""), (3, 600, 9, at(1), 1, at(5), 6, "", ""),
         (4, 600, 1, at(3, 3), 1, None, 6, "", ""), (5, 600, 1, at(7, 3), None, at(8, 3), 5, "", ""),
         (6, 600, 9, at(1), 1, at(2), None, "", "")], schemas.TRIPS)
    stations = spark.createDataFrame([(1, "a", None, None, 2)], schemas.STATIONS)
    assert normalized(occupancy.stockouts(trips, stations).collect()) == normalized(
        [(1, "Stockout", at(4), at(5)), (1, "Overflow", at(5), at(3, 3)), (1, "Stockout", at(7, 3), None)])
    assert occupancy.stockouts(trips.limit(0), stations).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_station_stock_matches_plain_counting(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    t = TableSet(spark, tables)
    capacity = {s.station_id: s.capacity for s in t.stations.collect()}
    days = collections.defaultdict(lambda: collections.defaultdict(lambda: collections.defaultdict(int)))
    for trip in t.trips.collect():
        for station, at, change in ((trip.start_station_id, trip.start_time, -1), (trip.end_station_id, trip.end_time, 1)):
            if station is not None and at is not None:
                days[station][at.date()][at] += change
    first, last = min(map(min, days.values())), max(map(max, days.values()))
    dates = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    expected = []
    for station, own in days.items():
        for weekend in {d.weekday() >= 5 for d in dates}:
            needs = []
            for date in (d for d in dates if (d.weekday() >= 5) == weekend):
                balance = np.cumsum([0, *(own[date][at] for at in sorted(own[date]))]) if date in own else np.zeros(1, int)
                needs.append((-balance.min(), balance.max() - balance.min()))
            enough = -(-95 * len(needs) // 100) - 1
            bikes, docks = (int(sorted(n[i] for n in needs)[enough]) for i in (0, 1))
            has = capacity.get(station)
            expected.append((station, int(weekend), bikes, docks, None if has is None or has < 0 else max(docks - has, 0)))
    assert normalized(jobs.plan_station_stock(spark, tables).collect()) == normalized(expected)


def test_rhythms_find_commuter_stations(spark):
    rows = []
    for station in range(30):
        drains, fills = ((8, 17), (17, 8), (23, 12))[station % 3]
        # A few trips more make each profile a little different.
        rows.append((station, dt.datetime(2025, 1, 9, 3), station, 0, station))
        rows += [(station, dt.datetime(2025, 1, 1 + n, hour), 10 + n if net > 0 else 0, 0 if net > 0 else 10 + n, net * (10 + n))
                 for n in range(3) for hour, net in ((drains, -1), (fills, 1))]
    delta = spark.createDataFrame(rows, "station_id int, demand_hour timestamp_ntz, inbound_volume long, outbound_volume long, "
                                  "net_inventory_change long")
    found = occupancy.station_rhythms(delta).collect()
    assert {(r.station_id % 3, r.peak_drain_hour, r.peak_fill_hour) for r in found} == {(0, 8, 17), (1, 17, 8), (2, 23, 12)}
    assert len({r.group_no for r in found}) == 3 and max(r.distance for r in found) < 0.3
    two = occupancy.station_rhythms(delta.where("station_id < 2")).collect()
    assert len({r.group_no for r in two}) == 2 and all(r.distance == 0 for r in two)
    assert occupancy.station_rhythms(delta.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_faults_match_plain_counting(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    keys = ["ledger", "line_no"]
    rows = [r for r in jobs.duration_gate(spark, tables).join(
        jobs.conform_trip_rows(spark, tables).select(*keys, "start_station_id", "end_station_id", "bike_id"), keys).collect()
        if r.trip_duration_seconds is not None]
    counts = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        false_start, unclosed = r.trip_duration_seconds < 60, r.trip_duration_seconds >= 60 and r.trip_duration_seconds > r.upper_fence
        for asset, numbers in ((("station", r.start_station_id), (1, 0, false_start, 0)), (("station", r.end_station_id), (0, 1, 0, unclosed)),
                               (("bike", r.bike_id), (1, 1, false_start, unclosed))):
            counts[asset] = [a + b for a, b in zip(counts[asset], numbers)]
    stations = [n for (kind, _), n in counts.items() if kind == "station"]
    false_share, unclosed_share = (sum(n[i] for n in stations) / len(rows) for i in (2, 3))
    expected = [(*asset, *n, n[0] * false_share + n[1] * unclosed_share) for asset, n in counts.items() if asset[1] is not None]
    found = jobs.find_faulty_equipment(spark, tables).collect()
    assert normalized(found) == normalized(expected)
    excess = [r.false_starts + r.unclosed_trips - r.expected_faults for r in found]
    assert excess == sorted(excess, reverse=True)


def test_profiles_come_from_stored_summaries(spark, sf001):
    t = TableSet(spark, sf001)
    path = f"{run_folder(spark, 'test-summaries')}/durations"
    early = t.ledger_files.where(F.col("landed_at") < "2025-06-01")
    first = normalized(summaries.add_summaries(spark, path, t.ride_ledger, early).select("ledger", "n").collect())
    # Rows of summarised ledgers are not needed any more.
    known = [r[0] for r in first]
    stored = summaries.add_summaries(spark, path, t.ride_ledger.where(~F.col("ledger").isin(known)), t.ledger_files)
    assert 0 < len(first) < stored.count() == stored.select("ledger").distinct().count()

    landed = {r.ledger: r.landed_at for r in t.ledger_files.collect()}
    values = collections.defaultdict(list)
    for r in jobs.conform_trip_rows(spark, sf001).where("trip_duration_seconds is not null").collect():
        if at := landed.get(r.ledger):
            for period in (f"{at.year}", f"{at.year}-Q{(at.month + 2) // 3}"):
                values[period].append(r.trip_duration_seconds / 3600)
    found = {r.period: r for r in summaries.duration_profiles_by_period(stored, t.ledger_files).collect()}
    assert found.keys() == values.keys()
    for period, own in values.items():
        own.sort()
        row = found[period]
        assert row.n == len(own)
        for share, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            low, high = bisect.bisect_left(own, value) + 1, bisect.bisect_right(own, value)
            slack = max(0.01 * len(own), 1)
            assert low <= high and low - slack <= share * len(own) <= high + slack
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
