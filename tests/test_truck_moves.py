"""Truck plans: limits of each station, and the least driving against all possible plans."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import numpy as np
import pytest

from dockflow.operators import trucks

RISK_MAP = ("demand_hour timestamp_ntz, station_id int, station_name string, latitude double, longitude double, "
            "net_inventory_change int")
NOON = dt.datetime(2026, 8, 7, 12)


def least_cost(cost: np.ndarray, wanted: list[int], room: list[int]) -> float:
    """The cheapest of all ways to give each single bike a place of its own."""
    bikes = [i for i, n in enumerate(wanted) for _ in range(n)]
    places = [j for j, n in enumerate(room) for _ in range(n)]
    return min(sum(cost[i, j] for i, j in zip(bikes, chosen)) for chosen in itertools.permutations(places, len(bikes)))


def test_no_other_plan_is_cheaper():
    rng = random.Random(3)
    for _ in range(150):
        room = [rng.randint(0, 3) for _ in range(rng.randint(1, 4))]
        wanted = [rng.randint(0, 3) for _ in range(rng.randint(1, 4))]
        while sum(room) > 7:
            room[room.index(max(room))] -= 1
        while sum(wanted) > sum(room):
            wanted[wanted.index(max(wanted))] -= 1
        cost = np.array([[rng.choice([0.0, 1.0, 2.5, rng.random() * 9]) for _ in room] for _ in wanted])
        flow = trucks.cheapest_flow(cost, np.array(wanted), np.array(room))
        assert (flow >= 0).all() and flow.sum(axis=1).tolist() == wanted and (flow.sum(axis=0) <= room).all()
        assert (flow * cost).sum() == pytest.approx(least_cost(cost, wanted, room))


def test_moves_of_two_dates(spark):
    rows = [
        (NOON, 1, "A", 43.0, -79.0, 5), (NOON, 2, "B", 43.1, -79.0, -2), (NOON, 3, "C", 43.3, -79.0, -1),
        (NOON.replace(hour=13), 1, "A", 43.0, -79.0, -3),  # leaves two to spare for three that are lacking
        (NOON, 4, "Archived Historical Station", 43.1, -79.0, 9), (NOON, 5, "E", None, -79.0, 9),
        (NOON, 6, None, 44.0, -79.0, 0),
        (NOON.replace(day=8), 1, "A", 43.0, -79.0, -1), (NOON.replace(day=8), 2, "B", 43.1, -79.0, 4),
        (NOON.replace(day=8), 6, None, 43.11, -79.0, 4),
        (NOON.replace(day=9), 1, "A", 43.0, -79.0, 4),
    ]
    risk_map = spark.createDataFrame(rows, RISK_MAP)
    found = {(r.move_date.day, r.from_station_id, r.to_station_id): (r.bikes, round(r.distance_km, 2))
             for r in trucks.truck_moves(risk_map).collect()}
    assert found == {(7, 1, 2): (2, 11.12), (8, 2, 1): (1, 11.12)}
    assert trucks.truck_moves(risk_map.limit(0)).count() == 0


def test_stations_give_and_get_no_more_than_they_can(spark):
    rng = random.Random(8)
    balance = {i: rng.randint(-40, 40) for i in range(300)}
    risk_map = spark.createDataFrame(
        [(NOON, i, f"S{i}", 43 + rng.random(), -79 + rng.random(), n) for i, n in balance.items()],
        RISK_MAP)
    given, got = collections.Counter(), collections.Counter()
    for r in trucks.truck_moves(risk_map).collect():
        assert r.bikes >= 1
        given[r.from_station_id] += r.bikes
        got[r.to_station_id] += r.bikes
    assert all(n <= balance[i] for i, n in given.items()) and all(n <= -balance[i] for i, n in got.items())
    assert sum(given.values()) == min(sum(max(n, 0) for n in balance.values()), sum(max(-n, 0) for n in balance.values()))
