"""Hourly delta on random trips: same rows as the outer-join formulation, and its laws."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dockflow.operators import flows
from tests.compare import normalized, with_hourly_delta

SCHEMA = ("trip_id bigint, start_station_id int, start_time timestamp_ntz, end_station_id int, "
          "end_time timestamp_ntz")


def _random_trips(seed: int, n: int = 300):
    rng = random.Random(seed)
    # Around the spring-forward night, so some hours fall in the 02:00 gap.
    base = dt.datetime(2025, 3, 9, 0, 0)
    rows = []
    for trip_id in range(n):
        start = None if rng.random() < 0.05 else base + dt.timedelta(minutes=rng.randrange(0, 360))
        end = None if rng.random() < 0.05 else (start or base) + dt.timedelta(minutes=rng.randrange(1, 90))
        rows.append((trip_id,
                     None if rng.random() < 0.05 else rng.randrange(1, 5), start,
                     None if rng.random() < 0.05 else rng.randrange(1, 5), end))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_delta_matches_outer_join_and_conserves_trips(spark, seed):
    rows = _random_trips(seed)
    trips = spark.createDataFrame(rows, SCHEMA)
    delta = flows.hourly_inventory_delta(trips)
    con = duckdb.connect()
    con.register("trips", pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]))
    want = with_hourly_delta(con).execute("SELECT * FROM hourly_delta").fetchall()
    assert normalized([tuple(r) for r in delta.collect()]) == normalized(want)

    sums = delta.agg(F.sum("inbound_volume").alias("i"), F.sum("outbound_volume").alias("o"),
                     F.sum("net_inventory_change").alias("n")).first()
    assert sums.i == sums.o == len(rows) and sums.n == 0
    keyed = delta.where("station_id IS NOT NULL AND demand_hour IS NOT NULL")
    assert keyed.count() == keyed.select("station_id", "demand_hour").distinct().count()
    gap = delta.where(F.hour("demand_hour") == 2).count()
    assert gap > 0
