"""Trips by period, corrections that a load leaves out, and flow and forecasts by the hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.plans.warehouse import Warehouse
from dockflow.session import run_folder
from dockflow.sources.tables import TableSet
from tests.compare import normalized


def test_adjoining_periods_return_each_trip_once(spark, sf001):
    trips = TableSet(spark, sf001).trips
    wh = Warehouse(spark, f"{run_folder(spark, 'test-period')}/wh")
    wh.append_trips(trips.withColumn("loaded_from", F.lit(None).cast("string")))
    times = [dt.datetime(2000, 1, 1), dt.datetime(2024, 3, 9, 12, 30), dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1),
             dt.datetime(2100, 1, 1)]
    found = [wh.trips_between(a, b) for a, b in zip(times, times[1:])]
    together = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    assert normalized(together.collect()) == normalized(trips.where("start_time is not null").select(*schemas.TRIP_COLUMNS).collect())
    assert {f.split("start_month=")[1][:7] for f in found[2].inputFiles()} >= {"2024-07"}
    plan = found[2]._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in plan and "2024-07" in plan
    assert wh.trips_between(times[2], times[2]).count() == 0
    assert wh.trips().count() == trips.count()
