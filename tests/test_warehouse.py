"""Where trips are stored, and texts that must survive a CSV file."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from dockflow import schemas
from dockflow.plans.warehouse import Warehouse
from dockflow.session import run_folder


def _trips(spark, *rows: tuple[int, str | None]):
    df = spark.createDataFrame(list(rows), "trip_id long, at string")
    return schemas.conform_to(df.select(
        "trip_id", F.lit(600).alias("trip_duration_seconds"), F.lit(1).alias("start_station_id"),
        F.col("at").cast("timestamp_ntz").alias("start_time"), F.lit(2).alias("end_station_id"),
        F.col("at").cast("timestamp_ntz").alias("end_time"), F.lit(7).alias("bike_id"),
        F.lit("Casual").alias("user_type"), F.lit(None).cast("string").alias("bike_model")), schemas.TRIPS)


def test_a_month_is_read_from_its_own_folder(spark):
    wh = Warehouse(spark, run_folder(spark, "months"), archive=_trips(spark, (1, "2025-07-31 23:59:59"), (2, "2025-08-01 00:00:00")))
    wh.append_trips(_trips(spark, (3, "2025-07-01 00:00:00"), (4, "2025-08-31 23:00:00"), (5, None))
                    .withColumn("loaded_from", F.lit("a.csv")))
    july = wh.trips_of_months("2025-07", "2025-07")
    assert sorted(r.trip_id for r in july.collect()) == [1, 3]
    plan = july._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_month" in plan
    assert sorted(r.trip_id for r in wh.trips().collect()) == [1, 2, 3, 4, 5]
