"""A small hand-worked load and report case, plus parsing and ordering edge cases."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from dockflow.functions.clock import floor_hour
from dockflow.functions.parsing import integer_text, ledger_time, whole_number_id
from dockflow.operators import  quality

LEDGER = "zone-0/2025-07/Ridership 2025-07.csv"
# Made-up ledger lines: (line_no, trip_id, duration, start, start_time, end, end_time, bike).
LINES = [
    (2, "1", "600", "1", "07/01/2025 08:05", "2.0", "07/01/2025 08:15", "10"),
    (3, "2", "600", "1", "07/01/2025 08:20", "2", "07/01/2025 08:30", "11"),
    (4, "3", "900", "2", "07/01/2025 08:50", "1", "07/01/2025 09:05", "10"),
    (5, "4", "60", "1", "07/01/2025 11:00", "9", "07/01/2025 11:01", "11"),
    (6, "5", "59", "1", "07/01/2025 12:00", "8", "07/01/2025 12:00", "12"),
    (7, "6", "9000", "2", "07/01/2025 13:00", "1", "07/01/2025 15:30", "12"),
    (8, "7", None, "2", "07/01/2025 14:00", "1", "07/01/2025 14:10", "13"),
    (9, "8", "300", "1", "07/01/2025 15:00", None, "07/01/2025 15:05", "13"),
    (10, "1", "600", "1", "07/01/2025 08:05", "2", "07/01/2025 08:15", "10"),
    (10, "1", "600", "1", "07/01/2025 08:05", "2", "07/01/2025 08:15", "10"),
]


def _golden(spark):
    rows = [(LEDGER, n, t, d, s, st, e, et, b, "Member", "Classic") for n, t, d, s, st, e, et, b in LINES]
    ride = spark.createDataFrame(rows, "ledger string, line_no int, trip_id string, trip_duration string, "
                                 "start_station_id string, start_time string, end_station_id string, "
                                 "end_time string, bike_id string, user_type string, bike_model string")
    files = spark.createDataFrame([(LEDGER, "Trip Id,Trip  Duration", "latin-1", dt.datetime(2025, 8, 3))],
                                  "ledger string, header string, encoding string, landed_at timestamp_ntz")
    stations = spark.createDataFrame(
        [(i, f"S{i}", Decimal("43.600000"), Decimal("-79.400000"), 10) for i in (1, 2, 3)],
        "station_id int, name string, lat decimal(9,6), lon decimal(9,6), capacity int")
    weather = spark.createDataFrame(
        [(dt.datetime(2025, 7, 1, 8), Decimal("20.00"), Decimal("0.00"), 5, Decimal("99.00")),
         (dt.datetime(2025, 7, 1, 9), Decimal("22.00"), Decimal("2.50"), 5, Decimal("99.00"))],
        "datetime_local timestamp_ntz, temperature_celsius decimal(5,2), precipitation_mm decimal(5,2), "
        "wind_speed_kmh int, station_pressure_kpa decimal(6,2)")
    trips = spark.createDataFrame([], "trip_id bigint, trip_duration_seconds int, start_station_id int, "
                                      "start_time timestamp_ntz, end_station_id int, end_time timestamp_ntz, "
                                      "bike_id int, user_type string, bike_model string")
    return ride, files, stations, weather, trips


def test_parsing_rules(spark):
    df = spark.createDataFrame([(" 7000.0 ", "12", "3/9/2025 2:30"), ("N/A", "1.5", "2025-03-09 02:30"),
                                ("7000.5", " -7 ", "NULL"), ("1e3", "x", "2025-02-30 10:00:00")],
                               "sid string, n string, t string")
    rows = df.select(whole_number_id(F.col("sid")).alias("sid"), integer_text(F.col("n")).alias("n"),
                     ledger_time(F.col("t")).alias("t"), floor_hour(ledger_time(F.col("t"))).alias("h")).collect()
    assert [r.sid for r in rows] == [7000, None, None, None]
    assert [r.n for r in rows] == [12, None, -7, None]
    assert [r.t for r in rows] == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 2, 30), None, None]
    assert rows[0].h == dt.datetime(2025, 3, 9, 2, 0)


def test_gate_bounds_are_inclusive_and_null_is_rejected(spark):
    conformed = spark.createDataFrame(
        [("a", 1, d) for d in (59, 60, 100, 200, None, -5)] + [("b", 1, 10)],
        "ledger string, line_no int, trip_duration_seconds int")
    fences = spark.createDataFrame([("a", 200.0), ("b", None)], "ledger string, upper_fence double")
    flags = [r.is_clean for r in quality.duration_gate(conformed, fences).orderBy("ledger", "trip_duration_seconds")
             .collect()]
    assert flags == [False, False, False, True, True, True, False]
