"""Ledgers that arrive in parts, late, or after a load that stopped: no trip is lost or stored twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from dockflow.plans.warehouse import Warehouse
from dockflow.session import run_folder
from dockflow.sources.ledgers import read_trip_ledgers
from dockflow.streaming import ledgers


def _rows(spark, ledger: str, ids: range):
    rows = [(ledger, i + 2, str(i), "600", "1", "2025-07-01 08:00:00", "2", "2025-07-01 08:10:00", "7", "Casual", None)
            for i in ids]
    return spark.createDataFrame(rows, ledgers.RIDE_LEDGER_SCHEMA)


def _files(spark, *landed: tuple[str, str]):
    return spark.createDataFrame(landed, "ledger string, at string").select(
        "ledger", F.col("at").cast("timestamp_ntz").alias("landed_at"))


def _stored(wh: Warehouse) -> list[int]:
    return sorted(r.trip_id for r in wh.trips().select("trip_id").collect())


def test_stream_takes_all_files_of_a_ledger_whatever_their_date(spark, tmp_path):
    wh = Warehouse(spark, run_folder(spark, "arrivals")).create_star_schema()
    landing, files = str(tmp_path / "landing"), _files(spark, ("a.csv", "2025-08-01 00:00:00"), ("b.csv", "2025-08-02 00:00:00"))

    def land(frame, age_days: int) -> None:
        before = set(os.listdir(landing)) if os.path.exists(landing) else set()
        frame.coalesce(1).write.mode("append").parquet(landing)
        for name in set(os.listdir(landing)) - before:
            os.utime(os.path.join(landing, name), (1_750_000_000 - 86_400 * age_days,) * 2)

    def run() -> None:
        ledgers.stream_trip_ledgers(spark, wh, landing, files, str(tmp_path / "ckpt"), str(tmp_path / "runs")).awaitTermination()

    land(_rows(spark, "a.csv", range(20)), 0)
    run()
    land(_rows(spark, "a.csv", range(20, 40)), 0)
    land(_rows(spark, "b.csv", range(35, 50)), 30)
    run()
    assert _stored(wh) == list(range(50))


def test_columns_of_very_wide_files_are_read(spark, tmp_path):
    extra = [f"x{i}" for i in range(64)]
    (tmp_path / "wide.csv").write_text(",".join([*extra, "Trip Id", "Trip  Duration"]) + "\n" + ",".join(["-"] * 64 + ["5", "600"]) + "\n")
    row = read_trip_ledgers(spark, str(tmp_path)).first()
    assert (row.trip_id, row.trip_duration) == ("5", "600")
