"""Stations and bikes with more failed trips than their traffic explains.

A bike that is brought back at once points to a broken bike or dock; a trip that
lasts far too long points to a dock that did not register the return.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.quality import FLOOR_SECONDS


def faulty_equipment(gated: DataFrame, floor: int = FLOOR_SECONDS) -> DataFrame:
    """Per station and bike: its trips, false starts, unclosed trips and how many faults its traffic would explain.

    ``gated`` are typed ledger rows with their ledger's ``upper_fence``; rows
    without a duration are left out.  A false start is shorter than ``floor`` and
    counts against the start station, an unclosed trip is longer than the fence
    and counts against the end station; both count against the bike.  Worst first.
    """
    duration = F.col("trip_duration_seconds")
    false_start = (duration < floor).cast("int")
    unclosed = F.coalesce((duration >= floor) & (duration > F.col("upper_fence")), F.lit(False)).cast("int")

    def side(kind: str, asset: str, started: int, ended: int):
        return F.struct(F.lit(kind).alias("asset_kind"), F.col(asset).alias("asset_id"),
                        F.lit(started).alias("started"), F.lit(ended).alias("ended"),
                        (false_start * started).alias("false_start"), (unclosed * ended).alias("unclosed"))

    sides = gated.where(duration.isNotNull()).select(F.explode(F.array(
        side("station", "start_station_id", 1, 0), side("station", "end_station_id", 0, 1), side("bike", "bike_id", 1, 1),
    )).alias("side")).select("side.*")
    counts = sides.groupBy("asset_kind", "asset_id").agg(
        F.sum("started").alias("trips_started"), F.sum("ended").alias("trips_ended"),
        F.sum("false_start").alias("false_starts"), F.sum("unclosed").alias("unclosed_trips"))
    shares = counts.where("asset_kind = 'station'").agg(
        (F.sum("false_starts") / F.sum("trips_started")).alias("false_share"),
        (F.sum("unclosed_trips") / F.sum("trips_ended")).alias("unclosed_share"))
    expected = F.col("trips_started") * F.col("false_share") + F.col("trips_ended") * F.col("unclosed_share")
    return (counts.where("asset_id is not null").crossJoin(F.broadcast(shares))
            .select("asset_kind", "asset_id", "trips_started", "trips_ended", "false_starts", "unclosed_trips",
                    expected.alias("expected_faults"))
            .orderBy((F.col("false_starts") + F.col("unclosed_trips") - F.col("expected_faults")).desc()))
