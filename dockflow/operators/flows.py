"""Station-hour flow: departures, arrivals and net inventory change.

A trip is an edge of the flow network.  The hourly delta counts, per station
and clock hour, the trips that arrive (by end station and end hour) and leave
(by start station and start hour).  Only hours with activity appear.

Instead of two aggregations and a full outer join, each trip is split into an
arrival leg and a departure leg and one aggregation counts both: one scan and
one shuffle, with map-side combining that absorbs hot stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.clock import floor_hour

DELTA_COLUMNS = ["station_id", "demand_hour", "inbound_volume", "outbound_volume", "net_inventory_change"]


def hourly_outbound(trips: DataFrame) -> DataFrame:
    """Trips leaving each (start station, start clock hour); NULL groups are kept."""
    return (trips.groupBy(F.col("start_station_id").alias("station_id"),
                          floor_hour(F.col("start_time")).alias("demand_hour"))
            .agg(F.count(F.lit(1)).alias("bikes_out")))


def hourly_inbound(trips: DataFrame) -> DataFrame:
    """Trips arriving at each (end station, end clock hour); NULL groups are kept."""
    return (trips.groupBy(F.col("end_station_id").alias("station_id"),
                          floor_hour(F.col("end_time")).alias("demand_hour"))
            .agg(F.count(F.lit(1)).alias("bikes_in")))


def trip_legs(trips: DataFrame) -> DataFrame:
    """Two rows per trip: its departure (outbound = 1) and its arrival (inbound = 1).

    ``unmatched_side`` is NULL for legs with a station and an hour.  For legs
    missing either it names the direction, so NULL-keyed arrivals and
    departures stay in separate groups, as in an outer join where NULL keys
    never match.
    """
    leg = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"),
                 floor_hour(F.col("start_time")).alias("demand_hour"),
                 F.lit(0).alias("inbound"), F.lit(1).alias("outbound")),
        F.struct(F.col("end_station_id").alias("station_id"),
                 floor_hour(F.col("end_time")).alias("demand_hour"),
                 F.lit(1).alias("inbound"), F.lit(0).alias("outbound")),
    )).alias("leg")
    legs = trips.select(leg).select("leg.*")
    keyless = F.col("station_id").isNull() | F.col("demand_hour").isNull()
    return legs.withColumn("unmatched_side", F.when(keyless, F.col("outbound")))


def hourly_inventory_delta(trips: DataFrame) -> DataFrame:
    """Arrivals, departures and net change (in - out) per station and active hour."""
    counts = trip_legs(trips).groupBy("station_id", "demand_hour", "unmatched_side").agg(
        F.sum("inbound").cast("bigint").alias("inbound_volume"),
        F.sum("outbound").cast("bigint").alias("outbound_volume"),
    )
    return counts.select(
        "station_id", "demand_hour", "inbound_volume", "outbound_volume",
        (F.col("inbound_volume") - F.col("outbound_volume")).alias("net_inventory_change"),
    )


def deficit(net: str = "net_inventory_change"):
    """Bikes of net outflow in a station-hour: -net when negative, else 0."""
    return F.greatest(-F.col(net), F.lit(0))


# Reference SQL (DuckDB dialect) over a view ``trips``, for tests.  Hours are
# truncated by DuckDB's zone-less ``date_trunc`` on TIMESTAMP.
HOURLY_OUTBOUND_SQL = """
SELECT start_station_id AS station_id, date_trunc('hour', start_time) AS demand_hour, count(*) AS bikes_out
FROM trips GROUP BY 1, 2
"""

HOURLY_INBOUND_SQL = """
SELECT end_station_id AS station_id, date_trunc('hour', end_time) AS demand_hour, count(*) AS bikes_in
FROM trips GROUP BY 1, 2
"""
