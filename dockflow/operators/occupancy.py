"""Bikes at stations over time: when stations stand empty or full, what they need for a day, and their daily rhythm.

One busy station can see a large share of all trips, so its changes are never
followed in one task: running counts are cut into months (or days), and a
summary with one row per station and month carries the count from one month
into the next.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.clock import day_of_week, floor_month, hour_of_day, is_weekend
from dockflow.functions.joins import bounded_broadcast
from dockflow.operators.trajectories import previous_trip

# Share of days, in percent, that a station's stock and docks must suffice for.
COVERED_DAYS = 95
RHYTHM_GROUPS = 3
# k-means ends in a local optimum; the best of this many starts is taken.
RHYTHM_STARTS = 4


def parked_stays(trips: DataFrame) -> DataFrame:
    """Where each bike stood between its trips: (station_id, since, until), ``until`` NULL after its last trip.

    Trips without a bike or start time are left out.  A trip without an end
    station or end time parks no bike, and neither does one that the bike's next
    trip starts before or at the end of.
    """
    ridden = (trips.where("bike_id is not null and start_time is not null")
              .select("trip_id", "bike_id", "start_time", "end_station_id", "end_time"))
    between = previous_trip(ridden).select(
        F.col("previous.end_station_id").alias("station_id"), F.col("previous.end_time").alias("since"),
        F.col("start_time").alias("until"))
    last = ridden.groupBy("bike_id").agg(F.max(F.struct("start_time", "trip_id", "end_station_id", "end_time")).alias("trip"))
    still = last.select(F.col("trip.end_station_id").alias("station_id"), F.col("trip.end_time").alias("since"),
                        F.lit(None).cast("timestamp_ntz").alias("until"))
    return between.unionByName(still).where(
        "station_id is not null and since is not null and (until is null or until > since)")


def parked_bikes(stays: DataFrame) -> DataFrame:
    """The number of bikes at a station from each moment at which it changes: (station_id, at, month, parked)."""
    moves = stays.select("station_id", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("move")).select("station_id", "move.*")
    changes = (moves.where("at is not null").groupBy("station_id", floor_month(F.col("at")).alias("month"), "at")
               .agg(F.sum("change").alias("change")))
    earlier = Window.partitionBy("station_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("station_id", "month").agg(F.sum("change").alias("change"))
               .select("station_id", "month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")))
    so_far = F.sum("change").over(Window.partitionBy("station_id", "month").orderBy("at"))
    return (changes.withColumn("so_far", so_far).join(carried, ["station_id", "month"])
            .select("station_id", "at", "month", (F.col("carried") + F.col("so_far")).alias("parked")))


def stockouts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Spells in which a station has no bike ('Stockout') or as many as it has docks, or more ('Overflow').

    Spells are as long as possible and start with the station's first parked
    bike at the earliest; one that never ends has no ``ended_at``.  Stations
    without a known, positive capacity can't overflow.
    """
    docks = bounded_broadcast(stations.where("capacity > 0").groupBy("station_id").agg(F.max("capacity").alias("capacity")))
    state = (F.when(F.col("parked") == 0, "Stockout").when(F.col("parked") >= F.col("capacity"), "Overflow").otherwise("Open"))

    def turns(states: DataFrame, *parts: str) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy(*parts).orderBy("at"))
        return states.withColumn("before", before).where("before is null or before != state").drop("before")

    # Most changes leave the state as it is; what is left after each month is little for one task per station.
    states = parked_bikes(parked_stays(trips)).join(docks, "station_id", "left").withColumn("state", state)
    spells = turns(turns(states, "station_id", "month"), "station_id")
    until = F.lead("at").over(Window.partitionBy("station_id").orderBy("at"))
    return (spells.select("station_id", "state", F.col("at").alias("started_at"), until.alias("ended_at"))
            .where("state != 'Open'"))


def station_stock(trips: DataFrame, stations: DataFrame, covered: int = COVERED_DAYS) -> DataFrame:
    """Bikes in the morning and docks that see a station through ``covered`` percent of working days and of weekends.

    A day's balance starts at 0, falls with each departure and rises with each
    arrival; a day without any needs nothing.  The days are those from the
    network's first departure or arrival to its last.
    """
    leg = F.explode(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_time").alias("at"), F.lit(-1).alias("change")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_time").alias("at"), F.lit(1).alias("change"))))
    changes = (trips.select(leg.alias("leg")).select("leg.*").where("station_id is not null and at is not null")
               .groupBy("station_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")))
    balance = F.sum("change").over(Window.partitionBy("station_id", "day").orderBy("at"))
    lowest, highest = F.least(F.min("balance"), F.lit(0)), F.greatest(F.max("balance"), F.lit(0))
    needs = (changes.withColumn("balance", balance).groupBy("station_id", "day")
             .agg((-lowest).alias("bikes"), (highest - lowest).alias("docks")))

    weekend = is_weekend(day_of_week(F.col("day"))).alias("is_weekend")
    days = needs.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    # The needs of this many days, the highest ones, may stay uncovered.
    uncovered = F.expr(f"int({100 - covered} * count(*) div 100)").alias("uncovered")
    kinds = (days.select(F.explode(F.sequence("first", "last")).alias("day")).groupBy(weekend).agg(uncovered))
    # One number for each day at most, so the lists are as short as the calendar.
    served = needs.groupBy("station_id", weekend).agg(
        *[F.sort_array(F.collect_list(c), asc=False).alias(c) for c in ("bikes", "docks")])

    def covering(need: str):
        return F.coalesce(F.get(need, F.col("uncovered")), F.lit(0)).cast("bigint")

    known = stations.where("capacity >= 0").groupBy("station_id").agg(F.max("capacity").alias("capacity"))
    return (served.select("station_id").distinct().crossJoin(F.broadcast(kinds))
            .join(served, ["station_id", "is_weekend"], "left").join(bounded_broadcast(known), "station_id", "left")
            .select("station_id", "is_weekend", covering("bikes").alias("morning_bikes"), covering("docks").alias("docks_needed"),
                    F.when(F.col("capacity").isNotNull(), F.greatest(covering("docks") - F.col("capacity"), F.lit(0)))
                    .cast("bigint").alias("docks_missing")))


def station_profiles(delta: DataFrame) -> DataFrame:
    """Per station 24 numbers: the net flow of each hour of day as a share of all its arrivals and departures."""
    moved = F.sum(F.col("inbound_volume") + F.col("outbound_volume"))
    net = [F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("net_inventory_change"))), F.lit(0)) / moved for h in range(24)]
    return (delta.where("station_id is not null and demand_hour is not null")
            .withColumn("hour", hour_of_day(F.col("demand_hour"))).groupBy("station_id").agg(F.array(*net).alias("profile")))


def station_rhythms(delta: DataFrame, groups: int = RHYTHM_GROUPS, starts: int = RHYTHM_STARTS) -> DataFrame:
    """Stations in groups of similar daily rhythm, with the hours at which the group drains and fills most.

    Groups are those of the best k-means run of ``starts``.  With no more distinct
    profiles than groups, each is a group of its own.
    """
    profiles = station_profiles(delta).persist()
    distinct = [np.array(r["profile"]) for r in profiles.select("profile").distinct().limit(groups + 1).collect()]
    if len(distinct) > groups:
        vectors = profiles.select(array_to_vector("profile").alias("features")).persist()
        runs = [KMeans(k=groups, seed=seed, tol=1e-9, maxIter=200).fit(vectors) for seed in range(starts)]
        distinct = min(runs, key=lambda run: run.summary.trainingCost).clusterCenters()
        vectors.unpersist()
    # Rounding lets equal hours tie, of which the earliest counts.
    means = [(n, mean.tolist(), int(mean.round(12).argmin()), int(mean.round(12).argmax())) for n, mean in enumerate(distinct, 1)]
    described = delta.sparkSession.createDataFrame(
        means, "group_no int, mean array<double>, peak_drain_hour int, peak_fill_hour int")
    squares = F.zip_with("profile", "mean", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))
    nearest = F.min(F.struct(distance.alias("distance"), "group_no", "peak_drain_hour", "peak_fill_hour")).alias("nearest")
    return (profiles.crossJoin(F.broadcast(described)).groupBy("station_id").agg(nearest)
            .select("station_id", "nearest.group_no", "nearest.peak_drain_hour", "nearest.peak_fill_hour", "nearest.distance"))
