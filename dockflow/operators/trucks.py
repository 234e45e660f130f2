"""Truck moves that fill forecast shortages with the least driving."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.operators.stations import GHOST_NAME

EARTH_RADIUS_KM = 6371.0
MOVES_SCHEMA = "move_date date, from_station_id int, to_station_id int, bikes bigint, distance_km double"


def great_circle_km(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Distances from each station of ``a`` (rows) to each of ``b`` (columns)."""
    lat_a, lon_a = (np.radians(a[c].to_numpy(float))[:, None] for c in ("latitude", "longitude"))
    lat_b, lon_b = (np.radians(b[c].to_numpy(float))[None, :] for c in ("latitude", "longitude"))
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def cheapest_flow(cost: np.ndarray, wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Units from each row to each column at the least total cost; the rows' sum may not exceed the columns'.

    Every row sends all it has.  Units leave along the cheapest path, which may
    redirect units sent before; prices of rows and columns keep all costs on
    such paths at zero or more, so each search is a plain nearest-first one.
    """
    flow = np.zeros(cost.shape, np.int64)
    row_price, column_price = np.zeros(len(wanted)), np.zeros(len(room))
    wanted, room = wanted.copy(), room.copy()
    for start in range(len(wanted)):
        while wanted[start]:
            reach, via = np.full(len(room), np.inf), np.zeros(len(room), np.int64)
            closed = np.zeros(len(room), bool)
            entered = np.full(len(wanted), -1)  # the column through which a row was reached
            seen, fresh, far = np.zeros(len(wanted), bool), np.array([start]), 0.0
            while True:
                seen[fresh] = True
                steps = cost[fresh] - row_price[fresh, None]
                best = steps.argmin(axis=0)
                steps = far + steps[best, np.arange(len(room))] - column_price
                nearer = ~closed & (steps < reach)
                reach[nearer], via[nearer] = steps[nearer], fresh[best[nearer]]
                # Full columns pass the search on to the rows that fill them.
                while True:
                    column = int(np.where(closed, np.inf, reach).argmin())
                    far, closed[column] = reach[column], True
                    fresh = np.flatnonzero((flow[:, column] > 0) & ~seen)
                    if room[column] or len(fresh):
                        break
                if room[column]:
                    break
                entered[fresh] = column
            others = np.flatnonzero(entered >= 0)
            row_price[start] += far
            row_price[others] += far - reach[entered[others]]
            column_price[closed] -= far - reach[closed]

            path, at = [], column
            while True:
                path.append((via[at], at))
                if via[at] == start:
                    break
                at = entered[via[at]]
            taken_back = [(row, entered[row]) for row, _ in path[:-1]]
            units = min([wanted[start], room[column], *(flow[edge] for edge in taken_back)])
            for edge in path:
                flow[edge] += units
            for edge in taken_back:
                flow[edge] -= units
            wanted[start] -= units
            room[column] -= units
    return flow


def _moves_of_date(day: pd.DataFrame) -> pd.DataFrame:
    spare, short = day[day["balance"] > 0], day[day["balance"] < 0]
    km, have, need = great_circle_km(spare, short), spare["balance"].to_numpy(), -short["balance"].to_numpy()
    flow = cheapest_flow(km, have, need) if have.sum() <= need.sum() else cheapest_flow(km.T, need, have).T
    giver, taker = np.nonzero(flow)
    return pd.DataFrame({
        "move_date": day["move_date"].iloc[0], "from_station_id": spare["station_id"].to_numpy()[giver],
        "to_station_id": short["station_id"].to_numpy()[taker], "bikes": flow[giver, taker],
        "distance_km": km[giver, taker]})


def truck_moves(risk_map: DataFrame) -> DataFrame:
    """Per forecast date, how many bikes to carry between which stations, and how far.

    A station's forecast changes add up to the whole bikes it can spare or lacks
    on a date.  As many bikes are carried as are lacking, or as can be spared if
    those are fewer, with the least possible sum of bikes times kilometres.
    Placeholders for retired stations and stations without a location take no
    part.  Dates are planned in parallel.  Each holds one row per station, whose
    distances fill a table of givers by takers: 200 MB for 10,000 stations.
    """
    balances = (risk_map.where("latitude is not null and longitude is not null")
                .where(~F.col("station_name").eqNullSafe(GHOST_NAME))
                .groupBy(F.to_date("demand_hour").alias("move_date"), "station_id")
                .agg(F.first("latitude").cast("double").alias("latitude"), F.first("longitude").cast("double").alias("longitude"),
                     F.sum("net_inventory_change").cast("bigint").alias("balance"))
                .where("balance != 0"))
    return balances.groupBy("move_date").applyInPandas(_moves_of_date, MOVES_SCHEMA)
