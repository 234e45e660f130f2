"""Stations over time: their history in the feed and the refresh of the stored dimension."""

from __future__ import annotations

import datetime as dt
import json

from dockflow import jobs
from dockflow.sources.tables import TableSet


def snapshots(spark, listed: list[list[tuple] | None]):
    """Made-up feed snapshots, one a day, of (id, name, capacity); None stands for a broken body."""
    rows = []
    for day, stations in enumerate(listed, 1):
        body = {"data": {"stations": [{"station_id": str(i), "name": name, "lat": 43.1234565, "lon": -79.5, "capacity": docks}
                                      for i, name, docks in stations or []]}}
        text = json.dumps(body) if stations is not None else '{"data": {"stat'
        rows.append((day, dt.datetime(2025, 1, day), "2.3", text))
    return spark.createDataFrame(rows, "snapshot_id long, fetched_at timestamp_ntz, feed_version string, body string")


def test_refresh_of_the_stored_stations_loses_none(spark, sf001):
    refreshed = jobs.refresh_station_dimension(spark, sf001)
    ids = {r.station_id for r in refreshed.collect()}
    assert refreshed.count() == len(ids)
    assert ids >= {r.station_id for r in TableSet(spark, sf001).stations.collect()}
