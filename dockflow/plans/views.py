"""SQL access: the stored tables and the reports as named views that stay current.

Every view is defined by its SQL text over the folders of the warehouse.  Spark
plans that text anew, and lists the files anew, whenever a view is read, so
trips, stations and weather of later loads show without registering again,
also those that another session loaded.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from dockflow import schemas
from dockflow.operators import reports
from dockflow.operators.trajectories import LAST_CHUNK, NULL_BIKE_KEY
from dockflow.plans.warehouse import Warehouse

_HOUR = "make_timestamp_ntz(year({0}), month({0}), day({0}), hour({0}), 0, 0)"
_MONTH = "make_timestamp_ntz(year({0}), month({0}), 1, 0, 0, 0)"
_LOSS = f"CAST(CAST(sum(greatest(-net_inventory_change, 0)) AS BIGINT) * {reports.PRICE_PER_BIKE}BD AS DECIMAL(24,2))"

REPORTS = {
    # Both legs of a trip are counted in one aggregation; legs without a station or hour keep arrivals and departures apart.
    "hourly_inventory_delta": f"""
SELECT station_id, demand_hour, count_if(arrives) AS inbound_volume, count_if(NOT arrives) AS outbound_volume,
       count_if(arrives) - count_if(NOT arrives) AS net_inventory_change
FROM (SELECT leg.station_id, {_HOUR.format("leg.time")} AS demand_hour, leg.arrives
      FROM (SELECT explode(array(struct(start_station_id AS station_id, start_time AS time, false AS arrives),
                                 struct(end_station_id AS station_id, end_time AS time, true AS arrives))) AS leg
            FROM fact_trips))
GROUP BY station_id, demand_hour, CASE WHEN station_id IS NULL OR demand_hour IS NULL THEN arrives END""",
    # Bikes are followed month by month (hour by hour without a bike id), so no task holds a bike's whole life.
    "asset_trajectories": f"""
WITH keyed AS (
    SELECT trip_id, bike_id, start_station_id, end_station_id, start_time, coalesce(bike_id, {NULL_BIKE_KEY}) AS bike,
           coalesce(if(bike_id IS NULL, {_HOUR.format("start_time")}, {_MONTH.format("start_time")}),
                    TIMESTAMP_NTZ '{LAST_CHUNK}') AS chunk
    FROM fact_trips),
ends AS (
    SELECT bike, chunk, max(struct(start_time IS NULL, start_time, trip_id, end_station_id AS station)).station AS station
    FROM keyed GROUP BY bike, chunk),
before AS (SELECT bike, chunk, lag(station) OVER (PARTITION BY bike ORDER BY chunk) AS station FROM ends),
followed AS (
    SELECT *, row_number() OVER in_chunk AS place, lag(end_station_id) OVER in_chunk AS previous
    FROM keyed WINDOW in_chunk AS (PARTITION BY bike, chunk ORDER BY start_time ASC NULLS LAST, trip_id))
SELECT trip_id, bike_id, if(coalesce(start_station_id <> if(place = 1, b.station, previous), false), 1, 0) AS was_system_rebalanced
FROM followed f JOIN before b USING (bike, chunk)""",
    "network_scorecard": f"""
SELECT (SELECT count(DISTINCT station_id) FROM dim_stations) AS total_network_stations,
       (SELECT count(*) FROM fact_trips) AS total_monthly_ridership,
       (SELECT sum(was_system_rebalanced) FROM asset_trajectories) AS manual_truck_moves_detected,
       (SELECT {_LOSS} FROM hourly_inventory_delta) AS total_gross_revenue_loss""",
    "loss_by_hour": f"""
SELECT hour(demand_hour) AS hour_of_day, {_LOSS} AS total_hourly_revenue_loss
FROM hourly_inventory_delta GROUP BY hour_of_day ORDER BY total_hourly_revenue_loss DESC, hour_of_day""",
    "station_archetypes": f"""
WITH totals AS (
    SELECT station_id, sum(least(net_inventory_change, 0)) AS total_bikes_lost,
           sum(greatest(net_inventory_change, 0)) AS total_bikes_gained
    FROM hourly_inventory_delta GROUP BY station_id)
SELECT station_id, name AS station_name, lat AS latitude, lon AS longitude, total_bikes_lost, total_bikes_gained,
       CASE WHEN total_bikes_gained + total_bikes_lost <= -{reports.ARCHETYPE_THRESHOLD} THEN 'High-Risk Source (Drains)'
            WHEN total_bikes_gained + total_bikes_lost >= {reports.ARCHETYPE_THRESHOLD} THEN 'High-Risk Sink (Overflows)'
            ELSE 'Self-Balancing (Stable)' END AS operational_archetype
FROM totals JOIN dim_stations USING (station_id)""",
    "loss_by_weather": f"""
SELECT CASE WHEN precipitation_mm = 0 THEN 'Clear / Dry'
            WHEN precipitation_mm > 0 AND precipitation_mm <= {reports.LIGHT_RAIN_MM} THEN 'Light Rain'
            ELSE 'Heavy Rain' END AS weather_condition, {_LOSS} AS total_weather_revenue_loss
FROM hourly_inventory_delta JOIN dim_weather ON datetime_local = demand_hour
GROUP BY weather_condition ORDER BY total_weather_revenue_loss DESC, weather_condition""",
}
# Names under which dashboards know some of the reports.
DASHBOARD_NAMES = {
    "view_hourly_inventory_delta": "hourly_inventory_delta",
    "view_asset_trajectories": "asset_trajectories",
    "view_tableau_scorecard": "network_scorecard",
    "view_tableau_temporal": "loss_by_hour",
    "view_tableau_archetypes": "station_archetypes",
    "view_tableau_weather": "loss_by_weather",
}
TABLES = {"fact_trips": ("trips", schemas.TRIPS), "dim_stations": ("stations", schemas.STATIONS),
          "dim_weather": ("weather", schemas.WEATHER), "fact_forecasts": ("forecasts", schemas.FORECASTS)}
VIEWS = [*TABLES, *REPORTS, *DASHBOARD_NAMES]


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Create (or replace) the temporary views; returns their names.

    Trips in the warehouse's archive, which no load changes, are part of ``fact_trips``.
    """
    definitions = {}
    for view, (table, schema) in TABLES.items():
        wh.ensure_files(table, schema)
        columns = ", ".join(f.name for f in schema.fields)
        folder = wh.path(table).replace("`", "``")
        definitions[view] = f"SELECT {columns} FROM parquet.`{folder}`"
        if table == "trips" and wh.archive is not None:
            wh.archive.createOrReplaceTempView("archived_trips")
            definitions[view] += f" UNION ALL SELECT {columns} FROM archived_trips"
    definitions |= REPORTS | {name: f"SELECT * FROM {report}" for name, report in DASHBOARD_NAMES.items()}
    for view, text in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {text}")
    return list(definitions)
