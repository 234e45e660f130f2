"""Typed schemas of the warehouse tables and intermediate results."""

from __future__ import annotations

from pyspark.sql import types as T

TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("trip_duration_seconds", T.IntegerType()),
    T.StructField("start_station_id", T.IntegerType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_station_id", T.IntegerType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bike_id", T.IntegerType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("bike_model", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DecimalType(9, 6)),
    T.StructField("lon", T.DecimalType(9, 6)),
    T.StructField("capacity", T.IntegerType()),
])

WEATHER = T.StructType([
    T.StructField("datetime_local", T.TimestampNTZType()),
    T.StructField("temperature_celsius", T.DecimalType(5, 2)),
    T.StructField("precipitation_mm", T.DecimalType(5, 2)),
    T.StructField("wind_speed_kmh", T.IntegerType()),
    T.StructField("station_pressure_kpa", T.DecimalType(6, 2)),
])

FORECASTS = T.StructType([
    T.StructField("forecast_datetime", T.TimestampNTZType()),
    T.StructField("station_id", T.IntegerType()),
    T.StructField("predicted_net_inventory_change", T.DecimalType(8, 2)),
])

TRIP_COLUMNS = [f.name for f in TRIPS.fields]
STATION_COLUMNS = [f.name for f in STATIONS.fields]
WEATHER_COLUMNS = [f.name for f in WEATHER.fields]
FORECAST_COLUMNS = [f.name for f in FORECASTS.fields]


def conform_to(df, schema: T.StructType):
    """Select and cast ``df``'s columns to ``schema``'s names, order and types."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

# Headered CSV that keeps texts as they are: outer blanks, quotes, backslashes and line breaks.
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "escape": '"', "multiLine": True}
