"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb
import pyarrow as pa

TABLES = ["ride_ledger", "ledger_files", "trips", "stations", "station_feed", "weather_hourly",
          "climate_raw", "holiday_calendar"]

DELTA_TYPES = [("station_id", pa.int32()), ("demand_hour", pa.timestamp("us")), ("inbound_volume", pa.int64()),
               ("outbound_volume", pa.int64()), ("net_inventory_change", pa.int64())]
DELTA_COLUMNS = [name for name, _ in DELTA_TYPES]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def with_hourly_delta(con: duckdb.DuckDBPyConnection) -> duckdb.DuckDBPyConnection:
    """Adds a table ``hourly_delta``, counted trip by trip from the view ``trips``."""
    counts = collections.defaultdict(lambda: [0, 0])
    for start, started, end, ended in con.execute(
            "SELECT start_station_id, start_time, end_station_id, end_time FROM trips").fetchall():
        for side, station, time in ((1, start, started), (0, end, ended)):
            hour = time and time.replace(minute=0, second=0, microsecond=0)
            unmatched = side if station is None or hour is None else None
            counts[station, hour, unmatched][side] += 1
    rows = [(station, hour, n[0], n[1], n[0] - n[1]) for (station, hour, _), n in counts.items()]
    table = pa.table(dict(zip(DELTA_COLUMNS, zip(*rows))), pa.schema(DELTA_TYPES))
    con.register("counted", table)
    con.execute("CREATE TABLE hourly_delta AS SELECT * FROM counted")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) + 0.0 if abs(f) < 1e6 else float(f"{f:.12g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con, sql: str):
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
