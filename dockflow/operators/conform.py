"""Conforming landed ledgers: header names and raw row text to typed trips.

Ledger rows arrive with every field as text, possibly repeated (files landed
twice in part).  Conforming de-duplicates on (ledger, line_no), parses the
fields with fixed rules and keeps only rows with usable keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.parsing import integer_text, ledger_time, strip_ws, whole_number_id

# Normalized header names and the warehouse column each one fills.  Names not
# listed here are ignored by the load.
CANONICAL_COLUMNS = {
    "trip__duration": "trip_duration_seconds",
    "trip_duration": "trip_duration_seconds",
    "duration": "trip_duration_seconds",
    "trip_id": "trip_id",
    "start_station_id": "start_station_id",
    "start_time": "start_time",
    "end_station_id": "end_station_id",
    "end_time": "end_time",
    "bike_id": "bike_id",
    "user_type": "user_type",
    "bike_model": "bike_model",
}

CONFORMED_COLUMNS = [
    "ledger", "line_no", "trip_id", "trip_duration_seconds", "start_station_id", "start_time",
    "end_station_id", "end_time", "bike_id", "user_type", "bike_model",
]


def normalize_header_name(raw: Column) -> Column:
    """Drop a leading byte-order mark, trim, lower-case, each space to '_'."""
    no_bom = F.regexp_replace(raw, "^\ufeff", "")
    return F.translate(F.lower(strip_ws(no_bom)), " ", "_")


def normalize_header_text(raw: str) -> str:
    """Python twin of :func:`normalize_header_name`, for column lists of CSV reads."""
    return raw.lstrip("\ufeff").strip().lower().replace(" ", "_")


def conform_ledger_headers(ledger_files: DataFrame) -> DataFrame:
    """One row per ledger and header field with its normalized and warehouse name."""
    mapping = F.create_map(*[F.lit(x) for kv in CANONICAL_COLUMNS.items() for x in kv])
    fields = ledger_files.select("ledger", F.posexplode(F.split("header", ",", -1)).alias("pos", "raw_name"))
    normalized = normalize_header_name(F.col("raw_name"))
    return fields.select(
        "ledger",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalized.alias("normalized_name"),
        F.try_element_at(mapping, normalized).alias("canonical_name"),
    )


def distinct_ledger_rows(ride_ledger: DataFrame) -> DataFrame:
    """One row per (ledger, line_no); repeated copies of a line count once.

    Rows sharing (ledger, line_no) are exact copies, so ``distinct`` gives one
    row per line as a hash aggregate (``dropDuplicates`` on the key would
    carry the string columns through a sort-based aggregate).  Lines are
    first hash-partitioned on (ledger, line_no), which already satisfies the
    aggregate's distribution: one exchange, and the de-duplication runs
    spread over the shuffle's tasks rather than in a map-side hash table that
    almost never finds a duplicate.
    """
    return ride_ledger.repartition("ledger", "line_no").distinct()


def parse_ledger_rows(rows: DataFrame) -> DataFrame:
    """Typed fields next to the raw time text, plus ``has_keys`` for usable rows."""
    parsed = rows.select(
        "ledger",
        F.col("line_no").cast("int").alias("line_no"),
        integer_text(F.col("trip_id"), "bigint").alias("trip_id"),
        integer_text(F.col("trip_duration"), "int").alias("trip_duration_seconds"),
        whole_number_id(F.col("start_station_id")).alias("start_station_id"),
        ledger_time(F.col("start_time")).alias("start_time"),
        whole_number_id(F.col("end_station_id")).alias("end_station_id"),
        ledger_time(F.col("end_time")).alias("end_time"),
        integer_text(F.col("bike_id"), "int").alias("bike_id"),
        "user_type",
        "bike_model",
        F.col("start_time").alias("start_time_text"),
        F.col("end_time").alias("end_time_text"),
    )
    keys = F.col("trip_id").isNotNull() & F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    return parsed.withColumn("has_keys", keys)


def conform_trip_rows(ride_ledger: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed trip rows of every distinct ledger line that has usable keys.

    With ``columns``, only these are returned, and other ledger fields are
    neither read nor shuffled.
    """
    columns = columns or CONFORMED_COLUMNS
    wanted = {"ledger", "line_no", "trip_id", "start_station_id", "end_station_id",
              *("trip_duration" if c == "trip_duration_seconds" else c for c in columns)}
    lines = distinct_ledger_rows(ride_ledger.select(*[c for c in ride_ledger.columns if c in wanted]))
    unread = {c: F.lit(None).cast("string") for c in ride_ledger.columns if c not in wanted}
    return parse_ledger_rows(lines.withColumns(unread)).filter("has_keys").select(*columns)


# Reference SQL (DuckDB dialect) over a view ``ride_ledger``: the conformed rows,
# written independently of the DataFrame code above so tests can compare them.
CONFORMED_ROWS_SQL = r"""
WITH d AS (
    SELECT DISTINCT ON (ledger, line_no) * FROM ride_ledger ORDER BY ledger, line_no
), t AS (
    SELECT ledger, line_no, user_type, bike_model,
           regexp_replace(trip_id, '^\s+|\s+$', '', 'g') AS s_trip,
           regexp_replace(trip_duration, '^\s+|\s+$', '', 'g') AS s_dur,
           regexp_replace(start_station_id, '^\s+|\s+$', '', 'g') AS s_start,
           regexp_replace(end_station_id, '^\s+|\s+$', '', 'g') AS s_end,
           regexp_replace(bike_id, '^\s+|\s+$', '', 'g') AS s_bike,
           regexp_replace(start_time, '^\s+|\s+$', '', 'g') AS s_st,
           regexp_replace(end_time, '^\s+|\s+$', '', 'g') AS s_et,
           start_time AS start_time_text, end_time AS end_time_text
    FROM d
), n AS (
    SELECT *,
        CASE WHEN regexp_full_match(s_start, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_start AS DECIMAL(38,18)) END AS d_start,
        CASE WHEN regexp_full_match(s_end, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(s_end AS DECIMAL(38,18)) END AS d_end
    FROM t
), p AS (
    SELECT ledger, CAST(line_no AS INTEGER) AS line_no,
        CASE WHEN regexp_full_match(s_trip, '[+-]?[0-9]+') THEN TRY_CAST(s_trip AS BIGINT) END AS trip_id,
        CASE WHEN regexp_full_match(s_dur, '[+-]?[0-9]+') THEN TRY_CAST(s_dur AS INTEGER) END AS trip_duration_seconds,
        CASE WHEN d_start = floor(d_start) AND d_start BETWEEN -2147483648 AND 2147483647 THEN CAST(d_start AS INTEGER) END AS start_station_id,
        CASE WHEN regexp_full_match(s_st, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(s_st, '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(s_st, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(s_st AS TIMESTAMP) END AS start_time,
        CASE WHEN d_end = floor(d_end) AND d_end BETWEEN -2147483648 AND 2147483647 THEN CAST(d_end AS INTEGER) END AS end_station_id,
        CASE WHEN regexp_full_match(s_et, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(s_et, '%m/%d/%Y %H:%M')
             WHEN regexp_full_match(s_et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?') THEN TRY_CAST(s_et AS TIMESTAMP) END AS end_time,
        CASE WHEN regexp_full_match(s_bike, '[+-]?[0-9]+') THEN TRY_CAST(s_bike AS INTEGER) END AS bike_id,
        user_type, bike_model, start_time_text, end_time_text
    FROM n
)
SELECT * FROM p WHERE trip_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
"""

CONFORM_TRIP_ROWS_SQL = f"""
SELECT ledger, line_no, trip_id, trip_duration_seconds, start_station_id, start_time, end_station_id,
       end_time, bike_id, user_type, bike_model
FROM ({CONFORMED_ROWS_SQL}) c
"""

CONFORM_LEDGER_HEADERS_SQL = r"""
WITH f AS (
    SELECT ledger, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
           unnest(string_split(header, ',')) AS raw_name
    FROM ledger_files
), n AS (
    SELECT *, replace(lower(regexp_replace(regexp_replace(raw_name, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g')), ' ', '_') AS normalized_name
    FROM f
)
SELECT ledger, position, raw_name, normalized_name,
       CASE WHEN normalized_name IN ('trip__duration', 'trip_duration', 'duration') THEN 'trip_duration_seconds'
            WHEN normalized_name IN ('trip_id', 'start_station_id', 'start_time', 'end_station_id', 'end_time',
                                     'bike_id', 'user_type', 'bike_model') THEN normalized_name END AS canonical_name
FROM n
"""
