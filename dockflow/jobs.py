"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the tables
(``<tables_dir>/<name>.parquet``) and returns a DataFrame.  Read-only queries
build their plan lazily; queries that write (loads, model training, exports)
work in a fresh folder under the session's checkpoint root and never touch the
input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.joins import within_rows
from dockflow.operators import conform, contracts, flows, quality, reports, stations, trajectories
from dockflow.sources.tables import TableSet

# Ledger fences are broadcast when the manifest lists at most this many files.
MAX_BROADCAST_LEDGERS = 1_000_000


def _tables(spark: SparkSession, tables_dir: str) -> TableSet:
    return TableSet(spark, tables_dir)


def _conformed(t: TableSet, *columns: str) -> DataFrame:
    return conform.conform_trip_rows(t.ride_ledger, list(columns))


def _gated(t: TableSet) -> DataFrame:
    conformed = _conformed(t)
    fences = quality.trip_duration_fences(conformed)
    small = within_rows(t.ledger_files, MAX_BROADCAST_LEDGERS)
    return quality.duration_gate(conformed, fences, broadcast_fences=small)


# --- conform and gate -----------------------------------------------------------

def read_trip_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of all landed ledger files, read from the files themselves."""
    from dockflow.session import run_folder
    from dockflow.sources import ledgers

    t = _tables(spark, tables_dir)
    root = run_folder(spark, "ledgers")
    ledgers.land_ledgers(t.ledger_bytes, root)
    return ledgers.read_trip_ledgers(spark, root, t.ledger_files)


def conform_ledger_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_ledger_headers(_tables(spark, tables_dir).ledger_files)


def conform_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _conformed(_tables(spark, tables_dir))


def trip_duration_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.trip_duration_fences(
        _conformed(_tables(spark, tables_dir), "ledger", "trip_duration_seconds"))


def approx_duration_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_duration_fences(
        _conformed(_tables(spark, tables_dir), "ledger", "trip_duration_seconds"))


def duration_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_gate_view(_gated(_tables(spark, tables_dir)))


def duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duration_profile(
        _conformed(_tables(spark, tables_dir), "ledger", "trip_duration_seconds"))


def approx_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_duration_profile(
        _conformed(_tables(spark, tables_dir), "ledger", "trip_duration_seconds"))


def referenced_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stations.referenced_stations(
        _conformed(_tables(spark, tables_dir), "start_station_id", "end_station_id"))


# --- flows and reports ------------------------------------------------------------

def hourly_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.hourly_outbound(_tables(spark, tables_dir).trips)


def hourly_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.hourly_inbound(_tables(spark, tables_dir).trips)


def hourly_inventory_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.hourly_inventory_delta(_tables(spark, tables_dir).trips)


def asset_trajectories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.asset_trajectories(_tables(spark, tables_dir).trips)


def asset_trajectory_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trajectories.asset_trajectory_detail(_tables(spark, tables_dir).trips)


def network_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.network_scorecard(t.trips, t.stations, flows.hourly_inventory_delta(t.trips))


def loss_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loss_by_hour(flows.hourly_inventory_delta(_tables(spark, tables_dir).trips))


def station_archetypes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.station_archetypes(flows.hourly_inventory_delta(t.trips), t.stations)


def loss_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.loss_by_weather(flows.hourly_inventory_delta(t.trips), t.weather_hourly)


def station_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_baseline(flows.hourly_inventory_delta(_tables(spark, tables_dir).trips))


# --- data contracts ---------------------------------------------------------------

def check_station_ids_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_station_ids_present(_tables(spark, tables_dir).trips)


def check_min_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_min_duration(_tables(spark, tables_dir).trips)


def check_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return contracts.check_capacity(_tables(spark, tables_dir).stations)


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return contracts.check_primary_keys(t.trips, t.stations, t.weather_hourly)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return contracts.check_foreign_keys(t.trips, t.stations)


def run_data_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return contracts.run_data_contracts(t.trips, t.stations, t.weather_hourly)


# --- loads (each in a fresh warehouse under the checkpoint root) -------------------

def _fresh_warehouse(spark: SparkSession, t: TableSet, label: str):
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    root = run_folder(spark, label)
    wh = Warehouse.create(spark, f"{root}/warehouse", t.trips, t.stations, t.weather_hourly,
                          copy_trips=False)
    return wh, root


def _load(spark: SparkSession, tables_dir: str, label: str):
    from dockflow.plans import load

    t = _tables(spark, tables_dir)
    wh, root = _fresh_warehouse(spark, t, label)
    result = load.load_trip_ledgers(spark, wh, t.ride_ledger, t.ledger_files, f"{root}/runs")
    return t, wh, result


def load_trip_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the load appends to trips."""
    _, _, result = _load(spark, tables_dir, "load")
    return result.inserted_trips()


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals that the load stored."""
    _, wh, result = _load(spark, tables_dir, "audit")
    return wh.load_totals().where(F.col("run_id") == result.run_id).drop("run_id")


def ledger_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.plans import load

    t, _, result = _load(spark, tables_dir, "report")
    return load.ledger_load_report(result, t.ledger_files)


def quarantine_rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows as written to the per-ledger quarantine folders, read back."""
    from dockflow.plans import load
    from dockflow.session import run_folder

    t = _tables(spark, tables_dir)
    out = f"{run_folder(spark, 'quarantine')}/quarantine"
    load.write_quarantine(load.quarantine_rows(load.gate_ledger_rows(t.ride_ledger, t.ledger_files)), out)
    return load.read_quarantine(spark, out)


def recover_ghost_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder stations appended to a copy of the station table."""
    from dockflow.plans import load
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    t = _tables(spark, tables_dir)
    root = run_folder(spark, "ghosts")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.replace_stations(t.stations)
    return load.recover_ghost_stations(
        spark, wh, _conformed(t, "start_station_id", "end_station_id"), f"{root}/staged-ghosts")


# --- features and the flow model ----------------------------------------------------

def _delta(spark: SparkSession, t: TableSet) -> DataFrame:
    """The hourly delta, written once for plans that read it more than once."""
    from dockflow.session import run_folder

    flows.hourly_inventory_delta(t.trips).write.parquet(path := f"{run_folder(spark, 'delta')}/delta")
    return spark.read.parquet(path)


def _features(spark: SparkSession, t: TableSet) -> DataFrame:
    from dockflow.operators import features

    return features.feature_matrix(_delta(spark, t), t.weather_hourly, t.holiday_calendar)


def rolling_outbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import features

    return features.rolling_outbound(flows.hourly_inventory_delta(_tables(spark, tables_dir).trips))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, _tables(spark, tables_dir))


def expanding_time_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import features

    return features.expanding_time_splits(features.active_hours(_delta(spark, _tables(spark, tables_dir))))


def expanding_station_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import features

    return features.expanding_station_splits(features.active_hours(_delta(spark, _tables(spark, tables_dir))))


def scenario_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import forecast

    baseline = reports.station_baseline(flows.hourly_inventory_delta(_tables(spark, tables_dir).trips))
    return forecast.scenario_grid(baseline)


# Saved final models by session and checksum of the training rows, so scoring reuses training.
_MODELS: dict[tuple, str] = {}


def _model_key(spark: SparkSession, features: DataFrame) -> tuple:
    rows = features.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*features.columns))).first()
    return (spark.sparkContext.applicationId, *rows)


def _final_model(spark: SparkSession, tables_dir: str):
    """The saved final flow model for these tables, fitting and saving it if needed."""
    from dockflow.operators import forecast
    from dockflow.session import run_folder

    features = _features(spark, _tables(spark, tables_dir)).persist()
    key = _model_key(spark, features)
    if key not in _MODELS:
        path = f"{run_folder(spark, 'model')}/flow_model"
        forecast.save_model(forecast.fit_flow_model(features), path)
        _MODELS[key] = path
    features.unpersist()
    return forecast.load_model(_MODELS[key])


def train_flow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three expanding time folds (fold, train_rows, test_rows, mae); the final model is saved."""
    from dockflow.operators import features as feats
    from dockflow.operators import forecast
    from dockflow.session import run_folder

    path = f"{run_folder(spark, 'model')}/flow_model"
    matrix = _features(spark, _tables(spark, tables_dir)).persist()
    splits = feats.expanding_time_splits(matrix).persist()
    folds, model = forecast.cross_validate(spark, matrix, splits)
    forecast.save_model(model, path)
    _MODELS[_model_key(spark, matrix)] = path
    folds = folds.persist()
    folds.count()
    splits.unpersist()
    matrix.unpersist()
    return folds


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import forecast

    return forecast.feature_importance(spark, _final_model(spark, tables_dir))


def scenario_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heatwave forecasts scored by the saved model, written as the forecasts table."""
    from dockflow.operators import forecast
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    model = _final_model(spark, tables_dir)
    grid = scenario_grid(spark, tables_dir)
    wh = Warehouse(spark, f"{run_folder(spark, 'forecast')}/warehouse")
    wh.replace_forecasts(forecast.scenario_forecast(model, grid))
    return wh.forecasts()


# --- stations and weather -----------------------------------------------------------

def parse_station_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.sources import station_feed

    return station_feed.parse_station_feed(_tables(spark, tables_dir).station_feed)


def ingest_station_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest readable snapshot's stations, as written to the CSV baseline."""
    from dockflow.plans import stations as station_plans
    from dockflow.session import run_folder

    path = f"{run_folder(spark, 'station-baseline')}/stations_baseline"
    baseline, _ = station_plans.ingest_station_feed(spark, _tables(spark, tables_dir).station_feed, path)
    return baseline


def seed_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension after seeding a copy of the stored one."""
    from dockflow.plans import stations as station_plans
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    t = _tables(spark, tables_dir)
    root = run_folder(spark, "seed")
    wh = Warehouse(spark, f"{root}/warehouse")
    if not t.stations.isEmpty():
        wh.replace_stations(t.stations)
    baseline, _ = station_plans.ingest_station_feed(spark, t.station_feed, f"{root}/stations_baseline")
    return station_plans.seed_stations(spark, wh, baseline)


WEATHER_RELOAD_YEAR = 2025


def reload_weather_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather table after replacing 2025 with the climate pull."""
    from dockflow.plans import weather
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    t = _tables(spark, tables_dir)
    root = run_folder(spark, "weather")
    wh = Warehouse(spark, f"{root}/warehouse")
    t.weather_hourly.withColumn("year", F.year("datetime_local")).write.partitionBy("year").parquet(wh.path("weather"))
    return weather.reload_weather_year(spark, wh, t.climate_raw, WEATHER_RELOAD_YEAR, f"{root}/staged-pull")


def end_to_end_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain on a fresh warehouse made from the stored tables."""
    from dockflow.plans import refresh

    t = _tables(spark, tables_dir)
    wh, root = _fresh_warehouse(spark, t, "refresh")
    return refresh.end_to_end_refresh(spark, t, wh, f"{root}/work")


# --- views, periods and corrections ---------------------------------------------------

# The number that each report view is summed up by.
VIEW_TOTALS = {
    "hourly_inventory_delta": "inbound_volume", "asset_trajectories": "was_system_rebalanced",
    "network_scorecard": "total_monthly_ridership", "loss_by_hour": "total_hourly_revenue_loss",
    "station_archetypes": "total_bikes_gained", "loss_by_weather": "total_weather_revenue_loss",
}


def live_report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the report views show before and after a load, registered once."""
    from dockflow.plans import load, views

    t = _tables(spark, tables_dir)
    wh, root = _fresh_warehouse(spark, t, "views")
    views.register_views(spark, wh)

    def shown(when: str) -> DataFrame:
        read = " UNION ALL ".join(f"SELECT '{view}' AS view_name, count(*) AS rows_{when}, "
                                  f"CAST(sum({total}) AS DECIMAL(24,2)) AS total_{when} FROM {view}"
                                  for view, total in VIEW_TOTALS.items())
        spark.sql(read).write.parquet(f"{root}/shown-{when}")
        return spark.read.parquet(f"{root}/shown-{when}")

    before = shown("before")
    load.load_trip_ledgers(spark, wh, t.ride_ledger, t.ledger_files, f"{root}/runs")
    return before.join(shown("after"), "view_name").select("view_name", "rows_before", "rows_after", "total_before", "total_after")


def find_trips_by_period(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2024, 7, 1),
                         until: dt.datetime = dt.datetime(2024, 8, 1)) -> DataFrame:
    """The stored trips that start in a period, from a warehouse that keeps trips by month."""
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder

    wh = Warehouse(spark, f"{run_folder(spark, 'period')}/warehouse")
    wh.append_trips(_tables(spark, tables_dir).trips.withColumn("loaded_from", F.lit(None).cast("string")))
    return wh.trips_between(since, until)


def trip_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed corrections that the load leaves out because their trips are stored already."""
    from dockflow.plans import load

    _, wh, result = _load(spark, tables_dir, "conflicts")
    return load.trip_conflicts(result.gated, wh.trips())


def station_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When did stations open, move, change or retire?"""
    from dockflow.sources import station_feed

    return station_feed.station_history(_tables(spark, tables_dir).station_feed)


def refresh_station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension, placeholders included, brought up to date with the newest feed."""
    from dockflow.plans import load
    from dockflow.plans import stations as station_plans
    from dockflow.plans.warehouse import Warehouse
    from dockflow.session import run_folder
    from dockflow.sources import station_feed

    t = _tables(spark, tables_dir)
    root = run_folder(spark, "refresh-stations")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.replace_stations(t.stations)
    load.recover_ghost_stations(spark, wh, _conformed(t, "start_station_id", "end_station_id"), f"{root}/staged-ghosts")
    return station_plans.refresh_station_dimension(wh, station_feed.newest_station_baseline(t.station_feed))


def weather_effect_on_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does rain change how much people ride, and how far stations drift out of balance?"""
    t = _tables(spark, tables_dir)
    return reports.weather_effect_on_flow(t.trips, flows.hourly_inventory_delta(t.trips), t.weather_hourly)


# --- further questions --------------------------------------------------------------

def truck_moves_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import insights

    return insights.truck_moves_by_station(_tables(spark, tables_dir).trips)


def demand_variance_by_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from dockflow.operators import insights

    return insights.demand_variance_by_calendar(flows.hourly_inventory_delta(_tables(spark, tables_dir).trips))


# --- stock, faults and periods --------------------------------------------------------

def find_stockouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When did stations stand empty or full?"""
    from dockflow.operators import occupancy

    t = _tables(spark, tables_dir)
    return occupancy.stockouts(t.trips, t.stations)


def plan_station_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bikes and docks does each station need for a day?"""
    from dockflow.operators import occupancy

    t = _tables(spark, tables_dir)
    return occupancy.station_stock(t.trips, t.stations)


def group_station_rhythms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations drain and fill at the same hours of the day?"""
    from dockflow.operators import occupancy

    return occupancy.station_rhythms(_delta(spark, _tables(spark, tables_dir)))


def find_faulty_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stations and bikes have more failed trips than their traffic explains?"""
    from dockflow.operators import faults

    return faults.faulty_equipment(_gated(_tables(spark, tables_dir)))


def duration_profiles_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do trip durations shift over quarters and years?  Answered from stored summaries of the ledgers."""
    from dockflow.plans import summaries
    from dockflow.session import run_folder

    t = _tables(spark, tables_dir)
    stored = summaries.add_summaries(spark, f"{run_folder(spark, 'summaries')}/durations", t.ride_ledger, t.ledger_files)
    return summaries.duration_profiles_by_period(stored, t.ledger_files)


# Ledgers with this in their path are copies that should not have landed.
WITHDRAWN_PATH = "/archive/"


def withdraw_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips that archived ledgers had brought, after these ledgers were taken back, and who supplies them now."""
    from dockflow.plans import withdraw
    from dockflow.session import run_folder

    t, wh, result = _load(spark, tables_dir, "withdraw")
    archived = result.pending.where(F.contains("ledger", F.lit(WITHDRAWN_PATH)))
    return withdraw.withdraw_ledgers(spark, wh, result.gated, result.ghosts, archived, f"{run_folder(spark, 'withdraw')}/staged")
