"""The warehouse: stored tables as Parquet folders under one root.

Layout under ``root``:

  trips/start_month=<yyyy-MM>/  trips, partitioned by the month they start in, so
                                a question about a few months reads only those;
                                ``loaded_from`` names the ledger that brought a
                                trip (NULL for trips stored before any load)
  trips_pending/                the next content of some months, while it is put in place
  withdrawn_ledgers/            ledgers that were taken back and are not loaded again
  stations/                     station dimension, ghosts appended
  stations_pending/             the next station dimension, while it is put in place
  weather/year=<y>/             hourly weather, one partition per year, so a
                                year can be replaced in one write
  forecasts/                    scenario forecasts, replaced whole
  quarantine/ledger=<ledger>/   rejected ledger rows as headered CSV
  load_progress/                one row per ledger whose load finished
  load_totals/                  one row of totals per load
  models/                       saved flow models
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow import schemas

TRIPS_STORED = T.StructType(schemas.TRIPS.fields + [
    T.StructField("loaded_from", T.StringType()), T.StructField("start_month", T.StringType())])
WEATHER_STORED = T.StructType(schemas.WEATHER.fields + [T.StructField("year", T.IntegerType())])
PROGRESS = T.StructType([
    T.StructField("ledger", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("run_id", T.StringType()),
])
WITHDRAWN = T.StructType([T.StructField("ledger", T.StringType())])
TOTALS = T.StructType([T.StructField("run_id", T.StringType())] + [
    T.StructField(name, T.LongType()) for name in
    ("raw_rows", "dropped_rows", "clean_rows", "quarantined_rows", "inserted_rows", "ghost_stations")])


class Warehouse:
    """Read and write the stored tables of one warehouse root.

    ``archive`` holds trips that are stored elsewhere: they count as stored,
    are read in place and are never copied or written.
    """

    def __init__(self, spark: SparkSession, root: str, archive: DataFrame | None = None):
        self.spark = spark
        self.archive = archive
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (an empty table counts)."""
        try:
            self.spark.read.schema("_probe int").parquet(self.path(name))
            return True
        except AnalysisException:
            return False

    # --- tables -------------------------------------------------------------------

    def trips_with_source(self) -> DataFrame:
        stored = self._read("trips", TRIPS_STORED).drop("start_month")
        if self.archive is None:
            return stored
        return stored.unionByName(self.archive.withColumn("loaded_from", F.lit(None).cast("string")))

    def own_trips(self) -> DataFrame:
        """The trips that the warehouse itself keeps, without the archive, with ``loaded_from`` and ``start_month``."""
        return self._read("trips", TRIPS_STORED)

    def trips(self) -> DataFrame:
        return self.trips_with_source().drop("loaded_from")

    def trips_of_months(self, first: str, last: str) -> DataFrame:
        """Trips that start in the months ``first`` to ``last`` (both ``yyyy-MM``); other months are not read."""
        stored = self._read("trips", TRIPS_STORED).where(F.col("start_month").between(first, last))
        stored = stored.select(*schemas.TRIP_COLUMNS)
        if self.archive is None:
            return stored
        after = F.add_months(F.to_date(F.lit(f"{last}-01")), 1).cast("timestamp_ntz")
        since = F.lit(f"{first}-01").cast("timestamp_ntz")
        return stored.unionByName(self.archive.where((F.col("start_time") >= since) & (F.col("start_time") < after)))

    def trips_between(self, since: dt.datetime, until: dt.datetime) -> DataFrame:
        """Trips that start at or after ``since`` and before ``until`` (wall clock); other months are not read."""
        start = F.col("start_time")
        last = max(since, until - dt.timedelta(microseconds=1))
        return self.trips_of_months(f"{since:%Y-%m}", f"{last:%Y-%m}").where(
            (start >= F.lit(since.isoformat()).cast("timestamp_ntz")) & (start < F.lit(until.isoformat()).cast("timestamp_ntz")))

    def stations(self) -> DataFrame:
        return self._read("stations", schemas.STATIONS)

    def weather(self) -> DataFrame:
        return self._read("weather", WEATHER_STORED).drop("year")

    def forecasts(self) -> DataFrame:
        return self._read("forecasts", schemas.FORECASTS)

    def load_progress(self) -> DataFrame:
        return self._read("load_progress", PROGRESS)

    def withdrawn_ledgers(self) -> DataFrame:
        return self._read("withdrawn_ledgers", WITHDRAWN)

    def load_totals(self) -> DataFrame:
        return self._read("load_totals", TOTALS)

    # --- writes -----------------------------------------------------------------

    def append_trips(self, rows: DataFrame) -> None:
        """Add new trips to their months; stored files stay as they are.

        Range partitioning on (month, trip_id) splits a large month over many
        tasks and keeps small ones together, which bounds the number of files.
        """
        (self._by_month(rows).repartitionByRange("start_month", "trip_id")
         .write.mode("append").partitionBy("start_month").parquet(self.path("trips")))

    @staticmethod
    def _by_month(rows: DataFrame) -> DataFrame:
        month = F.substring(F.col("start_time").cast("string"), 1, 7)
        return rows.select(*schemas.TRIP_COLUMNS, "loaded_from", month.alias("start_month"))

    def replace_trips(self, old: DataFrame, new: DataFrame) -> None:
        """Take the trips of ``old`` (``trip_id``, ``start_month``) out and put ``new`` ones in; other months are not read.

        The months' next content is written beside the table first, as for
        stations.  After a stop, :meth:`finish_months` puts it in place; months
        that lose all their trips are emptied last.
        """
        new = self._by_month(new)
        months = {r["start_month"] for r in old.select("start_month").union(new.select("start_month")).distinct().collect()}
        if not months:
            return
        touched = F.col("start_month").isin([m for m in months if m is not None])
        touched = touched | F.col("start_month").isNull() if None in months else touched
        kept = self.own_trips().where(touched).join(old.select("trip_id"), "trip_id", "left_anti")
        kept.unionByName(new).write.mode("overwrite").parquet(self.path("trips_pending"))
        filled = {r["start_month"] for r in self._read("trips_pending", TRIPS_STORED).select("start_month").distinct().collect()}
        self.finish_months()
        for month in months - filled:
            folder = f"{self.path('trips')}/start_month={month or '__HIVE_DEFAULT_PARTITION__'}"
            self.own_trips().drop("start_month").limit(0).write.mode("overwrite").parquet(folder)

    def finish_months(self) -> None:
        """Complete a replacement of trips that stopped midway, if there is one."""
        pending = self._read("trips_pending", TRIPS_STORED)
        if not pending.isEmpty():
            (pending.repartitionByRange("start_month", "trip_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("start_month").parquet(self.path("trips")))
            self.spark.createDataFrame([], TRIPS_STORED).write.mode("overwrite").parquet(self.path("trips_pending"))

    def append_stations(self, rows: DataFrame) -> None:
        schemas.conform_to(rows, schemas.STATIONS).write.mode("append").parquet(self.path("stations"))

    def ensure_table(self, name: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Create an empty table if there is none, so later reads and appends have a target."""
        if not self.exists(name):
            writer = self.spark.createDataFrame([], schema).write
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(self.path(name))

    def ensure_files(self, name: str, schema: T.StructType) -> None:
        """Make sure the table's folder holds a file, from which SQL can read the columns.

        Without one, an empty file is added where rows without a partition value go.
        """
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException:
            parts = {"trips": "start_month", "weather": "year"}
            part = f"/{parts[name]}=__HIVE_DEFAULT_PARTITION__" if name in parts else ""
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(name) + part)

    def ensure_stations(self) -> None:
        """Create an empty station table if there is none, so appends have a target."""
        if not self.exists("stations"):
            self.replace_stations(self.spark.createDataFrame([], schemas.STATIONS))

    def replace_stations(self, rows: DataFrame) -> None:
        schemas.conform_to(rows, schemas.STATIONS).write.mode("overwrite").parquet(self.path("stations"))

    def swap_stations(self, rows: DataFrame) -> None:
        """Replace the station table by rows that may depend on it; a stop at any point loses no station.

        The new rows are written beside the table first.  Until the table holds
        them too they are pending, and :meth:`finish_swap` puts them in place.
        """
        schemas.conform_to(rows, schemas.STATIONS).write.mode("overwrite").parquet(self.path("stations_pending"))
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete a replacement of the station table that stopped midway, if there is one."""
        pending = self._read("stations_pending", schemas.STATIONS)
        if not pending.isEmpty():
            self.replace_stations(pending)
            self.spark.createDataFrame([], schemas.STATIONS).write.mode("overwrite").parquet(self.path("stations_pending"))

    def replace_weather_year(self, rows: DataFrame, year: int) -> None:
        """Replace the whole ``year`` partition in one write; other years are untouched."""
        (schemas.conform_to(rows, schemas.WEATHER).write.mode("overwrite")
         .parquet(f"{self.path('weather')}/year={int(year)}"))

    def replace_forecasts(self, rows: DataFrame) -> None:
        schemas.conform_to(rows, schemas.FORECASTS).write.mode("overwrite").parquet(self.path("forecasts"))

    def record_progress(self, rows: DataFrame) -> None:
        schemas.conform_to(rows, PROGRESS).write.mode("append").parquet(self.path("load_progress"))

    def record_withdrawn(self, ledgers: DataFrame) -> None:
        """Remember ledgers that were taken back; those already recorded are not repeated."""
        new = schemas.conform_to(ledgers, WITHDRAWN).distinct().join(self.withdrawn_ledgers(), "ledger", "left_anti")
        new.write.mode("append").parquet(self.path("withdrawn_ledgers"))

    def record_totals(self, rows: DataFrame) -> None:
        schemas.conform_to(rows, TOTALS).write.mode("append").parquet(self.path("load_totals"))

    # --- creation -----------------------------------------------------------------

    def create_star_schema(self) -> "Warehouse":
        """Create the four typed tables (and the load log) where absent; existing ones are kept."""
        self.ensure_table("trips", TRIPS_STORED, partition_by="start_month")
        self.ensure_stations()
        self.ensure_table("weather", WEATHER_STORED, partition_by="year")
        self.ensure_table("forecasts", schemas.FORECASTS)
        self.ensure_table("load_progress", PROGRESS)
        return self

    @classmethod
    def create(cls, spark: SparkSession, root: str, trips: DataFrame, stations: DataFrame,
               weather: DataFrame, copy_trips: bool = True) -> "Warehouse":
        """Lay out a new warehouse from snapshots of the stored tables.

        Without ``copy_trips`` the given trips stay where they are and serve as
        the archive; only new trips are written.
        """
        trips = schemas.conform_to(trips, schemas.TRIPS)
        wh = cls(spark, root, None if copy_trips else trips)
        if copy_trips:
            wh.append_trips(trips.withColumn("loaded_from", F.lit(None).cast("string")))
        wh.replace_stations(stations)
        wh.ensure_table("load_progress", PROGRESS)
        (schemas.conform_to(weather, schemas.WEATHER).withColumn("year", F.year("datetime_local"))
         .write.mode("overwrite").partitionBy("year").parquet(wh.path("weather")))
        return wh
