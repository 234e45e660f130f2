"""Loading trip ledgers continuously as their files land.

Landed ledger rows (the ``ride_ledger`` shape, in files of any date) are read
as a file stream.  Each micro-batch runs the batch load on its ledgers:
conform, gate, quarantine, ghost stations and the insert-only merge against
everything stored earlier.  When more rows arrive for a ledger that has been
loaded, the whole ledger is read from the landing folder and gated again, and
what is new is added.  A replayed micro-batch or a restarted stream repeats and
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockflow.plans import load
from dockflow.plans.warehouse import PROGRESS, Warehouse

ANY_AGE = "36500d"  # files count as new whatever their date

RIDE_LEDGER_SCHEMA = (
    "ledger STRING, line_no INT, trip_id STRING, trip_duration STRING, start_station_id STRING, "
    "start_time STRING, end_station_id STRING, end_time STRING, bike_id STRING, user_type STRING, "
    "bike_model STRING"
)


def stream_trip_ledgers(spark: SparkSession, wh: Warehouse, landing_dir: str, ledger_files: DataFrame,
                        checkpoint: str, run_root: str, available_now: bool = True,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Start the ledger stream; with ``available_now`` it stops once every landed file is loaded.

    A batch takes all files that have landed since the last one, or the oldest
    ``files_per_batch`` of them.  Ledgers of one batch compete for a trip by
    landing time, as in a batch load; between batches the earlier one wins.
    """
    source = spark.readStream.schema(RIDE_LEDGER_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_batch is not None:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    source = source.parquet(landing_dir)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        wh.ensure_table("load_progress", PROGRESS)
        loaded = batch.select("ledger").distinct().join(wh.load_progress().select("ledger"), "ledger", "left_semi")
        rows = batch
        if not loaded.isEmpty():
            landed = spark.read.schema(RIDE_LEDGER_SCHEMA).parquet(landing_dir)
            rows = batch.join(loaded, "ledger", "left_anti").unionByName(landed.join(loaded, "ledger", "left_semi"))
        load.load_trip_ledgers(spark, wh, rows, ledger_files, f"{run_root}/batch-{batch_id}",
                               listed_without_rows=False, again=True)

    writer = source.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
