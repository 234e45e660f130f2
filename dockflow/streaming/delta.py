"""Keeping station-hour net flow current as trips arrive.

Trips are read as a file stream over the stored trips folder.  Each
micro-batch reduces its trips to partial counts per (station, hour, unmatched
side), the same legs as the batch delta, and writes them to a log partition
named by the batch id (a replayed batch rewrites its own partition).  Counts
are additive, so the current delta is one more aggregation over the log: a
late trip for an hour reported long ago simply adds to that hour.  No state
store and no watermark are needed, and nothing late is dropped.  Compaction
folds the log into a base version from time to time, so reading the delta
stays bounded by its own size.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.flows import trip_legs
from dockflow.plans.warehouse import TRIPS_STORED

LOG_SCHEMA = ("station_id INT, demand_hour TIMESTAMP_NTZ, unmatched_side INT, inbound_volume BIGINT, "
              "outbound_volume BIGINT, batch_id BIGINT")


def partial_counts(trips: DataFrame) -> DataFrame:
    return trip_legs(trips).groupBy("station_id", "demand_hour", "unmatched_side").agg(
        F.sum("inbound").cast("bigint").alias("inbound_volume"),
        F.sum("outbound").cast("bigint").alias("outbound_volume"))


def stream_hourly_delta(spark: SparkSession, trips_path: str, log_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the delta stream over ``trips_path``; partial counts go to ``log_path``."""
    source = spark.readStream.schema(TRIPS_STORED).option("maxFileAge", "36500d").parquet(trips_path)

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        (partial_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))

    writer = source.writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


BASE_SCHEMA = ("station_id INT, demand_hour TIMESTAMP_NTZ, unmatched_side INT, inbound_volume BIGINT, "
               "outbound_volume BIGINT, upto BIGINT")


def start_delta_log(trips: DataFrame, log_path: str) -> None:
    """Begin a log with the counts of trips that are stored elsewhere, such as a warehouse's archive."""
    partial_counts(trips).write.mode("errorifexists").parquet(f"{log_path}_base/upto=-1")


def _partition_values(spark: SparkSession, path: str, column: str, schema: str) -> list[int]:
    """Values of ``column`` among the folder's partitions, from the file listing alone."""
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except Exception:
        return []
    return sorted({int(m.group(1)) for f in files for m in [re.search(rf"{column}=(-?[0-9]+)", f)] if m})


def _counts(log_path: str, spark: SparkSession) -> DataFrame:
    """Partial counts not yet folded into a base, plus the newest base."""
    bases = _partition_values(spark, f"{log_path}_base", "upto", BASE_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    cols = ["station_id", "demand_hour", "unmatched_side", "inbound_volume", "outbound_volume"]
    if not bases:
        return log.select(*cols)
    upto = bases[-1]
    base = spark.read.schema(BASE_SCHEMA).parquet(f"{log_path}_base").where(F.col("upto") == upto)
    return base.select(*cols).unionByName(log.where(F.col("batch_id") > upto).select(*cols))


def current_delta(spark: SparkSession, log_path: str) -> DataFrame:
    """The hourly delta as of the last logged batch: newest base plus later batches."""
    counts = _counts(log_path, spark).groupBy("station_id", "demand_hour", "unmatched_side").agg(
        F.sum("inbound_volume").cast("bigint").alias("inbound_volume"),
        F.sum("outbound_volume").cast("bigint").alias("outbound_volume"))
    return counts.select("station_id", "demand_hour", "inbound_volume", "outbound_volume",
                         (F.col("inbound_volume") - F.col("outbound_volume")).alias("net_inventory_change"))


def compact_delta_log(spark: SparkSession, log_path: str) -> int | None:
    """Fold every logged batch into a new base version; returns the last batch folded in.

    Readers then scan the base and only later batches (the batch partitions
    are pruned), so reads stay bounded by the delta's size while the stream
    runs on.  Nothing is deleted; a version already written is kept.
    """
    batches = _partition_values(spark, log_path, "batch_id", LOG_SCHEMA)
    if not batches:
        return None
    upto = batches[-1]
    if upto in _partition_values(spark, f"{log_path}_base", "upto", BASE_SCHEMA):
        return upto
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("batch_id") <= upto)
    bases = _partition_values(spark, f"{log_path}_base", "upto", BASE_SCHEMA)
    cols = ["station_id", "demand_hour", "unmatched_side", "inbound_volume", "outbound_volume"]
    parts = log.select(*cols)
    if bases:
        base = spark.read.schema(BASE_SCHEMA).parquet(f"{log_path}_base").where(F.col("upto") == bases[-1])
        parts = base.select(*cols).unionByName(log.where(F.col("batch_id") > bases[-1]).select(*cols))
    folded = parts.groupBy("station_id", "demand_hour", "unmatched_side").agg(
        F.sum("inbound_volume").cast("bigint").alias("inbound_volume"),
        F.sum("outbound_volume").cast("bigint").alias("outbound_volume"))
    folded.write.mode("errorifexists").parquet(f"{log_path}_base/upto={upto}")
    return upto
