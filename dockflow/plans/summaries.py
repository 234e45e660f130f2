"""Stored summaries of trip durations, one for each ledger.

A summary is a quantile sketch (KLL) of the ledger's durations in seconds.  Its
size hardly depends on the ledger's, and sketches merge, so profiles of any set
of ledgers come from the summaries without the ledgers' rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.joins import bounded_broadcast
from dockflow.operators import conform
from dockflow.operators.quality import FENCE_K

# Ranks are off by about 0.1 % of all values; up to this many values they are exact.
SKETCH_SIZE = 2000
SUMMARY_SCHEMA = "ledger string, n bigint, durations binary"
# So many ledgers or fewer are named in a filter that the scan of the landed rows can use.
MOST_NAMED = 500


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def summarise_ledgers(ride_ledger: DataFrame) -> DataFrame:
    """One row per ledger with usable rows: the number of its known durations and their sketch."""
    rows = conform.conform_trip_rows(ride_ledger, ["ledger", "trip_duration_seconds"])
    return rows.groupBy("ledger").agg(
        F.count("trip_duration_seconds").alias("n"),
        F.kll_sketch_agg_bigint(F.col("trip_duration_seconds").cast("bigint"), SKETCH_SIZE).alias("durations"))


def add_summaries(spark: SparkSession, path: str, ride_ledger: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Summarise the listed ledgers that have no summary at ``path`` yet; returns all summaries.

    Stored summaries stay as they are, and the rows of their ledgers are not used again.
    """
    new = ledger_files.select("ledger").distinct().join(read_summaries(spark, path).select("ledger"), "ledger", "left_anti")
    names = [r["ledger"] for r in new.limit(MOST_NAMED + 1).collect()]
    rows = ride_ledger.where(F.col("ledger").isin(names)) if len(names) <= MOST_NAMED else (
        ride_ledger.join(bounded_broadcast(new), "ledger", "left_semi"))
    if names:
        summarise_ledgers(rows).write.mode("append").parquet(path)
    return read_summaries(spark, path)


def duration_profiles_by_period(summaries: DataFrame, ledger_files: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Quartiles of trip duration in hours, and the outlier fence, per quarter and year in which ledgers landed.

    ``n`` is exact; quartiles are durations that occur, at most about 0.1 % of
    all ranks away from the exact ones.
    """
    landed = bounded_broadcast(ledger_files.select("ledger", "landed_at"))
    year = F.year("landed_at").cast("string")
    periods = F.explode(F.array(year, F.concat(year, F.lit("-Q"), F.quarter("landed_at").cast("string"))))
    merged = (summaries.where("n > 0").join(landed, "ledger").select("n", "durations", periods.alias("period"))
              .groupBy("period").agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations")))
    ranks = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    found = merged.select("period", "n", F.kll_sketch_get_quantile_bigint("durations", ranks).alias("q"))
    q1, median, q3 = (F.col("q")[i] / F.lit(3600.0) for i in range(3))
    return found.select("period", "n", q1.alias("q1"), median.alias("median"), q3.alias("q3"), (q3 - q1).alias("iqr"),
                        (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"))
