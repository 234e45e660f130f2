"""Intermediate tables of one job, written to the shared folder and read again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import run_folder


def stage_writer(spark: SparkSession, label: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a frame under a name and returns it read back.

    Each job gets a folder of its own.  Reading back cuts the lineage, so a lost
    executor costs one stage at most and no stage is computed twice.
    """
    folder = run_folder(spark, label)

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    return saved
