"""Access to a folder of named Parquet tables (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Parquet column pruning and filter pushdown apply."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TableSet:
    """The input tables of one data set, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"
