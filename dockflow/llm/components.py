"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import run_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) for every end of the links (``a``, ``b``).

    In each round every node joins its first neighbour, or stays if it comes
    first itself, and the links are drawn anew between the joined nodes, until
    none are left.  Rounds rank nodes by id and by a fresh hash in turn: the
    first settles stars around a small id at once, the second breaks up long
    chains.  Each round is written, so a lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, run_folder(links.sparkSession, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    def ranked(node: str, turn: int) -> Column:
        rank = F.xxhash64(F.lit(turn), node) if turn % 2 else F.lit(0).cast("long")
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    links = saved(links.select("a", "b").where("a != b").distinct(), "links-0")
    turn, found = 0, None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy("a").agg(F.min(ranked("b", turn)).alias("first"))
        joined = saved(joined.select(F.col("a").alias("id"), F.least("first", ranked("a", turn))["node"].alias("to")),
                       f"joined-{turn}")
        found = joined if found is None else (
            found.join(joined.select(F.col("id").alias("to"), F.col("to").alias("next")), "to", "left")
            .select("id", F.coalesce("next", "to").alias("to")))
        for end in ("a", "b"):
            links = links.join(joined.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("to", end)
        turn += 1
        links = saved(links.select("a", "b").where("a != b").distinct(), f"links-{turn}")
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = saved(found, "found")
    smallest = saved(found.groupBy("to").agg(F.min("id").alias("component")), "smallest")
    return found.join(smallest, "to").select("id", "component")
