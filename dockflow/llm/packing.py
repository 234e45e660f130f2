"""Best-fit packing of items into as few bins as possible, in rounds over a shrinking tree.

In the first round every task packs its own items, largest first, each into
the fullest bin that still takes it.  Bins that are nearly full are done.  The
others become items of the next round, in fewer tasks, until one task has seen
all that were left or a round no longer saves a bin.

With their places known, the pieces' tokens are joined into the sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.session import run_folder

ITEMS_PER_TASK = 200_000
PLACED = "item long, bin long, place long, used long"


def best_fit(items: np.ndarray, sizes: np.ndarray, capacity: int) -> pd.DataFrame:
    """Places of all items, largest first; a bin is named after its first item, whose row tells how full it got."""
    order = np.lexsort((items, -sizes))
    free: list[int] = []  # the distinct amounts of space left, ascending
    bins_with: dict[int, list[int]] = defaultdict(list)
    bins, places, used = np.empty(len(items), np.int64), np.empty(len(items), np.int64), {}
    for row in order.tolist():
        size = int(sizes[row])
        at = bisect_left(free, size)
        if at < len(free):
            space = free[at]
            name = bins_with[space].pop()
            if not bins_with[space]:
                del free[at]
        else:
            space, name = capacity, row
        bins[row], places[row] = name, capacity - space
        left = space - size
        used[name] = capacity - left
        if left:
            if not bins_with[left]:
                insort(free, left)
            bins_with[left].append(name)
    return pd.DataFrame({"item": items, "bin": items[bins] if len(items) else bins, "place": places,
                         "used": [used.get(row, 0) if bins[row] == row else 0 for row in range(len(items))]})


def _round(items: DataFrame, capacity: int, tasks: int | None) -> DataFrame:
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [f for f in frames if len(f)]
        if own:
            rows = pd.concat(own)
            yield best_fit(rows["item"].to_numpy(np.int64), rows["size"].to_numpy(np.int64), capacity)

    return (items.repartition(tasks, "item") if tasks else items).mapInPandas(pack, PLACED)


def pack(items: DataFrame, size: str, capacity: int, slack: float = 0.005) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset`` (columns of these names are replaced).

    ``size`` (1 to ``capacity``) is the length of an item; items are never
    cut.  A bin counts as nearly full when at most ``slack`` of it is free.
    Repeated rows are separate items.
    """
    spark = items.sparkSession
    folder = run_folder(spark, "packing")
    items = items.drop("sequence_id", "offset")
    items.withColumn("_item", F.monotonically_increasing_id()).write.parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items")
    level = stored.select(F.col("_item").alias("item"), F.col(size).cast("long").alias("size"))
    rounds, tasks, before = [], None, None
    while tasks != 1:
        _round(level, capacity, tasks).write.parquet(path := f"{folder}/round-{len(rounds)}")
        rounds.append(spark.read.schema(PLACED).parquet(path))
        level = (rounds[-1].where((F.col("item") == F.col("bin")) & (F.col("used") < capacity * (1 - slack)))
                 .select("item", F.col("used").alias("size")))
        left = level.count()
        if left < 2 or before is not None and left >= before:
            break
        tasks, before = math.ceil(left / ITEMS_PER_TASK), left
    placed = rounds[0].select(F.col("item").alias("_item"), F.col("bin").alias("sequence_id"),
                              F.col("place").alias("offset"))
    for moved in rounds[1:]:
        moved = moved.select(F.col("item").alias("sequence_id"), "bin", "place")
        placed = placed.join(moved, "sequence_id", "left").select(
            "_item", F.coalesce("bin", "sequence_id").alias("sequence_id"),
            (F.col("offset") + F.coalesce("place", F.lit(0))).alias("offset"))
    return stored.join(placed, "_item").drop("_item")


def fill_sequences(placed: DataFrame, ids: str = "ids") -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` (binary) holds the ids of the sequence's pieces one after another, by
    their ``offset``; ``pieces`` describes them in that order by the other columns.
    """
    others = [c for c in placed.columns if c not in (ids, "sequence_id", "offset")]
    members = F.array_sort(F.collect_list(F.struct("offset", *others, F.col(ids).alias("_ids"))))
    joined = F.unhex(F.array_join(F.transform("members", lambda m: F.hex(m["_ids"])), ""))
    return placed.groupBy("sequence_id").agg(members.alias("members")).select(
        "sequence_id", joined.alias("ids"), F.transform("members", lambda m: m.dropFields("_ids")).alias("pieces"))
