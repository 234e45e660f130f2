"""Exact search for all pairs of similar vectors, as a metric range join.

On unit vectors a cosine of ``c`` is a distance of ``sqrt(2 - 2c)``, so the
search is a join within a fixed radius.  Every vector belongs to the cell of
its nearest pivot, and large cells are split into blocks of bounded size.
Every pair of blocks is compared once.  By the triangle inequality a vector
can only reach into another cell if that cell's pivot is at most two radii
farther away than its own; the others are left out of the comparison.

Each block is stored once and read by every task that compares it, so disk
grows with the number of vectors and a task holds two blocks, however many
vectors there are.  The number of comparisons grows with its square.

Equal vectors are folded first and counted with their number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from dockflow.llm.components import connected_components
from dockflow.session import run_folder

BLOCK = 32_768
BLOCK_NUMBERS = 1 << 22
SMALL_BLOCK = 4096
MOST_PIVOTS = 1024
SCORES_AT_ONCE = 4_000_000
BLOCK_SCHEMA = "block int, cell int, ids binary, copies binary, vectors binary"


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, no NULL or non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger than any
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def filled_rows(vectors: list, width: int, kind: str) -> np.ndarray:
    """The vectors as rows of one array; shorter ones are filled up with zeros."""
    rows = np.zeros((len(vectors), width), kind)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """The rows at length one, in double precision."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))


def near_pairs(own: np.ndarray, others: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of unit vectors with at least that cosine, in parts.

    Single precision finds them, and double precision decides the few that its rounding leaves in doubt.
    """
    doubt = (own.shape[1] + 4) * 2.0 ** -23
    rough, rough_others = own.astype(np.float32), others.astype(np.float32)
    step = max(1, SCORES_AT_ONCE // max(1, len(others)))
    for start in range(0, len(own), step):
        scores = rough[start:start + step] @ rough_others.T
        row, other = np.nonzero(scores >= min_cosine - doubt)
        unsure, sure = np.flatnonzero(scores[row, other] < min_cosine + doubt), np.ones(len(row), bool)
        for part in np.array_split(unsure, len(unsure) // 65_536 + 1):
            sure[part] = np.einsum("ij,ij->i", own[start + row[part]], others[other[part]]) >= min_cosine
        yield start + row[sure], other[sure]


def compare_blocks(ids: np.ndarray, copies: np.ndarray, own: np.ndarray, other_ids: np.ndarray, other_copies: np.ndarray,
                   others: np.ndarray | None, min_cosine: float) -> pd.DataFrame:
    """How many vectors each vector is linked with, and links that join all that belong together here.

    Without ``others`` the block is compared with itself, and each vector counts as linked with itself.
    """
    alone = others is None
    nodes, place = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
    at, other_at, leader = place[:len(ids)], place[len(ids):], np.arange(len(nodes))
    linked, other_linked = np.zeros(len(ids), np.int64), np.zeros(len(other_ids), np.int64)

    def leaders(of: np.ndarray) -> np.ndarray:
        while (up := leader[of]).size and (up != of).any():
            of = up
        return of

    for row, other in near_pairs(own, own if alone else others, min_cosine):
        np.add.at(linked, row, other_copies[other])
        if not alone:
            np.add.at(other_linked, other, copies[row])
        one, two = leaders(at[row]), leaders(other_at[other])
        while (apart := one != two).any():
            one, two = one[apart], two[apart]
            np.minimum.at(leader, np.maximum(one, two), np.minimum(one, two))
            one, two = leaders(one), leaders(two)
    leader = leaders(np.arange(len(nodes)))
    joined = np.flatnonzero(leader != np.arange(len(nodes)))
    told, other_told = np.flatnonzero(linked + alone), np.flatnonzero(other_linked)
    told_ids = np.concatenate([ids[told], other_ids[other_told]])
    return pd.DataFrame({
        "id": np.concatenate([told_ids, nodes[joined]]),
        "linked": np.concatenate([linked[told], other_linked[other_told], np.zeros(len(joined), np.int64)]),
        "to": np.concatenate([told_ids, nodes[leader[joined]]])})


def link_vectors(rows: DataFrame, min_cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``n_links`` and ``component_id`` for every row.

    ``n_links`` counts the other vectors with at least that cosine, and
    ``component_id`` is the smallest key that links lead to, the row's own
    included.  Vectors without a direction have no links.  ``key`` is a whole
    number.  Rows that repeat a key count as further vectors, and each of them
    gets the most links and the smallest component among them.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "vector-links")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    valid = rows.where(comparable("vector"))
    distinct = saved(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct")
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = width or 1
    kind = "<f4" if distinct.schema["vector"].dataType.elementType == FloatType() else "<f8"
    most = min(BLOCK, max(1, BLOCK_NUMBERS // width), max(SMALL_BLOCK, math.ceil(total / 8)))
    chosen = min(max(1, math.ceil(total / most)), MOST_PIVOTS)
    first = [r["vector"] for r in distinct.orderBy(F.xxhash64("id"), "id").limit(chosen).collect()]
    pivots = unit_rows(filled_rows(first, width, kind))
    reach = 2 * math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        return pd.Series(distances(unit_rows(filled_rows(vectors.to_list(), width, kind)), pivots).argmin(axis=1))

    def pack(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], members["cell"].iat[0], members["id"].to_numpy("<i8").tobytes(),
                              members["copies"].to_numpy("<i8").tobytes(),
                              filled_rows(members["vector"].to_list(), width, kind).tobytes())],
                            columns=["block", "cell", "ids", "copies", "vectors"])

    celled = saved(distinct.withColumn("cell", nearest("vector")), "celled")
    sizes = {r["cell"]: math.ceil(r["count"] / most) for r in celled.groupBy("cell").count().collect()}
    starts = dict(zip(sizes, np.cumsum([0, *sizes.values()]).tolist()))
    dealt = spark.createDataFrame([(c, starts[c], parts) for c, parts in sizes.items()], "cell int, start int, parts int")
    numbered = celled.join(F.broadcast(dealt), "cell").withColumn(
        "block", (F.col("start") + F.pmod(F.xxhash64("vector"), "parts")).cast("int"))
    blocks = saved(numbered.select("block", "cell", "id", "copies", "vector").groupBy("block")
                   .applyInPandas(pack, BLOCK_SCHEMA), "blocks")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read(pair: pd.Series, end: str, other_cell: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            units = unit_rows(np.frombuffer(pair["vectors" + end], kind).reshape(-1, width))
            away = distances(units, pivots[[pair["cell" + end], other_cell]])
            near = away[:, 1] <= away[:, 0] + reach
            return (np.frombuffer(pair["ids" + end], "<i8")[near], np.frombuffer(pair["copies" + end], "<i8")[near],
                    units[near])

        for frame in frames:
            for _, pair in frame.iterrows():
                own = read(pair, "", pair["cell_2"])
                others = (*own[:2], None) if pair["block"] == pair["block_2"] else read(pair, "_2", pair["cell"])
                yield compare_blocks(*own, *others, min_cosine)

    # One block in each partition, so that a task of the product holds one pair.
    spread = blocks.repartitionById(max(1, sum(sizes.values())), "block")
    pairs = spread.hint("shuffle_replicate_nl").join(
        spread.select([F.col(c).alias(f"{c}_2") for c in spread.columns]), F.col("block") <= F.col("block_2"))
    found = saved(pairs.mapInPandas(compare, "id long, linked long, to long").repartition("id"), "found")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    linked = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    described = saved(distinct.join(linked, "id").join(groups, "id", "left").select(
        "vector", (F.col("linked") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "described")
    placed = valid.join(described, "vector").groupBy("id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select("id").join(placed, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
