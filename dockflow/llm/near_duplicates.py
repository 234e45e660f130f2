"""Near-duplicate texts by BagMinHash signatures of word shingles, with exact verification.

A text is the multiset of its five-word shingles; two texts are linked if the
overlap of their multisets is at least 0.8 of their union.

Signatures sample each shingle by a Poisson process over time and weight.  The
weights are cut into ranges that double in width (0 to 1, 1 to 2, 2 to 4, and
so on), each with its own process, so a shingle's cost grows with the logarithm
of its count.  A register keeps the time of the first point that hits it, and
two texts share a register with a probability equal to their similarity.

Equal texts are folded first.  Texts that share a band of registers are then
compared with the band's first text, which settles nearly all of them.  Only
texts of one band that are still in different groups are compared with all of it.
Each comparison starts with one byte of every register, a tenth of a text or
less, and reads the texts only if enough of these bytes agree.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.joins import bounded_broadcast
from dockflow.llm.batches import by_length
from dockflow.llm.components import connected_components
from dockflow.llm.memo import Memo
from dockflow.session import run_folder

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 5  # two texts of similarity 0.8 share no band once in 150,000 times
REGISTERS = BANDS * ROWS
# Texts of similarity 0.8 agree in fewer of 150 registers once in 6 million times.
LEAST_AGREEMENT = 90
BLOCK = 250
STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any, by shifts and odd multipliers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending, and their counts; a shorter text is one shingle, a blank one has none."""
    words = (text or "").encode("utf-8", "replace").split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes, np.empty(0, np.int64)
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        joined = mixed(joined + hashes[i:len(words) - size + 1 + i] + STEP)
    return np.unique(joined, return_counts=True)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Size of the common multiset over size of the united one."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][i], b[1][j]).sum())
    total = int(a[1].sum() + b[1].sum())
    return common / (total - common) if total else 0.0


def bag_minhash(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """One row of register times for each bag of (hashes, counts); empty bags keep infinite times."""
    times = np.full((len(bags), registers), np.inf)
    if not bags:
        return times
    hashes, counts = (np.concatenate(x) for x in zip(*bags, strict=True))
    owner = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    # One process for each shingle and weight range [low, low + width) that its count reaches into.
    parts, low, width = [], 0, 1
    while (reach := np.flatnonzero(counts > low)).size:
        parts.append((reach, np.full(len(reach), low), np.full(len(reach), width)))
        low, width = low + width, max(low + width, 1)
    item, low, width = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.empty(0, np.int64)] * 3
    state = mixed(hashes[item] + (low.astype(np.uint64) + np.uint64(1)) * STEP)
    owner, inside, clock = owner[item], counts[item] - low, np.zeros(len(item))
    flat = times.reshape(-1)
    while len(state):
        state = state + STEP
        drawn = mixed(state)
        clock = clock - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / width
        again = mixed(drawn ^ STEP)
        place = (again >> np.uint64(32)).astype(np.int64) * registers >> 32
        weight = (again & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32 * width
        hit = weight < inside  # points above the shingle's count belong to larger counts only
        np.minimum.at(flat, (owner * registers + place)[hit], clock[hit])
        going = clock < times.max(axis=1)[owner]  # later points cannot change any register
        state, owner, inside, clock, width = (x[going] for x in (state, owner, inside, clock, width))
    return times


def _signed(texts: DataFrame) -> DataFrame:
    """For each text with a word: ``id``, a digest of its words, a hash for each band of its signature, and ``marks``.

    ``marks`` holds one byte of every register.
    """
    bands = np.arange(BANDS, dtype=np.uint64)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in itertools.chain.from_iterable(map(by_length, frames)):
            bags = [shingles(t) for t in part["text"]]
            times = np.ascontiguousarray(bag_minhash(bags)).view(np.uint64)
            hashes = np.broadcast_to(mixed(bands + np.uint64(1)), (len(bags), BANDS))
            for row in range(ROWS):
                hashes = mixed(hashes + times.reshape(-1, BANDS, ROWS)[:, :, row])
            digest = [xxhash.xxh3_128_digest(b" ".join(t.encode("utf-8", "replace").split())) for t in part["text"]]
            signed = pd.DataFrame({"id": part["id"], "digest": digest, "bands": list(hashes.view(np.int64)),
                                   "marks": [m.tobytes() for m in mixed(times).astype(np.uint8)]})
            yield signed[[len(h) > 0 for h, _ in bags]]

    return texts.dropna().mapInPandas(sign, "id long, digest binary, bands array<long>, marks binary")


def agreement(marks: pd.Series) -> np.ndarray:
    """The marks of several texts as one row of bytes each."""
    return np.frombuffer(b"".join(marks), np.uint8).reshape(-1, REGISTERS)


def _with_both(pairs: DataFrame, of: DataFrame, name: str) -> DataFrame:
    """The stored pairs (``a``, ``b``) with column ``name`` of both ends.

    The pairs go to the rows of the first end as long as they are few, so only
    the second end's join moves these rows.
    """
    pairs = bounded_broadcast(pairs)
    for end in ("a", "b"):
        pairs = pairs.join(of.select(F.col("id").alias(end), F.col(name).alias(f"{name}_{end}")), end)
    return pairs.select("a", "b", f"{name}_a", f"{name}_b")


def _close(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs whose marks agree often enough to compare their texts."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            agreed = (agreement(frame["marks_a"]) == agreement(frame["marks_b"])).sum(axis=1)
            yield frame.loc[agreed >= LEAST_AGREEMENT, ["a", "b"]]

    return _with_both(pairs, marks, "marks").mapInPandas(check, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts are similar enough."""

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bag = Memo(shingles, limit=500)
        for frame in frames:
            similar = [overlap(bag[a], bag[b]) >= SIMILARITY for a, b in zip(frame["text_a"], frame["text_b"], strict=True)]
            yield frame.loc[similar, ["a", "b"]]

    return _with_both(pairs, texts, "text").mapInPandas(check, "a long, b long")


def close_in_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """The texts of a block that are worth comparing: asking ones and those of other groups with similar marks."""
    members, asking = block[~block["asks"]], block[block["asks"]]
    marks, found = agreement(members["marks"]), np.zeros(len(members), bool)
    asked = np.zeros(len(asking), bool)
    for i, (own, group) in enumerate(zip(agreement(asking["marks"]), asking["group"], strict=True)):
        near = ((marks == own).sum(axis=1) >= LEAST_AGREEMENT) & (members["group"].to_numpy() != group)
        found |= near
        asked[i] = near.any()
    return pd.concat([members[found], asking[asked]])[["band", "id"]]


def similar_in_blocks(block: pd.DataFrame) -> pd.DataFrame:
    """Links from the asking texts of a block to texts of other groups, one to each such group at most.

    All shingles of the block lie in one sorted array, in which an asking text
    finds its common shingles with every other text at once.
    """
    members, asking = block[~block["asks"]], block[block["asks"]]
    bags = [shingles(t) for t in members["text"]]
    hashes, counts = (np.concatenate(x) for x in zip(*bags, strict=True)) if bags else (np.empty(0, np.uint64),) * 2
    owners = np.repeat(np.arange(len(bags)), [len(h) for h, _ in bags])
    totals = np.array([c.sum() for _, c in bags])
    order = np.argsort(hashes, kind="stable")
    hashes, counts, owners = hashes[order], counts[order], owners[order]
    ids, groups, found = members["id"].to_numpy(), members["group"].to_numpy(), []
    for name, group, text in zip(asking["id"], asking["group"], asking["text"], strict=True):
        own, many = shingles(text)
        first, last = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
        width = last - first
        at = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
        common = np.bincount(owners[at], np.minimum(counts[at], np.repeat(many, width)), len(bags))
        similar = np.flatnonzero((common >= SIMILARITY * (totals + many.sum() - common)) & (groups != group))
        found += [(name, ids[i]) for i in similar[np.unique(groups[similar], return_index=True)[1]]]
    return pd.DataFrame(found, columns=["a", "b"])


def _in_blocks(placed: DataFrame, details: DataFrame, compare: Callable, schema: str, saved: Callable) -> DataFrame:
    """Compare, in each band, the texts apart from its first text's group with the whole band.

    Both sides are cut into blocks, so a band with most of the texts is spread
    over many tasks.
    """
    apart = F.col("group") != F.col("first_group")
    blocks = saved(placed.groupBy("band").agg(F.count("*").alias("n"), F.count_if(apart).alias("asking"))
                   .where("n > 1 and asking > 0")
                   .select("band", *(F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("n", "asking"))), "blocks")
    waiting = placed.join(blocks, "band")

    def dealt(rows: DataFrame, asks: bool, own: str, other: str) -> DataFrame:
        return rows.select("band", "id", "group", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("id"), own).alias(f"{own}_block"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - F.lit(1).cast("long"))).alias(f"{other}_block"))

    asked = dealt(waiting, False, "n", "asking").unionByName(dealt(waiting.where(apart), True, "asking", "n"))
    return asked.join(details, "id").groupBy("band", "n_block", "asking_block").applyInPandas(compare, schema)


def _classed(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` (``id``, ``row``), and for each id of a text with a word the ``first`` row of its class.

    Keys may be missing or repeated, so rows are told apart by a number of
    their own.  It is written with them, as it may differ when computed again.
    ``first`` holds the smallest key and, among rows with that key, the smallest id.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def saved(frame: DataFrame, name: str, prefix: str = "") -> DataFrame:
        frame.write.parquet(path := f"{folder}/{prefix}{name}")
        return spark.read.schema(frame.schema).parquet(path)

    rows = saved(docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*docs.columns).alias("row")), "rows")
    texts = rows.select("id", F.col("row")[text].alias("text"))
    signed = saved(_signed(texts), "signed")
    marks = signed.select("id", "marks")
    firsts = saved(signed.groupBy("digest").agg(F.min("id").alias("first")), "firsts")
    banded = (signed.select("id", "bands").join(bounded_broadcast(firsts.select(F.col("first").alias("id"))), "id", "left_semi")
              .select("id", F.explode("bands").alias("band")))
    shared = saved(banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared")
    members = saved(banded.join(shared.drop("n"), "band"), "members")

    def texts_of(ids: DataFrame, name: str) -> DataFrame:
        ids = saved(ids.distinct(), f"{name}-ids")
        return saved(texts.join(bounded_broadcast(ids), "id", "left_semi"), f"{name}-texts")

    tried = saved(members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), "tried")
    close = saved(_close(tried, marks), "close")
    links = saved(_verified(close, texts_of(close.select(F.explode(F.array("a", "b")).alias("id")), "close")), "links")
    groups = saved(connected_components(links), "groups")

    def grouped(frame: DataFrame, of: str, name: str) -> DataFrame:
        known = groups.select(F.col("id").alias(of), F.col("component").alias(name))
        return frame.join(bounded_broadcast(known), of, "left").withColumn(name, F.coalesce(name, of))

    # A band of two texts has been compared already.
    larger = members.join(shared.where("n > 2").select("band"), "band", "left_semi")
    placed = saved(grouped(grouped(larger, "id", "group"), "first", "first_group"), "placed")
    near = saved(_in_blocks(placed, marks, close_in_blocks, "band long, id long", partial(saved, prefix="near-")), "near")
    if not near.isEmpty():
        left = saved(placed.join(near.distinct(), ["band", "id"], "left_semi"), "left")
        more = _in_blocks(left, texts_of(left.select("id"), "left"), similar_in_blocks, "a long, b long",
                          partial(saved, prefix="left-"))
        groups = saved(connected_components(links.unionByName(saved(more, "more"))), "all-groups")

    classes = saved(grouped(firsts, "first", "class").select("digest", "class"), "classes")
    found = saved(signed.select("id", "digest").join(classes, "digest").select("id", "class"), "found")
    keys = rows.select("id", F.col("row")[key].alias("key"))
    smallest = F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "id")).alias("first")
    named = saved(found.join(keys, "id").groupBy("class").agg(smallest), "named")
    return rows, saved(found.join(named, "class").select("id", "first"), "first-rows")


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row ``key``, ``class_id`` and whether it is the one of its class to be ``kept``.

    ``class_id`` is the smallest key among the texts linked with the row's
    directly or through others, NULL if none of them has a key.  NULL texts and
    texts without a word are a class each.  Of rows with the same key in a
    class, one is kept.
    """
    rows, found = _classed(docs.select(key, text), key, text)
    return rows.select("id", F.col("row")[key].alias("own")).join(found, "id", "left").select(
        F.col("own").alias(key), F.when(F.col("first").isNull(), F.col("own")).otherwise(F.col("first.key")).alias("class_id"),
        F.coalesce(F.col("first.id") == F.col("id"), F.lit(True)).alias("kept"))


def keep_first_of_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of near duplicates, that with the smallest key, with all its columns."""
    rows, found = _classed(docs, key, text)
    later = bounded_broadcast(found.where("first.id != id").select("id"))
    return rows.join(later, "id", "left_anti").select("row.*")
