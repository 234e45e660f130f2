"""An interpolated modified Kneser-Ney bigram model, counted in Spark.

Training runs in three steps over whole texts, each of them tasks over the
input followed by a merge of partial counts in many small shards:

1. words: occurrences by word hash; a word's number is its place in the
   sorted hash arrays;
2. word pairs: occurrences by pair of word numbers.  Pairs are dealt to shards
   by a mixed hash, so a frequent word's pairs spread over all shards;
3. context statistics: how many different words precede and follow each word.

Every step leaves sorted arrays in the run's shared folder.  Scoring workers
memory-map them, so neither the driver nor a worker holds the model.
"""

from __future__ import annotations

import functools
import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.memo import Memo
from dockflow.llm.shared_arrays import map_array, pack_sorted, save_array, unpack_sorted
from dockflow.session import run_folder

TEXT_END = b"\n"  # no word contains it; it also stands before a text's first word
PAIRS_PER_SHARD = 4_000_000
MOST_WORD_SHARDS = 1024
CHARS_AT_ONCE = 2_000_000
UNSEEN = 0xFFFFFFFF
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_SCHEMA = "shard long, part string, ids binary, counts binary"


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased (A to Z) words between ASCII white space, then the text's end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), TEXT_END]


def _in_slices(texts: pd.Series) -> Iterator[pd.Series]:
    """Consecutive parts of a column with a bounded number of characters, or one text."""
    if len(texts):
        part = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
        for _, own in texts.groupby(part.to_numpy(), sort=False):
            yield own


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _blocks(part: str, shards: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """One row of packed numbers for each shard; ``ids`` ascend."""
    order = np.argsort(shards, kind="stable")
    found, first = np.unique(shards[order], return_index=True)
    rows = [(int(s), part, pack_sorted(ids[own]), counts[own].astype("<u4").tobytes())
            for s, own in zip(found, np.split(order, first[1:]), strict=True)] if len(order) else []
    return pd.DataFrame(rows, columns=["shard", "part", "ids", "counts"])


def _merged(blocks: pd.DataFrame, part: str) -> tuple[np.ndarray, np.ndarray]:
    own = blocks[blocks["part"] == part]
    if own.empty:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return _sum_by_key(np.concatenate([unpack_sorted(x) for x in own["ids"]]),
                       np.concatenate([np.frombuffer(x, "<u4") for x in own["counts"]]).astype(np.int64))


def _discounts(of_counts: list[int]) -> tuple[float, float, float]:
    """Chen and Goodman's three discounts from how many items were counted once, twice, three and four times.

    Where a count of counts is empty, as in tiny corpora, the discount is the
    usual one half per count.
    """
    n1, n2, n3, n4 = of_counts
    if not (n1 and n2 and n3 and n4):
        return 0.5, 1.0, 1.5
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.0), float(k)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays are, and the few numbers that scoring needs besides them.

    ``starts`` holds the first word number of each word shard and, last, the
    number of distinct tokens.
    """

    folder: str
    starts: tuple[int, ...]
    tokens: int
    pair_shards: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_backoff: float


class _Words:
    """Word numbers from the mapped hash arrays."""

    def __init__(self, folder: str, starts: tuple[int, ...]):
        self.folder, self.starts, self.shards = folder, starts, len(starts) - 1
        self.hashes = [memoryview(map_array(f"{folder}/words/{s}.hash", np.uint64)) for s in range(self.shards)]
        self.number = Memo(self._find)

    def _find(self, word: bytes) -> int:
        wanted = xxhash.xxh3_64_intdigest(word)
        shard = wanted * self.shards >> 64
        hashes = self.hashes[shard]
        at = bisect_left(hashes, wanted)
        return self.starts[shard] + at if at < len(hashes) and hashes[at] == wanted else UNSEEN

    def pairs(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """For every token the number of the one before it and its own, as one key; and where each text starts."""
        tokens = [tokens_of(t) for t in texts]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        first = np.cumsum(lengths) - lengths
        here = np.fromiter((self.number[w] for t in tokens for w in t), np.uint64, int(lengths.sum()))
        before = np.roll(here, 1)
        before[first] = self.number[TEXT_END]
        return (before << np.uint64(32)) | here, first

    def values(self, part: str, dtype: type, numbers: np.ndarray) -> np.ndarray:
        """The saved per-word values of ascending distinct word numbers; 0 for unseen words."""
        out = np.zeros(len(numbers), dtype)
        cuts = np.searchsorted(numbers, self.starts)
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            out[own] = map_array(f"{self.folder}/words/{shard}.{part}", dtype)[
                numbers[own].astype(np.int64) - self.starts[shard]]
        return out


@functools.lru_cache(maxsize=1)
def _words(folder: str, starts: tuple[int, ...]) -> _Words:
    return _Words(folder, starts)


def _pair_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys * MIX) >> np.uint64(40)).astype(np.int64) % shards


def _count_words(texts: DataFrame, folder: str, shards: int) -> DataFrame:
    """Save the sorted hashes and counts of all tokens; one row of totals for each shard."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = Counter()
            for text in frame["text"]:
                found.update(tokens_of(text))
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            hashes, counts = _sum_by_key(hashes, np.fromiter(found.values(), np.int64, len(found)))
            shard = np.fromiter((h * shards >> 64 for h in hashes.tolist()), np.int64, len(hashes))
            yield _blocks("words", shard, hashes, counts)

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        hashes, counts = _merged(blocks, "words")
        save_array(f"{folder}/words/{key[0]}.hash", hashes)
        save_array(f"{folder}/words/{key[0]}.count", counts)
        return pd.DataFrame({"shard": [key[0]], "words": [len(hashes)], "tokens": [counts.sum()]})

    return (texts.mapInPandas(partial, BLOCK_SCHEMA).groupBy("shard")
            .applyInPandas(merge, "shard long, words long, tokens long"))


def _count_pairs(texts: DataFrame, folder: str, starts: tuple[int, ...], shards: int) -> DataFrame:
    """Save the pairs seen once, and the others with counts; rows tell what precedes and follows each word."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _words(folder, starts)
        for frame in frames:
            found = [np.unique(words.pairs(own)[0], return_counts=True) for own in _in_slices(frame["text"])]
            if found:
                keys, counts = _sum_by_key(*map(np.concatenate, zip(*found, strict=True)))
                yield _blocks("pairs", _pair_shards(keys, shards), keys, counts)

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _merged(blocks, "pairs")
        once = counts == 1
        save_array(f"{folder}/pairs/{key[0]}.once", keys[once])
        save_array(f"{folder}/pairs/{key[0]}.more", keys[~once])
        save_array(f"{folder}/pairs/{key[0]}.count", counts[~once])
        before, here = keys >> np.uint64(32), keys & np.uint64(UNSEEN)
        found = [_blocks("total", np.array([-1]), np.array([len(keys)], np.uint64), np.array([0]))]
        found += [_blocks("total", np.array([-1 - n]), np.array([many], np.uint64), np.array([0]))
                  for n, many in enumerate(_counts_of_counts(counts), 1)]
        for part, numbers in [("before", here), *((f"after{n}", before[np.minimum(counts, 3) == n]) for n in (1, 2, 3))]:
            numbers, many = np.unique(numbers, return_counts=True)
            found.append(_blocks(part, np.searchsorted(starts, numbers, "right") - 1, numbers, many))
        return pd.concat(found)

    return texts.mapInPandas(partial, BLOCK_SCHEMA).groupBy("shard").applyInPandas(merge, BLOCK_SCHEMA)


def _describe_words(contexts: DataFrame, folder: str, starts: tuple[int, ...],
                    discounts: tuple[float, float, float]) -> DataFrame:
    """Save how many different tokens precede each word, and the share that its context leaves to unseen pairs."""

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        shard = key[0]

        def per_word(part: str) -> np.ndarray:
            numbers, many = _merged(blocks, part)
            out = np.zeros(starts[shard + 1] - starts[shard], np.int64)
            out[numbers.astype(np.int64) - starts[shard]] = many
            return out

        before = per_word("before")
        freed = sum(d * per_word(f"after{n}") for n, d in enumerate(discounts, 1))
        save_array(f"{folder}/words/{shard}.before", before)
        save_array(f"{folder}/words/{shard}.backoff", freed / map_array(f"{folder}/words/{shard}.count", np.int64))
        few = _counts_of_counts(before)
        return pd.DataFrame([[*few, int((before >= 3).sum())]], columns=["n1", "n2", "n3", "n4", "many"])

    return contexts.groupBy("shard").applyInPandas(merge, "n1 long, n2 long, n3 long, n4 long, many long")


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count all texts of ``docs``; a NULL text is an empty one, of which only the end counts."""
    folder = run_folder(docs.sparkSession, "language-model")
    texts = docs.select(F.col(text).alias("text"))
    shards = min(max(texts.rdd.getNumPartitions(), 1), MOST_WORD_SHARDS)
    sizes = {r["shard"]: r for r in _count_words(texts, folder, shards).collect()}
    words = [sizes[s]["words"] if s in sizes else 0 for s in range(shards)]
    starts = tuple(int(n) for n in np.cumsum([0, *words]))
    tokens = sum(r["tokens"] for r in sizes.values())

    pair_shards = math.ceil(max(tokens, 1) / PAIRS_PER_SHARD)
    _count_pairs(texts, folder, starts, pair_shards).write.parquet(f"{folder}/contexts")
    contexts = docs.sparkSession.read.parquet(f"{folder}/contexts")
    totals = Counter()
    for r in contexts.where("part = 'total'").select("shard", "ids").collect():
        totals[r["shard"]] += int(unpack_sorted(r["ids"])[0])
    pair_discounts = _discounts([totals[-1 - n] for n in (1, 2, 3, 4)])

    few = _describe_words(contexts.where("part != 'total'"), folder, starts, pair_discounts).groupBy().sum().first()
    n1, n2, n3, n4, many = (n or 0 for n in few)
    word_discounts = _discounts([n1, n2, n3, n4])
    freed = sum(d * n for d, n in zip(word_discounts, (n1, n2, many), strict=True))
    return LanguageModel(folder, starts, tokens, pair_shards, totals[-1], pair_discounts, word_discounts,
                         freed / max(totals[-1], 1))


def _discounted(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.maximum(counts - np.array([0.0, *discounts])[np.minimum(counts, 3)], 0)


def _pair_counts(model: LanguageModel, keys: np.ndarray) -> np.ndarray:
    counts, shards = np.zeros(len(keys), np.int64), _pair_shards(keys, model.pair_shards)
    order = np.argsort(shards, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(shards[order])) + 1) if len(keys) else []:
        shard, wanted = shards[own[0]], keys[own]
        for part in ("once", "more"):
            saved = map_array(f"{model.folder}/pairs/{shard}.{part}", np.uint64)
            at = np.searchsorted(saved, wanted)
            hit = np.flatnonzero(at < len(saved))
            hit = hit[saved[at[hit]] == wanted[hit]]
            counts[own[hit]] = 1 if part == "once" else map_array(
                f"{model.folder}/pairs/{shard}.count", np.int64)[at[hit]]
    return counts


def _score_slice(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    words = _words(model.folder, model.starts)
    tokens, first = words.pairs(texts)
    keys, place = np.unique(tokens, return_inverse=True)
    numbers, at = np.unique(np.concatenate([keys >> np.uint64(32), keys & np.uint64(UNSEEN)]), return_inverse=True)
    before, here = at[:len(keys)], at[len(keys):]
    seen, preceded = words.values("count", np.int64, numbers), words.values("before", np.int64, numbers)
    distinct = model.starts[-1]
    single = np.log10((seen + 1) / (model.tokens + distinct + 1))
    alone = _discounted(preceded, model.word_discounts) / max(model.pairs, 1) + (
        model.word_backoff if model.pairs else 1) / (distinct + 1)
    left = np.where(seen > 0, words.values("backoff", np.float64, numbers), 1.0)
    paired = _discounted(_pair_counts(model, keys), model.pair_discounts) / np.maximum(seen[before], 1)
    score = np.log10(paired + left[before] * alone[here])
    return pd.DataFrame({
        "n_tokens": np.diff(np.append(first, len(tokens))),
        "n_known": np.add.reduceat((seen > 0)[here][place].astype(np.int64), first),
        "base_score": np.add.reduceat(single[here][place], first),
        "score": np.add.reduceat(score[place], first)})


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its tokens, how many of them were seen in training, and log10 probabilities of the whole text.

    ``base_score`` is that of single tokens with one added to each count,
    ``score`` the model's.  Perplexity is ``10 ** (-score / n_tokens)``.
    """
    kind = docs.schema[key].dataType.simpleString()

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for own in _in_slices(frame["text"]):
                yield _score_slice(model, own).assign(key=frame["key"].loc[own.index].to_numpy())

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInPandas(scored, f"key {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumnRenamed("key", key))
