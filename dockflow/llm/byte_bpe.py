"""Byte-level BPE over a corpus: each distinct word is encoded once, then looked up by every text.

1. Texts are cut into runs, an optional blank and the characters up to the
   next white space, and the distinct runs of the whole corpus meet in shards
   by hash.
2. Each shard encodes its runs once and saves them as sorted hash arrays with
   their ids in a shared folder.
3. Every task joins the ids back to its own texts through the memory-mapped
   arrays and puts them together in the order of the runs.  No text is
   shuffled.

Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import functools
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.memo import Memo
from dockflow.llm.shared_arrays import map_array, save_array
from dockflow.session import run_folder

# How the vocabulary's texts are split before merging: endings, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space.  Matches of SPLIT never go from other characters into it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
ID = np.dtype("<u4")
MOST_SHARDS = 1024
WORDS_AT_ONCE = 500_000
ROWS_AT_ONCE = 500


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 text and rank."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=read_ranks(ranks_file), special_tokens={})


@functools.cache
def _token_table(ranks_file: str) -> pa.Array:
    """Token bytes by id."""
    token = {rank: token for token, rank in read_ranks(ranks_file).items()}
    return pa.array([token.get(i) for i in range(max(token) + 1)], pa.binary())


class _EncodedRuns:
    """Ids of runs from the mapped arrays of all shards."""

    def __init__(self, folder: str, shards: int):
        def views(part: str, kind: type) -> list[memoryview]:
            return [memoryview(map_array(f"{folder}/{s}.{part}", kind)) for s in range(shards)]

        self.shards = shards
        self.hashes, self.ends, self.ids = views("hash", np.uint64), views("end", np.int64), views("ids", np.uint8)
        self.of_run = Memo(self._find)

    def _find(self, run: str) -> bytes:
        wanted = xxhash.xxh3_64_intdigest(run)
        shard = wanted * self.shards >> 64
        at = bisect_left(self.hashes[shard], wanted)
        if at == len(self.hashes[shard]) or self.hashes[shard][at] != wanted:
            raise LookupError("a run of text was not encoded: the texts changed between the two passes")
        ends = self.ends[shard]
        return bytes(self.ids[shard][ends[at - 1] if at else 0:ends[at]])


@functools.lru_cache(maxsize=1)
def _encoded_runs(folder: str, shards: int) -> _EncodedRuns:
    return _EncodedRuns(folder, shards)


def encode_distinct_runs(texts: DataFrame, ranks_file: str, folder: str, shards: int) -> int:
    """Encode every distinct run of the ``text`` column once; how many there are."""

    def distinct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def dealt(runs: set[str]) -> pd.DataFrame:
            return pd.DataFrame({"shard": [xxhash.xxh3_64_intdigest(r) * shards >> 64 for r in runs],
                                 "run": pd.Series(list(runs), dtype="object")})

        found: set[str] = set()
        for frame in frames:
            for text in frame["text"]:
                found.update(RUNS.findall(text))
                if len(found) >= WORDS_AT_ONCE:
                    yield dealt(found)
                    found.clear()
        yield dealt(found)

    def encode(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        words = pd.Series(runs["run"].unique())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        order, encoding = np.argsort(hashes), _encoding(ranks_file)
        ids = [np.array(encoding.encode_ordinary(w), ID).tobytes() for w in words.iloc[order]]
        save_array(f"{folder}/{key[0]}.hash", hashes[order])
        save_array(f"{folder}/{key[0]}.end", np.cumsum([len(x) for x in ids]))
        save_array(f"{folder}/{key[0]}.ids", np.frombuffer(b"".join(ids), np.uint8))
        return pd.DataFrame({"runs": [len(words)]})

    counts = (texts.dropna().mapInPandas(distinct, "shard long, run string")
              .groupBy("shard").applyInPandas(encode, "runs long"))
    return counts.agg(F.sum("runs")).first()[0] or 0


def work_on_ids(docs: DataFrame, ranks_file: str, work: Callable[[pa.Array], dict[str, pa.Array]], columns: str,
                key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``columns`` that ``work`` makes of the token ids of a few rows at a time.

    The ids are used in the worker that puts them together, so work that needs
    them only for a short result never sends them through Spark.  NULL and
    empty texts have no ids.  Special tokens are plain text.
    """
    folder = run_folder(docs.sparkSession, "encoded-runs")
    texts = docs.select(F.col(text).alias("text"))
    shards = min(max(texts.rdd.getNumPartitions(), 1), MOST_SHARDS)
    encode_distinct_runs(texts, ranks_file, folder, shards)

    kind = docs.schema[key].dataType.simpleString()

    def join_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _encoded_runs(folder, shards).of_run
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            ids = [b"".join(map(ids_of.__getitem__, RUNS.findall(t or ""))) for t in batch["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]) // ID.itemsize
            joined = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_pydict({"key": batch["key"]} | work(joined))

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(join_back, f"key {kind}, {columns}").withColumnRenamed("key", key))


def encode(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the array ``ids`` for every row; NULL and empty texts have none.  Special tokens are plain text."""
    return work_on_ids(docs, ranks_file, lambda ids: {"ids": ids}, "ids array<int>", key, text)


def token_bytes(arrays: pa.Array, ranks_file: str) -> pa.Array:
    """The bytes that each array of ids stands for (NULL: no bytes).

    The tokens of all arrays are taken from the table at once; as their bytes
    then lie one behind the other, only the ends of the arrays are marked anew.
    """
    counts = np.append(0, np.cumsum(pc.list_value_length(arrays).fill_null(0).to_numpy(zero_copy_only=False)))
    tokens = _token_table(ranks_file).take(arrays.flatten())
    ends = np.append(0, np.cumsum(pc.binary_length(tokens).to_numpy(zero_copy_only=False)))[counts]
    text = b"".join(tokens.to_pylist()) if tokens.offset else tokens.buffers()[2]
    return pa.Array.from_buffers(pa.binary(), len(arrays), [None, pa.py_buffer(ends.astype(np.int32)), text])


def decoded(ids: Column, ranks_file: str) -> Column:
    """The bytes that an array of ids stands for (NULL: no bytes), decoded a few rows at a time."""

    @F.arrow_udf("binary")
    def joined(arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays([token_bytes(arrays.slice(at, ROWS_AT_ONCE), ranks_file)
                                 for at in range(0, max(len(arrays), 1), ROWS_AT_ONCE)])

    return joined(ids)
