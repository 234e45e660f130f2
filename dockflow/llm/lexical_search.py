"""Ranked word search over an index that is stratified by document length.

A document's score for a query is the sum, over the query's terms with
repeats, of the term's weight times an impact that depends only on how often
the term occurs (tf) and on the document's length against the average (its
normaliser m).  So the index puts documents of equal m into one stratum and,
within it, lists each term's documents by tf: an impact is computed once for
each tf instead of once for each document.  A stratum's highest impacts also
bound what any of its documents can score; strata are visited from the highest
bound down, and no further once the bound is below the scores already held.

All numbers are whole, so results do not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.stages import stage_writer

SLICE = 4096  # documents of a stratum that are scored together
QUERY_CHARS = 5_000_000  # text of the queries that are answered in one pass over the documents
# Terms are runs of ASCII letters and digits and of everything beyond ASCII; only A-Z are lower-cased.
FOLDED = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order, with repeats."""
    return text.translate(FOLDED).split()


def impact(tf: np.ndarray, m: int) -> np.ndarray:
    """What one unit of a term's weight adds to a document of normaliser ``m`` that holds it ``tf`` times."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def ranges(first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The numbers ``first[i]`` to ``first[i] + width[i] - 1`` for every i, one after the other."""
    return np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())


@dataclass(frozen=True)
class Questions:
    """Queries as numbers: entry i says that query ``query[i]`` holds term ``term[i]`` ``times[i]`` times."""

    numbers: dict[bytes, int]
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @staticmethod
    def of(texts: list[str | None]) -> Questions:
        numbers: dict[bytes, int] = {}
        rows = [(q, numbers.setdefault(t, len(numbers)), n) for q, text in enumerate(texts)
                for t, n in Counter(terms_of((text or "").encode("utf-8", "replace"))).items()]
        return Questions(numbers, *np.array(rows, np.int64).reshape(-1, 3).T)


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """For each document its length in terms and how often it holds each of the asked terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch["text"]:
                words = terms_of(bytes(text.as_buffer())) if text.is_valid else []
                held = [(numbers[t], n) for t, n in Counter(words).items() if t in numbers]
                terms += [t for t, _ in held]
                times += [n for _, n in held]
                lengths.append(len(words))
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(lengths, pa.int64()), *lists],
                                             ["doc", "length", "terms", "times"])

    return docs.mapInArrow(count, "doc long, length long, terms array<int>, times array<int>")


def _inverted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows from documents in order of ``m``: for each slice of a stratum, its postings by term and tf."""
    for batch in batches:
        strata = batch["m"].to_numpy()
        cuts = np.flatnonzero(np.diff(strata, prepend=-1, append=-1))
        starts = [at for a, b in zip(cuts[:-1], cuts[1:]) for at in range(a, b, SLICE)]
        slices = []
        for first, last in zip(starts, [*starts[1:], len(strata)]):
            part = batch.slice(first, last - first)
            place = np.repeat(np.arange(last - first), part["terms"].value_lengths().to_numpy())
            term, tf = part["terms"].flatten().to_numpy(), part["times"].flatten().to_numpy()
            order = np.lexsort((tf, term))
            term, tf = term[order], tf[order]
            new = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(tf, prepend=-1) != 0))
            slices.append((strata[first], part["doc"].to_numpy(), term[new], tf[new],
                           np.diff(new, append=len(term)), place[order]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([s[i] for s in slices], kind) for i, kind in enumerate(
                [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4])],
            ["m", "docs", "terms", "tfs", "widths", "places"])


class Stratum:
    """One slice of a stratum, ready to be scored."""

    def __init__(self, row: dict[str, np.ndarray | int], weights: np.ndarray):
        self.docs, self.places = row["docs"], row["places"]
        terms, widths = row["terms"], row["widths"].astype(np.int64)
        values = weights[terms] * impact(row["tfs"].astype(np.int64), row["m"])
        self.values = np.repeat(values, widths)
        ends = np.append(0, np.cumsum(widths))
        first, last = (np.searchsorted(terms, np.arange(len(weights)), side) for side in ("left", "right"))
        self.first, self.width = ends[first], ends[last] - ends[first]
        self.highest = np.where(last > first, np.append(values, 0)[last - 1], 0)  # the last tf of a term is its largest

    def scores(self, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        width = self.width[terms]
        at = ranges(self.first[terms], width)
        total = np.zeros(len(self.docs), np.int64)
        np.add.at(total, self.places[at], self.values[at] * np.repeat(times, width))
        return total


def _answered(index: DataFrame, asked: Questions, weights: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` documents of each task for each query, as ``query``, ``doc`` and ``score``."""
    starts = np.flatnonzero(np.diff(asked.query, prepend=-1))
    queries = asked.query[starts]
    parts = list(zip(np.split(asked.term, starts[1:]), np.split(asked.times, starts[1:])))
    terms, times = asked.term, asked.times

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            columns = {name: batch[name] for name in ("docs", "terms", "tfs", "widths", "places")}
            strata = [Stratum({"m": m} | {name: c[i].values.to_numpy() for name, c in columns.items()}, weights)
                      for i, m in enumerate(batch["m"].to_pylist())]
            bounds = np.array([np.add.reduceat(s.highest[terms] * times, starts) for s in strata])
            for q, order in enumerate(np.argsort(-bounds, axis=0, kind="stable").T):
                score, doc = best[q]
                for s in order:
                    least = score[-1] if len(score) == k else 1
                    if bounds[s, q] < least:
                        break
                    found = strata[s].scores(*parts[q])
                    hits = np.flatnonzero(found >= least)
                    score, doc = np.append(score, found[hits]), np.append(doc, strata[s].docs[hits])
                    first = np.lexsort((doc, -score))[:k]
                    score, doc = score[first], doc[first]
                best[q] = score, doc
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(queries, [len(score) for score, _ in best])),
             *(pa.array(np.concatenate([b[i] for b in best])) for i in (1, 0))], ["query", "doc", "score"])

    return index.mapInArrow(visit, "query long, doc long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, doc: str = "doc_id", text: str = "text",
           item: str = "item_id", question: str = "text") -> DataFrame:
    """The ``k`` best documents for every row of ``queries``: ``item``, ``rank``, ``doc`` and ``score``.

    Only documents with a score above 0 are returned, equal scores in order of
    ``doc`` (a whole number).  NULL texts and texts without a term match
    nothing; documents without a key count in the statistics but are not
    returned.  A query row that occurs twice is answered once, and a document
    row that occurs twice is ranked twice.

    Queries are answered in blocks of bounded size, one pass over the documents
    each, so the memory of a worker depends neither on their number nor on the corpus.
    """
    spark = docs.sparkSession
    saved = stage_writer(spark, "lexical-search")
    asked = queries.select(F.col(item).alias("item"), F.col(question).alias("question")).distinct()
    size = asked.agg(F.sum(F.char_length("question"))).first()[0] or 0
    asked = saved(asked.withColumn("block", F.pmod(F.xxhash64("item", "question"), F.lit(size // QUERY_CHARS + 1))), "queries")
    texts = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    answers = None
    for block in range(size // QUERY_CHARS + 1):
        rows = asked.where(F.col("block") == block).select("item", "question").collect()
        part = saved(_best_of_block(texts, [r["question"] for r in rows], k, lambda f, n, b=block: saved(f, f"{n}-{b}")),
                     f"answers-{block}")
        items = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)],
                                      f"query long, item {asked.schema['item'].dataType.simpleString()}")
        part = part.join(items, "query").select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")
        answers = part if answers is None else answers.unionByName(part)
    return answers


def _best_of_block(texts: DataFrame, questions: list[str | None], k: int, saved) -> DataFrame:
    asked = Questions.of(questions)
    counted = saved(_counted(texts, asked.numbers), "counted")
    n_docs, n_terms = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(asked.numbers))], np.int64)
    normaliser = F.expr(f"25L + (75L * length * {n_docs}L) div {max(n_terms, 1)}L").alias("m")
    held = counted.where("doc is not null and size(terms) > 0").select("doc", "terms", "times", normaliser)
    index = saved(held.repartitionByRange("m", "doc").sortWithinPartitions("m").mapInArrow(
        _inverted, "m long, docs array<long>, terms array<int>, tfs array<int>, widths array<int>, places array<int>"), "index")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    if not len(asked.query):
        return index.select(F.lit(0).cast("long").alias("query"), F.lit(0).alias("rank"), F.col("m").alias("doc"),
                            F.col("m").alias("score")).limit(0)
    return (_answered(index, asked, weights, k).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query", "rank", "doc", "score"))
