"""How document filters interact: what each removes, repeats or loses in every order.

Each filter stores the ids of the rows that fail it.  What a filter removes
after some others (a prefix) are its failing ids without theirs, a left-anti
join; what it finds already removed are those with one of theirs, a left-semi
join.  The result depends only on which filters came before, not on their
order, so k filters need k * 2^(k-1) such sets, not k! orders.  Rows that fail
nothing are only counted.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.stages import stage_writer

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``rows`` has a unique ``row`` and for it the ``part`` it is counted in and
    whether it is labelled ``good`` or ``toxic``.  ``failing`` gives each filter,
    named by one letter, a table of the rows that fail it, each once.

    ``kept``: rows left after the step; ``removed``: by it; ``redundant``: they
    fail its filter but were removed earlier; ``unique_fails``: they fail no
    other filter; ``good_lost`` and ``toxic_lost``: removed rows with that
    label; ``shapley``: rows its filter removes, summed over all orders.  An
    empty table has no parts and gives no rows.
    """
    spark, names = rows.sparkSession, sorted(failing)
    saved = stage_writer(spark, "filter-audit")
    tables = {name: saved(failing[name].select("row"), f"failing-{name}") for name in names}
    fails = None
    for name, table in tables.items():
        named = table.withColumn("filter", F.lit(name))
        fails = named if fails is None else fails.unionByName(named)

    prefixes = [(name, "".join(before)) for name in names for size in range(len(names))
                for before in itertools.combinations([n for n in names if n != name], size)]
    of_filter = F.create_map(*itertools.chain.from_iterable(
        (F.lit(name), F.array(*(F.lit(before) for n, before in prefixes if n == name))) for name in names))
    # The failing rows are dealt by row for the first join and stay so; they multiply by prefix only after that.
    tried = fails.join(rows, "row").withColumn("prefix", F.explode(of_filter[F.col("filter")]))
    earlier = fails.select(F.col("row").alias("other"), F.col("filter").alias("by"))
    removed_before = (F.col("row") == F.col("other")) & F.col("prefix").contains(F.col("by"))
    key = ["part", "filter", "prefix"]
    removed = tried.join(earlier, removed_before, "left_anti").groupBy(key).agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    redundant = tried.join(earlier, removed_before, "left_semi").groupBy(key).agg(F.count("*").alias("redundant"))
    sets = saved(removed.join(redundant, key, "full"), "sets")

    orders = [("".join(order), step + 1, order[step], "".join(sorted(order[:step])),
               "".join(n for n in names if n != order[step]))
              for order in itertools.permutations(names) for step in range(len(names))]
    steps = F.broadcast(spark.createDataFrame(
        orders, "filter_order string, step int, filter string, prefix string, others string"))
    alone = sets.select("part", "filter", F.col("prefix").alias("others"), F.col("removed").alias("unique_fails"))
    shares = sets.join(steps, ["filter", "prefix"]).groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    found = (rows.groupBy("part").agg(F.count("*").alias("rows")).crossJoin(steps).join(sets, key, "left")
             .join(alone, ["part", "filter", "others"], "left").join(shares, ["part", "filter"], "left").na.fill(0))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return found.select("part", "filter_order", "step", (F.col("rows") - F.sum("removed").over(so_far)).alias("kept"),
                        "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _measured(docs: DataFrame) -> DataFrame:
    """Whether each text fails the filters that need only itself, and a digest to compare it with others."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                data = bytes(text.as_buffer()) if text.is_valid else b""
                words, length = data.split(), len(text.as_py() or "")
                capitals = len(data) - len(data.translate(None, CAPITALS))
                found.append((len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * length,
                              len(data.translate(None, SYMBOLS)) < len(data), xxhash.xxh3_128_digest(data)))
            results = [pa.array(x) for x in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *results],
                                             [*batch.schema.names[:-1], "A", "B", "C", "D", "digest"])

    return docs.select("row", "doc", "part", "text").mapInArrow(
        measure, "row long, doc long, part string, A boolean, B boolean, C boolean, D boolean, digest binary")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five common filters, with each ``source`` as a part.

    A: fewer than 50 words; B: under 65 % of the words are distinct; C: over 5 %
    of the characters are capitals A-Z; D: holds one of ``#$%&*|``; E: the same
    text as a document of smaller ``doc_id``.  NULL texts count as empty, a NULL
    source as the empty one; a document without an id is no copy of any.
    Documents without a label are neither good nor toxic; of several labels of
    one document, any counts.
    """
    saved = stage_writer(docs.sparkSession, "document-filters")
    labelled = labels.groupBy(F.col("doc_id").alias("doc")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc"),
                       F.coalesce("source", F.lit("")).alias("part"), "text")
    rows = saved(_measured(rows), "measured")
    firsts = rows.groupBy("digest").agg(F.min("doc").alias("doc"))
    failing = {name: rows.where(name) for name in "ABCD"}
    failing["E"] = rows.where("doc is not null").join(firsts, ["doc", "digest"], "left_anti")
    members = saved(rows.join(labelled, "doc", "left").select("row", "part", "good", "toxic").na.fill(False), "members")
    return audit(members, failing)
