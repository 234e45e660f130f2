"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what the next one works
on.  ``run`` writes every stage's result as Parquet under the session's shared
checkpoint folder and reads it again, so a lost executor costs at most the
stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import jobs, language_id, near_duplicates, pseudonyms, quality_rules
from dockflow.session import run_folder
from dockflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good_documents(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are in."""
    return language_id.keep_known_languages(docs, language_id.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    return near_duplicates.keep_first_of_class(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms for personal data into the texts."""
    hidden = pseudonyms.hide_personal_data(docs, jobs.pseudonym_key())
    return hidden.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(path := f"{folder}/stage-{number}")
        docs = spark.read.parquet(path)
    return docs
