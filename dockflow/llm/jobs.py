"""Named corpus queries: each takes a session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import functools
import hashlib
import os
import secrets
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (byte_bpe, filter_audit, html_text, language_id, language_model, lexical_search,
                           near_duplicates, packing, pseudonyms, quality_rules, reply_trees, token_counts, vector_links,
                           word_bpe)
from dockflow.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _own_key() -> str:
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret behind the pseudonyms, from PSEUDONYM_KEY; corpora share pseudonyms if they share it.

    Without it each run draws its own, which nobody can know afterwards.
    """
    return os.environ.get("PSEUDONYM_KEY") or _own_key()


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from the checksum of the key's decimal text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many word pieces does each document have, for sizing a training run?"""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, and which counts speak against the others?"""
    return quality_rules.quality_report(read_table(spark, tables_dir, "documents"))


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which language is each document in?  One fold in five is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language_id.learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable is each document under a model of the others?  One fold in seven is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def packed_sequences(docs: DataFrame, context: int = 4096, end_id: int = 1) -> DataFrame:
    """Training sequences of at most ``context`` token ids, filled with the pieces of all documents.

    The ids have the narrowest type for the vocabulary, as training files usually do; it halves what is moved.
    """
    vocabulary = tokenizer_path("word_bpe_49k.json")
    pieces = word_bpe.token_pieces(docs, vocabulary, end_id, context, id_type=word_bpe.narrowest_ids(vocabulary))
    return packing.fill_sequences(packing.pack(pieces, "length", context))


def packed_pieces(docs: DataFrame, context: int = 4096, end_id: int = 1) -> DataFrame:
    """Where each piece of each document is in the training sequences, with the checksum of the ids found there."""
    kind = word_bpe.narrowest_ids(tokenizer_path("word_bpe_49k.json"))

    @F.pandas_udf("long")
    def checksum(parts: pd.Series) -> pd.Series:
        return parts.map(lambda ids: zlib.crc32(np.frombuffer(ids, kind).astype(word_bpe.ID)))

    def found(piece: Column) -> Column:
        at, size = (piece[c].cast("int") * kind.itemsize for c in ("offset", "length"))
        return F.struct(*(piece[c].alias(c) for c in ("doc_id", "piece", "start", "length", "offset")),
                        F.substring("ids", at + 1, size).alias("ids"))

    pieces = packed_sequences(docs, context, end_id).select("sequence_id", F.explode(F.transform("pieces", found)).alias("at"))
    return pieces.select("at.doc_id", "at.piece", "at.start", "at.length", checksum("at.ids").alias("ids_crc32"),
                         "sequence_id", "at.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How do all documents fit into as few training sequences as possible?"""
    return packed_pieces(read_table(spark, tables_dir, "documents"))


def byte_level_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of each document and the text they decode to, as checksums."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")

    def sha256(values: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(v.as_buffer()).hexdigest() for v in values], pa.string())

    def checksums(ids: pa.Array) -> dict[str, pa.Array]:
        return {"n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "ids_sha256": sha256(pc.binary_join(ids.cast(pa.list_(pa.string())), ",")),
                "decoded_sha256": sha256(byte_bpe.token_bytes(ids, ranks))}

    return byte_bpe.work_on_ids(read_table(spark, tables_dir, "documents"), ranks, checksums,
                                "n_tokens long, ids_sha256 string, decoded_sha256 string")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with pseudonyms for card, phone and security numbers, dates, addresses and secrets."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.hide_personal_data(docs, pseudonym_key())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page, without menus, adverts and other boilerplate."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?  The first of each class would be kept."""
    return near_duplicates.duplicate_classes(read_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which embeddings are near duplicates of each other (cosine 0.95 or more), and which one would be kept?"""
    found = vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents resemble each benchmark item most, word for word?  The ten best of each."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each document filter remove, repeat or lose, in every order of the filters?"""
    return filter_audit.audit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def chat_contents(conversations: DataFrame) -> DataFrame:
    """What the training texts made of conversations hold, read back from them: their turns and the learned text."""
    chats = reply_trees.format_branches(reply_trees.thread_turns(conversations))
    read = chats.withColumns({"turns": reply_trees.turns_of("chat"), "learned": reply_trees.learned_text("chat", "loss_spans")})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told, 256).alias("turns_sha256"), F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), F.char_length("chat").cast("long").alias("formatted_chars"))
