"""Chat texts from reply trees: the best branches of each tree as conversations.

A message names the one it replies to.  Each round of self-joins doubles how
far every message looks up its tree, so a thread of a thousand replies takes
ten rounds.  That gives each leaf its depth and the sum of the scores above
it, by which the branches of a tree are ranked.  The messages of the chosen
branches are then gathered by the same steps backwards, and each branch
becomes one text.

In the text, every turn stands between markers.  Control strings of common chat
formats inside a message or role get a backslash after their first character,
and those that have backslashes there one more, so a message cannot end its own
turn and the original is restored exactly.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.stages import stage_writer

START, MIDDLE, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: of <s>, </s>, <<SYS>>, <</SYS>>, [INST], [/INST] and <|...|>.
CONTROL_TAILS = r"(?=s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\]|\|)"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: Column) -> Column:
    """The text without control strings."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL_TAILS, r"$1\\$2")


def restored(text: str) -> str:
    """The original of an escaped text."""
    return re.sub(r"([<\[])\\(\\*)" + CONTROL_TAILS, r"\1\2", text)


def turns_of(chat: Column | str) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before."""

    @F.pandas_udf("array<struct<role: string, text: string>>")
    def turns(chats: pd.Series) -> pd.Series:
        return chats.map(lambda c: [{"role": restored(role), "text": restored(text)} for role, text in TURN.findall(c)])

    return turns(chat)


def learned_text(chat: Column | str, loss_spans: Column | str) -> Column:
    """All text under the loss mask of a formatted conversation, as it was before."""

    @F.pandas_udf("string")
    def learned(chats: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(["".join(restored(c[s["start"]:s["start"] + s["length"]]) for s in masked)
                          for c, masked in zip(chats, spans, strict=True)], dtype=object)

    return learned(chat, loss_spans)


def thread_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Conversations without branches as messages for :func:`format_branches`: each replies to the one before.

    Turns without a number come last; equal numbers are ordered by role and text.
    """
    in_order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    named = turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                         F.col(text).alias("text"))
    numbered = named.withColumn("message", F.row_number().over(in_order).cast("long"))
    return numbered.select("tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("reply_to"),
                           "role", "text", F.lit(1.0).alias("score"))


def format_branches(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """The best ``branches`` of each tree as texts: ``tree``, ``leaf``, ``n_turns``, ``score``, ``chat``, ``loss_spans``.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``reply_to``, ``role``,
    ``text`` and ``score``.  A branch runs from a root to a message without replies;
    its score is the sum over its messages, and equal scores go to the smaller leaf.
    ``loss_spans`` are the places (``start``, ``length`` in characters) of the texts of
    ``learned_role``, which a model is trained to write.

    NULL texts, roles and scores count as empty or 0.  A reply to a missing message
    starts a tree's branch itself, as does a NULL ``reply_to``; all messages with a
    NULL ``tree`` form one tree.  Messages that reply to each other in a circle have
    no root and are left out.  Each text must fit in one row, as in any table of texts.
    """
    saved = stage_writer(messages.sparkSession, "reply-trees")
    key = ["tree", "message"]
    # The tree's key may be NULL, so it takes part in joins as a struct of one field, which is not.
    nodes = saved(messages.select(F.struct("tree").alias("tree"), "message", "reply_to", F.coalesce("role", F.lit("")).alias("role"),
                                  F.coalesce("text", F.lit("")).alias("text"),
                                  F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    known = nodes.select("tree", F.col("message").alias("up"))
    reached = saved(nodes.select("tree", "message", F.col("reply_to").alias("up"), "score")
                    .join(known.withColumn("known", F.lit(True)), ["tree", "up"], "left")
                    .select(*key, F.when(F.col("known"), F.col("up")).alias("up"), F.lit(1).cast("long").alias("depth"), "score"), "up-0")
    # up-r holds, for each message, the one 2^r above it (NULL beyond the root) and what lies between.
    steps, open_before = [reached], None
    while (still_open := reached.where("up is not null").count()) and still_open != open_before:
        above = reached.select("tree", F.col("message").alias("up"), F.col("up").alias("next"),
                               F.col("depth").alias("more"), F.col("score").alias("above"))
        done = reached.where("up is null")
        further = reached.where("up is not null").join(above, ["tree", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("score") + F.col("above")).alias("score"))
        reached = saved(done.unionByName(further), f"up-{len(steps)}")
        steps.append(reached)
        open_before = still_open

    leaves = reached.where("up is null").join(nodes.select("tree", F.col("reply_to").alias("message")), key, "left_anti")
    best_first = Window.partitionBy("tree").orderBy(F.desc("score"), "message")
    chosen = saved(leaves.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= branches)
                   .select("tree", F.col("message").alias("leaf"), F.col("depth").alias("n_turns"), "score"), "chosen")

    # Steps of 2^r, ..., 2, 1 up from the leaf meet every message of the branch once.
    path = chosen.select("tree", "leaf", F.col("leaf").alias("message"))
    for r, step in reversed(list(enumerate(steps))):
        ups = path.join(step.where("up is not null").select(*key, "up"), key).select("tree", "leaf", F.col("up").alias("message"))
        path = saved(path.unionByName(ups), f"path-{r}")

    parts = {"head": F.concat(F.lit(START), escaped(F.col("role")), F.lit(MIDDLE)), "body": escaped(F.col("text"))}
    placed = path.join(reached.select(*key, "depth"), key).join(nodes.select(*key, "role", "text"), key).withColumns(parts)
    above = Window.partitionBy("tree", "leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    size = F.char_length("head") + F.char_length("body") + len(END)
    start = F.coalesce(F.sum(size).over(above), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role") == learned_role, F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    turns = placed.select("tree", "leaf", F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn"), span.alias("span")).alias("t"))
    chats = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    return chosen.join(chats, ["tree", "leaf"]).select(
        "tree.tree", "leaf", "n_turns", "score", F.array_join("turns.turn", "").alias("chat"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"))
