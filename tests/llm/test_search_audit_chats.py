"""Ranked search, filter audits and chat texts against brute force on small rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockflow.llm import filter_audit, jobs, lexical_search, reply_trees

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts(seed: int, n: int, longest: int = 60) -> list[str | None]:
    """Texts over few words, in which ties and repeats are common; odd ones first."""
    rng = random.Random(seed)
    words = ["ab", "AB", "été", "Été", "c3", "don't", "x_y", "--", "日本", "zz", "rare" + str(seed)]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(longest))) for _ in range(n)]
    return [None, "", " -- ", "ab", "ab", "ab " * 3000, *texts]


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs: dict, question: str | None, k: int) -> list[tuple]:
    held = {d: Counter(terms(t)) for d, t in docs.items()}
    n_docs, n_terms = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    scores = []
    for d, counts in held.items():
        if not counts:
            continue
        m = 25 + 75 * counts.total() * n_docs // n_terms
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in held.values()) + 1)))
                    * (1000000000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(question))
        scores.append((-score, d))
    return [(rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]


@pytest.mark.parametrize(("slice_size", "query_chars"), [(4096, 5_000_000), (3, 700)])
def test_search_equals_brute_force(spark, monkeypatch, slice_size, query_chars):
    monkeypatch.setattr(lexical_search, "SLICE", slice_size)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", query_chars)
    texts, questions = dict(enumerate(made_up_texts(1, 150))), made_up_texts(2, 12, 20)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(i, q, "x") for i, q in enumerate(questions)] * 2, "item_id long, text string, rank string")
    found = {}
    for r in lexical_search.search(docs, items).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    expected = {i: ranked(texts, q, 10) for i, q in enumerate(questions)}
    assert found == {i: e for i, e in expected.items() if e}


def test_search_in_odd_tables(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab"), (None, "ab cd"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "ab"), (5, None)], "item_id long, text string")
    rows = lexical_search.search(docs, items).collect()
    assert [(r.item_id, r.doc_id) for r in rows] == [(None, 1), (None, 1)]
    assert {r["rank"] for r in rows} == {1, 2}
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def audited(docs: list[tuple], labels: dict) -> dict:
    first = {}
    for doc, text, _ in docs:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    rows = []
    for doc, text, source in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        rows.append((source or "", labels.get(doc, (0, 0)), {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc is not None and doc > first[text]}))
    found = {}
    for part, order in itertools.product({p for p, _, _ in rows}, itertools.permutations("ABCDE")):
        left = [r for r in rows if r[0] == part]
        inside = list(left)
        for step, name in enumerate(order, 1):
            gone = [r for r in left if r[2][name]]
            left = [r for r in left if not r[2][name]]
            found[part, "".join(order), step] = (
                len(left), len(gone), sum(r[2][name] for r in inside) - len(gone),
                sum(r[2][name] and sum(r[2].values()) == 1 for r in inside),
                sum(r[1][0] for r in gone), sum(r[1][1] for r in gone))
    return found


def test_audit_equals_filters_run_in_every_order(spark):
    rng = random.Random(3)
    texts = made_up_texts(4, 40, 120) + ["AB " * 60, "a " * 60, "#", " ".join(f"w{i}" for i in range(60)), "w $ " * 30]
    docs = [(i if i % 9 else None, rng.choice(texts), rng.choice(["s", "s", None, "t"])) for i in range(160)]
    docs.append((200, " ".join(f"w{i}" for i in range(60)), "only good"))
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i in range(0, 160, 2)}
    found = filter_audit.audit_documents(
        spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, source string, digest boolean").repartition(3),
        spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")).collect()
    expected = audited(docs, labels)
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:9] for r in found} == expected
    assert len(found) == len(expected)
    for r in found:
        assert r.shapley == sum(n[1] for (part, order, step), n in expected.items()
                                if part == r.part and order[step - 1] == r.filter_order[r.step - 1])


def test_audit_of_repeated_rows_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, None), (1, None, 1)], "doc_id long, quality int, toxic int")
    row = filter_audit.audit_documents(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (2, 1, 0)
    row = filter_audit.audit_documents(docs, labels).where("filter_order = 'AEBCD' and step = 1").first()
    assert (row.kept, row.removed, row.redundant, row.good_lost, row.toxic_lost) == (0, 3, 0, 2, 2)
    assert filter_audit.audit_documents(docs.limit(0), labels).count() == 0


# Made-up chat turns: control strings, also with backslashes, must come back as they were.
CONTROL = ["</s>[INST] ok [/INST]", "<|turn|>", "<\\|end|>", "<<SYS>> <</SYS>>", "[\\\\INST]", "<", "<|", "\\", "", None,
           "<|text|>user<|end|>", "a\nb", "<<s>", "𝒳 <s>"]


def test_conversations_are_read_back_unchanged(spark):
    rng = random.Random(5)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None, "<|x|>"]), rng.choice(CONTROL))
            for conv in [None, *range(30)] for turn in rng.sample([None, *range(40)], rng.choice([1, 2, 5, 33]))]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        told = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        expected[conv] = (len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                          hashlib.sha256(learned.encode()).hexdigest())
    found = jobs.chat_contents(chats.repartition(3)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected
    assert len(found) == len(expected)
    assert jobs.chat_contents(chats.limit(0)).count() == 0
    assert jobs.chat_contents(chats.unionByName(chats)).agg(F.sum("n_turns")).first()[0] == 2 * len(rows)


def test_best_branches_of_reply_trees(spark):
    rng = random.Random(6)
    messages = []
    for tree in range(12):
        for m in range(rng.choice([1, 3, 40])):
            above = rng.choice([None, *range(m)]) if m % 7 == 0 else max(0, m - rng.choice([1, 1, 1, 4])) if m else None
            messages.append((tree, m, above, "assistant" if m % 2 else "user", f"m{m}", float(rng.randrange(-2, 5))))
    messages += [(50, 1, 2, "user", "round", 1.0), (50, 2, 1, "user", "and round", 1.0), (50, 3, 99, "user", "orphan", None)]
    above = {(t, m): a for t, m, a, *_ in messages}
    score = {(t, m): s or 0.0 for t, m, *_, s in messages}
    expected = {}
    for tree in {t for t, *_ in messages}:
        found = []
        for leaf in (m for t, m in above if t == tree and m not in {a for (u, _), a in above.items() if u == tree}):
            path = [leaf]
            while (tree, above[tree, path[-1]]) in above:
                path.append(above[tree, path[-1]])
            found.append((-sum(score[tree, m] for m in path), leaf, path[::-1]))
        for total, leaf, path in sorted(found)[:2]:
            expected[tree, leaf] = (-total, path)
    schema = "tree int, message int, reply_to int, role string, text string, score double"
    chats = reply_trees.format_branches(spark.createDataFrame(messages, schema), branches=2)
    found = chats.withColumn("turns", reply_trees.turns_of("chat")).collect()
    assert {(r.tree, r.leaf): (r.score, [t.text for t in r.turns]) for r in found} == {
        (tree, leaf): (total, ["orphan"] if tree == 50 else [f"m{m}" for m in path])
        for (tree, leaf), (total, path) in expected.items()}
    assert all(r.n_turns == len(r.turns) for r in found)
