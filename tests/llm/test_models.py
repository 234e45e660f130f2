"""Language model, packing, byte-level ids, near duplicates, vector links and page texts on small rows."""

from __future__ import annotations

import collections
import math
import os
import random
import time
import weakref
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dockflow.llm import (
    byte_bpe,
    components,
    html_text,
    jobs,
    language_id,
    language_model,
    memo,
    near_duplicates,
    packing,
    vector_links,
)

ODD_TEXTS = [None, "", " \n\t ", "a", "Straße  ΑΣ x  y", "it's 42!!  <|endoftext|> \x1c z", "İstanbul été",
             "one two three four five six seven " * 60, "word " * 9000, "\n\nnew  line\r\n"]


def test_word_probabilities_add_up_and_match_by_hand(spark):
    docs = spark.createDataFrame([(1, "a b a B"), (2, "a c"), (3, None), (3, None)], "doc_id long, text string")
    model = language_model.train(docs)
    assert (model.tokens, model.starts[-1], model.pairs) == (10, 4, 7)
    asked = spark.createDataFrame([(i, w) for i, w in enumerate(["", "a", "b", "c", "zzz"])], "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score(asked, model).collect()}
    assert [rows[i].n_tokens for i in range(5)] == [1, 2, 2, 2, 2]
    assert [rows[i].n_known for i in range(5)] == [1, 2, 2, 2, 1]
    assert rows[4].base_score == pytest.approx(math.log10(1 / 15) + math.log10(5 / 15))
    assert all(r.score < 0 for r in rows.values())
    assert language_model.score(asked.limit(0), model).count() == 0


def test_packing_places_every_item_once_without_gaps(spark):
    rng = random.Random(5)
    items = spark.createDataFrame([(i % 50, rng.choice([1, 7, 30, 51, 99, 100]), 0) for i in range(700)],
                                  "name long, size long, offset int").repartition(7)
    rows = packing.pack(items, "size", 100).collect()
    assert sorted((r.name, r["size"]) for r in rows) == sorted((r.name, r["size"]) for r in items.collect())
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r["size"]))
    for placed in bins.values():
        assert [at for at, _ in sorted(placed)] == list(np.cumsum([0, *[n for _, n in sorted(placed)]])[:-1])
        assert sum(n for _, n in placed) <= 100
    alone = packing.best_fit(np.arange(700), np.array([r["size"] for r in rows]), 100)["bin"].nunique()
    assert len(bins) <= alone + 2
    assert packing.pack(items.limit(0), "size", 100).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    pieces = jobs.word_bpe.token_pieces(docs, jobs.tokenizer_path("word_bpe_49k.json"), 1, 4096).collect()
    for i, text in enumerate(ODD_TEXTS):
        own = sorted((r.piece, bytes(r.ids)) for r in pieces if r.doc_id == i)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
        assert all(len(part) == 4 * 4096 for _, part in own[:-1])


def test_packed_sequences_hold_the_ids_of_their_pieces(spark):
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (3, "a b")], "doc_id long, text string")
    pieces = jobs.word_bpe.token_pieces(docs, jobs.tokenizer_path("word_bpe_49k.json"), 1, 4096).collect()
    held, read_back = [], []
    for row in jobs.packed_sequences(docs).collect():
        ids = np.frombuffer(row.ids, jobs.word_bpe.narrowest_ids(jobs.tokenizer_path("word_bpe_49k.json"))).astype("<u4")
        assert len(ids) == sum(p.length for p in row.pieces) <= 4096
        held += [(p.doc_id, p.piece, ids[p.offset:p.offset + p.length].tobytes()) for p in row.pieces]
    assert sorted(held) == sorted((p.doc_id, p.piece, bytes(p.ids)) for p in pieces)
    for row in jobs.packed_pieces(docs).collect():
        read_back.append((row.doc_id, row.piece, row.ids_crc32))
    assert sorted(read_back) == sorted((p.doc_id, p.piece, zlib.crc32(p.ids)) for p in pieces)


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode(docs, ranks)
    for r in encoded.select("doc_id", "ids", byte_bpe.decoded(F.col("ids"), ranks).alias("back")).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text)
        assert bytes(r.back).decode() == text


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    hashes = np.sort(rng.integers(0, 2**63, 300).astype(np.uint64))
    a, b = rng.integers(0, 9, 300), rng.integers(0, 9, 300)
    bags = [(hashes[a > 0], a[a > 0]), (hashes[b > 0], b[b > 0])]
    times = near_duplicates.bag_minhash(bags, registers=4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert near_duplicates.overlap(*bags) == pytest.approx(expected)
    assert (times[0] == times[1]).mean() == pytest.approx(expected, abs=0.04)


def test_near_duplicate_classes_equal_all_pairs(spark):
    rng = random.Random(9)

    def word() -> str:
        return "".join(rng.choices("abcdefgh", k=5))

    texts: list[str | None] = [None, "", "x", "x", "a b", "a b "]
    for _ in range(6):  # groups of copies with a few changed words each, some of them too many
        base = [word() for _ in range(80)]
        for _ in range(12):
            copy = base[:]
            for at in rng.sample(range(80), rng.randrange(4)):
                copy[at] = word()
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    bags, leader = [near_duplicates.shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(i):
                if near_duplicates.overlap(bags[i], bags[j]) >= 0.8:
                    leader[i] = leader[j] = min(leader[i], leader[j])
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == leader
    kept = near_duplicates.keep_first_of_class(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(leader))


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    big = 2**60 + 1
    rows = [(big, "a b c"), (big, "a b c"), (big, "d e f"), (None, "a b c"), (None, "g h i"), (None, "g h  i"), (None, None), (7, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = collections.Counter(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    assert found == collections.Counter([
        (big, big, True), (big, big, False), (big, big, True), (None, big, False), (None, None, True), (None, None, False),
        (None, None, True), (7, 7, True)])
    kept = collections.Counter((r.doc_id, r.text and " ".join(r.text.split())) for r in near_duplicates.keep_first_of_class(docs).collect())
    assert kept == collections.Counter([(big, "a b c"), (big, "d e f"), (None, "g h i"), (None, None), (7, "")])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 200), (210, 205), (205, 210)]
    found = {r.id: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {205: 205, 210: 205}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [8192, 40])
def test_vector_links_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 8))
    vectors = [(centres[i % 20] + rng.normal(size=8) * 0.25).tolist() for i in range(150)]
    vectors += vectors[:10] + [[2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [1.0] * 7]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    first = np.arange(len(vectors))
    for _ in vectors:
        first = np.array([first[row].min() for row in near])
    expected = {i: (int(near[i].sum()) - 1, int(first[i])) for i in range(len(vectors))}
    expected |= {len(vectors) + i: (0, len(vectors) + i) for i in range(len(odd))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(rows).collect()} == expected


# A made-up page with the usual parts around its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy the best of the best now</div>
<div class="cookie-notice"><p>We and the others use the cookies on this site and that is all there is to say about it.</p></div>
<article><h1>Rain &amp; wind</h1><p>It was the first day of the year and the rain fell on all of the
   <b>houses</b> in the town.<p>Short one.</p><table><tr><td>12</td></tr></table></article>
<div id="comments"><p>I think that this is the best of all the articles that I have read on the subject of rain.</p></div>
<form><p>Write to us</p></form><footer>&copy; the town</footer>"""


def test_page_text_is_the_article(spark):
    expected = ("Rain & wind\n\nIt was the first day of the year and the rain fell on all of the houses in the town."
                "\n\nShort one.\n\n12")
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>&am"), (5, "<<>><a")], "page_id long, html string")
    found = {r.page_id: r.text for r in pages.select("page_id", html_text.extract(F.col("html")).alias("text")).collect()}
    assert found[1] == expected
    assert (found[2], found[3], found[4]) == ("", "", "&am")


ARTICLE = "It was the first day of the year and the rain fell on all of the houses in the town."


@pytest.mark.parametrize("menu", [
    "<header><form><select><option>A<option>B</select></form></header>",
    '<nav><ul><li class="nav-item">A<li class="nav-item">B<ul><li>C</ul></ul></nav>',
    '<div><p class="share">A<p>B</div>',
    '<div><span class="share">A<b>B</div>',
    "<aside><table><tr><td>A<td>B<tr><td>C</table></aside>",
    "<head><title>A</title><body>",
])
def test_end_tags_may_be_left_out(menu):
    assert html_text.main_text(f"{menu}<p>{ARTICLE}</p>").endswith(ARTICLE)


def test_end_tags_of_other_elements_do_not_end_a_menu():
    page = f"<b><nav><div><p>{ARTICLE}</p></div></b></i><ul><li>A<ul><li>B</ul><p>{ARTICLE}</ul></nav><p>{ARTICLE} Yes."
    assert html_text.main_text(page) == f"{ARTICLE} Yes."


@pytest.mark.parametrize("page", [
    '<div class="content with-sidebar"><p>{0}</p><div class="sidebar"><p>{1}</p></div></div>',
    '<div id="page" class="no-sidebar"><h1></h1><p>{0}</p></div><div class="related"><p>{1}</p></div>',
    '<div class="search-page"><article><p>{0}</p></article><div class="comments"><article>{1}</article></div></div>',
])
def test_layout_named_after_a_sidebar_keeps_its_article(page):
    aside = "This is one of the other things that you may like to read on the way to your work."
    assert html_text.main_text(page.format(" ".join([ARTICLE] * 4), aside)) == " ".join([ARTICLE] * 4)


@pytest.mark.parametrize("dataset", ["odd"])
def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    packed = corpus_pipeline.run(spark, tables)
    assert 0 < packed.select("doc_id").distinct().count() < spark.read.parquet(f"{tables}/documents.parquet").count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 4096


def test_links_and_titles_inside_an_article_are_kept():
    link = '<a href="x">a long name of another article that this one cites</a>'
    page = (f"<nav>{link}</nav><article><header><h1>The title</h1></header><p>{ARTICLE}</p><p>See {link} too.</p>"
            f"<ul><li>{link}</li></ul></article><ul><li>{link}</li></ul>")
    name = "a long name of another article that this one cites"
    assert html_text.main_text(page) == f"The title\n\n{ARTICLE}\n\nSee {name} too.\n\n{name}"


@pytest.mark.parametrize("broken", ["<a ", "<a '", '<p class="ad ', "<p class=x ", "</p", "<!", "<script ", "&", "<a href='>'"])
def test_long_broken_pages_take_linear_time(broken):
    started = time.monotonic()
    assert html_text.main_text(f"<p>{ARTICLE}</p>" + broken * (1_000_000 // len(broken))).startswith(ARTICLE)
    assert time.monotonic() - started < 20


def test_vectors_are_stored_once_however_many_blocks_they_are_compared_with(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vector_links, "BLOCK", 20)
    monkeypatch.setattr(vector_links, "run_folder", lambda *_: str(tmp_path))
    vectors = np.random.default_rng(4).normal(size=(300, 4)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert vector_links.link_vectors(rows).count() == 300
    blocks = spark.read.parquet(f"{tmp_path}/blocks").select((F.octet_length("ids") / 8).alias("n")).collect()
    assert len(blocks) >= 15 and sum(b.n for b in blocks) == 300


def test_vector_links_of_repeated_keys_and_of_none(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, None), (3, None), (None, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_links.link_vectors(vectors).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in found if r.vec_id) == [
        (1, 2, 1), (1, 2, 1), (1, 2, 1), (2, 1, 2), (3, 0, 3), (3, 0, 3)]
    assert len(found) == len(rows)
    assert vector_links.link_vectors(vectors.limit(0)).count() == 0


def test_workers_keep_only_the_tools_of_their_latest_work():
    encoder = weakref.ref(jobs.word_bpe._encoder(jobs.tokenizer_path("word_bpe_49k.json")))
    assert encoder() is jobs.word_bpe._encoder(jobs.tokenizer_path("word_bpe_49k.json"))
    language_id._letters()
    assert encoder() is None


def test_waiting_workers_release_their_tools():
    path = jobs.tokenizer_path("word_bpe_49k.json")
    with memo.released_when_idle(60):
        encoder = weakref.ref(jobs.word_bpe._encoder(path))
    with memo.released_when_idle(0.1):  # the next task finds them
        assert encoder() is jobs.word_bpe._encoder(path)
    memo._release.join()
    assert encoder() is None


def test_few_pairs_are_taken_to_the_texts(spark):
    texts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        both = near_duplicates._with_both(pairs, texts, "text")
        assert sorted(map(tuple, both.collect())) == [(1, 2, "a", "b"), (1, 3, "a", "c")]
        plan = both._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
