"""The corpus operators on small made-up rows, against plain versions of the same rules.

The tables repeat rows and hold null, blank and very long texts, and columns whose names
the operators use themselves.
"""

import glob
import os
import random
import re
from functools import reduce

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from prorrata.llm import (byte_bpe, language_id, licences, quality_rules, simhash, site_spread, training_order, url_filter,
                          winnowing, wrappers)
from prorrata.llm.components import connected_components
from prorrata.session import store

SCHEMA = "doc_id long, text string, source string, places int, print long, bytes int"
WORDS = "river stone cloud amber field winter lantern copper meadow harbour violet thunder maple silver garden".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "one", "é ñ 漢字 𝔘", prose(1, 60), prose(1, 60), prose(2, 60) + "\nRead our notice",
             prose(3, 30_000), "x" * 20_000, "Read our notice", "Read our notice\n" + prose(4, 20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"site{i % 7}", 1, 2, 3) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_connected_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)] + [(7, 7), (None, 3)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in links:
        if a is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {x: root(x) for x in parent if root(x) != x}


def test_fingerprint_matches_plain_majority():
    for text in ODD_TEXTS[3:9]:
        words = re.findall(r"[^ \t-\r]+", text.lower())
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % 2 ** 64 == want


def test_close_fingerprints_are_linked(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) for _ in range(200)]
    for p in prints[:60]:
        prints.append(p ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))))
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    want = {p: p for p in signed}
    while changed := {a: want[b] for a in want for b in want if want[b] < want[a] and ((a ^ b) % 2 ** 64).bit_count() <= 4}:
        want.update(changed)
    found = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 4).collect()
    assert {r["print"]: r["group"] for r in found} == {p: g for p, g in want.items() if p != g}


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs, 4, 4).collect()}
    assert len(found) == len(ODD_TEXTS) and found[0] == found[1] == found[2] == 0 and found[6] == 5 and found[8] == 8
    assert simhash.near_duplicate_groups(nothing, 4, 4).count() == 0


def test_fingerprint_blocks_are_not_broadcast(spark):
    """There are many times more blocks than fingerprints, too many for one machine's memory."""
    met = simhash._meeting_in_blocks(spark.range(100).select(F.col("id").alias("print")), simhash._block_masks(4, 100))
    assert "Broadcast" not in met._jdf.queryExecution().executedPlan().toString()
    assert met.count() > 100


def test_benchmark_overlap(spark, docs, nothing):
    passage = ODD_TEXTS[8].split()
    items = [(1, " ".join(passage[500:520])), (2, " ".join(passage[510:540]).upper()), (3, "one"), (4, None), (5, "..."),
             (6, prose(77, 30)), (None, " ".join(passage[29_990:])), (1, " ".join(passage[500:520]))]
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in winnowing.benchmark_overlap(docs, bench).collect()}
    assert found[8] == (30_000, 50, ["", "1", "2"])
    assert found[3] == (1, 1, ["3"]) and found[0] == found[1] == (0, 0, [])
    assert all(found[i][1] == 0 for i in (4, 5, 6, 7, 9))
    assert winnowing.benchmark_overlap(nothing, bench).count() == 0
    assert winnowing.benchmark_overlap(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_quality_rules(docs, nothing):
    text = "a b c a b c\nx\nx\n\n#a"
    view = quality_rules.TextView(text)
    assert (len(view.words), view.word_chars, view.symbols, view.duplicate_lines, view.repeated_words) == (9, 10, 1, 1, 6)
    cascade = quality_rules.plan_cascade(docs)
    assert sorted(r.name for r in cascade) == sorted(r.name for r in quality_rules.RULES)
    verdict = quality_rules.measured_verdict(F.col("text"), cascade)
    kept = {r.doc_id for r in docs.select("doc_id", verdict.alias("v")).where("v.kept").collect()}
    assert kept == {5, 6, 7, 8}
    assert {r.doc_id for r in docs.where(quality_rules.rejected_by(F.col("text"), cascade).isNull()).collect()} == kept
    assert len(quality_rules.plan_cascade(nothing)) == len(quality_rules.RULES)


def test_boilerplate_lines_go_except_the_first(docs, nothing):
    found = {r.doc_id: r for r in site_spread.remove_boilerplate(docs, min_sites=3).collect()}
    assert found[7].text == ODD_TEXTS[7] and found[10].text == "" and found[11].text == prose(4, 20)
    assert found[0].text is None and found[2].text == ODD_TEXTS[2] and found[11].n_removed == 1
    assert site_spread.remove_boilerplate(docs, min_sites=4).agg(F.sum("n_removed")).first()[0] == 0
    assert site_spread.remove_boilerplate(nothing).count() == 0


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def test_encoding_equals_the_reference_encoder(docs, vocabulary):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in byte_bpe.encode_texts(docs, vocabulary).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.token_ids == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_training_order_round_trip(spark, docs, nothing, tmp_path):
    path = str(tmp_path / "table")
    docs.write.parquet(path)
    layout = training_order.ShardLayout(64, 500)
    places = training_order.write_in_training_order(spark.read.parquet(path), str(tmp_path / "shards"), 3, layout).collect()
    shards = [open(f, "rb").read() for f in sorted(glob.glob(str(tmp_path / "shards/part-*")))]
    assert sorted(r.slot for r in places) == sorted(range(len(places)))
    assert len(b"".join(shards)) == len(places) * layout.stride
    texts = {}
    for r in sorted(set(places), key=lambda r: (r.doc_id, r.part, r.slot)):
        texts.setdefault((r.doc_id, r.part), shards[r.shard][r.position:r.position + r.n_tokens])
    for i, text in enumerate(ODD_TEXTS):
        assert b"".join(v for (d, _), v in sorted(texts.items()) if d == i) == (text or "").encode()
    assert training_order.write_in_training_order(nothing, str(tmp_path / "none"), 3, layout).count() == 0


def test_stored_sequences_are_packed(spark):
    """Made-up ids of two bytes, of which low ones are frequent as in real texts."""
    rng = random.Random(4)
    tokens = [b"".join(int(50_000 * rng.random() ** 8).to_bytes(2, "little") for _ in range(512)) for _ in range(500)]
    stored = store(spark.createDataFrame([(bytearray(t),) for t in tokens], "tokens binary").coalesce(1), "packed")
    files = [name.removeprefix("file://") for name in stored.inputFiles()]
    assert stored.count() == 500 and sum(map(os.path.getsize, files)) < 0.8 * 500 * 1024


def test_training_order_of_token_ids(spark, tmp_path):
    ids = {1: list(range(0, 50_000, 37)), 2: [0, 10, 49_999], 3: [], 4: None}
    spark.createDataFrame(list(ids.items()), "doc_id int, token_ids array<int>").write.parquet(str(tmp_path / "ids"))
    layout = training_order.ShardLayout(64, 20, token_bytes=2)
    places = training_order.write_in_training_order(spark.read.parquet(str(tmp_path / "ids")), str(tmp_path / "shards"), 3, layout,
                                                    text="token_ids").collect()
    shards = [open(f, "rb").read() for f in sorted(glob.glob(str(tmp_path / "shards/part-*")))]
    found = {i: [] for i in ids}
    for r in sorted(places, key=lambda r: (r.doc_id, r.part)):
        found[r.doc_id] += memoryview(shards[r.shard][r.position:r.position + 2 * r.n_tokens]).cast("H").tolist()
    assert found == {i: tokens or [] for i, tokens in ids.items()}


def test_url_filter(spark):
    urls = ["http://www.casino-win.example/a", "http://cheap-pills.example/b?x", "http://blog.garden.example/c", "http://garden.example/d",
            "https://News.Garden.example/en/1#top", "no url", None, "http://bestcasinopills.example/", "http://garden.example"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    model = url_filter.train_url_model(pages.where("page_id != 7"))
    assert model.split("bestcasinopills") == ["best", "casino", "pills"] and model.split("") == []
    rules = [url_filter.SiteRule("garden.example/", "allow"), url_filter.SiteRule("news.garden.example/en/", "block")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules, model).collect()}
    assert [found[i].verdict for i in range(9)] == ["block", "block", "allow", "allow", "block", "allow", "allow", "block", "allow"]
    assert (found[4].host, found[4].path, found[4].rule) == ("news.garden.example", "/en/1", "news.garden.example/en/")
    assert found[8].rule is None and (found[5].host, found[6].path) == ("", "")


def test_rare_url_words_count_beside_many_numbers(spark):
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://garden.example/"), "id").alias("url"))
    rare = [(-1, "http://casino.zebra.example/"), (-2, "http://poker.zebra.example/"), (-3, "http://zebra.example/")]
    model = url_filter.train_url_model(pages.union(spark.createDataFrame(rare, "page_id long, url string")))
    odds = {r.word: r.odds for r in model.words.collect()}
    assert min(odds["zebra"], odds["poker"]) > 0 > odds["garden"] and not any(word.isdigit() for word in odds)


def test_language_spans_and_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.xxhash64("doc_id") % 3 == 0
    model = language_id.train_language_model(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language_id.language_column(F.col("text"), model)["lang"].alias("found"))
    assert found.agg(F.avg((F.col("lang") == F.col("found")).cast("int"))).first()[0] > 0.97
    mixed = "the thing that was and of the other and les eaux de la une elle pour que mentre"
    assert [(lang, mixed[a:b][:3]) for lang, a, b in model.spans(mixed)] == [("en", "the"), ("fr", "les")]
    assert model.spans("12 ... ") == [] and model.label_words([]) == []
    odd = spark.createDataFrame([(None,), ("",), ("42!",), ("漢字",)], "text string")
    assert [r[0].lang for r in odd.select(language_id.language_column(F.col("text"), model)).collect()][:3] == ["und"] * 3


def test_wrappers_find_the_article(spark):
    page = ("<html><head><title>t</title></head><body><header>Site</header><div class='menu'><a href=x>Home</a></div>{}"
            "<div id=comments><p>Nice!</p></div><script>if (a</b>1) x</script><footer>f</footer></body></html>")
    texts = ["<article><h1>A &amp; B</h1><p>one <b>two</b>three<p>four<br>five</article>", "<article><p>x</p></article>", "", None]
    rows = [(i, "h" if i < 3 else None, None if t is None else page.format(t), "-") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id int, host string, html string, text string")
    found = {r.page_id: r.text for r in wrappers.extract_main_text(pages, wrappers.learn_wrappers(pages)).collect()}
    assert found == {0: "A & B\none twothree\nfour five", 1: "x", 2: "", 3: ""}
    plain = wrappers.page_wrapper("<div><h2>a</h2><p>b</p><h2>c</h2><p>d</p></div>")
    assert plain[0][3][0][:2] == ["()", True] and wrappers.page_wrapper(None) == []


def texts_of(*pages):
    """The texts that the wrapper of all the pages finds in each."""
    slots = [set(paths) for paths in wrappers.text_slots(reduce(wrappers.align, map(wrappers.page_wrapper, pages)))]
    return [wrappers.main_text(page, *slots) for page in pages]


def test_text_of_a_single_page_is_no_template():
    one = "<body><h1>Title</h1><div><p>Only paragraph</p></div></body>"
    assert texts_of(one) == ["Title\nOnly paragraph"] and texts_of(one, one, one) == ["Title\nOnly paragraph"] * 3
    site = "<body><h4>Our site</h4><div><p>{}</p>{}</div></body>"
    pages = [site.format("a", ""), site.format("b", "<blockquote>A quote</blockquote>"), site.format("c", "")]
    assert texts_of(*pages, pages[1]) == ["a", "b\nA quote", "c", "b\nA quote"]


def test_menus_are_known_by_repeating_on_the_pages_of_a_host():
    site = ("<body><div><a>Home</a><a>News</a><a>About</a></div><div><h1>{0}</h1><p>{0} one</p><p>{0} two <a>x</a> and <a>y</a></p></div>"
            "<div><span><a>Imprint</a></span> | <span><a>Terms</a></span></div></body>")
    assert texts_of(*map(site.format, "ABC")) == [f"{x}\n{x} one\n{x} two x and y" for x in "ABC"]
    shared = ("<article><h1>{0}</h1><p>{0} one <a>x</a> or <a>y</a></p><div><a>Share</a> | <a>Print</a></div>"
              "<ul><li><a>{0}1</a></li><li><a>{0}2</a></li></ul></article>")
    assert texts_of(*map(shared.format, "ABC")) == [f"{x}\n{x} one x or y\n{x}1\n{x}2" for x in "ABC"]
    assert texts_of(shared.format("A")) == ["A\nA one x or y\nShare | Print\nA1\nA2"]


def test_wrappers_of_many_parts_and_of_none(spark):
    rows = [(i, "h", f"<div><a>Home</a><a>News</a></div><div><p>text {i}</p></div>") for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, host string, html string").repartition(20)
    found = wrappers.extract_main_text(pages, wrappers.learn_wrappers(pages, fan_in=3)).collect()
    assert {r.page_id: r.text for r in found} == {i: f"text {i}" for i in range(40)}
    none = pages.limit(0)
    assert wrappers.extract_main_text(none, wrappers.learn_wrappers(none)).count() == 0


def test_layout_classes_do_not_hide_the_article():
    comments = "<div id=comments>Say<article class=comment-body>Nice!</article></div>"
    for page in ("<div class='content-sidebar-wrap'>Menu<main><p>Text</p></main><div class=sidebar>Links</div></div>",
                 "<main class='has-sidebar'><p>Text</p>{}</main>", "<form id=f><div><article><p>Text</p></article>{}</div></form>",
                 "<main><div class='with-menu'><article>Text</article></div></main>"):
        assert texts_of("<body>" + page.format(comments) + comments + "</body>") == ["Text"]


def test_licence_notices(spark, docs, nothing):
    texts = ["Hello\nThis file is licensed under the Apache License, Version 2.0. Enjoy", "Licensed under the Foo Terms, Edition 7.",
             "Licensed under CC BY-SA 4.0.", "The licence of the poet", None]
    model = licences.train_licence_model(docs)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_licences(rows, model).collect()}
    assert found == {(0, 1, "apache"), (2, 0, "cc-by-sa")}
    assert licences.find_licences(nothing, model).count() == 0


def test_licence_model_learns_from_all_documents(spark, monkeypatch):
    """Made-up documents of one line, more than a few thousand."""
    learned = []
    monkeypatch.setattr(licences, "store", lambda df, name: learned.append(store(df, name)) or learned[-1])
    licences.train_licence_model(spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("stone number "), "id").alias("text")))
    assert learned[0].count() == 5000


WRAPPED_NOTICES = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 */

A line of code
# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:
Licensed under CC BY 4.0.
Licensed under CC BY 4.0.
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def test_wrapped_licence_notices(spark, docs):
    rows = spark.createDataFrame([(1, WRAPPED_NOTICES), (1, WRAPPED_NOTICES), (2, "Permission is hereby\n\ngranted, free of charge")],
                                 "doc_id int, text string")
    found = licences.find_licences(rows, licences.train_licence_model(docs)).collect()
    want = [(1, "mit"), (8, "bsd"), (11, "cc-by"), (12, "cc-by"), (13, "gpl")]
    assert sorted((r.paragraph, r.family) for r in found) == sorted(want * 2) and {r.doc_id for r in found} == {1}


#: Notices that are not in the list, by the family that they name; other licences have none.
OTHER_NOTICES = {
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
    "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or any later version.": "agpl",
    "Licensed under the GNU General Public License, version 2.": "gpl",
    "Licensed under CC BY-NC-SA 3.0.": "cc-by-nc-sa",
    "This text is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
    "Licensed under the Foo License, Version 2.0.": None,
    "This work is licensed under the GNU Free Documentation License, version 3.": None,
    "Released under the ISC License.": None,
}


def test_licences_with_similar_notices(spark, docs):
    rows = spark.createDataFrame(list(enumerate(OTHER_NOTICES)), "doc_id int, text string")
    found = {r.doc_id: r.family for r in licences.find_licences(rows, licences.train_licence_model(docs)).collect()}
    assert found == {i: family for i, family in enumerate(OTHER_NOTICES.values()) if family}


def test_nothing_to_learn_a_language_from(spark, nothing):
    model = language_id.train_language_model(nothing.withColumn("lang", F.lit("en")))
    texts = spark.createDataFrame([("river",), (None,)], "text string")
    assert [tuple(r[0]) for r in texts.select(language_id.language_column(F.col("text"), model)).collect()] == [("und", 0.0)] * 2
    assert nothing.select(language_id.language_column(F.col("text"), model)).collect() == []


def plain_overlap(text, items, window):
    """Compare every window of every item with every place of the text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, ids = set(), set()
    for item_id, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


def test_benchmark_overlap_against_all_windows(spark):
    rng = random.Random(9)
    letters = [" ".join(rng.choices(["a", "B", "c,", "é", "2"], k=rng.randint(0, 25))) for _ in range(120)]
    items = [(i, t) for i, t in enumerate(letters[:20])] + [(20, None), (21, "a"), (21, "c é")]
    docs = list(enumerate([*letters[20:], None]))
    found = winnowing.benchmark_overlap(spark.createDataFrame(docs, "doc_id int, text string"),
                                        spark.createDataFrame(items, "item_id int, text string"), window=5)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == {i: plain_overlap(t, items, 5) for i, t in docs}


def test_short_item_adds_only_its_own_candidates():
    long, short = winnowing.words_of(prose(5, 40)), winnowing.words_of("river1")
    assert len(winnowing.winnow(short, 1)) == 1 and not set(winnowing.winnow(long, 13)) & set(winnowing.winnow(long, 1))
