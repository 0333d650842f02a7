"""Decontamination, mixing, licenses, token counts, page text and vector search on made-up rows."""

import math
import os
import random
from re import _constants, _parser

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.attribution import _encode, _tokenizer, count_sections, paragraphs, section_tokens
from rivulet.llm.decontamination import benchmark_matches, drop_contaminated
from rivulet.llm.licenses import WORD, detect_licenses, rules, scan
from rivulet.llm.mixing import _invert, mix_sources
from rivulet.llm.onebit import nearest
from rivulet.llm.wrappers import _wrap, extract_main_text, main_text, parse
from rivulet.llm.jaccard import drop_near_duplicates

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(choose, size):
    return " ".join(f"{choose.choice('bdfgklmnprst')}{choose.choice('aeiou')}{choose.choice('lmnrst')}{choose.randrange(90)}" for _ in range(size))


def test_decontamination_drops_quoted_items_only(spark):
    choose = random.Random(5)
    items = [prose(choose, n) for n in (12, 25, 40, 55)]
    changed = items[3].split()
    changed[20] = "otherword"
    rows = [(i, prose(choose, 80)) for i in range(20)]
    rows += [(100, f"{prose(choose, 9)}. {items[0].upper()}! {prose(choose, 50)}"), (101, items[1]), (102, prose(choose, 3) + " " + " ".join(changed))]
    rows += [(103, " ".join(items[2].split()[:15]) + " " + prose(choose, 40)), (104, None), (105, ""), (101, items[1]), (None, items[2])]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id long, text string, n int, item_id string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (0, items[0])], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [*range(20), 103, 104, 105]
    first = {row["item_id"]: row["first_word"] for row in benchmark_matches(docs, benchmark).collect()}
    assert first == {0: 9, 1: 0, 2: 0, 3: 3}


def test_decontamination_finds_passages_with_distant_fingerprints(spark):
    items, docs = [], []
    for seed in (179, 602, 851):  # with these seeds the fingerprints of item and passage differ in 17 or 18 bits
        choose = random.Random(seed)
        item = prose(choose, 59)
        items.append((seed, item))
        docs.append((seed, " ".join(item.split()[:53]) + " " + prose(choose, 6)))
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row["item_id"], round(row["similarity"], 3)) for row in found.collect()) == [(179, 0.803), (602, 0.803), (851, 0.803)]


def test_one_row_of_near_duplicates_stays(spark):
    choose = random.Random(6)
    text = prose(choose, 200)
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (9, prose(choose, 50)), (None, text), (11, None), (12, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, key string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 9, 11, 12]


def test_poisson_inversion():
    chance = np.random.default_rng(0).random(2000)
    for rate in (0.01, 0.7, 5.0, 300.0):
        steps = np.cumsum([math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(1000)])
        assert (np.abs(_invert(rate, chance) - np.searchsorted(steps, chance)) <= 0).all()


def test_mixture_has_the_target_weights(spark):
    rows = [(i, "x" * 100, "large" if i % 10 else None) for i in range(20_000)] + [(1, None, "large"), (2, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    size = dict(mix_sources(docs, {"large": 1, None: 1}).groupBy("source").agg(F.sum(F.length("text"))).collect())
    assert abs(size[None] / 1e6 - 1) < 0.05 and abs(size["large"] / 1e6 - 1) < 0.05


def test_license_rules(spark):
    text = "Licensed under the Apache License, Version 2.0, or under the MIT license. SPDX-License-Identifier: GPL-3.0"
    words, base, found = scan(text)
    assert words == 19 and [(x.label, x.first) for x in base] == [("apache-2", 3), ("mit", 9)]
    assert {"apache-2", "mit", "gpl-3"} == {x.label for x in found}
    assert len(rules()) > 300
    docs = spark.createDataFrame([(1, text), (None, None), (3, "")], "doc_id long, text string")
    assert sorted(row["n_words"] for row in detect_licenses(docs).collect()) == [0, 0, 19]


def example(parts, choose):
    """A text that a parsed regular expression matches."""
    text = ""
    for kind, value in parts:
        if kind is _constants.LITERAL:
            text += chr(value)
        elif kind is _constants.IN:
            text += chr(choose.choice(value)[1]) if value[0][0] is _constants.LITERAL else "x"
        elif kind is _constants.BRANCH:
            text += example(choose.choice(value[1]), choose)
        elif kind is _constants.SUBPATTERN:
            text += example(value[3], choose)
        elif kind is _constants.MAX_REPEAT:
            text += "".join(example(value[2], choose) for _ in range(choose.randint(value[0], min(value[1], value[0] + 2))))
        else:
            assert kind is _constants.ASSERT, kind
    return text


def test_keywords_stop_no_license_rule():
    choose = random.Random(7)
    for rule in rules():
        for _ in range(20):
            text = example(_parser.parse(rule.pattern.pattern), choose)
            words, _, found = scan(text)
            assert any(x.first == 0 and x.last == words - 1 for x in found), (rule.label, text)


def test_licenses_in_short_forms():
    texts = {
        "released under MIT": "mit", "distributed under the BSD": "bsd", "available under ISC": "isc", "beer ware license": "beerware",
        "GPLv3": "gpl-3", "LGPLv2.1+": "lgpl-2.1", "Apache2": "apache-2", "GPL version 2": "gpl-2", "GPL v 3": "gpl-3",
    }
    assert {text: ",".join(x.label for x in scan(f"It is {text}, as ever.")[2]) for text in texts} == texts


def test_overlapping_licenses_equal_comparing_all_detections():
    choose = random.Random(8)
    parts = ["MIT", "license", "licensed under the", "Apache", "version 2", "GPL", "2.0", "or", "CC BY NC", "SA", "4.0", "BSD", "3 clause"]
    for _ in range(300):
        text = " ".join(choose.choice(parts) for _ in range(40))
        line, kept = f" {' '.join(WORD.findall(text.lower()))} ", []
        for number, rule in enumerate(rules()):
            for match in rule.pattern.finditer(line):
                first = line[: match.start()].count(" ") - 1
                last = first + match.group().count(" ")
                if not any(a <= first and last <= b for _, a, b, _ in kept):
                    kept.append((rule.label, first, last, number))
        assert sorted(kept) == sorted(x for x in scan(text)[2] if x.rule >= 0)


def test_a_text_with_very_many_licenses():
    words, base, found = scan("under the MIT license, GPL 3 " * 100_000)
    assert (words, len(base), len(found)) == (600_000, 100_000, 300_000)


def test_long_runs_of_blanks_keep_their_tokens(spark):
    for text in ("a" + " " * 5000 + "b", "\n" * 3000, " " * 2000 + "\n x", " x" + "\t" * 1500 + " " * 1500 + "'s 12", "a" + " " * 1000):
        assert _encode(text, RANKS) == _tokenizer(RANKS)[0].encode_ordinary(text)
    rows = section_tokens(spark.createDataFrame([(1, "a\n" + " " * 1_000_000 + "b")], "doc_id long, text string"), RANKS).collect()
    assert [(row["section"], row["n_chars"]) for row in rows] == [("title", 2), ("body", 1_000_001)]


def test_section_tokens_sum_to_the_document(spark):
    text = "Ein Titel\n\nñandú 漢字 text\nlast   line"
    found = count_sections(text, RANKS, paragraphs)
    assert sum(row[3] for row in found) == found[0][4]
    assert [text[a : a + n] for _, a, n, _, _ in found] == text.splitlines(keepends=True)
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "same id")], "doc_id long, text string")
    rows = section_tokens(docs, RANKS).collect()
    assert sorted((row["doc_id"], row["section"] or "") for row in rows) == [(1, "body"), (1, "title"), (2, ""), (3, ""), (3, "title")]


def test_main_text(spark):
    page = "<nav>menu</nav><div class='ad'>ad</div><article><h1>T{0} &amp;c</h1><p><b>one\n {0}<br><p>two</article><footer>f</footer>"
    assert main_text(page.format(1)) == "T1 &c\none 1\ntwo"
    plain = "<div class=top>Shop of the year</div><div class=text><p>Story {0}</p></div><div class=comments>hi</div>"
    rows = [(i, f"http://a.example/{i}", plain.format(i)) for i in range(8)] + [(8, None, page.format(8)), (9, "http://a.example/", None)]
    found = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Story {i}" for i in range(8)}, 8: "T8 &c\none 8\ntwo", 9: ""}


def test_only_the_constant_one_of_like_runs_is_template(spark):
    listed = "<h1>T{0}</h1><p>one {0}</p><p>two {0}</p><ul><li>item {0}</ul><p>Thanks for reading.</p>"
    headed = "<h2>first {0}</h2><p>one {0}</p><h2>second {0}</h2><figure>f {0}</figure><h2>Read on</h2>"
    short = "<h1>T{0}</h1><p>only {0}</p>"
    layouts = {"a": [listed] * 6, "b": [headed] * 6, "c": [listed] * 5 + [short]}
    rows = [(f"{host}{i}", f"http://{host}.example/{i}", page.format(i)) for host, pages in layouts.items() for i, page in enumerate(pages)]
    found = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert found["a3"] == found["c3"] == "T3\none 3\ntwo 3\nitem 3"
    assert found["b3"] == "first 3\none 3\nsecond 3\nf 3"
    assert found["c5"] == "T5\nonly 5"


def test_only_whole_class_names_drop_elements():
    named = "<article><h1>T</h1><div class='market-share'>a</div><p class='notice-of-award'>b</p><h2 id='related-work'>c</h2></article>"
    assert main_text(named) == "T\na\nb\nc"
    aside = "<div class='site-footer'>f</div><div class='adSlot3'>a</div><div id='cookie_notice'>n</div><div role='navigation'>m</div><p>text</p>"
    assert main_text(aside) == "text"
    assert main_text("<article><p>story</p></article><article class='comment'>me too</article>") == "story"
    assert main_text("<p>a <span class='ad'>x <span>y</span> z</span>b</p><span class='ad'><div><i>x</i> y<p>z</div></span><p>c</p>") == "a b\nc"


def test_the_longest_region_is_the_main_text():
    story = "<div class='story'><p>" + "long story " * 30 + "</p></div>"
    assert main_text(story + "<article class='teaser'>Read this too</article>") == ("long story " * 30).strip()
    posts = "<article class='post post-1'>one one</article><article class='teaser'>two</article><article class='post post-2'>three</article>"
    assert main_text(posts) == "one one\nthree"


def test_deeply_nested_pages_keep_their_text_in_order():
    depth = 20_000
    page = "".join(f"<div>{n} <b>x</b>" for n in range(depth)) + "".join(f"</div>after {n}" for n in range(3)) + "</div>" * depth
    lines = main_text(page, _wrap(parse(page))).split("\n")
    assert lines == [*(f"{n} x" for n in range(depth)), "after 0", "after 1", "after 2"]


def test_wrapper_finds_the_template_without_telling_names(spark):
    page = (
        "<div class=a><h2>The Daily Shop</h2><p>Open from nine to five</p></div><div class='b post-{0}'><h1>Title {0}</h1>"
        "<h2>Introduction</h2><p>Story {0}</p></div><div class=c>All prices in crowns</div>"
    )
    rows = [(i, f"http://{host}.example/{i}", page.format(i)) for i, host in enumerate("aaaaaabb")]
    found = {row["page_id"]: row["text"] for row in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nIntroduction\nStory {i}" for i in range(8)}


def test_nearest_equals_brute_force(spark):
    x = np.random.default_rng(4).normal(size=(600, 24)).astype(np.float32)
    x[50:60] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (720, [0.0] * 24), (740, [float("nan")] * 24), (None, x[0].tolist())]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("id") % 20 == 0, k=5)
    got = {(row["query_id"], row["rank"]): row["vec_id"] for row in found.collect()}
    want = {}
    for query in range(0, 600, 20):
        scores = (x.astype(float) * x[query].astype(float)).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        want |= {(query, rank): i for rank, i in enumerate(order, 1)}
    assert sum(got.get(place) == i for place, i in want.items()) >= 0.98 * len(want)
    assert len(got) == len(want)
