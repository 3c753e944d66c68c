"""Operators on pages, vectors and conversations. All contents are made up for the tests."""

import itertools
import math
import random
import time

import numpy as np
import pytest

from eventide.llm import pages, vectors
from eventide.llm.preferences import preference_records

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header class="site-header"><h1>My Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice"><p>We use cookies to make this site better. Please accept them all.</p></div>
<div class="post"><header><h2>Rain &amp; wind</h2></header><p>It rained   all&nbsp;day. Nobody <a href=x>went</a>
outside<br>today.<p>Short.<script>var t = "</p>";</script><ul><li>First thing<li>Second thing</ul><form><label>Mail</label></form></div>
<div class="comments"><p>I really liked this article a lot, thank you so much for it.</p></div>
<div class="sidebar"><p>Popular: a long story on something else that people read.</p></div>
<!-- <p>old</p> --><footer>&copy; 2020</footer></body></html>"""


def test_main_text_of_a_page():
    assert pages.main_text(PAGE) == ("Rain & wind\nIt rained all day. Nobody went outside today.\nShort.\n"
                                     "First thing\nSecond thing")


@pytest.mark.parametrize("start", [
    '<body style="overflow:hidden">', '<body class="overflow-hidden">', '<body style="visibility: hidden">', '<div class="overflow-hidden">',
    '<div style="overflow: hidden">', '<div class="content has-sidebar">', '<div class="wrapper with-sidebar">',
    '<article class="post category-advertising">', '<main class="layout sidebar">', '<div title="hidden" data-x="display:none">'])
def test_a_name_alone_does_not_discard_a_page(start):
    text = "It rained all day, and nobody went outside before the evening."
    assert pages.main_text(f"{start}<header><h2>Rain</h2></header><p>{text}</p>").endswith(text)


@pytest.mark.parametrize("start", [
    "<div hidden>", '<div class="a" hidden="">', "<p hidden=hidden>", '<div style="color:red; display : none">', "<div style='visibility:hidden'>",
    '<div class="sidebar-content">', '<div class="cookie-notice text-center">', '<div class="category-menu">', '<div id="main-nav">'])
def test_hidden_and_boilerplate_elements_are_left_out(start):
    assert pages.main_text(f"{start}We use cookies to make this site better, so please accept them all.") == ""


def test_an_article_about_advertising_keeps_its_title():
    page = '<article class="post category-advertising"><header><h2>Rain</h2></header><p>It rained all day.</p></article>'
    assert pages.main_text(page) == "Rain\nIt rained all day."


@pytest.mark.parametrize(("page", "text"), [
    ('<nav><a href="/">Home</a></nav><article><h1><a href="/rain">Rain in May</a></h1><p>It rained all day.</p>'
     '<ul><li><a href="/a">Clouds</a></li><li><a href="/b">Wind</a></li></ul></article>', "Rain in May\nIt rained all day.\nClouds\nWind"),
    ('<article><section id="search-algorithms"><h2 id="related-work">Related work</h2><p>Many have tried it.</p></section>'
     '<section id="comments"><p>First! I was here before you all.</p></section></article>', "Related work\nMany have tried it."),
    ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So x=2 holds."),
    ('<div class="menu"><a href="/">Home</a></div><div><p>We need these things for the trip tomorrow:</p><ul><li>Bread</li><li>Two apples</li></ul></div>',
     "We need these things for the trip tomorrow:\nBread\nTwo apples"),
    ("<body>Hello world</body>", "Hello world")])
def test_short_and_linked_parts_of_the_text_are_kept(page, text):
    assert pages.main_text(page) == text


def test_a_page_of_many_blocks_takes_seconds():
    pick = random.Random(7)
    odds = [pick.uniform(-2, 2) for _ in range(20_000)]
    edges = [(i - 1, i, 0.2) for i in range(1, len(odds))] + [(i - 3, i, 0.3) for i in range(3, len(odds))]
    start = time.process_time()
    pages.minimum_cut(odds, edges)
    assert time.process_time() - start < 20


def test_odd_pages(spark):
    sources = [None, "", "<", "<p", "plain words, no markup at all.", "<div a=\"" * 3000, "<" * 20_000, "<p>Some words here.</p>" * 3000]
    rows = spark.createDataFrame([(i, h, "own") for i, h in enumerate(sources)], "page_id long, html string, text string")
    found = [r.text for r in pages.extract_text(rows).orderBy("page_id").collect()]
    assert found[:3] == ["", "", ""] and found[4] == sources[4] and found[7].count("\n") == 2999
    assert pages.extract_text(rows.limit(0)).count() == 0


def test_minimum_cut_is_the_cheapest_labelling():
    pick = random.Random(2)
    for _ in range(40):
        odds = [pick.uniform(-2, 2) for _ in range(8)]
        edges = [(a, b, pick.uniform(0, 1)) for a, b in itertools.combinations(range(8), 2) if pick.random() < 0.4]

        def cost(labels, odds=odds, edges=edges):
            return (sum(max(0, o) * (not x) + max(0, -o) * x for o, x in zip(odds, labels, strict=True))
                    + sum(c for a, b, c in edges if labels[a] != labels[b]))
        best = min(cost(x) for x in itertools.product([False, True], repeat=8))
        assert cost(pages.minimum_cut(odds, edges)) == pytest.approx(best)


@pytest.mark.parametrize("block", [4096, 16])
def test_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "PER_CENTRE", 20)
    pick = np.random.default_rng(4)
    rows = []
    for _ in range(15):
        centre = pick.normal(size=12)
        rows += [(pick.integers(0, 2), (centre + pick.normal(size=12) * pick.choice([0.05, 0.25, 0.6])).tolist()) for _ in range(12)]
    rows += [rows[5]] * 6 + [(None, rows[0][1]), (0, None), (0, []), (0, [0.0] * 12), (0, [math.nan] * 12), (0, [None] * 12),
                             (0, [math.inf] + [1.0] * 11), (0, [1.0]), (0, [2.0]), (1, [1e300] * 12), (1, [1e-300] * 12)]
    table = spark.createDataFrame([(i, v, None if k is None else int(k), 1) for i, (k, v) in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label int, copies int")
    group, links = list(range(len(rows))), [0] * len(rows)
    for (i, (k, a)), (j, (m, b)) in itertools.combinations(enumerate(rows), 2):
        fine = all(v and None not in v and np.isfinite(v).all() and any(v) for v in (a, b)) and len(a) == len(b)
        if fine and k is not None and k == m:
            x, y = (np.array(v) / max(map(abs, v)) for v in (a, b))
            if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = vectors.near_duplicate_vectors(table).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id, r.kept) for r in found] == [(n, g, g == i) for i, (n, g) in enumerate(zip(links, group, strict=True))]
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_preference_records(spark):
    shared = [(0, "system", "Be brief."), (1, "user", "Hi?")]
    turns = [(1, True, *t) for t in [*shared, (2, "assistant", "Hello."), (3, "user", "Bye"), (4, "assistant", "Bye.")]]
    turns += [(1, False, *t) for t in [*shared, (2, "assistant", "No.")]] + [(1, True, *shared[0])]
    turns += [(2, c, 0, "user", "same") for c in (True, False)] + [(3, True, 0, None, None), (None, True, 0, "user", "x"), (4, None, 0, "user", "x")]
    found = {r.pair_id: r for r in preference_records(
        spark.createDataFrame(turns, "pair_id long, chosen boolean, turn int, role string, text string")).collect()}
    one = found[1]
    assert one.usable and one.shared_turns == 2
    assert one.prompt == "<|system|>\nBe brief.\n<|end|>\n<|user|>\nHi?\n<|end|>\n"
    assert [one.chosen[s.start:s.start + s.length] for s in one.chosen_mask] == ["Hello.\n<|end|>\n", "Bye.\n<|end|>\n"]
    assert [one.rejected[s.start:s.start + s.length] for s in one.rejected_mask] == ["No.\n<|end|>\n"]
    assert one.rejected == "<|assistant|>\nNo.\n<|end|>\n"
    assert set(found) == {1, 2, 3} and not found[2].usable and not found[3].usable
