"""Visible text of small made-up pages."""

from __future__ import annotations

import random
import re

import pytest

from corvid.llm.html_text import extract_text, visible_text

PAGES = {
    "<p>one\n two<p>three": "one two\n\nthree",
    "<h1>Head <b>line</b></h1>text<div>next</div>more": "Head line\n\ntext\nnext\nmore",
    "a<br>b<br><br>c": "a\nb\n\nc",
    "<ul><li>a<li>b<ol start=3><li>x<li>y</ol><li>c</ul>end": "- a\n- b\n  3. x\n  4. y\n- c\n\nend",
    "<table><tr><th>Name<th>N<tr><td>alpha<td>1<tr><td>b<td>22</table>": "Name   N\nalpha  1\nb      22",
    "<table><tr><td colspan=2>wide<td>z</tr><tr><td>a<td>b<td>c</table>": "wide     z\na     b  c",
    "<table><tr><td><table><tr><td>in</table><td>out</table>": "in  out",
    "<pre>a  b\n   c</pre>": "a  b\n   c",
    "x<span hidden>no</span><b style='color:red; display : none'>no</b><i style='display:inline'>y</i>": "xy",
    "<div style=\"visibility:hidden\">no<p>no</div>yes": "yes",
    "<head><title>no</title><style>p{}</style><body>yes<script>if (a</b) '</p>'</script>!": "yes!",
    "<title>no</title><meta charset=utf-8>yes": "yes",
    "5 < 6 &amp; 7&nbsp;&gt; &copy;<!-- no > no --> ok<!-->!": "5 < 6 & 7\xa0> © ok!",
    "<a title=it's href=\"a>b\">link</a> <img alt='no'>it's": "link it's",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "<p>a</i></p></div>b</table>c": "a\n\nbc",
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>": "a  b  c\n   d  e\nf",
    "<div style='visibility:hidden'>no<p style='visibility:visible'>yes<span>too</span></div>": "yestoo",
    "<p style='display:none;display:block'>a<p style='display:none!important;display:block'>b": "a",
    "<style>/* .b{} */ .x, p.y {display:none} #z{visibility:hidden} @media print{b{display:none}}</style><b class='w x'>no</b><p class=y>no<i class=y>a</i><i id=z>no</i><b>c</b>": "",
    "<style>.x{display:none} .x.y{display:inline}</style><i class=x>no</i><i class='y x'>a</i><i hidden style='display:inline'>b</i>": "ab",
    "<table><tr><td><p>one<p>two<ul><li>x<li>y</ul><td>side<tr><td>end<td>z</table>": "one  side\n\ntwo\n\n- x\n- y\nend  z",
    "<table><tr><td><pre>a  b\n c</pre></table>": "a  b\n c",
    "<ol><li>a<li value=5>b<li>c</ol>": "1. a\n5. b\n6. c",
    f"<table><tr><td>{'long text ' * 10}<td>b<tr><td>c<td>d</table>": f"{'long text ' * 5}long text  b\n{('long text ' * 4).strip()}\nc{' ' * 60}d",
    "": "", "   ": "", "plain": "plain", "<p": "",
}


@pytest.mark.parametrize("html", PAGES)
def test_rendering(html):
    assert visible_text(html) == PAGES[html]


def test_tag_soup_keeps_all_visible_words():
    rng = random.Random(11)
    tags = "p div ul li ol table tr td th b i span h1 pre br hr section dl dd dt select option caption tbody a".split()
    for _ in range(400):
        parts, words = [], []
        for i in range(40):
            parts.append(f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>")
            if rng.random() < 0.6:
                words.append(f"w{i}x")
                parts.append(f" {words[-1]} ")
        assert sorted(re.findall(r"w\d+x", visible_text("".join(parts)))) == sorted(words)


def test_deep_nesting_and_long_pages():
    assert visible_text("<div>" * 50_000 + "deep").strip() == "deep"
    assert len(visible_text("<table>" + "<tr><td>a<td>" + "b" * 5000 + "<td>c" * 20 + "<tr><td>x" * 3000)) < 50_000
    assert visible_text("<" * 100_000) == "<" * 100_000


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, "<p>a", 7), (1, "<p>a", 7), (2, None, 8)], "page_id long, html string, text int")
    rows = sorted(tuple(r) for r in extract_text(pages).select("page_id", "text").collect())
    assert rows == [(1, "a"), (1, "a"), (2, "")]
    assert extract_text(pages.where("false")).count() == 0
