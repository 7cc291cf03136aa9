import random
import re

import pytest

from hedgerow.llm.html_text import extract_text, render_html

CASES = {
    "<h1>Title</h1><p>a\n  b<p>c<br>d<div>e</div><div>f</div>": "Title\n\na b\n\nc\nd\n\ne\nf",
    "a<b>b</b> <i> c </i>d<br><br>e": "ab c d\n\ne",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>g": "* a\n* b\n  9. c\n     d\n  10. e\n\n* f\n\ng",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>q<p>r</blockquote>": "term\n  meaning\nnext\n\n  q\n\n  r",
    "<p>x<pre>\n  a   b\n\n c</pre>y": "x\n\n  a   b\n\n c\n\ny",
    "<table><caption>T<tr><th>Name<th>Qty<tr><td>Apple pie<td>3<tr><td>漢字<td>12</table>": (
        "T\nName      | Qty\nApple pie | 3\n漢字      | 12"
    ),
    "<table><td rowspan=2>a<td>b<br>bb<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>": (
        "a | b  | c\n  | bb\n  | d  | e\nf |    | g"
    ),
    "<table><tr><td><p>a<p>b<td>menu</tr>astray</table>": "astray\n\na\n\nb\n\nmenu",
    "<table><tr hidden><td>x<tr><td>a<td style='display:none'>x<td>b</table>": "a | b",
    '<head><title>t</title><style>p{}</style><script>"</p><p>"</script><p>a<!-- <p>x -->b': "ab",
    "<p hidden>x<p style='DISPLAY: none !important'>x<p>a<template><p>x</template><dialog>x</dialog>": "a",
    "<div style='visibility:hidden'>x<b style='visibility:visible'>a</b></div><input type=hidden value=x>": "a",
    "<details><summary>a</summary>x</details><details open><summary>b</summary>c</details>": "a\nb\nc",
    "<span style='display:block'>a</span><div style='display:inline'>b</div>c<svg/><input value=d>": "a\nbc d",
    "<b><p>a</b>b</p></div>c</body>d": "ab\n\ncd",
    "1 < 2 &amp;&lt;p&gt; &copy &#x1F600;&nbsp;<a title='>' href=x>a</a><p unfinished": "1 < 2 &<p> © 😀\u00a0a",
    "a<!-- unfinished <p>x": "a",
}


@pytest.mark.parametrize(("markup", "text"), CASES.items())
def test_rendered_text_matches_expected(markup, text):
    assert render_html(markup)[1] == text


@pytest.mark.parametrize(
    ("sheet", "body", "text"),
    [
        (
            ".ad, #pop, ASIDE {display: none}",
            "<p class='big ad'>x<p id=pop>x<aside>x</aside><p class=Ad>a",
            "a",
        ),
        (
            "#k{display:flex} p.c{display:none} .c{display:flex}",
            "<i class=c>a<p class=c>x<p class=c id=k>b",
            "a b",
        ),
        (
            ".c{display:none} .d{display:block} .e{display:none}",
            "<p class='d c'>a<p class='e d'>x",
            "a",
        ),
        (".c{display:none}", "<p class=c style='display:block'>a", "a"),
        (
            ".c{display:none !important; display:block}",
            "a<p class=c style='display:block'>x",
            "a",
        ),
        (
            ".c{visibility:hidden} b{visibility:visible}",
            "<table><td class=c>x<b>a</b></table>",
            "a",
        ),
        (
            "@import 'f'; .c{display:none} /* p{display:none} */ i{display:none",
            "<p class=c>x<p>a<i>x",
            "a",
        ),
        (
            "@media print {.c{display:none}} nav .d, p:empty {display:none}",
            "<p class=c>a<p class=d>b",
            "a b",
        ),
        (".c,.d{display:none} .on>.c{display:block}", "<p class=c>a<p class=d>x", "a"),
        (
            ".c{display:none} @media (min-width: 9px) {.c{display:flex}}",
            "<p class=c>a",
            "a",
        ),
        (
            "body{display:none} div{display:inline} }}",
            "<body><div>a</div><div>b</div>",
            "a b",
        ),
        (
            "",
            "<style media=print>p{display:none}</style><template><style>p{display:none}</style></template><p>a",
            "a",
        ),
    ],
)
def test_stylesheets_remove_only_unambiguously_hidden_text(sheet, body, text):
    for markup in (f"<style>{sheet}</style>{body}", f"{body}<style>{sheet}</style>"):
        assert render_html(markup)[1].split() == text.split()


def test_handles_large_stylesheets():
    sheet = (
        "".join(
            f".c{n},p.c{n}{{display:{('block', 'none')[n % 2]}}}" for n in range(20_000)
        )
        + "x" * 500_000
    )
    body = "".join(f"<p class=c{n}>{n}" for n in range(20_000))
    assert render_html(f"<style>{sheet}</style>{body}")[1].split() == list(
        map(str, range(0, 20_000, 2))
    )


def test_preserves_visible_words_in_malformed_html():
    rng = random.Random(1)
    tags = "a b br caption dd div form h1 li ol option p pre span table tbody td th tr ul".split()
    for size in range(600):
        sampled_tags = enumerate(rng.choices(tags, k=size))
        markup = "".join(
            rng.choice([f"<{tag}>", f"<{tag}>", f"</{tag}>", f" w{n} "])
            for n, tag in sampled_tags
        )
        assert sorted(re.findall(r"w\d+", render_html(markup)[1])) == sorted(
            re.findall(r"w\d+", markup)
        ), markup


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w",
        "<ul><li>w",
        "<table><td>w",
        "<b>w",
        "<p>w",
        "<a x='>'>w",
        "w&#" + "1" * 5000 + ";",
    ],
    ids=lambda unit: unit[:12],
)
def test_handles_deeply_nested_and_long_pages(unit):
    assert render_html(unit * 3000)[1].count("w") == 3000


def test_output_size_is_bounded_for_large_colspan_and_rowspan():
    markup = "<table>" + "<td colspan=999 rowspan=9999>w" * 2000 + "<tr><td>w" * 2000
    text = render_html(markup)[1]
    assert text.count("w") == 4000 and len(text) < 10 * len(markup)


def test_handles_edge_case_rows(spark):
    page = "<svg><title>icon</title></svg><title> A &amp;\nB </title><title>second</title><p>text"
    rows = [(1, page, 0), (1, page, 0), (2, "", None), (None, None, 0)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text long")
    actual = extract_text(pages).orderBy("page_id").select("title", "text").collect()
    assert list(map(tuple, actual)) == [
        (None, ""),
        ("A & B", "text"),
        ("A & B", "text"),
        (None, ""),
    ]
    assert extract_text(pages.limit(0)).collect() == []
