import random

import pytest

from tidewater.llm import html_text

# Pages made up for the test.
MARKED = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div><!-- no <p>text -->
<main><article class="post nav-open"><header><h1>A &amp; B</h1></header><p><b>First   line<br>goes on.<p title="a > b">Second&nbsp;one &lt;tag&gt; 1 < 2</p>
<div class="ad">Buy</div><ul><li>One<li>Two</ul><form><p>Search</p></form><section id="comments"><article class="comment"><p>Nice!</p></article></section>
</article></main><aside>Side</aside><footer>&copy; Site</footer></body></html>"""


def page(lines):
    return "<html><body><div>" + "</div><div>".join(lines) + "</div></body></html>"


def test_marked_article():
    lines, marked = html_text.blocks(MARKED)
    assert marked
    assert lines == ["A & B", "First line goes on.", "Second one <tag> 1 < 2", "One", "Two"]


@pytest.mark.parametrize("text, want", [
    ("", []), ("plain words", ["plain words"]), ("<p>cut of <b", ["cut of <b"]), ("<p>a</p></div></p>b", ["a", "b"]), ("<script>never closed", []),
    ("<div><nav>x</div>y", ["y"]), ("<p>a<!-- open", ["a"]), ("<p class=ad>x<p>y", ["y"]), ("<table><tr><td>1<td>2<tr><td>3</table>", ["1", "2", "3"]),
])
def test_broken_markup(text, want):
    assert html_text.blocks(text)[0] == want


@pytest.mark.parametrize("seed", range(20))
def test_longest_common_subsequence(seed):
    rng = random.Random(seed)
    a, b = ([rng.randrange(6) for _ in range(rng.randrange(30))] for _ in range(2))
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    found = html_text.common_lines(a, b)
    assert len(found) == table[-1][-1] and found == sorted(set(found))
    rest = iter(b)
    assert all(any(a[i] == y for y in rest) for i in found)


def test_copies_are_passed_over(spark):
    # Articles made up for the test: many near copies and exact copies of one, between two others.
    article = lambda name: [" ".join(f"{name}{i}" for i in range(k, k + 50)) for k in (0, 50, 100, 150)]
    near = {i: [f"Posted on day {i}", *article("copy")] for i in range(10, 50)} | {i: ["Posted again", *article("copy")] for i in range(50, 60)}
    want = {1: article("one"), 99: article("two")} | near
    rows = [(i, f"http://a.example/{i:02d}", page(["Home", *lines, "All rights"])) for i, lines in want.items()]
    rows += [(100 + i, f"http://b.example/{i}", page([f"Day {i}", *article("alone")])) for i in range(2)]
    want |= {100 + i: [f"Day {i}", *article("alone")] for i in range(2)}
    got = html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text.split("\n\n") for row in got} == want


def test_marked_articles_are_compared_too(spark):
    # Pages made up for the test: a menu without a telling name and a common sentence in the article; each links to a source of its own.
    article = """<html><body><article><p>Story {0} begins.</p><p>All rights reserved.</p><p>See <a href="/x">the rules</a>.</p><p><a href="/s{0}">Source {0}</a></p>
        <div><a href="/back">Back</a> | <a href="/on">Next</a></div></article></body></html>"""
    rows = [(i, f"http://a.example/{i}", article.format(i)) for i in range(6)] + [(9, "http://alone.example/9", article.format(9))]
    got = {row.page_id: row.text for row in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Story {0} begins.\n\nAll rights reserved.\n\nSee the rules.\n\nSource {0}"
    assert got == {i: text.format(i) for i in range(6)} | {9: text.format(9) + "\n\nBack | Next"}


def test_template_lines_of_neighbours_go(spark):
    rows = [(i, f"http://{host}/{folder}/{i:03d}", page(["Home", "About us", f"Story {i} of {host}", "It ends.", f"All rights {folder}"]), "t")
            for i, (host, folder) in enumerate((h, f) for h in ("a.example", "b.example") for f in ("x", "y") for _ in range(12))]
    rows += [(900, "http://alone.example/", page(["Home", "Only page"]), "t"), (901, None, page(["Home", "No address"]), "t"), (902, "http://a.example/n", None, "t"),
             (903, "http://copy.example/1", page(["Same", "text"]), "t"), (904, "http://copy.example/2", page(["Same", "text"]), "t"), (905, "m", MARKED, "t"), (None, "http://a.example/x/1", page(["Home"]), "t")]
    got = {row.page_id: row for row in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert len(got) == len(rows)
    for i, url, _, _ in rows[:48]:
        assert got[i].text == f"Story {i} of {url.split('/')[2]}", url
    assert got[900].text == "Home\n\nOnly page" and got[901].text == "Home\n\nNo address" and (got[902].text, got[902].n_chars) == ("", 0)
    assert got[903].text == got[904].text == "Same\n\ntext" and got[905].text.startswith("A & B\n\nFirst") and got[None].text == "Home"
    assert html_text.extract_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
