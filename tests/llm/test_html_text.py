"""Main text of web pages. All pages are made up."""

import re

import pytest

from formlake.llm.html_text import align, extract_text, infer_wrappers, main_text, read_page, wrapper_of

SCHEMA = "page_id long, url string, html string, host string, wrapper string, text string"
MENU = "<header><nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav></header>"
PAGES = {
    "<html><head><title>No &lt;p&gt;</title><script>var t = '</p>';</script></head><body>" + MENU
    + "<article><h1>One &amp; all</h1><p>First <b>bo</b>ld\n line<br>goes  on<p>Second</p>"
      "<div class='comments'><p>Nice!</p><article><p>Nested reply</p></article></div></article><footer>&copy; me</footer></body></html>":
        "One & all\nFirst bold line goes on\nSecond",
    "<body>" + MENU + "<div class='ad top'>Buy!</div><article><h1>Two</h1><p>Text</p><form>Name <input></form><p>End": "Two\nText\nEnd",
    "<body class='no-sidebar'>" + MENU + "<div id=content><p>No article here</p><table><tr><td>a<td>b</table></div><aside>Look</aside>": "No article here\na\nb",
    "<nav>never closed<article><p>Still read</p></article>": "Still read",
    "<article></article><div>beside</div>": "",
    "plain text, 1 < 2": "plain text, 1 < 2",
    "<!-- <p>hidden</p> --><p title='a > b'>shown</p>": "shown",
    "": "",
    None: "",
}


@pytest.mark.parametrize("host", ["one.example", None])
def test_pages_of_one_host(spark, host):
    rows = [(i, host and f"http://{host}/{i}", p, "x", "y", "z") for i, p in enumerate(PAGES)]
    rows.append(rows[0])  # a page that stands twice
    got = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(rows) and {r.page_id: r.text for r in got} == dict(enumerate(PAGES.values()))
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeats_and_options_make_a_wrapper():
    short, long = (wrapper_of(read_page(p)[0]) for p in ("<ul><li>a</ul><p>x", "<ul><li>a<li>b</ul><div><p>y</div><p>x<p>z"))
    assert align(short, long) == (("", "ul", (("+", "#li", ()),)), ("?", "div", (("+", "#p", ()),)), ("+", "#p", ()))
    sections, parts = (wrapper_of(read_page(p)[0]) for p in ("<h2>a</h2><p>b" * 3, "<div><h2>a</div><div><p>b</div>"))
    assert sections == (("+", "", (("+", "#h2", ()), ("+", "#p", ()))),)
    assert parts == (("+", "div", (("*", "#h2", ()), ("*", "#p", ()))),)


def test_one_wrapper_per_host(spark):
    rows = [("a.example", f"<article><h1>{i}</h1>" + "<p>x</p>" * i + "</article>") for i in range(50)] + [("b.example", "<p>y")]
    got = {r.host: r.wrapper for r in infer_wrappers(spark.createDataFrame(rows, "host string, html string").repartition(5)).collect()}
    assert set(got) == {"a.example", "b.example"} and len(re.findall("#p", got["a.example"])) == 1


def test_long_page():
    page = "<article>" + "<p>word</p><div>more</div>" * 50_000 + "<script>" + "<" * 10_000
    assert main_text(page, None).count("\n") == 99_999
