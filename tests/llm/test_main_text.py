"""Main text of web pages. All pages here are made up for the tests."""

import time

import pytest

from datalathe.llm.main_text import extract_main_text, main_text

LONG = "A paragraph with commas, clauses, and enough words to look like the body of an article, not like a menu."
MENU = "<nav><a href=/>Home</a></nav>"


@pytest.mark.parametrize(("html", "text"), [
    (None, ""),
    ("", ""),
    (" \n\t ", ""),
    ("plain text", "plain text"),
    (f"<p>{LONG}", LONG),
    # Menus, headers, adverts, forms, comments and scripts go, whatever they say.
    (f"<header><p>{LONG} top</p></header>{MENU}<article><h1>Title</h1><p>{LONG}</p></article>"
     f"<div class='site-ads'>{LONG} ad</div><section id=comments><article class=comment><p>{LONG} reply</p></article></section>"
     f"<aside>{LONG} side</aside><form><p>{LONG} form</p></form><footer>{LONG} end</footer><script>var p = '<p>x</p>'</script>",
     f"Title\n{LONG}"),
    # An article's own header stays, a notice inside it goes.
    (f"<article><header><h1>Title</h1></header><div class=cookie-notice>Cookies</div><p>{LONG}</p></article>", f"Title\n{LONG}"),
    # Without an article element, sections of one text stay together, with the heading beside them.
    (f"{MENU}<div id=page><h1>Title</h1><div class=text><p>{LONG}</p><p>{LONG}</p></div></div><div class=links>"
     + "<a href=x>Other, page</a> " * 9 + "</div>", f"Title\n{LONG}\n{LONG}"),
    (f"<div><section><p>{LONG}</p></section><section><p>{LONG}</p></section></div>", f"{LONG}\n{LONG}"),
    # A form around the whole page is its frame.
    (f"<form action=/>{MENU}<main><p>{LONG}</p><button>Send</button></main></form>", LONG),
    # References, white space, inline tags, unclosed and stray tags.
    ("<article><p>a&amp;b &lt;i&gt; &#233;&nbsp; x<b>y</b>\n z<br>w<p>open <i>end</span></div></article>", "a&b <i> é xy z w\nopen end"),
    ("<article><ul><li>one<li>two</ul><table><tr><td>three<td>four</table></article>", "one\ntwo\nthree\nfour"),
    ("<article><!-- <p>no</p> --><p title='a > b'>1 < 2</p><p hidden>no</p><p style='display: none'>no</p><svg/>yes</article>", "1 < 2\nyes"),
    ("<article><p>kept</p><script>never closed <p>no</p>", "kept"),
    ("<nav><a href=x>only</a></nav><div><a href=y>links</a></div>", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_time_grows_with_the_page():
    for part in ("<p>words, more words ", "<div>", "<div><p>a</div>", "<a href=\"", "<button>", "</div>", "<", "<!--", "<li>x", "&amp;"):
        started = time.process_time()
        main_text(part * 50_000)
        assert time.process_time() - started < 10, part


def test_extract_keeps_every_row(spark):
    rows = [(1, "u", f"<p>{LONG}", "x"), (1, "u", f"<p>{LONG}", "x"), (None, None, None, None), (2**60, "v", "<p>é😀</p>", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "u", LONG, len(LONG))] * 2 + [(None, None, "", 0), (2**60, "v", "é😀", 2)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
