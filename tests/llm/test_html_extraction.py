"""Main text of web pages. All pages here are made up for the tests."""

import pytest

from tabwright.llm.html_extraction import ContentModel, extract_text

PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<article><h1>Head &amp; line</h1><p>One <b>bold<br>word</b>,  and
 more.<p>Second &lt;p&gt;.</article><div class="comments"><p>Nice.</p></div><footer>&copy; Site</footer><script>"<p>"</script></body></html>"""


def test_article_without_its_surroundings():
    assert ContentModel().extract(PAGE) == "Head & line\nOne bold word, and more.\nSecond <p>."


LONG = "A longer sentence of a made-up story, with commas, that goes on for a while and ends here."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<html><head><title>No</title><meta charset=utf-8><p>{LONG}<p>Two.", f"{LONG}\nTwo."),
        (f"<head><style>p{{}}</style><article><p>{LONG}</article>", LONG),
        (f"<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> hold. {LONG}</p></article>", f"Let x=2 hold. {LONG}"),
        (f"<article><p>{LONG} <span class=ad>Buy <span>it</span> now</span> <b>More</b> text.</p></article>", f"{LONG} More text."),
        (f"<article><p>{LONG} <span class=ad>Buy now<p>{LONG}</article>", f"{LONG}\n{LONG}"),
        (f"<article><p>{LONG}</p><p>One <span class=name>two</span>three</p></article>", f"{LONG}\nOne twothree"),
    ],
    ids=["no body tag", "head left open", "formula", "advert within a line", "advert left open", "named part of a line"],
)
def test_text_of_valid_pages_stays(page, text):
    assert ContentModel().extract(page) == text


def test_rows_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, PAGE, "a"), (1, PAGE, "a"), (2, None, "b"), (3, "", None), (None, "<p", "c")], "page_id long, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "text"]
    assert sorted(len(r.text) for r in found.collect()) == [0, 0, 0, 48, 48]
    assert extract_text(pages.limit(0)).count() == 0
