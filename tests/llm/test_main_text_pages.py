"""Awkward pages: quotes in attributes, teasers, forms, comments, and markup that never ends."""

import time

import pytest
from meterstream.llm import main_text


def text_of(page):
    return "\n".join(main_text.blocks(main_text.parse(page), set(), {}))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one <a href=/x title=it's>link</a> two</p><p>three it's four</p>", "one link two\nthree it's four"),
        ("<p>a <a title='x > y' href=\"/b\">b</a></p>", "a b"),
        ("<aside class='sidebar'><article>teaser</article></aside><article>story</article>", "story"),
        ("<nav><article>teaser</article></nav><main>story</main>", "story"),
        ("<aside><article>the only story</article></aside>", "the only story"),
        ("<article>story that is long enough <form><input>Your mail <button>Go</button> now</form></article>", "story that is long enough"),
        ("<form><div>A whole page in a form, without an article</div></form>", "A whole page in a form, without an article"),
        ("<article>story</article><section id='comments'><article id=c1>first!</article></section>", "story"),
        ("<p data-id=menu>kept</p><p id=menu>gone</p>", "kept"),
        ("1 < 2 and <b>3 > 2</b>", "1 < 2 and 3 > 2"),
    ],
)
def test_pages(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("part", ['<a "', "<div>", "<a b='", "<!", "</p", "<li><b>", "<form>", "<article>"])
def test_long_pages_take_time_in_proportion(part):
    started = time.perf_counter()
    text_of("start " + part * (300_000 // len(part)))
    assert time.perf_counter() - started < 8


def test_clashing_and_odd_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org", "<p>x</p>", "old", "html")], ["page_id", "url", "html", "text", "content-type"])
    got = main_text.extract_main_text(pages)
    assert got.columns == ["page_id", "url", "content-type", "text"]
    assert [tuple(r) for r in got.collect()] == [(1, "http://a.org", "html", "x")]
