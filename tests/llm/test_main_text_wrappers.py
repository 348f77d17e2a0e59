"""Articles inside elements that look like navigation or forms, and templates inside the main part."""

import pytest

from meterstream.llm import main_text


def text_of(page):
    return main_text.blocks(main_text.parse(page), set(), {})


@pytest.mark.parametrize(
    "wrapper",
    ["<div class='with-sidebar'>", "<div class='elementor-widget'>", "<form id=page>", "<div class='sidebar'>", "<aside>"],
)
def test_wrapped_articles_stay(wrapper):
    name = wrapper[1:].split()[0].strip(">")
    page = f"{wrapper}<nav>Menu</nav><main><article><h1>Title</h1><p>Text</article></main><div class=ad>Buy</div></{name}><div id=comments><article class=comment>Nice</article></div>"
    assert text_of(page) == ["Title", "Text"]


@pytest.mark.parametrize("wrapper", ["<div class='elementor-widget'>", "<form action=/>", "<div class='has-header no-comments'>"])
def test_wrapped_texts_without_an_article_element_stay(wrapper):
    assert text_of(f"{wrapper}<p>Text</p></div></form>") == ["Text"]
