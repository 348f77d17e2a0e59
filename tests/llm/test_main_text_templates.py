"""Passages that recur across a site, inside the main part of its pages."""

from meterstream.llm import main_text


def test_templates_inside_the_main_part_go(spark):
    def page(k):
        return f"<main><div><p>All rights reserved</p></div><article><p>Text {k}</p><p>A passage of every article</p></article><ul><li>More of this site</ul></main>"

    pages = spark.createDataFrame([(k, f"http://h.org/{k}", page(k)) for k in range(12)], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {k: f"Text {k}\nA passage of every article" for k in range(12)}
