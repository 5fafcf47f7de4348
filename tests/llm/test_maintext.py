"""Page texts by the template of their site, on small sites made up for the test."""

import pytest
from pyspark.sql import functions as F

from vitalwatch.llm import maintext

SCHEMA = "page_id long, url string, html string"


def own_text(i):
    return [f"Heading {i}", *(f"Paragraph {k} of page {i}." for k in range(1 + i % 4))]


def page(i, article="article"):
    """A page with a notice whose class name says nothing, after a varying number of paragraphs."""
    heading, *paragraphs = own_text(i)
    body = [f"<p>{text}</p>" for text in paragraphs]
    body.insert(i % len(body), '<div class="zq"><b>Read</b> our offers<p>Terms apply</div>' if i % 5 else "")
    return f'<html><body><div class="top">The Daily Page</div><{article} class="post-{i}"><h1>{heading}</h1>{"".join(body)}</{article}><div class="end">All rights reserved</div></body></html>'


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize("slice_", [10_000, 7])
def test_fixed_texts_of_a_site_are_left_out(spark, monkeypatch, article, slice_):
    monkeypatch.setattr(maintext, "SLICE", slice_)
    rows = spark.createDataFrame([(i, f"http://a.org/{i}", page(i, article)) for i in range(40)], SCHEMA)
    found = {r.page_id: r.text for r in maintext.extracted(rows).collect()}
    assert found == {i: "\n".join(own_text(i)) for i in range(40)}


def test_copied_and_shared_article_text_stays(spark):
    """Copies of a page count once, and a passage on many pages isn't template without markup of its own."""
    html = [f"<html><body><article><h1>Title {i}</h1><p>{'Shared passage.' if i % 3 else 'Another.'}</p><p>Own {i}</p></article></body></html>" for i in range(12)]
    copied = "<html><body><article><h1>Copy</h1><figure>Picture</figure><p>Same text</p></article></body></html>"
    rows = spark.createDataFrame([(i, "http://a.org/", h) for i, h in enumerate(html + [copied] * 40)], SCHEMA)
    found = {r.page_id: r.text for r in maintext.extracted(rows).collect()}
    assert found[1] == "Title 1\nShared passage.\nOwn 1"
    assert {found[i] for i in range(12, 52)} == {"Copy\nPicture\nSame text"}


def test_odd_pages_and_an_empty_table(spark):
    rows = [(1, None, None), (1, None, None), (None, "http://a.org", ""), (2, "no address", "<p>Text &amp; more")]
    found = maintext.extracted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.text for r in found) == ["", "", "", "Text & more"]
    assert maintext.extracted(spark.createDataFrame([], SCHEMA)).count() == 0


def test_classes_nest_by_their_elements(spark):
    rows = spark.createDataFrame([("a.org", page(i)) for i in range(40)], "host string, html string")
    orders = maintext.token_orders(rows)
    found = maintext.templates(orders, orders.groupBy("host").agg(F.count("*").alias("all_pages"))).collect()
    text = {r.token: r for r in found if r.token & 3 == maintext.TEXT}
    top = text[maintext.token(maintext.TEXT, "/html/body/div.top", "The Daily Page")]
    notice = text[maintext.token(maintext.TEXT, "/html/body/article/div.zq", "Read our offers")]
    assert top.parent == 0
    assert notice.parent == top["class"] != notice["class"]
