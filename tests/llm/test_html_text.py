"""Tests for main-text extraction from HTML. All pages are synthetic."""

import pytest

from cabinvoice.llm.html_text import extract_main_text, html_to_main_text
from tests.llm.corpus import generate_words
from tests.support import assert_rows_equal, create_df, rows

ONE, TWO, OTHER = (" ".join(generate_words(seed, 60)) for seed in (1, 2, 3))
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Section</a></li>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p><p>End.</p>"
ARTICLE_TEXT = f"Title {ONE} Short. {TWO} End."


@pytest.mark.parametrize(
    "page",
    [
        f"<title>Tab</title><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}</footer>",
        f"<div>{NAV_LINKS_HTML}</div><div><b>Buy</b> now</div><div>{ARTICLE_HTML}</div><div>Small print</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}Hello<td>{ARTICLE_HTML}<td>Weather: <i>fine</i></table>",
        f"<div class=cookie-bar>{OTHER}</div><div>{ARTICLE_HTML}</div><div id=userComments>{OTHER}</div>",
        f"<main><article>{ARTICLE_HTML}<aside>{OTHER}</aside><form>Name <input></form></article></main>",
        f"<article>{ARTICLE_HTML}<section class=comments><article>{OTHER}</article></section></article>",
        f"<body class=sidebar><div class='has-sidebar'>{ARTICLE_HTML}<p hidden>{OTHER}</div>",
        f"<form><nav>{NAV_LINKS_HTML}<main>{ARTICLE_HTML}",
        f"<script>end = '</p>{OTHER}'</script><style>p {{}}</style><!-- {OTHER} -->{ARTICLE_HTML}<a hr",
        f"<![odd]></div></p><div>{ARTICLE_HTML.replace('p>', 'div>')}</div>",
        f"<h1>Title</h1><div>{ARTICLE_HTML.removeprefix('<h1>Title</h1>')}</div><div>Back to top</div>",
        f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1></header>')}</article><div>{OTHER}</div>",
        f"<div class=content-sidebar-wrap><article>{ARTICLE_HTML}</article><div id=sidebar>{OTHER}</div>",
        f"<article class=comments-open>{ARTICLE_HTML}<div class=comments>{OTHER}</div></article>Imprint",
        f"<div class=related><article><h1>More</h1>{OTHER}</article></div><div>{ARTICLE_HTML}</div>",
    ],
    ids=range(15),
)
def test_extracts_article_across_layouts(page):
    assert html_to_main_text(page) == ARTICLE_TEXT


def test_handles_inline_markup_entities_and_whitespace():
    page = "<article><p> un<b>break</b>able\n\t&amp; caf&eacute; &#8364;5"
    page += "<br>next<p><b>last &lt;p&gt;"
    assert html_to_main_text(page) == "unbreakable & café €5 next last <p>"


def test_long_deeply_nested_page_is_not_truncated():
    assert html_to_main_text("<div>" * 5000 + f"<p>{ONE}" * 5000) == " ".join(
        [ONE] * 5000
    )


def test_handles_edge_case_rows(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    pages = [
        (1, "a", None),
        (2, None, ""),
        (3, "c", f"<nav>{NAV_LINKS_HTML}</nav>"),
        *[(None, "d", "😀")] * 2,
    ]
    actual_df = extract_main_text(create_df(spark, schema, pages))
    assert actual_df.columns == ["page_id", "url", "text", "n_chars"]
    empty_text_rows = [(1, "a", "", 0), (2, None, "", 0), (3, "c", "", 0)]
    assert_rows_equal(actual_df, empty_text_rows + [(None, "d", "😀", 1)] * 2)
    assert rows(extract_main_text(create_df(spark, schema, []))) == []
