import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagequarry.llm import queries
from pagequarry.llm.main_text import extract_main_text, main_text
from tests.llm.samples import collect_by_id, generate_text
from tests.support import data_folder, sorted_rows

ONE = generate_text(1, 80)
TWO = generate_text(2, 60)
NOISE = generate_text(3, 200)
LINKS = "".join(f'<li><a href="/{number}">section {number}</a>' for number in range(8))
HTML_FRAGMENTS = "<p> </p> <a> </a> <li> <td> </div> <div> <nav> <b> </b> <br/> <![ <!-- < & &#x x".split()
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"

# Synthetic page layouts that all contain the same article.
LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"<header>Site</header><nav><ul>{LINKS}</ul></nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
    "only density tells": f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>By <a>us</a> and <a>others</a></div>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a>Imprint</a> | <a>Terms</a></table>",
    "long comments": f'<div>{ARTICLE_HTML}</div><section id="comments"><article><p>{NOISE}<p>{NOISE}</article></section>',
    "two parts": f"<div><h1>Title</h1><p>{ONE}</div><ul>{LINKS}</ul><div><p>{TWO}</div>",
    "line breaks": f"<ul>{LINKS}</ul><div>Title<br>{ONE}<br><br>{TWO}</div>",
    "title apart": f"<ul>{LINKS}</ul><article><header><h1>Title</h1></header><div><p>{ONE}<p>{TWO}</div></article>",
    "wrapped in a form": f'<form><div class="with-sidebar"><main>{ARTICLE_HTML}</main><aside>{NOISE}</aside></div></form>',
    "interrupted": f'<div><h1>Title</h1><p>{ONE}<div class="adSlot">{NOISE}</div><form>Join <input></form>'
    f'<script>"</p>"</script><p hidden>x</p><!-- y --><ul>{LINKS}</ul><p>{TWO}</div><p class="cookie-notice">{NOISE}',
    "nameless notices": f"<div>We store small files on your device.</div><div>{ARTICLE_HTML}</div><div>Buy our boots</div>",
    "beside an article": f"<h1>Site</h1><article>{ARTICLE_HTML}</article><div><p>{generate_text(4, 70)}</div>",
    "title above": f"<div><h1>Site</h1><ul>{LINKS}</ul></div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div>",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_each_layout(name):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[name]}"
    assert main_text(page) == f"Title {ONE} {TWO}"


@pytest.mark.parametrize("around", ["{}", "<div>{}</div>", "<main>{}</main>"])
@pytest.mark.parametrize(
    "section",
    ["<div>{}</div>", "<article>{}</article>", "<section><div>{}</div></section>"],
)
def test_keeps_short_final_section_of_article(around, section):
    paragraphs = [generate_text(seed, 40) for seed in range(12)]
    long_section, short_section = (
        section.format("".join(f"<p>{p}</p>" for p in group))
        for group in (paragraphs[:10], paragraphs[10:])
    )
    article = around.format(
        f"{long_section}<aside><p>{NOISE}</p></aside>{short_section}"
    )
    assert main_text(f"<ul>{LINKS}</ul>{article}<div>Buy our boots</div>") == " ".join(
        paragraphs
    )


def test_decodes_html_entities_and_separates_words_only_at_block_tags():
    page = "<p> fish &amp;\n\t<b>ch</b>ips&nbsp;&#233; &lt;p&gt; <a href=x>see</a>.</p><p>1 < 2<![odd[x]]></p>"
    assert main_text(page) == "fish & chips é <p> see. 1 < 2"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, "x"),
        (1, "", "x"),
        (1, "", "x"),
        (2, "<nav>menu</nav>", "x"),
        (3, "<p>word " * 50_000, "x"),
    ]
    rows.append((4, f"<p>a &#{'9' * 5000};", "x"))
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    expected = [
        (None, ""),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, " ".join(["word"] * 50_000)),
        (4, "a \ufffd"),
    ]
    assert sorted_rows(extract_main_text(pages_df), "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_article_from_every_sample_page(spark):
    actual = collect_by_id(
        queries.page_main_texts(spark, data_folder("sf0.01")), "page_id"
    )
    for page in pq.read_table(f"{data_folder('sf0.01')}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(actual[page["page_id"]].values()) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )


def test_text_density_extracts_most_sample_articles_without_semantic_tags():
    pages = pq.read_table(f"{data_folder('sf0.01')}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r"<(/?)(nav|article|footer|div)\b[^>]*", r"<\1div", page)
        for page in pages
    ]
    assert sum(
        main_text(original) == main_text(stripped)
        for original, stripped in zip(pages, stripped_pages)
    ) > 0.9 * len(pages)
