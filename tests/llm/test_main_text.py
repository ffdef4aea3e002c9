"""Tests for main text extraction on pages with known articles. All page content is synthetic."""

import html
import re
import time

import pytest
from pyspark.sql import functions as F

from kerbside.llm.html_blocks import extract_blocks
from kerbside.llm.main_text import BlockRules, block_report, with_main_text
from kerbside.llm.queries import page_texts, read_corpus_table
from tests.helpers import executed_plan
from tests.llm.corpora import (
    sort_rows,
    generate_text,
    read_stored_rows,
    table,
    add_conflicting_columns,
    words,
)


def _generate_sentence(seed: str, count: int = 16) -> str:
    return " of the ".join(words(seed, count)) + "."


FIRST = _generate_sentence("first")
SECOND = _generate_sentence("second")
CHATTER = _generate_sentence("chatter", 12)
ARTICLE_START_HTML = f"<h1>A title</h1><p>{FIRST}<p>So."
ARTICLE_END_HTML = f"<h2 id=related>More</h2><p>{SECOND}<p>The end."
ARTICLE = ARTICLE_START_HTML + ARTICLE_END_HTML
TEXT = f"A title {FIRST} So. More {SECOND} The end."
LINKS = "<ul>" + "<li><a href=/x/>Some section</a>" * 4 + "</ul>"

LAYOUTS = {
    "elements": f"""<header><h1>The name of the site</h1><nav>{LINKS}</nav></header><main><article>
        {ARTICLE_START_HTML}<aside>{CHATTER}</aside>{ARTICLE_END_HTML}<footer>Filed today</footer></article>
        <section id=comments><article><p>{CHATTER}</article></section></main>
        <form><p>{CHATTER}<button>Send</button></form><footer>{CHATTER}</footer>""",
    "class names": f"""<div class=cookie-bar>{CHATTER}</div><div class='page has-sidebar'>
        <div class=post>{ARTICLE_START_HTML}<div class=ad>Buy</div>{ARTICLE_END_HTML}<div class=ad>Buy</div></div>
        <div class=sidebar><p>{CHATTER}</div>
        <div class=comment><div class=content>{CHATTER}</div></div></div>""",
    "no marks": f"""<div>{CHATTER}</div><div>{LINKS}</div><div>Hello</div><div>{ARTICLE}</div>
        <div><h3>2 answers</h3><div><p>{CHATTER}</div><div><p>{CHATTER}</div></div>
        <div>Bye</div>""",
    "teasers": f"""<main><article>{ARTICLE}</article><div class=x7><p>{CHATTER}</div>
        <article><h2>Another</h2><p>{CHATTER}</article></main>""",
    "in parts": f"""<div class=k>{LINKS}</div><div class=x>{ARTICLE_START_HTML}</div>
        <div class=y>{CHATTER}</div><div class=x>{ARTICLE_END_HTML}</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Weather<tr><td>&copy; Somebody</table>",
    "flat": f"{LINKS}<div>Log in</div>{ARTICLE}<h3>See also</h3>{LINKS}<p>&copy; Somebody",
    "inside a form": f"<body class=sidebar><form>{LINKS}<div>{ARTICLE}</div></form>",
}

MARKUP_CASES = {
    "a<b>b</b><i> c</i><br>d<br> <br>e": "ab c d e",
    "&lt;p&gt; &amp;amp; &eacute;&#233;&#xE9; &nosuch; &#0;": "<p> &amp; ééé &nosuch; �",
    f"&#{'0' * 5_000}65; &#{'9' * 5_000};": "A �",
    " a \t\r\n&nbsp;  b ": "a b",
    "1 < 2 and 3 > 2 <3": "1 < 2 and 3 > 2 <3",
    "a<script>if (1<2) x = '</p><p>no'</SCRIPT >b<style>p {}</style><!-- <p>no --><!-->c": "abc",
    "<p title='>' data-x=\"<p>\">a</p></div></b><P>b": "a b",
    "a<span hidden>no</span><span style='display: none'>no</span>b<div hidden><p>no</div>c": "ab c",
    "<p>a<svg><title>no</title><path/><text>no</text></svg>b<select><option>no</select>": "ab",
    "<pre><span class=comment># a</span>\nb</pre><script src='x'/>c": "# a b c",
    "a<!-- never closed <p>no": "a",
    "a<script>never closed": "a",
}


def _create_pages_df(spark, sources):
    return table(spark, enumerate(sources), "page_id bigint, html string")


def _extract_texts(spark, sources, rules=BlockRules()) -> list[str]:
    extracted = with_main_text(_create_pages_df(spark, sources), rules).select(
        "page_id", "text"
    )
    return [text for _, text in sorted(extracted.collect())]


def _extract_article_text(source: str) -> str:
    inner_html = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def test_page_texts_match_sample_articles_without_shuffle(spark, medium_dir):
    result = page_texts(spark, medium_dir)
    pages = read_stored_rows(medium_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, _extract_article_text(page), len(_extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert sort_rows(result.collect()) == sort_rows(expected)
    plan = executed_plan(result)
    assert (
        "Exchange" not in plan
        and plan.count("ArrowEvalPython") == plan.count("array_join") == 1
    )


def test_extracts_sample_articles_without_semantic_markup(spark, medium_dir):
    pages = read_corpus_table(spark, medium_dir, "pages").withColumn(
        "marked", F.col("html")
    )
    non_semantic_html = F.regexp_replace(
        "html", "<(/?)(article|nav|footer|div)[^>]*>", "<$1div>"
    )
    actual = (
        with_main_text(pages.withColumn("html", non_semantic_html))
        .select("marked", "text")
        .collect()
    )
    assert sum(
        text == _extract_article_text(original_html) for original_html, text in actual
    ) > 0.97 * len(actual)


def test_extracts_same_article_from_every_layout(spark):
    assert dict(zip(LAYOUTS, _extract_texts(spark, LAYOUTS.values()))) == dict.fromkeys(
        LAYOUTS, TEXT
    )


def test_strips_markup_and_decodes_html_entities(spark):
    assert _extract_texts(
        spark, [f"<article>{source}" for source in MARKUP_CASES]
    ) == list(MARKUP_CASES.values())


def test_classifies_blocks_by_metrics_and_short_blocks_by_nearest_neighbour(spark):
    link_block = f"<p><a href=x>{FIRST}</a> and more"
    blocks = [
        ("<div>Top</div>", "undecided", False),
        (link_block, "bad", False),
        ("<p>Between two bad", "undecided", False),
        (f"<p>{generate_text('keywords', 60)}", "bad", False),
        ("<div><p>Opening", "undecided", True),
        (f"<p>{FIRST} <a href=x>a link</a>", "good", True),
        ("<p>Between two good", "undecided", True),
        (f"<p>{SECOND}", "good", True),
        ("<ul><li>Closing</ul></div>", "undecided", True),
        ("<div><p>Elsewhere", "undecided", False),
        (f"{link_block}</div>", "bad", False),
        (f"<p>{SECOND}", "good", True),
        ("<p>As near to good as to bad", "undecided", False),
        (link_block, "bad", False),
    ]
    report = block_report(
        _create_pages_df(spark, ["".join(source for source, _, _ in blocks)])
    )
    actual = report.orderBy("block_no").select("label", "is_kept").collect()
    assert [tuple(row) for row in actual] == [block[1:] for block in blocks]


def test_stop_words_are_configurable_with_fallback_for_unknown_languages(spark):
    finnish = " ja ".join(words("finnish", 30))
    page = f"{LINKS}<p>{finnish}{LINKS}<p>{FIRST}"
    assert _extract_texts(spark, [page, f"{LINKS}<p>{finnish}"]) == [FIRST, finnish]
    assert _extract_texts(spark, [page], BlockRules(stop_words=["ja"])) == [finnish]


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_page = "<article>" + f"<p>{FIRST}<p>So." * 20_000
    sources = [
        None,
        "",
        " ",
        "<",
        "<p",
        LINKS,
        f"<footer>{FIRST}",
        ARTICLE,
        ARTICLE,
        long_page,
    ]
    expected = [
        "",
        "",
        "",
        "<",
        "",
        "",
        "",
        TEXT,
        TEXT,
        " ".join([f"{FIRST} So."] * 20_000),
    ]
    assert _extract_texts(spark, sources) == expected


def test_preserves_other_columns_and_handles_empty_input(spark):
    pages = table(spark, [(None, ARTICLE)], "page_id bigint, html string")
    pages = add_conflicting_columns(pages, "text", "label", "block")
    (row,) = with_main_text(pages).collect()
    assert (row.page_id, row.text, row.label, row.block) == (
        None,
        TEXT,
        "own label",
        "own block",
    )
    assert with_main_text(pages.filter("page_id = 1")).collect() == []


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>", "</p>", "<a x='", "<!--", "<", "&#", "<p a= "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    extract_blocks(piece * 100_000)
    assert time.process_time() - start < 10
