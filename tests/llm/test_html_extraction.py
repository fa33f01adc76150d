"""Tests for main text extraction on synthetic HTML pages."""

from __future__ import annotations

import html
import re
import string

import pyarrow.parquet as pq
import pytest

from scoreloom.llm import queries
from scoreloom.llm.html_extraction import (
    VoteThreshold,
    extract_main_text,
    vote_on_paths,
)
from scoreloom.llm.page_outline import PageOutline
from tests.comparing import assert_same_rows, make_df
from tests.llm.texts import prose, with_clashes

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose(0, 60)


def extract_first_container_text(markup: str) -> str:
    page = PageOutline(markup)
    return page.text_of(page.at(page.containers[0].path())) if page.containers else ""


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<P>a <b>b</b>c\n\t&amp;lt; &#x41;&nbsp; 1 < 2<p>d<br>e<br> <br>f",
            "a bc &lt; A 1 < 2\n\nd e\n\nf",
        ),
        (
            '<title>t</title><script>x="</p><p>y"</script><style>p{}</style><!-- <p>c --><p title="a>b">z',
            "z",
        ),
        (
            "<article><p>a<span class=ad>x</span>b</p><aside>x</aside><form>x</form><p hidden>x<p>c</article>",
            "ab\n\nc",
        ),
        (
            f"<article><p>a</article><div id=userComments><article><p>{LONG_TEXT}</article></div>",
            "a",
        ),
        (
            f"<article><h1>t</h1><div class=content><p>{LONG_TEXT}</div></article><div>x y</div>",
            f"t\n\n{LONG_TEXT}",
        ),
        (
            f"<div class=part><p>{LONG_TEXT}</div><div>x</div><div class=part><p>b</div>",
            f"{LONG_TEXT}\n\nb",
        ),
        (
            f"<form><div class=sidebar-layout><div><h1>t</h1><p>{LONG_TEXT}</div><nav>x</nav></div></form>",
            f"t\n\n{LONG_TEXT}",
        ),
        (
            "<p>see <a href=/>it</a><ul><li><a href=/>x</a><li><a href=/>y</a></ul><ol><li>a<li>b",
            "see it\n\na\n\nb",
        ),
        ("<header><h1>site</h1></header><article></article><footer>x</footer>", ""),
        ("</div></b><svg/><p><b>a<p>b</b> c<script>never closed", "a\n\nb c"),
        (
            "<div class='post tag-social comments-open'>a<div class=post-comments>x</div></div>",
            "a",
        ),
    ],
    ids=range(11),
)
def test_extracts_text_blocks_and_removes_boilerplate(markup, text):
    assert extract_first_container_text(markup) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<b></i>", "<a href='", "<!--", "<", "&#1", "<i><div></i>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert (
        extract_first_container_text(
            f"<article><p>{LONG_TEXT}" + unit * 50_000 + "1" * 5000
        )
        is not None
    )


def test_consensus_overrides_longer_sidebar_and_supports_two_templates(either):
    def make_page(page_id: int, article: str, template: str = "k") -> str:
        return f"<div class='{template}{page_id}'><p>{article}</div><div class=q><p>{LONG_TEXT}</div>"

    texts = [*(prose(seed, 400) for seed in range(8)), "short"]
    rows = [
        (i, f"https://A.example/{i}", make_page(i, text, "m" if i < 3 else "k"))
        for i, text in enumerate(texts)
    ]
    rows.append((9, "https://b.example/", make_page(9, "short")))
    actual = (
        extract_main_text(with_clashes(make_df(either, rows, PAGE_SCHEMA)))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [*texts, LONG_TEXT]
    selected_containers = [(row.container_path, row.by_consensus) for row in actual[8:]]
    assert selected_containers == [("body>div.k#", True), ("body>div.q", False)]


@pytest.mark.parametrize("wrapper, tag", [("<div>", "div"), ("<table><tr>", "td")])
def test_extracts_full_article_split_across_unnamed_siblings(spark, wrapper, tag):
    def make_page(parts: list[str]) -> str:
        return wrapper + f"<{tag} class=ad>x</{tag}>".join(
            f"<{tag}><p>{part}</{tag}>" for part in parts
        )

    articles = [
        [prose(1, 160), prose(2, 30)],
        [prose(3, 30), prose(4, 160)],
        [LONG_TEXT, prose(5, 60), prose(6, 60)],
    ]
    assert extract_first_container_text(make_page(articles[1])) == "\n\n".join(
        articles[1]
    )
    pages_df = make_df(
        spark,
        [
            (i, f"https://a.example/{i}", make_page(parts))
            for i, parts in enumerate(articles)
        ],
        PAGE_SCHEMA,
    )
    actual = extract_main_text(pages_df).orderBy("page_id").collect()
    assert [(row.text, row.by_consensus) for row in actual] == [
        ("\n\n".join(parts), True) for parts in articles
    ]


def test_selects_every_host_template_meeting_vote_threshold(spark):
    class_names = [*string.ascii_lowercase * 3, "rare", "rare"]
    pages_df = make_df(
        spark,
        [
            (1, "https://a.example/", f"<div class={name}><p>{LONG_TEXT}</div>")
            for name in class_names
        ],
        PAGE_SCHEMA,
    )
    common_paths = [f"body>div.{name}" for name in string.ascii_lowercase]
    assert vote_on_paths(pages_df).collect() == [
        ("a.example", [*common_paths, "body>div.rare"])
    ]
    assert vote_on_paths(
        pages_df, quorum=VoteThreshold(min_share=3 / len(class_names))
    ).collect() == [("a.example", common_paths)]


def test_handles_edge_case_rows_and_very_long_page(spark):
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (None, "x", None),
        (2, "http://a/", ""),
        (3, "", "<p>b c" * 100_000),
    ]
    pages_df = with_clashes(make_df(spark, rows, PAGE_SCHEMA))
    expected = [
        (1, "a"),
        (1, "a"),
        (None, ""),
        (2, ""),
        (3, "\n\n".join(["b c"] * 100_000)),
    ]
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text").collect(), expected
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_text_blocks_of_each_article(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, sample_dir)
        .select("page_id", "text", "n_chars")
        .collect(),
        expected,
    )
