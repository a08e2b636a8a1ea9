"""Tests for main-text extraction. All pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import jobs
from shelfscope.llm.dom import parse_outline
from shelfscope.llm.main_text import extract_main_text
from shelfscope.llm.wrappers import Slot, Wrapper, simple_tree_matching
from tests.helpers import assert_same_rows, read_table_rows, collect_tuples
from tests.llm.corpus import make_documents, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = (
    '<p> </p> <div> </div> <li> <td> <a <b> </b> <h1> <!-- > " = & x y'.split()
)


def extract_main_texts(*pages):
    return list(Wrapper([parse_outline(page) for page in pages]).main_texts())


def make_article(number):
    return [
        generate_text(f"{number} headline", 4),
        *(generate_text(f"{number} {line}", 30) for line in range(1 + number % 4)),
    ]


def unmarked_page(number):
    """Build a page with boilerplate around and inside the article, with no tag or class identifying it."""
    headline, *lines = make_article(number)
    alert = "<div><div>We are moving</div><div>next week</div></div>" * (number % 2)
    return (
        f"<body>{alert}<div>The Daily Example, {generate_text('motto', 60)}</div>"
        f"<div><h1>{headline}</h1><div>Tell your friends</div>{''.join(f'<p>{line}' for line in lines)}"
        f"<p>Thanks for reading.</p><div>{generate_text(number % 3, 9)}</div>"
        f"<ul><li><a href=/a>{generate_text(f'{number} link', 5)}</a></ul></div><div>All rights reserved</div>"
    )


def test_removes_static_and_rotating_boilerplate_without_markup_hints():
    assert extract_main_texts(*map(unmarked_page, range(12))) == [
        "\n".join(make_article(number)) for number in range(12)
    ]
    assert "Tell your friends" in extract_main_texts(unmarked_page(0))[0]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    page = f"<div><h1>Title</h1><p>{generate_text(1, 40)}<p>{generate_text(2, 40)}</div><div class=ad>{{}}</div>"

    assert set(
        extract_main_texts(*(page.format(generate_text(ad, 20)) for ad in range(9)))
    ) == {f"Title\n{generate_text(1, 40)}\n{generate_text(2, 40)}"}


def test_preserves_lines_shared_across_articles():
    articles = [
        ["A common headline", generate_text(page, 30), *["A common line"] * (page % 2)]
        for page in range(4)
    ]
    pages = [
        f"<article><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</article>"
        for headline, *paragraphs in articles
    ]

    assert extract_main_texts(*pages) == ["\n".join(lines) for lines in articles]


def test_removes_marked_boilerplate_from_single_page_host():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p {{}}</style></head><body class="sidebar">
        <header><h1>Site</h1></header><nav>Home</nav><div id="cookie-notice">We use cookies</div>
        <form><main><article><header><h1>Head&shy;line</h1></header>
        <p title="a > b">One &amp;  <b>two</b>,&nbsp;<a href=x>three</a> &lt;p&gt; &#x1F680; 1 < 2
        <script>"</p>"</script>
        <div class="ad-slot">Buy</div><p hidden>Secret</p><!-- <p>gone --><P>Four<span class=ad>Buy</span><br>five
        <ul><li>six<li><a href=y>seven</a></ul><button>Like</button><footer>Tags</footer></article>
        <section id="comments"><article><p>{generate_text(0, 300)}</article></section></main></form>
        <aside>More</aside><div role="contentinfo">Imprint</div>"""

    assert extract_main_texts(page) == [
        "Head\xadline\nOne & two, three <p> \U0001f680 1 < 2\nFour\nfive\nsix\nseven"
    ]


def test_preserves_content_with_boilerplate_like_class_or_id():
    page = f"<article class='comments-open'><h1>Title</h1><h2 id=related-work>Related work</h2><p>{generate_text(0, 20)}"

    assert extract_main_texts(f"<div class=sidebar-left>{page}") == [
        f"Title\nRelated work\n{generate_text(0, 20)}"
    ]


def test_tree_matching_preserves_order_and_ancestry():
    def make_tree(label, *children):
        node = Slot((label, "", ""), None)
        node.children = [
            make_tree(child) if isinstance(child, str) else child for child in children
        ]
        return node

    left = make_tree("a", make_tree("b", "c"), make_tree("b", "d", "e"), "f", "g")
    right = make_tree("a", "g", make_tree("b", "d", "x", "e"), "f", make_tree("y", "c"))

    assert sorted(node.tag for node, _ in simple_tree_matching(left, right)) == list(
        "abdef"
    )
    assert simple_tree_matching(left, make_tree("z", "f")) == []


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_handles_malformed_html(pages):
    assert len(extract_main_texts("", *map("".join, pages))) == len(pages) + 1


def test_long_and_deeply_nested_pages_are_not_truncated():
    lines = [f"line {number}" for number in range(20_000)]

    assert extract_main_texts(
        "<article><p>" + "<p>".join(lines), "<div>".join(lines[:3000])
    ) == [
        "\n".join(lines),
        "\n".join(lines[:3000]),
    ]


def test_splits_skewed_host_into_cohorts_and_handles_edge_cases(spark):
    rows = [
        (number, f"HTTPS://Hot.Example:80/{number}", unmarked_page(number))
        for number in range(300)
    ]
    edge_cases = [
        (None, None, "<p>alone"),
        (None, None, "<p>alone"),
        (-1, "no url", ""),
        (-2, "http://hot.example", None),
    ]

    extracted_df = extract_main_text(
        make_documents(spark, rows + edge_cases, PAGES_SCHEMA), cohort_pages=50
    )

    expected = [
        (number, url, "\n".join(make_article(number))) for number, url, _ in rows
    ]
    assert_same_rows(
        collect_tuples(extracted_df),
        expected + [(*row[:2], "alone" if row[2] else "") for row in edge_cases],
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def build_expected_row(page):
        article_html = "".join(
            re.findall("<article>(.*?)</article>", page["html"] or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    assert_same_rows(
        collect_tuples(jobs.page_texts(spark, sample_dir)),
        map(build_expected_row, read_table_rows(sample_dir, "pages")),
    )
