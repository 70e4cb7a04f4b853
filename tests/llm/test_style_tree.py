"""Tests for main text extraction with style trees. All pages in this file are synthetic."""

import html
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from eventdock.llm.dom import parse_html
from eventdock.llm.style_tree import extract_main_text, parse_pages, style_tree
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import make_random_text, table


def make_pages_df(spark, pages, urls=None, ids=None):
    urls = urls or [f"http://site{n}.example/" for n in range(len(pages))]
    return table(
        spark,
        page_id=pa.array(ids or range(len(pages)), pa.int64()),
        url=pa.array(urls, pa.string()),
        html=pa.array(pages, pa.string()),
        text=pa.array(urls, pa.string()),
    )


def collect_texts(result_df):
    return [text for _, text in collect_rows(result_df.select("page_id", "text"))]


def make_unmarked_page(n):
    """Build a page whose markup does not distinguish the article from the template."""
    return (
        f"<div>{make_random_text('slogan', 8)}</div>"
        f"<div><h2>{make_random_text(-n, 4)}</h2><p>{make_random_text(n, 30)}<p>Thanks.</p><div>Tell a friend</div></div>"
        f"<div><p>{make_random_text('imprint', 90)}</p><div>Visitor {n}</div></div>"
    )


def test_learns_templates_per_host(spark, either_plan):
    pages = [make_unmarked_page(n) for n in range(1, 9)] + [make_unmarked_page(1)] * 21
    urls = [f"https://Big.example/{n}" for n in range(28)] + ["https://other.example/"]
    *large_host_texts, other_host_text = collect_texts(
        extract_main_text(make_pages_df(spark, pages, urls))
    )
    articles = [
        f"{make_random_text(-n, 4)}\n{make_random_text(n, 30)}\nThanks."
        for n in [*range(1, 9), *[1] * 20]
    ]
    assert large_host_texts == articles
    assert (
        articles[0] in other_host_text
        and make_random_text("imprint", 90) in other_host_text
    )


def test_removes_rotating_boilerplate_without_markup_hints(spark):
    pages = [
        f"<div>{make_random_text(n % 10, 12)}</div><div>{make_random_text(100 + n, 30)}</div>"
        for n in range(40)
    ]
    result_df = extract_main_text(
        make_pages_df(spark, pages, ["http://a.example"] * 40), trust_markup=False
    )
    assert collect_texts(result_df) == [
        make_random_text(100 + n, 30) for n in range(40)
    ]


def test_entropies_match_expected_values(spark):
    pages = [
        f"<p>same<h2>{n // 2}</h2><h3>own {n}</h3>" + "<pre>" * (n % 2)
        for n in range(4)
    ]
    tree_df = style_tree(
        parse_pages(make_pages_df(spark, pages, ["http://a.example"] * 4))
    )
    assert_rows_equal(
        collect_rows(
            tree_df.select(
                "mean_chars", "n_pages", "n_styles", "presentation", "variety"
            )
        ),
        [(0.0, 4, 2, 0.5, 1.0), (4.0, 4, 1, 0.0, 0.0), (1.0, 4, 1, 0.0, 0.5)]
        + [(5.0, 4, 1, 0.0, 1.0), (0.0, 2, 1, 0.0, 1.0)],
    )


def test_removes_boilerplate_from_single_page_site_using_markup_hints(spark):
    page = f"""<!DOCTYPE html><head><title>Tab</title><script>var a = "</p>";</script>
        <body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Home</nav>
        <div class="cookieNotice">We use cookies</div><div class="page with-sidebar">
        <article><header><h1>Caf&eacute; &amp; <i>b</i>ar</h1></header><!-- note -->
        <p>One\n  two&#x21;<br>three<p><b>{make_random_text(0, 40)}<div class="ad">Buy</div>
        <ul><li>First<li><a href="/x">Second</a></ul><p hidden>Unseen</p><p>1 &lt; 2
        <section id="comments"><article><p>{make_random_text(1, 90)}</p></article></section></article>
        <aside>More</aside><div>Stray teaser</div></div><footer>Legal</footer></form>"""
    expected = [
        "Café & bar",
        "One two! three",
        make_random_text(0, 40),
        "First",
        "Second",
        "1 < 2",
    ]
    assert collect_texts(extract_main_text(make_pages_df(spark, [page]))) == [
        "\n".join(expected)
    ]


def test_preserves_article_when_pages_are_near_duplicates(spark):
    pages = [
        f"<div><p>{make_random_text(0, 200)}</p><p>Copy {n}</p></div><div>Bye</div>"
        for n in range(20)
    ]
    texts = collect_texts(
        extract_main_text(make_pages_df(spark, pages, ["http://a.example"] * 20))
    )
    assert texts == [f"{make_random_text(0, 200)}\nCopy {n}" for n in range(20)]


def test_edge_case_pages(spark):
    long_text = make_random_text(0, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "bare a < b text": "bare a < b text",
        "<p>Cut off <a hre": "Cut off",
        "<div>" * 3000 + "deep" + "</span></p>" * 3000: "deep",
        f"<p>{long_text}": long_text,
        "<p>&#" + "9" * 5000 + "; <![odd x": "\ufffd",
    }
    assert collect_texts(extract_main_text(make_pages_df(spark, [*cases]))) == [
        *cases.values()
    ]
    duplicates_df = make_pages_df(spark, ["<p>Same"] * 3, [None] * 3, [1, 1, None])
    assert collect_rows(extract_main_text(duplicates_df)) == [
        (n, None, "Same") for n in (None, 1, 1)
    ]
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


TAGS = [
    "p",
    "li",
    "ul",
    "td",
    "tr",
    "table",
    "h1",
    "a href",
    "script",
    "div class",
    "br",
    "!--",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*(f"<{s}{t}>" for t in TAGS for s in ("", "/")), *"<>&#![ x"])
    )
)
def test_parses_arbitrary_markup(fragments):
    nodes, blocks = parse_html("".join(fragments))
    assert all(node.parent < index for index, node in enumerate(nodes))
    assert sum(len(text) for _, text in blocks) == sum(node.n_chars for node in nodes)
