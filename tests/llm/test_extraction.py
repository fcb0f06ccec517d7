"""Tests for main text extraction using wrapper induction. All pages are synthetic."""

import html
import re
from functools import reduce
from itertools import batched

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stratafit.llm import plans
from stratafit.llm.dom import parse_page
from stratafit.llm.extraction import extract_main_text, induce_wrappers
from stratafit.llm.wrappers import Slot, apply_wrapper, match_trees
from stratafit.session import create_small_df
from tests.comparing import sorted_rows
from tests.llm.corpus import make_text, read_sample_rows, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "< > </ <p> </p> <div> <nav> <![ <!-- &# &amp <a href=' x".split()
TAGS = "a /a br div /div h1 /h1 nav /nav noscript /noscript p /p script /script title xmp".split()
ATTRIBUTES = [
    "",
    ' href="/"',
    ' class="a b" id="c"',
    ' class="&#97;d"',
    ' hidden=""',
    ' x="a>b"',
]


def extract_locally(pages: list[str]) -> list[list[str]]:
    """Extract the text blocks from each page of a single host, without Spark."""
    trees = [parse_page(page) for page in pages]
    wrapper = reduce(Slot.absorb, map(Slot.of_page, trees)).to_json(min_pages=2)
    return [apply_wrapper(tree, Slot.from_json(wrapper)) for tree in trees]


def extract_with_spark(spark, pages: list[str]) -> list[list[str]]:
    """Extract text blocks like ``extract_locally``, but aggregate the counts in Spark."""
    pages_df = create_small_df(
        spark, [(n, "//a.example", page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        text.split("\n\n") for _, _, text, _ in sorted_rows(extract_main_text(pages_df))
    ]


def article(page_id: int) -> list[str]:
    return [
        make_text(4, ("title", page_id)),
        *(make_text(25, (page_id, k)) for k in range(2 + page_id % 3)),
    ]


def make_non_semantic_page(page_id: int) -> str:
    """Build a page with no semantic tags or classes, whose longest block is legal boilerplate."""
    title, *paragraphs = article(page_id)
    menu = "".join(
        f'<li><a href="/{k}">{make_text(9, ("menu", page_id, k))}</a>'
        for k in range(3 + page_id % 4)
    )
    comments = "".join(
        f'<div class="r"><p>{make_text(20, ("re", page_id, k))}</div>'
        for k in range(page_id % 5)
    )
    return (
        f"<div><ul>{menu}</ul></div>{'<div>Closed today</div>' * (page_id % 2)}"
        f'<div class="a"><h1>{title}</h1><div class="b"><p>{"<p>".join(paragraphs)}'
        f'<div class="c">Offer number {page_id % 2}</div><p>Thanks for reading!</div>{comments}</div>'
        f'<div class="d">{make_text(300, "legal")}</div>'
    )


def test_detecting_non_semantic_template_requires_multiple_pages():
    assert extract_locally([make_non_semantic_page(n) for n in range(8)]) == [
        article(n) for n in range(8)
    ]
    assert make_text(300, "legal") in extract_locally([make_non_semantic_page(0)])[0]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    tree = parse_page("<div><p>a</div><div><h2>b</h2><ul><li>c</ul></div><pre>d</pre>")
    wrapper = Slot.of_page(
        parse_page("<pre>x</pre><div><h2>y</h2><ul><li>z</ul></div>")
    )
    matches = dict(match_trees(tree, wrapper))
    assert sorted(element.tag for element in matches) == [
        "body",
        "div",
        "h2",
        "li",
        "ul",
    ]
    assert tree.children[1] in matches


def test_removes_semantic_boilerplate_from_single_page():
    page = """<html><head><title>T</title><style>p{}</style><script>x="</p>"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav>
        <div id="cookie-notice">Cookies</div><form><main><article><header><h1>The  title</h1>
        <span>By someone</span></header><p>One &amp; <b>t</b>wo&#33;<script>y</script>
        three<br>four <a href="/">link</a><!-- <p>no --><div class="adSlot">Buy</div>
        <ul><li>First<li>Second</ul><p hidden>Hidden<aside>Aside</aside>
        <ul><li><a href="/1">Other story</a></ul><table><tr><td>A<td>B</table>
        <section id="comments"><p>Nice</section><article><p>Reply</article></article></main>
        </form><footer>Footer"""
    blocks = ["The title", "One & two! three four link", "First", "Second", "A", "B"]
    assert extract_locally([page]) == [blocks]


@pytest.mark.parametrize(
    "names", ["category-social tag-cookies", "has-comments", "withSidebar"]
)
def test_keeps_article_with_topic_or_layout_classes(names):
    page = f'<div class="post {names}"><p>{"<p>".join(article(1))}</div><div class="ad">Buy</div>'
    assert extract_locally([page]) == [article(1)]


def test_articles_on_different_topics_share_template():
    pages = [
        make_non_semantic_page(n).replace('"a"', f'"a tag-{"k" * (n + 1)}"')
        for n in range(8)
    ]
    assert extract_locally(pages) == [article(n) for n in range(8)]


def test_keeps_syntax_highlighted_code_comments():
    comment, button = (
        '<span class="token comment"># why</span>',
        '<a class="share">Share</a>',
    )
    page = f"<article><pre>x = 1 {comment}</pre><p>Or <code>y {comment}</code>{button}</article>"
    assert extract_locally([page]) == [["x = 1 # why", "Or y # why"]]


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    bodies = [[*article(2), make_text(5, n)] for n in range(6)]
    assert (
        extract_locally(
            [f"<article><p>{'<p>'.join(body)}</article>" for body in bodies]
        )
        == bodies
    )


def test_long_near_duplicate_articles_keep_all_paragraphs(spark):
    bodies = [
        [*(make_text(9, ("long", k)) for k in range(200)), make_text(5, n)]
        for n in range(6)
    ]
    pages = [f"<article><p>{'<p>'.join(body)}</article>" for body in bodies]
    assert extract_locally(pages) == bodies
    assert extract_with_spark(spark, pages) == bodies


def test_removes_rotating_boilerplate_with_hundreds_of_variants(spark):
    banners = [
        f'<div class="c">{make_text(6, ("box", n % 300))}</div>' for n in range(900)
    ]
    pages = [
        f"<article><p>{'<p>'.join(article(n))}{banner}</article>"
        for n, banner in enumerate(banners)
    ]
    assert extract_locally(pages) == [article(n) for n in range(900)]
    assert extract_with_spark(spark, pages) == [article(n) for n in range(900)]


def test_wrapper_size_is_bounded_without_losing_content(spark):
    pages = [
        f'<article><p class="{"k" * n}">{make_text(9, n)}</article>'
        for n in range(1, 60)
    ]
    pages_df = create_small_df(
        spark, [(n, "//a.example", page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    wrapper = Slot.from_json(
        induce_wrappers(pages_df).where("layout IS NOT NULL").first().layout
    )
    assert len(list(wrapper.walk())) <= 10
    assert extract_locally(pages) == [[make_text(9, n)] for n in range(1, 60)]
    assert extract_with_spark(spark, pages) == extract_locally(pages)


def make_empty_nodes(class_name: str) -> str:
    """Build an HTML fragment with over a thousand nodes and no text."""
    return f'<div class="{class_name}">{f"<div>{"<div></div>" * 35}</div>" * 35}</div>'


def test_detects_template_after_many_empty_nodes(spark):
    pages = [make_empty_nodes("grid") + make_non_semantic_page(n) for n in range(8)]
    assert extract_locally(pages) == [article(n) for n in range(8)]
    assert extract_with_spark(spark, pages) == [article(n) for n in range(8)]


def test_keeps_rare_layouts_for_host_with_many_layouts(spark):
    pages = [
        f'<div class="{"k" * (1 + n // 4)}">{make_non_semantic_page(n)}</div>'
        for n in range(600)
    ]
    assert extract_with_spark(spark, pages) == [article(n) for n in range(600)]


@pytest.mark.parametrize("markup", ["<p>{}", "<div>{}", "<div>{}</div>", "<ul><li>{}"])
def test_long_deep_and_wide_pages_are_not_truncated(markup):
    blocks = [f"block {n}" for n in range(5000)]
    page = "<article>" + "".join(map(markup.format, blocks))
    assert extract_locally([page, "<article><p>other"])[0] == blocks


def test_pages_with_large_grids_are_not_truncated(spark):
    def make_cells(page_id: int) -> list[str]:
        return [f"{page_id}/{k}" for k in range(8100)]

    def make_grid_page(page_id: int) -> str:
        rows = (
            "".join(f"<div>{cell}</div>" for cell in row)
            for row in batched(make_cells(page_id), 90)
        )
        return "<article>" + "".join(f"<div>{row}</div>" for row in rows)

    pages = [
        (n, url, make_grid_page(n))
        for n, url in enumerate(["//a.example", "//a.example", None])
    ]
    texts_df = extract_main_text(create_small_df(spark, pages, PAGES_SCHEMA)).select(
        "page_id", "text"
    )
    assert sorted_rows(texts_df) == [(n, "\n\n".join(make_cells(n))) for n in range(3)]


def test_oversized_character_reference_decodes_to_replacement_character():
    assert extract_locally([f"<p>a&#{'1' * 5000};b"]) == [
        ["a\N{REPLACEMENT CHARACTER}b"]
    ]


@given(
    st.lists(st.tuples(st.sampled_from(TAGS), st.sampled_from(ATTRIBUTES)), max_size=30)
)
def test_tag_parsing_is_case_insensitive(tags):
    def parse_with_case(convert_case) -> list[tuple]:
        page = "".join(
            f"<{convert_case(tag)}{attrs * ('/' not in tag)}>a &lt; b"
            for tag, attrs in tags
        )
        return [
            (node.label, node.blocks, node.n_link_chars)
            for node in parse_page(page).walk()
        ]

    assert parse_with_case(str.lower) == parse_with_case(str.upper)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_handles_malformed_html(fragments):
    (blocks,) = extract_locally(["<article><p>Kept</p>" + "".join(fragments)])
    assert blocks[0] == "Kept"


@pytest.mark.usefixtures("as_if_large")
def test_handles_host_skew_and_edge_case_rows(spark):
    rows = [
        (n, f"https://User@Big.example:80/{n}", make_non_semantic_page(n))
        for n in range(40)
    ]
    edge_cases = [
        (None, None, "<p>No host"),
        (41, "junk", None),
        (42, "//b.example", ""),
        rows[0],
    ]
    pages_df = with_clashing_columns(
        create_small_df(spark, rows + edge_cases, PAGES_SCHEMA)
    )
    texts = {n: "\n\n".join(article(n)) for n in range(40)} | {
        None: "No host",
        41: "",
        42: "",
    }
    expected = [(n, url, texts[n], len(texts[n])) for n, url, _ in rows + edge_cases]
    assert sorted(sorted_rows(extract_main_text(pages_df)), key=str) == sorted(
        expected, key=str
    )


def test_wrappers_are_independent_of_partitioning_and_apply_to_unseen_pages(spark):
    pages_df = create_small_df(
        spark,
        [(n, "//a.example", make_non_semantic_page(n)) for n in range(20)],
        PAGES_SCHEMA,
    )
    wrappers_df = induce_wrappers(pages_df.where("page_id > 0"), n_buckets=3)
    repartitioned_wrappers_df = induce_wrappers(
        pages_df.where("page_id > 0").repartition(5), n_buckets=3
    )
    assert sorted_rows(repartitioned_wrappers_df) == sorted_rows(wrappers_df)
    new_page = extract_main_text(pages_df.where("page_id = 0"), wrappers_df).first()
    assert new_page.text == "\n\n".join(article(0))


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def get_expected_text(page: str | None) -> str:
        match = re.search("<article>(.*)</article>", page or "", re.DOTALL)
        fragments = re.split("</?(?:p|h1)>", match[1]) if match else []
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", fragment)).split())
            for fragment in fragments
        )
        return "\n\n".join(filter(None, blocks))

    texts = dict(plans.page_texts(spark, data_dir).select("page_id", "text").collect())
    rows = read_sample_rows(data_dir, "pages")
    assert texts == {row["page_id"]: get_expected_text(row["html"]) for row in rows}
