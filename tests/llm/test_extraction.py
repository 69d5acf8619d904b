"""Test wrapper inference and article extraction on synthetic pages, including malformed HTML."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.llm import queries
from sensorlake.llm.article_slots import ArticleExtractor
from sensorlake.llm.extraction import extract_main_text, infer_wrappers
from sensorlake.llm.html_tokens import TEXT_TAG, parse_html
from sensorlake.llm.wrappers import infer_wrapper
from tests.llm.corpus import prose, table
from tests.support import values

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{links}</nav></header><main><article>
        <header><h1>{title}</h1><p>{noise}</p></header>{body}<div class="ad-slot">{noise}</div>
        <footer>{noise}</footer></article><section id="comments">{comments}</section></main>
        <aside>{noise}</aside><form><label>Search</label><input></form><footer>{legal}</footer>""",
    "meaningless names": """<div class="q1">{links}</div><div class="q2">{legal}</div>
        <div class="q3"><div class="q4"><h1>{title}</h1><div class="q5">{body}
        <div class="q6">Support us today</div><div class="q7">{links}</div></div></div>
        <div class="q8"><h3>More</h3><p>{noise}</p></div></div><div class="q9">{comments}</div>""",
    "no names": """<div>{links}</div><div>{noise}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>{legal}</div>""",
    "table": """<table><tr><td>{links}<td><h2>{title}</h2>{body}<td>{noise}
        <tr><td>{legal}</table>""",
    "page in a form": """<form><div class="sidebar-layout"><div class="menu">{links}</div>
        <div class="post"><h1>{title}</h1>{body}<div>{comments}</div></div></div></form>""",
    "sections": """<div role="navigation">{links}</div><div class="story"><h1>{title}</h1>
        {sections}</div><div class="cookie-bar">{legal}</div>""",
    "teasers": """<div class="layout-sidebar"><main><article><h2>{title}</h2>{body}</article>
        <article><h2>{noise}</h2></article><article><p>{noise}</p></article></main></div>
        <ol class="comment-list"><li><article>{comments}</article><li><article>{noise}</ol>""",
    "blog": """<div id="page"><div id="masthead"><h1><a href="/">The Site</a></h1>{noise}</div>
        <div id="primary"><div id="post-8871" class="post comments-open tag-ads">
        <div class="entry-header"><h1>{title}</h1></div><div class="entry-content">{body}
        <div class="sharedaddy"><h3>Share this:</h3>{links}</div></div></div>
        <div id="respond">{comments}</div></div><div id="secondary">{noise}</div></div>""",
    "divisions": """<div class="left"><p>{noise} {noise}</p></div>
        <div class="right"><div class="big">{title}</div>{divisions}</div>""",
}


def generate_site_pages(layout, num_pages):
    """Yield (HTML, expected article blocks) pairs for the given layout."""
    rng = random.Random(num_pages)
    legal_text = prose(rng, 4)
    block_templates = ["<p>{}</p>"] * 4 + [
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote>{}</blockquote>",
    ]
    comment_template = "<div><div>{}</div><p>{}</p></div>"
    for _ in range(num_pages):
        title, blocks = prose(rng, 1), [prose(rng, 3) for _ in range(rng.randint(3, 9))]
        parts = {
            "body": (rng.choice(block_templates).format(block) for block in blocks),
            "sections": (f"<section><p>{block}</p></section>" for block in blocks),
            "divisions": (f"<div>{block}</div>" for block in blocks),
            "links": (
                f"<p><a href='/'>{prose(rng, 1)}</a></p>"
                for _ in range(rng.randint(2, 9))
            ),
            "comments": (
                comment_template.format(prose(rng, 1), prose(rng, 4))
                for _ in range(rng.randint(2, 12))
            ),
        }
        rendered_parts = {name: "".join(part) for name, part in parts.items()}
        page = LAYOUTS[layout].format(
            title=title, noise=prose(rng, 2), legal=legal_text, **rendered_parts
        )
        yield page, [title, *blocks]


def infer_wrapper_from_html(*sources):
    return infer_wrapper([parse_html(source) for source in sources])


def extract_article_blocks(*sources):
    wrapper = infer_wrapper_from_html(*sources)
    return list(map(ArticleExtractor(wrapper).blocks, wrapper.nodes))


@pytest.mark.parametrize(
    ("sources", "expression"),
    [
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#text</>)?<p>#text</>"),
        (["<ol><li>a</ol>", "<ol><li>b<li>c<li>d</ol>"], "<ol>(<li>#text</>)+</>"),
        (["<div>a</div><div>b", "<div>c</div><div>d"], "<div>#text</><div>#text</>"),
        (["<div>a</div>", "<div>a</div><div>b</div>", ""], "(<div>#text</>)*"),
        (["<dt>a<dd>b", "<dt>a<dd>b<dt>c<dd>d"], "((<dt>#text</>)?(<dd>#text</>)?)+"),
    ],
)
def test_mismatches_become_optional_or_repeated_groups(sources, expression):
    assert str(infer_wrapper_from_html(*sources)) == f"<#page>{expression}</>"


TAG_SOUP = st.lists(
    st.sampled_from(
        "<div> </div> <p> </p> <h1> <ul> <li> </ul> <td> <article> <nav> </nav> <br> x y <".split()
        + [
            "<div class=a>",
            "<a href=x>",
            "<span hidden>",
            "<!--",
            "-->",
            "&#",
            "<header>",
        ]
    ),
    max_size=14,
).map("".join)


@settings(max_examples=400, deadline=None)
@given(st.lists(TAG_SOUP, min_size=1, max_size=5))
def test_wrapper_matches_all_input_pages(sources):
    def serialize(node):
        children = "".join(map(serialize, node.children))
        return TEXT_TAG if node.tag == TEXT_TAG else f"<{node.label}>{children}</>"

    wrapper = infer_wrapper_from_html(*sources)
    for page, blocks in zip(wrapper.nodes, extract_article_blocks(*sources)):
        assert re.fullmatch(str(wrapper), serialize(page))
        remaining_texts = (node.text for node in page.texts())
        assert all(block in remaining_texts for block in blocks)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("count", [4, 40])
def test_extracts_articles_from_each_layout(layout, count):
    sources, expected = zip(*generate_site_pages(layout, count))
    assert extract_article_blocks(*sources) == list(expected)


@pytest.mark.parametrize("layout", sorted(set(LAYOUTS) - {"meaningless names"}))
@pytest.mark.parametrize("copies", [1, 5])
def test_extracts_article_from_single_or_duplicated_page(layout, copies):
    [(source, expected)] = generate_site_pages(layout, 1)
    assert extract_article_blocks(*[source] * copies) == [expected] * copies


def test_supports_multiple_layouts_per_host():
    layouts = ("semantic", "meaningless names", "table", "sections")
    sources, expected = zip(
        *(
            page
            for n, name in enumerate(layouts)
            for page in generate_site_pages(name, 6 + n)
        )
    )
    assert extract_article_blocks(*sources) == list(expected)


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a<b>b</B>\n c&nbsp;&amp;lt;&#x1F600;<p>d<br>e<br> <br>f",
            ["ab c &lt;😀", "d e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><p title='a>b'>1 < 2<!-- <p>y -->",
            ["1 < 2"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg/><button>f</p><p>g<style>h",
            ["ae", "g"],
        ),
        ("<nav>menu</nav><div class=ad>buy</div><footer>end</footer>", []),
        ("<div>" * 5000 + "deep", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behavior(source, blocks):
    assert extract_article_blocks(source) == [blocks]


def test_batches_large_host_and_preserves_edge_case_rows(spark, either_plan):
    sources, expected = zip(*generate_site_pages("no names", 60))
    rows = [
        (n, f"https://me@Big.example:80/{n}", source)
        for n, source in enumerate(sources)
    ]
    long_article = [f"block {n}" for n in range(30_000)]
    edge_case_rows = [
        (None, None, None),
        (60, "::", ""),
        *[(61, "a.example", "<p>".join(long_article))] * 2,
    ]
    pages_df = table(spark, rows + edge_case_rows, PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "batch", "text")}
    )
    texts = [
        text for _, text in values(extract_main_text(pages_df, 20), "page_id", "text")
    ]
    assert texts == [
        "\n\n".join(blocks)
        for blocks in ([], *expected, [], long_article, long_article)
    ]
    batch_sizes = values(
        infer_wrappers(pages_df, 20).where("host = 'big.example'"), "pages"
    )
    assert len(batch_sizes) >= 3 and sum(size for (size,) in batch_sizes) == 60
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()


def test_page_texts_match_article_elements(spark, fleet_dir):
    expected = []
    for page_id, url, source in values(queries.read_table(spark, fleet_dir, "pages")):
        parts = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert values(queries.page_texts(spark, fleet_dir)) == expected
