"""Test main text extraction from HTML. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_words, table
from tests.support import assert_same_rows, collect_rows
from tests.test_physical_plans import explain_plan
from trendlens.llm import html_extraction
from trendlens.llm.html_blocks import parse_page_blocks
from trendlens.llm.html_extraction import BoilerplateRule, extract_main_text
from trendlens.llm.queries import page_texts
from trendlens.llm.suffix_array import max_shared_page_counts, suffix_array
from trendlens.sources.scratch import ScratchSpace

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = "We store small files on your device to learn how you use this site"
ADVERTS = [
    "Buy one pair of boots and get the second for half the price",
    "Cheap flights",
]

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)


def extract_texts(spark, pages, rule=BoilerplateRule()):
    rows = [
        (page_id, f"https://site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows), rule)
    return [row.text for row in sorted(result_df.collect())]


def build_page_without_semantic_markup(paragraphs, number):
    """Build a page whose boilerplate can only be detected by its repetition across pages."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs[1:])
    return (
        f"<div class=a>The Daily Example</div><div class=b>{COOKIE_NOTICE}</div><div class=c>"
        f"<h1>{paragraphs[0]}</h1><div class=d>{ADVERTS[number % 2]}</div>{body}<p>Tell a friend"
        f"</div><div class=e>Page {number} is published by Example Press and may not be copied "
        "without the written permission of its editors</div>"
    )


@pytest.fixture(scope="module")
def articles():
    rng = random.Random(8)
    return [
        [" ".join(generate_words(rng, n)) for n in (6, 40, 3, 25)] for _ in range(120)
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1), st.integers(1, 7)
)
def test_shared_page_counts_match_brute_force(pages, window_size):
    tokens = [
        token for page_id, page in enumerate(pages) for token in [*page, 10 + page_id]
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    windows = [tokens[start : start + window_size] for start in range(len(tokens))]
    suffix_order, _ = suffix_array(np.array(tokens), window_size)
    assert [windows[start] for start in suffix_order] == sorted(windows)

    page_counts = [
        len({page_id for page_id, other in zip(page_ids, windows) if other == window})
        for window in windows
    ]
    expected = [
        max(page_counts[max(n - window_size + 1, 0) : n + 1])
        for n in range(len(tokens))
    ]
    assert (
        max_shared_page_counts(
            np.array(tokens), np.array(page_ids), window_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_pages", [256, 10, 1])
def test_removes_low_frequency_boilerplate_at_any_shard_size(
    spark, articles, shard_pages
):
    site_articles = [*articles, articles[0], articles[0]]
    sidebars = [
        " ".join(f"side{n // 2}x{word_index}" for word_index in range(12))
        for n in range(len(site_articles))
    ]
    pages = [
        f"{build_page_without_semantic_markup(article, n)}<div class=f>{sidebars[n]} seen{n}</div>"
        for n, article in enumerate(site_articles)
    ]
    pages += [f"<div class=b>{COOKIE_NOTICE}</div>", *[None] * 9]
    actual = extract_texts(spark, pages, BoilerplateRule(shard_pages=shard_pages))
    assert actual == ["\n\n".join(article) for article in site_articles] + [""] * 10


def test_windows_unique_to_one_shard_use_compact_digests_and_are_not_counted():
    blocks = [parse_page_blocks(" ".join(f"word{n}" for n in range(20_000)))]
    pages = pa.table(
        {"blocks": pa.array(blocks, pa.list_(html_extraction._BLOCK_TYPE))}
    )
    shard = {
        "host": 1,
        "shards": 4,
        "shard": 0,
        "pages": html_extraction._serialize_table(pages),
    }
    rule = BoilerplateRule()
    digests = html_extraction._list_digests(shard, 0, 1, rule)["counts"].to_pylist()
    assert sum(map(len, digests)) < 2.5 * 20_000

    def count_entries(shared_digests):
        counts = html_extraction._count_windows(
            shard | {"digests": shared_digests}, 0, 1, rule
        )
        return len(html_extraction._decode_counts(counts["counts"].to_pylist())[0])

    assert (count_entries(None), count_entries(digests)) == (1, 19_995)


def test_bucketed_join_avoids_shuffle_and_leaves_catalog_unchanged(spark):
    tables_before = spark.catalog.listTables()
    with ScratchSpace(spark, "test") as scratch:
        left_df, right_df = (
            scratch.save_bucketed(spark.range(size), 3, ["id"]) for size in (50, 20)
        )
        joined_df = left_df.join(right_df.hint("merge"), "id")
        assert "Exchange" not in explain_plan(joined_df) and joined_df.count() == 20
    assert spark.catalog.listTables() == tables_before


def test_keeps_duplicate_articles_and_frequently_quoted_passages(spark, articles):
    quoting_articles = [[*article, articles[0][1]] for article in articles[1:8]]
    site_articles = (
        [articles[0]] * 4
        + quoting_articles
        + articles[8:20]
        + [["Brief", "Very short"]]
    )
    actual = extract_texts(
        spark,
        [
            build_page_without_semantic_markup(article, n)
            for n, article in enumerate(site_articles)
        ],
    )
    assert actual == ["\n\n".join(article) for article in site_articles]


def test_boilerplate_only_page_returns_empty_text(spark, articles):
    pages = [
        build_page_without_semantic_markup(article, n)
        for n, article in enumerate(articles[:9])
    ]
    assert (
        extract_texts(spark, [f"<div class=b>{COOKIE_NOTICE}</div>", *pages])[0] == ""
    )


def test_keeps_article_when_host_has_only_duplicate_pages(spark, articles):
    page_template = "<div class=a><h1>{}</h1></div><div class=b><p>{}<p>{}</div><div class=c>{}</div>"
    assert (
        extract_texts(spark, [page_template.format(*articles[0])] * 9)
        == ["\n\n".join(articles[0])] * 9
    )
    duplicate_pages = [
        page_template.format(*article) + f"<div>{COOKIE_NOTICE}</div>"
        for article in articles[:2] * 2
    ]
    assert extract_texts(spark, duplicate_pages) == [
        "\n\n".join(article) for article in articles[:2] * 2
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a \n\t<b>b</B>c<br>d", ["a bc d"]),
        ("d&nbsp;&amp;&#x41;&eacute; &lt;p&gt; 1 < 2", ["d &Aé <p> 1 < 2"]),
        (
            "<title>t</title><script>'</p>'</script><!-- <p>c --><style>p{}</style>x",
            ["x"],
        ),
        ('<p title="a>b">one<p><b>two<br><p>three</i></div>', ["one", "two", "three"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>", [*"abcde"]),
        (
            "<header>h</header><nav>n</nav><p>x</p><aside>a</aside><footer>f</footer>",
            ["x"],
        ),
        (
            "out<article><header><h1>t</h1></header>x<form>f</form></article>out",
            ["t", "x"],
        ),
        ("<main><p>x<div id=userComments><article>c</article></div></main>", ["x"]),
        ("<article>x<article>reply</article>y</article>", ["x", "y"]),
        ("<p>x<span class=ad>a</span><span hidden>h</span><button>b</button>y", ["xy"]),
        (
            "<div class='has-sidebar'><p class=shadow>x</p><div role=navigation>n</div></div>",
            ["x"],
        ),
        ("<form><div class=menu>m</div><main>x</main></form>", ["x"]),
        ("<form><div class=menu>m</div><article>x</article></form>", ["x"]),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div>see <a href=/b>b</a>",
            ["see b"],
        ),
        ("<div>x<div><h3>2 Comments</h3><p>first<p>second</div>y</div>", ["x", "y"]),
        (
            "<article><li><a href=a>x</a></li>y<p><a href=a>a<a href=b>b<a href=c>c",
            ["x", "y"],
        ),
        (
            "<div class=css-3ad9><pre>x <span class=comment># y</span></pre></div>",
            ["x # y"],
        ),
        ("<b><nav>menu</b> more</nav>x", ["x"]),
        ("<div>outside</div><article></article>", []),
        ("<p>x<script>never closed<p>y", ["x"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_content_blocks_from_markup(page, blocks):
    assert [
        block.text for block in parse_page_blocks(page) if not block.is_furniture
    ] == blocks


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"word{n}" for n in range(300_000))
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "no host", "é🌱"),
        (3, "x://a", f"<p>{long_text}"),
    ]
    rows += [(4, "x://A/b", "<p>twice")] * 2 + [(5, "x://b", "<nav>only a menu</nav>")]
    expected_texts = ["", "", "é🌱", long_text, "twice", "twice", ""]
    result_df = extract_main_text(table(spark, PAGES_SCHEMA, rows)).select(
        "page_id", "url", "text", "n_chars"
    )
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)]
    assert_same_rows(collect_rows(result_df), expected)
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        words = [
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        ]
        return "\n\n".join(" ".join(block) for block in words if block)

    pages = collect_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    result_df = page_texts(spark, sample_dir).select("page_id", "text")
    assert dict(collect_rows(result_df)) == {
        page_id: extract_article(page) for page_id, _, page in pages
    }
