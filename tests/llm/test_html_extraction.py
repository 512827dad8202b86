"""Tests for main-text extraction from HTML. All pages here are synthetic."""

import html
import random
import re
from collections import Counter
from functools import cache
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seatcast.llm import jobs
from seatcast.llm.html_extraction import longest_common_subsequence, extract_main_text
from tests.llm.support import generate_text, with_conflicting_columns

PAGES_SCHEMA = "url string, html string"


def extract_texts(spark, pages, **options):
    df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)], f"n int, {PAGES_SCHEMA}"
    )
    return [row.text for row in extract_main_text(df, **options).orderBy("n").collect()]


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to identify the article."""
    lines = [
        "Welcome to the site",
        f"More in {section}",
        *paragraphs,
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_longest_common_subsequence_matches_recursive_reference(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == lcs_length(0, 0) and indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize("block_pages", [3, 64])
def test_page_diffing_removes_section_templates_without_semantic_markup(
    spark, block_pages
):
    pages, expected = [], []
    for section in ("news", "sport", "travel"):
        for page_number in range(7):
            paragraphs = [
                generate_text(20, (section, page_number, i)) for i in range(3)
            ]
            url = f"https://Site.example/{section}/{page_number}#top"
            pages.append((url, make_non_semantic_page(section, *paragraphs)))
            expected.append("\n\n".join(paragraphs))
    pages.append(("http://site.example:80/news/3?print=1", pages[3][1]))
    assert extract_texts(spark, pages, block_pages=block_pages) == [
        *expected,
        expected[3],
    ]


def test_removed_lines_match_brute_force_search_for_two_nearest_paths(spark):
    rng = random.Random(0)
    paths = {"/" + "".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(150)}
    long_page_paths = sorted(paths)[:3]
    pages = []
    expected = []
    for path in paths:
        # Each page has one line per path prefix, so pages with closer paths share more lines.
        breadcrumbs = [f"Under {path[:length]}" for length in range(1, len(path) + 1)]
        body_lines = [
            f"Part {n} of {path}"
            for n in range(20_000 if path in long_page_paths else 2)
        ]
        markup = "".join(
            f"<div>{line}</div>" for line in [*breadcrumbs, *body_lines, "The end"]
        )
        pages.append((f"http://site.example{path}", markup))
        second_longest_prefix_len = sorted(
            len(commonprefix([path, other])) for other in paths - {path}
        )[-2]
        expected.append(
            "\n\n".join([*breadcrumbs[second_longest_prefix_len:], *body_lines])
        )
    assert extract_texts(spark, pages, block_pages=5) == expected


def test_distinguishes_alternating_templates_on_same_host(spark):
    template = (
        "<div>Top of skin {0}</div><div>Story {1}</div><div>End of skin {0}</div>"
    )
    pages = [(f"http://site.example/{n}", template.format(n % 4, n)) for n in range(8)]
    assert extract_texts(spark, pages) == [f"Story {n}" for n in range(8)]


def test_does_not_diff_pages_across_hosts(spark):
    pages = [
        (f"http://{host}.example/a", make_non_semantic_page("news", host))
        for host in ("one", "two")
    ]
    assert all(
        text.startswith("Welcome to the site") for text in extract_texts(spark, pages)
    )


SEMANTIC_HTML_CASES = {
    """<!DOCTYPE html><head><title>Title</title><style>p{}</style><script>"</p><p>x"</script></head>
    <body class="has-sidebar"><header>Site</header><nav><a href="/">Home</a></nav>
    <div id="cookie-notice">We use cookies</div><!-- <p>hidden --><div class="page with-sidebar">
    <article><header><h1>Head&shy;line &amp; more</h1></header><p>One <b>bo</b>ld
      word<br>next&#32;&#x41;<button>Like</button><p class="ad">Buy<p title='a > b'>1 &lt; 2 < 3
    <ul><li>first<li hidden>never<li>second</ul><form><p>Subscribe</form><aside>Also</aside>
    <section class="comments"><article><p>Nice post</article></section></article>
    <div>Unlabelled remark</div></div><footer>End""": (
        "Head\xadline & more\n\nOne bold word next A\n\n1 < 2 < 3\n\nfirst\n\nsecond"
    ),
    "<h1>Above</h1><main><p>Inside the main part</main><div>Below</div>": (
        "Above\n\nInside the main part"
    ),
    "<div><a href=/>Home</a> | <a href=/b>Back</a></div><P>See <a href=/c>this</a>.": "See this.",
    '<div>Site</div><article class="post category-social"><p>Kept</article>': "Kept",
    '<p>Site<div class="content-sidebar-wrap"><h1>Head</h1><p>Kept<div class=sidebar>Long, gone': (
        "Site\n\nHead\n\nKept"
    ),
    "<form><nav>Menu</nav><h1>Head</h1><p>Kept<form><p>Find</form></form>": "Head\n\nKept",
    '<a name="top"/><p>Kept': "Kept",
    '<article><section id="related-work"><h2 id="share">Share</h2></section><div id=comments>No': (
        "Share"
    ),
    "<article><h1>Head</h1><p>Kept</article><article><p>A reader's remark": "Head\n\nKept",
    "<article><p>Short</article><div>" + "a reader writes on " * 50: "Short",
    "<h1>Head</h1><p>The story</p><article><p>Teaser</article>": "Head\n\nThe story",
    "no markup at all": "no markup at all",
    "<p>cut off <a href='": "cut off",
    "<p>before</p><script>never closed": "before",
    "</div></p><p>stray &#" + "9" * 5000 + ";": "stray \N{REPLACEMENT CHARACTER}",
    "<div>" * 20_000 + "deep": "deep",
    "<p>line</p>" * 30_000: "\n\n".join(["line"] * 30_000),
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def test_falls_back_to_markup_heuristics_without_a_page_to_diff(spark):
    assert extract_texts(
        spark, [(None, markup) for markup in SEMANTIC_HTML_CASES]
    ) == list(SEMANTIC_HTML_CASES.values())


def test_keeps_shared_article_paragraphs_and_removes_shared_widgets(spark):
    template = "<article><h1>Story {0}</h1><p>The same sentence.</p><div>Print this</div></article>"
    pages = [(f"http://site.example/{n}", template.format(n)) for n in range(3)]
    assert extract_texts(spark, pages) == [
        f"Story {n}\n\nThe same sentence." for n in range(3)
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_table(spark):
    pages = [
        ("http://a.example/1", make_non_semantic_page("news", word))
        for word in ("one", "one", "two")
    ]
    pages += [("http://a.example/2", None), ("not a url", "<p>three")]
    df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA), "version", "text", "row", "packed"
    )
    actual = extract_main_text(df).select("version", "text").collect()
    assert Counter(actual) == Counter(
        ("x", text) for text in ("one", "one", "two", "", "three")
    )
    assert extract_texts(spark, []) == []


def test_job_extracts_article_text_from_each_sample_page(spark, model_dir):
    expected = []
    for page in jobs.table(spark, model_dir, "pages").orderBy("page_id").collect():
        parts = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert (
        sorted(row[:4] for row in jobs.extract_articles(spark, model_dir).collect())
        == expected
    )
