"""Tests that main-text extraction recovers articles embedded in synthetic HTML templates."""

import html
import random
import re
from collections import Counter

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskframe.llm import jobs, wrappers
from riskframe.llm.dom import Node
from riskframe.llm.wrappers import (
    Slot,
    extract_main_text,
    extract_host_articles,
    simple_tree_matching,
)
from riskframe.sources.workspace import create_local_dataframe
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
BOILERPLATE_TEXT = (
    "All rights reserved by the owners of this site, who accept no liability for anything at all. "
    * 20
)
TEMPLATES = {
    "marked": (
        "<header><h1>Site</h1><nav><a href=/>{noise}</a></nav></header><div class='cookieNotice'>We use cookies</div>"
        "<div class='page has-sidebar'><main><article><header><h1>{title}</h1></header>{body}"
        "<div class=ad>{noise}</div><form><label>Mail</label><button>Send</button></form>"
        "<script>document.write('</p>')</script></article>"
        "<section id=comments><article><p>{noise}</p></article></section></main><aside>{noise}</aside></div>"
        "<footer>{noise}</footer>"
    ),
    "unmarked": (
        f"<div><h1>Site</h1><a href=/>Home</a></div>{{optional}}<div><div><p>{BOILERPLATE_TEXT}</p><p>{{noise}}</p></div>"
        "<div><h1>{title}</h1><div>{body}<div>Tell your friends about us</div>"
        "<ul><li><a href=/a>{noise}</a><li><a href=/b>{noise}</a></ul></div></div></div><div>Imprint</div>"
    ),
    "table": f"<form><table><tr><td>{BOILERPLATE_TEXT[:99]}<td><h1>{{title}}</h1>{{body}}<p>Back to top</table></form>",
}
HTML_FRAGMENTS = [
    *"<>&x '/",
    "<![x",
    "&#" + "9" * 5000,
    "<td>",
    "<li>",
    "<h1 class=header>",
]
HTML_FRAGMENTS += re.findall("<[^>]*>", TEMPLATES["marked"])


def generate_site_pages(
    template_name: str, n_pages: int, seed: int = 0
) -> list[tuple[str, str]]:
    rng, pages = random.Random(seed), []
    for _ in range(n_pages):
        title, paragraphs = generate_text(rng, 5), [
            generate_text(rng, rng.randint(20, 60)) for _ in range(rng.randint(1, 6))
        ]
        optional_banner = rng.choice(["", "<center>Closed on Sundays</center>"])
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        page = TEMPLATES[template_name].format(
            title=title,
            body=body,
            noise=generate_text(rng, 6, "or"),
            optional=optional_banner,
        )
        pages.append((page, "\n\n".join([title, *paragraphs])))
    return pages


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_learns_wrapper_per_host_even_when_host_is_split(request, session):
    page_counts = {"marked": 1, "unmarked": 300, "table": 12}
    pages = [
        (f"https://{name}.example/news", *page)
        for name, n_pages in page_counts.items()
        for page in generate_site_pages(name, n_pages)
    ]
    pages_df = create_local_dataframe(
        request.getfixturevalue(session),
        [(i, *page[:2]) for i, page in enumerate(pages)],
        PAGE_SCHEMA,
    )
    assert sorted(extract_main_text(pages_df).collect()) == [
        (i, url, text) for i, (url, _, text) in enumerate(pages)
    ]


def test_removing_unmarked_boilerplate_requires_multiple_pages():
    html_pages, articles = zip(*generate_site_pages("unmarked", 3), strict=True)
    assert (
        extract_host_articles(html_pages) == list(articles)
        and "All rights" in extract_host_articles(html_pages[:1])[0]
    )


def test_duplicates_near_duplicates_and_frequent_paragraph_are_not_boilerplate():
    (page, article), *other_pages = generate_site_pages("marked", 4)
    pages = [(page, article)] * 10 + [
        (page.replace("Site", f"Site {i}"), article) for i in range(10)
    ]
    pages += [
        (page.replace("</h1></header><p>", f"</h1></header><p>{i}</p><p>"), article)
        for i in range(10)
    ]
    expected = [article] * 20 + [
        article.replace("\n\n", f"\n\n{i}\n\n", 1) for i in range(10)
    ]
    for extra_pages in ([], other_pages):
        assert extract_host_articles(
            [page for page, _ in pages + extra_pages]
        ) == expected + [text for _, text in extra_pages]
    html_pages = [page for page, _ in generate_site_pages("marked", 20)]
    html_pages[::2] = [
        page.replace("<div class=ad>", "<p>So it goes.<div class=ad>")
        for page in html_pages[::2]
    ]
    assert (
        sum(text.endswith("So it goes.") for text in extract_host_articles(html_pages))
        == 10
    )


def test_boilerplate_article_element_does_not_override_main_content():
    html_pages, articles = zip(*generate_site_pages("unmarked", 10), strict=True)
    boilerplate = "<article><h1>About this site</h1><p>We have brought you the news for many years.</p></article>"
    assert extract_host_articles([page + boilerplate for page in html_pages]) == list(
        articles
    )


def test_preserves_headline_shared_by_a_few_articles():
    pages = [
        f"<article><h1>Live updates</h1><p>{generate_text(random.Random(seed), 30)}"
        for seed in range(3)
    ]
    assert all(
        text.startswith("Live updates\n\n") for text in extract_host_articles(pages)
    )


def test_handles_block_elements_html_entities_and_whitespace():
    page = "<title>T</title><article><h1>A &amp; B</h1><p><b>one<br>t<i>w</i>o\n &#x1F600;&nbsp;&lt;p&gt;<p> </p>x<hr>y"
    page += "<p hidden>z</p><!-- <p>no --><ul><li>a<li>b"
    assert extract_host_articles([page]) == [
        "A & B\n\none two 😀 <p>\n\nx\n\ny\n\na\n\nb"
    ]


def test_tree_matching_preserves_order_and_ancestry():
    def build_tree(node_cls, tag, *children):
        return node_cls(
            tag, frozenset(), [build_tree(node_cls, *child) for child in children]
        )

    slot = build_tree(Slot, "body", ["nav"], ["div", ["h1"], ["p"]], ["footer"])
    page = build_tree(
        Node, "body", ["footer"], ["div", ["p"]], ["div", ["h1"], ["p"], ["p"]], ["nav"]
    )
    assert simple_tree_matching(slot, page) == (8, [(1, 2, [(0, 0, []), (1, 1, [])])])


@pytest.mark.parametrize("n_sections", [20, 500])
def test_removes_boilerplate_after_long_article(n_sections):
    rng = random.Random(1)
    sections = [
        (generate_text(rng, 4), generate_text(rng, 30)) for _ in range(n_sections)
    ]
    body = "".join(
        f"<h2>{heading}</h2><p>{paragraph}</p>" for heading, paragraph in sections
    )
    page = TEMPLATES["unmarked"].format(
        title="Long", body=body, noise=generate_text(rng, 6, "or"), optional=""
    )
    html_pages, articles = zip(*generate_site_pages("unmarked", 10), strict=True)
    assert extract_host_articles([page, *html_pages]) == [
        "\n\n".join(["Long", *map("\n\n".join, sections)]),
        *articles,
    ]


def test_vectorized_tree_matching_matches_scalar_implementation(monkeypatch):
    rng = random.Random(2)

    def build_random_tree(node_cls, tag, *max_widths):
        child_tags = (
            rng.choices(["div", "p", "h2"], k=rng.randint(0, max_widths[0]))
            if max_widths
            else []
        )
        names = frozenset(rng.choice(["a", "a", "ab"]))
        return node_cls(
            tag,
            names,
            [
                build_random_tree(node_cls, child_tag, *max_widths[1:])
                for child_tag in child_tags
            ],
        )

    pairs = [
        (build_random_tree(Slot, "body", 70, 3), build_random_tree(Node, "body", 70, 3))
        for _ in range(40)
    ]
    vectorized_results = [simple_tree_matching(*pair) for pair in pairs]
    monkeypatch.setattr(wrappers, "_MIN_PAIRS_FOR_ARRAYS", 10**9)
    assert vectorized_results == [simple_tree_matching(*pair) for pair in pairs]


def test_preserves_text_in_very_deep_and_very_wide_pages():
    wide_pages = [
        "<article>" + "".join(f"<div>{page} {i}</div>" for i in range(3000))
        for page in "ab"
    ]
    assert [text.count("\n\n") for text in extract_host_articles(wide_pages)] == [
        2999,
        2999,
    ]
    deep_pages = [
        f"<article>{'<div>' * 5000}{page}<script>no</script>" for page in "ab"
    ]
    assert extract_host_articles(deep_pages) == ["a", "b"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join), max_size=4))
def test_handles_malformed_html_regardless_of_page_order(html_pages):
    assert (
        extract_host_articles(html_pages)
        == extract_host_articles(html_pages[::-1])[::-1]
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "?", None),
        (3, "x.example/1", ""),
        *[(4, "//y", "b")] * 2,
    ]
    pages_df = create_local_dataframe(spark, rows, PAGE_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("text", "host", "cohort")}
    )
    expected = [
        (*row[:2], text)
        for row, text in zip(rows, ["a", "a", "", "", "b", "b"], strict=True)
    ]
    assert sorted(map(tuple, extract_main_text(pages_df).collect()), key=str) == sorted(
        expected, key=str
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_deduplicates_rows_before_cohort_extraction_without_changing_text(
    spark, monkeypatch
):
    rows = [
        (i, f"//x.example/{i}", page)
        for i, (page, _) in enumerate(generate_site_pages("unmarked", 40))
    ]
    rows += [(None, None, "<p>a"), (None, None, "<p>b"), (None, "//y.example", None)]
    baseline_counts = Counter(
        extract_main_text(create_local_dataframe(spark, rows, PAGE_SCHEMA)).collect()
    )

    original_extract = wrappers._extract_by_cohort
    input_sizes = []
    monkeypatch.setattr(
        wrappers,
        "_extract_by_cohort",
        lambda *args: input_sizes.append(args[0].count()) or original_extract(*args),
    )
    duplicated_df = create_local_dataframe(
        spark, rows + [rows[0], rows[40]] * 2000, PAGE_SCHEMA
    ).repartition(5)
    actual_counts = Counter(extract_main_text(duplicated_df).collect())
    assert actual_counts == {
        row: 2001 if row.page_id == 0 or row.text == "a" else 1
        for row in baseline_counts
    }
    assert input_sizes == [len(rows)]


def test_page_articles_job_extracts_article_element_text(spark, small_dir):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{small_dir}/pages.parquet").values:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        words_by_block = [
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        ]
        text = "\n\n".join(" ".join(block) for block in words_by_block if block)
        expected.append((page_id, url, text, len(text)))
    assert sorted(jobs.page_articles(spark, small_dir).collect()) == sorted(expected)
