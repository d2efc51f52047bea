"""Tests for main text extraction from web pages. All sites and pages are synthetic."""

import html
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import jobs, pages
from modelyard.llm.articles import extract_article_lines
from modelyard.llm.markup import extract_page_lines
from modelyard.llm.pages import common_lines, extract_main_text
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import assert_rows, table

SCHEMA = "page_id bigint, url string, html string"

# Templates by host. {fixed} is boilerplate shared by all pages of a host; other fields vary by page.
LAYOUTS = {
    "semantic.test": """<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<div class=x1>{fixed}</div><footer>{other}</footer>
        <section><h2>Comments</h2><article><p>{comment}</p></article></section></article></main>
        <aside><article><p>{other}</article></aside>
        <form><p>{other}</p><button>Go</button></form>""",
    "named.test": """<body class=has-sidebar><div id=cookieBanner>{other}</div><div class=wrap>
        <h1>{title}</h1><div class=post-content>{body}<div class=ad-slot>{other}</div></div>
        <div class=comment-list><p>{comment}</p></div></div><div class=site-footer>{other}</div>""",
    "nameless.test": """<div class=k1><a href=/a>{other}</a></div><div class=k2><p>{fixed}</p></div>
        <div class=k3><div class=k4><h1>{title}</h1>{body}<p class=k5>{fixed}</p></div>
        <div class=k6><div class=k7><p>{comment}</p></div></div></div>
        <div class=k8>{fixed}</div>""",
    "sections.test": """<div class="page with-sidebar"><div><div><h1>{title}</h1><p>{byline}</div>
        <div id=story>{sections}</div><div><div><p>{comment}</div></div></div></div>""",
    "inline.test": """<div><p>{other}<h1>{title}</h1>{body}<div><p>{fixed}</div>
        <h3>2 Comments</h3><p>{comment}</div>""",
    "lead.test": """<div><h1>{title}</h1><p>{lead}</p><div>{rest}</div></div>
        <div><article><p>{comment}</article><article><p>{comment}</article></div>""",
    "deep.test": """<div><div><h1>Site</h1></div><div>{other}</div>
        <div><div><h2>{title}</h2><div class=k1><div>{body}</div></div></div></div></div>""",
    "classes.test": "<div class=k><h1>{title}</h1>{classed}</div><div><p>{other}</div>",
    "table.test": """<form id=page><table><tr><td colspan=2>{fixed}<tr><td><a href=/>{other}</a>
        <td><h1>{title}</h1>{body}<tr><td>{fixed}</table></form>""",
    "flat.test": "<p>{fixed}</p><p>{title}</p>{body}<p>Last line of every page</p>",
    "divs.test": "<div>{fixed}</div><div>{title}</div>{divs}<div>Last line of every page</div>",
}


def extract_single_page(page):
    return "\n".join(extract_article_lines(extract_page_lines(page), []))


def make_site_page(host, number):
    title, *paragraphs = (
        random_text(4 + 25 * min(n, 1), (number, n)) for n in range(3 + number % 3)
    )
    page = LAYOUTS[host].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        divs="".join(f"<div>{text}</div>" for text in paragraphs),
        sections="".join(f"<div><p>{text}</p></div>" for text in paragraphs),
        classed="".join(
            f"<div class=p{n}>{text}</div>" for n, text in enumerate(paragraphs)
        ),
        lead=paragraphs[0],
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        byline=random_text(2, ("author", number)),
        fixed=random_text(70, host),
        other=random_text(8, -number),
        comment=random_text(90, ("comment", number)),
    )
    return f"https://{host}/posts/{number}", page, "\n".join([title, *paragraphs])


def lcs_length(left, right):
    row = [0] * (len(left) + 1)
    for right_line in right:
        prev_row, row = row, [0]
        for column, left_line in enumerate(left):
            row.append(
                max(
                    row[-1],
                    prev_row[column + 1],
                    prev_row[column] + (left_line == right_line),
                )
            )
    return row[-1]


@settings(max_examples=300)
@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2, st.sampled_from([4, 10**6]))
def test_alignment_finds_longest_common_subsequence(
    monkeypatch, left, right, max_cells
):
    monkeypatch.setattr(pages, "_MAX_CELLS", max_cells)
    positions = common_lines(np.array(left), np.array(right))
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[position] in remaining for position in positions
    )
    assert len(positions) == lcs_length(left, right)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p> a\n\t<B>b</B>c &amp;lt; &#233;&nbsp;&eacute;<br/>d", "a bc &lt; é é\nd"),
        ("<script>x = '</p><p>no'</script><!-- <p>no --><p title='a>b'>1 < 2", "1 < 2"),
        (
            "<article><p hidden>no<p style='display: none'>no<p>yes<ul><li>a<li>b</ul>",
            "yes\na\nb",
        ),
        ("<nav><p>no</nav><p>yes<script>cut off", "yes"),
        ("plain text", "plain text"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>end" + "<a '" * 50_000, "end"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=range(8),
)
def test_parses_html_like_a_browser(page, text):
    assert extract_single_page(page) == text


def test_removes_boilerplate_from_all_layouts(spark, any_size, monkeypatch):
    monkeypatch.setattr(pages, "PAGES_PER_SLICE", 3)
    pages_by_id = dict(
        enumerate(
            make_site_page(host, number) for host in LAYOUTS for number in range(1, 8)
        )
    )
    df = table(
        spark, [(n, url, page) for n, (url, page, _) in pages_by_id.items()], SCHEMA
    )
    assert_rows(
        extract_main_text(df),
        [(n, url, text) for n, (url, _, text) in pages_by_id.items()],
    )


def test_extracts_articles_from_sample_pages(spark, medium_dir):
    expected = []
    for page_id, url, page in pd.read_parquet(f"{medium_dir}/pages.parquet").to_numpy():
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, medium_dir), expected)


def test_handles_duplicate_pages_and_edge_cases(spark):
    url, page, text = make_site_page("flat.test", 1)
    next_url, next_page, next_text = make_site_page("flat.test", 2)
    lines = [random_text(3, n) for n in range(20_000)]
    cases = [
        *[(1, url, page, text)] * 2,
        (None, f"{url}/?again#top", page, text),
        (2, next_url, next_page, next_text),
        (3, f"{next_url}-copy", next_page, next_text),
        (4, None, "<p>" + "<p>".join(lines), "\n".join(lines)),
        (5, url, None, ""),
        (6, "::", "", ""),
    ]
    df = with_conflicting_columns(
        table(spark, cases, SCHEMA), "text host shared version"
    )
    assert_rows(
        extract_main_text(df),
        [(n, page_url, expected) for n, page_url, _, expected in cases],
    )
    assert extract_main_text(df.limit(0)).isEmpty()
