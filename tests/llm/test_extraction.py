"""Test article extraction on synthetic web pages with known main text."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import collect_row_counts
from tests.llm.made_up import prose, table
from wardledger.llm.extraction import COHORT_BYTES, extract_main_text
from wardledger.llm.html_tree import parse_page
from wardledger.llm.wrappers import Slot, align, extract_articles

LAYOUTS = {
    "semantic": (
        "<header><h1>Our site</h1></header><nav>{links}</nav><div class=ad>{advert}</div><main><article>"
        "<header><h1>{title}</h1></header>{body}<div class='share-bar'>Share</div></article>"
        "<section id=comments><article>{comments}</article></section></main><aside>{advert}</aside>"
        "<footer>{notice}</footer>"
    ),
    "meaningless classes": (
        "<div class=a>{links}</div><div class=b>{notice}</div><div class=c><h1>{title}</h1>"
        "<div class=d>{body}<p>Like this? Tell your friends about us.</p></div>"
        "<div class=e>{comments}</div></div><div class=f><p>{advert}</p></div>"
    ),
    "no classes": (
        "<div>{links}</div>{banner}<div><div><p>{advert}</div><div><h1>{title}</h1>{body}{links}</div></div>"
        "<div><p>{notice}</div>"
    ),
    "boxes in the article": (
        "<div class='page with-sidebar'><article class='post tag-social'><h2>{title}</h2>"
        "<div class=box>{advert}</div>{body}</article><div class=side>{notice}</div></div>"
    ),
    "table": (
        "<form id=page><table><tr><td colspan=2>{notice}<tr><td>{links}<td><h1>{title}</h1>{lines}"
        "<tr><td>{advert}</table></form>"
    ),
}


def make_site(layout, num_pages):
    rng = random.Random(layout)
    notice = prose(rng, 120)
    adverts = [prose(rng, 25) for _ in range(3)]
    pages = {}
    for _ in range(num_pages):
        title, paragraphs = prose(rng, 5), [
            prose(rng, rng.randint(3, 50)) for _ in range(rng.randint(1, 12))
        ]
        fragments = {
            "links": "<ul>"
            + "".join(
                f"<li><a href='/x'>{prose(rng, 4)}</a>"
                for _ in range(rng.randint(2, 9))
            )
            + "</ul>",
            "comments": "".join(
                f"<div><b>{prose(rng, 1)}</b><p>{prose(rng, 30)}</div>"
                for _ in range(rng.randint(0, 12))
            ),
            "banner": rng.choice(["", "<div><p>We are closed on Sunday.</div>"]),
            "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            "lines": "<br>".join(paragraphs),
        }
        markup = LAYOUTS[layout].format(
            title=title, notice=notice, advert=rng.choice(adverts), **fragments
        )
        head = f"<html><head><title>{title}</title></head><body class=has-sidebar>"
        pages[head + markup] = " ".join([title, *paragraphs])
    return pages


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    pages = make_site(layout, 40)
    assert extract_articles(list(pages)) == list(pages.values())


@pytest.mark.parametrize("tree_bytes", [0, 20_000])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_tree_memory_limit_does_not_affect_results(layout, tree_bytes):
    pages = make_site(layout, 40)
    assert extract_articles(list(pages) * 2, tree_bytes) == list(pages.values()) * 2


def test_detecting_non_semantic_template_requires_multiple_pages():
    pages = make_site("meaningless classes", 10)
    assert all(
        extract_articles([markup]) != [article] for markup, article in pages.items()
    )


def test_article_revisions_are_not_treated_as_boilerplate():
    markup, article = next(iter(make_site("semantic", 1).items()))
    revisions = [
        markup.replace("</article>", f"<p>Update {n}</article>", 1) for n in range(6)
    ]
    assert extract_articles([markup, markup, *revisions]) == [article] * 2 + [
        f"{article} Update {n}" for n in range(6)
    ]


def test_tree_alignment_preserves_order_and_ancestry():
    wrapper = Slot("body")
    assert (
        align(wrapper, parse_page("<h1>a</h1><div><p>b</p></div><table>c</table>")) == 1
    )
    assert (
        align(
            wrapper,
            parse_page(
                "<div><p>x<p>y</div><h1>z</h1><section><table>w</table></section>"
            ),
        )
        == 4
    )
    assert sorted(slot.label for slot in wrapper.children) == [
        "div",
        "h1",
        "h1",
        "section",
        "table",
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p>a &amp;amp; b&#233;&#x21; &lt;p&gt;\n\t c&nbsp;d</p>",
            "a &amp; bé! <p> c d",
        ),
        ("<P title='a > b'>un<B>bro</b>ken<br>line<p>next", "unbroken line next"),
        (
            "<script>s = '</p><p>x'</script><style>p{}</style><!-- <p>y -->1 < 2",
            "1 < 2",
        ),
        (
            "<p>shown<span hidden>not <span>this</span></span> too<p style='display: none'>no",
            "shown too",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off<a href='", "cut off"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("<p>&#" + "9" * 5000, "\ufffd", id="endless reference"),
        pytest.param(
            "<article>" + "<div class=x>a</div><p>b" * 3000,
            " ".join("ab" * 3000),
            id="wide",
        ),
    ],
)
def test_handles_edge_case_markup(markup, text):
    assert extract_articles([markup, markup + " "]) == [text] * 2


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div> </div> <p> <h1> <li> <td> <article> <section> <nav> <a/href> </a> < x y".split()
            )
        ),
        max_size=4,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(pages):
    assert all(
        text == " ".join(text.split())
        for text in extract_articles(["".join(page) for page in pages])
    )


def test_extracts_every_row_using_its_host_template(spark):
    rows = [
        (None, None, None, ""),
        (None, "no url", "<p>text", "text"),
        *[(1, "http://a.example", "", "")] * 2,
    ]
    for host, layout in enumerate(LAYOUTS):
        urls = [f"https://site{host}.example/a", f"HTTP://user@SITE{host}.example:80?b"]
        rows += [
            (n, urls[n % 2], *page)
            for n, page in enumerate(
                make_site(layout, 300 if host == 1 else 20).items()
            )
        ]
    result_df = extract_main_text(
        table(spark, rows, page_id="int64", url="string", html="string")
    )
    assert collect_row_counts(result_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_very_large_pages_share_cohort_wrapper(spark):
    script = f"<script>{'x' * (COHORT_BYTES // 2)}</script>"
    rows = [
        (n, f"https://site{host}.example/{n}", markup + script, article)
        for host, (layout, num_pages) in enumerate(
            [("meaningless classes", 6), ("boxes in the article", 9)]
        )
        for n, (markup, article) in enumerate(make_site(layout, num_pages).items())
    ]
    result_df = extract_main_text(
        table(spark, rows, page_id="int64", url="string", html="string")
    )
    assert collect_row_counts(result_df) == Counter(
        (page_id, url, text) for page_id, url, _, text in rows
    )
