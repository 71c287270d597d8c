"""Tests for main-text extraction, using synthetic HTML pages."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from airtally.llm.html_blocks import Page
from airtally.llm.html_extraction import (
    PRIOR_WEIGHTS,
    fit_block_classifier,
    with_main_text,
)
from airtally.llm.min_cut import find_source_side
from tests.builders import make_df
from tests.llm.corpora import get_physical_plan

FIRST, LAST, CHATTER = (
    " ".join([sentence] * 4)
    for sentence in (
        "The river rose all night and the town watched.",
        "By morning the water had gone down again.",
        "I have my own views on this and will air them.",
    )
)
ARTICLE = (
    f"<h1>Flood</h1><p>{FIRST}</p><p>Yes</p><p>{LAST}</p><p>All rights reserved.</p>"
)
TEXT = f"Flood\n{FIRST}\nYes\n{LAST}\nAll rights reserved."
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World news", "Sport")
)

PAGES = {
    "semantic": (
        f"<title>Site</title><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main>"
        f"<article>{ARTICLE}</article><section id=comments><article><p>{CHATTER * 9}</article>"
        f"</section></main><aside><p>{CHATTER}</aside><footer>&copy; Site</footer>",
        TEXT,
    ),
    "class names": (
        f'<body class="comments-open"><div class="cookieBanner"><p>{CHATTER}</p></div>'
        f'<div class="wrap has-sidebar"><div class="entry-content tag-social">{ARTICLE}</div>'
        f'<div class="sidebar">{CHATTER}</div></div>',
        TEXT,
    ),
    "no hints": (
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE}</div><div><div>Weather</div>{LINKS}</div>"
        "</div><div>We use cookies. Read our privacy policy.</div>",
        TEXT,
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{FIRST}<br>Yes<br><br>{LAST}<tr><td>&copy; 2020 Site</table>",
        f"{FIRST}\nYes\n{LAST}",
    ),
    "furniture inside the article": (
        f"<article><header><h1>Flood</h1><div class=byline>By A. Writer</div></header><p>{FIRST}"
        f"<div class=ad>{CHATTER}</div><p>Yes<form><p>{CHATTER}</p><button>Send</button></form>"
        f"<p>{LAST}<ul>{LINKS}</ul></article>",
        f"Flood\n{FIRST}\nYes\n{LAST}",
    ),
    "comments known by their heading": (
        f"<div class=a1>{ARTICLE}</div><div class=a2><h3>12 Comments</h3>"
        + f"<div><p>{CHATTER}</p></div>" * 12,
        TEXT,
    ),
    "teasers beside the article": (
        f'<main class="layout-sidebar"><article>{ARTICLE}<div>Advertisement</div></article>'
        f"<div><article><h3>Also</h3><p>{CHATTER}</article></div></main>",
        TEXT,
    ),
    "sections under a headline": (
        f"<ul>{LINKS}</ul><h1>Flood</h1><div class=story><p>{FIRST}<p>Yes</div><div>{LINKS}</div>"
        f"<div class=story><p>{LAST}<p>All rights reserved.</div><p>{CHATTER}",
        TEXT,
    ),
    "comments as nested articles": (
        f"<article>{ARTICLE}<section><article><p>{CHATTER}</article>"
        f"<article><p>{CHATTER * 20}<article><p>{CHATTER}</article></article></section></article>",
        TEXT,
    ),
    "an article wrapped in another": (
        f"<article><div class=notice><p>{CHATTER}</div><article>{ARTICLE}</article></article>",
        TEXT,
    ),
    "inline adverts": (
        f"<article><h1>Flood</h1><p>{FIRST} <span class=ad>Buy <b>boots</b></span></p>"
        f"<ins class=adsbygoogle>{CHATTER}</ins><p><span class=lead>{LAST}</span></p></article>",
        f"Flood\n{FIRST}\n{LAST}",
    ),
    "an article whose class speaks of comments": (
        f'<article class="post comments-open">{ARTICLE}<p class=post-meta>{CHATTER}</p></article>'
        f"<div class=comments><p>{CHATTER * 9}</div>",
        TEXT,
    ),
    "a wrapper named after its sidebar": (
        f'<div class="layout sidebar-left"><div class=post><h2>Flood</h2><p>{FIRST}<p>{LAST}</div>'
        f"<div class=sidebar><p>{CHATTER}</div></div>",
        f"Flood\n{FIRST}\n{LAST}",
    ),
    "a headline below the name of the site": (
        f"<header><h1>Site</h1></header><article><header><h2>Flood</h2></header><p>{FIRST}",
        f"Flood\n{FIRST}",
    ),
    "generated names": (
        f"<article><h1>Flood</h1><p id=3ad9f>{FIRST}<p class=css-1ad2x>{LAST}</article>",
        f"Flood\n{FIRST}\n{LAST}",
    ),
    "wrapped in a form": (
        f"<form><div class=menu>{LINKS}</div><div>{ARTICLE}</div></form>",
        TEXT,
    ),
    "references and spaces": (
        "<article><P title='a > b'>Fish\n &amp;amp;\tch<b>ip</b>s &lt;3 &#x1F600; 1 < 2"
        '<span hidden>no<span>no</span>no</span> <a href="#">and</a><!-- <p>no -->'
        " many more things."
        "<script>var t='</p>no';</script><svg><text>no</text></svg><p style='display: none'>no",
        "Fish &amp; chips <3 😀 1 < 2 and many more things.",
    ),
    "long and deep": (
        "<div>" * 5000 + f"<p>{FIRST}" * 10_000,
        "\n".join([FIRST] * 10_000),
    ),
    "plain text": (FIRST, FIRST),
    "only links": (f"<ul>{LINKS}</ul>", ""),
    "unclosed script": ("<script>never <p>ends", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(name, html) for name, (html, _) in PAGES.items()]
    return make_df(spark, rows * 2, "name string, html string").withColumn(
        "text", lit(0)
    )


@pytest.fixture(scope="module", params=["prior", "fitted"])
def extracted(request, pages):
    weights = PRIOR_WEIGHTS if request.param == "prior" else fit_block_classifier(pages)
    return with_main_text(pages, weights).drop("html").collect()


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert [row.text for row in extracted if row.name == name] == [PAGES[name][1]] * 2


def test_extraction_needs_no_shuffle(pages):
    assert "Exchange" not in get_physical_plan(with_main_text(pages))


def test_classifier_learns_from_markup_and_keeps_prior_on_empty_input(spark, pages):
    html = "<main><a href=x>Every line</a><br><a href=y>is a link</a></main><nav>Words</nav>"
    fitted_weights = fit_block_classifier(make_df(spark, [(html,)], "html string"))
    assert fitted_weights["link_share"] > PRIOR_WEIGHTS["link_share"]
    assert fit_block_classifier(pages.limit(0)) == PRIOR_WEIGHTS
    assert with_main_text(pages.limit(0)).collect() == []


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x&#;", "<p>", "</p>", "<a href>", "<svg>", "<li>", "<!--"]
        )
    )
)
def test_arbitrary_markup_produces_normalized_blocks(fragments):
    for block in Page("".join(fragments) + "&#" + "9" * 5000).blocks:
        assert block.text == " ".join(block.text.split()) != ""
        assert block.distance >= 0 and 0 <= block.link_share <= 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force_optimum(gains, edges):
    def score_labels(labels):
        cut_weight = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(
            gain for gain, selected in zip(gains, labels) if selected
        ) - cut_weight, -sum(labels)

    assert score_labels(find_source_side(gains, edges)) == max(
        map(score_labels, product([False, True], repeat=7))
    )
