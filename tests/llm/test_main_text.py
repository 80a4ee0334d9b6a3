"""Tests for main-text extraction. The HTML pages are synthetic."""

import html
import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from barloom.llm.queries import page_texts
from tests.llm.support import PAGES_SCHEMA, table
from tests.support import assert_rows_equal

MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "About us")
)
HTML_FRAGMENTS = [
    "<",
    "</",
    ">",
    "p",
    "li",
    "article",
    "nav",
    "script",
    "='",
    '"',
    " ",
    "&#",
    "9",
    "!--",
]
ARTICLE_TEXT = "The river rose through the night and by morning the lower town stood in a metre of water."
LEAD = f"<h1>Flood</h1><p>{ARTICLE_TEXT}</p>"
LEAD_TEXT = f"Flood\n{ARTICLE_TEXT}"
LAYOUTS = {
    "section on a social subject": (
        f'<article>{LEAD}<section id="social-impact"><p>{ARTICLE_TEXT}</p></section></article>',
        f"{LEAD_TEXT}\n{ARTICLE_TEXT}",
    ),
    "headings with ids": (
        f'<article>{LEAD}<h2 id="market-share">Share</h2><p>{ARTICLE_TEXT}<h2 id="related-work">Work</h2><p>{ARTICLE_TEXT}'
        '<div class="share-buttons">Share this story</div></article>',
        f"{LEAD_TEXT}\nShare\n{ARTICLE_TEXT}\nWork\n{ARTICLE_TEXT}",
    ),
    "comments open": (
        f'<article class="post comments-open"><h2>Flood</h2><p>{ARTICLE_TEXT}</p></article>',
        LEAD_TEXT,
    ),
    "sidebar wrapper": (
        f'<div class="content-sidebar-wrap"><h2>Flood</h2><p>{ARTICLE_TEXT}</p><div class="sidebar">{ARTICLE_TEXT}</div></div>',
        LEAD_TEXT,
    ),
    "table": (
        f"<div>{LEAD}<table>{'<tr><td>May</td><td>7</td></tr>' * 8}</table><p>That is all.</p></div>",
        LEAD_TEXT + "\nMay\n7" * 8 + "\nThat is all.",
    ),
    "comment as a second article": (
        f"<article>{LEAD}</article><article><p>I say: {ARTICLE_TEXT}</article>",
        LEAD_TEXT,
    ),
    "comment in the article": (
        f"<article>{LEAD}<article><p>I say: {ARTICLE_TEXT}</article></article>",
        LEAD_TEXT,
    ),
    "comment service": (
        f'<div>{LEAD}</div><div id="disqus_thread"><p>I say: {ARTICLE_TEXT}</p></div>',
        LEAD_TEXT,
    ),
}


@pytest.fixture(scope="module")
def defaults(spark):
    return fit_token_weights(table(spark, [], PAGES_SCHEMA))


@pytest.fixture(scope="module")
def from_sample(spark, corpus):
    return fit_token_weights(spark.read.parquet(f"{corpus.path}/pages.parquet"))


@pytest.fixture(scope="module")
def from_layouts(spark):
    return fit_token_weights(
        table(spark, list(LAYOUTS.values()) * 20, "html string, wanted string"),
        "wanted",
    )


@pytest.mark.parametrize("weights", ["defaults", "from_sample", "from_layouts"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text_across_layouts(request, layout, weights):
    page, expected = LAYOUTS[layout]
    assert (
        extract_page_text(
            f"<nav>{MENU_HTML}</nav>{page}<footer>{ARTICLE_TEXT}</footer>",
            request.getfixturevalue(weights),
        )
        == expected
    )


def test_labelled_pages_override_default_class_name_weights(spark, defaults):
    page = f"<p>{ARTICLE_TEXT}<div class='row werbung'>Buy {ARTICLE_TEXT}</div><div class='row menu'>Soup</div><p>{ARTICLE_TEXT}"
    expected = f"{ARTICLE_TEXT}\nSoup\n{ARTICLE_TEXT}"
    weights = fit_token_weights(
        table(spark, [(page, expected)] * 200, "html string, wanted string"), "wanted"
    )
    assert (
        extract_page_text(page, defaults)
        == f"{ARTICLE_TEXT}\nBuy {ARTICLE_TEXT}\n{ARTICLE_TEXT}"
    )
    assert extract_page_text(page, weights) == expected


def test_fitted_weights_match_hand_computed_values(spark):
    page = (
        "<div class=teaser>one two</div><div class=story><p>three four five</p></div>"
    )
    weights = fit_token_weights(
        table(spark, [(page, "three four five")] * 5, "html string, wanted string"),
        "wanted",
    )
    assert weights.kinds["#text"] == pytest.approx((15 + 9) / (25 + 10))
    assert [weights.kinds[tag] for tag in ("p", "div")] == pytest.approx(
        [math.log(19 / 20), math.log(2 / 30)]
    )
    prior_count = 10 / (1 + math.exp(-3))
    assert weights.cues["teaser"] == pytest.approx(
        math.log(prior_count / (15 - prior_count))
    )
    assert weights.cues["story"] == pytest.approx(
        math.log((5 + prior_count) / (10 - prior_count))
    )


@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[index] for index in find_max_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"""<!DOCTYPE html><title>Site</title><style>p>a{{}}</style><body class="has-sidebar comments">
            <header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><div id="cookie-notice">{ARTICLE_TEXT}</div>
            <main><article><header><h1>Flood</h1></header><p>{ARTICLE_TEXT}<div class="box ad">Buy now</div>
            <script>var end = "</p></article>";</script><!-- <p>draft</p> --><p>End.<footer>Share</footer>
            <section class="comments"><article><p>{ARTICLE_TEXT}</p></article></section></article><p>More news</p></main>
            <aside>{ARTICLE_TEXT}</aside><form><label>Mail <input></label></form><footer>{ARTICLE_TEXT}</footer>""",
            f"Flood\n{ARTICLE_TEXT}\nEnd.",
        ),
        (
            f"<div><ul>{MENU_HTML}</ul></div><div><h2>Flood</h2><p>{ARTICLE_TEXT}</p><p>End.</p></div><div><ul>{MENU_HTML}</ul></div>",
            f"Flood\n{ARTICLE_TEXT}\nEnd.",
        ),
        (
            "<ARTICLE><P title='a>b'>  Fish\n &amp;&nbsp;ch<b>ip</b>s &#x20AC;3 &lt;b&gt; 1 < 2<BR>next<ul><li>a<li>b",
            "Fish & chips €3 <b> 1 < 2\nnext\na\nb",
        ),
        (
            "<form><p>Log in<article><p class=ad>Buy<p>Text<svg/> <b hidden>not</b> on</article></form>",
            "Text on",
        ),
        ("just words", "just words"),
        (f"<nav>{ARTICLE_TEXT}</nav><script>never closed <p>{ARTICLE_TEXT}", ""),
    ],
    ids=[
        "declared article",
        "bare divs",
        "references and blocks",
        "page in a form",
        "no markup",
        "no main text",
    ],
)
def test_extracts_text_from_varied_markup(defaults, page, expected):
    assert extract_page_text(page, defaults) == expected


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content-sidebar"><article><h1>Flood</h1><p>{ARTICLE_TEXT}</article><div class=sidebar>{ARTICLE_TEXT}</div>',
        f'<article class="post comments-open"><header><h1>Flood</h1></header><p>{ARTICLE_TEXT}<p class=ad>Buy</article>',
        f"<form><nav>{MENU_HTML}</nav><div><h1>Flood</h1><p>{ARTICLE_TEXT}</div><footer>{ARTICLE_TEXT}</footer></form>",
        f"<aside><article><h1>Teaser</h1><p>{ARTICLE_TEXT}</article></aside><article><h1>Flood</h1><p>{ARTICLE_TEXT}</article>",
        f"<form><h1>Log in</h1><p>{ARTICLE_TEXT}</form><div><h1>Flood</h1><p>{ARTICLE_TEXT}</div>",
        f'<article><h1>Flood</h1><div class="adSlot">Buy</div><p>{ARTICLE_TEXT}<div id="readerComments">{ARTICLE_TEXT}</div>',
    ],
    ids=[
        "wrapper",
        "article's own class",
        "page form",
        "teaser",
        "small form",
        "camel case",
    ],
)
def test_keeps_article_and_drops_boilerplate_despite_misleading_markup(defaults, page):
    assert extract_page_text(page, defaults) == f"Flood\n{ARTICLE_TEXT}"


@pytest.mark.parametrize("wrapper", ["div", "main"])
@pytest.mark.parametrize("teasers", [1, 20])
def test_main_text_outscores_teasers_in_article_tags(defaults, wrapper, teasers):
    teaser = f"<div><ul>{MENU_HTML}</ul></div><div><div><article>Ten words that tell of quite another story than this"
    page = (
        f"<{wrapper}><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</{wrapper}>"
        + f"<hr><hr>{teaser}</article></div></div>" * teasers
    )
    assert extract_page_text(page, defaults) == f"{ARTICLE_TEXT}\n{ARTICLE_TEXT}"


@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(defaults, parts):
    text = extract_page_text("".join(parts), defaults)
    assert (
        all(line == " ".join(line.split()) != "" for line in text.split("\n"))
        or text == ""
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<form><h1>", "<a b='", "</p>", "<!--", "<", "&#" + "9" * 5000]
)
def test_pathological_pages_take_linear_time(defaults, piece):
    extract_page_text(piece * (500_000 // len(piece)), defaults)


def test_learns_site_layout_from_labelled_pages(spark, defaults):
    rng = random.Random(1)

    def generate_labelled_page():
        cells = [" ".join(rng.choices(ARTICLE_TEXT.split(), k=3)) for _ in range(6)]
        rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
        return f"<p>Welcome here</p><table>{rows}</table><p>Come again</p>", "\n".join(
            cells
        )

    weights = fit_token_weights(
        table(
            spark,
            [generate_labelled_page() for _ in range(50)],
            "html string, wanted string",
        ),
        "wanted",
    )
    assert all(
        (weight > 0) == kind.endswith("text") for kind, weight in weights.kinds.items()
    )
    unseen_page, expected = generate_labelled_page()
    assert (
        extract_page_text(unseen_page, weights)
        == expected
        != extract_page_text(unseen_page, defaults)
    )


def test_handles_edge_case_and_very_long_rows(spark, defaults):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (None, "u", "<p>a"),
        (3, "u", f"<p>{ARTICLE_TEXT}" * 20_000),
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA)
    actual = extract_main_text(pages_df, fit_token_weights(pages_df)).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "a",
        "a",
        "\n".join([ARTICLE_TEXT] * 20_000),
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA), defaults).count() == 0


def test_extracts_sample_corpus_articles_with_and_without_semantic_tags(spark, corpus):
    expected, non_semantic_pages = [], []
    for page in corpus.rows("pages"):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append(
            {
                "page_id": page["page_id"],
                "url": page["url"],
                "text": text,
                "n_chars": len(text),
            }
        )
        non_semantic_pages.append(
            (re.sub("(?<=[</])(article|nav)>", "div>", page["html"]), text)
        )
    assert_rows_equal(page_texts(spark, corpus.path), expected, ["page_id"])
    weights = fit_token_weights(spark.read.parquet(f"{corpus.path}/pages.parquet"))
    assert sum(
        extract_page_text(page, weights) == text for page, text in non_semantic_pages
    ) > 0.95 * len(non_semantic_pages)
