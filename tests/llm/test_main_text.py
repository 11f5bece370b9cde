"""Tests for main text extraction. All pages, adverts and reader comments are synthetic."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from tests.llm.corpus import has_own_columns, prose, with_conflicting_columns
from tests.support import make_df, rows
from tillroll.llm import crf, main_text
from tillroll.llm.html_blocks import parse_page

PAGES_SCHEMA = "page_id long, html string"

OTHER_BLOCKS = [
    "<p>{}</p>",
    "<h2>{}</h2>",
    "<ul><li>{}</ul>",
    "<blockquote>{}</blockquote>",
    "<table><tr><td>{}</table>",
    "<p><a href=/source>{}</a></p>",
]

LAYOUTS = {
    "semantic": (
        "<header><h2>{short}</h2><nav>{menu}</nav></header><div class='ad'>{short}</div>"
        "<article><h1>{title}</h1>{body}</article><aside><p>{other}</p></aside>"
        "<section class='comments'>{comments}</section><footer>&copy; {short}</footer>"
    ),
    "furniture inside the article": (
        "<main><article><header><h1>{title}</h1></header><div class='share-bar'>{short}</div>{body}"
        "<div class='advert'><p>{other}</p></div>{menu}"
        "<form><p>{short}</p><button>Go</button></form>"
        "<div id='comments'><article>{comments}</article></div></article></main>"
    ),
    "named divs": (
        "<form><div class='page has-sidebar'><div id='topNav'>{menu}</div>"
        "<div class='cookie-notice'><p>{short}</p></div>"
        "<div class='post'><h1>{title}</h1>{body}</div>"
        "<div class='sidebar'><p>{other}</p></div>"
        "<div class='comment-list'>{comments}</div></div></form>"
    ),
    "unnamed divs": (
        "<div class='x1'>{menu}</div><div>{short}</div>"
        "<div class='k3ad9'><h1>{title}</h1>{body}</div>"
        "<div>{comments}</div><div>&copy; {short}</div>"
    ),
    "divs as paragraphs": (
        "<div>{menu}</div><div>{short}</div><div><h1>{title}</h1>{divs}</div><div>{short}</div>"
    ),
    "flat": "{menu}<div>{short}</div><h1>{title}</h1>{body}<div>{short}</div>",
    "mixed blocks": "<div>{menu}</div><article><h1>{title}</h1>{mixed}</article><p>{other}</p>",
    "sections": (
        "<div><p>{other}<p>{other}</div><article><h1>{title}</h1>{sections}</article>{comments}"
    ),
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>&copy; {short}</table>",
}


def make_page(layout, seed):
    """Return a generated HTML page and its expected main text."""
    rng = random.Random(seed)

    def make_sentence(min_words, max_words):
        return f"{prose(rng.random(), rng.randint(min_words, max_words))}."

    title = prose(seed, 6)
    paragraphs = [
        make_sentence(40, 90),
        *(make_sentence(1, 70) for _ in range(rng.randint(0, 7))),
    ]
    body = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>" for text in paragraphs),
        divs="".join(f"<div>{text}</div>" for text in paragraphs),
        sections="".join(
            f"<section><div><p>{text}</p></div></section>" for text in paragraphs
        ),
        mixed="".join(rng.choice(OTHER_BLOCKS).format(text) for text in paragraphs),
        menu=f"<ul>{''.join(f'<li><a href=/{n}>{prose(n, 1)}</a>' for n in range(5))}</ul>",
        short=make_sentence(3, 12),
        other=make_sentence(20, 50),
        comments="".join(
            f"<div><b>{n}</b><p>{make_sentence(5, 60)}</p></div>" for n in range(4)
        ),
    )
    html = f"<html><head><title>Site</title><script>a='</p>'</script><body class='nav-open'>{body}"
    return html, " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def model(spark):
    pages = [(n, make_page("semantic", n)[0]) for n in range(150)] + [
        (None, None),
        (-1, "plain"),
    ]
    return main_text.fit_extractor(
        main_text.label_by_markup(make_df(spark, PAGES_SCHEMA, pages))
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a<b>b</b>\n c<br>d<p>e", ["ab c d", "e"]),
        ("<div>a<div>b</div>c</div>d", ["a", "b", "c", "d"]),
        ("<p><b>open<br><p>next</p></i></div>", ["open", "next"]),
        ("<p>&lt;b&gt; &amp;amp; &#233;&#x4e2d;&nbsp;&am</p>", ["<b> &amp; é中 &am"]),
        ("<script>x='<p>no</p>'</script><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        (
            "<p>a<span hidden>no</span></p><div style='display: none'><p>no</div>b",
            ["a", "b"],
        ),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:24],
)
def test_parse_page_extracts_visible_text_blocks(html, blocks):
    assert [block.text for block in parse_page(html).blocks] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > <![ <! p li td tr a page h1 svg form article &# x".split() + [" "]
        )
    )
)
def test_extraction_handles_malformed_html(parts):
    assert isinstance(main_text.main_text("".join(parts), main_text.PRIOR), str)


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    weights = {
        labels: math.exp(
            scores @ labels + sum(transitions[pair] for pair in pairwise(labels))
        )
        for labels in product([0, 1], repeat=6)
    }
    model = crf.ChainModel(dict(zip("abcdef", scores.tolist())), transitions.tolist())
    assert tuple(model.decode(list("abcdef"))) == max(weights, key=weights.get)

    expected = np.average(list(weights), axis=0, weights=list(weights.values()))
    positive_pair_counts = [
        sum(pair == (1, 1) for pair in pairwise(labels)) for labels in weights
    ]
    marginals, transition_counts = crf.compute_marginals(
        np.tile(scores, 2), transitions, np.array([0, 6, 12])
    )
    assert marginals == pytest.approx(np.tile(expected, 2))
    assert transition_counts[1, 1] == pytest.approx(
        2 * np.average(positive_pair_counts, weights=list(weights.values()))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extractor_generalizes_to_unseen_layouts(model, layout):
    held_out_pages = [make_page(layout, seed) for seed in range(1000, 1100)]
    assert (
        sum(main_text.main_text(html, model) == text for html, text in held_out_pages)
        >= 97
    )


def test_manual_labels_override_prior(spark):
    def make_html(n):
        return f"<div><p>{prose(n)}</p><blockquote>quoted {prose(-n)}</blockquote><p>end</p></div>"

    pages = main_text.list_blocks(
        make_df(spark, PAGES_SCHEMA, [(n, make_html(n)) for n in range(40)])
    )
    labelled_df = pages.withColumn(
        "is_main", transform("blocks", lambda text: ~text.startswith("quoted"))
    )
    assert "quoted" in main_text.main_text(make_html(99), main_text.PRIOR)
    assert (
        main_text.main_text(make_html(99), main_text.fit_extractor(labelled_df))
        == f"{prose(99)} end"
    )


def test_extracts_full_text_from_edge_case_duplicate_and_long_pages(spark, model):
    paragraphs = [prose(n, 20) for n in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav>", ""),
        *[make_page("table", 1)] * 2,
    ]
    cases += [
        (f"<article><p>{'<p>'.join(paragraphs)}", " ".join(paragraphs)),
        (prose(1), prose(1)),
    ]
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(None, html) for html, _ in cases])
    )
    result = main_text.extract_main_text(pages, model).collect()
    assert [(row.html, row.text) for row in result] == cases and all(
        map(has_own_columns, result)
    )


def test_empty_training_set_falls_back_to_prior(spark):
    empty_df = make_df(spark, PAGES_SCHEMA, [])
    model = main_text.fit_extractor(main_text.label_by_markup(empty_df))
    assert model == main_text.PRIOR
    assert rows(main_text.extract_main_text(empty_df, model)) == []
