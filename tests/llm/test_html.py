"""Tests for HTML block splitting, the LSTM, and main text extraction from synthetic pages."""

import html
import re
from itertools import product
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import collect_by_id, make_df, prose
from wellbook.llm import html_extraction
from wellbook.llm.corpus import read_table
from wellbook.llm.html_blocks import split_blocks
from wellbook.llm.html_extraction import extract_main_text, fit_block_labeller
from wellbook.llm.lstm import LstmPass, init_lstm_parameters


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p>a<b>b</b> \n c<br>d<P>&lt;e&gt; &amp;amp; &#233;&copy",
            ["ab c d", "<e> &amp; é©"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><title>t</title>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<a title='1 > 0' href=x>a</a> < b <3", ["a < b <3"]),
        ("a<svg/>b<svg><text>c</text></svg><select>d<hr>e<script>f", ["abd", "e"]),
        ("</div></b>a<!-- never closed <p>b", ["a"]),
        ("a<p class='cut", ["a"]),
        (f"&#{'9' * 5000};", ["\ufffd"]),
        ("<div><b>" * 50_000 + "deep", ["deep"]),
        ("", []),
        (
            "<script data-base=/js/>a</script>b<style/>c</style><iframe src=/x/>d</iframe>",
            ["b"],
        ),
        ("<svg><svg/><svg>a</svg>b</svg>c<script>'<script>'</script>d", ["cd"]),
        ("<p>a <i class=ad>b<b>c</b></i>d<span class=note>e</span>", ["a de", "bc"]),
    ],
    ids=range(12),
)
def test_split_blocks_handles_malformed_html(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


def test_paths_follow_implied_end_tags():
    page = '<body class=ad><ul id="sideBar"><li><a>ab</a>cd<li><b>e</ul><p>f<div hidden>g</div>'
    assert [block[1:6] for block in split_blocks(page)] == [
        ("li", {"ul", ".side", ".bar", "li"}, 0.5, 0, 3),
        ("li", {"ul", ".side", ".bar", "li", "b"}, 0, 1, 1),
        ("p", {"p"}, 0, 2, 1),
        ("div", {"div", ".hidden"}, 0, 1, 1),
    ]


def test_deep_nesting_preserves_known_path_names_and_all_text():
    names = list(map("".join, product(ascii_lowercase, repeat=3)))[:3000]
    page = (
        "".join(f"<div class={name}>{name}" for name in names)
        + "<aside class=ad><p>last"
    )
    blocks = split_blocks(page, known={".aaa", "div", "aside", ".ad", "p"})
    assert [block.text for block in blocks] == [*names, "last"]
    assert {block.path for block in blocks[:-1]} == {frozenset({".aaa", "div"})}
    assert blocks[-1].path == {".aaa", "div", "aside", ".ad", "p"}


def test_only_names_enclosing_main_article_are_marked_as_wrappers():
    page = "<form><article class=ad><h1>Long title</h1></article><div class=ad><article><h1>Other"
    assert [block.path - {"article", "h1"} for block in split_blocks(page)] == [
        {"^form", "^.ad"},
        {"^form", "div", ".ad"},
    ]


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1])
    values = {**init_lstm_parameters(3, 2, rng), "inputs": rng.normal(size=(8, 3))}
    weights = rng.normal(size=(8, 4))

    def loss(values):
        return (LstmPass(values, values["inputs"], lengths).outputs * weights).sum()

    d_inputs, gradients = LstmPass(values, values["inputs"], lengths).backward(weights)
    for name, gradient in {**gradients, "inputs": d_inputs}.items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({**values, name: values[name] + perturbation}) - loss(values)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_lstm_context_spans_full_sequence_without_leaking_across_sequences():
    rng = np.random.default_rng(0)
    parameters = init_lstm_parameters(3, 2, rng)
    inputs = rng.normal(size=(7, 3))
    before = LstmPass(parameters, inputs, np.array([2, 5])).outputs
    inputs[4] += 1
    changed = (LstmPass(parameters, inputs, np.array([2, 5])).outputs != before).any(
        axis=1
    )
    assert changed.tolist() == [False] * 2 + [True] * 5


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_block_labeller(
        read_table(spark, sample_dir, "pages").filter("page_id < 125")
    )


def make_pages(texts):
    rows = [(page_id, None, text) for page_id, text in enumerate(texts)]
    return make_df(rows, "page_id long, url string, html string").withColumn(
        "text", lit("extra")
    )


def test_extracts_article_from_held_out_sample_pages(spark, sample_dir, model):
    held_out_df = read_table(spark, sample_dir, "pages").filter("page_id >= 125")
    extracted = collect_by_id(extract_main_text(held_out_df, model), "page_id")
    for page in held_out_df.collect():
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        assert extracted[page.page_id][1:] == (
            page.url,
            " ".join(html.unescape(article).split()),
        )


LAYOUTS = [
    """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1><p>{a}</p>
    <aside class="promo"><p>{noise}</p></aside><p>{b}</p><section id="comments"><h3>2 replies</h3>
    <article><p>{noise}</p></article></section></article></main><footer>{noise}</footer>""",
    """<div class="cookie-bar">{noise}<button>OK</button></div><div id="topMenu">{menu}</div>
    <div class="wrap"><div class="post-body"><h2>{title}</h2><p>{a}<p>{b}</div>
    <div class="sidebar"><p>{noise}</p></div><div class="comment-list"><p>{noise}</p></div></div>
    <form><p>{noise}</p><input></form><div class="site-footer">{noise}</div>""",
    """<div class="x1">{menu}</div><div class="x2"><h1>{title}</h1><p>{a}</p><p>{b}</p></div>
    <div class="x3">{menu}</div><div class="x4">© All rights reserved</div>""",
]


@pytest.mark.parametrize("layout", LAYOUTS, ids=["semantic", "named", "silent"])
def test_generalises_to_layouts_not_in_sample_data(model, layout):
    menu = (
        "<ul>"
        + "".join(f'<li><a href="/">{prose(2, n)}</a></li>' for n in range(5))
        + "</ul>"
    )
    parts = {"title": prose(5, 1)[:-1], "a": prose(60, 2), "b": prose(45, 3)}
    page = layout.format(menu=menu, noise=prose(25, 4), **parts)
    expected = " ".join(parts.values()).replace("\n", " ")
    assert extract_main_text(make_pages([page]), model).first().text == expected


BODY = "<h1>{title}</h1><p>{a}</p><p>{b}</p>"
EDGE_CASE_LAYOUTS = {
    "topics as classes": f'<article class="post category-social tag-legal">{BODY}</article>',
    "one form": f'<form id="page"><nav><a>Home</a></nav><article>{BODY}</article></form>',
    "no adverts": f'<div class="no-ads"><article>{BODY}</article></div>',
    "no landmark": f'<div class="has-comments"><div>{BODY}</div><p class="comment">{{noise}}</div>',
    "lesser title": f'<article class="tag-cookies">{BODY.replace("h1", "h2")}</article>',
    "script": f"<article>{BODY}<script data-base=/js/>{{noise}}</script></article>",
    "nested drawing": f"<article>{BODY}<svg><svg></svg><text>{{noise}}</text></svg></article>",
    "inline": """<article><h1>{title}</h1><p>{a} <span class="ad">Buy now</span></p>
        <p><span hidden>{noise}</span> {b}</p></article>""",
    "long thread": f"<article class='tag-ads'>{BODY}</article><div id=comments>"
    + "<article><p>{noise}</p></article>" * 30,
    "deep": f"{'<div>' * 600}<article>{BODY}<aside class=ad><p>{{noise}}</aside></article>",
}


@pytest.mark.parametrize("trap", EDGE_CASE_LAYOUTS)
@pytest.mark.parametrize(
    "around", ["%s", "<header><a>Site</a></header>%s<footer>{noise}</footer>"]
)
def test_extracts_exact_article_despite_misleading_markup(model, trap, around):
    for length in (8, 25, 80):
        parts = {
            "title": prose(5, 1)[:-1],
            "a": prose(length, 2),
            "b": prose(length, 3),
        }
        page = (around % EDGE_CASE_LAYOUTS[trap]).format(noise=prose(7, 4), **parts)
        assert model.main_texts([page]) == [" ".join(parts.values()).replace("\n", " ")]


def test_null_empty_and_very_long_pages(model):
    paragraphs = [" ".join(prose(20, seed).split()) for seed in range(8000)]
    long_page = f"<article><p>{'<p>'.join(paragraphs)}</article><footer>x</footer>"
    pages_df = make_pages([None, "", "<nav><a>x</a></nav>", long_page])
    rows = collect_by_id(extract_main_text(pages_df, model), "page_id")
    assert [rows[page_id].text for page_id in range(4)] == [
        "",
        "",
        "",
        " ".join(paragraphs),
    ]
    assert extract_main_text(make_pages([None]), model).collect() == [(0, None, "")]


def test_empty_input_trains_on_placeholder_text_and_returns_no_rows():
    assert (
        extract_main_text(
            make_pages([]), fit_block_labeller(make_pages([]), layouts=2)
        ).collect()
        == []
    )


def test_training_limits_blocks_per_page():
    with patch.object(html_extraction, "BlockLabeller") as mock_labeller:
        long_page = f"<article>{'<p>x' * 20_000}"
        fit_block_labeller(
            make_pages([long_page, "<article>short</article>"]), layouts=5
        )
    assert max(len(page.blocks) for page in mock_labeller.call_args.args[0]) < 400
