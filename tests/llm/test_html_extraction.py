"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cytoscore.llm import queries
from cytoscore.llm.html_extraction import train_block_labeller
from cytoscore.llm.kernels.batches import lengths_to_offsets
from cytoscore.llm.kernels.bilstm import SequenceLabeller
from cytoscore.llm.kernels.block_features import main_texts
from cytoscore.llm.kernels.html_blocks import parse_leaf_blocks
from cytoscore.llm.kernels.learning import SparseRows
from tests.llm.corpora import collect_sorted, generate_text, read_sorted_rows

# {0} to {3} are article blocks and {4} is boilerplate text.
LAYOUTS = (
    """<body><header><h1>Daily {4}</h1><nav><a href=/>Home</a></nav></header>
    <div class="cookie-banner"><p>{4}</p></div><main><article><header><h1>{0}</h1></header>
    <p>{1}<aside>{4}</aside><blockquote>{2}</blockquote><p>{3}</p></article>
    <section id="comments"><article><p>{4}</p></article></section></main><footer>{4}</footer>""",
    """<html><body class="has-sidebar">
    <div id="topMenu"><ul><li><a>News</a><li><a>Sport</a></ul></div>
    <div class="wrapper"><div class="post-content"><h2>{0}</h2><div>{1}</div>
    <div class="ad-slot">{4}</div><ul><li>{2}</ul><p>{3}</p></div>
    <div class="sidebar"><p>{4}</p></div></div><form><label>{4}</label></form></body></html>""",
    """<body><div class="q1"><a href=a>One</a> | <a href=b>Two</a> | <a href=c>Three</a></div>
    <div class="zz"><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>
    <div class="k7">&copy; 2024 Example. Privacy policy</div></body>""",
)

# Layout templates with a variable-length article, menu and comment section.
LAYOUT_TEMPLATES = {
    "classes": """<body><div id=topMenu><ul>{menu}</ul></div>
        <div class=post-content>{article}</div><div id=comments>{comments}</div>""",
    "landmarks": """<body><nav><ul>{menu}</ul></nav><main><article>{article}</article>
        <section class=comments>{comments}</section></main>""",
    "state classes": """<body><div class="layout has-sidebar"><nav><ul>{menu}</ul></nav>
        <article class="post tag-social comments-open">{article}</article>
        <div class=sidebar>{comments}</div></div>""",
    "form around all": """<body><form id=pageForm><nav><ul>{menu}</ul></nav>
        <article>{article}</article><footer>Imprint</footer></form>""",
    "controls": """<body><article>{article}<button>Load more</button>
        <select><option>Newest first<option>Oldest first</select><svg><text>Logo</text></svg>""",
}

# Layouts with no headline and no semantic tags or classes, as (template, paragraph separator).
PLAIN_LAYOUTS = {
    "boxes": (
        """<body><div class=q1><a href=a>One</a> | <a href=b>Two</a></div><div class=zz><p>{}</div>
        <div class=k7>&copy; 2024 Example. Privacy policy</div></body>""",
        "<p>",
    ),
    "table": (
        """<body><table><tr><td><a>Home</a><br><a>Links</a><td>{}
        <tr><td>Copyright 2003 Example. All rights reserved.</table>""",
        "<br><br>",
    ),
    "fragment": ("<p>{}", "<p>"),
}


@pytest.fixture(scope="module")
def labeller(spark, small_dir):
    return train_block_labeller(queries.read_corpus_table(spark, small_dir, "pages"))


def make_one_hot_rows(columns):
    return SparseRows(
        np.arange(len(columns) + 1), columns, np.ones(len(columns), np.float32)
    )


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a <b>b</b>c\n\t d&nbsp;<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "<P title='x>y'>&lt;p&gt; &amp;amp; &#233;&#x1F600; &am</P>",
            ["<p> &amp; é😀 &am"],
        ),
        ('<script>var t="</p>";</script >a<!-- <p>no -->b<style>p{}</style>', ["ab"]),
        ("1 < 2 </b></div> and <unclosed attr='", ["1 < 2", "and"]),
        ("<!DOCTYPE html><title>no</title>a<script>never closed", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + "</span></li>" * 20_000, ["deep"]),
        ("<" * 50_000 + "<a " * 50_000, ["<" * 50_000]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_html(page, texts):
    assert [block.text for block in parse_leaf_blocks(page)] == texts


def test_block_records_dom_path_and_link_density():
    page = "<div id=sideBar class='a-b'><ul><li><a>ab</a>cd<li>e</ul></div><p hidden>f"
    first, _, last = parse_leaf_blocks(page)
    assert first[1:] == ("li", {"div", ".side", ".bar", ".a", ".b", "ul", "li"}, 0.5)
    assert last.path == {"p", ".hidden"}


def test_path_distinguishes_landmark_ancestors_from_descendants():
    (form_outside,) = parse_leaf_blocks(
        "<form class='no-ads wide'><main><article class=menu-open>a"
    )
    (form_inside,) = parse_leaf_blocks("<article><form>a")
    assert form_outside.path == {"^form", "^.wide", "^main", "article"}
    assert form_inside.path == {"article", "form"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = SequenceLabeller(5)
    for name, param in vars(model).items():
        setattr(model, name, param + rng.normal(0, 0.3, param.shape))
    offsets = lengths_to_offsets([3, 1, 5])
    labels = rng.integers(2, size=9)
    features = make_one_hot_rows(rng.integers(5, size=9))

    def compute_loss():
        return np.logaddexp(
            0, model.forward(features, offsets).margins * (1 - 2 * labels)
        ).mean()

    gradients = model.gradients(features, offsets, labels)
    for param, gradient in zip(model.parameters, gradients, strict=True):
        step = rng.normal(0, 1e-7, param.shape)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=0
        )


def test_labeller_uses_bidirectional_context():
    """Identical blocks are positive only between a start and an end marker, at any distance."""
    rng = np.random.default_rng(2)

    def generate_pages(n_pages):
        run_lengths = rng.integers(1, 7, (n_pages, 5))
        run_lengths[:, 1::2] = 1
        columns = np.tile([0, 1, 0, 2, 0], n_pages).repeat(run_lengths.ravel())
        labels = np.tile([0, 0, 1, 0, 0], n_pages).repeat(run_lengths.ravel())
        return (
            make_one_hot_rows(columns),
            lengths_to_offsets(run_lengths.sum(axis=1)),
            labels,
        )

    model = SequenceLabeller(3)
    model.fit(*generate_pages(200), steps=150)
    *test_inputs, labels = generate_pages(50)
    assert ((model.forward(*test_inputs).margins > 0) == labels).all()


@pytest.mark.parametrize("layout", LAYOUTS, ids=["landmarks", "classes", "no hints"])
def test_generalises_to_unseen_layouts(labeller, layout):
    rng = Random(3)
    page_blocks = [
        [generate_text(rng, n_words) + "." for n_words in (5, 60, 25, 40, 20)]
        for _ in range(40)
    ]
    texts, _, _ = main_texts(
        pa.array([layout.format(*blocks) for blocks in page_blocks]), labeller
    )
    exact_matches = [
        text == "\n".join(blocks[:4])
        for text, blocks in zip(texts, page_blocks, strict=True)
    ]
    assert np.mean(exact_matches) >= 0.95


@pytest.mark.parametrize("length", [4, 40, 2000])
@pytest.mark.parametrize("layout", LAYOUT_TEMPLATES)
def test_extracts_full_article_without_boilerplate_at_any_length(
    labeller, layout, length
):
    rng = Random(4)
    paragraphs = [
        generate_text(rng, rng.choice([3, 8, 20, 60])) + "." for _ in range(length)
    ]
    page = LAYOUT_TEMPLATES[layout].format(
        article="".join(f"<p>{text}</p>" for text in paragraphs),
        menu="".join(f"<li><a>{generate_text(rng, 2)}</a>" for _ in range(length)),
        comments="".join(f"<p>{generate_text(rng, 30)}.</p>" for _ in range(length)),
    )
    assert main_texts(pa.array([page]), labeller)[0][0].split("\n") == paragraphs


@pytest.mark.parametrize("length", [1, 2, 40])
@pytest.mark.parametrize("layout", PLAIN_LAYOUTS)
def test_extracts_article_using_only_text_and_link_features(labeller, layout, length):
    rng, (template, separator) = Random(5), PLAIN_LAYOUTS[layout]
    articles = [
        [generate_text(rng, 40) + "." for _ in range(length)] for _ in range(20)
    ]
    pages = pa.array([template.format(separator.join(article)) for article in articles])
    texts, _, _ = main_texts(pages, labeller)
    exact_matches = [
        text == "\n".join(article)
        for text, article in zip(texts, articles, strict=True)
    ]
    assert np.mean(exact_matches) >= 0.95


def test_page_without_article_yields_empty_text(labeller):
    pages = [
        None,
        "",
        "<nav><a href=/>Home</a></nav><article> </article><footer>Imprint</footer>",
    ]
    assert main_texts(pa.array(pages), labeller)[0] == ["", "", ""]


def test_query_extracts_article_from_every_page(spark, medium_dir):
    rows = collect_sorted(queries.page_main_texts(spark, medium_dir))
    for row, page in zip(rows, read_sorted_rows(medium_dir, "pages"), strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected_text = "\n".join(filter(None, blocks))
        assert row == (page["page_id"], page["url"], expected_text, len(expected_text))
