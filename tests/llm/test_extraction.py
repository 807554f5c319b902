"""Tests for leaf blocks, the linear-chain CRF and main text extraction. All pages and user comments are synthetic."""

import html
import random
import re
from itertools import compress, pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ranktide.llm.extraction.blocks import extract_leaf_blocks
from ranktide.llm.extraction.crf import ChainCRF, fit_crf
from ranktide.llm.extraction.layouts import generate_page
from ranktide.llm.extraction.main_text import (
    extract_main_text,
    main_text,
    train_extractor,
)
from ranktide.llm.queries import main_texts
from ranktide.sources.tables import create_literal_df, read_table
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import prose


def make_paragraph(seed, n_words=30):
    return " ".join(prose(seed, n_words).split()).rstrip(".") + "."


def create_pages_df(spark, htmls):
    rows = [
        (page_id or None, None, page, "extra", 0) for page_id, page in enumerate(htmls)
    ]
    return create_literal_df(
        spark, "page_id bigint, url string, html string, text string, truth int", rows
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_extractor(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p> a &amp;amp;\n<b>b</b>c&#x21;&nbsp;</p>tail", ["a &amp; bc!", "tail"]),
        (
            "<title>t</title><style>p{}</style><p>a<script>'</p>'</script>b<!-- c --></p>",
            ["ab"],
        ),
        ("<p><b>a<br><p>b</i></div><ul><li>c<li>d</ul>", ["a", "b", "c", "d"]),
        (
            "<div hidden><p>a</div><p style='display: none'>b<p>c<svg><g>d</g></svg>e",
            ["ce"],
        ),
        ("<![if x]>a < b<![endif]> &copy", ["a < b ©"]),
    ],
)
def test_blocks_contain_visible_decoded_text(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#[]-?'\"= x1",
                *"<p> </p> <li> <b> </b> <td> <tr> <svg> <script> &#".split(),
            ]
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_generated_layouts_label_every_block():
    paragraphs = ["A <title>", "x", make_paragraph(0)]
    for seed in range(200):
        markup, labels = generate_page(paragraphs, random.Random(seed))
        article = [
            block.text
            for block, label in zip(extract_leaf_blocks(markup), labels, strict=True)
            if label
        ]
        assert all(
            text.startswith(paragraph)
            for text, paragraph in zip(article, paragraphs, strict=True)
        )


def compute_path_score(crf, features, labels):
    emission_score = sum(
        crf.weights.get(name, 0)
        for names in compress(features, labels)
        for name in names
    )
    return emission_score + sum(
        crf.transitions[prev][curr] for prev, curr in pairwise(labels)
    )


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for length in range(9):
        crf = ChainCRF(
            dict(zip("abcd", rng.normal(size=4), strict=True)),
            rng.normal(size=(2, 2)).tolist(),
        )
        features = [rng.choice(list("abcde"), 2) for _ in range(length)]
        best_score = max(
            compute_path_score(crf, features, labels)
            for labels in product((0, 1), repeat=length)
        )
        assert compute_path_score(crf, features, crf.decode(features)) == pytest.approx(
            best_score
        )


def test_fit_crf_maximises_brute_force_regularised_likelihood():
    rng = np.random.default_rng(1)
    sequences = [
        (rng.choice(list("abc"), (n, 2)), rng.integers(2, size=n).tolist())
        for n in (1, 4, 6, 3)
    ]

    def loss(params):
        crf = ChainCRF(
            dict(zip("abc", params[4:], strict=True)), params[:4].reshape(2, 2)
        )
        log_partitions = [
            np.logaddexp.reduce(
                [
                    compute_path_score(crf, features, path)
                    for path in product((0, 1), repeat=len(labels))
                ]
            )
            for features, labels in sequences
        ]
        return (
            sum(log_partitions)
            - sum(compute_path_score(crf, *sequence) for sequence in sequences)
            + params @ params / 2
        )

    fitted = fit_crf(sequences)
    optimum = np.append(fitted.transitions, [fitted.weights[name] for name in "abc"])
    assert all(
        loss(optimum) < loss(optimum + noise)
        for noise in rng.normal(scale=0.05, size=(40, 7))
    )


MENU_HTML = "".join(
    f"<li><a href='/{number}'>Section {number}</a>" for number in range(5)
)
ARTICLE_HTML = f"""<h1>A headline</h1><p>{make_paragraph(1)}</p><div class="ad-slot">Buy now.</div><h2>A part</h2>
    <p>{make_paragraph(2)} See <a href="/x">this</a>.</p><ul><li>{make_paragraph(3, 6)}</ul><p>{make_paragraph(4)}</p>"""
ARTICLE_TEXT = f"A headline\n{make_paragraph(1)}\nA part\n{make_paragraph(2)} See this.\n{make_paragraph(3, 6)}\n{make_paragraph(4)}"
LAYOUTS = {
    "landmarks": f"""<header><h1>The site</h1><nav><ul>{MENU_HTML}</ul></nav></header>
        <div id="cookieNotice"><p>{make_paragraph(5)}</p></div><main><article>{ARTICLE_HTML}
        <section class="comments"><h3>Comments</h3><article><p>{make_paragraph(6)}</p></article></section></article>
        <aside><p>{make_paragraph(7)}</p></aside><form><label>Your name</label></form></main><footer>Imprint</footer>""",
    "class names": f"""<body class="has-sidebar"><div id="top"><ul>{MENU_HTML}</ul></div><div class="page with-sidebar">
        <div class="post-body">{ARTICLE_HTML}</div><div class="sidebar"><p>{make_paragraph(7)}</p></div></div>
        <div class="comment"><div class="comment-text"><p>{make_paragraph(6)}</p></div></div>
        <div>All rights reserved.</div>""",
    "no names": f"""<div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div>
        <div><a href="/">Home</a></div><div>&copy; The site</div>""",
    "one large form": f"""<form id="page"><nav><ul>{MENU_HTML}</ul></nav><article>{ARTICLE_HTML}</article>
        <aside><article><p>{make_paragraph(7)}</p></article></aside><label>Your name</label></form>""",
    "table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>&copy; The site</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert main_text(LAYOUTS[layout], model) == ARTICLE_TEXT


def test_extraction_handles_edge_case_pages(spark, model):
    paragraphs = [make_paragraph(seed, 12) for seed in range(20_000)]
    htmls = [None, "", "<nav><a>Home</a></nav>", *[LAYOUTS["landmarks"]] * 2]
    htmls += ["<article>" + "".join(f"<p><b>{text}" for text in paragraphs)]
    htmls += ["<article>" + "<div>" * 20_000 + make_paragraph(0)]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(create_pages_df(spark, htmls), model), "page_id", "text"
        )
    ]
    assert texts == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n".join(paragraphs),
        make_paragraph(0),
    ]
    assert extract_main_text(create_pages_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "htmls", [[], [None, "", "<nav>Home</nav>", "<article> </article>"]]
)
def test_extracts_nothing_when_training_pages_have_no_main_text(spark, htmls):
    assert (
        main_text(LAYOUTS["landmarks"], train_extractor(create_pages_df(spark, htmls)))
        == ""
    )


def test_extractor_trains_on_few_unlabelled_pages(spark):
    unlabelled = [LAYOUTS["class names"], LAYOUTS["table"]]
    model = train_extractor(create_pages_df(spark, unlabelled))
    assert [main_text(page, model) for page in unlabelled] == [ARTICLE_TEXT] * 2


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("Just some text without any markup.", "Just some text without any markup."),
        ("<p>a &amp; b</p>", "a & b"),
        ("<article>one</article>", "one"),
        (
            "<article><header><h1>Hi</h1></header><p>&copy; 1 <a href=/>link</a></article>",
            "Hi\n© 1 link",
        ),
    ],
)
def test_very_small_pages_keep_their_text(model, page, text):
    assert main_text(page, model) == text


def test_extractor_learns_site_specific_layout_from_ground_truth(spark):
    def make_page(seed):
        return f"<p>{make_paragraph(-seed)}</p><pre>{make_paragraph(seed)}</pre><p>{make_paragraph(seed + 0.5)}</p>"

    labelled_df = create_literal_df(
        spark,
        "html string, gold string",
        [(make_page(n), make_paragraph(n)) for n in range(1, 30)],
    )
    assert main_text(
        make_page(99), train_extractor(labelled_df, "gold", extra_layouts=0)
    ) == make_paragraph(99)


def test_extracts_articles_from_mostly_unseen_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(main_texts(spark, str(data_root / "sf0.1"))) == sorted(
        expected
    )
