import html
import re
from itertools import product

import numpy as np
import pytest

from epitally.llm.crf import LinearChainCRF, Sequences
from epitally.llm.main_text import extract_main_text, train_extractor
from epitally.llm.page_blocks import leaf_blocks
from epitally.llm.page_layouts import generate_synthetic_pages
from epitally.llm.queries import page_texts
from tests.compare import sorted_rows
from tests.llm.corpora import prose, read_sample_rows, with_conflicting_columns

FIRST = prose(1, 60) + "."
SECOND = prose(2, 45) + "."
REMARK = prose(3, 50) + "."

# Handwritten synthetic pages whose layouts are not in the extractor's training data.
LAYOUTS = {
    "semantic": f"""<!doctype html><title>Site</title><body class="has-sidebar">
        <header><h1>Site name</h1><nav><a href=/>Home</a> <a href=/a>About</a></nav></header>
        <div role="dialog" class="cookieBar"><p>We use cookies. {prose(4, 20)}.</p></div>
        <main><article><h1>Title</h1><p>{FIRST}<div class="ad-slot">{prose(5, 12)}.</div>
        <h2>Part</h2><ul><li>One<li>Two</ul><aside><p>{REMARK}</aside><p>{SECOND}</article>
        <section id=comments><h2>Replies</h2><article><p>{REMARK}</article></section></main>
        <form><p>Sign up for more.</p><button>Go</button></form><footer>&copy; Site</footer>""",
    "named": f"""<div id="topbar"><a href="/">Site</a></div><div class="wrap"><div class="entry">
        <h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>One</li><li>Two</li></ul><p>{SECOND}</p>
        <div class="post-comments"><p>{REMARK}</p><p>{REMARK}</p></div></div>
        <div class="right-sidebar"><p>{REMARK}</p></div></div><div id="footer">Imprint</div>""",
    "wrapped": f"""<form id="all"><nav><a href="/">Home</a></nav><div class="x1 has-sidebar">
        <article><div class="entry-header"><h1>Title</h1></div><p>{FIRST}</p><h2>Part</h2>
        <ul><li>One</li><li>Two</li></ul><p>{SECOND}</p></article>
        <div class="x2"><p>{REMARK}</p></div></div><footer>Imprint</footer></form>""",
    "bare": f"""<div><a href="/">Home</a> | <a href="/a">News</a> | <a href="/b">About</a></div>
        <div><h1>Title</h1><p>{FIRST}</p><h2>Part</h2><ul><li>One</li><li>Two</li></ul>
        <p>{SECOND}</p></div><div><ul><li><a href="/c">Read this too</a></li></ul></div>
        <div>&copy; Site</div>""",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "name string, html string").coalesce(2)


def test_extracts_articles_from_sample_pages(spark, sample):
    def extract_article(page):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )

    texts = [
        (r["page_id"], r["url"], extract_article(r["html"]))
        for r in read_sample_rows(sample, "pages")
    ]
    assert sorted_rows(page_texts(spark, sample)) == [
        (*row, len(row[2])) for row in sorted(texts)
    ]


def test_generalizes_to_unseen_layouts(spark, model):
    result = extract_main_text(make_pages_df(spark, list(LAYOUTS.items())), model)
    expected = "\n".join(["Title", FIRST, "Part", "One", "Two", SECOND])
    assert dict(sorted_rows(result.select("name", "text"))) == dict.fromkeys(
        LAYOUTS, expected
    )


def test_learns_main_text_from_training_labels(spark):
    render_page = "<p>{}</p><aside>{}</aside><p>{}</p>".format
    labelled = [
        (render_page(prose(n, 30), f"note {n}", prose(-n, n)), f"note {n}")
        for n in range(1, 30)
    ]
    model = train_extractor(
        spark.createDataFrame(labelled, "html string, main_text string")
    )
    result = extract_main_text(
        make_pages_df(spark, [("new", render_page(FIRST, "wanted", SECOND))]), model
    )
    assert result.first().text == "wanted"


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <B>b</B>c\n\t d&nbsp;&amp;lt; &#x1F600;<br>e", ["a bc d &lt; 😀", "e"]),
        (
            '<script>x = "</p><p>no"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<p title="a > b">1 < 2 &unknown; </i></p></p>3', ["1 < 2 &unknown;", "3"]),
        (
            '<p hidden>no<p class="not hidden here">a<i style="display: none">no</i>b',
            ["ab"],
        ),
        ("<svg/>shown<script>never closed", ["shown"]),
        ("cut <a href='off", ["cut"]),
        (f"&#{'9' * 5000};", ["�"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=range(8),
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in leaf_blocks(page)] == blocks


def test_viterbi_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    model = LinearChainCRF(rng.normal(size=12), rng.normal(size=(2, 2)))
    sequences = Sequences(np.arange(12), np.arange(12), np.array([0, 1, 1, 8, 12]))
    labels, (probabilities, _) = model.viterbi(sequences), model.expectations(sequences)
    for start, end in [(0, 1), (1, 8), (8, 12)]:
        paths = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        potentials = np.exp(paths @ model.weights[start:end] + transition_scores)
        assert labels[start:end].tolist() == paths[potentials.argmax()].tolist()
        assert probabilities[start:end] == pytest.approx(
            potentials @ paths / potentials.sum()
        )


def test_handles_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{FIRST}</p>' * 5000}</article>"
    rows = [
        ("a", None),
        ("b", ""),
        ("c", "<nav><a>Home</a></nav>"),
        (None, long_page),
        (None, long_page),
    ]
    result = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "text result"), model
    )
    assert sorted_rows(result.select("name", "n_chars", "result")) == [
        *[(None, 5000 * (len(FIRST) + 1) - 1, "extra")] * 2,
        *((name, 0, "extra") for name in "abc"),
    ]


def test_handles_empty_input(spark, model):
    assert extract_main_text(make_pages_df(spark, []), model).isEmpty()
    untrained = train_extractor(generate_synthetic_pages(spark, 0))
    assert (
        extract_main_text(make_pages_df(spark, [("a", FIRST)]), untrained).first().text
        == ""
    )
