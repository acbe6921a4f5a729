"""Tests for HTML main text extraction. All test pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from jornada.llm.crf import ChainModel, edge_marginals
from jornada.llm.html_blocks import extract_leaf_blocks
from jornada.llm.html_extraction import extract_main_text, train_extractor
from jornada.llm.html_features import extract_block_features
from jornada.llm.html_layouts import generate_synthetic_pages
from tests.llm.support import prose, create_df, with_clashing_columns
from tests.support import collect_sorted_tuples

TITLE = "A plain title"
FIRST = f"{prose(45, 1)}."
SECOND = f"{prose(25, 2)}."
NOISE = f"Noise {prose(30, 3)}."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/{n}">Noise {n}</a>' for n in range(5))
LAYOUTS = {
    "landmarks": f"""<header><h1>Noise site</h1><nav><ul>{LINKS}</ul></nav></header><div id="cookieNotice">{NOISE}</div>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>Noise</h2><article><p>{NOISE * 9}</article></section>
        </main><aside><p>{NOISE}</aside><form><p>{NOISE}<input><button>Noise</button></form><footer>{NOISE}</footer>""",
    "named divs": f"""<body class="has-sidebar"><div class="wrap has-sidebar"><div id="top-menu"><ul>{LINKS}</ul></div>
        <div class="post">{ARTICLE_HTML}</div><div class="sidebar"><p>{NOISE}</p></div>
        <div class="comments"><div class="comment-body"><p>{NOISE * 9}</p></div></div><div id="footer">{NOISE}</div>""",
    "names that say nothing": f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2"><div class="c3">{ARTICLE_HTML}</div>
        <div class="c4"><h3>Noise</h3><ul>{LINKS}</ul></div><div class="c5"><div><b>Noise</b><p>{NOISE}</p></div></div>
        </div><div class="c6">&copy; Noise</div>""",
    "table": f"""<table><tr><td colspan=2><a href="/">Noise</a> | <a href="/">Noise</a><tr><td><ul>{LINKS}</ul>
        <td>{ARTICLE_HTML}<tr><td colspan=2>&copy; Noise</table>""",
    "interrupted": f"""<nav>{LINKS}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad">{NOISE}</div><p>Short.</p><aside>{NOISE}</aside><p hidden>{NOISE}</p><p>{SECOND}</p>
        <div class="share">{LINKS}</div><footer>{NOISE}</footer></article>""",
    "wrapped in a form": f"""<form id="page"><div class="menu">{LINKS}</div><div class="content">{ARTICLE_HTML}</div>
        <div class="footer">{NOISE}</div></form>""",
    "misnamed wrapper": f"""<nav>{LINKS}</nav><div class="layout sidebar-right"><article>{ARTICLE_HTML}</article>
        <aside>{NOISE}</aside></div><footer>{NOISE}</footer>""",
    "line breaks": f"""<div id="nav">{LINKS}</div><div id="text"><h2>{TITLE}</h2>{FIRST}<br><br>Short.<br>{SECOND}</div>
        <div id="foot">{NOISE}</div>""",
    "teasers": f"""<div class="topnav">{NOISE}</div><main><article>{ARTICLE_HTML}</article>
        <article><h3><a href="/">Noise</a></h3><p>{NOISE}</p></article></main>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def run_extraction(spark, model, rows: list[tuple]) -> list[tuple]:
    pages_df = with_clashing_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    return collect_sorted_tuples(extract_main_text(pages_df, model))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(spark, model, layout):
    assert run_extraction(spark, model, [(1, "u", LAYOUTS[layout])]) == [
        (1, "u", f"{TITLE} {FIRST} Short. {SECOND}")
    ]


def test_block_label_accuracy_on_held_out_pages(spark, model):
    is_correct = []
    for (html,) in (
        generate_synthetic_pages(spark, 1500)
        .subtract(generate_synthetic_pages(spark))
        .collect()
    ):
        blocks, title = extract_leaf_blocks(html)
        labels = model.decode(*extract_block_features(blocks, title))
        is_correct += [
            label == block.element.is_main for block, label in zip(blocks, labels)
        ]
    assert len(is_correct) > 5000 and np.mean(is_correct) > 0.98


def test_strips_markup_and_decodes_character_references(spark, model):
    html = """<title>Noise</title><script>var end = "</p>";</script><style>p {}</style><article><h1>A&amp;B</h1>
        <!-- <p>noise</p> --><p>un<b>bro</b>ken\n\t text&nbsp;&#233;&#x1F600; &lt;b&gt;<br>next
        <p><i>open<p>1 < 2</div><![odd]>"""
    assert run_extraction(spark, model, [(1, None, html)]) == [
        (1, None, "A&B unbroken text é😀 <b> next open 1 < 2")
    ]


def test_extracts_expected_text_from_edge_case_pages(spark, model):
    menu = f"<nav><ul>{LINKS}</ul></nav>"
    deep = "<div>" * 20_000 + ARTICLE_HTML
    long = "<article>" + f"<p>{FIRST}" * 10_000
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", menu),
        (2, "u", menu),
        (3, "u", deep),
        (4, "u", long),
    ]
    texts = [text for *_, text in run_extraction(spark, model, rows)]
    assert texts == [
        "",
        "",
        "",
        "",
        f"{TITLE} {FIRST} Short. {SECOND}",
        " ".join([FIRST] * 10_000),
    ]
    assert run_extraction(spark, model, []) == []


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("kept" + "<a " * 200_000, ["kept"]),
        ("kept" + "<!--" * 200_000, ["kept"]),
        (f"a&#{'9' * 5000};b", ["a\ufffdb"]),
        (
            """<P title='a > b'>1</P><SCRIPT>"<p>"</Script><svg/><p STYLE="display: none">no<p>2""",
            ["1", "2"],
        ),
    ],
    ids=["open tags", "open comments", "overlong reference", "quotes and case"],
)
def test_parses_adversarial_markup_without_failing_or_hanging(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)[0]] == texts


def test_training_learns_from_custom_labels(spark):
    template = '<article><p>{}</article><footer data-label="main">{}</footer>'
    labelled_rows = [(template.format(prose(20, n), prose(5, n)),) for n in range(20)]
    footer_model = train_extractor(
        create_df(spark, [*labelled_rows, (None,), ("",)], "html string")
    )
    unlabelled_html = f"<article><p>{FIRST}</article><footer>wanted</footer>"
    assert run_extraction(spark, footer_model, [(1, "u", unlabelled_html)]) == [
        (1, "u", "wanted")
    ]
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(create_df(spark, [("",)], "html string"))


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    edges = rng.integers(2, size=6)
    potentials = np.exp(transitions[edges] + weights[:, None, None] * [0, 1])
    path_scores = {
        path: potentials[range(6), (0, *path[:-1]), path].prod()
        for path in product((0, 1), repeat=6)
    }
    model = ChainModel(dict(zip("abcdef", weights)), transitions.tolist())
    assert tuple(model.decode("abcdef", edges)) == max(path_scores, key=path_scores.get)
    marginals = edge_marginals(potentials, list(np.arange(6)[:, None]))[:, :, 1].sum(
        axis=1
    )
    assert marginals == pytest.approx(
        np.average(list(path_scores), axis=0, weights=list(path_scores.values()))
    )
