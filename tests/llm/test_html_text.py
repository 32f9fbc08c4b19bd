"""Main text of pages: exact marginals, held-out accuracy, odd pages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np

from tierhouse.llm import page_model
from tierhouse.llm.html_text import main_texts
from tierhouse.llm.page_model import Forest, default_model, labelled_page, parse

# A made-up page with badly closed tags.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class=ad>Buy this now</div><article><h1>A &amp; B</h1><p><b>First   part<br>goes on<p>Second <i>pa</i>rt</article>
<script>var t="</p>";</script><section class="comments"><p>I liked it a lot</p></section><footer>Legal words</footer>"""


def test_beliefs_match_enumeration():
    tree = parse("<div><p>a</p><ul><li>b</li><li>c</li></ul></div>")
    forest = Forest([tree])
    rng = np.random.default_rng(2)
    weights, pair = rng.normal(size=page_model._WIDTH), rng.normal(size=(2, 2))
    own, count = forest.looks @ weights, len(tree.parent)
    total, ones = 0.0, np.zeros(count)
    for labels in product((0, 1), repeat=count):
        score = np.exp(own @ np.array(labels) + sum(pair[labels[tree.parent[i]], labels[i]]
                                                   for i in range(1, count)))
        total, ones = total + score, ones + score * np.array(labels)
    got = 1 / (1 + np.exp(-forest.beliefs(weights, pair)[0]))
    assert np.allclose(got, ones / total)


def test_held_out_accuracy():
    pick = random.Random(1234)
    forest = Forest([parse(labelled_page(pick)) for _ in range(200)])
    model = default_model()
    found = forest.beliefs(model.weights, model.pair)[0] > 0
    with_text = forest.looks[:, -1] == 0
    assert (found == (forest.label == 1))[with_text].mean() > 0.97


def test_pages(spark):
    pages = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<<p <a></b></p></html>"),
             (5, "u", "<article>" + "<p>long page</p>" * 20_000 + "</article>"),
             (5, "u", "<div>" * 3_000 + "deep"), (None, "u", "<!-- open")]
    rows = main_texts(spark.createDataFrame([(*p, "x") for p in pages],
                                            "page_id long, url string, html string, text string")).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    assert rows[0].text == "A & B First part goes on Second part"
    assert rows[1].text == rows[2].text == "" and rows[4].text == " ".join(["long page"] * 20_000)


def test_text_after_elements_without_an_end_tag_stays():
    for odd in ('<svg viewBox="0 0 1 1" />', "<svg/>", "<svg-icon></svg-icon>", "<title-bar>", "<template-x/>",
                "<svg><path d='M0'/><svg-a></svg-a>hidden</svg>", "<script>hidden</script foo>",
                '<svg><use href="#a"/>hidden</svg>', '<svg title="a>b">hidden</svg >', "<iframe/>hidden</iframe>"):
        text = "".join(t for _, t in parse(f"<p>before{odd}after</p><svg>hidden</svg><p>end</p>").texts)
        assert text.split() == ["beforeafter", "end"], odd


def test_hand_written_pages(spark):
    """Articles with few paragraphs, with and without a heading or any marks."""
    prose = " ".join(f"word{i}" for i in range(60))
    menu = '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">About us</a></li></ul></nav>'
    foot = "<footer><p>Copyright 2024 Example</p></footer>"
    cases = {prose: prose, f"{prose}\n\n{prose}": f"{prose} {prose}",
             f"<svg><p>{prose}</p><svg></svg><p>{prose}</p>": f"{prose} {prose}",
             f'<div class="cookie-notice"><p>We use cookies.</p></div><article><p>{prose}</p></article>': prose,
             f'<article><p>{prose}</p></article><section class="comments"><h2>Comments</h2><p>{prose}</p><p>{prose}</p>'
             "</section>": prose}
    for count in (1, 2, 3):
        text = " ".join(f"{prose} {i}." for i in range(count))
        own = "".join(f"<p>{prose} {i}.</p>" for i in range(count))
        cases |= {
            own: text, f"<html><body>{own}</body></html>": text, f"<article>{own}</article>": text,
            f"<html><body>{menu}<article>{own}</article>{foot}</body></html>": text,
            f'<html><body>{menu}<div class="post-content">{own}</div>{foot}</body></html>': text,
            f'<html><body><svg viewBox="0 0 1 1"><path d="M0"><article>{own}</article>{foot}</body></html>': text,
            f"<html><body>{menu}<article><header><h1>The title</h1></header>{own}</article>{foot}</body></html>":
                f"The title {text}",
            f'<main><h1>The title</h1>{own}</main><aside class="sidebar"><h3>Related</h3><ul><li><a href=x>Other</a></li>'
            f"</ul></aside>{foot}": f"The title {text}"}
    rows = main_texts(spark.createDataFrame([(i, "u", p) for i, p in enumerate(cases)],
                                            "page_id long, url string, html string")).collect()
    wrong = {list(cases)[r.page_id]: r.text for r in rows if r.text != list(cases.values())[r.page_id]}
    assert not wrong
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
