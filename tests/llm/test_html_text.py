"""Main text of made-up web pages: held-out layouts, and pages whose text is known exactly."""

import numpy as np
import pytest

from martwright.llm import html_text
from martwright.llm.page_layouts import labelled_pages


def test_held_out_layouts_are_told_apart():
    model, right, texts = html_text.default_model(), 0, 0
    for html in labelled_pages(150, seed=77):
        page = html_text.PageTree(html)
        article = model.beliefs(html_text.Forest([page], model.cue_ids))[0][:, 1] > np.log(0.5)
        same = [a == bool(label) for a, label, text in zip(article, page.label, page.text) if text is not None]
        right, texts = right + sum(same), texts + len(same)
    assert right / texts > 0.97


def test_messages_give_the_exact_marginals():
    """Summing over all states of a small page gives the same probabilities."""
    page = html_text.PageTree("<div class=post><p>one two</p></div><nav>three</nav>")
    model = html_text.default_model()
    forest = html_text.Forest([page], model.cue_ids)
    n = len(page.parent)
    own = np.bincount(forest.cue_node, model.weights[forest.cue], n)
    total = np.zeros(n)
    everything = 0.0
    for states in np.ndindex(*[2] * n):
        odds = np.exp(sum(own[i] for i in range(n) if states[i])
                      + sum(model.edges[page.kind[i], states[page.parent[i]], states[i]] for i in range(1, n)))
        everything += odds
        total += odds * np.array(states)
    assert np.exp(model.beliefs(forest)[0][:, 1]) == pytest.approx(total / everything)


BODY = """<!DOCTYPE html><html><head><title>Site</title><script>var a = "</p><p>no";</script><style>p{}</style></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>A &amp; B</h1><p>First&nbsp;line
 and <b>more</b>,<br>then   this.<p>Ok.<ul><li>one<li>two &lt;3</ul><!-- <p>hidden</p> --><div class=ad>Buy this now.</div><p>Last.</article>
<section class=comments><div class=comment><p>I agree with all of this.</p></div></section>
<form><label>Mail</label><input><button>Send</button></form><footer>&copy; us</footer>"""


def test_known_pages(spark):
    rows = [(1, "u", BODY, 0), (1, "u", BODY, 0), (None, None, None, 1), (3, "e", "", 1), (4, "s", "<script>never closed", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int").repartition(2)
    got = sorted(((r.page_id or 0, r.text, r.n_chars) for r in html_text.extract_text(pages).collect()))
    want = "A & B\nFirst line and more, then this.\nOk.\none\ntwo <3\nLast."
    assert got == [(0, "", 0), (1, want, len(want)), (1, want, len(want)), (3, "", 0), (4, "", 0)]
    assert html_text.extract_text(pages.limit(0)).collect() == []
