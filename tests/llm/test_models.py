"""Language, toxicity, neighbours and page text on small made-up inputs."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loko.llm import neighbours, toxicity
from loko.llm.language_id import count_contexts, freeze, identify_language, learn_languages
from loko.llm.page_text import main_text, page_text

SPEECH = {
    "en": "the tide went out and the birds were walking on the wet sand while the gate was open",
    "de": "die Flut ging zurück und die Vögel liefen über den nassen Sand während das Tor offen stand",
}


def test_code_lengths_come_from_probabilities():
    trees = freeze({k: count_contexts([v.encode()] * 20) for k, v in SPEECH.items()})
    spent = np.exp2(-trees.bits.reshape(-1, 155, 2).astype(float)).sum(axis=1)
    assert spent.max() <= 2.01  # seen symbols and the escape's share of all shorter contexts
    for i, language in enumerate(trees.languages):
        assert trees.code_lengths(SPEECH[language].encode()).argmin() == i


def test_languages(spark):
    labelled = [(t, k) for k, t in SPEECH.items()] * 30 + [(None, "en"), ("text", None), ("", "en")]
    trees = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    asked = [("the birds and the sand",), ("die Vögel und das Tor",), (None,), ("12 !?",), ("",), ("the gate " * 50_000,)]
    got = spark.createDataFrame(asked, "text string").select(identify_language(F.col("text"), trees)).collect()
    assert [r[0].lang for r in got] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r[0].score <= 1 for r in got)


def test_network_gradients():
    p = {k: v.astype(np.float64) for k, v in toxicity.new_params(1).items()}
    rng = np.random.default_rng(2)
    x, n = rng.standard_normal((6, 3, 16)), np.array([6, 2, 4])

    def loss(q):
        return float(toxicity.forward(q, toxicity.gate_inputs(q, x), n).sum())

    keep = {}
    toxicity.forward(p, toxicity.gate_inputs(p, x), n, keep)
    found, _ = toxicity.gradients(p, x, n, np.ones(3), keep)
    for name, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        up, down = ({**p, name: p[name].copy()} for _ in range(2))
        up[name][at] += 1e-2
        down[name][at] -= 1e-2
        assert abs((loss(up) - loss(down)) / 2e-2 - g[at]) < 2e-2 * max(1, abs(g[at])), name


def test_insults_are_found_anywhere_in_a_text():
    rng = np.random.default_rng(3)
    words = np.array([f"{a}{b}" for a in "bdfgklmnprst" for b in ("ala", "eno", "iru", "omi")])
    texts = [" ".join(rng.choice(words, rng.integers(5, 120))) for _ in range(400)]
    toxic = np.arange(400) % 2
    texts = [f"{t} grumpf {t}" if y else t for t, y in zip(texts, toxic)]
    p = toxicity.train([t.encode() for t in texts[:300]], toxic[:300])
    scores = toxicity.score_texts(p, [t.encode() for t in texts[300:]])
    assert ((scores > 0.3) == toxic[300:]).mean() > 0.95
    long = " ".join(rng.choice(words, 20_000))
    assert toxicity.score_texts(p, [b"", b"?!", (long + " grumpf").encode()]).round().tolist() == [0, 0, 1]


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(5)
    v = rng.standard_normal((700, 12)).round(3)
    v[600:] = v[0]  # many copies of one vector
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    odd = [(900, None), (901, [0.0] * 12), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, []), (1000, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    vectors = neighbours.usable_vectors(table)
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10, shard_vectors=200).toPandas()
    hits = 0
    for q in range(0, 700, 100):
        far = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = got[got["query_id"] == q].sort_values("rank")
        assert np.allclose(mine["score"], far[mine["vec_id"]]) and list(mine["rank"]) == list(range(1, 11))
        hits += len(set(np.lexsort((np.arange(700), far))[:10]) & set(mine["vec_id"]))
    assert hits >= 63 and set(got["query_id"]) == set(range(0, 700, 100))


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href=x>Home</a></ul></nav><div class="ad">Buy this fine product now, it is really good</div>
{open}<h1>Tides &amp;  birds</h1><p>The tide went   out,<br>and the <b>birds</b> came.<p>Short.</p>{close}
<div id="comments"><p>I liked this article very much indeed</p></div><footer>&copy; us</footer></body></html>"""
ARTICLE = "Tides & birds\nThe tide went out, and the birds came.\nShort."


def test_main_text():
    assert main_text(PAGE.format(open="<article>", close="</article>")) == ARTICLE
    assert main_text(PAGE.format(open="<div>", close="</div>")) == ARTICLE
    assert [main_text(x) for x in ("", "plain", "<p>open <b", "<nav>Menu</nav>")] == ["", "plain", "open", ""]


def test_article_in_a_wrapper_named_after_its_sidebar():
    wrapped = '<div class="content has-sidebar"><p>Latest</p>{}<div class="widget"><p>Tags and dates</p></div>{}</div>'
    article = "<article><h1>Tides &amp;  birds</h1><p>The tide went   out,<br>and the <b>birds</b> came.<p>Short.</p></article>"
    comments = '<div id="comments"><article><p>' + "I liked this article very much indeed. " * 9 + "</p></article></div>"
    assert main_text(wrapped.format(article, "")) == ARTICLE
    assert main_text(wrapped.format(article, comments)) == ARTICLE
    assert main_text(f"<main>{wrapped.format(article, comments)}</main>") == ARTICLE
    assert main_text(article + comments) == ARTICLE
    assert main_text(f"<aside>{article}</aside>") == ""
    assert main_text(PAGE.format(open='<div class="has-sidebar"><main>', close="</main></div>")) == ARTICLE


LONG = "The tide went out and the birds came to the wet sand again. " * 5


def test_ratios_decide_about_names_in_doubt():
    found = "Of ninety pages found, twelve described the tide at this gate."
    parts = {
        f'<div class="search-results-table"><p>{found}</p></div>': found,
        '<h2 class="related-work">Earlier studies</h2>': "Earlier studies",
        '<div class="related-posts"><p><a href=x>Another page</a></p><p><a href=y>One more</a></p></div>': "",
        '<div class="comment-list"><p>I liked this article very much indeed, thank you.</p></div>': "",
        '<div class="share">Tell all your friends about this fine article on the tides.</div>': "",
    }
    for part, text in parts.items():
        got = main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>").split("\n")
        assert got == [LONG.strip(), *([text] if text else []), LONG.strip()]


@pytest.mark.parametrize(
    "page", ["<div>" * 32_000 + "</b>" * 32_000, '<a b="' * 32_000, "<!-- > " * 32_000, "<![CDATA[ > " * 32_000, "<div><p>" * 16_000 + "</p></ul>" * 16_000]
)
def test_time_grows_in_step_with_broken_pages(page):
    start = time.process_time()
    assert main_text(f"<p>{LONG}</p>{page}").startswith(LONG.strip())
    assert time.process_time() - start < 3  # seconds; searching anew for each tag takes a minute


def test_unmarked_article_keeps_its_table():
    long = "<p>" + "The tide went out and the birds came. " * 24 + "</p>"
    table = "<table>" + "<tr><td>12:00</td><td>1.5 m</td><td>north</td><td>birds</td></tr>" * 8 + "</table>"
    menu = "<ul>" + "<li><a href=x>Another page</a></li>" * 8 + "</ul>"
    for part in (table, f'<div class="scroll">{table}</div>'):
        got = main_text(f"<body><div>{long * 6}{part}{long * 6}{menu}</div></body>").split("\n")
        assert len(got) == 20 and got[6:14] == ["12:00 1.5 m north birds"] * 8


def test_page_column(spark):
    got = spark.createDataFrame([(None,), ("<p>a</p><p>b</p>" * 2000,)], "html string").select(page_text(F.col("html"))).collect()
    assert [r[0] for r in got] == ["", "\n".join(["a", "b"] * 2000)]
