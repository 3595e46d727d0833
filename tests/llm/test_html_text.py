import itertools
import random
import time

import pytest

from tessera.llm.html_text import START, block_weights, extract_text, fit_weights, main_text, minimum_cut

LONG = "A calm river runs past the old mill, and people still come here to fish on quiet summer mornings."


def test_cut_equals_brute_force():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 9)
        weights = [rng.choice([rng.uniform(-2, 2), rng.uniform(-.5, .5), 0.0]) for _ in range(n)]
        edges = {(i, j): rng.random() for i in range(n) for j in range(i + 1, n) if rng.random() < 0.5}
        cost = lambda keep: (sum(max(0, -w) if k else max(0, w) for w, k in zip(weights, keep)) +
                             sum(c for (i, j), c in edges.items() if keep[i] != keep[j]))
        best = min(map(cost, itertools.product((False, True), repeat=n)))
        assert abs(cost(minimum_cut(weights, edges)) - best) < 1e-6


def test_article_page():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
    <header><a href="/">Site name</a></header><nav><ul><li><a href=x>Home</a></ul></nav><!-- no <p>no</p> -->
    <div class="cookie-notice">{LONG}</div><div class="top-ad">Buy now. {LONG}</div>
    <article class=post><header><h1>Fish &amp; mill</h1></header><p><b>{LONG}<br>Second&nbsp;line<p>Yes.</p>
    <div class="ad">{LONG}</div><form>Mail: <input name=a><button>Send</button></form><p>1 &lt; 2,
       still
    here.</p></article><aside>{LONG}</aside><section id="comments"><article><p>{LONG}</p></article></section>
    <footer>&copy; Site. {LONG}</footer>"""
    assert main_text(page) == f"Fish & mill {LONG} Second line Yes. 1 < 2, still here."


def test_page_without_marks():
    links = "".join(f"<li><a href='/{i}'>Part {i}</a></li>" for i in range(9))
    page = f"<body><ul>{links}</ul><div><h2>On fish</h2><p>{LONG}</p><p>So it is.</p><p>{LONG}</p></div><ul>{links}</ul>"
    assert main_text(page) == f"On fish {LONG} So it is. {LONG}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<"), (4, "<article>a < b</article>"), (5, "</div></p>"), (6, "<!-- open"),
            (7, "<article>" + "<p>word word</p>" * 30_000), (1, None)]
    pages = spark.createDataFrame([(i, t, "old") for i, t in rows], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5, 6)] == ["", "", "", "a < b", "", ""]
    assert got[7] == " ".join(["word word"] * 30_000)
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("inside,text", [
    ("<button-group><p>One.</p></button-group><p>Two.</p>", "One. Two."),
    ("<p>One.</p><button>Send<p>Two.</p><p>Three.</p>", "One. Two. Three."),
    ("<button>Send<p>One.</p><button>Send</button><p>Two.</p>", "One. Two."),
    ("<select><option>A<option>B</select><p>One.</p><svg><text>no</text></svg><p>Two.</p>", "One. Two."),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>", "So x=2 holds."),
    ('<section class="market-share"><p>One.</p></section><div id=search-theory><p>Two.</p></div>', "One. Two."),
    ('<div class="top-ad"><p>No.</p></div><div class="acme-sidebar"><p>No.</p></div><p>One.</p>', "One."),
    ('<p title="a > b">One.</p><p title="open>Two.</p>', "One. Two."),
    ("<script>if (a</b/.test(c)) {}</script ><p>One.</p><title>No", "One."),
])
def test_only_boilerplate_goes(inside, text):
    assert main_text(f"<body><nav>Menu</nav><article>{inside}</article></body>") == text


def test_open_quotes_take_linear_time():
    for piece in ('<a href="x>', "<p title='\"", "<b \"'", "<button", "<button>", "<!", "<svg>a"):
        start = time.process_time()
        main_text(piece * 40_000)
        assert time.process_time() - start < 5, piece


def test_weights_come_from_marked_pages(spark):
    page = f"<nav>{'<p>Short words here</p>' * 9}</nav><article>{f'<div>{LONG}</div>' * 9}</article>"
    pages = spark.createDataFrame([(page,)] * 20 + [(None,)], "html string")
    weights = block_weights(pages)
    assert weights[0] > START[0] and weights[2] < START[2]
    assert block_weights(spark.createDataFrame([("<p>No marks</p>",)], "html string")) == START == fit_weights({})
