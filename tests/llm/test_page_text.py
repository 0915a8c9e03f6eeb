"""Main text of made-up pages of several layouts, broken markup and odd rows."""

import itertools
import random
import time

from caudal.llm.page_text import best_run, extract_pages, main_text

STORY = ["The river rose two metres overnight, and the old bridge was closed at dawn.", "Crews measured the flow every hour & kept notes.", "Done."]
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/a>b" title="x>y">About us</a></li></ul>'


def paragraphs():
    return "".join(f"<p>{line.replace('&', '&amp;')}</p>\n" for line in STORY)


MARKED = f"""<!DOCTYPE html><html><head><title>Rain</title><style>p > b {{}}</style><script>var t = "<p>no</p>"; if (a<b) c();</script></head>
<body><header><h1>The Daily</h1></header><nav>{MENU}</nav><div class="cookie-notice"><p>We use cookies to make this page better for you.</p></div>
<article class="post has-sidebar"><header><h2>High &quot;water&quot;</h2></header>{paragraphs()}<aside><p>Read more about bridges</p></aside><div class="ad">Buy boots</div>
<form><label>Your mail</label><input name=mail></form><section id="comments"><article><p>First! What a long comment this is, longer than all.</p></article></section></article>
<div class="side"><p>{'Unrelated words that go on and on. ' * 30}</p></div><footer>&copy; The Daily</footer></body></html>"""
PLAIN = f"""<body><div class="top"><div>{MENU}</div></div><div class="entry"><h1>High &quot;water&quot;</h1>{paragraphs()}</div><div class="links">{MENU * 5}</div><!-- end --></body>"""
WANT = "\n".join(['High "water"', *STORY])


def test_layouts(spark):
    rows = [(k, f"http://made.up/{k}", page, "x") for k, page in enumerate([MARKED, PLAIN, None, "", "   ", "<p></p>", "no markup at all", MARKED, MARKED.upper().replace("&QUOT;", '"')])]
    pages = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string, text string")
    found = sorted((r.page_id, r.url, r.text, r.n_chars) for r in extract_pages(pages).collect())
    texts = [WANT, WANT, WANT, "", "", "", "", "no markup at all", WANT, WANT.replace("&", "&AMP;").upper().replace("&AMP;", "&")]
    ids = [0, *range(9)]
    assert found == [(k, f"http://made.up/{k}", text, len(text)) for k, text in zip(ids, texts)]
    assert extract_pages(pages.where("false")).count() == 0


def test_broken_markup():
    assert main_text("<article><p>One <b>two<p>three &lt;b&gt; a < b <i>fo</i>ur&nbsp; five<br>six", {}) == "One two\nthree <b> a < b four five six"
    assert main_text("<article><h1>A</h1><div class=ad>Buy</div><p class='x' data-role=\"ad\">B</p></article", {}) == "A\nB"
    assert main_text("<form><article><p>In a form</p></article><p>Send</p></form>", {}) == "In a form"
    assert main_text("<ul><li class=ad>Buy<li>Milk</ul><!-- <p>no</p> -", {}) == "Milk"


def test_long_pages_take_linear_time():
    began = time.time()
    for piece in ("<b>", "<p>x", "</i>", "<", "<!--", "<a href='", "<div><b>", "a ", "<script>", "&amp;", "<a =", "</b><i>"):
        main_text(piece * (300_000 // len(piece)), {})
    assert time.time() - began < 30


def test_best_run_equals_trying_all():
    rng = random.Random(1)
    for _ in range(300):
        scores = [rng.choice([-3, -1, -0.5, 0, 1, 2]) for _ in range(rng.randint(0, 12))]
        first, last = best_run(scores)
        assert sum(scores[first:last]) == max((sum(scores[a:b]) for a, b in itertools.combinations(range(len(scores) + 1), 2)), default=0) or (first, last) == (0, 0) and max(scores, default=0) <= 0
