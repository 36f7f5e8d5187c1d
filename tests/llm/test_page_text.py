import time
from itertools import product

import numpy as np
from plain import base_dir, table

from lendwise.llm import jobs
from lendwise.llm.page_text import extract_main_text, main_text, minimum_cut, text_blocks

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="page">
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">A</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to make this site better for every visitor, please accept them all.</p></div>
<article><h1>Title &amp; more</h1><p>First  paragraph
with <b>bold</b> text&#8212;and a <a href="x">link</a>.</p><script>var x = "<p>no</p>";</script><p>Short.</p>
<div class="ad">Buy now, only today, the best offer that you will ever see on this page!</div><p>Last one.</p></article>
<section id="comments"><p>I really liked this article, thank you very much for writing all of it down.</p></section>
<footer>Copyright</footer></body></html>"""


def test_article_alone_is_left():
    assert main_text(PAGE) == "Title & more First paragraph with bold text—and a link. Short. Last one."


def test_text_after_an_empty_svg_stays():
    for icon in ("<svg/>", '<svg class="icon" aria-label="a > b" />', "<svg><path d='M0'/></svg>", "<svg/><svg><text>drawn</text></svg>"):
        assert main_text(f"<article><p>Before {icon}the icon.</p><p>After it.</p></article>") == "Before the icon. After it."


def test_names_of_wrappers_do_not_hide_the_main_text():
    text = "The main text of this page is long enough to be told from what stands around it by length alone."
    for page in (
        f'<div class="content has-sidebar"><p>{text}</p></div>',
        f'<article class="post share-enabled tag-search"><p>{text}</p></article>',
        f'<div class="page page--with-menu"><p>{text}</p></div>',
        f'<div class="sidebar-right"><article><p>{text}</p></article></div>',
        f'<div id="banner-wrapper"><div><main class="entry"><p>{text}</p></main></div></div>',
    ):
        assert main_text(f"<body>{page}</body>") == text, page
    for page in (
        f'<div class="site-sidebar"><p>{text}</p></div>',
        f'<div class="comments"><article><p>{text}</p></article></div>',
        f'<div class="menu"><aside><article><p>{text}</p></article></aside></div>',
        f'<div class="sidebar"><article class="ad"><p>{text}</p></article></div>',
        f'<div class="cookie-notice--visible"><p>{text}</p></div>',
    ):
        assert main_text(f"<body>{page}</body>") == "", page


TEXT = "The main text of this page is long enough to be told from what stands around it by length alone."


def test_forms_around_a_whole_page():
    for inside in (
        f"<nav><a href='/'>Home</a></nav><article><p>{TEXT}</p></article>",
        f"<div class='header'>Menu</div><div class='content'><p>{TEXT} {TEXT}</p><p>{TEXT} {TEXT}</p></div>",
    ):
        assert main_text(f'<body><form id="page" method="post"><input type="hidden">{inside}</form></body>').count(TEXT) == inside.count(TEXT)
    subscribe = "<form><p>Leave your address here and we will write to you each week about all that is new on this site.</p></form>"
    assert main_text(f"<body><article><p>{TEXT}</p>{subscribe}<p>Last.</p></article></body>") == f"{TEXT} Last."


def test_names_of_subjects_are_no_roles():
    for part in (
        f'<section id="related-work"><h2>Related work</h2><p>{TEXT}</p></section>',
        f'<p id="social">{TEXT}</p>',
        f'<h2 id="comments">Comments of the court</h2><p>{TEXT}</p>',
        f'<div class="social-science"><p>{TEXT}</p></div>',
        f'<p data-id="menu">{TEXT}</p>',
    ):
        assert TEXT in main_text(f"<body><article><p>First.</p>{part}</article></body>"), part
    for part in ("related-posts", "social-links", "comments", "share-buttons", "site-footer"):
        page = f'<body><main class="content"><article class="post entry"><div class="story"><p>{TEXT}</p><div class="{part}"><p>Other {TEXT}</p></div></div></article></main></body>'
        assert main_text(page) == TEXT, part


def test_elements_without_end_tags():
    for part in ("<datalist id=x><option value=1>One<option value=2>Two</datalist>", "<select><option>One<option>Two</select>", "<div><object data=x></div>", "<div><svg></div>"):
        assert main_text(f"<article><p>Before.</p>{part}<p>After.</p></article>") == "Before. After.", part
    assert main_text("<article><p>Before.</p><p class=\"a>b\" title='it\"s'>After.</p><a href=x\">link</a></article>") == "Before. After. link"


def test_malformed_pages_take_linear_time():
    size = 1_000_000
    for piece in ('<a href="', "<a x='>' ", "<div></span>", "<b>x", "<!", "</", "<svg>", "<a ", '<a x=">" ', "<script", "<p>a</div>"):
        start = time.process_time()
        text_blocks(piece * (size // len(piece)))
        assert time.process_time() - start < 15, piece
    start = time.process_time()
    text_blocks("<div>" * 100_000 + "</span></i>" * 50_000)
    assert time.process_time() - start < 15


def test_odd_pages(spark):
    pages = [None, "", "<", "<p", "plain words only, without any tag at all, which are long enough to count", "<article><p>open", "</p></div>", "<p>" * 5000 + "deep", "&#0;&bogus;&#x110000;"]
    rows = extract_main_text(spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id int, html string, text string")).orderBy("page_id").collect()
    assert [r["main_text"] for r in rows][:2] == ["", ""]
    assert rows[5]["main_text"] == "open"
    assert all(r["main_text"] is not None and r["text"] == "x" for r in rows)


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(2)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        costs = rng.normal(size=n).tolist()
        ties = [(int(a), int(b), float(w)) for a, b, w in zip(rng.integers(0, n, 12), rng.integers(0, n, 12), rng.random(12)) if a != b]

        def price(labels):
            return sum(-c for c, kept in zip(costs, labels) if kept) + sum(w for a, b, w in ties if labels[a] != labels[b])

        assert abs(price(minimum_cut(costs, ties)) - min(map(price, product([False, True], repeat=n)))) < 1e-9


def test_every_page_of_a_table_returns(spark):
    for scale in ("sf0.001", "odd"):
        rows = jobs.page_texts(spark, base_dir(scale)).collect()
        assert len(rows) == len(table(scale, "pages"))
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
