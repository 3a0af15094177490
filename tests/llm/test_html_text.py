"""Main text of invented pages."""

from __future__ import annotations

import random
import tracemalloc

from seismic_spark.llm.html_text import best_container, main_text, page_blocks, with_main_text

LONG = "A paragraph that is long enough to count as running text on its own, as articles have them."
PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><header class="top"><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookie-notice"><p>We use cookies</p></div>
<div class="post-{0} entry"><h2>Title&nbsp;{0} &amp; more</h2><p>{1}<br>Next <a href="a>b">link</a>  x &lt; y</p><script>if (a<b) "</p>"</script>
<form><p>Your mail</p></form><div id="comments"><p>{1} Nice!</p></div></div><aside><p>Side</p></aside><footer>(c)</footer>"""


def test_only_the_article_is_left():
    page = PAGE.format(7, LONG)
    assert best_container(page_blocks(page)) == "/body/div.entry.post-"
    assert main_text(page, None) == f"Title 7 & more\n{LONG} Next link x < y"


def test_text_after_scripts_stays():
    loop = "<script>for(i=0;i<n;i++){f(i)}</script>"
    page = f"<body><div><p>{LONG}</p>{loop}<p>Second. {LONG}</p><template><p>No</p>{loop}</template><p>Third.</p></div>{loop}</body>"
    assert main_text(page, None) == f"{LONG}\nSecond. {LONG}\nThird."


def test_classes_of_wrappers_do_not_condemn_the_article():
    side = "<div class='sidebar'><p>About us, in a few words.</p></div>"
    for start, end in (
        ('<body class="single has-sidebar"><div>', "</div>"),
        ('<body><div class="content no-sidebar">', "</div>"),
        ('<body><main class="with-comments"><article class="post share">', "</article></main>"),
        ('<body><div class="widget"><h1>Title</h1>', "</div>"),
    ):
        title = "Title\n" if "<h1>" in start else ""
        assert main_text(f"{start}<p>{LONG}</p>{side}{end}{side}", None) == f"{title}{LONG}"
    notice = f"<div class='cookie-notice'><p>{LONG}</p></div>"
    assert main_text(f"<body><div class='post'><p>Brief.</p></div>{notice}<div id='comments'><p>{LONG} {LONG}</p></div>", None) == "Brief."


def test_sections_outside_the_usual_container_stay():
    page = f"<body><div class='story'><div class='entry'><p>{LONG}</p><p>{LONG}</p></div><section><p>More. {LONG}</p></section></div>"
    assert main_text(page, "/body/div.story/div.entry") == f"{LONG}\n{LONG}\nMore. {LONG}"


def test_host_consensus_and_odd_pages(spark):
    short = "<body><div class='entry post-9'><p>Brief.</p></div><div class='links'><p>Other words here</p></div></body>"
    rows = [(i, f"https://Example.com/{i}", PAGE.format(i, LONG)) for i in range(3)]
    rows += [(3, "http://user@example.com:80/x", short), (4, None, f"<p>{LONG}"), (5, "x", None), (6, "x", ""), (6, "x", ""), (7, "x", "<div <")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id int, url string, html string, text string")
    found = {r.page_id: r.text for r in with_main_text(pages).collect()}
    assert found[1] == f"Title 1 & more\n{LONG} Next link x < y"
    assert found[4] == LONG
    assert found[5] == found[6] == found[7] == ""
    assert with_main_text(pages).count() == len(rows)
    assert with_main_text(pages.limit(0)).count() == 0


def test_titles_outside_the_article_container_stay():
    byline = "By an author of this page, who has a long name, on the first of January"
    for before, text in (
        ("<div class='head'><h1>Title</h1></div><div class='meta'>%s</div>" % byline, f"Title\n{byline}\n"),
        ("<header><h1>Title</h1></header>", "Title\n"),
        ("<header class='entry-header'><h1>Title</h1><p>Lead</p></header>", "Title\nLead\n"),
        ("<div class='post-header'><h2>Title</h2></div>", "Title\n"),
        ("<header><h1>Site</h1><nav><a href='/'>Home</a></nav></header>", ""),
    ):
        for article in (f"<div class='entry'><p>{LONG}</p></div>", f"<p>{LONG}</p>"):
            page = f"<body><header><h1>Site</h1></header><div class='post'>{before}{article}</div><footer><h1>End</h1></footer></body>"
            assert main_text(page, None) == text + LONG
    assert main_text(f"<body><div><h2>Own</h2><p>{LONG}</p></div></body>", None) == f"Own\n{LONG}"


def test_buttons_are_parts_of_forms():
    assert main_text(f"<body><div><p>{LONG} <button>Copy</button> More.</p><button>Never closed <p>{LONG}</p></div>", None) == f"{LONG} More.\nNever closed\n{LONG}"


def test_deep_nesting_takes_little_time_and_memory():
    for opening in ("<div>", "<div class='sidebar x'>"):
        page = f"<body><div><p>{LONG}</p></div>{opening * 50_000}<p>Deep.</p>{'</ul></div>' * 50_000}"
        tracemalloc.start()
        try:
            assert main_text(page, None).startswith(LONG)
            assert tracemalloc.get_traced_memory()[1] < 200_000_000
        finally:
            tracemalloc.stop()


def test_articles_made_up_of_random_parts_come_back_whole(spark):
    """Pages are put together from parts known to be text or not, in a layout per host."""
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("aeiklmnorst", k=rng.randint(1, 9))) for _ in range(n))
    clutter = [
        lambda: f"<nav><ul><li><a href='/'>{words(2)}</a></li></ul></nav>", lambda: f"<aside><p>{words(30)}</p></aside>",
        lambda: f"<div class='ad-box ads'><p>{words(20)}</p></div>", lambda: f"<form><label>{words(3)}</label><button>{words(1)}</button></form>",
        lambda: f"<script>if (a<b) {{ '{words(5)}' }}</script>", lambda: f"<!-- {words(4)} <p> -->", lambda: f"<div id='comments'><p>{words(25)}</p></div>",
    ]
    rows, expected = [], {}
    for i in range(120):
        host = i % 4
        texts = [words(rng.randint(2, 8)), *(words(rng.randint(1, 90)) for _ in range(rng.randint(2, 12)))]
        tags = ["h1", *rng.choices(["p", "li", "blockquote", "h3"], k=len(texts) - 1)]
        body = "".join(f"<{tag}>{text}</{tag}>" + (rng.choice(clutter)() if rng.random() < 0.3 else "") for tag, text in zip(tags, texts, strict=True))
        start, end = [("<article>", "</article>"), ("<div class='post-%d'>" % i, "</div>"), ("<main><div>", "</div></main>"), ("<table><tr><td>", "</table>")][host]
        around = [rng.choice(clutter)() for _ in range(4)]
        rows.append((i, f"http://host{host}.example/{i}", f"<html><body>{''.join(around[:2])}{start}{body}{end}{''.join(around[2:])}</body></html>"))
        expected[i] = "\n".join(texts)
    found = with_main_text(spark.createDataFrame(rows, "page_id INT, url STRING, html STRING")).collect()
    assert {r.page_id: r.text for r in found} == expected
