"""Main text of made-up pages with everything that stands around an article."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowscope.llm.main_text import extract, main_text, template

AROUND = """<!DOCTYPE html><html><head><title>Title {i}</title><style>p{{x:1}}</style><script>var a = "</p><article>";</script></head><body class="single post">
<header><h2>Site name</h2></header><nav><ul><li><a href="/{i}">Menu {i}</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies {i}</div>"""
BEHIND = """<aside>Side {i}</aside><div id="comments"><p>Reader {i} says a lot about this, in many words, again and again and again.</p></div>
<form><p>Your name</p><input value="a>b"></form><footer>&copy; site {i}</footer></body></html>"""


def site(body: str, n: int = 6) -> list[str]:
    return [AROUND.format(i=i) + body.format(i=i, more=" and more" * 5 * i) + BEHIND.format(i=i) for i in range(n)]


def test_article_element_and_plain_boxes():
    article = "<article><header><h1>Head  {i}</h1></header><p>One &amp; <b>two</b>&nbsp;{i}<br>three{more}<p>Last &lt;one&gt;\n{i}<div class='ad'>Buy {i}</div></article>"
    boxes = "<div class='wrap'><div class='text-{i}'>" + article[9:-10].replace('<header>', '').replace('</header>', '') + "</div><div class='related'>See {i}</div></div>"
    want = [f"Head {i}\n\nOne & two {i} three{' and more' * 5 * i}\n\nLast <one> {i}" for i in range(6)]
    assert extract(site(article)) == want
    assert extract(site(boxes)) == want
    assert extract(site(article)[3:4]) == want[3:4]
    assert extract(site(article)[:3] + site(boxes)[3:]) == want


def test_passages_of_the_template_are_left_out():
    pages = site("<div><p>Sign and send this page to all your friends today</p><p>Own words number {i}{more}</p></div>", 12)
    assert extract(pages) == [f"Own words number {i}{' and more' * 5 * i}" for i in range(12)]


def test_odd_pages(spark):
    long_text = "word " * 50_000
    rows = [(1, "http://a.example/1", None), (2, "http://a.example/2", ""), (3, None, "<p>no url"), (4, "not a url", "plain text &eacute;"), (5, "http://A.example/3", f"<article><p>{long_text}</article>"), (5, "http://A.example/3", f"<article><p>{long_text}</article>"), (None, "http://b.example", "<p>a<p>b</p></p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("part", F.lit("an extra column"))
    got = [(r["page_id"], r["text"]) for r in main_text(pages).collect()]
    assert sorted(got, key=str) == sorted([(1, ""), (2, ""), (3, "no url"), (4, "plain text é"), (5, long_text.strip()), (5, long_text.strip()), (None, "a\n\nb")], key=str)
    assert main_text(pages.limit(0)).collect() == []


def test_copies_of_an_article_are_no_template():
    page = "<body><div><h2>Made-up head</h2><p>First words of a text that many pages carry</p><p>Last words of it</p></div><footer>{i}</footer>"
    other = "<body><div><h2>Another head</h2><p>Something else</p></div><footer>x</footer>"
    want = "Made-up head\n\nFirst words of a text that many pages carry\n\nLast words of it"
    assert extract([page.format(i=i) for i in range(11)] + [other]) == [want] * 11 + ["Another head\n\nSomething else"]


def test_recurring_headings_and_bylines_stay_on_any_number_of_pages():
    body = "<div><h1>Dish {i}</h1><p>By Ann Example</p><h2>Ingredients</h2><p>Flour {i}{more}</p><h2>Steps</h2><p>Bake {i}</p></div>"
    for n in (1, 2, 4, 9, 10, 40):
        assert extract(site(body, n)) == [f"Dish {i}\n\nBy Ann Example\n\nIngredients\n\nFlour {i}{' and more' * 5 * i}\n\nSteps\n\nBake {i}" for i in range(n)]


def test_headlines_leads_and_cards_outside_the_text_box():
    long = "".join(f"<p>Sentence {k} of text {{i}}{{more}}</p>" for k in range(8))
    text = lambda i: [f"Sentence {k} of text {i}{' and more' * 5 * i}" for k in range(8)]
    boxed = "<div class='wrap'><h1>Head {i}</h1><div class='lead'><p>Lead {i}</p></div><div class='text'>" + long + "</div></div>"
    assert extract(site(boxed)) == ["\n\n".join([f"Head {i}", f"Lead {i}", *text(i)]) for i in range(6)]
    card = "<main><h1>Head {i}</h1>" + long + "<article><p>A card {i} with some words of its own{more}{more}</p></article></main>"
    assert extract(site(card)) == ["\n\n".join([f"Head {i}", *text(i), f"A card {i} with some words of its own{' and more' * 10 * i}"]) for i in range(6)]


def test_names_of_an_article_and_its_parts_are_no_surroundings():
    body = "<article class='post category-search'><h1>Head {i}</h1><h2 id='share-prices'>Prices {i}</h2><p>Up{more}</p><section id='related-work'><p>Others {i}</p></section></article>"
    want = [f"Head {i}\n\nPrices {i}\n\nUp{' and more' * 5 * i}\n\nOthers {i}" for i in range(6)]
    assert extract(site(body)) == want
    assert [extract([page])[0] for page in site(body)] == want
    wrapped = "<body><form action='/'><nav>Menu</nav><div><h1>Head {i}</h1><p>Text of page {i}, in a form that holds all</p></div></form></body>"
    assert extract([wrapped.format(i=i) for i in range(5)]) == [f"Head {i}\n\nText of page {i}, in a form that holds all" for i in range(5)]


def test_classes_nest_in_the_slots_of_the_frame():
    pages = [["top", "row", f"a{i}", *["row", f"b{i}"] * (i % 3), "mid", *(["box", f"c{i}", "end"] if i % 2 else []), "row", f"d{i}", "foot"] for i in range(12)]
    assert template(pages) == {"top", "mid", "foot", "row", "box", "end"}
    assert template([["x", "a", "b", "y"], ["x", "b", "a", "y"], ["x", "a", "b", "y"]]) >= {"x", "y"}
    assert template([["a"], ["a"]]) == set()


#: A made-up site whose elements have no telling names: menu, teasers, article, more teasers, footer.
PLAIN = (
    "<body><div class='x1'><p><a href='/'>Home</a></p><p><a href='/b'>Books</a></p></div><div class='x2'><p>Read today</p><p><a href='/{j}'>Story {j} that you missed</a></p></div>"
    "<div class='x3'><h1>Head {i}</h1><p>By Ann Example</p><p>First words {i}{more}, <a href='/s'>with a link</a></p><p>Good to know</p><p>Last words {i}</p></div>"
    "<div class='x2'><p>More of us</p><p><a href='/{k}'>Another story {k}</a></p></div><div class='x4'><p>All rights with the made-up site</p></div></body>"
)


def test_the_template_decides_where_names_say_nothing(monkeypatch):
    pages = [PLAIN.format(i=i, j=i + 50, k=i + 90, more=" and more" * i) for i in range(8)]
    want = [f"Head {i}\n\nBy Ann Example\n\nFirst words {i}{' and more' * i}, with a link\n\nGood to know\n\nLast words {i}" for i in range(8)]
    assert extract(pages) == want
    monkeypatch.setattr("flowscope.llm.main_text.template", lambda pages: set())
    assert all(found != text and text in found for found, text in zip(extract(pages), want))


def test_quotes_open_a_value_only_behind_an_equals_sign():
    tags = "<article><p title=it's>One text</p><img alt=6\" src=x><p>Don't drop</p><p data-x = \"a>b\" class='c>d'>Last</p></article>"
    assert extract([tags]) == ["One text\n\nDon't drop\n\nLast"]
    assert extract(["<p " + "a='b' " * 5000])[0].startswith("<p a=")
