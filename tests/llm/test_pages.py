"""Main texts of web pages. All pages are made up for the tests."""

import itertools

from civicframe.llm.pages import main_texts, matched, read_page, tree


def blocks(html):
    return [b["text"] for b in read_page(html)["blocks"]]


def test_elements_and_names_of_the_frame():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body class="menu-open">
    <header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><div class="with-sidebar"><article class="post">
    <header><h1>Tom &amp; Ann</h1></header><p>One<br>two&nbsp;
    three <b>bo</b>ld.<p>Four<div class="ad">Buy</div><ul><li>a<li>b</ul><table><tr><td>x<td>y<tr><td>z</table><!-- no -->
    <section id="comments"><article class="comment"><p>First!</article></section></article><aside>Aside</aside></div>
    <form><label>Mail</label></form><div id="cookie-notice">We use cookies</div><footer>&copy; Site</footer>"""
    assert blocks(page) == ["Tom & Ann", "One two three bold.", "Four", "a", "b", "x y", "z"]


def test_broken_and_unusual_pages():
    assert blocks("") == [] == blocks("<nav>menu") == blocks("<!-- open")
    assert blocks("just text &lt;3") == ["just text <3"]
    assert blocks("<p>a<p>b</div></b>c") == ["a", "bc"]
    assert blocks("<nav>never closed<article><p>in") == ["in"]
    assert blocks("ok<textarea><p>no</textarea> fine") == ["ok", "fine"]
    assert blocks("<div>" * 20_000 + "deep") == ["deep"]
    assert len(blocks("<div><p>a</div>" * 20_000)) == 20_000


def matching_size(a, b):
    """Simple tree matching by its definition: the best way to pair up children in order."""
    if a[0] != b[0]:
        return 0
    best = 0
    for n in range(min(len(a[2]), len(b[2])) + 1):
        for x in itertools.combinations(a[2], n):
            for y in itertools.combinations(b[2], n):
                sizes = [matching_size(p, q) for p, q in zip(x, y, strict=True)]
                best = max(best, sum(sizes))
    return best + 1


def test_matching_is_largest():
    shapes = ["1body 2div 3p 2div 3h1 3p", "1body 2div 3h1 3p", "1body 2ul 3li 2div 3div 4p 3p", "1body 2div 3p 3ul 4li 2ul", "", "1html 2body"]
    for one, other in itertools.product(shapes, shapes):
        pairs = matched(tree(one), tree(other))
        assert len(pairs) == matching_size(tree(one), tree(other))
        assert len(set(pairs.values())) == len(pairs)


def test_text_that_pages_repeat_is_their_frame(spark):
    def page(n, extra=""):
        return f"<body><div>Daily News</div><div><h2>Story {n}</h2><p>Text {n}.</p><p>More on {n}.</p></div>{extra}<div>Follow us</div>"

    def story(n):
        return f"Story {n}\nText {n}.\nMore on {n}."

    rows = [(n, f"https://a.example/{n}", page(n, "<ul><li>Extra</ul>" if n % 3 == 0 else "")) for n in range(9)]
    rows += [(20, "https://A.example/copy", page(1)), (20, "https://a.example/copy", page(1))]
    want = {n: story(n) for n in range(9)} | {20: story(1)}
    # Two pages are too few to learn from; pages without a host have no site; copies of one page teach nothing.
    rows += [(30 + n, "https://b.example/", page(n)) for n in range(2)] + [(40 + n, None, page(n)) for n in range(4)]
    rows += [(50 + n, "https://c.example/", page(7)) for n in range(4)]
    whole = {30: 0, 31: 1, 40: 0, 41: 1, 42: 2, 43: 3} | {50 + n: 7 for n in range(4)}
    want |= {i: f"Daily News\n{story(n)}\nFollow us" for i, n in whole.items()}
    rows += [(60, "https://a.example/null", None), (61, "http://[bad", ""), (None, "https://d.example", "<p>x")]
    want |= {60: "", 61: "", None: "x"}
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, text string")
    found = main_texts(pages).collect()
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == want
    assert main_texts(pages.limit(0)).collect() == []


def test_article_paragraphs_stay_though_pages_repeat_them(spark):
    html = "<div>Frame</div><article><h1>Same title</h1><p>Same start.</p><p>End {}.</p></article>"
    pages = spark.createDataFrame([(n, "https://a.example", html.format(n)) for n in range(5)], "page_id long, url string, html string")
    assert {r.text for r in main_texts(pages).collect()} == {f"Same title\nSame start.\nEnd {n}." for n in range(5)}
