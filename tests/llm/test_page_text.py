import time

from tessera.llm.page_text import main_texts, read_page, text_at

PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li>Menu</ul></nav><div id="cookie-notice">We use</div><!-- <p>old</p> --><div class="post-12"><h1>Head &amp; more</h1>
<p>One <a href=x>two</a>
  three.<p>Four<br>five<table><tr><td>x<td>y</table><script>var a = "</p>";</script><div class="comments"><p>Reader</div></div>
<aside>side</aside><form>Search<input></form><footer>&copy;"""
TEXT = "Head & more\nOne two three.\nFour\nfive\nx\ny"


def test_reads_one_page():
    assert text_at(read_page(PAGE), None) == TEXT


def test_a_small_article_beside_the_story_is_not_the_text():
    story = "A long story. " * 20
    card = f'<body><div class="story"><header><h1>Title</h1></header><p>{story}</p><article class="card">Next</article></div>'
    assert text_at(read_page(card), None) == f"Title\n{story.strip()}\nNext"
    # the title stays with a text in a container of its own
    apart = f'<body><div class="story"><header><h1>Title</h1></header><div class="text"><h2>Part</h2><p>{story}</p></div></div>'
    assert text_at(read_page(apart), None) == f"Title\nPart\n{story.strip()}"
    # an article with its own title is taken from among other boxes
    boxes = f'<body><article><h1>Title</h1><p>{story}</p></article><div class="more"><h2>More</h2>{"<p>Other things.</p>" * 8}</div>'
    assert text_at(read_page(boxes), None) == f"Title\n{story.strip()}"


def text_of(body):
    return text_at(read_page(f"<html><body>{body}"), None)


def test_an_article_is_not_dropped_for_its_name():
    for opening, closing in (("article class='post category-social'", "article"), ("div class='entry tag-advertisement'", "div"), ("div class='widget'", "div")):
        assert text_of(f"<nav>Menu</nav><{opening}><h1>Title</h1><p>The story.</p></{closing}><div class=sidebar>Side</div>") == "Title\nThe story."
    # readers' words and side bars stay out, even when they are longer
    assert text_of("<div class=a><h1>Title</h1><p>Short.</p></div><div class=comments>" + "<p>I say so.</p>" * 20 + "</div>") == "Title\nShort."
    assert text_of("<div class=a><h1>Title</h1><p>Short.</p></div><div class=sidebar><h2>More</h2>" + "<p>Other story.</p>" * 20 + "</div>") == "Title\nShort."


def test_stray_quotes_and_small_adverts():
    assert text_of("<p title=it's>One.</p><p>Two.</p><p title='x'>Three.</p>") == "One.\nTwo.\nThree."
    assert text_of('<p class="a"">One.</p><p data-x="a>b">Two.</p>') == "One.\nTwo."
    body = (
        "<p>One <span class='ad'>buy <span>now</span></span>two.</p><p class=advert>Buy!<p>Three.</p><button>Press</button><select><option>x</select>"
        "<ul><li class=sponsored><div>Cheap</div></li><li>Four.</li></ul><p class='tag-ads'>Five.</p>"
    )
    assert text_of(body) == "One two.\nThree.\nFour.\nFive."


def test_unclosed_tags_take_no_longer_than_others():
    for piece in ("<", "<p ", "<a b=\"", "<a b=' c", "<!", "<a b=\"1\" c='2' "):
        started = time.perf_counter()
        read_page(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - started < 10, piece  # a second or so; hours if it grew with the square


def test_pages_follow_their_host(spark):
    # on its own, the last page would go for the long box beside its short article
    beside = '<body><div class="post-99"><p>Short.</div><div class="box">' + "<p>Other things to read.</p>" * 9 + "</div>"
    rows = [(i, f"https://a.example/{i}", PAGE) for i in range(5)] + [(5, "HTTPS://A.example:80/x", beside)]
    rows += [(6, None, PAGE), (7, "https://b.example", None), (8, "no url", ""), (9, "https://b.example", "<p>Bare"), (0, "https://a.example/0", PAGE)]
    found = main_texts(spark.createDataFrame(rows, "page_id int, text string, html string"), ["page_id", "text"], url="text").collect()
    assert sorted((r.row.page_id, r.text) for r in found) == sorted(
        [(i, TEXT) for i in (0, 0, 1, 2, 3, 4, 6)] + [(5, "Short."), (7, ""), (8, ""), (9, "Bare")]
    )
