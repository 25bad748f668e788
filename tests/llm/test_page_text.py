"""Pages here are made up."""

import random

from carlot.llm.page_text import extract_text, main_text

PARAGRAPH = "A paragraph of the article that goes on for a while, as paragraphs do."


def test_parts_beside_the_article_are_left_out():
    page = f"""<!DOCTYPE html><head><title>Title</title><style>p{{}}</style></head><body class="has-sidebar">
      <header><a href="/">Site</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><header><h1>Heading &amp; more</h1></header><p>{PARAGRAPH}<p>One&nbsp;line<br>and <b>an  other.<aside>Aside</aside>
      <table><tr><td>a<td>b<tr><td>c</table><form>Search <input></form><script>var t = "</p>";</script>
      <section id="comments"><article class="comment"><p>{PARAGRAPH * 20}</article></section></article>
      <div class="ad">Buy now.</div><footer>&copy; Site</footer>"""
    assert main_text(page) == f"Heading & more\n\n{PARAGRAPH}\n\nOne line and an other.\n\na b\n\nc"


def test_density_finds_an_unmarked_article():
    links = "".join(f"<a href={i}>Another story {i}</a> " for i in range(20))
    page = f"<body><div>{links}</div><h1>Heading</h1><div><p>{PARAGRAPH}</p><p>Short.</p><p>{PARAGRAPH}</p></div><div>{links}</div></body>"
    assert main_text(page) == f"Heading\n\n{PARAGRAPH}\n\nShort.\n\n{PARAGRAPH}"


def test_a_form_around_the_page_hides_nothing():
    assert main_text(f"<form><div><h1>T</h1><p>{PARAGRAPH}</p></div></form>") == f"T\n\n{PARAGRAPH}"


def test_texts_come_back_from_random_pages():
    draw = random.Random(3)
    for _ in range(200):
        blocks = [" ".join(draw.choices(["word", "é", "1 < 2", "a & b", "--"], k=draw.randrange(1, 30))) for _ in range(draw.randrange(1, 9))]
        body = "".join(f"<{t}>{b.replace('&', '&amp;').replace('<', '&lt;')}</{t}>" for b in blocks for t in [draw.choice(["p", "h2", "div", "blockquote"])])
        assert main_text(f"<nav>menu</nav><article>{body}</article><footer>end</footer>") == "\n\n".join(blocks)


def test_broken_markup_ends():
    for piece in ("<div>", "<p><b>x", "</b>", "<!--", "<a href='", "<![x", "<script>", "&", "<"):
        assert isinstance(main_text(piece * 3000), str)


def test_odd_pages(spark):
    rows = [(1, None, "t"), (1, "", "t"), (None, "plain &amp; simple", None), (2, "<nav>x</nav>", "t")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "", "", "plain & simple"]
    assert extract_text(pages.limit(0)).count() == 0
