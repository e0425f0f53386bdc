"""Exact vector search against brute force, and article text of built pages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidekeep.llm import page_text, simhash
from tidekeep.llm.top_scores import top_scores


def test_top_scores_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(90, 6)), 1) * (rng.random((90, 6)) < 0.6)
    vectors[10:20] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4, vectors[4].tolist())]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [9.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(np.int64)
    scores = whole @ whole.T
    want = []
    for q in range(0, 90, 10):
        order = [i for i in np.lexsort((np.arange(90), -scores[q])) if i != q][:5]
        want += [(q, n + 1, int(i), int(scores[q, i])) for n, i in enumerate(order)]
    for size in (7, 4096):
        got = top_scores(df, F.col("vec_id") % 10 == 0, query_block=size, candidate_block=size).collect()
        assert sorted(map(tuple, got)) == want
    assert top_scores(df.limit(0), F.lit(True)).count() == 0


ARTICLE = "<h1>A &amp; B</h1><p>First <b>bold</b>\n text.<p>Second&nbsp;one.<ul><li>x<li>y</ul>"


def _page(article, around="div class='post-12 wide'"):
    # made up: a page with every kind of part that is not the article
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav>"
            f"<script>var a = '<p>no</p>';</script><div class='cookie-notice'>We use cookies</div><!-- <p>no</p> -->"
            f"<{around}>{article}<div class=ad>Buy</div><aside>More</aside></{around.split()[0]}>"
            f"<div id='comments'><p>{'Nice! ' * 90}</p></div><footer>2024</footer></body></html>")


def test_article_text(spark):
    want = "A & B\nFirst bold text.\nSecond one.\nx\ny"
    pages = [(1, "http://a.example/1", _page(ARTICLE)), (2, "http://a.example/2", _page(ARTICLE, "div class='post-3 wide'")),
             (3, None, _page(ARTICLE, "article")), (4, "http://a.example/4", None), (5, "no address", ""),
             (6, "http://a.example/6", "plain & <b>unclosed"), (7, "http://b.example/7", "<p>" * 3000 + "deep" + "<div>" * 3000)]
    df = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, Text int")
    got = {r.page_id: r.text for r in page_text.with_main_text(df).collect()}
    assert got == {1: want, 2: want, 3: want, 4: "", 5: "", 6: "plain & unclosed", 7: "deep"}
    assert page_text.with_main_text(df.limit(0)).count() == 0


def test_pages_of_a_host_agree(spark):
    # one page has more text beside the article than in it; its host's other pages decide
    side = f"<div class='extra'>{'word ' * 200}</div>"
    pages = [(i, "http://a.example/", f"<body><div class='text'>{'real ' * 90}{i}</div></body>") for i in range(5)]
    pages.append((9, "http://A.example/9", f"<body><div class='text'>short</div>{side}</body>"))
    got = page_text.with_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert got.where("page_id = 9").first().text == "short"


def test_headline_and_lead_around_the_body_stay():
    # made up: most of the text is in an inner container; the layout around the post holds another box
    body = "word " * 80
    page = (f"<body><div class=page><div class=post><h1>Headline</h1><p>The lead.</p><div class=body>{body}</div>"
            f"<div class=end>Last words.</div></div><div class=box>Other things</div></div></body>")
    found = page_text.blocks(page)
    want = ["Headline", "The lead.", body.strip(), "Last words."]
    assert page_text.text_under(found, page_text.proposed_path(found)).split("\n") == want
    # on this page of the host the usual container holds next to nothing
    found = page_text.blocks(f"<body><div class=page><div class=post><p>{body}</p><div class=body>End.</div></div></div></body>")
    assert page_text.text_under(found, "/body/div.page/div.post/div.body") == f"{body.strip()}\nEnd."


@pytest.mark.parametrize("page, want", [
    ("<div class=post><div class=title><h1>Head</h1></div><div class=body>{body}</div></div>", "Head\n{body}"),
    ("<article><header><h1>Head</h1><nav>Menu</nav></header><p>{body}</p></article>", "Head\n{body}"),
    ("<article><h1>Head</h1><p>{body}</p><section class='ad-hoc'>Ad hoc.</section><section id=related-work>Others.</section>"
     "<div class='related-posts'>More</div><div class=ad-slot-2>Buy</div><div class='comments'>Nice</div></article>",
     "Head\n{body}\nAd hoc.\nOthers."),
    ("<header><h1>Site</h1></header><div class=main-menu>Menu</div><div class=text><h1>Head</h1><p>{body}</p></div>", "Head\n{body}"),
])
def test_whole_articles_without_what_surrounds_them(page, want):
    # made up: a site's frame around the article
    body = ("word " * 80).strip()
    found = page_text.blocks(f"<body><div class=page>{page.format(body=body)}<div class=sidebar>Side</div></div><footer>2024</footer></body>")
    assert page_text.text_under(found, page_text.proposed_path(found)) == want.format(body=body)


def test_columns_named_like_intermediate_ones_stay(spark):
    row = (1, "http://a.org/x", "<article><p>Some text</p></article>", "h", "p")
    pages = spark.createDataFrame([row], "page_id long, url string, html string, _host string, _HOST_PATH string")
    assert tuple(page_text.with_main_text(pages).first()) == (*row, "Some text")
    docs = spark.createDataFrame([(1, "a b c", "h", 7), (2, "a b c", "i", 8)], "doc_id long, text string, _text_hash string, _kept_id int")
    assert [tuple(r) for r in simhash.without_near_duplicates(docs).collect()] == [(1, "a b c", "h", 7)]
