"""Main text of pages made up for the test."""

from __future__ import annotations

import re
import time

import pytest

from mercado.llm.page_text import extract_text, main_text
from mercado.sources.tables import read_table, table_path

ARTICLE = "<article><header><h1>Big &amp; <i>small</i></h1></header><p>One\n two&nbsp;three<br>four<p>Five.<ul><li>Six <a href=x>seven</a></li></ul>{}</article>"
TEXT = "Big & small\n\nOne two three four\n\nFive.\n\nSix seven"


def test_article_among_other_parts():
    page = (
        '<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>x";</script></head><body class="with-sidebar">'
        '<header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies.</div><!-- <p>gone</p> -->'
        + ARTICLE.format('<div class="ad">Buy this now.</div>')
        + "<aside><p>" + "More to read about it. " * 20 + '</p></aside><form><p>Your mail</p><input></form><section class="comments"><p>'
        + "I have read this text twice. " * 9 + "</p></section><footer>&copy; 2020</footer></body></html>"
    )
    assert main_text(page) == TEXT


def test_page_without_marked_parts():
    text = "This sentence stands for a paragraph of the text. " * 5
    menu = "<div><a href=a>Home</a></div><div><a href=b>News</a></div>"
    page = f"<body>{menu}<h1>A heading here</h1><div>{text}</div><div>{text}</div><div>Short one.</div><div>{text}</div>{menu}"
    assert main_text(page) == "\n\n".join(["A heading here", text.strip(), text.strip(), "Short one.", text.strip()])


def test_page_without_marks_and_with_reader_comments():
    text = "This sentence stands for a paragraph of the text. " * 5
    menu = "".join(f"<div><a href={i}>Entry</a></div>" for i in range(5))
    comments = "".join(f"<div><a href=u{i}>Reader</a></div><div>I have read this text twice and liked it.</div><div><a href=r>Reply</a></div>" for i in range(4))
    main = ["A heading here", text.strip(), "Short one.", text.strip(), "Two words.", text.strip()]
    article = f"<h1>{main[0]}</h1>" + "".join(f"<p>{t}</p>" for t in main[1:])
    page = f"<body>{menu}<div>Buy this now, it is cheap.</div><div>{article}</div>{comments}<div>&copy; 2020 Somebody</div>"
    assert main_text(page) == "\n\n".join(main)


def test_pages_lose_no_text_with_their_marks(spark, sf_dir):
    marks = re.compile(r"<(/?)(?:article|main|nav|aside|footer|header|form|section)\b[^>]*>")
    names = re.compile(r"""\s(?:class|id|role)=(?:"[^"]*"|[^\s>]+)""")
    pages = [r.html or "" for r in read_table(spark, table_path(sf_dir, "pages")).select("html").collect()]
    same = [main_text(names.sub("", marks.sub(r"<\1div>", html))) == main_text(html) for html in pages]
    assert sum(same) >= 0.95 * len(pages)


def test_marks_settle_what_word_counts_cannot():
    links = "<ul><li><a href=a>One source</a><li><a href=b>Another</a></ul>"
    comment = "<p>" + "I have read this text twice. " * 20 + "</p>"
    page = f"<article><p>Brief.</p>{links}<aside>{comment}</aside></article><div class=comments>{comment * 3}</div>"
    assert main_text(page) == "Brief.\n\nOne source\n\nAnother"


def test_broken_markup():
    assert main_text('<article><p title="a > b">x < y &lt; z</article>') == "x < y < z"
    assert main_text("<article><p>a<script>never closed <p>b") == "a"
    assert main_text("<article>a<!-- never closed <p>b") == "a"
    assert main_text("<article><p>&#233;&eacute;&unknown; &amp") == "éé&unknown; &"


@pytest.mark.parametrize("part", ["<a ", "<a", "<!", "<a \"'>", "<p x='", "<div></ul>", "</script", "<!--", '<i class="', "&", "<a href=x>y"])
def test_time_grows_with_the_length_only(part):
    begin = time.process_time()
    main_text("<article><p>Begin. " + part * (3_000_000 // len(part)))
    assert time.process_time() - begin < 40


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, None, None, "x"), (None, "u", "", "x"), (2, "u", ARTICLE.format(""), "x"), (2, "u", ARTICLE.format(""), "x")]
    out = extract_text(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in out] == [(1, None, "", 0), (None, "u", "", 0), *[(2, "u", TEXT, len(TEXT))] * 2]
    assert extract_text(spark.createDataFrame([], schema)).collect() == []
