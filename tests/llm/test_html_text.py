import time

import pytest

from pumpguard.llm.html_text import read_page


@pytest.mark.parametrize("page,text", [
    ("<html><head><title>T</title><meta charset=x><body><p>Seen<p>Too", "Seen\nToo"),
    ("<head><title>T</title><style>p {}</style><p>No end tag", "No end tag"),
    ("a <svg/> b <svg><text>hidden</text></svg> c", "a\nb\nc"),
    ("<svg>open <b>end</b>", "open end"),
    ("1 < 2 <b title='>'>bold</b>&amp;<!-- no --> x", "1 < 2 bold&\nx"),
    ("a<script>if (1 < 2) '<p>'</script >b<SCRIPT>rest", "a\nb"),
    ("""<p title="open>text<p>more""", "text\nmore"),
    ("cut off <a href='x", "cut off"), ("", ""), ("<!doctype html><?x?></>y", "y"),
])
def test_visible_text(page, text):
    assert read_page(page).text == text


def test_title_and_links():
    page = read_page("""<title> A &amp;\n B</title><a class=x href="/a b">1</a><A HREF='q'>2</A><a href=z/>3</a><a name=n>4</a><abbr href=no>""")
    assert page.title == "A & B" and page.links == ["/a b", "q", "z/"] and page.text == "1234"


@pytest.mark.parametrize("part", ["<a ", "<a \"", "<", "<script", "<svg>", "<title>", "<!--", "</", "<a href", "<a href=' >", "<p '>\"", "<a" + " " * 50])
def test_broken_markup_takes_linear_time(part):
    page = part * (1_000_000 // len(part))
    start = time.process_time()
    read_page(page)
    assert time.process_time() - start < 5
