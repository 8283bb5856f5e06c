"""Text, title and links of HTML pages, in one pass whose time is in proportion to the page, however broken its markup."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements whose content isn't shown. The first ones hold no markup, so without an end tag they reach to the page's end.
_RAW, _HIDDEN = frozenset(("script", "style")), frozenset(("script", "style", "title", "noscript", "template", "svg"))
_NAME = re.compile(r"/?[A-Za-z][A-Za-z0-9:-]*")
_QUOTED_END = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_HREF = re.compile(r"""(?<=[\s"'/])href\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[str]


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def read_page(page: str) -> Page:
    """The visible text with one line for each block, the title, and the targets of links as the page has them.

    End tags may be missing and elements may close themselves. An unclosed quote in a tag ends with the tag. A tag that the page's
    end cuts off is dropped, and a ``<`` that begins no tag is text.
    """
    parts, links, title = [], [], None
    at, quotes, unclosed = 0, True, set()
    while True:
        begin = page.find("<", at)
        if begin < 0:
            parts.append(page[at:])
            break
        parts.append(page[at:begin])
        name = _NAME.match(page, begin + 1)
        if name is None:
            comment = page.startswith("<!--", begin)
            if not comment and page[begin + 1:begin + 2] not in ("!", "?", "/"):
                parts.append("<")
                at = begin + 1
                continue
            end = page.find("-->" if comment else ">", begin + 2)
            if end < 0:
                break
            at = end + (3 if comment else 1)
            parts.append("\n")
            continue
        end = _QUOTED_END.match(page, name.end()) if quotes else None
        # Looking for the end of an unclosed quote once is enough for the page.
        quotes = end is not None
        at = end.end() if end else page.find(">", name.end()) + 1
        if not at:
            break
        tag = name[0].lower()
        parts.append("" if tag.strip("/") in _INLINE else "\n")
        if tag == "a":
            link = _HREF.search(page, name.end(), at)
            if link:
                links.append(one_line(link[1] or link[2] or link[3] or ""))
        elif tag in _HIDDEN and tag not in unclosed and page[at - 2] != "/":
            close = re.compile(rf"</{tag}(?![A-Za-z0-9:-])", re.I).search(page, at)
            if close:
                if tag == "title" and title is None:
                    title = one_line(page[at:close.start()])
                at = close.start()
            elif tag in _RAW:
                break
            else:
                unclosed.add(tag)
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return Page("\n".join(line for line in lines if line), title, links)
