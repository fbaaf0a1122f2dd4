"""Extract the visible text, title and links from an HTML page in a single pass."""

import html
import re
from dataclasses import dataclass, field

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<hidden>script|style|title|template)(?=[\s/>])[^<>]*+(?<!/)>
        (?P<content>.*?)(?:</(?P=hidden)\s*>|\Z)
      | <(?P<closing>/)?(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>
      | <[!?][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Used to truncate long numeric character references. No valid code point has eight digits, and
# Python raises an error when parsing an integer with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Elements whose opening and closing tags insert a line break.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th tr ul".split()
)
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


@dataclass
class ParsedPage:
    """Content extracted from a page. Each link has its unresolved URL, element and attribute.

    If the page is incomplete, ``problem`` gives the reason.
    """

    text: str = ""
    title: str | None = None
    language: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    problem: str | None = None


def parse_html(markup: str) -> ParsedPage:
    """Parse HTML into one line of text per block element, dropping scripts, styles and comments.

    Malformed markup is tolerated.
    """
    page, lines, offset = ParsedPage(), [[]], 0
    for match in _MARKUP.finditer(markup):
        lines[-1].append(markup[offset : match.start()])
        offset = match.end()
        tag = (match["tag"] or match["hidden"] or "").lower()
        if tag in _BLOCK_TAGS:
            lines.append([])
        elif tag == "title" and match["hidden"] and page.title is None:
            page.title = _normalise_text(match["content"])
        elif tag in _LINK_ATTRIBUTES and not match["closing"]:
            attribute = _LINK_ATTRIBUTES[tag]
            if url := _parse_attributes(match).get(attribute):
                page.links.append({"path": f"{tag.upper()}@/{attribute}", "url": url})
        elif tag == "meta" and not match["closing"]:
            page.metas.append(_parse_attributes(match))
        elif tag == "html" and not match["closing"]:
            page.language = _parse_attributes(match).get("lang")
    lines[-1].append(markup[offset:])
    page.text = "\n".join(
        filter(None, [page.title, *(_normalise_text("".join(line)) for line in lines)])
    )
    return page


def _normalise_text(text: str) -> str:
    return " ".join(_unescape(text).split())


def _unescape(text: str) -> str:
    return html.unescape(
        _LONG_CHAR_REFERENCE.sub(r"&#\1", text) if "&#" in text else text
    )


def _parse_attributes(match: re.Match) -> dict[str, str]:
    pairs = _ATTRIBUTE.findall(match["attributes"])
    return {name.lower(): _unescape("".join(values)) for name, *values in pairs}
