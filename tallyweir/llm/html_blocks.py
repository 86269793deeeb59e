"""Parse a web page into leaf blocks: the runs of text between block-level tags, each with its tag path.

The parser tolerates malformed HTML. End tags may be omitted as in HTML5, unmatched end tags are ignored, and the page
may be truncated at any point. Runtime is linear in the page length, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block-level elements (which end a run of text), void elements, and elements whose content is never rendered as text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section select summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(["hr"])
_NON_RENDERED_TAGS = "script|style|title|noscript|template|textarea|iframe|svg"
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Tags, roles and class name tokens that identify a page's main content, articles and boilerplate (``FURNITURE``).
MAIN, ARTICLE, FURNITURE = "@main", "@article", "@furniture"
REGION_TAGS = {
    MAIN: ["main"],
    ARTICLE: ["article"],
    FURNITURE: "aside button dialog footer form header menu nav select".split(),
}
REGION_KEYWORDS = {
    MAIN: "content main".split(),
    ARTICLE: "article entry post story".split(),
    FURNITURE: """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr header hidden login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply respond search share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split(),
}
_REGION_BY_NAME = {
    f"<{tag}": region for region, tags in REGION_TAGS.items() for tag in tags
} | {
    keyword: region
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords
}
_HEADER_NAMES = frozenset(["<header", "header"])

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_RE = re.compile(r"""\shidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
# Skip classes such as "has-sidebar", which describe the surrounding layout rather than the element itself.
_NAME_TOKEN_RE = re.compile(r"\b(?:has|with|no)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")


class Path(NamedTuple):
    """A block's ancestry: the ``names`` of its nearest ancestors and the region ``marks`` set by any ancestor.

    Names are tags, written as ``<p``, and tokens from classes, IDs and roles. They are grouped by element, innermost
    first.
    """

    names: tuple[frozenset[str], ...] = ()
    marks: frozenset[str] = frozenset()


class Block(NamedTuple):
    """A block's unescaped, whitespace-normalised text, its path, and its link density (share of text in links)."""

    text: str
    path: Path
    link_share: float


# Maximum number of elements named in a path. More distant ancestors contribute only their region marks.
MAX_PATH_DEPTH = 6


def extract_leaf_blocks(page: str) -> list[Block]:
    """Return non-empty blocks in document order, treating ``<br>`` as whitespace and skipping scripts and styles."""
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    open_elements = [("", Path())]
    open_tag_counts = Counter()
    # Each text run is followed by the regex's four capture groups. Append a sentinel </p> to flush the last block.
    parts = [*_MARKUP_RE.split(page), None, "/", "p", ""]
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(_unescape_html(text) if "&" in text else text)
            link_chars += in_link * len(fragments[-1])
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag
        elif tag == "br":
            fragments.append(" ")
        elif tag in _BLOCK_TAGS and (
            not is_end_tag or tag == "p" or open_tag_counts[tag]
        ):
            if fragments:
                raw_text = "".join(fragments)
                if normalised_text := " ".join(raw_text.split()):
                    blocks.append(
                        Block(
                            normalised_text,
                            open_elements[-1][1],
                            link_chars / len(raw_text),
                        )
                    )
                fragments, link_chars = [], 0
            if is_end_tag:
                _close_element(open_elements, open_tag_counts, tag)
                in_link = False
            else:
                _open_element(open_elements, open_tag_counts, tag, attributes)
    return blocks


def _unescape_html(text: str) -> str:
    """Unescape HTML, truncating decimal character references to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight digits already exceed the Unicode range.
    """
    return html.unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))


def _close_element(
    open_elements: list[tuple[str, Path]], open_tag_counts: Counter, tag: str
) -> None:
    while open_tag_counts[tag]:
        closed_tag, _ = open_elements.pop()
        open_tag_counts[closed_tag] -= 1
        if closed_tag == tag:
            return


def _open_element(
    open_elements: list[tuple[str, Path]],
    open_tag_counts: Counter,
    tag: str,
    attributes: str,
) -> None:
    while (
        innermost_tag := open_elements[-1][0]
    ) == "p" or innermost_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
        _close_element(open_elements, open_tag_counts, innermost_tag)
    if tag not in _VOID_TAGS:
        open_elements.append((tag, _inside(open_elements[-1][1], tag, attributes)))
        open_tag_counts[tag] += 1


def _inside(parent_path: Path, tag: str, attributes: str) -> Path:
    if tag in ("html", "body"):
        return parent_path
    names = {f"<{tag}"}
    if attributes:
        names.update(
            token.lower()
            for token in _NAME_TOKEN_RE.findall(
                " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
            )
            if token
        )
        if _HIDDEN_RE.search(attributes):
            names.add("hidden")
    regions = {_REGION_BY_NAME[name] for name in names if name in _REGION_BY_NAME}
    # An article header contains the title, so unlike a page header it is not boilerplate.
    if ARTICLE in regions | parent_path.marks and not _HEADER_NAMES.isdisjoint(names):
        regions = {
            _REGION_BY_NAME[name]
            for name in names - _HEADER_NAMES
            if name in _REGION_BY_NAME
        }
    # <main> clears inherited boilerplate: some sites wrap the whole page in a form or name a wrapper after its sidebar.
    inherited_regions = (
        parent_path.marks - {FURNITURE} if tag == "main" else parent_path.marks
    )
    return Path(
        (frozenset(names), *parent_path.names[: MAX_PATH_DEPTH - 1]),
        inherited_regions | regions,
    )
