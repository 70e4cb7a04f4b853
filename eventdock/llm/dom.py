"""Parse an HTML page into a tree of block elements and their text, tolerating malformed markup."""

import re
from collections import Counter
from html.parser import HTMLParser

# Elements whose content is never rendered as prose.
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas audio video select textarea "
    "button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Blocks that can repeat any number of times. Siblings with the same label share one node.
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd tr pre blockquote figure figcaption".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "address article aside caption center details dialog div dl fieldset footer form header hgroup "
    "main menu nav ol section summary table td th ul".split()
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright foot footer masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)

# Maps a start tag to (open tags it implicitly closes, containers that limit the scope).
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr"}, {"table"}),
}

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Node:
    """A block element, or a group of sibling text blocks with the same label.

    Attributes:
        parent: Index of the parent node, always lower than this node's; -1 for the root.
        label: The tag, the classes and id with digits removed and, for containers, the position
            among matching siblings.
        marked: Whether the tag or role marks the element as boilerplate.
        suspect: Whether a class or id suggests boilerplate, or the element is a form or site
            header. Wrapper elements often match too.
    """

    __slots__ = (
        "parent",
        "tag",
        "label",
        "marked",
        "suspect",
        "n_chars",
        "link_chars",
        "children",
    )

    def __init__(self, parent: int, tag: str, label: str, marked: bool, suspect: bool):
        self.parent = parent
        self.tag = tag
        self.label = label
        self.marked, self.suspect = marked, suspect
        self.n_chars = self.link_chars = 0
        self.children: dict[str, int] = {}


def parse_html(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Parse a page into its nodes and ``(node index, text)`` blocks in document order."""
    parser = _PageParser()
    parser.feed(
        _OVERLONG_CHAR_REFERENCE.sub("\ufffd", html)
        .replace("<![", "<! [")
        .lstrip("\ufeff")
    )
    parser.close()
    return parser.nodes, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "body", "body", False, False)]
        self.blocks = []
        self._open = [0]
        self._depths = {}
        self._n_alike = Counter()
        self._text = []
        self._link_chars = 0
        self._link_depth = 0
        self._unseen_tag, self._n_unseen = "", 0

    def handle_starttag(self, tag, attrs):
        if self._n_unseen:
            self._n_unseen += tag == self._unseen_tag
        elif tag in VOID_TAGS:
            if tag == "hr":
                self._end_block()
            elif tag == "br":
                self._text.append(" ")
        elif tag in NON_CONTENT_TAGS or (
            attrs and tag not in ("html", "body") and _is_hidden(dict(attrs))
        ):
            self._unseen_tag, self._n_unseen = tag, 1
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            self._open_node(tag, dict(attrs))
        elif tag == "a" and "href" in dict(attrs):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag):
        if self._n_unseen:
            self._n_unseen -= tag == self._unseen_tag
        elif tag == "a":
            self._link_depth = 0
        elif tag in BLOCK_TAGS:
            self._end_block()
            if depth := self._innermost(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,)
            ):
                self._close_from(depth)

    def handle_data(self, data):
        if not self._n_unseen:
            self._text.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def close(self):
        if self.rawdata.startswith("<"):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := self._text and " ".join("".join(self._text).split()):
            node = self.nodes[self._open[-1]]
            node.n_chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
            self.blocks.append((self._open[-1], text))
        self._text, self._link_chars = [], 0

    def _open_node(self, tag: str, attributes: dict) -> None:
        parent = self._open[-1]
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        label = (
            ".".join([tag, *sorted(_DIGITS.sub("", class_and_id).split())])
            if attributes
            else tag
        )
        if tag not in TEXT_BLOCK_TAGS:
            self._n_alike[parent, label] += 1
            label = f"{label} {self._n_alike[parent, label]}"
        index = self.nodes[parent].children.setdefault(label, len(self.nodes))
        if index == len(self.nodes):
            keywords = {word.lower() for word in _WORDS.findall(class_and_id)} | {tag}
            is_boilerplate = (
                tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES
            )
            is_site_header = "header" in keywords and not self._innermost(
                ("article", "main")
            )
            maybe_boilerplate = (
                tag == "form"
                or is_site_header
                or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            )
            self.nodes.append(
                Node(parent, tag, label, is_boilerplate, maybe_boilerplate)
            )
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(index)

    def _close_implied(self, tag: str) -> None:
        current_tag = self.nodes[self._open[-1]].tag
        if current_tag == "p" or current_tag in HEADING_TAGS:
            self._close_from(len(self._open) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            target_depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            if target_depth > scope_depth:
                self._close_from(target_depth)

    def _innermost(self, tags) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self.nodes[self._open.pop()].tag].pop()
        if self._link_depth > depth:
            self._link_depth = 0


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
