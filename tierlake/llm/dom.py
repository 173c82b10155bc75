"""Parse HTML pages into trees of block elements and text blocks, and compute per-node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from tierlake.llm.arrays import expand_list_indices, sizes_to_offsets

# HTML block elements grouped by kind. Other elements, except custom elements, do not split a text block.
_TAGS_BY_KIND = {
    "text": "",
    "box": "div section body html center details fieldset hgroup",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend caption",
    "paragraph": "p blockquote pre figure figcaption address",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "region": "nav menu header footer aside form dialog search",
}
# Keywords used to infer an element's role from its tag or its id, class or role attribute.
ROLES = {
    "content": "article main content story post entry prose articlebody",
    "header": "header masthead banner topbar logo",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip tags",
    "footer": "footer foot contentinfo copyright legal colophon",
    "sidebar": "aside sidebar side complementary widget rail related recommended trending popular share social",
    "notice": "dialog notice cookie cookies consent gdpr popup modal alert overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion adsbygoogle",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies discussion responses disqus feedback",
    "hidden": "hidden",
}
# Elements whose content is never rendered as body text.
_OPAQUE_TAGS = "script style title textarea noscript template iframe svg select button object canvas audio video"
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(["tr", "tbody", "tfoot"], {"td", "th", "tr"})
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

_KIND_BY_TAG = {
    tag: kind
    for kind, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
_ROLE_BY_WORD = {
    word: 1 << role
    for role, words in enumerate(ROLES.values())
    for word in words.split()
}
_TEXT, _BOX, _TITLE = 0, 1, 2
_OPAQUE_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _OPAQUE_TAGS.split()
}
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_PATTERN = re.compile(
    r"""hidden=|aria-hidden=["']?true|style=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)""",
    re.S,
)
_PUNCTUATION_PATTERN = re.compile(r"[.,!?\N{IDEOGRAPHIC FULL STOP}]")


def _parse_attribute_roles(attributes: str) -> int:
    roles = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if name.lower() in ("id", "class", "role", "itemprop"):
            for word in _NAME_WORD_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value)
            ):
                roles |= _ROLE_BY_WORD.get(word.lower(), 0)
        elif _HIDDEN_PATTERN.match(f"{name}={value}".lower()):
            roles |= _ROLE_BY_WORD["hidden"]
    return roles


class _PageParser:
    """Parses one page and appends its nodes, tolerating missing and unmatched end tags as browsers do."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        self._nodes, self._texts = nodes, texts
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._link_depth = 0
        self._inline_tag = ""
        self._inline_roles = 0
        self._block_roles = -1

    def read(self, html: str) -> None:
        self._push("", _BOX, 0)
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        while markup := _MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (closing, tag, attributes) = markup.end(), markup.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self._end(tag)
            elif tag not in _OPAQUE_END_PATTERNS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                position = _OPAQUE_END_PATTERNS[tag].search(html, position).end()
        self._add_text(html[position:])
        self._end("")

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG or "-" in tag:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._pop()
            roles = (
                0
                if tag in ("html", "body")
                else _ROLE_BY_WORD.get(tag, 0) | _parse_attribute_roles(attributes)
            )
            self._push(tag, _KIND_BY_TAG.get(tag, _BOX), roles)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in _VOID_TAGS:
            if tag == "a":
                self._link_depth = len(self._open)
            if not self._inline_roles:
                self._inline_tag, self._inline_roles = tag, _parse_attribute_roles(
                    attributes
                )

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        if tag == "a":
            self._link_depth = 0
        if tag == self._inline_tag:
            self._inline_roles = 0

    def _push(self, tag: str, kind: int, roles: int, text: str = "") -> None:
        parent = self._open[-1][1] if self._open else len(self._nodes)
        counts = [
            len(text),
            min(self._link_chars, len(text)),
            len(_PUNCTUATION_PATTERN.findall(text)),
        ]
        self._open.append((tag, len(self._nodes)))
        self._open_tags[tag] += 1
        self._nodes.append([0, parent, len(self._open) - 1, kind, roles, *counts])
        self._texts.append(text)

    def _pop(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._nodes[node][0] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _add_text(self, text: str) -> None:
        if text:
            self._parts.append(unescape(text))
            if not text.isspace():
                self._link_chars += len(text) if self._link_depth else 0
                self._block_roles &= self._inline_roles

    def _end_block(self) -> None:
        """Flush buffered text to a node, which inherits the roles of an inline element wrapping all of the text."""
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._push("#text", _TEXT, self._block_roles, text)
                self._pop()
            self._parts, self._link_chars, self._inline_roles, self._block_roles = (
                [],
                0,
                0,
                -1,
            )


class Dom:
    """The nodes of a batch of pages, in document order. The subtree of node n is the index range ``[n, end[n])``.

    A root is its own ``parent``. ``texts`` is empty for elements. For text blocks it holds the text, with
    character references decoded and whitespace runs collapsed to one space. A ``<br>`` ends a block.
    """

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        for html in pages:
            _PageParser(nodes, self.texts).read(html)
        columns = np.array(nodes, np.int64).reshape(-1, 8).T
        (
            self.end,
            self.parent,
            self.depth,
            self.kind,
            self.roles,
            self.chars,
            self.link_chars,
            self.marks,
        ) = columns
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = expand_list_indices(self.end[self.roots] - self.roots)[0]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def _among_siblings(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))[
            self.parent
        ]

    def features(self) -> np.ndarray:
        """Return one feature row per node: kind, roles, subtree text density, context and position."""
        root = self.roots[self.page]
        is_title = self.kind == _TITLE
        chars = self.below(self.chars)
        link_chars = self.below(self.link_chars)
        blocks = self.below(self.chars > 0)
        prose_chars = chars - link_chars
        link_density = link_chars / np.maximum(chars, 1)
        prose_ratio = prose_chars / np.maximum(prose_chars[root], 1)
        block_length = chars / np.maximum(blocks, 1)
        density = [*np.log1p([chars, blocks, block_length]), link_density, prose_ratio]
        density.append(self.below(self.marks) / np.maximum(chars, 1))

        is_content, is_header, *other_roles = has_role = [
            self.roles >> role & 1 for role in range(len(ROLES))
        ]
        is_boilerplate = np.any(other_roles, axis=0)
        n_titles = self.below(is_title)
        n_content = self.below(is_content & ~is_boilerplate)
        # An element containing the title and most of the prose is a page wrapper, regardless of its inferred role.
        is_boilerplate &= (n_titles == 0) | (prose_ratio < 0.5)
        in_boilerplate = self.above(is_boilerplate) > 0
        is_content &= ~in_boilerplate
        in_content = self.above(is_content)
        page_has_content = self.below(is_content)[root] > 0
        clean_chars = self.below((self.chars - self.link_chars) * ~in_boilerplate)
        clean_ratio = clean_chars / np.maximum(clean_chars[root], 1)
        context = [
            in_boilerplate,
            in_content,
            page_has_content & (in_content == 0),
            self.below(is_content) > 0,
        ]
        context += [
            self.above(is_header & (in_content == 0)),
            self.above(is_header),
            n_titles > 0,
            n_content > 0,
            clean_ratio,
        ]
        context += [
            self.above((link_density > 0.5) & (blocks > 1)),
            self.above(is_title),
        ]
        context += [
            self.above(~in_boilerplate & (self.kind == _KIND_BY_TAG[tag]))
            for tag in ("article", "main", "p")
        ]

        n_siblings = self._among_siblings(chars > 0)
        is_paragraph = self.kind == _KIND_BY_TAG["p"]
        n_paragraphs = self._among_siblings(is_paragraph)
        has_title_sibling = self._among_siblings(is_title) > 0
        titles_before = sizes_to_offsets(is_title)
        position = [
            self.depth,
            n_siblings,
            n_paragraphs,
            self.above(n_paragraphs > 1),
            self.above(has_title_sibling),
        ]
        position += [
            self._among_siblings(block_length) / np.maximum(n_siblings, 1),
            titles_before[1:] > titles_before[root],
        ]
        position += [
            self.above(clean_ratio < 0.3),
            self.above((clean_ratio < 0.3) & (self.kind == _BOX)),
        ]
        position += [values[self.parent] for values in (link_density, clean_ratio)]
        kinds = [self.kind == kind for kind in range(len(_TAGS_BY_KIND))]
        return np.array(
            [*kinds, *has_role, *density, *context, *position], np.float32
        ).T
