"""Matches start and end tags in HTML pages tokenised by Spark, and flattens their elements and text nodes into rows.

Nesting is the only part of parsing that Spark's built-in functions cannot handle. This module does no filtering:
nodes are selected and combined by the expressions in ``functions.markup``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa

from boardmood.kernels.links import resolve_link

# HTML void elements, and a mapping from each start tag to the open element it implicitly closes.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_END_TAGS = {"a": "a", "div": "p", "li": "li", "p": "p"}
TEXT, START, CHILDLESS, END, OTHER = range(5)

_MARKUP_START_PATTERN = re.compile(r"(?P<tag></?[a-zA-Z])|<[/?!]|\Z")
_BARE_AMPERSAND_PATTERN = re.compile(r"&(?!#?\w+;)", re.ASCII)

# (kind, text or tag name, attributes), where attributes is (id, classes, href) for an element and None otherwise.
Token = tuple[int, str, tuple | None]


class HtmlTokenParser(HTMLParser):
    """Classifies a single HTML token using the public callbacks of the standard library parser."""

    def read(self, token: str) -> Token:
        """Parse one token. Entities in attributes require a semicolon, so ``?a=1&copy=2`` is left intact."""
        if not (markup_match := _MARKUP_START_PATTERN.match(token)):
            return TEXT, unescape(token), None
        self.found = OTHER, "", None
        if markup_match["tag"]:
            self.reset()
            self.feed(_BARE_AMPERSAND_PATTERN.sub("&amp;", token))
        return self.found

    def handle_starttag(self, tag, attrs):
        attr_map = dict(reversed(attrs))
        href = attr_map["href"] or "" if "href" in attr_map else None
        attributes = attr_map.get("id"), (attr_map.get("class") or "").split(), href
        self.found = CHILDLESS if tag in VOID_TAGS else START, tag, attributes

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.found = CHILDLESS, *self.found[1:]

    def handle_endtag(self, tag):
        self.found = END, tag, None


def build_node_tree(
    url: str, tokens: Iterable[Token]
) -> tuple[list[tuple], list[tuple]]:
    """Build a page's flattened node tree and return its elements and text nodes.

    Elements are ``(pos, child_number, tag, id, classes, link, start, end)``; text nodes are ``(pos, parent, value)``.
    """
    elements, text_nodes, text_parts, pos = [], [], None, -2
    # Stack of open elements, outermost first. Each entry is [index in elements, tag, child count so far].
    stack = [[-1, "", 0]]
    depths_by_tag = defaultdict(list)

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            element_index, tag, _ = stack.pop()
            depths_by_tag[tag].pop()
            elements[element_index] += (pos + 1,)

    for kind, value, attributes in tokens:
        if kind == TEXT:
            if text_parts is None:
                text_nodes.append((pos := pos + 2, stack[-1][0], text_parts := []))
            text_parts.append(value)
            continue
        if kind == END:
            # As in a browser, ignore an end tag that is unmatched or whose start tag is outside the enclosing div.
            if (
                not (tag_depths := depths_by_tag[value])
                or depths_by_tag["div"][-1:] > tag_depths[-1:]
            ):
                continue
            pop_to_depth(tag_depths[-1])
        elif kind != OTHER:
            if IMPLIED_END_TAGS.get(value) == stack[-1][1]:
                pop_to_depth(len(stack) - 1)
            (element_id, classes, href), parent = attributes, stack[-1]
            parent[2] += 1
            link = href and resolve_link(url, href)
            depths_by_tag[value].append(len(stack))
            stack.append([len(elements), value, 0])
            elements.append(
                (pos := pos + 2, parent[2], value, element_id, classes, link, pos + 1)
            )
            if kind == CHILDLESS:
                pop_to_depth(len(stack) - 1)
        text_parts = None
    pop_to_depth(1)
    return elements, [
        (pos, parent, "".join(text_parts)) for pos, parent, text_parts in text_nodes
    ]


def parse_page_nodes(
    urls: pa.Array, pages: pa.Array, result_type: pa.DataType
) -> pa.Array:
    """Parse each page's token list into elements and text nodes. A failed fetch is treated as an empty page."""
    encoded = pages.flatten().dictionary_encode()
    parsed_tokens = list(
        map(HtmlTokenParser().read, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    tokens = map(parsed_tokens.__getitem__, encoded.indices.to_numpy().tolist())
    sizes = pages.value_lengths().fill_null(0)
    return pa.array(
        (
            build_node_tree(url, islice(tokens, n))
            for url, n in zip(urls.to_pylist(), sizes.to_pylist())
        ),
        result_type,
    )
