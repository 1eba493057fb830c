"""Tokenize HTML and select nodes from a page's ``elements`` and ``texts`` array columns.

Every node has an even ``pos`` in document order, and an element contains the nodes between its odd ``start`` and
``end``. Containment is therefore an integer comparison, and two arrays are matched by sort-merging their positions.
However deep or malformed the nesting is, this needs neither an all-pairs comparison nor a shuffle.

Arrays are passed by column name because an expression would be re-evaluated for every node.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

_SELECTOR_STEP_PATTERN = re.compile(
    r"(?=.)(?P<tag>[\w-]*)(?:\.(?P<class>[\w:-]+)|#(?P<id>[\w:.-]+))?"
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))*+"""
# Matches one token as a browser would, then any content to skip. Empty named groups flag the token type.
_TOKEN_PATTERN = rf"""(?isx)
    ( (?: [^<]++ | <(?![a-z/?!]) )++
    | <(?<opaque>script|style|title|textarea)(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)> (?<isOpaque>)
    | <[a-z]{_ATTRIBUTES_PATTERN}>
    | <!-- (?<isComment>)
    | <[/?!][^>]*+>
    | (?<isCutOff>)(?=.)
    )
    (?: \k<isOpaque> .*?(?=</\k<opaque>[\s/>]|\z) | \k<isComment> (?:-?>|.*?(?:--!?>|\z)) | \k<isCutOff> .+ )?
"""
_OVERSIZED_CHAR_REF_PATTERN = r"&#[0-9]{100,};?"


def tokenize_html(html: Column) -> Column:
    """Split HTML into tag and text tokens, in document order.

    The contents of comments, scripts and similar elements, often most of a page, are skipped. A truncated tag is ''.
    """
    sanitized = when(
        html.contains("&#"),
        regexp_replace(html, _OVERSIZED_CHAR_REF_PATTERN, "\N{REPLACEMENT CHARACTER}"),
    )
    return regexp_extract_all(sanitized.otherwise(html), lit(_TOKEN_PATTERN), 1)


def split_selector(selector: str) -> list[str]:
    """Split a selector into steps, outermost first. Each must be ``tag``, ``tag.class``, ``.class`` or ``#id``."""
    steps = selector.split()
    if not steps or not all(map(_SELECTOR_STEP_PATTERN.fullmatch, steps)):
        raise ValueError(
            f"{selector!r} is not a series of tag, tag.class, .class and #id."
        )
    return steps


def _build_selector_predicate(element: str, step: str) -> str:
    parsed_step = _SELECTOR_STEP_PATTERN.fullmatch(step)
    predicates = {
        "tag": f"{element}.tag = '{parsed_step['tag'].lower()}'",
        "class": f"array_contains({element}.classes, '{parsed_step['class']}')",
        "id": f"{element}.id = '{parsed_step['id']}'",
    }
    return " AND ".join(
        predicate for part, predicate in predicates.items() if parsed_step[part]
    )


def select_elements(step: str) -> Column:
    """Return the elements that match a selector step."""
    return expr(
        f"filter(elements, element -> {_build_selector_predicate('element', step)})"
    )


def select_child_texts(step: str) -> Column:
    """Return the text nodes whose parent matches a selector step."""
    return expr(
        f"filter(texts, node -> {_build_selector_predicate('get(elements, node.parent)', step)})"
    )


def _merged_positions_sql(positions: str, other_positions: str, parity: int) -> str:
    """Build SQL for the indices of ascending ``positions`` after a sort-merge with those of the opposite parity."""
    merged = f"sort_array(concat({positions}, {other_positions}))"
    return f"array_remove(transform({merged}, (number, place) -> if(number % 2 = {parity}, place, -1)), -1)"


def filter_nodes_in_scopes(nodes: str, scopes: str) -> Column:
    """Keep the nodes inside any element of ``scopes``, i.e. those preceded by more scope starts than scope ends."""
    start_ranks, end_ranks = (
        _merged_positions_sql(f"{nodes}.pos", f"{scopes}.{bound}", parity=0)
        for bound in ("start", "end")
    )
    depths = f"zip_with({start_ranks}, {end_ranks}, (begun, ended) -> begun - ended)"
    return array_compact(
        expr(f"zip_with({nodes}, {depths}, (node, depth) -> if(depth > 0, node, NULL))")
    )


def first_node_per_scope(nodes: str, scopes: str) -> Column:
    """For each element of ``scopes``, return its ``pos`` and its first node's ``value``, or null if it has no node."""
    # The k-th scope is preceded by k other scopes in the merged array, so place - k is the index of the next node.
    scope = f"{scopes}[k]"
    next_node = f"get({nodes}, place - k)"
    match_sql = f"if({next_node}.pos < {scope}.end, named_struct('pos', {scope}.pos, 'value', {next_node}.value), NULL)"
    return expr(
        f"transform({_merged_positions_sql(f'{scopes}.start', f'{nodes}.pos', parity=1)}, (place, k) -> {match_sql})"
    )
