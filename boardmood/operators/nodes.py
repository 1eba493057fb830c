"""Parses HTML into node lists and evaluates selectors on them. All operations are shuffle-free and forum-agnostic."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    inline,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from boardmood.functions.markup import (
    select_elements,
    first_node_per_scope,
    filter_nodes_in_scopes,
    tokenize_html,
    split_selector,
    select_child_texts,
)
from boardmood.kernels.page_nodes import parse_page_nodes
from boardmood.schemas import STRING, record

INT = IntegerType()
# child_number is the 1-based index within the parent. link is an absolute URL, '' for an empty href, or null if absent.
ELEMENT = record(
    pos=INT,
    child_number=INT,
    tag=STRING,
    id=STRING,
    classes=ArrayType(STRING),
    link=STRING,
    start=INT,
    end=INT,
)
# parent is an index into the elements array, or -1 if there is no parent.
TEXT_NODE = record(pos=INT, parent=INT, value=STRING)
NODE_LISTS = record(elements=ArrayType(ELEMENT), texts=ArrayType(TEXT_NODE))
PAGES_PER_BATCH = 128


def with_html_nodes(fetches: DataFrame) -> DataFrame:
    """Replace ``html`` with the page's ``elements`` and ``texts``. A failed fetch has no nodes."""
    arrow_type = to_arrow_type(NODE_LISTS)

    @arrow_udf(NODE_LISTS)
    def page_nodes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for urls, pages in batches:
            for start in range(0, len(urls), PAGES_PER_BATCH):
                yield parse_page_nodes(
                    urls.slice(start, PAGES_PER_BATCH),
                    pages.slice(start, PAGES_PER_BATCH),
                    arrow_type,
                )

    # Mark the UDF nondeterministic, or Spark inlines it into downstream filters and parses each page twice.
    nodes = page_nodes.asNondeterministic()("url", tokenize_html(col("html")))
    passthrough_cols = [column for column in fetches.columns if column != "html"]
    return fetches.select(*passthrough_cols, nodes.alias("nodes")).select(
        *passthrough_cols, "nodes.*"
    )


class NodeListBuilder:
    """Builds node lists from pages as intermediate columns. Methods accept and return the names of these columns.

    Each list is computed once per page, no matter how many other lists depend on it.
    """

    def __init__(self, fetches: DataFrame):
        self._fetches = fetches
        self._layers: list[dict[str, Column]] = []
        self._layer_of: dict[str, int] = {}
        self._selected: dict[str, str] = {}

    def define(self, expr: Column, *dependencies: str) -> str:
        """Register an expression over the page's nodes and the ``dependencies`` lists, and return its column name."""
        name = f"nodes_{len(self._layer_of)}"
        layer = max((self._layer_of[dep] + 1 for dep in dependencies), default=0)
        if layer == len(self._layers):
            self._layers.append({})
        self._layers[layer][name], self._layer_of[name] = expr, layer
        return name

    def elements(self, selector: str) -> str:
        """Select the elements that match a selector, in document order."""
        *ancestors, step = split_selector(selector)
        if selector not in self._selected:
            matches = (
                self._within(self.elements(step), ancestors)
                if ancestors
                else self.define(select_elements(step))
            )
            self._selected[selector] = matches
        return self._selected[selector]

    def texts(self, selector: str) -> str:
        """Select the direct child text nodes of the matching elements, in document order."""
        *ancestors, step = split_selector(selector)
        child_texts = self.define(select_child_texts(step))
        return self._within(child_texts, [*ancestors, step] if ancestors else [])

    def text_field(self, selector: str) -> str:
        """Define a field for :meth:`first_in`: the first :meth:`texts` match per element of the selector's first step."""
        steps = split_selector(selector)
        return self._lifted(self.texts(steps[-1]), steps)

    def link_field(self, selector: str) -> str:
        """Like :meth:`text_field`, but for the first matching element's ``link`` and first descendant ``text``."""
        *ancestors, step = split_selector(selector)
        links = self.elements(step)

        def build_link_node(link: Column, text: Column) -> Column:
            value = struct(link["link"].alias("link"), text["value"].alias("text"))
            return struct(link["pos"].alias("pos"), value.alias("value"))

        return self._lifted(
            self.define(
                zip_with(links, first_node_per_scope("texts", links), build_link_node),
                links,
            ),
            ancestors,
        )

    def first_in(self, blocks: str, field: str) -> Column:
        """Return a field's first value in each of ``blocks``, or null. All selector steps must match within the block."""
        return first_node_per_scope(field, blocks)["value"]

    def select(self, **output_cols: Column) -> DataFrame:
        """Return the fetches with ``html`` replaced by the given columns."""
        pages = with_html_nodes(self._fetches)
        passthrough_cols = pages.columns[: -len(NODE_LISTS)]
        for layer in self._layers:
            pages = pages.withColumns(layer)
        # The generator blocks predicate pushdown, which would copy every list expression into downstream filters.
        return pages.select(
            *passthrough_cols,
            inline(
                array(struct(*(expr.alias(name) for name, expr in output_cols.items())))
            ),
        )

    def _within(self, nodes: str, ancestors: list[str]) -> str:
        if not ancestors:
            return nodes
        scopes = self.elements(" ".join(ancestors))
        return self.define(filter_nodes_in_scopes(nodes, scopes), nodes, scopes)

    def _lifted(self, values: str, steps: list[str]) -> str:
        for scopes in map(self.elements, reversed(steps)):
            values = self.define(
                array_compact(first_node_per_scope(values, scopes)), values, scopes
            )
        return values
