"""Distributed connected components, computed in a number of passes logarithmic in the size of the graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from boardmood.llm.steps import checkpoint_step
from boardmood.operators.hot_keys import lookup


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every ``child`` at its root by pointer jumping until convergence."""
    while True:
        with_grandparent = lookup(
            forest, forest.toDF("parent", "grandparent"), "parent", "child", "left"
        )
        with_grandparent = checkpoint_step(with_grandparent, "component_pointers")
        if with_grandparent.filter(col("grandparent").isNotNull()).isEmpty():
            return forest
        forest = with_grandparent.select(
            "child", coalesce("grandparent", "parent").alias("parent")
        )


def _orient_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = pairs.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    return edges.filter(col("child") != col("parent"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(doc_id, component_id)`` for every id that the id ``pairs`` connect to a smaller one.

    ``component_id`` is the smallest id in the component. Each pass hooks every id to its smallest neighbour and
    contracts the resulting trees. The input is evaluated more than once.
    """
    edges = _orient_edges(pairs, *pairs.columns)
    forests = []
    while not edges.isEmpty():
        roots = _compress_paths(
            checkpoint_step(
                edges.groupBy("child").agg(F.min("parent").alias("parent")),
                "component_hooks",
            )
        )
        forests.append(roots)
        for endpoint, other_endpoint in (("parent", "child"), ("child", "parent")):
            with_root = lookup(
                edges, roots.toDF(endpoint, "root"), endpoint, other_endpoint, "left"
            )
            edges = with_root.withColumn(endpoint, coalesce("root", endpoint)).drop(
                "root"
            )
        edges = checkpoint_step(
            _orient_edges(edges, "child", "parent").distinct(), "component_edges"
        )
    for forest in forests:
        edges = edges.union(forest)
    return (_compress_paths(edges) if len(forests) > 1 else edges).toDF(
        "doc_id", "component_id"
    )
