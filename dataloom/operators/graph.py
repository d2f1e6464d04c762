"""Components of a graph given as a table of links: connected ones, and those that go in circles."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.session import materialize


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce one task's links to a star around the smallest node of each piece."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pd.DataFrame({"a": nodes, "b": [root(x) for x in nodes]}, dtype="int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``: longs) but the roots themselves.

    ``root`` is the smallest node of the component.  Links are first reduced inside
    their tasks, then stars are merged in rounds (each node hands its larger, then its
    smaller neighbours to its smallest one) until nothing moves.  The number of links
    never grows, so each round costs one pass over them.  Each node's smallest neighbour is
    found before the shuffle and written once: then Spark knows its size and either
    sends it to the links or splits the links of a node that has very many.
    """
    edges = materialize(links.where("a <> b").mapInPandas(_forest, "a long, b long"), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "components")
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .where("a <> b").distinct())
        larger = materialize(larger, "components")
        least = materialize(larger.groupBy("a").agg(F.min("b").alias("m")), "components")
        smaller = (larger.join(least, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
                   .select("e.*").where("a <> b").distinct())
        edges = materialize(smaller, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _spread(values: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, value``: the smallest value that reaches each node along ``edges`` (``a`` to ``b``), its own included.

    Each round passes on only what the round before has lowered.
    """
    known = materialize(values.select("node", "value", F.lit(True).alias("moved")), "spread")
    while True:
        sent = known.where("moved").join(edges, F.col("node") == F.col("a")).select(F.col("b").alias("node"), "value", F.lit(None).alias("own"))
        least = known.select("node", "value", F.col("value").alias("own")).unionByName(sent).groupBy("node").agg(
            F.min("value").alias("value"), F.min("own").alias("own"))
        known = materialize(least.select("node", "value", (F.col("own").isNull() | (F.col("value") < F.col("own"))).alias("moved")), "spread")
        if known.where("moved").isEmpty():
            return known.select("node", "value")


def _without_ends(edges: DataFrame) -> DataFrame:
    """The edges left after those at nodes that only give, or only take, are removed over and over."""
    edges = materialize(edges, "circle-edges")
    n = edges.count()
    while n:
        inner = (edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                 .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b"))
        inner = materialize(inner, "circle-edges")
        left = inner.count()
        if left == n:
            return edges
        edges, n = inner, left
    return edges


def circles(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node that is on a circle of two or more nodes of ``edges`` (``a`` to ``b``).

    Nodes with the same ``root``, the smallest of them, reach each other.  Each node takes
    the smallest node that reaches it; a smallest one and those that it is reached from,
    among the nodes that took it, are a group.  The rest is searched again without them.
    Rounds go by the length of paths, not by the number of edges.
    """
    rest = _without_ends(edges.where("a <> b").select("a", "b").distinct())
    found = rest.select(F.col("a").alias("node"), F.col("a").alias("root")).limit(0)
    while not rest.isEmpty():
        nodes = rest.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        taken = _spread(nodes.withColumn("value", F.col("node")), rest)
        of = lambda side: taken.select(F.col("node").alias(side), F.col("value").alias(f"root_{side}"))
        same = materialize(rest.join(of("a"), "a").join(of("b"), "b").where("root_a = root_b").select("a", "b"), "circle-edges")
        group = _spread(taken.where("node = value"), same.select(F.col("b").alias("a"), F.col("a").alias("b")))
        found = found.unionByName(group.withColumnRenamed("value", "root"))
        outside = lambda side: group.select(F.col("node").alias(side))
        rest = _without_ends(same.join(outside("a"), "a", "left_anti").join(outside("b"), "b", "left_anti"))
    return found.join(found.groupBy("root").count().where("count > 1").select("root"), "root", "left_semi").select("node", "root")
