"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.storage import written

LINK = "a long, b long"


class Forest:
    """Union-find over any integer ids; the root of a tree is its smallest id."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        top = x
        while (up := self.parent.get(top, top)) != top:
            top = up
        while x != top:
            self.parent[x], x = top, self.parent.get(x, x)
        return top

    def join(self, x: int, y: int) -> bool:
        """Whether ``x`` and ``y`` were apart until now."""
        x, y = self.root(x), self.root(y)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        self.parent.setdefault(min(x, y), min(x, y))
        return True


def local_forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One link (node, smallest node) for each node of a partition's links: never more rows than links."""
    forest = Forest()
    for batch in batches:
        for x, y in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            forest.join(x, y)
    nodes = np.fromiter((x for x, up in forest.parent.items() if up != x), np.int64)
    yield pd.DataFrame({"a": nodes, "b": [forest.root(x) for x in nodes.tolist()]}, columns=["a", "b"]).astype("int64")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links (a, b)``; a component is named by its smallest node.

    Each round first shrinks the links to a forest within every partition, then hangs each node's larger
    neighbours on its smallest one and each node on its smallest neighbour (two star steps), until every
    tree is a star.  A link with a null end is ignored, links may repeat, and no links give no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    forest = written(links.mapInPandas(local_forest, LINK), "forest")
    while True:
        # Large star: neighbours above a node link to the smallest of the node and its neighbours.
        both = forest.unionByName(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        new = written(small, "forest")
        # A forest of stars: no node is both a leaf and a centre, and no leaf has two centres.
        unsettled = new.join(new.select(F.col("a").alias("b")), "b", "left_semi").limit(1).count() or new.groupBy("a").count().where("count > 1").limit(1).count()
        if not unsettled:
            break
        forest = new
    return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
