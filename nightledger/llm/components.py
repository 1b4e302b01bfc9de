"""Connected components of a graph given as an edge table, for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., 2014) turn every
component into a star around its smallest node.  Each step is an aggregate and a
join on a node; per node only its smallest neighbour is looked up, so a node with
very many edges is never gathered in one place.  Every round is written to the
shared folder, which keeps the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.tables import saved


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it.

    Edges ``(a, b)`` have ``a > b``.  The large step moves the larger neighbours
    of each node, the small step the smaller ones and the node itself.
    """
    if large:
        around = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root"))
        moved = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
    else:
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        moved = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    linked = moved.join(least, "node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    if not large:
        linked = linked.union(least.select("node", "root"))
    return linked.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For every node of an edge but the smallest of its component: ``node`` and ``root``.

    ``edges`` has two columns of one comparable type, in any order and with
    repeats; ``root`` is the smallest node of the component.
    """
    a, b = edges.columns
    stars = saved(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "edges"
    )
    state = None
    while True:
        stars = saved(_star(_star(stars, large=True), large=False), "edges")
        new = stars.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
