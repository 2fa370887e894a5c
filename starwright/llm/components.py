"""Connected components of a link table, as a few joins per round.

Each round relinks every node to the smallest node it knows, first from the
larger side and then from the smaller one, until the links form stars around
the smallest node of each component.  A node with very many links is only a
key of a grouped minimum and of a join, never a collected list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm import tables


def _larger_side(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the node's smallest neighbour."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    )


def _smaller_side(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; ``links`` has two long columns.

    ``component`` is the smallest node that can be reached.  Links with a null
    end and links of a node to itself are ignored.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
    )
    edges = tables.stored(edges, "links")
    state = None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        state = mark
        edges = tables.stored(_smaller_side(_larger_side(edges).distinct()).distinct(), "links")
