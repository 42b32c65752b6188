"""Connected components of links between documents, in rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def _smallest_neighbours(pairs: DataFrame) -> DataFrame:
    """``(node, other)`` pairs to ``(other, smallest)``, where smallest is the least of node and its others."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").select(
        "node", "other", F.least("node", "least").alias("smallest")
    )


def _round(links: DataFrame) -> DataFrame:
    """Tie larger neighbours, then smaller ones, to the smallest neighbour of each node."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a"))
    tied = _smallest_neighbours(both)
    large = tied.where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other")).distinct()
    tied = _smallest_neighbours(large)
    small = tied.select(F.col("other").alias("b"), F.col("smallest").alias("a")).union(tied.select("node", "smallest"))
    return small.where("a < b").select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node that it is connected with, for each node that has a link.

    ``links`` has columns ``a`` and ``b``. Each round halves distances at least, and is written to the
    shared checkpoint folder; the rounds end when every node is tied to the smallest one alone.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    links, before = materialize(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, links = state, materialize(_round(links), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select("a", "a").distinct()
    )
