"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.tables import stored


def _toward_smallest(neighbours: DataFrame, keep: str) -> DataFrame:
    """Links every ``v`` next to ``u`` to the smallest node around ``u`` (``u`` itself included)."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("least"))
    joined = neighbours.join(smallest, "u").withColumn("m", F.least("u", "least"))
    moved = joined.where(keep).select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the smallest node it reaches.

    Alternates two steps until nothing changes: each node links its larger neighbours to the
    smallest node around it, then its smaller ones.  Every component ends as a star, after a
    number of passes that grows with the logarithm of its size.  Minima are reduced before the
    shuffle and the joins have one row per node on one side, so a node with very many links is
    split by adaptive execution.  Null ends and self links are ignored; an empty table gives none.
    """
    links = links.where("a is not null and b is not null and a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    signature = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == signature:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct()
            )
        signature = now
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        large = _toward_smallest(both, "v > u").distinct()
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        small = _toward_smallest(down, "v <> m").union(
            down.groupBy("u").agg(F.min("v").alias("b")).select(F.col("u").alias("a"), "b")
        )
        links = stored(small.distinct(), "links")
