"""Connected components of links, as repeated joins.

Every round links each node to the smallest one it knows of, first among
its larger neighbours and then among its smaller ones. Links of a component
collapse into a star around its smallest member after a number of rounds that
grows with the logarithm of its width. Each round is a checkpoint in the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.session import cut_lineage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours to the smallest one: of each node its ``larger`` neighbours, else its smaller ones."""
    if larger:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a").filter("b > a" if larger else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``links`` has two id columns, integers or texts. Returns ``id`` and ``component`` (the smallest
    id that can be reached) for every linked id that is not its component's smallest."""
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()
    links, state = cut_lineage(links), None
    while True:
        links = cut_lineage(_star(_star(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
