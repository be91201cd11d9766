"""Connected components of an undirected graph, as joins and grouped minima.

Alternates two steps until the edges stop changing: every node links its larger
neighbours to the smallest node it knows, then its smaller neighbours and itself.
The edges become stars around each component's smallest node in few rounds, also
for long chains, and no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); component is the smallest node reachable.

    Nodes are of any orderable type. Loops, repeated edges, either direction and
    nulls (ignored) are fine; no edges give an empty result.
    """
    both = edges.select("src", "dst").dropna()
    loops = both.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    stars = written(both.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                    .distinct(), "components")
    before = _fingerprint(stars)
    while before[0]:
        around = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = around.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        larger = (around.where("dst > src").join(least, "src").where("dst <> least")
                  .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
        smallest = larger.groupBy("src").agg(F.min("dst").alias("least"))
        smaller = (larger.join(smallest, "src").where("dst <> least")
                   .select(F.col("dst").alias("src"), F.col("least").alias("dst")))
        stars = written(smaller.unionByName(smallest.withColumnRenamed("least", "dst")).distinct(), "components")
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    nodes = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return (nodes.unionByName(centres).unionByName(loops)
            .groupBy("node").agg(F.min("component").alias("component")))
