"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsift.session import materialize


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Pairs (node, other) with the smallest of the node and all its others added as ``least``."""
    least = pairs.groupBy(F.col("node").alias("of")).agg(F.min("other").alias("least"))
    return pairs.join(least, F.col("node") == F.col("of")).select("node", "other", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link to another: node, component.

    ``links`` has two columns of one orderable type; a NULL end makes no link.
    Every round hangs each node's larger neighbours, then its smaller ones, on
    the smallest of them, until all hang on their component's smallest. Rounds
    grow with the logarithm of the longest path, links never in number.
    """
    a, b = links.columns
    down = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    down, before = materialize(down, "links"), None
    while True:
        state = down.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            return down.select("node", F.col("other").alias("component")).unionByName(
                down.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _smallest_neighbour(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _smallest_neighbour(large.distinct())
        down = materialize(small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
                           .where("node != other").distinct(), "links")
