"""Connected components of a link table, by alternating star contractions.

Every round reconnects each node's larger neighbours to its smallest one and then its
smaller neighbours to each other's smallest, so a component shrinks to a star around its
smallest id in a logarithmic number of rounds.  Rows never outgrow the links given, no
group is collected, and each round is a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str, max_rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of ``links`` whose component is not itself.

    ``component`` is the smallest node id reachable.  Links from a node to itself and
    links with a null end connect nothing.  Raises if ``max_rounds`` don't suffice.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((F.col(a) != F.col(b))).distinct()
    edges = stored(edges, "components")
    seen = None
    for _ in range(max_rounds):
        edges = stored(_small_star(_large_star(edges)), "components")
        # The stars are final when no node hangs on another that itself hangs on a third.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u"), F.least("u", "m").alias("m"))
    # Stored, so that both sides of the join are plain shuffles and a hub's rows can be split.
    least = stored(least, "components")
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    return larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest neighbour."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()
