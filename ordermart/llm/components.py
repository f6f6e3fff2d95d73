"""Connected components of a graph of integer nodes, without a bound on chain length.

Alternates two steps until nothing changes: every node hands the smallest
neighbour to its larger neighbours, then to its smaller ones.  Chains shrink to
about half their length each time, so a chain of a million links takes some
twenty rounds.  Each step is a grouped minimum and a join on a stored table,
which Spark can split where one node has very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node above it.

    ``links`` has two columns of integers, one row for each link; order,
    repeats and links of a node to itself do not matter.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = materialize(links.where(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while True:
        edges = _to_smallest(edges, both_ways=True)
        edges = _to_smallest(edges, both_ways=False)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the larger (``both_ways``) or smaller neighbours of each node to its smallest one.

    With both ways, a node's neighbours on either side count for its minimum.
    """
    pairs = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if both_ways:
        pairs = pairs.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    if both_ways:
        least = least.select("node", F.least("node", "least").alias("least"))
        # The node of each link that hands on its minimum is the smaller one.
        joined = edges.join(materialize(least, "least"), F.col("low") == F.col("node"))
        moved = joined.select("high", F.col("least").alias("low"))
    else:
        stored = materialize(least, "least")
        joined = edges.join(stored, F.col("high") == F.col("node"))
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.unionByName(stored.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return materialize(moved.where("high != low").distinct(), "links")
