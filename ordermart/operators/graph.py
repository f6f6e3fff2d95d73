"""Connected components of products that share supplies.

Products are nodes; a supply id used by several products links them all.
Components are found by min-label propagation over the bipartite
supply/product graph: each round, every supply takes the smallest label of
its products and every product the smallest label of its supplies.  Each
round is two grouped aggregations (partial, so a supply used by a third of
all products is no hot spot), no pairs of products are ever formed, and the
labels are written to the shared folder each round so lineage stays short.  Rounds stop when
no label changes, however long a chain is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.workspace import materialize


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label each ``node`` with the smallest node of its component.

    ``edges`` holds (node, via) pairs: nodes sharing a ``via`` value are
    linked.  Returns columns ``node`` and ``component``.
    """
    links = edges.where(F.col(node).isNotNull() & F.col(via).isNotNull()).select(node, via).distinct()
    links = materialize(links, "links")
    labels = edges.where(F.col(node).isNotNull()).select(node).distinct().withColumn("component", F.col(node))
    labels = materialize(labels, "labels")
    while True:
        via_min = links.join(labels, node).groupBy(via).agg(F.min("component").alias("__via_min"))
        offered = links.join(via_min, via).groupBy(node).agg(F.min("__via_min").alias("__offer"))
        updated = (
            labels.join(offered, node, "left")
            .select(node, F.least("component", F.coalesce("__offer", "component")).alias("component"),
                    (F.col("__offer") < F.col("component")).alias("__changed"))
        )
        updated = materialize(updated, "labels")
        changed = updated.where("__changed").limit(1).count()
        labels = updated.drop("__changed")
        if not changed:
            return labels
        # A label's own label is as good and often smaller: long chains settle in few rounds.
        further = labels.select(F.col(node).alias("__label"), F.col("component").alias("__further"))
        labels = materialize(
            labels.join(further, labels["component"] == further["__label"]).select(node, F.col("__further").alias("component")),
            "labels",
        )


def supply_sharing_groups(raw_supplies: DataFrame) -> DataFrame:
    """Per product: the smallest product of its supply-sharing group and the group size."""
    labels = connected_components(raw_supplies.select(F.col("sku"), F.col("id")), "sku", "id")
    sizes = labels.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, labels["component"] == sizes["__c"]).select(
        F.col("sku").alias("product_id"), F.col("component").alias("group_id"), "group_size"
    )
