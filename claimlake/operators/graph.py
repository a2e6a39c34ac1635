"""Connected components of items linked through shared keys.

Items (say customer codes) are linked when they share a key (say an
identifier digest).  The graph is kept bipartite, item to key, so a key
shared by many items costs one row per item instead of one per pair.
Labels start as the item itself and the smallest label is propagated
item -> key -> item until nothing changes; each round is two aggregations
with map-side partial steps.  Each round also lets every item take the
label of its label (pointer jumping), which halves long chains, so the
number of rounds grows with the logarithm of the longest chain rather than
its length.  The labels are saved to the shared checkpoint folder after
every round so the lineage stays short and a lost executor costs one round
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import attach_by_key
from claimlake.sources.files import checkpoint_table


def connected_components(items: DataFrame, memberships: DataFrame, item: str, key: str) -> DataFrame:
    """Labels every item with the smallest item of its connected component.

    ``items`` has one column ``item``; ``memberships`` has (``item``, ``key``)
    rows.  Returns (``item``, ``component``).  Rounds run until no label
    changes, which takes about as many rounds as the longest chain of links.
    """
    links = memberships.select(item, key).where(F.col(key).isNotNull()).distinct()
    links = checkpoint_table(links)
    labels = checkpoint_table(items.select(item).distinct().withColumn("component", F.col(item)))
    while True:
        # Saved before it is joined back, so that adaptive execution can split a
        # key shared by very many items.
        key_min = checkpoint_table(
            links.join(labels, item).groupBy(key).agg(F.min("component").alias("_m"))
        )
        offered = links.join(key_min, key).groupBy(item).agg(F.min("_m").alias("_offer"))
        hop = labels.join(offered, item, "left").select(
            item,
            F.least("component", F.coalesce("_offer", "component")).alias("component"),
            (F.col("_offer") < F.col("component")).alias("_changed"),
        )
        # Pointer jumping: an item also takes the current label of its label.
        of_label = labels.select(F.col(item).alias("_l"), F.col("component").alias("_ll"))
        step = hop.join(of_label, hop["component"] == of_label["_l"], "left").select(
            item,
            F.least("component", F.coalesce("_ll", "component")).alias("component"),
            (F.col("_changed") | (F.col("_ll") < F.col("component"))).alias("_changed"),
        )
        step = checkpoint_table(step)
        changed = step.where("_changed").limit(1).count()
        labels = step.drop("_changed")
        if changed == 0:
            return labels


def with_component_size(labels: DataFrame, item: str) -> DataFrame:
    """Adds the number of items of each component (size-checked join of the counts)."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return attach_by_key(labels, sizes, ["component"])
