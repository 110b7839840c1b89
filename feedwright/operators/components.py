"""Connected components of records linked in pairs or through shared keys.

Links are rewired in alternating steps: every node passes its smallest neighbour first to
its larger neighbours, then to its smaller ones. The number of rounds grows with the
logarithm of the longest chain of links. Grouped minimums are partial aggregates, so a node
with very many links does not gather them on one task, and each round is checkpointed, so
the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir, release_unused


def components_of_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest linked node) for every node of ``pairs``."""
    ensure_checkpoint_dir(pairs.sparkSession)
    edges = (pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .filter(F.col("u") != F.col("v")).distinct().checkpoint())
    # Count and combined hash of the distinct links tell whether a round changed any of them.
    fingerprint = lambda links: links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    before = fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        wide = (both.join(least, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                .distinct())
        near = wide.groupBy("u").agg(F.min("v").alias("m"))
        small = (wide.join(near, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(
            F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
            .filter(F.col("u") != F.col("v")).distinct().checkpoint())
        edges, after = small, fingerprint(small)
        if after == before:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .unionByName(roots.withColumn("component", F.col("node"))))
        before = after
        del both, least, wide, near, small
        release_unused(pairs.sparkSession)


def connected_components(nodes: DataFrame, links: DataFrame, node: str, link: str,
                         label: str = "component_id") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds distinct node ids in column ``node``; ``links`` holds
    (``node``, ``link``) pairs, one per key value a node carries. Nodes without
    links are components of their own.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    held = links.select(node, link).distinct().checkpoint()
    hubs = held.groupBy(link).agg(F.min(node).alias("_hub"))
    found = components_of_pairs(held.join(hubs, link), node, "_hub")
    return (nodes.select(node).join(found.select(F.col("node").alias(node), "component"), node, "left")
            .select(node, F.coalesce("component", node).alias(label)))
