"""Mixing sources to target weights by hierarchical token budgets.

A corpus is a tree of domains, languages and sources. The total budget flows down by the
weights of each node's children. A child that cannot use its share, because its documents
are too few even when repeated, leaves the rest to its siblings; only when all siblings are
full does the shortage reach the level above. Each leaf then fills its budget with whole
epochs of its documents and a token-prefix of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir

# Parts of a leaf's seeded order that are summed before single documents are looked at.
ORDER_BITS = 10


def word_count(text: str = "text") -> Column:
    """Words of the text, as a stand-in for its tokens; NULL has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], total: Column) -> DataFrame:
    """``leaves`` (columns ``levels`` and ``room``) with the ``budget`` of each.

    ``weights`` maps paths from the root, such as ``("web", "en")``, to weights among
    siblings; a path it does not name weighs 1. At every node the budget is shared so
    that each child gets its weight's part or all it has room for. A leaf under a weight of 0
    has no room, so nothing is set aside for it.
    """
    fits = lambda path: reduce(Column.__and__, (F.col(level).eqNullSafe(F.lit(name)) for level, name in zip(levels, path, strict=False)), F.lit(True))
    for path in (path for path, value in weights.items() if value == 0):
        leaves = leaves.withColumn("room", F.when(fits(path), F.lit(0)).otherwise(F.col("room")))
    nodes = leaves.agg(F.least(total, F.coalesce(F.sum("room"), F.lit(0)).cast("double")).alias("budget"))
    above: list[str] = []
    for depth in range(len(levels)):
        keys = list(levels[:depth + 1])
        weight = F.lit(1.0)
        for path, value in weights.items():
            if len(path) == depth + 1:
                weight = F.when(fits(path), F.lit(float(value))).otherwise(weight)
        children = leaves.groupBy(*keys).agg(F.sum("room").cast("double").alias("room")).withColumn("weight", weight)
        if above:
            parent = nodes.select(*(F.col(k).alias(f"_{k}") for k in above), "budget")
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in above]
            children = children.join(parent, same).drop(*(f"_{k}" for k in above))
        else:
            children = children.crossJoin(F.broadcast(nodes))  # one row
        # Siblings in the order in which they fill up as the common level rises.
        fill = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(F.lit(float("inf")))
        order = W.partitionBy(*above).orderBy("fill", *keys)
        siblings = W.partitionBy(*above)
        shared = (children.withColumn("fill", fill)
                  .withColumns({"used": F.sum("room").over(order) - F.col("room"),
                                "open": F.sum("weight").over(siblings) - F.sum("weight").over(order) + F.col("weight")})
                  .withColumn("full", (F.col("weight") > 0) & (F.col("used") + F.col("fill") * F.col("open") <= F.col("budget")))
                  .withColumns({"left": F.col("budget") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings),
                                "rest": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)}))
        part = F.when(F.col("full"), F.col("room")).when(F.col("rest") > 0, F.col("left") * F.col("weight") / F.col("rest")).otherwise(0.0)
        nodes = shared.select(*keys, part.alias("budget"))
        above = keys
    return nodes


def mix_sources(docs: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], share: float = 0.8,
                epochs: int = 4, seed: int = 17, doc_id: str = "doc_id", tokens: Column | None = None) -> DataFrame:
    """The chosen documents: ``doc_id``, ``epoch`` (from 0), the ``levels`` and ``tokens``.

    The budget is ``share`` of all tokens. A document appears once for each epoch in
    which it is chosen, at most ``epochs`` times. A leaf's last epoch is the part of its
    seeded order that comes nearest to what is left of its budget. Documents without
    tokens are chosen with their neighbours in the order; NULL levels are leaves too.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = word_count() if tokens is None else tokens
    names = [f"_l{i}" for i in range(len(levels))]
    slim = docs.select(F.col(doc_id).alias("_id"), *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(n)
                                                     for c, n in zip(levels, names, strict=True)),
                       F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens")).checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("_tokens").alias("size")).withColumn("room", F.col("size") * epochs)
    # One number for the whole corpus.
    total = F.lit(float(slim.agg(F.sum("_tokens")).first()[0] or 0) * share)
    tagged = {tuple("=" + str(p) for p in path): w for path, w in weights.items()}
    budgets = (leaves.join(leaf_budgets(leaves, names, tagged, total), names)
               .withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size"))).otherwise(0).cast("int"))
               .withColumn("part", F.col("budget") - F.col("whole") * F.col("size")).select(*names, "whole", "part"))

    # A salted order per leaf epoch; its slots are summed first, so no leaf is sorted as a whole.
    placed = slim.join(budgets, names).withColumn("_at", F.xxhash64(F.lit(seed), "whole", "_id"))
    placed = placed.withColumn("_slot", F.shiftrightunsigned("_at", 64 - ORDER_BITS))
    slots = placed.groupBy(*names, "_slot").agg(F.sum("_tokens").alias("_sum"))
    slots = slots.withColumn("_before", F.sum("_sum").over(W.partitionBy(*names).orderBy("_slot")) - F.col("_sum"))
    placed = placed.join(slots, [*names, "_slot"])
    inside = (F.col("part") > 0) & (F.col("_before") + F.col("_sum") <= F.col("part"))
    edge = ~inside & (F.col("_before") < F.col("part"))
    order = W.partitionBy(*names, "_slot").orderBy("_at", "_id")
    last = (placed.filter(edge)
            .withColumn("_upto", F.col("_before") + F.sum("_tokens").over(order) - F.col("_tokens") / 2)
            .filter(F.col("_upto") <= F.col("part")).select("_id", "_tokens", *names, F.col("whole").alias("epoch")))
    full = placed.select("_id", "_tokens", *names, F.explode(
        F.when(inside, F.sequence(F.lit(0), F.col("whole"))).when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1))
        .otherwise(F.array().cast("array<int>"))).alias("epoch"))
    plain = lambda n: F.when(F.col(n) != "", F.substring(n, 2, 1_000_000))
    return full.unionByName(last).select(F.col("_id").alias("doc_id"), "epoch", F.col("_tokens").alias("tokens"),
                                         *(plain(n).alias(c) for c, n in zip(levels, names, strict=True)))
