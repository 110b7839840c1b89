"""Hard negatives by exact integer products, several candidates to one multiplication.

Components are whole numbers. Two or more candidates are packed into one wide integer: their
components, made non-negative by a bias, lie in separate fields of it. Multiplying the packed
integers by an anchor's components and adding up gives all the candidates' products at once,
each in its own field, as the fields are wide enough for the largest sum. The integers are held
in doubles, which are exact up to 53 bits, so the sums are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedwright.llm.blocks import NONE, Best, answers_by_block

EXACT_BITS = 53
# Anchors compared at once, and candidates at once within a task.
ANCHOR_BLOCK, CANDIDATE_SLICE = 2048, 512


def exact_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact to 64 bits."""
    size = anchors.shape[1]
    if not size or not len(anchors) or not len(candidates):
        return np.zeros((len(anchors), len(candidates)), np.int64)
    bias_a, bias_c = max(-int(anchors.min()), 0), max(-int(candidates.min()), 0)
    largest = size * (int(anchors.max()) + bias_a) * (int(candidates.max()) + bias_c)
    width = max(largest.bit_length(), 1)
    fields = EXACT_BITS // width
    if not fields:  # too large for a double: one candidate to a 64-bit integer
        return anchors @ candidates.T
    groups = -(-len(candidates) // fields)
    biased = np.zeros((groups * fields, size))
    biased[:len(candidates)] = candidates + bias_c
    weights = 2.0 ** (width * np.arange(fields))
    packed = np.einsum("gfs,f->gs", biased.reshape(groups, fields, size), weights)
    sums = ((anchors + bias_a).astype(np.float64) @ packed.T).astype(np.int64)
    shifts = width * np.arange(fields)
    products = ((sums[:, :, None] >> shifts) & ((1 << width) - 1)).reshape(len(anchors), -1)[:, :len(candidates)]
    # What the biases added to each product.
    products -= bias_c * anchors.sum(axis=1)[:, None] + bias_a * candidates.sum(axis=1) + size * bias_a * bias_c
    return products


def _matrix(vectors: pa.Array, scale: float, size: int) -> np.ndarray:
    """Rows of whole components, floor(scale * x); shorter vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), size), np.int64)
    filled = np.arange(size) < lengths[:, None]
    out[filled] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    return out


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the different-label rows that score nearest below the positive.

    Both tables have ``id``, ``label`` and ``vector``; anchors are a stated set of queries. A score
    is the inner product of the vectors' components, each floor(scale * x). An anchor's positives
    are its ``positives`` best other rows of the same label. Their negatives are the ``negatives``
    best rows of other labels that score at least ``least_percent`` of the positive and no more
    than it; a positive below zero has none. Ties go to the smaller id. Rows with a NULL id or
    label, a NULL vector or a NULL, infinite or NaN component take no part; shorter vectors count
    as ending in zeros. Scores must fit 64 bits. Every repeated row counts as a candidate, repeated anchors count once.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = lambda df: (df.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                   F.col("vector").cast("array<double>").alias("vector"))
                         .filter("id is not null and label is not null and vector is not null").filter(F.forall("vector", finite)))
    vectors, anchors = usable(vectors), usable(anchors).dropDuplicates(["id"])
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0

    def scored(batches: Iterator[pa.RecordBatch], mine: tuple) -> Iterator[tuple]:
        """Slices of candidates by ascending id: ids, whether each has the anchor's label, and scores."""
        ids, labels, matrix = mine
        for batch in batches:
            for at in range(0, len(batch), CANDIDATE_SLICE):
                part = batch.slice(at, CANDIDATE_SLICE)
                part = part.take(pc.sort_indices(part.column("id")))
                same = labels[:, None] == part.column("label").to_numpy()
                found = part.column("id").to_numpy()
                yield found, same, ids[:, None] == found, exact_products(matrix, _matrix(part.column("vector"), scale, size))

    def answer(block: pa.Table) -> DataFrame:
        mine = (block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], scale, size))

        def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(mine[0]), positives)
            for ids, same, own, scores in scored(batches, mine):
                best.add(np.where(same & ~own, scores, NONE), ids)
            rows, slots = np.nonzero(best.scores != NONE)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(best.ids[rows, slots]), pa.array(best.scores[rows, slots])],
                                             ["anchor", "id", "score"])

        order = W.partitionBy("anchor").orderBy(F.desc("score"), "id")
        chosen = (vectors.mapInArrow(find_positives, "anchor long, id long, score long")
                  .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives).toArrow())
        of, positive, level = (chosen[c].to_numpy() for c in ("anchor", "id", "score"))

        def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = Best(len(of), negatives)
            for ids, same, _, scores in scored(batches, mine):
                scores = np.where(same, NONE, scores)[of]
                fits = (scores <= level[:, None]) & (scores >= -(-least_percent * level // 100)[:, None])
                best.add(np.where(fits, scores, NONE), ids)
            rows, slots = np.nonzero(best.scores != NONE)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(best.ids[rows, slots]), pa.array(best.scores[rows, slots])],
                                             ["pair", "id", "score"])

        pairs = vectors.sparkSession.createDataFrame(pa.table({
            "pair": pa.array(np.arange(len(of))), "anchor_id": pa.array(mine[0][of].astype(np.int64)), "positive_id": pa.array(positive),
            "positive_score": pa.array(level)}))
        order = W.partitionBy("pair").orderBy(F.desc("score"), "id")
        found = (vectors.mapInArrow(find_negatives, "pair long, id long, score long")
                 .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives))
        return found.join(F.broadcast(pairs), "pair").select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                                                             F.col("score").alias("negative_score"))

    return answers_by_block(anchors, "id", ANCHOR_BLOCK, answer)
