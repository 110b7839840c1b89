"""Running a set of queries against all rows, a block of queries at a time.

The queries of one block go to every task, so their number is bounded; the rows stay where they
are. Each block's answers are written to the shared folder before the next block starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.operators.checkpoints import ensure_checkpoint_dir
from feedwright.sources.store import new_folder

# The score of a row that does not count.
NONE = np.iinfo(np.int64).min


def answers_by_block(queries: DataFrame, key: str, size: int, answer: Callable[[pa.Table], DataFrame]) -> DataFrame:
    """``answer`` applied to the ``queries`` in blocks of about ``size`` rows, all results together.

    Rows with equal ``key`` are in one block. Without queries there is one empty block.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_folder(f"{spark.sparkContext.getCheckpointDir()}/answers")
    blocks = max(math.ceil(queries.count() / size), 1)
    for block in range(blocks):
        mine = queries.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()
        answer(mine).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


class Best:
    """The ``most`` highest scores of each row seen so far, ties by smaller id."""

    def __init__(self, rows: int, most: int):
        self.scores, self.ids = np.full((rows, most), NONE), np.full((rows, most), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of further candidates, whose ``ids`` ascend; ``NONE`` marks those that do not count."""
        most = self.scores.shape[1]
        # Only rows with a candidate that can enter; most have none after the first few slices.
        rows = np.flatnonzero((scores >= self.scores[:, -1:]).any(axis=1) & (scores != NONE).any(axis=1))
        if not len(rows):
            return
        some = scores[rows]
        if some.shape[1] > most:
            bound = np.partition(some, -most, axis=1)[:, -most]
            entering = np.flatnonzero((some >= np.maximum(bound, self.scores[rows, -1])[:, None]).any(axis=0))
            some, ids = some[:, entering], ids[entering]
        scores = np.concatenate([self.scores[rows], some], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, some.shape)], axis=1)
        # Descending by score, then ascending by id: ~score ascends where score descends.
        order = np.lexsort((ids, ~scores), axis=1)[:, :most]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
