"""Quality rules with robust multivariate outlier rejection.

Texts that pass the plain rules are compared with others of their language and source.
The minimum-covariance-determinant estimate of each group's centre and scatter comes from
concentration steps: keep the part of the group nearest to the current estimate, estimate
again from that part. Every step is a distributed aggregate over all rows, so a group may
hold any share of the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from feedwright.llm.textbytes import statistics, with_text_columns
from feedwright.operators.checkpoints import ensure_checkpoint_dir

COUNTS = {"n_words": "words", "word_chars": "chars", "n_symbols": "symbols", "n_dup_lines": "dup_lines",
          "n_repeat_words": "repeat_words"}
# Smallest standard deviation assumed for each transformed statistic: below it, a
# difference is no sign of bad text, however uniform the group is.
FLOOR = np.array([0.06, 0.04, 0.07, 0.05, 0.05, 0.10, 0.05])
SIZE = len(FLOOR)
# A group's estimate counts as much as its rows, the whole corpus as this many.
POOLED_ROWS = 50
# Squared distance that one normal text in 100,000 exceeds, for seven dimensions (chi-squared).
CUTOFF = 34.0


def text_counts(docs: DataFrame, text: str = "text", vector: str = "_x") -> DataFrame:
    """``docs`` with the counts of ``COUNTS`` and the transformed statistic vector of each whole text."""
    def compute(column: pa.Array) -> list:
        s = statistics(column)
        share = lambda part, whole: s[part] / np.maximum(s[whole], 1)
        x = np.stack([np.log1p(share("chars", "words")), np.sqrt(share("symbols", "chars")), np.sqrt(share("upper", "chars")),
                      np.sqrt(share("digits", "chars")), np.sqrt(share("marks", "chars")), np.sqrt(share("dup_lines", "lines")),
                      share("repeat_words", "words")], axis=1)
        return [*(s[k] for k in COUNTS.values()), list(x)]

    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField(vector, ArrayType(DoubleType()))]
    return with_text_columns(docs, text, fields, compute)


def _moments(x: str) -> list[Column]:
    """Row count, sums and sums of products of the vector's parts."""
    parts = [F.col(x)[i] for i in range(SIZE)]
    return [F.count("*").alias("n"), F.array(*(F.sum(p) for p in parts)).alias("s"),
            F.array(*(F.sum(parts[i] * parts[j]) for i in range(SIZE) for j in range(i, SIZE))).alias("ss")]


def _estimate(groups: list[str], sums: DataFrame, share: float) -> DataFrame:
    """Centre and inverse scatter of each group, drawn towards those of all rows."""
    total = sums.agg(F.sum("n").alias("tn"), F.array(*(F.sum(F.col("s")[i]) for i in range(SIZE))).alias("ts"),
                     F.array(*(F.sum(F.col("ss")[i]) for i in range(SIZE * (SIZE + 1) // 2))).alias("tss"))
    upper = np.triu_indices(SIZE)
    # Trimming shrinks the scatter; a normal sample in seven dimensions cut to ``share`` needs about this factor.
    widen = 1 + 1.37 * (1 - share)

    def solve(batches):
        for frame in batches:
            centres, inverses = [], []
            for r in frame.itertuples():
                n, s, ss = r.n, np.asarray(r.s), np.asarray(r.ss)
                weight = POOLED_ROWS / max(r.tn, 1)
                n, s, ss = n + POOLED_ROWS, s + weight * np.asarray(r.ts), ss + weight * np.asarray(r.tss)
                centre = s / n
                cov = np.zeros((SIZE, SIZE))
                cov[upper] = ss / n - np.outer(centre, centre)[upper]
                cov = np.triu(cov) + np.triu(cov, 1).T
                centres.append(centre)
                inverses.append(np.linalg.inv(widen * cov + np.diag(FLOOR**2)).ravel())
            yield frame[groups].assign(centre=centres, inverse=inverses)

    schema = ", ".join([*(f"{g} string" for g in groups), "centre array<double>", "inverse array<double>"])
    # ``total`` is a single row.
    return sums.crossJoin(F.broadcast(total)).mapInPandas(solve, schema)


def _distance(x: str) -> Column:
    d = [F.col(x)[i] - F.col("centre")[i] for i in range(SIZE)]
    terms = [d[i] * d[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i in range(SIZE) for j in range(i, SIZE)]
    return sum(terms[1:], terms[0])


def robust_outliers(rows: DataFrame, groups: list[str], x: str = "_x", share: float = 0.5, steps: int = 2,
                    distance: str = "distance") -> DataFrame:
    """``rows`` with the squared Mahalanobis distance of their vector from its group's robust centre.

    ``groups`` are text columns without NULL. Each step keeps the ``share`` of every
    group that lies nearest: with half of it, junk of one kind stands out even where it
    makes up a third of a group. A small group leans on the estimate over all rows.
    """
    kept = rows
    for step in range(steps + 1):
        estimate = _estimate(groups, kept.groupBy(*groups).agg(*_moments(x)), 1.0 if step == 0 else share).checkpoint()
        measured = rows.join(estimate, groups).withColumn(distance, _distance(x)).drop("centre", "inverse")
        if step < steps:
            cut = measured.groupBy(*groups).agg(F.percentile_approx(distance, share, 1000).alias("_cut"))
            kept = measured.join(cut, groups).filter(F.col(distance) <= F.col("_cut"))
    return measured


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    A text fails the plain rules with under 50 words, or when over half of its words
    lie in repeated three-word windows. The others are kept unless they are outliers
    among the passing texts of their language and source. NULL languages and sources
    are groups of their own; a NULL text has no words and fails.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                        F.coalesce(F.concat(F.lit("="), F.col(lang)), F.lit("")).alias("_lang"),
                        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("_source"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = text_counts(named).drop("text").withColumn("base_failed", failed).checkpoint()
    passing = counted.filter(~F.col("base_failed"))
    judged = robust_outliers(passing, ["_lang", "_source"]).withColumn("kept", F.col("distance") <= CUTOFF)
    rest = counted.filter("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(rest).select("doc_id", *COUNTS, "base_failed", "kept", "distance")
