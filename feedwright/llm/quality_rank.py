"""Document quality by pairwise ranking (Bradley-Terry).

Each labelled good document is preferred to labelled bad ones. A weight vector over text
statistics is learnt by the logistic loss on feature differences within such pairs, which
gives every document a real-valued strength; a quantile of the training strengths is the
cut between good and bad.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from feedwright.llm.textbytes import statistics, with_text_columns

CUT = 0.7


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float
    slope: float


def features(column: pa.Array) -> np.ndarray:
    """Shares and log counts of each whole text; an empty text gives zeros."""
    s = statistics(column)
    share = lambda part, whole: s[part] / np.maximum(s[whole], 1)
    out = np.stack([np.log1p(s["words"]), np.log1p(s["lines"]), share("chars", "words") / 10,
                    np.sqrt(share("symbols", "chars")), np.sqrt(share("pipes", "chars")), np.sqrt(share("marks", "chars")),
                    np.sqrt(share("upper", "chars")), np.sqrt(share("digits", "chars")), share("letters", "chars"),
                    np.sqrt(share("dup_lines", "lines")), share("repeat_words", "words"),
                    (share("symbols", "words") > 0.1).astype(float), (share("upper", "chars") > 0.3).astype(float),
                    (share("repeat_words", "words") > 0.3).astype(float)], axis=1)
    return np.nan_to_num(out)


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality", sample: int = 20_000, pairs: int = 100_000, steps: int = 400,
                      seed: int = 5) -> QualityModel:
    """Learn from at most ``sample`` labelled documents whose id satisfies ``learn``.

    NULL labels are left out. With labels of one kind only there is no pair to learn
    from, and every document gets the same score.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & learn).select(doc_id, label)
              .orderBy(F.xxhash64(F.lit(seed), doc_id), doc_id).limit(sample))
    # At most ``sample`` rows of two numbers, so the broadcast is bounded.
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id)
    got = (with_text_columns(rows, text, [StructField("features", ArrayType(DoubleType()))], lambda c: [list(features(c))])
           .select("features", label, doc_id).toPandas().sort_values(doc_id))
    if not len(got) or got[label].nunique() < 2:
        width = features(pa.array([""])).shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 1.0)
    x, y = np.array(got["features"].tolist()), got[label].to_numpy() > 0
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / spread
    rng = np.random.default_rng(seed)
    better, worse = rng.choice(np.flatnonzero(y), pairs), rng.choice(np.flatnonzero(~y), pairs)
    difference = x[better] - x[worse]
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        speed = 0.9 * speed + (wrong @ difference) / pairs - 1e-3 * weights
        weights = weights + 0.3 * speed
    strength = x @ weights
    cuts = np.quantile(strength, np.linspace(0, 1, 401))
    accuracy = np.array([((strength >= c) == y).mean() for c in cuts])
    threshold = float(np.median(cuts[accuracy == accuracy.max()]))
    slopes = 2.0 ** np.arange(-4, 4)
    fit = [np.log1p(np.exp(-np.clip(np.where(y, 1, -1) * _logit(strength, threshold, s), -30, 30))).mean() for s in slopes]
    return QualityModel(centre, spread, weights, threshold, float(slopes[int(np.argmin(fit))]))


def _logit(strength: np.ndarray, threshold: float, slope: float) -> np.ndarray:
    return slope * (strength - threshold) + np.log(CUT / (1 - CUT))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a quality score of each whole text, 0 to 1; ``CUT`` and above means good.

    NULL and empty texts are scored like any other text without words.
    """
    def compute(column: pa.Array) -> list:
        strength = ((features(column) - model.centre) / model.spread) @ model.weights
        return [1 / (1 + np.exp(-np.clip(_logit(strength, model.threshold, model.slope), -30, 30)))]

    return with_text_columns(docs, text, [StructField(score, DoubleType())], compute)
