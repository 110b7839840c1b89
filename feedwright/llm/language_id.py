"""Language identification by averaged hashed subword embeddings and a linear softmax.

A text is a bag of hashed byte n-grams of its letters and word gaps. Training (numpy,
stochastic gradient descent, on the driver) sees snippets of a bounded sample of
labelled documents. Averaging is linear, so the trained embeddings and output weights
fold into one small table of scores per n-gram bucket; tasks average that table over
every n-gram of each whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from feedwright.llm.textbytes import flat, rows_of_bytes, slices

BUCKET_BITS = 16
SNIPPETS = 6
SNIPPET_GRAMS = 300

# Letters keep their lower-case byte, separators become a gap, every other byte is left out.
FOLDED = np.zeros(256, dtype=np.uint32)
FOLDED[[0x20, *range(0x09, 0x0E)]] = 32
FOLDED[97:123] = FOLDED[65:91] = np.arange(97, 123)
FOLDED[0x80:] = np.arange(0x80, 0x100)


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: one row per n-gram bucket, one column per language. ``threshold``: the
    calibrated probability under which a text is rejected."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    threshold: float


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all three- and four-byte grams, the row of each, and which rows hold a letter."""
    data, offsets = flat(column)
    folded, rows = FOLDED[data], rows_of_bytes(offsets)
    has_letter = np.bincount(rows[folded > 32], minlength=len(column)) > 0
    for row in np.flatnonzero(has_letter):  # letters beyond ASCII need a look at the characters
        text = data[offsets[row]:offsets[row + 1]]
        if not ((text | 32) - 97 < 26).any():
            has_letter[row] = any(c.isalpha() for c in text.tobytes().decode("utf-8", "replace"))
    keep = folded > 0
    keep[1:] &= (folded[1:] != 32) | (folded[:-1] != 32)
    folded, rows = folded[keep], rows[keep]
    three = folded[:-2] | folded[1:-1] << np.uint32(8) | folded[2:] << np.uint32(16)
    four = three[:-1] | folded[3:] << np.uint32(24)
    shift = np.uint32(32 - BUCKET_BITS)
    inside3, inside4 = rows[:-2] == rows[2:], rows[:-3] == rows[3:]
    buckets = np.concatenate([(three * np.uint32(0x9E3779B1) >> shift)[inside3],
                              (four * np.uint32(0x85EBCA77) >> shift)[inside4]])
    return buckets.astype(np.int32), np.concatenate([rows[:-2][inside3], rows[:-3][inside4]]), has_letter


def _snippets(df: DataFrame, text: str, label: str) -> DataFrame:
    """Short runs of grams from places spread over each whole text, as training examples."""
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                labels, out_labels, out = part.column(label), [], []
                buckets, rows, _ = grams(part.column(text))
                order = np.argsort(rows, kind="stable")
                ends = np.searchsorted(rows[order], np.arange(len(part) + 1))
                for row in range(len(part)):
                    own = buckets[order[ends[row]:ends[row + 1]]]
                    half = len(own) // 2
                    for k in range(SNIPPETS if half else 0):
                        size = min(half, SNIPPET_GRAMS >> k)
                        at = (half - size) * k // SNIPPETS
                        out.append(np.concatenate([own[at:at + size], own[half + at:half + at + size]]))
                        out_labels.append(labels[row].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(out_labels, pa.string()), pa.array(out, pa.list_(pa.int32()))],
                                                 ["label", "grams"])

    return df.select(text, label).mapInArrow(run, "label string, grams array<int>")


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, learn: Column | None = None, text: str = "text", label: str = "lang",
                       order: str = "doc_id", sample: int = 4000, size: int = 12, epochs: int = 4, rate: float = 8.0,
                       lost: float = 0.001, seed: int = 11) -> LanguageModel:
    """Learn languages from at most ``sample`` labelled documents that satisfy ``learn``.

    A fifth of the sampled documents is kept out of the gradient steps; on it the
    softmax is sharpened until its probabilities fit best (calibration), and the
    rejection threshold is set where ``lost`` of the right answers would go.
    Without any labelled text the model knows no language and rejects everything.
    """
    usable = F.col(label).isNotNull() & F.col(text).isNotNull()
    rows = docs.filter(usable if learn is None else usable & learn).select(order, text, label)
    # At most ``sample`` ids, so the broadcast is bounded.
    chosen = rows.select(order).orderBy(F.xxhash64(F.lit(seed), order), order).limit(sample)
    got = _snippets(rows.join(F.broadcast(chosen), order, "left_semi"), text, label).toPandas()
    languages = tuple(sorted(got["label"].unique()))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    y = got["label"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    examples = list(got["grams"])
    tested = np.arange(len(y)) // SNIPPETS % 5 == 0 if len(y) > 10 * SNIPPETS else np.ones(len(y), bool)
    trained = np.flatnonzero(~tested) if not tested.all() else np.arange(len(y))
    embed = rng.normal(0, 0.3, (1 << BUCKET_BITS, size)).astype(np.float32)
    out, bias = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(trained), max(1, len(trained) // 32)):
            sizes = np.array([len(examples[i]) for i in batch])
            index = np.concatenate([examples[i] for i in batch])
            mean = np.add.reduceat(embed[index], np.cumsum(sizes) - sizes) / sizes[:, None]
            error = _softmax(mean @ out + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = (error @ out.T) / sizes[:, None]
            out -= step * mean.T @ error
            bias -= step * 0.1 * error.sum(axis=0)
            np.add.at(embed, index, (-step * 4 * np.repeat(back, sizes, axis=0)).astype(np.float32))
    scores = (embed @ out).astype(np.float32)
    held = np.flatnonzero(tested)
    z = np.array([scores[examples[i]].mean(axis=0) for i in held]) + bias
    loss = {s: -np.log(_softmax(s * z)[np.arange(len(held)), y[held]] + 1e-12).mean() for s in 2.0 ** np.arange(-2, 5)}
    sharpness = min(loss, key=loss.get)
    p = _softmax(sharpness * z)
    right = p.max(axis=1)[p.argmax(axis=1) == y[held]]
    threshold = float(np.quantile(right, lost)) * 0.9 if len(right) else 1.0
    return LanguageModel(languages, scores, bias, float(sharpness), threshold)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
                      score: str = "score", rejected: str = "rejected") -> DataFrame:
    """``docs`` with the likeliest language of each whole text, its probability, and whether it is rejected.

    A NULL text or one without any letter has language ``und``, score 0 and is
    rejected; so is a text whose probability lies under the model's threshold.
    """
    from feedwright.llm.textbytes import with_text_columns

    names = np.array([*model.languages, "und"], dtype=object)

    def compute(column: pa.Array) -> list:
        n, width = len(column), len(model.languages)
        buckets, rows, has_letter = grams(column)
        total = np.bincount(rows, minlength=n)
        z = np.zeros((n, width))
        for k in range(width):
            z[:, k] = np.bincount(rows, weights=model.scores[:, k][buckets], minlength=n)
        known = has_letter if width else np.zeros(n, dtype=bool)
        best, p = np.full(n, width), np.zeros(n)
        if width:
            chance = _softmax(model.sharpness * (z / np.maximum(total, 1)[:, None] + model.bias))
            best, p = np.where(known, chance.argmax(axis=1), width), np.where(known, chance.max(axis=1), 0.0)
        return [names[best], p, ~known | (p < model.threshold)]

    return with_text_columns(docs, text, [StructField(language, StringType()), StructField(score, DoubleType()),
                                          StructField(rejected, BooleanType())], compute)
