"""Hard negatives against a plain sort of all scores, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from feedwright.llm import hard_negatives
from feedwright.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, rank string, score string"


def expected(rows, anchors, positives=5, negatives=5):
    """Every anchor's answer by sorting all scores."""
    usable = [r for r in rows if None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])]
    score = lambda a, b: sum(int(np.floor(256 * np.float32(x))) * int(np.floor(256 * np.float32(y))) for x, y in zip(a[2], b[2]))
    out = set()
    for a in usable:
        if a[0] in anchors:
            scored = sorted((-score(a, r), r[0], r[1]) for r in usable if r is not a)
            for p, pid, _ in [s for s in scored if s[2] == a[1]][:positives]:
                fits = [(n, nid) for n, nid, label in scored if label != a[1] and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
                out |= {(a[0], pid, k + 1, nid, -p, -n) for k, (n, nid) in enumerate(fits)}
    return out


def test_products_are_exact_however_many_candidates_share_an_integer():
    rng = np.random.default_rng(1)
    for top in (1, 3, 200, 30_000, 2**24, 2**28):
        a, c = rng.integers(-top, top + 1, (7, 9)), rng.integers(-top, top + 1, (11, 9))
        a[0], c[0] = -top, top
        assert (exact_products(a, c) == a @ c.T).all()
        assert (exact_products(abs(a), -abs(c)) == abs(a) @ -abs(c).T).all()
    assert exact_products(np.zeros((2, 0), np.int64), np.zeros((3, 0), np.int64)).shape == (2, 3)


def test_ties_repeats_and_unusable_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), (rng.integers(-2, 5, 6) / 8).tolist(), "x", "y") for i in range(400)]
    rows += [(400, None, [1.0] * 6, "", ""), (401, 1, None, "", ""), (402, 1, [1.0, None, 1.0], "", ""), (403, 1, [float("nan")] * 6, "", ""),
             (404, 1, [float("inf")] * 6, "", ""), (405, 1, [], "", ""), (406, 2, [0.5, 0.25], "", ""), (407, 9, [0.5] * 6, "", ""), (None, 1, [0.5] * 6, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
    anchors = [i for i in range(410) if i % 9 == 0 or i >= 398]
    got = [tuple(r) for r in mine_hard_negatives(vectors, vectors.filter(vectors.id.isin(anchors))).collect()]
    assert set(got) == expected(rows, anchors) and len(got) == len(set(got)) > 100


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0], "", "")], [(1, 0, [1.0], "", ""), (2, 0, [1.0], "", "")]])
def test_too_few_rows(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(vectors, vectors).isEmpty()
