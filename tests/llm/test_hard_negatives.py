from __future__ import annotations

import math
import random

import numpy as np
import pytest

from estrella.llm import hard_negatives as module
from estrella.llm.hard_negatives import exact_products, hard_negatives, primes_for, remainders


def plain_negatives(rows, anchors, positives=5, negatives=10):
    """Every anchor against every row, in Python integers."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = []
    for a in anchors & whole.keys():
        v, own = whole[a]
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (w, _) in whole.items()}
        ranked = sorted(whole.keys() - {a}, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if whole[i][1] == own][:positives]:
            fits = [i for i in ranked if whole[i][1] != own and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_products_are_exact_up_to_64_bits():
    rng = np.random.default_rng(2)
    for top, width in ((3, 2), (300, 64), (10**6, 700), (9 * 10**7, 900)):
        one, two = (rng.integers(-top, top + 1, (5, width)) for _ in range(2))
        primes = primes_for(float(width * top**2))
        parts = [[remainders(m.astype(float), p).astype(np.float32) for p in primes] for m in (one, two)]
        assert exact_products(*parts, primes).tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in two] for a in one]
    with pytest.raises(ValueError):
        primes_for(2.0**63)


def test_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_VALUES", (300, 300))
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in centres[i % 4]], rng.choice([i % 4, i % 4, 3])) for i in range(0, 900, 3)]
    rows += [(i, list(rows[7][1]), i % 2) for i in range(1, 90, 3)]  # ties
    anchors = {i for i, _, _ in rows if i % 5 == 0}
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int")
    got = hard_negatives(df, df.where("vec_id % 5 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, anchors)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 0.5], 0), (2, [1.0, 0.4], 0), (3, [0.5, 0.1], 1), (4, [], 1), (5, [0.6], 1), (6, [-1.0, 0.0], 0)]
    odd = [(7, None, 0), (8, [1.0, None], 0), (9, [nan, 1.0], 1), (10, [1.0, -inf], 1), (11, [1.0, 1.0], None), (None, [1.0, 1.0], 0)]
    rows = [(*r, "x", 1) for r in good + good + odd]  # repeated rows and further columns
    df = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int, rank string, row_block int")
    assert sorted(map(tuple, hard_negatives(df, df).collect())) == plain_negatives(good, set(range(12)))
    assert hard_negatives(df.limit(0), df).count() == 0
    assert hard_negatives(df, df.limit(0)).count() == 0
