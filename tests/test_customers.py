"""Recommendations: the gap search against brute force."""

from __future__ import annotations

import random

from estrella.plans.customers import first_missing


def test_first_missing_matches_brute_force_over_many_ranges(spark):
    rng = random.Random(5)
    owned = {k: set(rng.sample(range(1, 60), rng.randint(1, 50))) for k in range(20)}
    owned[20] = set(range(1, 40))  # owns every low rank, across ranges
    rows = [(k, r) for k, ranks in owned.items() for r in ranks]
    df = spark.createDataFrame(rows, "k long, r long")
    got = {(x.k, x.position): x.r for x in first_missing(df, "k", "r", 4, bits=3).collect()}
    want = {}
    for k, ranks in owned.items():
        missing = [r for r in range(1, 100) if r not in ranks][:4]
        want |= {(k, i): r for i, r in enumerate(missing, 1)}
    assert got == want
