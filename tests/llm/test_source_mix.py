from __future__ import annotations

from pyspark.sql import functions as F

from estrella.llm.source_mix import mix, sampling_plan, source_targets, with_copies, with_draw
from tests.llm.odd_rows import documents


def level_fill(sizes, weights, share, most):
    """Targets by repeated sharing of what is cut off."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        cut = {s for s in free if level * weight[s] >= most * sizes[s]}
        if not cut:
            return target | {s: level * weight[s] for s in free}
        for s in cut:
            target[s] = most * sizes[s]
            rest -= target[s]
        free -= cut
    return target


def test_targets_match_repeated_sharing(spark):
    sizes = {"b": 10, "a": 1000, None: 40, "Z": 400, "é": 7, "empty": 0}
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in source_targets(rows).collect()}
    want = level_fill(sizes, (3, 1, 2), 1.5, 2)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_sources_meet_their_targets_and_reruns_agree(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"),
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise(F.concat(F.lit("s"), F.col("id") % 5)).alias("source"),
        (F.col("id") % 40 + 1).alias("size"),
    )

    def taken(docs):
        sized = with_draw(docs, 1)
        rows = with_copies(sized, sampling_plan(sized, source_targets(sized)))
        return {r["doc_id"]: (r["source"], r["copies"], r["size"], r["target"]) for r in rows.collect()}

    one, two = taken(docs), taken(docs.repartition(7))
    assert one == two and len(one) == 6000
    for source in {r[0] for r in one.values()}:
        own = [r for r in one.values() if r[0] == source]
        assert abs(sum(c * n for _, c, n, _ in own) - own[0][3]) <= 40
        assert len({c for _, c, _, _ in own}) <= 2 and max(c for _, c, _, _ in own) <= 2


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark)
    got = mix(docs)
    assert got.columns == docs.columns
    assert {r["doc_id"] for r in got.collect()} <= {r["doc_id"] for r in docs.collect()}
    assert mix(docs.limit(0)).count() == 0
