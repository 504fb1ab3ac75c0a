"""Hard negatives for contrastive training, from exact integer scores.

An anchor's positives are its nearest rows of the same label.  The hard
negatives of a positive are the nearest rows of other labels whose score lies
in a window below the positive's: close enough to teach something, but not so
close that they may be mislabelled.

Vectors are scaled to whole numbers, and scores are exact inner products on
every machine: the matrices are multiplied modulo several small primes in
float32, which holds every such sum exactly, and the remainders determine the
score (Chinese remainder theorem).  As many primes are used as the longest
vector needs.

Anchors meet all rows in blocks.  Each pair of blocks gives its own best rows
only, so the lists that are ranked at last stay short.

Rows with a null id, label or vector, or with a component that is null or not
finite, take no part.  Shorter vectors count as filled up with zeros.  Of rows
with the same id the one with the smallest label and vector counts.  Ties go to
the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.llm.tables import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)
"""Where a hard negative's score lies, in per cent of the positive's."""
SLICE = 256
"""Components that are multiplied at once: sums of 256 products of remainders
of a prime below 512 stay below 2**24, up to where float32 is exact."""
PRIMES = [p for p in range(511, 2, -1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
BLOCK_VALUES = (1 << 19, 1 << 23)
"""Least and most vector components in a block."""
BLOCKS = 64
"""Blocks to aim at where the size allows it."""
CHUNK = 1 << 21
"""Scores that are held at once."""


def primes_for(bound: float) -> list[int]:
    """As many primes as tell apart all whole numbers from ``-bound`` to ``bound``."""
    if not bound < 2**63:
        raise ValueError("the vectors are too long for scores of 64 bits")
    used, product = [], 1
    for p in PRIMES:
        if product > 2 * bound + 1:
            break
        used.append(p)
        product *= p
    return used


def remainders(values: np.ndarray, p: int) -> np.ndarray:
    """Remainders of whole numbers, from ``-(p // 2)`` to ``p // 2``."""
    rest = np.fmod(values, p)
    rest -= p * np.rint(rest / p)
    return rest


def exact_products(one: list[np.ndarray], two: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """``one @ two.T`` as 64-bit integers, from float32 remainders by prime."""
    score = np.zeros((len(one[0]), len(two[0])), np.int64)
    weight, digits = 1, []
    for i, p in enumerate(primes):
        rest = np.zeros(score.shape, np.float32)
        for low in range(0, one[i].shape[1], SLICE):
            rest += remainders(one[i][:, low : low + SLICE] @ two[i][:, low : low + SLICE].T, p)
        rest = remainders(rest, p)
        # The score in mixed radix: each digit is what the earlier ones leave open.
        for q, digit in zip(primes, digits):
            rest = remainders((rest - digit) * pow(q, -1, p), p)
        digits.append(rest)
        score += rest.astype(np.int64) * weight
        weight *= p
    return score


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of scaled whole numbers, filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(1, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * out)


def _best(score: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores among those allowed; ties to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        at = at[score[at] >= np.partition(score[at], len(at) - n)[len(at) - n]]
    return at[np.lexsort((ids[at], -score[at]))[:n]]


def _scored_anchors(anchors: pa.Table, rows: pa.Table, primes: list[int]):
    """Each anchor's place in its block with its scores against all rows."""
    one, two = _matrix(anchors["vector"]), _matrix(rows["vector"])
    width = max(one.shape[1], two.shape[1])
    one, two = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (one, two))
    right = [remainders(two, p).astype(np.float32) for p in primes]
    step = max(1, CHUNK // max(1, len(two)))
    for low in range(0, len(one), step):
        left = [remainders(one[low : low + step], p).astype(np.float32) for p in primes]
        for i, score in enumerate(exact_products(left, right, primes), low):
            yield i, score


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    return pa.table({name: pa.array(np.concatenate([*parts, np.empty(0, np.int64)]), pa.int64()) for name, parts in columns.items()})


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score`` for rows ``(vec_id, vector, label)`` and the ids in
    ``anchors``, column ``vec_id``."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), "label")
    rows = rows.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = stored(rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*"), "vectors")
    anchors = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    longest = F.aggregate("vector", F.lit(0.0), lambda total, x: total + (F.abs(x) * SCALE + 1) ** 2)
    n, width, bound = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(longest)).first()
    primes = primes_for(bound or 0)
    size = min(max((n * (width or 1)) // BLOCKS, BLOCK_VALUES[0]), BLOCK_VALUES[1])
    blocks = {name: -(-count * (width or 1) // size) or 1 for name, count in (("row_block", n), ("anchor_block", anchors.count()))}

    def block(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in blocks by id, once for every block of the other side."""
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks[other] - 1).cast("long"))))

    all_rows = block(rows, "row_block", "anchor_block").groupBy("anchor_block", "row_block")

    def same_label(some: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, out = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), {"anchor_id": [], "positive_id": [], "positive_score": []}
        own, own_labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        for i, score in _scored_anchors(some, rows, primes):
            best = _best(score, ids, (labels == own_labels[i]) & (ids != own[i]), positives)
            for name, values in zip(out, (np.full(len(best), own[i]), ids[best], score[best])):
                out[name].append(values)
        return _table(out)

    near = block(anchors, "anchor_block", "row_block").groupBy("anchor_block", "row_block").cogroup(all_rows).applyInArrow(
        same_label, "anchor_id long, positive_id long, positive_score long"
    )
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    paired = stored(anchors.join(near, "vec_id"), "anchor-positives")

    def in_window(some: pa.Table, rows: pa.Table) -> pa.Table:
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        ids, labels, out = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), {name: [] for name in names}
        own, own_labels = some["vec_id"].to_numpy(), some["label"].to_numpy()
        for i, score in _scored_anchors(some, rows, primes):
            other = labels != own_labels[i]
            for positive, top in zip(some["positive_ids"][i].as_py(), some["positive_scores"][i].as_py()):
                low, high = -(-window[0] * top // 100), window[1] * top // 100
                best = _best(score, ids, other & (score >= low) & (score <= high), negatives)
                for name, values in zip(names, (own[i], positive, ids[best], top, score[best])):
                    out[name].append(np.broadcast_to(values, len(best)))
        return _table(out)

    found = block(paired, "anchor_block", "row_block").groupBy("anchor_block", "row_block").cogroup(all_rows).applyInArrow(
        in_window, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
