"""Near-duplicate documents by SimHash and vantage-point trees.

A document's fingerprint is the bitwise majority of the hashes of its
three-word shingles.  Documents are linked if their fingerprints differ in at
most three of 64 bits, and every document gets the smallest id it can reach
through links.

Equal fingerprints are reduced to one point first, so a group of copies costs
one point whatever its size.  The points are dealt over shards by a
vantage-point tree: a node holds a vantage fingerprint and a radius, and points
go to its inner or outer side by their Hamming distance.  By the triangle
inequality a point outside the radius can only have inner neighbours if it lies
within three bits of the boundary; those points also go to the inner side.  So
any two linked points meet in a shard.  Inside a shard the same rule splits
the points further before they are compared exactly.  A shard reports links to
one representative per local group, never all pairs.

The tree is built from a bounded sample of fingerprints, which only steers how
evenly the points are dealt; every point is placed and compared.  A shard that
stays large, as a dense group does, is compared block by block in many tasks.

Null and empty texts have fingerprint zero and are linked like any other.
Rows without an id get no component.  Repeated ids are one document.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estrella.llm.tables import stored, words
from estrella.operators.graph import connected_components

SHINGLE = 3
MAX_BITS = 3
SHARD_POINTS = 1 << 16
"""Points that a shard should hold.  Every level of the tree copies the points
near its boundary, so shards are as large as one task can compare."""
BLOCK_POINTS = 1 << 17
"""Points above which a shard is compared in blocks."""
MAX_SHARDS = 4096
SAMPLE_PER_SHARD = 64
LEAF_POINTS = 2048
"""Points that are compared directly inside a shard."""


def with_shingles(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``shingles``: XXH64 (seed 42) of every three-word shingle in order,
    repeats included.  Letters A to Z count as lower case.  Fewer words make one
    shingle, no words none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.withColumn("shingle_words", words(F.translate(text, upper, upper.lower())))
    n = F.size("shingle_words")
    shingle = F.transform(
        F.sequence(F.lit(0), n - SHINGLE),
        lambda i: F.xxhash64(F.concat_ws(" ", *[F.get("shingle_words", i + k) for k in range(SHINGLE)])),
    )
    whole = F.array(F.xxhash64(F.array_join("shingle_words", " ")))
    none = F.array().cast("array<bigint>")
    return rows.withColumn(
        "shingles", F.when(n >= SHINGLE, shingle).when(n > 0, whole).otherwise(none)
    ).drop("shingle_words")


@F.arrow_udf(T.LongType())
def majority_bits(hashes: pa.Array) -> pa.Array:
    """The 64 bits that are set in over half of each row's hashes."""
    flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    starts = np.concatenate([[0], np.cumsum(hashes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
    counts = np.zeros((len(hashes), 64), np.int64)
    filled = np.flatnonzero(np.diff(starts))
    for low in range(0, len(flat), 1 << 15):
        high = min(low + (1 << 15), len(flat))
        rows = filled[(starts[filled] < high) & (starts[filled + 1] > low)]
        bits = np.unpackbits(flat[low:high].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts[rows] += np.add.reduceat(bits, np.maximum(starts[rows] - low, 0), axis=0, dtype=np.int64)
    bits = (2 * counts > np.diff(starts)[:, None]).astype(np.uint8)
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel(), pa.int64())


def distance(points: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ vantage)


def choose_vantage(points: np.ndarray, candidates: int = 12) -> tuple[np.uint64, int] | None:
    """The vantage point and radius that split ``points`` with the least overlap.

    None if no split is worth its copies, as in a dense group."""
    sample = points[:: max(1, len(points) // 1024)]
    best = (0.85, None)
    for vantage in sample[:: max(1, len(sample) // candidates)]:
        d = distance(sample, vantage)
        radius = int(np.median(d))
        for r in (radius - 2, radius):
            inner, outer = np.mean(d <= r + MAX_BITS), np.mean(d > r)
            if outer and (cost := inner**2 + outer**2) < best[0] - 1e-9:
                best = (cost, (vantage, r))
    return best[1]


def grow_tree(sample: np.ndarray, depth: int, shards: list) -> tuple | int:
    """Nested ``(vantage, radius, inner, outer)``; leaves are shard numbers."""
    split = choose_vantage(sample) if depth and len(sample) >= 8 else None
    if split is None:
        shards.append(len(shards))
        return shards[-1]
    vantage, radius = split
    d = distance(sample, vantage)
    return (vantage, radius, grow_tree(sample[d <= radius], depth - 1, shards), grow_tree(sample[d > radius], depth - 1, shards))


def _deal(tree, points: np.ndarray, rows: np.ndarray, out: list) -> None:
    if not isinstance(tree, tuple):
        out.append((rows, np.full(len(rows), tree, np.int32)))
    elif len(rows):
        vantage, radius, inner, outer = tree
        d = distance(points[rows], vantage)
        _deal(inner, points, rows[d <= radius + MAX_BITS], out)
        _deal(outer, points, rows[d > radius], out)


def shards_of(tree):
    """A column function: the shards in which a fingerprint must be compared."""

    @F.arrow_udf("array<int>")
    def deal(fingerprint: pa.Array) -> pa.Array:
        points, out = fingerprint.to_numpy(zero_copy_only=False).view(np.uint64), []
        _deal(tree, points, np.arange(len(points)), out)
        rows, shards = (np.concatenate([o[i] for o in out]) for i in (0, 1))
        order = np.argsort(rows, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(points)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shards[order], pa.int32()))

    return deal


def _join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the points linked by ``a[i] - b[i]`` a common smallest label, in place."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        low = np.minimum(la, lb)
        np.minimum.at(label, la, low)
        np.minimum.at(label, lb, low)
        while (jumped := label[label] != label).any():
            label[jumped] = label[label[jumped]]


def link_points(points: np.ndarray, block: np.ndarray) -> np.ndarray:
    """For each point, the first point of its group by links of at most three bits.

    With two blocks, only links between them are looked for."""
    label = np.arange(len(points))
    across = block[0] != block[-1] or (block != block[0]).any()
    todo = [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) < 2 or across and (block[rows] == block[rows[0]]).all():
            continue
        split = choose_vantage(points[rows]) if len(rows) > LEAF_POINTS else None
        if split is not None:
            d = distance(points[rows], split[0])
            todo += [rows[d <= split[1] + MAX_BITS], rows[d > split[1]]]
            continue
        # In order of distance to one vantage, links lie within three places of distance.
        d = distance(points[rows], points[rows[0]])
        order = np.argsort(d, kind="stable")
        rows, d = rows[order], d[order]
        step = max(16, (1 << 20) // len(rows))
        for low in range(0, len(rows), step):
            high = min(low + step, len(rows))
            end = np.searchsorted(d, d[high - 1] + MAX_BITS, "right")
            near = np.bitwise_count(points[rows[low:high], None] ^ points[None, rows[low:end]]) <= MAX_BITS
            i, j = np.nonzero(near)
            i, j = rows[i + low], rows[j + low]
            keep = (i != j) & (block[i] != block[j]) if across else i != j
            _join_groups(label, i[keep], j[keep])
    return label


def _shard_links(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.drop_duplicates("node").reset_index(drop=True)
    label = link_points(shard["fingerprint"].to_numpy().view(np.uint64), shard["block"].to_numpy())
    node = shard["node"].to_numpy()
    apart = label != np.arange(len(label))
    return pd.DataFrame({"node": node[apart], "linked": node[label[apart]]})


def fingerprint_links(points: DataFrame) -> DataFrame:
    """Links ``(node, linked)`` that connect all points ``(fingerprint, node)``
    within three bits, one for each point and shard at most."""
    n = points.count()
    depth = max(0, math.ceil(math.log2(max(1, min(n / SHARD_POINTS, MAX_SHARDS)))))
    sample = points.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_SHARD << depth)
    sample = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = grow_tree(sample, depth, [])
    dealt = stored(points.select("node", "fingerprint", F.explode(shards_of(tree)("fingerprint")).alias("shard")), "simhash-shards")
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_POINTS).cast("int").alias("blocks"))
    # At most MAX_SHARDS rows.
    dealt = dealt.join(F.broadcast(blocks), "shard").withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    )
    pairs = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "shard", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
        "node", "fingerprint", "block",
    )
    return pairs.groupBy("shard", "one", "two").applyInPandas(_shard_links, "node long, linked long")


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for rows ``(doc_id, text)``;
    ``fingerprint`` is a signed 64-bit number."""
    shingled = with_shingles(docs.select("doc_id", text), text)
    prints = stored(shingled.select("doc_id", majority_bits("shingles").alias("fingerprint")), "simhash")
    points = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    points = stored(points, "simhash-points")
    links = stored(fingerprint_links(points), "simhash-links")
    # Each representative stands for a group that its members share.
    members = links.union(links.select("linked", "linked")).toDF("node", "group")
    components = connected_components(members, "node", "group")
    points = points.join(components, "node", "left").select(
        F.col("fingerprint").alias("point"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(points, F.col("fingerprint") == F.col("point"), "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    id.  Rows without an id cannot be told apart and stay."""
    first = near_duplicates(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.union(docs.where("doc_id is null")).select(docs.columns)
