"""Text fingerprints from closed syncmers.

A k-mer of characters is a closed syncmer if the smallest of its inner
s-mers (by hash) is its first or its last.  The choice depends on the k-mer
alone, not on what surrounds it, so two texts that share a passage choose the
same anchors inside it, wherever it stands.  The gap between two anchors is
bounded, which keeps every passage represented.

The fingerprint is the sequence of anchor hashes in text order, eight
hexadecimal digits each, about one anchor in sixteen characters.  Equal texts
have equal fingerprints.  A text too short to hold a closed syncmer has one
anchor, its own hash; null and empty texts have an empty fingerprint.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

INNER = 8
"""Characters of an inner s-mer; a power of two."""
SPAN = 32
"""Inner s-mers in a k-mer; a power of two."""
K = SPAN + INNER - 1
BLOCK = 1 << 16
"""Characters hashed at a time, so that work arrays stay in the cache."""

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[1]
    x = (x ^ (x >> np.uint64(27))) * _MIX[2]
    return x ^ (x >> np.uint64(31))


def _doubled(x: np.ndarray, width: int, join) -> np.ndarray:
    """Combine every ``width`` neighbours by joining ever longer pairs."""
    step = 1
    while step < width:
        x = join(x[:-step], x[step:], step)
        step *= 2
    return x


def _anchors(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of at least K characters."""
    inner = _doubled(
        _mixed(codes.astype(np.uint64) + _MIX[0]), INNER,
        lambda a, b, step: a * (_MIX[0] + np.uint64(2 * step)) + b,
    )
    inner = _mixed(inner)
    least = _doubled(inner, SPAN, lambda a, b, _: np.minimum(a, b))
    first, last = inner[: len(least)], inner[SPAN - 1 :]
    at = np.flatnonzero((first == least) | (last == least))
    value = np.zeros(len(at), np.uint64)
    for offset in (*range(0, SPAN - 1, INNER), SPAN - 1):  # inner s-mers that cover the k-mer
        value = value * _MIX[1] + inner[at + offset]
    return at, (_mixed(value) >> np.uint64(32)).astype(np.uint32)


def _whole(codes: np.ndarray) -> np.ndarray:
    """The hash of all characters together."""
    own = len(codes)
    for code in codes.tolist():
        own = (own * int(_MIX[0]) + code + 1) & 0xFFFFFFFFFFFFFFFF
    return (_mixed(np.array([own], np.uint64)) >> np.uint64(32)).astype(np.uint32)


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and 32-bit hashes of a text's closed syncmers, in order."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.int64), np.empty(0, np.uint32)
    found = []
    for start in range(0, len(codes) - K + 1, BLOCK):
        at, value = _anchors(codes[start : start + BLOCK + K - 1])
        found.append((at + start, value))
    if not any(len(at) for at, _ in found):
        return np.zeros(1, np.int64), _whole(codes)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


@F.arrow_udf(T.StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The anchor hashes of each text in order, as hexadecimal digits."""
    return pa.array([anchors(t.as_py() or "")[1].astype(">u4").tobytes().hex() for t in text], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Share of anchors that two fingerprints have in common, from 0 to 1.

    Repeated anchors count as often as both have them.  Two empty
    fingerprints are alike, an empty one is unlike any other.
    """
    return pa.array([_alike(a.as_py() or "", b.as_py() or "") for a, b in zip(one, other)], pa.float64())


def _alike(one: str, other: str) -> float:
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4").astype(np.uint32) for x in (one, other))
    if not len(a) or not len(b):
        return 0.0
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(n[i], m[j]).sum() / (len(a) + len(b)))
