from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from estrella.llm import simhash
from estrella.llm.simhash import fingerprint_links, keep_one_of_each, link_points, near_duplicates
from estrella.operators.graph import connected_components
from tests.llm.odd_rows import documents


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points):
    """Smallest reachable index by links of at most three bits."""
    group = list(range(len(points)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(points):
            for j, b in enumerate(points[:i]):
                if bin(a ^ b).count("1") <= 3 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_documents_match_brute_force(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([1, 2, 3, 80, 300]))] for _ in range(60)]
    texts = [" ".join(b) for b in base] + [" ".join([*b[:-1], "Changed"]) for b in base] + [" ".join(b).upper() for b in base[:9]] + [None, "", " \n"]
    rng.shuffle(texts)
    got = {r[0]: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] & (2**64 - 1) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(prints)


def clustered(rng, n):
    """Random points, some with neighbours at one to five bits, and a dense group."""
    points = rng.integers(0, 2**63, n, dtype=np.uint64)
    near = points[: n // 3].copy()
    for i in range(len(near)):
        for bit in rng.integers(0, 64, rng.integers(1, 6)):
            near[i] ^= np.uint64(1) << np.uint64(bit)
    dense = points[0] ^ (np.uint64(1) << rng.integers(0, 64, n // 3, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, n // 3, dtype=np.uint64))
    return rng.permutation(np.unique(np.concatenate([points, near, dense])))


def all_links(points):
    label = np.arange(len(points))
    simhash._join_groups(label, *np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 3))
    return label


def test_points_are_linked_whole_through_the_tree(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_POINTS", 50)
    points = clustered(np.random.default_rng(6), 1500)
    assert (link_points(points, np.zeros(len(points), int)) == all_links(points)).all()


def test_shards_and_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_POINTS", 200)
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 150)
    points = clustered(np.random.default_rng(7), 1200)
    rows = spark.createDataFrame([(int(p), i) for i, p in enumerate(points.view(np.int64))], "fingerprint long, node long")
    links = fingerprint_links(rows)
    members = links.union(links.select("linked", "linked")).toDF("node", "group")
    found = dict(connected_components(members, "node", "group").collect())
    assert [found.get(i, i) for i in range(len(points))] == all_links(points).tolist()


def test_odd_rows(spark):
    docs = documents(spark)
    kept = keep_one_of_each(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(None) == 2 and 5 in ids and 103 not in ids and 100 in ids and 101 not in ids and 102 not in ids
    assert keep_one_of_each(docs.limit(0)).count() == 0
