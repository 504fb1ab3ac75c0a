from __future__ import annotations

import random

import numpy as np

from estrella.llm import syncmers
from estrella.llm.syncmers import BLOCK, INNER, K, SPAN, anchors, fingerprint, likeness


def test_anchors_are_the_closed_syncmers():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdé🦊 ", k=700))
    # The hash of an inner s-mer does not depend on where it stands.
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    value = {}
    for i in range(len(text) - INNER + 1):
        x = syncmers._doubled(
            syncmers._mixed(codes[i : i + INNER].astype(np.uint64) + syncmers._MIX[0]), INNER,
            lambda a, b, step: a * (syncmers._MIX[0] + np.uint64(2 * step)) + b,
        )
        value[i] = int(syncmers._mixed(x)[0])
    want = [i for i in range(len(text) - K + 1) if min(value[i + j] for j in range(SPAN)) in (value[i], value[i + SPAN - 1])]
    assert anchors(text)[0].tolist() == want


def test_shared_passages_share_anchors_wherever_they_stand():
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=BLOCK + 500))
    alone, moved = anchors(passage), anchors("xyz" * 11 + passage + "end")
    inside = (moved[0] >= 33) & (moved[0] <= 33 + len(passage) - K)
    assert (moved[0][inside] - 33).tolist() == alone[0].tolist() and (moved[1][inside] == alone[1]).all()


def test_different_short_texts_have_different_fingerprints():
    rng = random.Random(4)
    texts = {"".join(rng.choices("abcdefgh ", k=n)) for n in range(1, 2 * K) for _ in range(20)}
    prints = {anchors(text)[1].tobytes() for text in texts}
    assert b"" not in prints and len(prints) == len(texts)


def test_likeness(spark):
    rng = random.Random(3)
    text, other = ("".join(rng.choices("abcdefgh ", k=4000)) for _ in range(2))
    rows = [(text, text), (text, text[:2000] + other[:2000]), (text, other), ("", None), ("", "a"), ("ab", "ab"), ("ab", "ba")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint("a"), fingerprint("b"))).collect()]
    assert got[0] == got[3] == got[5] == 1 and got[2] == got[4] == got[6] == 0
    assert 0.4 < got[1] < 0.6
