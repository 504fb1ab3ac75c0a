from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estrella.llm import entropy_model as module
from estrella.llm.entropy_model import PLACES, Model, Vocabulary, text_likelihood
from tests.llm.odd_rows import documents


def tokens_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def plain_base(rows):
    """Base score, known tokens and training tokens by plain counting."""
    c = Counter(t for text, learned in rows if learned for t in tokens_of(text))
    n, v = sum(c.values()), len(c)
    return [(sum(math.log10((c[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens_of(text)), sum(c[t] > 0 for t in tokens_of(text)), n) for text, _ in rows]


def chains(rng, n):
    """Texts in which a word tells the next one most of the time."""
    vocabulary = [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(n):
        at, text = rng.randrange(40), []
        for _ in range(rng.randrange(60)):
            at = (at * 7 + 3) % 40 if rng.random() < 0.8 else rng.randrange(40)
            text.append(vocabulary[at])
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("common", [1 << 18, 25])
def test_held_out_texts_are_likelier_than_by_counts(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON", common)  # few common words: the other counts are joined
    texts = chains(random.Random(8), 900) + ["new words only", "", None]
    rows = [(i, t, i % 5 != 1) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in text_likelihood(spark.createDataFrame(rows, "doc_id long, text string, l boolean"), F.col("l")).collect()}
    for (i, text, learned), (base, known, n) in zip(rows, plain_base([r[1:] for r in rows])):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"], got[i]["held_out"]) == (len(tokens_of(text)), known, n, not learned)
        assert got[i]["base_score"] == pytest.approx(base)
    held_out = [r for r in got.values() if r["held_out"]]
    gain = sum(r["score"] - r["base_score"] for r in held_out) / sum(r["n_tokens"] for r in held_out)
    assert gain > (0.3 if common > 40 else 0.1)


def test_chances_of_all_words_sum_to_one():
    rng = np.random.default_rng(3)
    vocabulary = Vocabulary(np.arange(2000), rng.integers(1, 90, 2000), np.arange(2000) * (np.arange(2000) <= PLACES), 10**6, 3000)
    model = Model(vocabulary.shares())
    model.weights += rng.normal(0, 1, model.weights.shape).astype(np.float32)
    places = np.arange(PLACES + 1, dtype=np.int32)
    texts = np.stack([np.full_like(places, 7 << 10 | 5), places], axis=1).ravel()  # the same word before each
    logs = np.concatenate(list(model.batches(texts, np.arange(0, len(texts) + 1, 2), learn=False)))
    assert np.sum(10 ** logs[1::2]) == pytest.approx(1, abs=1e-4)
    others = vocabulary.tokens - vocabulary.count[vocabulary.place > 0].sum()
    unplaced = vocabulary.distinct - (vocabulary.place > 0).sum()
    assert vocabulary.rest == pytest.approx(others + 0.5 * unplaced + 0.5)


def test_odd_rows(spark):
    docs = documents(spark)
    rows = docs.select("doc_id", "text").collect()
    got = text_likelihood(docs, F.col("doc_id") % 5 != 1)
    expected = plain_base([(r["text"], r["doc_id"] is None or r["doc_id"] % 5 != 1) for r in rows])
    assert sorted(round(r["base_score"], 3) for r in got.collect()) == pytest.approx(sorted(round(b, 3) for b, _, _ in expected))
    assert text_likelihood(docs.limit(0), F.lit(True)).count() == 0
    assert text_likelihood(docs.where("doc_id = 5"), F.lit(False)).collect()[0]["train_tokens"] == 0
