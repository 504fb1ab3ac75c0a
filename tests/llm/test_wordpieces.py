from __future__ import annotations

import json
import os
import random

import pytest

from estrella.llm.tables import words
from estrella.llm.wordpieces import VOCABULARY, LongestMatch, byte_letters, token_count
from tests.llm.odd_rows import documents


def longest_match(vocabulary, text):
    n = at = 0
    while at < len(text):
        at += next(size for size in range(len(text) - at, 0, -1) if text[at : at + size] in vocabulary)
        n += 1
    return n


def test_automaton_counts_like_longest_match():
    rng = random.Random(4)
    for _ in range(200):
        vocabulary = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(12)} | set("abc")
        automaton = LongestMatch(vocabulary, "abc")
        for _ in range(20):
            text = "".join(rng.choices("abc", k=rng.randint(0, 15)))
            assert automaton.count(text) == longest_match(vocabulary, text)


@pytest.mark.parametrize("vocabulary", [{"a", "b"}, {"a", "b", "c", "ad"}])
def test_vocabulary_without_a_character_is_an_error(vocabulary):
    with pytest.raises(ValueError, match="lacks"):
        LongestMatch(vocabulary, "abc")


def test_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    assert set(letters.values()) <= set(vocabulary)
    docs = documents(spark).where("doc_id < 106 or doc_id is null")
    for text, n in docs.select("text", token_count()(words(docs.text))).collect():
        assert n == sum(longest_match(vocabulary, "".join(letters[b] for b in (" " + w).encode())) for w in (text or "").split())
