"""Token counts by greedy longest match in linear time.

The vocabulary is a trie.  Every node also knows what to do when the next
character has no branch: how many tokens the text read so far gives up (its
popped tokens) and at which node matching goes on (the failure link).  Each
character is then read once, and the length in tokens is the sum of popped
counts; no token is ever built (the linear-time longest-match method of Song
et al., 2021).

The vocabulary is a byte-level one, in which a word starts with a mark for
the blank before it and every byte is a token of its own, so every text can
be counted.  Words are separated by blanks, tabs and line breaks.  Null and
empty texts have no tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.tables import words

VOCABULARY = "byte_bpe_50k.json"
REMEMBERED_WORDS = 1 << 18
"""Counts of words that a worker keeps before it starts afresh."""


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next free one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return {b: chr(b) if b in shown else chr(next(hidden)) for b in range(256)}


class LongestMatch:
    """The automaton over a vocabulary, for texts of the characters ``alphabet``.

    Each of these, and each character of a token, must be a token of its own."""

    def __init__(self, vocabulary, alphabet):
        missing = set(alphabet).union(*vocabulary) - set(vocabulary)
        if missing:
            raise ValueError(f"the vocabulary lacks the characters {sorted(missing)}")
        branch: list[dict[str, int]] = [{}]
        token = [False]
        for piece in vocabulary:
            node = 0
            for letter in piece:
                if letter not in branch[node]:
                    branch[node][letter] = len(branch)
                    branch.append({})
                    token.append(False)
                node = branch[node][letter]
            token[node] = True
        self.branch, self.link, self.popped = branch, [0] * len(branch), [0] * len(branch)
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, node in branch[parent].items():
                    below.append(node)
                    if token[node]:
                        self.popped[node] = 1
                        continue
                    count, at = self.popped[parent], self.link[parent]
                    while letter not in branch[at]:
                        count, at = count + self.popped[at], self.link[at]
                    self.popped[node], self.link[node] = count, branch[at][letter]
            level = below

    def count(self, text: str) -> int:
        branch, link, popped = self.branch, self.link, self.popped
        total = at = 0
        for letter in text:
            while letter not in branch[at]:
                total, at = total + popped[at], link[at]
            at = branch[at][letter]
        while at:
            total, at = total + popped[at], link[at]
        return total


@lru_cache(maxsize=2)
def _automaton(path: str) -> tuple[LongestMatch, dict[int, str], dict[str, int]]:
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    letters = byte_letters()
    return LongestMatch(vocabulary, letters.values()), letters, {}


def token_count(tokenizer_dir: str | None = None):
    """A column function: tokens in an array of words.

    ``tokenizer_dir`` defaults to the worker's ``TOKENIZER_DIR``."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        automaton, letters, known = _automaton(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        blank, totals = letters[0x20], []
        for text in texts:
            total = 0
            for word in text.as_py() or ():
                if (n := known.get(word)) is None:
                    if len(known) >= REMEMBERED_WORDS:
                        known.clear()
                    n = known[word] = automaton.count(blank + "".join(letters[b] for b in word.encode()))
                total += n
            totals.append(total)
        return pa.array(totals, pa.int64())

    return count


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", words(F.col("text")).alias("w")).select(
        "doc_id", F.size("w").cast("long").alias("n_words"), token_count()("w").alias("n_tokens")
    )
