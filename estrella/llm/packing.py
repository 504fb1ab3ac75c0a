"""Pack tokenised documents into fixed-length sequences with little waste.

Pieces of equal length are interchangeable, so the plan needs only a
histogram of lengths.  A configuration is a set of lengths that fits one
sequence; the linear program asks how often to use each configuration so that
full ones cover as much of the histogram as they can.  It is solved by
multiplicative weights: every length has a price that falls as it gets
covered, a knapsack dynamic program finds the best-paid configurations, and
their shares are added.  The solution is rounded down to whole sequences and
the pieces left over are packed best fit, longest first.

The histogram has one entry per length and is all that reaches the driver.
Pieces are numbered within their length by the task that writes them, so that a
length shared by a third of all documents is numbered by many tasks, and find
their place from their number alone: no sequence is gathered anywhere, and the
pieces with their token ids are not moved.

Null texts are empty; an empty document is its end token.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.tables import stored

CAPACITY = 1024
END = 2
"""Token id after every document."""
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
LONG_GAP = re.compile(r"\s{10000}")
"""Blanks in a row that the quick splitter, which looks back over them, cannot take."""
VOCABULARY = "byte_bpe_50k.json"
ROUNDS = 300
"""Price updates of the linear program, at most."""
RATE = 1.0
"""How fast the price of a length falls as it gets covered."""
PORTION = 0.5
"""Part of a length's pieces that one configuration may use in one round."""
LEAST_USES = (1, 2, 3, 5, 8, 20, 50, 200)
"""Roundings to try: whole uses from which on a configuration is kept."""


@lru_cache(maxsize=2)
def encoding(path: str):
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def slow_encoding(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def token_ids(text: str, folder: str) -> np.ndarray:
    """The ids of a text, by the quick splitter where it can take the text."""
    if LONG_GAP.search(text):
        return np.array(slow_encoding(os.path.join(folder, VOCABULARY)).encode(text, add_special_tokens=False).ids)
    return encoding(os.path.join(folder, RANKS)).encode_to_numpy(text, allowed_special="all")


def cut(n: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and length of the pieces of ``n`` tokens; only the first may be short."""
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(tokenizer_dir: str | None = None, capacity: int = CAPACITY, keep_ids: bool = False):
    """A column function: the pieces of a text as structs of start, length,
    checksum of the ids and, if asked for, the ids.

    ``tokenizer_dir`` defaults to the worker's ``TOKENIZER_DIR``."""
    ids = ",ids:array<int>" if keep_ids else ""

    @F.arrow_udf(f"array<struct<start:bigint,length:bigint,ids_crc32:bigint{ids}>>")
    def pieces(text: pa.Array) -> pa.Array:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        rows = []
        for one in text:
            tokens = np.append(token_ids(one.as_py() or "", folder), END).astype("<u4")
            rows.append([
                {"start": a, "length": n, "ids_crc32": zlib.crc32(tokens[a : a + n].tobytes())}
                | ({"ids": tokens[a : a + n].astype(np.int32)} if keep_ids else {})
                for a, n in cut(len(tokens), capacity)
            ])
        kind = [("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct(kind + [("ids", pa.list_(pa.int32()))] * keep_ids)))

    return pieces


def _best_paid(price: np.ndarray, capacity: int) -> np.ndarray:
    """For every room, the length to put in first; 0 if nothing pays.

    Unbounded knapsack: ``worth[room] = max(price[n] + worth[room - n])``."""
    worth, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = price[1 : room + 1] + worth[room - 1 :: -1]
        best = int(np.argmax(value))
        if value[best] > 0:
            worth[room], first[room] = value[best], best + 1
    return first


def configurations(counts: np.ndarray, capacity: int) -> Counter:
    """Fractional numbers of full configurations that use no length more often
    than ``counts`` (indexed by length) has it.  Keys are tuples of
    ``(length, times)``."""
    left, use = counts.astype(float), Counter()
    size = np.arange(capacity + 1) / capacity
    for _ in range(ROUNDS):
        covered = 1 - np.divide(left, counts, out=np.zeros(capacity + 1), where=counts > 0)
        # More than in proportion to size: long pieces are harder to place.
        price = np.where(left > 0.5, size**1.3 * np.exp(-RATE * covered), 0)
        first = _best_paid(price, capacity)
        added = 0.0
        for length in np.flatnonzero(left > 0.5)[::-1].tolist():
            content, room = Counter([length]), capacity - length
            while first[room]:
                content[int(first[room])] += 1
                room -= int(first[room])
            share = min(min(left[n], max(1, PORTION * counts[n])) / times for n, times in content.items())
            if share > 0.5 and not room:
                for n, times in content.items():
                    left[n] -= share * times
                use[tuple(sorted(content.items()))] += share
                added += share
        if not added:
            break
    return use


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Contents and numbers of sequences for ``counts``, longest pieces first,
    each into the fullest sequence that takes it."""
    gaps: dict[int, list] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            content, number = gaps[gap].pop() if gap < capacity else ({}, left)
            times = min(gap // length, left)
            used = min(number, left // times)
            if gap < capacity and number > used:
                gaps[gap].append((content, number - used))
            gaps[gap - times * length].append((content | {length: times}, used))
            left -= used * times
    return [group for groups in gaps.values() for group in groups]


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Contents (length to times) and numbers of the sequences that hold
    exactly the pieces in ``counts``, indexed by length."""
    shares, best = configurations(counts.astype(np.int64), capacity).most_common(), None
    # Configurations used a few times only may be worth less than a free hand with their pieces.
    for least in LEAST_USES:
        left, plan = counts.astype(np.int64).copy(), []
        for content, share in shares:
            number = min(int(share + 1e-6), *(int(left[n]) // times for n, times in content))
            if number >= least or number and not plan:
                plan.append((dict(content), number))
                for n, times in content:
                    left[n] -= number * times
        plan += best_fit(left, capacity)
        if best is None or sum(n for _, n in plan) < sum(n for _, n in best):
            best = plan
    return best


def places(plan: list[tuple[dict[int, int], int]]):
    """A column function: sequence and offset of the piece with a given length
    and number (from 0) among the pieces of that length."""
    used, sequence, slots = Counter(), 0, []
    for content, number in plan:
        offset = 0
        for length, times in content.items():
            slots.append((length, used[length], times, sequence, offset))
            used[length] += number * times
            offset += length * times
        sequence += number
    lengths, starts, times, sequences, offsets = np.array(sorted(slots) or [(0,) * 5], np.int64).T
    key = (lengths << 48) + starts

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        length, number = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (length, number))
        at = np.searchsorted(key, (length << 48) + number, "right") - 1
        row, turn = np.divmod(number - starts[at], times[at])
        return pa.StructArray.from_arrays(
            [pa.array(sequences[at] + row), pa.array(offsets[at] + turn * length)], ["sequence_id", "offset"]
        )

    return place


def turns(capacity: int):
    """A column function: how many earlier rows of the same task have the same length."""

    @F.arrow_udf("bigint")
    def turn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.to_numpy(zero_copy_only=False).astype(np.int64)
            order, times = np.argsort(length, kind="stable"), np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = np.arange(len(length)) - (np.cumsum(times) - times)[length[order]]
            yield pa.array(number + seen[length])
            seen += times

    return turn.asNondeterministic()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``length`` (1 to ``capacity``)."""
    rows = stored(pieces.withColumn("turn", turns(capacity)("length")).withColumn("part", F.spark_partition_id()), "pieces")
    sizes = stored(rows.groupBy("length", "part").count(), "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("count")).collect():  # a row per length
        counts[length] = n
    upward = Window.partitionBy("length").orderBy("part")
    before = stored(sizes.select("length", "part", (F.sum("count").over(upward) - F.col("count")).alias("before")), "piece-numbers")
    place = places(plan_sequences(counts, capacity))
    placed = rows.join(before, ["length", "part"]).withColumn("place", place("length", F.col("turn") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed(docs: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in sequences, and with
    their token ids if asked for.

    Without ids the rows are short and are first put in the order of documents,
    so that places do not depend on how the input is split."""
    pieces = docs.select("doc_id", F.posexplode(token_pieces(tokenizer_dir, keep_ids=keep_ids)("text")).alias("piece", "p"))
    pieces = pieces.select("doc_id", "piece", "p.*")
    if not keep_ids:
        order = ["doc_id", "piece"]
        pieces = stored(pieces, "document-pieces").repartitionByRange(*order).sortWithinPartitions(*order)
    return pack(pieces)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return packed(spark.read.parquet(f"{sf_dir}/documents.parquet"))
