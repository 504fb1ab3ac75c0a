from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from estrella.llm.packing import best_fit, pack, packed, plan_sequences
from tests.llm.odd_rows import documents


def sequences_are_gapless(rows):
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in inside.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    return len(inside)


def test_plan_holds_every_piece_with_little_waste():
    rng = np.random.default_rng(9)
    for lengths in (rng.integers(1, 1025, 20_000), np.clip(rng.lognormal(5.5, 0.9, 20_000), 1, 1024).astype(int), np.array([600] * 7), np.array([], int)):
        counts = np.bincount(lengths, minlength=1025)
        plan = plan_sequences(counts)
        held = np.zeros(1025, int)
        for content, number in plan:
            assert sum(n * times for n, times in content.items()) <= 1024
            for n, times in content.items():
                held[n] += times * number
        assert (held == counts).all()
        used = sum(number for _, number in plan)
        assert used <= sum(number for _, number in best_fit(counts, 1024))
        assert used <= 1.01 * fewest(lengths) + 1


def fewest(lengths, capacity=1024):
    """A lower bound: pieces over half the capacity need a sequence each, and
    their gaps take only so much of the rest."""
    best = -(-int(lengths.sum()) // capacity)
    for k in range(capacity // 2 + 1):
        alone, large = lengths > capacity - k, (lengths <= capacity - k) & (lengths > capacity / 2)
        rest = lengths[(lengths <= capacity / 2) & (lengths >= k)].sum() - (large.sum() * capacity - lengths[large].sum())
        best = max(best, int(alone.sum() + large.sum() + max(0, -(-rest // capacity))))
    return best


def test_a_shared_length_is_numbered_in_blocks(spark):
    pieces = spark.range(40_000).selectExpr("id as doc_id", "0 as piece", "if(id % 3 = 0, 300, 1 + id % 900) as length")
    rows = pack(pieces).collect()
    assert len(rows) == 40_000
    # A third of one length leaves gaps that few others fill.
    assert sequences_are_gapless(rows) <= 1.025 * fewest(np.array([r["length"] for r in rows]))


def test_pieces_are_placed_without_moving_them(spark):
    pieces = spark.range(0, 9_000, 1, 5).selectExpr("id as doc_id", "0 as piece", "1 + id % 700 as length", "array(id) as ids")
    rows = pack(pieces)
    assert sequences_are_gapless(rows.collect()) and rows.count() == 9_000
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark)
    # Made-up texts with characters that split patterns treat differently.
    tricky = ["<|endoftext|> a", "it's  \u0085 x y  z", "a\r\n\r\n b　​", "١٢٣ Ⅷ ½", "\x1c\x1d᠎ end ", "é́'S"]
    docs = docs.unionByName(spark.createDataFrame([(200 + i, t) for i, t in enumerate(tricky)], "doc_id long, text string"), allowMissingColumns=True)
    gaps = [" " * 1_000_000, "a" + "\t" * 300_000 + "b", " \n" * 100_000]
    docs = docs.unionByName(spark.createDataFrame([(300 + i, t) for i, t in enumerate(gaps)], "doc_id long, text string"), allowMissingColumns=True)
    want = defaultdict(int)
    for doc_id, text in docs.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) if len(ids) <= 1024 else len(ids) % 1024 or 1024
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start : start + 1024] if piece else ids[:first]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    rows = packed(docs).collect()
    got = defaultdict(int)
    for r in rows:
        got[r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]] += 1
    assert got == want
    sequences_are_gapless(rows)
    assert packed(docs.limit(0)).count() == 0


def test_places_do_not_depend_on_how_documents_are_split(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', cast(id % 40 as int)) as text")
    one, two = (sorted(map(tuple, packed(docs.repartition(n)).collect())) for n in (1, 7))
    assert one == two
