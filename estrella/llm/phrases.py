"""Phrases of two to four words that occur together more often than apart.

The texts become occurrence relations that are extended by set operations
(the SETM scheme of relational mining).  A relation is stored as one array for
each document: the entry at a position names the phrase that starts there, or
is zero where a piece ends or no frequent phrase starts.  Arrays are thus
sorted by piece and position, and merging a relation with itself at adjacent
positions gives the phrases one word longer.  These are counted, and only the
frequent ones stay before the next length.

Which phrases are frequent is told by a bitmap of bounded size, so it can go to
every task however many there are.  Two phrases may share a bit; the rare ones
that slip through are left out by their exact counts.

Pieces end at punctuation and line breaks.  All counts are kept for each
language; rows without one belong to ``und``.  Null and empty texts have no
words, and repeated rows count again.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.tables import stored

LONGEST = 4
LEAST = 30
"""Occurrences that a phrase needs."""
COVERED = 80
"""Per cent of a phrase's occurrences that lie in a longer one, from which on it is left out."""
REPORTED = 2000
"""Phrases reported for each language."""
SCALE = 1_000_000
CHUNK = 1 << 18
"""Positions that are worked on at once."""
BITS = 27
"""The bitmap of frequent phrases has two to this power bits at most."""
BITS_PER_PHRASE = 16
SPREAD = 64
"""Parts of a language that are ranked apart before the last ranking."""

BREAK = "."
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENDS = ",;:!?\n\x0b\x0c\r"


def marked_words(text: Column) -> Column:
    """The words of a text in order, with ``BREAK`` between pieces."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER + _ENDS + "\t", _UPPER.lower() + BREAK * len(_ENDS) + " ")
    return F.array_remove(F.split(F.replace(plain, F.lit(BREAK), F.lit(f" {BREAK} ")), " "), "")


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The number of the phrase made of two that overlap; zero if either is."""
    mixed = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) + right.view(np.uint64)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.where((left != 0) & (right != 0), mixed.view(np.int64), 0)


def frequent_bits(numbers: DataFrame) -> np.ndarray:
    """The bitmap of the phrases in column ``number`` of a stored table."""
    bits = min(max(15, (BITS_PER_PHRASE * numbers.count()).bit_length()), BITS)
    slot = F.col("number").bitwiseAND((1 << bits) - 1) + 1
    blocks = numbers.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for block, bits in blocks.collect():  # at most 16 MB
        bitmap[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _is_frequent(numbers: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slot = numbers & (8 * len(bitmap) - 1)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, and where each row starts, with the end last."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def _adjacent(relation: pa.Array, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The frequent phrases by position, those one position later in the same
    document, the phrases that both make, and where each document starts."""
    numbers, starts = _flat(relation)
    numbers, found = numbers.copy(), np.zeros(len(numbers), np.int64)
    pieces = [slice(low, low + CHUNK) for low in range(0, len(numbers), CHUNK)]
    for some in pieces:
        numbers[some] *= _is_frequent(numbers[some], bitmap)
    after = np.concatenate([numbers[1:], np.zeros(min(1, len(numbers)), np.int64)])
    after[starts[1:][np.diff(starts) > 0] - 1] = 0
    for some in pieces:
        found[some] = joined(numbers[some], after[some])
    return numbers, after, found, starts


def longer_phrases(bitmap: np.ndarray):
    """A column function: numbers of the phrases one word longer, all occurrences."""

    @F.arrow_udf("array<bigint>")
    def longer(relation: pa.Array) -> pa.Array:
        _, _, found, starts = _adjacent(relation, bitmap)
        at = np.flatnonzero(found)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, starts), pa.int32()), pa.array(found[at]))

    return longer


def extended_relation(bitmap: np.ndarray, frequent: np.ndarray):
    """A column function: the relation of the phrases one word longer, frequent
    ones only, and of which two shorter phrases each is made (told once a batch)."""

    @F.arrow_udf("struct<relation:array<bigint>,made:array<struct<number:bigint,first:bigint,second:bigint>>>")
    def extended(relation: pa.Array) -> pa.Array:
        numbers, after, found, starts = _adjacent(relation, bitmap)
        at = np.flatnonzero(found)
        found[at] *= _is_frequent(found[at], frequent)
        at = at[found[at] != 0]
        at = np.sort(at[np.unique(found[at], return_index=True)[1]])
        made = pa.StructArray.from_arrays([pa.array(x[at], pa.int64()) for x in (found, numbers, after)], ["number", "first", "second"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found, pa.int64())),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(at, starts), pa.int32()), made)],
            ["relation", "made"],
        )

    return extended


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Exact counts ``(lang, phrase, size, a)`` of all words and phrases with at
    least ``least`` occurrences, and ``(lang, n)``, the words of each language."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), marked_words(F.col("text")).alias("words"))
    number = F.transform("words", lambda w: F.when(w != BREAK, F.xxhash64("lang", w)).otherwise(0))
    texts = stored(texts.withColumn("relation", number), "phrase-words")
    words = texts.select("lang", F.explode("words").alias("phrase")).where(F.col("phrase") != BREAK)
    words = stored(words.groupBy("lang", "phrase").agg(F.count("*").alias("a")), "phrase-vocabulary")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"))
    known = words.where(F.col("a") >= least).select(
        F.xxhash64("lang", "phrase").alias("number"), "lang", "phrase", F.col("phrase").alias("last"), F.lit(1).alias("size"), "a"
    )
    counted = [known]
    relation = texts.select("relation")
    bitmap = frequent_bits(known)
    for size in range(2, longest + 1):
        found = relation.select(F.explode(longer_phrases(bitmap)("relation")).alias("number"))
        found = stored(found.groupBy("number").agg(F.count("*").alias("a")).where(F.col("a") >= least), "phrase-counts")
        frequent = frequent_bits(found)
        longer = relation.select(extended_relation(bitmap, frequent)("relation").alias("x")).select("x.*")
        relation, bitmap = stored(longer, "phrase-relation"), frequent
        made = relation.select(F.inline("made")).groupBy("number").agg(F.min(F.struct("first", "second")).alias("of"))
        first = known.select(F.col("number").alias("first"), "lang", F.col("phrase").alias("start"))
        second = known.select(F.col("number").alias("second"), "last")
        known = found.join(made, "number").select("number", "a", "of.*").join(first, "first").join(second, "second").select(
            "number", "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", F.lit(size).alias("size"), "a"
        )
        known = stored(known, "phrases")
        counted.append(known)
    return reduce(DataFrame.union, counted).select("lang", "phrase", "size", "a"), totals


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two or more words with the score of their weakest cut: how
    often the whole occurs against its parts, ``l`` and ``r``."""
    whole = counts.where("size > 1").withColumn("w", F.split("phrase", " "))
    cuts = whole.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("start"),
        F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("rest"),
    )
    for part, times in (("start", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(times)), ["lang", part])
    # Decimals, as the products can pass 64 bits.
    score = F.expr(f"(cast({2 * SCALE} as decimal(18,0)) * cast(a as decimal(18,0))) div (cast(l as decimal(18,0)) + r)")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def covered_phrases(counts: DataFrame, covered: int = COVERED) -> DataFrame:
    """Phrases that mostly occur inside one longer phrase."""
    whole = counts.where("size > 2").withColumn("w", F.split("phrase", " "))
    size = F.col("size")
    spans = whole.select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "lang", "a", "w", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start")
    )
    inside = spans.select("lang", F.array_join(F.slice("w", F.col("start"), F.col("length")), " ").alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    times = counts.where("size > 1").select("lang", "phrase", "a").join(inside, ["lang", "phrase"])
    return times.where(F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * covered).select("lang", "phrase")


def collocations(docs: DataFrame, reported: int = REPORTED, least: int = LEAST) -> DataFrame:
    """The best phrases of each language in rows ``(text, lang)``."""
    counts, totals = phrase_counts(docs, least)
    kept = scored(counts).join(covered_phrases(counts), ["lang", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    for groups in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*best))).where(F.col("rank") <= reported)
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
