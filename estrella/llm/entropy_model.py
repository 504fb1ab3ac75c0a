"""Text likelihood by a hashed maximum-entropy model.

The model predicts each word from the word before it, the two words before it,
and the word before the last (a skip feature).  Features are hashed to rows of
weights.  The softmax is factored: one over classes, and one over the words of
the class.  The most frequent words each have a place in a class; all others
share the first class, within which a word's share follows its count.  So the
probabilities of all words, unseen ones included, sum to one.

Training runs over all training texts once, in a few rounds.  In a round every
task makes gradient steps over its own texts, then the changes of all tasks are
averaged row by row, weighted by how much each task learned there.  Weights have
a fixed size, so the model can go to every task; word counts have none and stay
distributed.  Counts of the commonest words travel with the tasks, the others
are joined.

Letters A to Z count as lower case, and every text ends with an end token.  Null
texts are empty.  Rows without an id are learned from, and repeated rows are
scored each.  Without training texts every word is as unlikely as an unseen one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.tables import stored, words

CLASSES, MEMBERS = 32, 32
PLACES = (CLASSES - 1) * MEMBERS
ID_BITS = 10
SLOT_BITS = 16
"""Rows of weights for each of the two levels, as a power of two."""
ROUNDS = 3
STEP, FIRST_SQUARE = 0.5, 0.1
BATCH = 1 << 14
TOKENS_PER_TASK = 8_000_000
"""Training tokens for which it is worth to send the weights of one more task."""
TASKS = (4, 1000)
"""Least and most tasks that train at the same time."""
PART_ROWS = 1 << 10
COMMON = 1 << 17
"""Words whose counts travel with the tasks, at most."""
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_numbers(text: Column) -> Column:
    """A 64-bit number for every word in order, and that of the end token."""
    lower = words(F.translate(text, _UPPER, _UPPER.lower()))
    return F.transform(F.concat(lower, F.array(F.lit(""))), lambda w: F.xxhash64(w))


@dataclass
class Vocabulary:
    """Training counts of the commonest words.  ``place`` is a word's number in
    the model; 0 is shared by the words that have none of their own."""

    number: np.ndarray  # sorted
    count: np.ndarray
    place: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From stored rows ``(number, c)``."""
        tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
        common = counts.orderBy(F.desc("c"), "number").limit(COMMON).toPandas()
        place = np.arange(1, len(common) + 1)
        place[place > PLACES] = 0
        order = np.argsort(common["number"].to_numpy())
        return cls(common["number"].to_numpy()[order], common["c"].to_numpy()[order], place[order], tokens, distinct)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and place of each word; a count of 0 if it is not among the commonest."""
        count, place = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int32)
        for low in range(0, len(numbers) if len(self.number) else 0, BATCH):
            some = slice(low, low + BATCH)
            at = np.minimum(np.searchsorted(self.number, numbers[some]), len(self.number) - 1)
            known = self.number[at] == numbers[some]
            count[some], place[some] = self.count[at] * known, self.place[at] * known
        return count, place

    def shares(self) -> np.ndarray:
        """The share of every place in the training tokens, smoothed by half a token a word."""
        own = self.place > 0
        weight = np.zeros(PLACES + 1)
        weight[self.place[own]] = self.count[own] + 0.5
        weight[0] = self.rest
        return weight / weight.sum()

    @property
    def rest(self) -> float:
        """Smoothed tokens of all words without a place of their own, one unseen word included."""
        own = self.place > 0
        return float(self.tokens + 0.5 * (self.distinct + 1) - (self.count[own] + 0.5).sum())


def encoded(vocabulary: Vocabulary):
    """A column function over word numbers.  ``tokens`` holds each word's place
    and some bits of its number; ``rare`` the words whose counts must be joined;
    the others are summed up: how many, how many without a place, and the
    logarithms of their smoothed counts, all and without a place."""
    kind = pa.struct([("tokens", pa.list_(pa.int32())), ("rare", pa.list_(pa.int64())), ("known", pa.int64()),
                      ("unplaced", pa.int64()), ("log_all", pa.float64()), ("log_unplaced", pa.float64())])

    @F.arrow_udf("struct<tokens:array<int>,rare:array<bigint>,known:bigint,unplaced:bigint,log_all:double,log_unplaced:double>")
    def encode(numbers: pa.Array) -> pa.Array:
        starts = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy(zero_copy_only=False))])
        flat = numbers.flatten().to_numpy(zero_copy_only=False)
        count, place = vocabulary.find(flat)
        tokens = (flat.view(np.uint64) >> np.uint64(34 + ID_BITS)).astype(np.int32) << ID_BITS | place
        logs = np.log10(count + 0.5)
        logs[count == 0] = 0
        rare = np.flatnonzero(count == 0)

        def total(values):
            return pa.array(np.add.reduceat(values, starts[:-1]) if len(starts) > 1 else values[:0])

        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens)),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, starts), pa.int32()), pa.array(flat[rare])),
             total((count > 0).astype(np.int64)), total((place == 0).astype(np.int64)), total(logs), total(np.where(place == 0, logs, 0.0))],
            fields=list(kind),
        )

    return encode


def contexts(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The three hashed features of each position, from the words before it."""
    word = (tokens.view(np.uint32) >> np.uint32(ID_BITS)) + np.uint32(2)
    one, two = np.ones_like(word), np.ones_like(word)  # 1 stands for what is before a text
    one[1:], two[2:] = word[:-1], word[:-2]
    begins = starts[:-1][np.diff(starts) > 0]
    one[begins] = two[begins] = 1
    second = begins + 1
    two[second[second < len(two)]] = 1
    one, two = one * np.uint32(0x9E3779B1), two * np.uint32(0x85EBCA77)
    both = (one ^ (two >> np.uint32(15))) + two
    return np.stack([x ^ (x >> np.uint32(13)) for x in (one * np.uint32(0xC2B2AE3D), both * np.uint32(0x27D4EB2F), two * np.uint32(0x165667B1))])


def _slots(features: np.ndarray) -> np.ndarray:
    return (features * np.uint32(0x9E3779B1) >> np.uint32(32 - SLOT_BITS)).astype(np.uint16)


def _softmax(weights: np.ndarray, slots: np.ndarray, bias: np.ndarray) -> np.ndarray:
    total = weights.take(slots[0], 0)
    for row in slots[1:]:
        total += weights.take(row, 0)
    np.exp(np.clip(total, -30, 30, out=total), out=total)
    total *= bias
    total /= (total @ np.ones(total.shape[1], np.float32))[:, None]
    return total


def _descend(weights: np.ndarray, squares: np.ndarray, slots: np.ndarray, slope: np.ndarray) -> None:
    """One Adagrad step on the rows of weights that were used, in place."""
    flat = slots.ravel()
    order = np.argsort(flat, kind="stable")
    used = flat[order]
    first = np.flatnonzero(np.concatenate([[True], used[1:] != used[:-1]]))
    total = np.add.reduceat(slope.take(order % len(slope), 0), first, axis=0)
    rows = used[first]
    squares[rows] += np.einsum("ij,ij->i", total, total) / 4
    weights[rows] -= STEP / np.sqrt(squares[rows])[:, None] * total


class Model:
    """Weights of both levels, and the squared slopes that each row has seen."""

    def __init__(self, shares: np.ndarray):
        members = shares[1:].reshape(MEMBERS, CLASSES - 1).T.astype(np.float32)
        self.classes = np.concatenate([shares[:1], members.sum(1)]).astype(np.float32)
        self.members = members / np.maximum(members.sum(1), 1e-30)[:, None]
        self.weights = np.zeros((2, 1 << SLOT_BITS, CLASSES), np.float32)
        self.squares = np.full((2, 1 << SLOT_BITS), FIRST_SQUARE, np.float32)

    def parts(self) -> tuple[np.ndarray, np.ndarray]:
        """Squares and weights in parts of ``PART_ROWS`` rows, as views."""
        return self.squares.reshape(-1, PART_ROWS), self.weights.reshape(-1, PART_ROWS, CLASSES)

    def batches(self, tokens: np.ndarray, starts: np.ndarray, learn: bool) -> Iterator[np.ndarray]:
        """Log10 probabilities of the words' places, some positions at a time."""
        features = contexts(tokens, starts)
        place = tokens & ((1 << ID_BITS) - 1)
        for low in range(0, len(tokens), BATCH):
            x, y = features[:, low : low + BATCH], place[low : low + BATCH]
            placed = np.flatnonzero(y)  # the others are alone in their class
            member, group = np.divmod(y[placed] - 1, CLASSES - 1)
            classes = np.zeros(len(y), np.int64)
            classes[placed] = group + 1
            inner = x[:, placed] ^ (group.astype(np.uint32) + np.uint32(1)) * np.uint32(0x85EBCA77)
            logs = np.zeros(len(y))
            for level, (rows, used, answer, bias) in enumerate(
                ((np.arange(len(y)), x, classes, self.classes), (placed, inner, member, self.members[group]))
            ):
                if not len(rows):
                    continue
                slots, every = _slots(used), np.arange(len(rows))
                chance = _softmax(self.weights[level], slots, bias)
                logs[rows] += np.log10(np.maximum(chance[every, answer], 1e-30))
                if learn:
                    chance[every, answer] -= 1
                    _descend(self.weights[level], self.squares[level], slots, chance)
            yield logs


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    return column.flatten().to_numpy(zero_copy_only=False), starts


def train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Learn from stored rows ``(slice, tokens)``, one slice a round."""
    model = Model(vocabulary.shares())
    tasks = min(max(TASKS[0], vocabulary.tokens // (ROUNDS * TOKENS_PER_TASK)), TASKS[1])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Changed weights and gathered squares of this task's texts, in parts."""
        own = Model(vocabulary.shares())
        own.weights, own.squares = model.weights.copy(), model.squares.copy()
        for batch in batches:
            for _ in own.batches(*_lists(batch.column(0)), learn=True):
                pass
        own.squares -= model.squares
        own.weights -= model.weights
        squares, weights = own.parts()
        learned = [i for i, part in enumerate(squares) if part.any()]
        columns = [learned, [squares[i].tobytes() for i in learned], [weights[i].astype(np.float16).tobytes() for i in learned]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["part", "squares", "change"])

    def averaged(part: pa.Table) -> pa.Table:
        """The tasks' changes, each row weighted by the squares it gathered."""
        all_squares, total = np.zeros(PART_ROWS, np.float32), np.zeros((PART_ROWS, CLASSES), np.float32)
        for squares, change in zip(part["squares"], part["change"]):
            squares = np.frombuffer(squares.as_py(), np.float32)
            all_squares += squares
            total += squares[:, None] * np.frombuffer(change.as_py(), np.float16).reshape(total.shape)
        total /= np.maximum(all_squares, 1e-12)[:, None]
        return pa.table({
            "part": part["part"][:1], "squares": pa.array([all_squares.tobytes()], pa.binary()),
            "change": pa.array([total.astype(np.float16).tobytes()], pa.binary()),
        })

    for turn in range(ROUNDS):
        rows = texts.where(F.col("slice") == turn).select("tokens").coalesce(int(tasks))
        kind = "part int, squares binary, change binary"
        changes = rows.mapInArrow(learn, kind).groupBy("part").applyInArrow(averaged, kind)
        all_squares, weights = model.parts()
        for part, squares, change in changes.collect():  # half as large as the weights
            all_squares[part] += np.frombuffer(squares, np.float32)
            weights[part] += np.frombuffer(change, np.float16).reshape(PART_ROWS, CLASSES)
    return model


def model_score(model: Model):
    """A column function: the log10 probability of the places of a text's words."""

    @F.arrow_udf("double")
    def score(tokens: pa.Array) -> pa.Array:
        flat, starts = _lists(tokens)
        logs = np.concatenate([np.empty(0), *model.batches(flat, starts, learn=False)])
        return pa.array(np.add.reduceat(logs, starts[:-1]) if len(logs) else logs)

    return score


def text_likelihood(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probabilities of rows ``(doc_id, text)``: ``base_score`` by word
    counts alone and ``score`` by the model, both learned from the rows where
    ``learned`` holds."""
    docs = docs.select("doc_id", F.coalesce(learned, F.lit(True)).alias("learned"), word_numbers(F.col("text")).alias("numbers"))
    counts = docs.where("learned").select(F.explode("numbers").alias("number")).groupBy("number").agg(F.count("*").alias("c"))
    counts = stored(counts, "word-counts")
    vocabulary = Vocabulary.of(counts)
    texts = docs.select("doc_id", "learned", F.size("numbers").cast("long").alias("n_tokens"), encoded(vocabulary)("numbers").alias("x"))
    # The row number is stored, so it stays the same for the joins below.
    texts = texts.select("*", F.monotonically_increasing_id().alias("row")).select("row", "doc_id", "learned", "n_tokens", "x.*")
    turn = F.when(F.col("learned"), F.pmod(F.xxhash64("row"), F.lit(ROUNDS))).otherwise(-1).cast("int")
    texts = stored(texts.withColumn("slice", turn), "encoded-texts")
    model = train(texts, vocabulary)
    rare = texts.select("row", F.explode("rare").alias("number")).join(counts, "number", "left")
    rare = rare.groupBy("row").agg(F.count("c").alias("rare_known"), F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("log_rare"))
    all_logs = F.lit(float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))))
    rest_logs = F.lit(float(np.log10(vocabulary.rest)))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    scored = texts.select("*", model_score(model)("tokens").alias("placed")).join(rare, "row", "left")
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_all") + log_rare - F.col("n_tokens") * all_logs).alias("base_score"),
        (F.col("placed") + F.col("log_unplaced") + log_rare - F.col("unplaced") * rest_logs).alias("score"),
    )


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likelihood of every document, learned from four fifths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return text_likelihood(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)
