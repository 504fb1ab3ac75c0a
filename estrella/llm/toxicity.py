"""Toxicity of whole texts by a convolutional text classifier.

A word is the sum of three hashed embeddings: of the word and of its first
four and five letters, so that inflected forms of an insult are known by their
stem.  Filters one, two and three words wide slide over the text, each keeps
its strongest answer anywhere in it (max pooling), and a logistic layer turns
these into a score.

All labelled documents are learned from.  Word counts over them give every
known word its first embedding.  Blocks of documents then train the same first
network side by side, and each weight is the average over the blocks that
changed it.  Only weights reach the driver; their number is bounded.

A score depends on the text alone.  Beside the score's own limit of 0.5, each
language has a threshold calibrated on all its labelled documents: each half of
them is scored by a network that learned from the other half only.  Languages
with few labels use the threshold of all.

Null and empty texts get the score of a text without known words.  Rows with
a null label are not trained on.  Repeated rows are scored alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.llm.tables import stored, words

BLOCK_DOCS = 4096
"""Labelled documents, about, that one network learns from."""
LEAST_DOCS = 3
"""Labelled documents in which a hashed word must occur to get an embedding."""
LEAST_TOXIC = 20
"""Toxic documents that a language needs for a threshold of its own."""
SIZE, WIDTHS, FILTERS = 8, (1, 2, 3), 4
SLOTS = 1 << 20
EPOCHS, BATCH, STEP = 6, 64, 0.1
FINE = float(1 << 32)
"""Changes of weights are summed as whole numbers of this fraction, so that the
order of the blocks does not matter."""


def with_word_keys(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``keys``: for each word in order the hashes of the word, its first
    four and its first five letters, one after the other.

    Letters count as lower case; characters other than letters are left out
    at the edges of a word."""
    rows = docs.withColumn("keys", words(F.lower(text)))
    bare = F.transform("keys", lambda w: F.btrim(w, F.lit(".,;:!?\"'()[]{}*#$%&|<>-_")))
    return rows.withColumn("keys", F.flatten(F.transform(bare, lambda w: F.array(
        F.hash(w), F.hash(F.left(w, F.lit(4)), F.lit(4)), F.hash(F.left(w, F.lit(5)), F.lit(5))
    ))))


@dataclass
class Network:
    """``known`` are the hashed words in the order of their embeddings;
    embedding 0 stands for all others and stays zero."""

    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: (width, SIZE, FILTERS)
    bias: np.ndarray
    output: np.ndarray
    constant: np.ndarray  # one number

    @staticmethod
    def first(known: np.ndarray, docs: np.ndarray, bad: np.ndarray, n: int, n_bad: int) -> Network:
        """An untrained network: each known word occurs in ``docs`` of ``n``
        texts, of which ``bad`` of ``n_bad`` are toxic."""
        rng = np.random.default_rng(1)
        embedding = rng.normal(0, 0.01, (len(known) + 1, SIZE))
        embedding[0] = 0
        # The first coordinate starts as how much oftener the word is in toxic texts.
        more = np.log((bad + 0.5) / max(1, n_bad)) - np.log((docs - bad + 0.5) / max(1, n - n_bad))
        embedding[1:, 0] = np.clip(more, -4, 4) / 4
        filters = [rng.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS]
        for f in filters:
            f[:, 0] = np.abs(f[:, 0]) + 1 / len(f)
        units = FILTERS * len(WIDTHS)
        return Network(known.astype(np.int32), embedding, filters, np.zeros(units), np.full(units, 0.3), np.array([-2.0]))

    def dense(self) -> list[np.ndarray]:
        """All weights but the embeddings."""
        return [*self.filters, self.bias, self.output, self.constant]

    def weights(self) -> np.ndarray:
        """All weights in rows of ``SIZE``, embeddings first."""
        flat = np.concatenate([w.ravel() for w in self.dense()])
        return np.concatenate([self.embedding, np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)])

    def add(self, rows: np.ndarray, change: np.ndarray) -> None:
        """Change some rows of ``weights()``."""
        total = self.weights()
        total[rows] += change
        self.embedding[:] = total[: len(self.embedding)]
        flat = total[len(self.embedding) :].ravel()
        for w in self.dense():
            w[...] = flat[: w.size].reshape(w.shape)
            flat = flat[w.size :]

    def lookup(self):
        """Slots by the low bits of a hash.  Of words that share a slot the
        one with the longest embedding keeps it."""
        slots = np.zeros(SLOTS, np.int32)
        order = np.argsort(np.abs(self.embedding[1:]).sum(1), kind="stable")
        slots[self.known[order] & (SLOTS - 1)] = order + 1
        return slots, np.concatenate([[0], self.known])

    def scorer(self):
        """A function from ``(n, 3)`` hashes and the start of each text to scores."""
        slots, known = self.lookup()
        def score(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            best = np.zeros((len(lengths), len(self.bias)))
            filled = np.flatnonzero(lengths)
            if len(filled):
                rows = slots[keys & (SLOTS - 1)]
                rows[known[rows] != keys] = 0
                ends = np.cumsum(lengths[filled])
                starts = ends - lengths[filled]
                x = sum(self.embedding.take(rows[:, i], 0) for i in range(3))
                for k, parts in enumerate(self.filters):
                    total = x @ parts[0]
                    for ahead, part in enumerate(parts[1:], 1):
                        shifted = np.zeros_like(total)
                        shifted[:-ahead] = x[ahead:] @ part
                        for back in range(1, ahead + 1):  # a filter does not look into the next text
                            shifted[np.maximum(ends - back, starts)] = 0
                        total += shifted
                    best[filled, k * FILTERS : (k + 1) * FILTERS] = np.maximum.reduceat(total, starts)
            hidden = np.maximum(best + self.bias, 0)
            return 1 / (1 + np.exp(-(hidden @ self.output + self.constant)))

        return score


def train(texts: list[np.ndarray], toxic: np.ndarray, start: Network | None = None, share: float | None = None) -> Network:
    """Fit a network to texts given as ``(words, 3)`` hashes.

    Training goes on from ``start``, in place; without it a first network is
    made from the texts.  ``share`` is the part of toxic texts among all that are
    learned from; both labels weigh the same."""
    net = start
    if net is None:
        seen = [np.unique(t) for t in texts]
        keys, at = np.unique(np.concatenate([*seen, np.empty(0, np.int32)]), return_inverse=True)
        docs = np.bincount(at, minlength=len(keys))
        bad = np.bincount(at, np.repeat(toxic, [len(s) for s in seen]), minlength=len(keys))
        often = docs >= LEAST_DOCS
        net = Network.first(keys[often], docs[often], bad[often], len(toxic), int(toxic.sum()))
    if not len(net.known) or not len(texts):
        return net
    share = float(np.mean(toxic)) if share is None else share
    weight = np.where(toxic > 0, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) if 0 < share < 1 else np.ones(len(toxic))
    rows = []  # embeddings of each text's words; what follows a text counts as zero
    gap = np.zeros((max(WIDTHS) - 1, 3), np.int32)
    for text in texts:
        place = np.minimum(np.searchsorted(net.known, text), len(net.known) - 1)
        rows.append(np.concatenate([np.where(net.known[place] == text, place + 1, 0).astype(np.int32), gap]))
    lengths = np.array([len(r) for r in rows])
    rng = np.random.default_rng(1)
    params = net.dense()
    squares = [np.full_like(p, 1e-6) for p in [net.embedding, *params]]
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for low in range(0, len(order), BATCH):
            batch = order[low : low + BATCH]
            own = np.concatenate([rows[doc] for doc in batch])
            text = np.repeat(np.arange(len(batch)), lengths[batch])
            ends = np.cumsum(lengths[batch])
            x = sum(net.embedding.take(own[:, i], 0) for i in range(3))
            total = np.zeros((len(own), len(net.bias)))
            for k, f in enumerate(net.filters):
                part = total[:, k * FILTERS : (k + 1) * FILTERS]
                for ahead, weights in enumerate(f):
                    part[: len(x) - ahead] += x[ahead:] @ weights
            for back in range(1, len(gap) + 1):
                total[ends - back] = -np.inf
            best = np.maximum.reduceat(total, ends - lengths[batch])
            at, unit = np.nonzero(total == best[text])
            where = np.zeros(best.shape, np.int64)
            where[text[at[::-1]], unit[::-1]] = at[::-1]  # the first of equal answers
            empty = np.isinf(best)
            best[empty] = 0
            hidden = np.maximum(best + net.bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ net.output + net.constant))) - toxic[batch]) * weight[batch]
            back = error[:, None] * net.output * (hidden > 0)
            grads = [np.zeros_like(f) for f in net.filters] + [back.sum(0), error @ hidden, error.sum(keepdims=True)]
            doc, unit = np.nonzero((back != 0) & ~empty)
            touched, slopes = [np.empty(0, np.int32)], [np.empty((0, SIZE))]
            for k, f in enumerate(net.filters):
                mine = unit // FILTERS == k
                slope, column = back[doc[mine], unit[mine]][:, None], unit[mine] % FILTERS
                for ahead, weights in enumerate(f):
                    position = where[doc[mine], unit[mine]] + ahead
                    np.add.at(grads[k][ahead].T, column, slope * x[position])
                    touched.append(own[position].ravel())
                    slopes.append(np.repeat(slope * weights.T[column], 3, axis=0))
            # Adagrad: each weight's step shrinks with the slopes it has seen.
            at, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            slope = np.zeros((len(at), SIZE))
            np.add.at(slope, inverse, np.concatenate(slopes))
            slope[at == 0] = 0
            squares[0][at] += slope**2
            net.embedding[at] -= STEP * slope / np.sqrt(squares[0][at])
            for p, g, s in zip(params, grads, squares[1:]):
                s += g**2
                p -= STEP * g / np.sqrt(s)
    return net


def best_threshold(score: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The score that separates the labels with the fewest errors, each label
    weighing the same; in the middle of the widest such gap.  ``toxic`` and
    ``clean`` count the texts with each score."""
    order = np.argsort(score)
    score, toxic, clean = score[order], toxic[order], clean[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(1, toxic.sum())
    wrong = (clean.sum() - np.concatenate([[0], np.cumsum(clean)])) / max(1, clean.sum())
    edges = np.concatenate([[0.0], score, [1.0]])
    gap = np.diff(edges)
    best = np.flatnonzero(missed + wrong <= (missed + wrong).min() + 1e-12)
    at = best[np.argmax(gap[best])]
    return float((edges[at] + edges[at + 1]) / 2)


@dataclass
class Classifier:
    network: Network
    threshold: float
    by_lang: dict[str, float]

    def score(self, keys: str = "keys") -> Column:
        """Scores of the texts whose word keys are given."""
        network, ready = self.network, []

        @F.arrow_udf("double")
        def score(keys: pa.Array) -> pa.Array:
            if not ready:
                ready.append(network.scorer())
            lengths = keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) // 3
            flat = keys.flatten().to_numpy(zero_copy_only=False).reshape(-1, 3)
            out, low, ends = np.empty(len(lengths)), 0, np.cumsum(lengths)
            while low < len(lengths):  # some texts at a time, to bound the work arrays
                start = ends[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(ends, start + (1 << 17), "right")))
                out[low:high] = ready[0](flat[start : ends[high - 1]], lengths[low:high])
                low = high
            return pa.array(out, pa.float64())

        return score(keys)

    def limit(self, lang: Column) -> Column:
        """The calibrated threshold of a language."""
        own = F.lit(self.threshold)
        for name, threshold in self.by_lang.items():
            own = F.when(lang == name, threshold).otherwise(own)
        return own


def fit(labelled: DataFrame) -> Classifier:
    """Learn from all rows ``(doc_id, text, lang, toxic)``."""
    rows = with_word_keys(labelled.where("toxic in (0, 1)"))
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")  # equal texts stay together
    rows = stored(rows.select("doc_id", "lang", "toxic", half.alias("half"), "keys"), "toxicity-words")
    sizes = np.zeros((2, 2), np.int64)  # documents and toxic ones of each half
    for part, *size in rows.groupBy("half").agg(F.count("*"), F.sum("toxic")).collect():
        sizes[part] = size
    known = word_counts(rows, *sizes.sum(0).tolist())

    def learned(halves: list[int]) -> Network:
        docs, bad = (known[[f"{count}_{h}" for h in halves]].sum(axis=1).to_numpy() for count in ("docs", "bad"))
        often, (n, n_bad) = docs >= LEAST_DOCS, sizes[halves].sum(0).tolist()
        start = Network.first(known["key"].to_numpy()[often], docs[often], bad[often], n, n_bad)
        return trained(rows.where(F.col("half").isin(halves)), start, n, n_bad)

    model = Classifier(learned([0, 1]), 0.5, {})
    # Rounded scores, so that a language has a bounded number of them.
    scores = reduce(DataFrame.union, [
        rows.where(F.col("half") == 1 - h).select("lang", "toxic", F.round(Classifier(learned([h]), 0.5, {}).score(), 4).alias("score"))
        for h in (0, 1)
    ])
    scores = scores.groupBy("lang", "score").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    if len(scores):
        model.threshold = best_threshold(*[scores[c].to_numpy() for c in ("score", "toxic", "clean")])
    model.by_lang = {
        lang: best_threshold(*[own[c].to_numpy() for c in ("score", "toxic", "clean")])
        for lang, own in scores.groupby("lang") if own["toxic"].sum() >= LEAST_TOXIC
    }
    return model


def word_counts(rows: DataFrame, n: int, n_bad: int) -> pd.DataFrame:
    """In how many of the ``n`` rows ``(toxic, half, keys)``, and of the ``n_bad``
    toxic ones, each hashed word occurs, by half.

    Of words that share a slot the one that tells most about the label is counted."""
    counts = [f"{count}_{h}" for h in (0, 1) for count in ("docs", "bad")]
    words = rows.select("toxic", "half", F.explode(F.array_distinct("keys")).alias("key")).groupBy("key").agg(*[
        F.coalesce(F.sum(F.when(F.col("half") == h, value)), F.lit(0)).alias(f"{count}_{h}")
        for h in (0, 1) for count, value in (("docs", F.lit(1)), ("bad", F.col("toxic")))
    ])
    docs, bad = F.col("docs_0") + F.col("docs_1"), F.col("bad_0") + F.col("bad_1")
    more = F.log((bad + 0.5) / max(1, n_bad)) - F.log((docs - bad + 0.5) / max(1, n - n_bad))
    slots = words.where(docs >= LEAST_DOCS).groupBy(F.col("key").bitwiseAND(SLOTS - 1).alias("slot")).agg(
        F.max(F.struct(F.abs(more).alias("tells"), "key", *counts)).alias("word")
    )
    return slots.select("word.key", *[f"word.{c}" for c in counts]).toPandas().sort_values("key")  # at most SLOTS rows


def trained(rows: DataFrame, start: Network, n: int, n_bad: int) -> Network:
    """Train ``start`` on blocks of the ``n`` rows side by side and average the changes."""
    columns = [f"w{i}" for i in range(SIZE)]
    shared = rows.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= 2 * BLOCK_DOCS:
                yield changed(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield changed(pa.Table.from_batches(held))

    def changed(block: pa.Table) -> pa.RecordBatch:
        block = block.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        texts = [np.asarray(k.values, np.int32).reshape(-1, 3) for k in block["keys"]]
        net = deepcopy(shared.value)
        before = net.weights()
        change = train(texts, block["toxic"].to_numpy().astype(float), net, n_bad / n).weights() - before
        rows = np.flatnonzero(change.any(1))
        change = np.round(change[rows] * FINE).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), *[pa.array(c) for c in change.T]], ["row", *columns])

    # Whole files go to each task: no text is moved again.
    tasks = rows.select("doc_id", "toxic", "keys").coalesce(-(-n // BLOCK_DOCS) or 1)
    changes = tasks.mapInArrow(learn, ", ".join(f"{c} bigint" for c in ["row", *columns]))
    changes = changes.groupBy("row").agg(*[(F.sum(c) / F.count("*") / FINE).alias(c) for c in columns]).toPandas()
    start.add(changes["row"].to_numpy(np.int64), changes[columns].to_numpy(float))
    return start


def labelled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All labelled documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    # Labels grow with the documents, so they are not sent to every task.
    return docs.join(labels.hint("merge"), "doc_id")


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document; labels of the held-out fifth are never used."""
    model = fit(labelled_documents(spark, sf_dir).where(~held_out(F.col("doc_id"))))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "text")
    scored = with_word_keys(docs).select("doc_id", "lang", model.score().alias("score"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= model.limit(F.col("lang"))).alias("toxic"),
    )


def keep_harmless(docs: DataFrame, model: Classifier) -> DataFrame:
    """The documents whose score stays below their language's threshold."""
    rows = with_word_keys(docs.select(F.struct("*").alias("doc"), "text", "lang")).select(
        "doc", "lang", model.score().alias("score")
    )
    return rows.where(F.col("score") < model.limit(F.col("lang"))).select("doc.*")
