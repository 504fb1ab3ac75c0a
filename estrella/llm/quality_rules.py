"""Quality rules whose limits adapt to each language and source.

Five counts describe a text.  Two fixed base rules reject texts that are too
short or repeat themselves.  For the rest, the shares of symbols, repeated
lines, repeated words and the word length are held against limits taken from
quantile sketches of the document's own language and source, so a source of
tables or verse is not measured by the habits of news.

The sketches are Spark's mergeable quantile summaries: each task summarises
its own rows and only summaries are shuffled, so a source with a third of all
rows costs no more than any other.  A source with few documents borrows the
limits of its language.

Null texts have no words and fail the base rules.  Null languages and sources
form groups of their own.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.tables import stored, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
"""Words in a window that counts as repeated."""
FENCE = 3.0
"""Spreads (upper minus lower quartile) that a value may lie outside the quartiles."""
MIN_GROUP = 200
"""Documents below which a source takes its language's limits."""
SKETCH_ACCURACY = 10_000

# The least spread assumed, so that a group of equal values does not reject
# the first document that differs.
LEAST_SPREAD = {"symbol_share": 0.02, "dup_line_share": 0.12, "repeat_share": 0.07, "chars_per_word": 2.0}


def _repeated_words(runs: Column) -> Column:
    """Words covered by the sorted start positions of repeated windows."""
    start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        runs, start,
        lambda a, p: F.struct((a["total"] + F.least(F.lit(WINDOW), p - a["last"])).alias("total"), p.alias("last")),
        lambda a: a["total"],
    )


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as column ``doc`` (a struct), with the counts of its text.

    ``n_repeat_words`` counts the words in five-word windows that occur twice
    or more in the text.  Windows are compared by their 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"), words(F.col(text)).alias("w"), body.alias("t"))
    n = F.size("w")
    window = F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get("w", i + k) for k in range(WINDOW)]),
    )
    lines = F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(n >= WINDOW, window).alias("h"),
    )
    # Only texts with a repeated window pay for ordering their windows.
    ordered = F.array_sort(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(
        "doc", "n_words", "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("h")) < F.size("h"), ordered).alias("s"),
    )
    twice = F.filter("s", lambda x, i: F.get("s", i + 1)["h"].eqNullSafe(x["h"]) | F.get("s", i - 1)["h"].eqNullSafe(x["h"]))
    runs = F.array_sort(F.transform(twice, lambda x: x["i"]))
    return rows.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.coalesce(F.when(F.col("s").isNotNull(), _repeated_words(runs)), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def judge(counted: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the rows of ``with_counts``.

    The limits are learned from all documents that pass the base rules; a
    value beyond them rejects the document.  The counted rows are stored once,
    since the sketches must be complete before any row can be judged.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    rows = stored(counted.withColumn("base_failed", base_failed), "quality")
    # Texts without words have no shares.  Spark may compute shares before it looks at ``base_failed``.
    share = {
        "symbol_share": F.try_divide("n_symbols", "word_chars"),
        "dup_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeat_share": F.try_divide("n_repeat_words", "n_words"),
        "chars_per_word": F.try_divide("word_chars", "n_words"),
    }
    passed = rows.where("not base_failed").select(
        F.col("doc")[lang].alias("lang"), F.col("doc")[source].alias("source"),
        *[value.alias(name) for name, value in share.items()],
    )
    sketches = passed.groupingSets(
        [["lang", "source"], ["lang"]], "lang", "source"
    ).agg(
        F.grouping_id().alias("level"),
        F.count("*").alias("n"),
        *[F.percentile_approx(m, [0.25, 0.75], SKETCH_ACCURACY).alias(m) for m in share],
    )
    by_lang = Window.partitionBy("lang")
    own = F.col("n") >= MIN_GROUP
    limits = sketches.select("lang", "source", "level", *[
        F.when(own, F.col(m)).otherwise(F.max(F.when(F.col("level") == 1, F.col(m))).over(by_lang)).alias(m)
        for m in share
    ]).where("level = 0")
    limits = limits.select(F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), *[
        limit for m in share for limit in (
            (F.get(m, F.lit(0)) - FENCE * _spread(m)).alias(f"low_{m}"),
            (F.get(m, F.lit(1)) + FENCE * _spread(m)).alias(f"high_{m}"),
        )
    ])
    outside = F.lit(False)
    for m, value in share.items():
        outside = outside | F.coalesce((value < F.col(f"low_{m}")) | (value > F.col(f"high_{m}")), F.lit(False))
    # The stored limits have a known size: Spark broadcasts them if they are small.
    judged = rows.join(
        stored(limits, "quality-limits"),
        F.col("doc")[lang].eqNullSafe(F.col("limit_lang")) & F.col("doc")[source].eqNullSafe(F.col("limit_source")),
        "left",
    )
    return judged.select(*rows.columns, (~F.col("base_failed") & ~outside).alias("kept"))


def _spread(measure: str) -> Column:
    return F.greatest(F.get(measure, F.lit(1)) - F.get(measure, F.lit(0)), F.lit(LEAST_SPREAD[measure]))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    counted = with_counts(docs).withColumn("doc", F.col("doc").dropFields("text"))
    return judge(counted).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols",
        "n_dup_lines", "n_repeat_words", "base_failed", "kept",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(with_counts(docs)).where("kept").select("doc.*")
