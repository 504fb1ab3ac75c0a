"""Mix sources to target sizes by Pareto order sampling.

Each source has a target in words.  A document is expected in the mix
``target / source size`` times: its whole copies are certain, and the
remaining fraction is its probability of one copy more.  For that copy every
document draws a random number; the documents with the smallest ratio of
random odds to inclusion odds are taken until their words fill what the
source still lacks (Pareto sampling, Rosen 1997).  The sample has a fixed
size in words, and each source misses its target by half a document at most.

The random number comes from a hash of id and text, so reruns agree and the
order of files does not matter.

A source may hold a third of all rows.  Its ranking is therefore cut into
4096 bands: band totals combine map-side, and only the band in which the
sample ends is put in order.

Null texts have size 0.  Rows without a source are one source.  Rows that
are equal in id and text draw the same number and are taken together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrella.llm.tables import stored, words

WEIGHTS = (3, 1, 2)
"""Weights of the sources in order of their names, repeating."""
SHARE = 1.5
"""Words of the whole mix, as a multiple of all words."""
MAX_COPIES = 2
"""A source's target stops at this multiple of its size."""
BANDS = 4096


def source_targets(sized: DataFrame, weights=WEIGHTS, share=SHARE, max_copies=MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources share ``share`` times all words by weight.  No target passes
    ``max_copies`` times the source's size; what is cut off goes to the others
    by weight.  With sources ordered by the level at which they are cut, the
    common level is the largest of the levels seen on the way.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # one row per source
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.select(
        "source", "source_size",
        F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)).alias("weight"),
        (F.sum("source_size").over(everything) * share).alias("mix"),
        (F.col("source_size") * float(max_copies)).alias("most"),
    )
    by_limit = everything.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("mix") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return sources.withColumn("level", level).select(
        "source", "source_size",
        F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def with_draw(docs: DataFrame, seed: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``draw``, the odds of a random number strictly between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 12)
    u = (bits.cast("double") + 0.5) / float(1 << 52)
    return docs.withColumn("draw", u / (1 - u))


def sampling_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: its certain copies and where its ranking is cut.

    ``sized`` holds ``(source, size, draw)``.  A row is in the sample if
    ``(band, rank)`` is at most ``(last_band, last_rank)``.
    """
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = targets.withColumn("copies", copies).select(
        "source", "source_size", "target",
        F.floor("copies").cast("long").alias("certain"),
        (F.col("copies") - F.floor("copies")).alias("chance"),
    ).withColumn("lacking", F.col("target") - F.col("certain") * F.col("source_size"))
    plan = stored(plan, "mix-plan")
    ranked = _ranked(sized, plan).select("source", "size", "lacking", "rank", "band")
    bands = ranked.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("lacking").alias("lacking"))
    upward = Window.partitionBy("source").orderBy("band")
    bands = bands.withColumn("before", F.sum("words").over(upward) - F.col("words"))
    # The band in which the sample ends, one per source.
    ends = bands.where("before < lacking").groupBy("source").agg(
        F.max_by(F.struct("band", "before"), "band").alias("end")
    ).select(F.col("source").alias("end_source"), F.col("end.band").alias("last_band"), F.col("end.before").alias("before"))
    ends = stored(ends, "mix-ends")
    inside = ranked.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("band") == F.col("last_band")))
    in_order = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    taken = inside.withColumn("reached", F.col("before") + F.sum("size").over(in_order) - F.col("size") / 2)
    cuts = taken.where("reached <= lacking").groupBy("source").agg(F.max("rank").alias("last_rank"))
    cuts = cuts.withColumnRenamed("source", "cut_source")
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").join(
        cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left"
    )
    return stored(plan.select(
        "source", "source_size", "target", "certain", "chance", "lacking",
        F.coalesce("last_band", F.lit(-1)).alias("last_band"), F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"),
    ), "mix-cuts")


def _ranked(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join the plan and add ``rank``, random odds over inclusion odds, and its band."""
    plan = plan.withColumnRenamed("source", "plan_source")
    rank = F.col("draw") * (1 - F.col("chance")) / F.col("chance")
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")), "left").drop("plan_source")
        .withColumn("rank", F.when(F.col("chance") > 0, rank))
        .withColumn("band", F.floor(F.col("rank") / (1 + F.col("rank")) * BANDS).cast("int"))
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each row of ``(source, draw, ...)``."""
    sampled = (F.col("band") < F.col("last_band")) | (
        (F.col("band") == F.col("last_band")) & (F.col("rank") <= F.col("last_rank"))
    )
    return _ranked(rows, plan).withColumn(
        "copies", F.col("certain") + F.coalesce(sampled, F.lit(False)).cast("long")
    )


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", F.size(words(F.col("text"))).cast("long"))


def mixed_documents(spark: SparkSession, sf_dir: str, seed: int = 1) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    sized = stored(_sized(with_draw(docs, seed)).drop("text"), "mix-sizes")
    plan = sampling_plan(sized, source_targets(sized))
    return with_copies(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def mix(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mixed documents: each row as often as the mix takes it."""
    rows = with_draw(docs.select(F.struct("*").alias("doc"), "doc_id", "source", "text"), seed)
    sized = stored(_sized(rows).select("source", "size", "draw"), "mix-sizes")
    plan = sampling_plan(sized, source_targets(sized))
    copies = with_copies(rows.drop("text", "doc_id"), plan).where("copies > 0")
    return copies.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
