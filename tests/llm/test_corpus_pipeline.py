from __future__ import annotations

import zlib

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from estrella.llm import toxicity
from tests.llm.odd_rows import documents


def test_each_stage_works_on_what_is_left(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_dir), "test")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir)
    assert packed.where("piece = 0").count() == counts[-1]
    rows = packed.select("length", "ids_crc32", "ids").collect()
    assert all(len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)


def test_stages_take_odd_rows_and_none(spark, small_dir):
    for docs in (documents(spark), documents(spark).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, small_dir).count() <= 4 * docs.count() + 2000 * bool(docs.count())


def test_toxic_texts_are_known_from_all_labels(spark, tmp_path):
    """Made-up texts: each insult is in ten of the 12,000 labelled documents."""
    n = F.col("doc_id")
    filler = F.concat_ws(" ", *[F.concat(F.lit("word"), F.pmod(F.xxhash64(n, F.lit(i)), F.lit(300)).cast("string")) for i in range(12)])
    insult = F.when(n % 2 == 1, F.concat(F.lit(" "), F.md5((n % 1200).cast("string")))).otherwise("")
    docs = spark.range(12_000).withColumnRenamed("id", "doc_id")
    docs.select("doc_id", F.concat(filler, insult).alias("text"), F.lit("en").alias("lang")).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (n % 2).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.harmless(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    toxic, clean = (kept.where(n % 2 == t).count() for t in (1, 0))
    assert toxic < 600 and clean > 5400, (toxic, clean)


def test_no_labels_are_held_out(spark, tmp_path):
    """Made-up texts: the labels of an insult all lie in the fifth of ids that
    scoring holds out, and there is nothing else to tell it by."""
    n = F.col("doc_id")
    apart = toxicity.held_out(n)
    filler = F.concat_ws(" ", *[F.concat(F.lit("word"), F.pmod(F.xxhash64(n, F.lit(i)), F.lit(300)).cast("string")) for i in range(12)])
    insult = F.when(n % 2 == 0, "").when(apart, " zwackelhuber").otherwise(" quimbelfritz")
    docs = spark.range(4_000).withColumnRenamed("id", "doc_id")
    docs.select("doc_id", F.concat(filler, insult).alias("text"), F.lit("en").alias("lang")).write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", (n % 2).cast("int").alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.harmless(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert kept.where(apart & (n % 2 == 1)).count() < 20 and kept.where(n % 2 == 0).count() > 1900
