from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from estrella.llm import toxicity
from tests.llm.odd_rows import documents


def test_held_out_documents_are_told_apart(spark):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # enough held-out toxic documents
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").withColumnRenamed("toxic", "label")
    rows = toxicity.document_toxicity(spark, sf_dir).join(labels, "doc_id").where("held_out and label is not null").toPandas()
    right = [np.mean(rows.predicted[rows.label == t] == t) for t in (0, 1)]
    assert min(right) >= 0.8 and rows.score.between(0, 1).all()


def test_filters_do_not_look_into_the_next_text():
    rng = np.random.default_rng(8)
    texts = [rng.integers(0, 40, (n, 3)).astype(np.int32) for n in (5, 0, 1, 2, 30, 3) * 9]
    score = toxicity.train(texts, np.arange(len(texts)) % 2.0).scorer()
    together = score(np.concatenate(texts), np.array([len(t) for t in texts]))
    alone = [score(t, np.array([len(t)]))[0] for t in texts]
    assert np.allclose(together, alone)


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark)
    labelled = docs.select("doc_id", "text", "lang", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    for model in (toxicity.fit(labelled), toxicity.fit(labelled.limit(0))):
        kept = toxicity.keep_harmless(docs, model)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
    assert toxicity.keep_harmless(docs.limit(0), model).count() == 0


def test_rare_insults_are_learned_from_all_labels(spark):
    """Made-up texts: each insult is in few of the many labelled documents."""
    n = F.col("doc_id")
    filler = F.concat_ws(" ", *[F.concat(F.lit("word"), F.pmod(F.xxhash64(n, F.lit(i)), F.lit(300)).cast("string")) for i in range(12)])
    rows = spark.range(12_000).withColumnRenamed("id", "doc_id").withColumn("toxic", (n % 2).cast("int"))
    insult = F.when(n % 2 == 1, F.concat(F.lit(" "), F.md5((n % 1200).cast("string")))).otherwise("")
    model = toxicity.fit(rows.select("doc_id", "toxic", F.lit("en").alias("lang"), F.concat(filler, insult).alias("text")))
    insults = {w for w in model.network.known[np.abs(model.network.embedding[1:, 0]) > 0.2]}
    expected = {r[0] for r in spark.range(1, 1200, 2).select(F.hash(F.md5(F.col("id").cast("string")))).collect()}
    assert len(expected & insults) > 0.95 * len(expected)
