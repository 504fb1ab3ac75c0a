from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from estrella.llm.quality_rules import document_quality, judge, keep_good, with_counts
from tests.llm.odd_rows import documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_brute_force(spark, sf_dir):
    for docs in (documents(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")):
        rows = with_counts(docs).select("doc.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
        assert len(rows) == docs.count()
        for text, *counts in rows:
            assert tuple(counts) == plain_counts(text)


def test_good_documents_stay_and_junk_goes(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = document_quality(spark, sf_dir).join(labels, "doc_id").where("n_words >= 10 and quality is not null")
    good, junk = (rows.where(f"quality = {q}").agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.98 and junk < 0.1


def test_limits_follow_the_source(spark):
    """Tables full of bars are normal in one source and junk in the other."""
    prose = " ".join(f"word{i}" for i in range(30))
    rows = [(i, f"{prose} {i}" if i % 2 else f"{prose} {i}".replace(" ", " | "), "en", "prose" if i % 2 else "tables") for i in range(800)]
    rows += [(1000, prose.replace(" ", " | "), "en", "prose"), (1001, prose.replace(" ", " | "), "en", "tables")]
    kept = {r[0] for r in keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).select("doc_id").collect()}
    assert kept == set(range(800)) | {1001}


def test_odd_rows_keep_their_columns(spark):
    docs = documents(spark)
    got = keep_good(docs)
    assert got.columns == docs.columns
    ids = [r["doc_id"] for r in got.collect()]
    assert ids.count(103) == 2 and not {100, 101, 102, 104, 105} & set(ids)
    assert keep_good(docs.limit(0)).count() == 0


def test_texts_without_words_get_a_verdict(spark):
    rows = judge(with_counts(documents(spark))).select("doc.doc_id", "n_words", "base_failed", "kept").collect()
    assert len(rows) == documents(spark).count()
    assert {(r.base_failed, r.kept) for r in rows if not r.n_words} == {(True, False)}
