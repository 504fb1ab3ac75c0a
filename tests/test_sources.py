"""Raw readers: file order across files and splits, declared types, absent tables."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from estrella.sources.tables import EMPTY_MARK, read_table


def test_parquet_order_follows_file_names_then_rows(spark, workdir):
    os.makedirs(f"{workdir}/payment")
    ids = list(range(900, 0, -1))
    for k in range(3):
        chunk = ids[k * 300:(k + 1) * 300]
        t = pa.table({"payment_id": pa.array(chunk, pa.int64())})
        pq.write_table(t, f"{workdir}/payment/part-{k}.parquet", row_group_size=50)
    df = read_table(spark, workdir, "payment")
    assert [r.payment_id for r in df.orderBy("_ord").collect()] == ids


def test_csv_order_is_exact_across_splits(spark, workdir):
    os.makedirs(f"{workdir}/shopper")
    # made-up customer rows for the test
    rows = [f"{5000 - i},N{i},L,,,{'NA' if i % 7 == 0 else 'retail'},2024-01-02 10:00:00" for i in range(2000)]
    for k, chunk in enumerate([rows[:1200], rows[1200:]]):
        with open(f"{workdir}/shopper/part-{k}.csv", "w", encoding="utf-8") as fh:
            fh.write("customer_id,first_name,last_name,email,phone,segment,created_at\n")
            fh.write("\n".join(chunk) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_table(spark, workdir, "shopper", fmt="csv")
        assert [r.customer_id for r in df.orderBy("_ord").collect()] == [5000 - i for i in range(2000)]
        assert df.where("segment = 'NA'").count() == len(range(0, 2000, 7))
        assert df.where("email IS NULL").count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("split_bytes", [64, 300, 5000])
def test_csv_splits_keep_quoted_line_breaks(spark, workdir, split_bytes):
    """Many tasks read one file as a single reader does, wherever its splits fall."""
    rng = random.Random(split_bytes)
    # Made-up texts: line breaks, quotes, commas, blanks, empty text, nulls and one field over many splits.
    texts = ["a\nb", '"', 'x","y', "\n\n", " z ", "", None, "NA", 'é\n"q"\n', "plain"]
    rows = [(str(i), rng.choice(texts), rng.choice(texts)) for i in range(300)]
    rows[150] = ("150", "long\n,line\n" * 400, "end")
    os.makedirs(f"{workdir}/notes")
    for k, chunk in enumerate([rows[:120], rows[120:]]):
        with open(f"{workdir}/notes/{k}.csv", "w", encoding="utf-8", newline="") as fh:
            for row in [("id", "first", "second"), *chunk]:
                fields = ["" if v is None else v if v.isalnum() else '"' + v.replace('"', '""') + '"' for v in row]
                fh.write(",".join(fields) + ("\r\n" if k else "\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_table(spark, workdir, "notes", fmt="csv")
        read = df.select("_ord", *[F.nullif(c, F.lit(EMPTY_MARK)).alias(c) for c in ("id", "first", "second")])
        got = [tuple(r)[1:] for r in read.sort("_ord").collect()]
        assert got == [tuple(v or None for v in row) for row in rows]
        in_place = [r.id for r in df.sortWithinPartitions("_ord").select("id").collect()]
        assert in_place == [row[0] for row in rows]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_csv_stray_quote_is_an_error(spark, workdir):
    os.makedirs(f"{workdir}/notes")
    with open(f"{workdir}/notes/a.csv", "w", encoding="utf-8") as fh:  # made-up text with unquoted inch marks
        fh.write('id,size\n1,5" pipe\n2,none\n3,6" pipe\n')
    with pytest.raises(PySparkException, match="stray quote"):
        read_table(spark, workdir, "notes", fmt="csv").collect()


def test_csv_ids_written_as_decimals_read_as_integers(spark, workdir):
    os.makedirs(f"{workdir}/sales_channel")
    # made-up channel rows for the test: an id written as a decimal, quotes, blanks and a null
    with open(f"{workdir}/sales_channel/c.csv", "w", encoding="utf-8") as fh:
        fh.write('channel_id,code,name\n1.0,W,"Web, ""online"""\n2, S ,\n')
    rows = read_table(spark, workdir, "sales_channel", fmt="csv").orderBy("_ord").collect()
    assert [(r.channel_id, r.code, r.name) for r in rows] == [(1, "W", 'Web, "online"'), (2, " S ", None)]
    with open(f"{workdir}/sales_channel/c.csv", "w", encoding="utf-8") as fh:
        fh.write("channel_id,code,name\n1.5,W,x\n")
    with pytest.raises(PySparkException, match="not an integer"):
        read_table(spark, workdir, "sales_channel", fmt="csv").collect()


def test_absent_table_reads_as_none(spark, workdir):
    assert read_table(spark, workdir, "shipment") is None
