"""Gapless surrogate keys and foreign-key resolution.

Numbering the distinct ids of a table 1..N by first appearance is a global
ranking.  A window without ``partitionBy`` would move every id into one task,
so the ranking is split into buckets that are a pure function of the data:

1. one row per id with the ordinal of its first row (a grouped ``min`` that
   combines map-side);
2. bucket = ordinal >> ``BUCKET_BITS``, so a bucket covers a fixed range of
   input rows and buckets sort in input order;
3. count ids per bucket (one row per bucket), and take a running sum over that
   small table to get each bucket's offset;
4. key = offset + ``row_number`` within the bucket.

Step 4 runs one window per bucket, in parallel; a bucket never holds more
than ``2**BUCKET_BITS`` ids.  The offsets table has one row per bucket (input
rows / 2**20), so the join back is broadcast by adaptive execution once its
size is known, and stays a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estrella.operators.joins import left_id_join
from estrella.sources.tables import ORD

BUCKET_BITS = 20


def number_by_order(df: DataFrame, order_col: str, key_col: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``key_col`` = 1..N following ``order_col`` (a long, unique per row)."""
    bucketed = df.withColumn("__bucket", F.shiftright(F.col(order_col), bucket_bits))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    within = Window.partitionBy("__bucket").orderBy(order_col)
    keyed = bucketed.join(offsets, "__bucket").withColumn(
        key_col, (F.col("__offset") + F.row_number().over(within)).cast("long")
    )
    return keyed.drop("__bucket", "__offset")


def number_rows(df: DataFrame, order_col: str, key_col: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """:func:`number_by_order` for the rows of a table as it was read, in place.

    File order leaves no gaps within a file, nor does a stretch of it, so a
    row's number follows from its own ordinal and the first one and offset of
    its bucket: a short table that every task gets.  The rows themselves are not
    moved, unless some of them were filtered out."""
    bucket = F.shiftright(F.col(order_col), bucket_bits).alias("__bucket")
    ends = F.min(order_col).alias("__from"), F.max(order_col).alias("__to")
    spans = df.groupBy(bucket).agg(*ends, F.count(F.lit(1)).alias("__n"))
    if not spans.where("__to - __from + 1 <> __n").isEmpty():
        return number_by_order(df, order_col, key_col, bucket_bits)
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select("__bucket", (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__from") + 1).alias("__shift"))
    placed = df.withColumn("__bucket", bucket).join(F.broadcast(offsets), "__bucket")
    return placed.withColumn(key_col, F.col(order_col) + F.col("__shift")).drop("__bucket", "__shift")


def first_appearance_keys(
    df: DataFrame, id_col: str, key_col: str, order: str = ORD, bucket_bits: int = BUCKET_BITS
) -> DataFrame:
    """Key map ``(id_col, key_col)``: distinct non-null ids numbered 1..N by
    first appearance in ``order``.  Rows sharing an id share its key."""
    firsts = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(order).alias("__first"))
    return number_by_order(firsts, "__first", key_col, bucket_bits).select(id_col, key_col)


def sorted_sequence_keys(df: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Number the distinct non-null values 1..N in ascending value order.

    Meant for small domains such as calendar days (one row per day), where a
    single ordered partition is cheap.
    """
    values = df.where(F.col(value_col).isNotNull()).select(value_col).distinct()
    return values.select(
        F.row_number().over(Window.orderBy(value_col)).cast("long").alias(key_col), value_col
    )


def resolve_key(df: DataFrame, id_col: str, key_map: DataFrame, map_id: str, map_key: str, key_col: str) -> DataFrame:
    """Append ``key_col``: the key of ``df[id_col]`` in ``key_map``.

    A left equi-join: a null or unknown id gets a null key and the row count
    never changes (``key_map`` has one row per id).  Null ids are spread
    over partitions (see :func:`~estrella.operators.joins.left_id_join`).
    """
    km = key_map.select(F.col(map_id).alias("__kid"), F.col(map_key).alias(key_col))
    return left_id_join(df, km, id_col, "__kid").drop("__kid")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out: str, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows earlier in
    ``order_col`` (null for the first row), without a global window.

    Rows are bucketed by ``order_col >> bucket_bits``; a window inside each
    bucket gives the running maximum there, and a running maximum over the
    small table of bucket maxima (one row per bucket) gives what came before
    the bucket.
    """
    bucketed = df.withColumn("__bucket", F.shiftright(F.col(order_col), bucket_bits))
    within = Window.partitionBy("__bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("__local", F.max(value_col).over(within))
    tops = bucketed.groupBy("__bucket").agg(F.max(value_col).alias("__top"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("__bucket", F.max("__top").over(before).alias("__carried"))
    joined = local.join(carried, "__bucket")
    return joined.withColumn(out, F.greatest(F.col("__local"), F.col("__carried"))).drop("__bucket", "__local", "__carried")
