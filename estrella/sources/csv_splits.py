"""CSV files read by many tasks, with line breaks inside quoted fields.

Spark splits a text file at any line break, but a record may hold line breaks
of its own.  Whether a split starts inside a quoted field follows from the
number of quotes before it: it does if that number is odd.  A first pass counts
lines and quotes per split; from these counts each line learns its position in
the file and the split in which its record starts.  One shuffle then brings the
lines of a record together and leaves the records in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n][^,\n]*+|)'
"""A field: quoted, with inner quotes doubled, or without comma and line break."""


def _quotes() -> Column:
    return F.length("value") - F.length(F.replace("value", F.lit('"')))


def _splits(lines: DataFrame, ranks: DataFrame, row_bits: int) -> DataFrame:
    """One short row per split.

    ``__shift`` turns a line's row id into its ordinal, ``__from`` is the
    ordinal of the first record that starts in the split (null if none does),
    and ``__open`` that of the latest split before it in which one starts."""
    splits = lines.groupBy("__file", "__block").agg(
        F.min("__rid").alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_quotes()).alias("quotes"),
        F.min(F.when(_quotes() % 2 == 1, F.col("__rid"))).alias("closing"),
    )
    earlier = Window.partitionBy("__file").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1
    begin = F.when(inside, F.col("closing") + 1).otherwise(F.col("first"))
    before = F.coalesce(F.sum("lines").over(earlier), F.lit(0))
    placed = splits.join(ranks, "__file").select(
        "__file", "__block",
        (F.shiftleft("_file_rank", row_bits) + before - F.col("first")).alias("__shift"),
        F.when(begin < F.col("first") + F.col("lines"), begin).alias("begin"),
    )
    placed = placed.withColumn("__from", F.col("begin") + F.col("__shift")).drop("begin")
    return placed.withColumn("__open", F.last("__from", ignorenulls=True).over(earlier))


def csv_records(lines: DataFrame, ranks: DataFrame, row_bits: int, ord_col: str) -> DataFrame:
    """The records of CSV files as ``(ord_col, record)``, headers and empty lines left out.

    ``lines`` has a row per line: ``value``, ``__file``, ``__block`` (start of its
    split) and ``__rid``, which counts the lines of a split.  ``ranks`` has the
    rank of each ``__file``.  A record's ordinal is its file's rank, shifted by
    ``row_bits``, plus the lines between the header and the record.  Partitions
    hold ascending ranges of ordinals.

    Fields with quotes must be quoted themselves.  A stray quote makes the
    lines after it part of its record, which is reported as an error."""
    splits = F.broadcast(_splits(lines, ranks, row_bits))  # as many rows as the scan has splits
    line = F.col("__rid") + F.col("__shift")
    owned = lines.join(splits, ["__file", "__block"]).select(
        "value", line.alias("__line"), F.when(line >= F.col("__from"), F.col("__from")).otherwise(F.col("__open")).alias("__owner")
    )
    so_far = Window.partitionBy("__owner").orderBy("__line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (F.sum(_quotes()).over(so_far) - _quotes()) % 2 == 0
    marked = owned.repartitionByRange("__owner").withColumn("__start", F.when(starts, F.col("__line")))
    marked = marked.withColumn(ord_col, F.max("__start").over(so_far))
    # The window's partitions serve this grouping too.
    parts = marked.groupBy("__owner", ord_col).agg(F.array_sort(F.collect_list(F.struct("__line", "value"))).alias("parts"))
    record = F.regexp_replace(F.array_join("parts.value", "\n"), r"\r\z", "")
    records = parts.select(ord_col, record.alias("record"), (F.size("parts") > 1).alias("joined"))
    stray = F.col("joined") & ~F.col("record").rlike(rf"\A{FIELD}(?:,{FIELD})*+\z")
    checked = F.when(stray, F.raise_error(F.concat(F.lit("stray quote in the CSV record "), F.substring("record", 1, 200))))
    is_header = F.col(ord_col).bitwiseAND(F.lit((1 << row_bits) - 1)) == 0
    return records.where(~is_header & (F.col("record") != "")).select(
        (F.col(ord_col) - 1).alias(ord_col), checked.otherwise(F.col("record")).alias("record")
    )
