"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrella.session import fresh_dir

WORD_GAP = r"[\x20\x09-\x0D]+"
"""What separates words: blanks, tabs and line breaks."""
ROW_GROUP = 16 << 20
"""Bytes that a task gathers in memory before it writes them to a stored table."""


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and read it back.

    Later plans start from files that every executor can read, so a lost
    executor costs no recomputation and small tables have a known size.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
