"""Projection helpers resolved against the schema at plan time.

They never touch row values, so they cost nothing at run time: Catalyst folds
them into the scan's column pruning.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.sources.tables import ORD


class ColumnClashError(ValueError):
    """Two inputs of a join would produce the same output column name."""


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str] = (ORD,)) -> DataFrame:
    """Prefix every column name; prefixes stack (``channel_`` + ``channel_id``).

    Columns in ``keep`` (the ordinal by default) keep their names.
    """
    keep = set(keep)
    return df.select(*[F.col(c).alias(c if c in keep else prefix + c) for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by mapping; names that are not in ``df`` are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def existing(df: DataFrame, cols: Iterable[str]) -> list[str]:
    """The names in ``cols`` that are columns of ``df``, in ``cols`` order."""
    have = set(df.columns)
    return [c for c in cols if c in have]


def select_existing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Project the listed columns that exist, in list order."""
    return df.select(*existing(df, cols))


def keys_first(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Move ``keys`` (those present) to the front; the rest keep their order."""
    keys = existing(df, keys)
    rest = [c for c in df.columns if c not in set(keys)]
    return df.select(*keys, *rest)


def first_present_column(df: DataFrame, candidates: Iterable[str]) -> str | None:
    """The first candidate that is a column of ``df`` (not a per-row coalesce)."""
    for c in candidates:
        if c in df.columns:
            return c
    return None


def without_ord(df: DataFrame) -> DataFrame:
    """Drop the internal ordinal column if present."""
    return df.drop(ORD) if ORD in df.columns else df


def check_no_clash(left: DataFrame, right_cols: Iterable[str], context: str) -> None:
    """Fail when a column to be appended already exists on the left."""
    clash = sorted(set(left.columns) & set(right_cols))
    if clash:
        raise ColumnClashError(f"{context}: columns {clash} already exist on the left side")
