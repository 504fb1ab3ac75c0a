"""Order-aware de-duplication.

``keep_first`` and ``keep_last`` pick one whole row per key by the ordinal
column.  They are grouped aggregates (``min``/``max`` of a struct that leads
with the ordinal), not windows: Spark combines rows map-side before the
shuffle, so a hot key that holds a third of all rows is reduced to one row per
input partition before it is exchanged, and no task ever holds the whole
group.  Ties on the ordinal (copies fanned out by a join) are broken by the
remaining fields, so the choice is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.sources.tables import ORD


def _pick(df: DataFrame, keys: list[str], order: str, agg, keep_order: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in set(keys) and c != order]
    packed = F.struct(F.col(order).alias("__o"), *[F.col(c) for c in payload])
    picked = df.groupBy(*keys).agg(agg(packed).alias("__r"))
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == order:
            if keep_order:
                cols.append(F.col("__r.__o").alias(order))
        else:
            cols.append(F.col(f"__r.{c}").alias(c))
    return picked.select(*cols)


def keep_first(df: DataFrame, keys, order: str = ORD, keep_order: bool = True) -> DataFrame:
    """The first whole row per key in ``order``; one row per distinct key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, F.min, keep_order)


def keep_last(df: DataFrame, keys, order: str = ORD, keep_order: bool = True) -> DataFrame:
    """The last whole row per key in ``order``, even where its values are null."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _pick(df, keys, order, F.max, keep_order)


def last_values(df: DataFrame, key: str, order: str = ORD) -> DataFrame:
    """Like :func:`keep_last` where ``order`` is unique.  Each column is an
    aggregate of its own, so the scan reads only the columns that are used."""
    payload = [c for c in df.columns if c not in (key, order)]
    return df.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in payload], F.max(order).alias(order))


def distinct_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Distinct whole rows over ``cols`` (all but the ordinal by default).

    Null equals null, as in SQL ``DISTINCT``.
    """
    cols = [c for c in (cols or df.columns) if c != ORD]
    return df.select(*cols).distinct()
