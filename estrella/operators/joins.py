"""Left lookup joins that flatten a snowflake into one wide row.

All joins here are left outer equi-joins on one column with SQL semantics: a
driving row whose id is null or matches nothing appears once with the
lookup's columns null, and an id found in k lookup rows repeats the driving
row k times.  The driving row's ordinal ``_ord`` is carried through; the
lookup's ordinal is dropped.

Spark chooses the algorithm: small lookups (channels, provinces, categories)
are broadcast from their file statistics, large ones (customers, orders) are
sort-merge joins whose skewed partitions adaptive execution splits at run time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estrella.functions.columns import check_no_clash, prefix_columns, without_ord
from estrella.sources.tables import ORD

# Driving rows whose id is null match nothing, but a plain join would hash
# them all to one partition.  They are spread over this many salt values.
NULL_SPREAD = 1 << 12


def left_id_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_on = right_on``, nulls matching nothing.

    The equi-join key of the left side is the id, or for a null id a salt
    taken from the row's ordinal, so null-id rows (anonymous sessions, guest
    orders) are hashed over many partitions instead of one.  The extra join
    condition that the left id is not null keeps a salted row from ever
    matching a lookup row.
    """
    salt = F.pmod(F.col(ORD), F.lit(NULL_SPREAD)) if ORD in left.columns else F.lit(0)
    keyed = left.withColumn("__lkey", F.coalesce(F.col(left_on), salt.cast("long")))
    cond = (F.col("__lkey") == F.col(right_on)) & F.col(left_on).isNotNull()
    return keyed.join(right, cond, "left").drop("__lkey")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    prefix: str = "",
    drop_right_key: bool = False,
) -> DataFrame:
    """Append all columns of ``right`` under ``prefix`` (keys included).

    ``right_on`` names the key before prefixing.  With ``drop_right_key`` the
    lookup's copy of the key is removed after the join.
    """
    right = without_ord(right)
    if prefix:
        right = prefix_columns(right, prefix)
    rkey = prefix + right_on
    check_no_clash(left, right.columns, f"join on {left_on}")
    out = left_id_join(left, right, left_on, rkey)
    return out.drop(rkey) if drop_right_key else out


def shared_key_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on a same-named key that appears once, in its left position."""
    right = without_ord(right).withColumnRenamed(key, "__rkey")
    check_no_clash(left, [c for c in right.columns if c != "__rkey"], f"join on {key}")
    return left_id_join(left, right, key, "__rkey").drop("__rkey")


def parent_join(df: DataFrame, id_col: str, parent_col: str, prefix: str = "parent_") -> DataFrame:
    """Attach each row's direct parent row, its columns under ``prefix``.

    Roots and rows whose parent does not exist get null parent columns; only
    one level is attached.
    """
    return lookup_join(df, df, parent_col, id_col, prefix=prefix)


def role_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, columns: Mapping[str, str]) -> DataFrame:
    """Join ``right`` in one role: project ``columns`` (old -> new name) and
    join on ``left_on``; the role's key is not repeated."""
    proj = without_ord(right).select(
        F.col(right_on).alias("__rkey"), *[F.col(k).alias(v) for k, v in columns.items()]
    )
    check_no_clash(left, list(columns.values()), f"role join on {left_on}")
    return left_id_join(left, proj, left_on, "__rkey").drop("__rkey")


@dataclass(frozen=True)
class Lookup:
    """One step of a snowflake flattening."""

    table: DataFrame
    left_on: str
    right_on: str
    prefix: str = ""
    columns: Mapping[str, str] | None = field(default=None)

    def apply(self, left: DataFrame) -> DataFrame:
        if self.columns is not None:
            return role_join(left, self.table, self.left_on, self.right_on, self.columns)
        return lookup_join(left, self.table, self.left_on, self.right_on, self.prefix)


def flatten(base: DataFrame, lookups: Iterable[Lookup]) -> DataFrame:
    """Fold the lookups over ``base`` in the written order, as one plan."""
    out = base
    for step in lookups:
        out = step.apply(out)
    return out
