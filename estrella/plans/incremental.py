"""Merging a later load into a stored dimension without renumbering keys.

Existing rows keep their key and attributes.  Ids not yet present take the
next keys, ``max(key) + 1 ...``, in order of first appearance in the later
load; repeated rows change nothing, so merging the same load twice gives the
same table.  The merge reads the stored dimension and writes the result as a
new table, which the caller then publishes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrella.operators.dedupe import keep_first
from estrella.plans.warehouse import DimensionSpec, build_dimension
from estrella.sources.layers import read_layer_table, write_table


def merge_dimension(existing: DataFrame, load: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``existing`` plus the ids of ``load`` (with ``_ord``) it lacks."""
    top = existing.agg(F.max(spec.key_col)).first()[0] or 0
    known = existing.select(F.col(spec.natural_col).alias("__known"))
    first = keep_first(load, spec.id_col)
    fresh = first.join(known, F.col(spec.id_col) == F.col("__known"), "left_anti")
    added = build_dimension(fresh, spec)
    added = added.withColumn(spec.key_col, F.col(spec.key_col) + F.lit(top))
    return existing.unionByName(added.select(*existing.columns))


def write_initial_dimension(load: DataFrame, spec: DimensionSpec, path: str) -> int:
    """Build a dimension from a first load (with ``_ord``) and store it."""
    return write_table(build_dimension(load, spec), path)


def merge_into_stored(spark: SparkSession, stored_dir: str, name: str, load: DataFrame, spec: DimensionSpec,
                      out_dir: str) -> DataFrame:
    """Read ``<stored_dir>/<name>``, merge ``load`` and write
    ``<out_dir>/<name>``; returns the merged table as written."""
    existing = read_layer_table(spark, stored_dir, name)
    write_table(merge_dimension(existing, load, spec), f"{out_dir.rstrip('/')}/{name}")
    return read_layer_table(spark, out_dir, name)

